"""Court-local dates and wall-clock arithmetic.

Court times are zoneless wall-clock values (``timestamp_ntz``); messaging
times are instants (``timestamp``). These helpers convert between the two
without depending on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.schemas import COURT_ZONE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def court_today(zone: str = COURT_ZONE) -> dt.date:
    """Today's date in the court's time zone (the default run date)."""
    return dt.datetime.now(ZoneInfo(zone)).date()


def as_date(value: dt.date | str | None, zone: str = COURT_ZONE) -> dt.date:
    if value is None:
        return court_today(zone)
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a zoneless timestamp literal (foldable, pushable)."""
    return F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")


def local_wall_clock(instant: Column | str, zone: str = COURT_ZONE) -> Column:
    """Wall-clock time in ``zone`` at an instant, as ``timestamp_ntz``.

    ``convert_timezone`` without a source zone reads the instant itself, so the
    result does not depend on ``spark.sql.session.timeZone``.
    """
    return F.convert_timezone(None, F.lit(zone), _c(instant))


def local_date(instant: Column | str, zone: str = COURT_ZONE) -> Column:
    """Calendar date in ``zone`` at an instant."""
    return F.to_date(local_wall_clock(instant, zone))


def at_time_of_day(day: Column, seconds_of_day: Column) -> Column:
    """Combine a date with a time of day given in seconds, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds_of_day, day.cast("timestamp_ntz"))


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a zoneless timestamp."""
    c = _c(ts)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c))).cast("long")

