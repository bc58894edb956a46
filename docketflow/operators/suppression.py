"""Reminders to withhold: cleaned reminders whose number has opted out.

A run must not text a number whose latest keyword reply before the run was
an opt-out (STOP and its variants) and that has not opted back in. This joins
the cleaned reminder list of a run date with the opt-out list as of the start
of that court-local day. The opt-out list is one row per number, so the join
adds no rows; adaptive execution broadcasts it when small.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.timeutil import as_date
from docketflow.operators.reminders import clean_reminder_list
from docketflow.schemas import COURT_ZONE
from docketflow.sources.tables import Tables, load_tables
from docketflow.streaming.jobs import opt_out_numbers


def run_start_instant(day: dt.date, zone: str = COURT_ZONE) -> F.Column:
    """The instant the court-local day begins, as a timestamp literal."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone))
    return F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)))


def suppressed_reminders(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Cleaned reminders of run date ``as_of`` whose number opted out before the run."""
    day = as_date(as_of)
    opted = opt_out_numbers(t.inbound_replies, before=run_start_instant(day))
    return clean_reminder_list(t, day).join(opted, "PhoneE164").select(
        "CaseID", "CasePartyID", "CaseNumber", "EventDateTime", "PhoneE164", "OptedOutAt", "ReplyID"
    )


def run_suppressed_reminders(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return suppressed_reminders(load_tables(spark, path), as_of)
