"""Corrections for people who were texted about a hearing that has changed since.

The stored hearings, on which the texts were based, are compared with a new extract. What
counts is what the text said: a hearing may live on under another id, and then needs no correction.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.functions.timeutil import as_date, day_start
from docketflow.plans.storage import append_batch, read_appended
from docketflow.sources import fs
from docketflow.sources.tables import Tables

_TIME = T.TimestampNTZType()
CORRECTION_SCHEMA = (
    T.StructType().add("CaseEventID", T.LongType()).add("ToNumber", T.StringType()).add("Change", T.StringType())
    .add("OldStart", _TIME).add("NewStart", _TIME).add("OldRoom", T.StringType()).add("NewRoom", T.StringType())
)
REMOVED, CHANGED = "removed", "changed"
# What a text tells about a hearing.
_TOLD = ["CaseID", "CaseEventTypeID", "CaseStartDateTime", "Room"]


def _same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _with_room(t: Tables, hearings: DataFrame) -> DataFrame:
    return hearings.join(t.court_sessions.select("EventID", F.col("CourtRoomCode").alias("Room")), "EventID", "left").select("CaseEventID", *_TOLD)


def reminder_corrections(stored: Tables, extract: Tables, from_day: dt.date | str | None = None) -> DataFrame:
    """Each texted hearing and number whose text no longer holds, with the old and new time and room.

    Covers stored hearings from ``from_day`` on. The new time and room are those that the hearing's id has in
    the extract, and NULL if it is gone. If nothing changed, there are no rows.
    """
    texted = stored.sent_messages.select("CaseEventID", "ToNumber").distinct()
    due = stored.case_hearings.where(F.col("CaseStartDateTime") >= day_start(as_date(from_day)))
    old = _with_room(stored, due.join(texted.select("CaseEventID"), "CaseEventID", "left_semi"))
    today = _with_room(extract, extract.case_hearings)
    broken = old.alias("o").join(today.alias("n"), _same("o", "n", _TOLD), "left_anti")
    now = today.select("CaseEventID", F.lit(True).alias("Known"), F.col("CaseStartDateTime").alias("NewStart"), F.col("Room").alias("NewRoom"))
    changes = broken.join(now, "CaseEventID", "left").withColumn("Change", F.when(F.col("Known"), CHANGED).otherwise(REMOVED))
    changes = changes.withColumnsRenamed({"CaseStartDateTime": "OldStart", "Room": "OldRoom"})
    return changes.join(texted, "CaseEventID").select(*CORRECTION_SCHEMA.names)


def queue_corrections(corrections: DataFrame, queue_dir: str, extract_id: str) -> bool:
    """Add the corrections found in an extract to the queue, once per ``extract_id``.

    Corrections already queued by another extract are left out, so nobody is told the same
    twice. Returns False, and adds nothing, if the extract's corrections are all queued already.
    """
    spark = corrections.sparkSession
    if fs.list_names(spark, queue_dir):
        queued = read_appended(spark, queue_dir, CORRECTION_SCHEMA)
        corrections = corrections.alias("c").join(queued.alias("q"), _same("c", "q", CORRECTION_SCHEMA.names), "left_anti")
    return append_batch(corrections, queue_dir, extract_id, CORRECTION_SCHEMA)
