"""The day's text messages: one per person, number and run date, naming all of the person's hearings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.text import trim_ws
from docketflow.functions.timeutil import as_date
from docketflow.operators.reminders import CLEAN_REMINDER_BACKFILL_SQL, LEAD_DAYS, reminder_contacts
from docketflow.sources.tables import Tables, load_tables


def reminder_texts(t: Tables, first_day: dt.date | str, last_day: dt.date | str, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Compose the messages of every run date in a range. Nothing is sent.

    Hearings are listed by time and case number. A hearing entered twice is named once, one at midnight without
    a time, as only its date is known. The list is made once per person, then joined to the person's numbers.
    """
    hearings, numbers = reminder_contacts(t, as_date(first_day), as_date(last_day), lead_days)
    start = F.col("EventDateTime")
    time = F.when(F.date_format(start, "HH:mm:ss") != "00:00:00", F.concat(F.lit(" at "), F.date_format(start, "h:mm a")))
    named = F.concat(
        F.lit("case "), trim_ws("CaseNumber"), F.coalesce(F.concat(F.lit(" ("), "EventTypeDescription", F.lit(")")), F.lit("")),
        F.coalesce(time, F.lit("")), F.coalesce(F.concat(F.lit(" in "), "CourtRoom"), F.lit("")),
    )
    hearing = F.struct("EventDateTime", trim_ws("CaseNumber").alias("Number"), "CaseID", "EventTypeDescription", "CourtRoom", named.alias("Named"))
    # Nobody without a number is grouped: a placeholder for unknown defendants may have any number of hearings.
    hearings = hearings.join(numbers.select("PartyID"), "PartyID", "left_semi")
    people = hearings.groupBy("RunDate", "PartyID").agg(F.sort_array(F.collect_set(hearing)).alias("Hearings"))
    first = F.col("Hearings")[0]["EventDateTime"]
    text = F.concat(
        F.lit("Court reminder for "), F.date_format(first, "EEEE, MMMM d, yyyy"), F.lit(": "), F.array_join(F.transform("Hearings", lambda h: h["Named"]), "; "), F.lit(".")
    )
    messages = people.select("RunDate", "PartyID", F.size("Hearings").cast("long").alias("HearingCount"), first.alias("FirstStart"), text.alias("MessageText"))
    return messages.join(numbers, "PartyID").select("RunDate", "PartyID", "PhoneE164", "HearingCount", "FirstStart", "MessageText")


def run_reminder_texts(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    return reminder_texts(load_tables(spark, path), first_day, last_day)


# Reference SQL (DuckDB).
REMINDER_TEXTS_SQL = """
WITH named AS (
    SELECT DISTINCT RunDate, PartyID, PhoneE164, CaseID, EventTypeDescription, EventDateTime, CourtRoom, regexp_replace(CaseNumber, '^\\s+|\\s+$', '', 'g') AS Number
    FROM (""" + CLEAN_REMINDER_BACKFILL_SQL + """) JOIN (SELECT CasePartyID, PartyID FROM case_parties) USING (CasePartyID)
)
SELECT RunDate, PartyID, PhoneE164, count(*) AS HearingCount, min(EventDateTime) AS FirstStart,
       'Court reminder for ' || strftime(min(EventDateTime), '%A, %B %-d, %Y') || ': ' || string_agg(
           'case ' || Number || ' (' || EventTypeDescription || ')'
           || CASE WHEN CAST(EventDateTime AS TIME) = TIME '00:00:00' THEN '' ELSE ' at ' || strftime(EventDateTime, '%-I:%M %p') END
           || coalesce(' in ' || CourtRoom, ''), '; ' ORDER BY EventDateTime, Number, CaseID, EventTypeDescription, CourtRoom NULLS FIRST) || '.' AS MessageText
FROM named GROUP BY RunDate, PartyID, PhoneE164
"""
