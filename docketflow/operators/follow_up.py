"""What to do when reminders fail: the numbers not tried yet, or a call or letter where there are none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.timeutil import as_date, day_start
from docketflow.operators.messaging import FAILED_STATUSES, final_status
from docketflow.operators.reminders import TEXTABLE_NUMBERS_SQL, textable_numbers
from docketflow.sources.tables import Tables, load_tables


def failed_reminder_follow_up(t: Tables, from_day: dt.date | str | None = None) -> DataFrame:
    """Hearings from ``from_day`` on whose reminders all failed, with each textable number of the defendant not yet tried.

    A message without a final callback has not failed. A hearing whose defendant has no
    other number gives one row without a number: someone must call or write. Opt-outs are
    left to the sender. Hearings of unknown cases are left out, as nobody is known to contact.
    """
    failed = F.coalesce(F.col("FinalStatus").isin(*FAILED_STATUSES), F.lit(False))
    all_failed = t.sent_messages.join(final_status(t.status_callbacks), "MessageID", "left").groupBy("CaseEventID").agg(F.bool_and(failed).alias("AllFailed"))
    due = (
        t.case_hearings.where(F.col("CaseStartDateTime") >= day_start(as_date(from_day)))
        .join(all_failed.where("AllFailed"), "CaseEventID", "left_semi")
        .join(t.cases.select("CaseID", F.col("FirstDefendantID").alias("PartyID")), "CaseID")
        .select("CaseEventID", "CaseID", "PartyID", F.col("CaseStartDateTime").alias("EventDateTime")).distinct()
    )
    numbers = textable_numbers(t.party_phones.join(due.select("PartyID"), "PartyID", "left_semi"))
    tried = t.sent_messages.select("CaseEventID", F.col("ToNumber").alias("PhoneE164"))
    untried = due.select("CaseEventID", "PartyID").join(numbers, "PartyID").join(tried, ["CaseEventID", "PhoneE164"], "left_anti")
    return due.join(untried.select("CaseEventID", "PhoneE164").distinct(), "CaseEventID", "left")


def run_failed_reminder_follow_up(spark: SparkSession, path: str, from_day: dt.date | str | None = None) -> DataFrame:
    return failed_reminder_follow_up(load_tables(spark, path), from_day)


# Reference SQL (DuckDB).
FAILED_REMINDER_FOLLOW_UP_SQL = """
WITH finals AS (
    SELECT MessageID, arg_max(Status, (StatusTime, CallbackID)) IN ('undelivered', 'failed') AS Failed FROM status_callbacks GROUP BY MessageID
), due AS (
    SELECT CaseEventID, CaseID, FirstDefendantID AS PartyID, CaseStartDateTime AS EventDateTime FROM case_hearings JOIN cases USING (CaseID)
    WHERE CaseStartDateTime >= TIMESTAMP '{from_day} 00:00:00' AND CaseEventID IN (
        SELECT CaseEventID FROM sent_messages LEFT JOIN finals USING (MessageID) GROUP BY CaseEventID HAVING bool_and(coalesce(Failed, false)))
), untried AS (
    SELECT CaseEventID, PhoneE164 FROM due JOIN (""" + TEXTABLE_NUMBERS_SQL + """) USING (PartyID)
    EXCEPT SELECT CaseEventID, ToNumber FROM sent_messages
)
SELECT due.*, PhoneE164 FROM due LEFT JOIN untried USING (CaseEventID)
"""
