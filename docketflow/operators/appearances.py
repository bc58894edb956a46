"""Missed hearings: whether reminders prevent them, what notice was given, and which coming ones are at risk.

A hearing's outcome is the latest that a clerk recorded for it. Later rows correct earlier ones.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.text import trim_ws
from docketflow.functions.timeutil import as_date, day_start, local_wall_clock
from docketflow.operators.messaging import REPLY_ATTRIBUTION_SQL, attribute_replies
from docketflow.session import cut_lineage
from docketflow.sources.tables import Tables, load_tables

APPEARED = "APPEARED"
MISSED = "FAILED TO APPEAR"
# A defendant's own history counts as if this many more hearings had gone as on average.
HISTORY_STRENGTH = 4
HISTORY_STEPS = 20


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """``CaseEventID`` and ``Last``, a struct whose ``Outcome`` is the latest one, trimmed and in capitals."""
    last = F.max(F.struct("RecordedAt", "OutcomeID", F.upper(trim_ws("Outcome")).alias("Outcome")))
    return outcomes.groupBy("CaseEventID").agg(last.alias("Last"))


def reminder_appearance_effect(t: Tables) -> DataFrame:
    """Appearance rates of texted and other hearings, per week and hearing type.

    Hearings entered twice are folded into one before anything is counted. A hearing counts as texted if a
    message about it went out before it began.
    """
    sent = t.sent_messages.groupBy("CaseEventID").agg(F.min(local_wall_clock("SentAt")).alias("FirstSent"))
    entries = t.case_hearings.join(latest_outcomes(t.hearing_outcomes), "CaseEventID", "left").join(sent, "CaseEventID", "left")
    hearings = entries.groupBy("CaseID", "EventID", "CaseEventTypeID", "CaseStartDateTime").agg(
        F.max("Last")["Outcome"].alias("Outcome"), F.min("FirstSent").alias("FirstSent")
    )
    types = t.hearing_types.select(F.col("EventTypeID").alias("CaseEventTypeID"), "EventTypeCode")
    start = F.col("CaseStartDateTime")
    counted = hearings.where(F.col("Outcome").isin(APPEARED, MISSED)).join(types, "CaseEventTypeID", "left")
    groups = counted.groupBy(
        F.to_date(F.date_trunc("week", start)).alias("HearingWeek"), "EventTypeCode", F.coalesce(F.col("FirstSent") < start, F.lit(False)).alias("Texted")
    )
    rates = groups.agg(F.count(F.lit(1)).alias("Hearings"), F.count_if(F.col("Outcome") == APPEARED).alias("Appeared"))
    return rates.withColumn("AppearanceRate", F.col("Appeared") / F.col("Hearings"))


def missed_hearing_notice(t: Tables) -> DataFrame:
    """What notice by text the defendant had of each missed hearing, for the judge who decides on a warrant.

    One row per hearing whose latest outcome is that the defendant failed to appear, with the number of texts,
    the first delivery and the latest reply before it began. Hearings entered twice are one, under their lowest
    id. Hearings without a start time have no notice. All sides of the joins grow with the
    tables, so they are merged and none is collected on the driver for a broadcast.
    """
    same = ["CaseID", "EventID", "CaseEventTypeID", "CaseStartDateTime"]
    entries = t.case_hearings.select("CaseEventID", *same)
    outcomes = entries.join(latest_outcomes(t.hearing_outcomes).hint("merge"), "CaseEventID", "left").groupBy(*same)
    missed = outcomes.agg(F.min("CaseEventID").alias("Hearing"), F.max("Last")["Outcome"].alias("Outcome")).where(F.col("Outcome") == MISSED)
    missed = cut_lineage(missed.drop("Outcome"))
    entry, hearing = entries.alias("entry"), missed.alias("hearing")
    equal = reduce(lambda a, b: a & b, (F.col(f"entry.{c}").eqNullSafe(F.col(f"hearing.{c}")) for c in same))
    ids = entry.join(hearing.hint("merge"), equal).select("CaseEventID", "Hearing", F.col("hearing.CaseStartDateTime").alias("Start"))

    before = lambda time: local_wall_clock(time) < F.col("Start")
    texts = cut_lineage(t.sent_messages.join(ids.hint("merge"), "CaseEventID").where(before("SentAt")).select("MessageID", "Hearing", "Start"))
    counts = texts.groupBy("Hearing").agg(F.count(F.lit(1)).alias("TextCount"))
    delivered = t.status_callbacks.where("Status = 'delivered'").join(texts.hint("merge"), "MessageID").where(before("StatusTime"))
    delivered = delivered.groupBy("Hearing").agg(F.min("StatusTime").alias("FirstDeliveredAt"))
    replies = attribute_replies(t.inbound_replies, t.sent_messages).join(texts.hint("merge"), "MessageID").where(before("ReceivedAt"))
    replies = replies.groupBy("Hearing").agg(F.max(F.struct("ReceivedAt", "ReplyID")).alias("Reply"))
    bodies = t.inbound_replies.groupBy("ReplyID").agg(F.min("Body").alias("ReplyBody"))
    replies = replies.select("Hearing", F.col("Reply.ReceivedAt").alias("RepliedAt"), "Reply.ReplyID").join(bodies.hint("merge"), "ReplyID").drop("ReplyID")
    found = reduce(lambda a, b: a.join(b.hint("merge"), "Hearing", "left"), (counts, delivered, replies), missed)
    return found.select(
        F.col("Hearing").alias("CaseEventID"), "CaseID", "CaseStartDateTime", F.coalesce("TextCount", F.lit(0)).alias("TextCount"), "FirstDeliveredAt", "RepliedAt", "ReplyBody"
    )


def missed_hearing_risk(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """The probability that the defendant misses each hearing from ``as_of`` on.

    Everything is taken as it was known when that day began: outcomes and messages from later
    on are not read, neither as labels nor as features. A logistic regression weighs hearing type, hour, whether a
    reminder went out, and how often the defendant missed hearings on other days. All features have few
    values, so it learns from counts per combination, a table that does not grow with the data.
    Before any outcome is known, all hearings get 0.5; while all known ones are equal, their rate.
    """
    day = as_date(as_of)
    now = day_start(day)
    known = latest_outcomes(t.hearing_outcomes.where(F.col("RecordedAt") < now))
    outcome = F.col("Last.Outcome")
    label = F.when(outcome == MISSED, 1.0).when(outcome == APPEARED, 0.0)
    texted = t.sent_messages.where(local_wall_clock("SentAt") < now).select("CaseEventID", F.lit(1.0).alias("Texted")).distinct()
    start = F.col("CaseStartDateTime")
    hearings = (
        t.case_hearings.join(known, "CaseEventID", "left").join(texted, "CaseEventID", "left")
        .join(t.cases.select("CaseID", "FirstDefendantID"), "CaseID", "left")
        .select(
            "CaseEventID", "FirstDefendantID", F.to_date(start).alias("Day"), label.alias("Label"), (start >= now).alias("Coming"), F.coalesce("Texted", F.lit(0.0)).alias("Texted"),
            F.coalesce(F.col("CaseEventTypeID").cast("string"), F.lit("none")).alias("Type"), F.coalesce(F.hour(start).cast("string"), F.lit("none")).alias("Hour"),
        )
        .where("Coming or Label is not null")
    )
    hearings = cut_lineage(hearings)
    average, labels = hearings.agg(F.avg("Label"), F.countDistinct("Label")).first()
    if labels < 2:
        return hearings.where("Coming").select("CaseEventID", F.lit(0.5 if average is None else average).alias("MissProbability"))

    # The hearing's own day is left out of the history: a double entry would tell its outcome.
    days = hearings.where("Label is not null and FirstDefendantID is not null").groupBy("FirstDefendantID", "Day").agg(F.sum("Label").alias("DayMissed"), F.count(F.lit(1)).alias("DayHeld"))
    days = cut_lineage(days)  # stored, so that joins with it can split a defendant of very many hearings
    all_days = cut_lineage(days.groupBy("FirstDefendantID").agg(F.sum("DayMissed").alias("Missed"), F.sum("DayHeld").alias("Held")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    missed, held = zero("Missed") - zero("DayMissed"), zero("Held") - zero("DayHeld")
    rate = (missed + F.lit(average * HISTORY_STRENGTH)) / (held + HISTORY_STRENGTH)
    rows = hearings.join(days, ["FirstDefendantID", "Day"], "left").join(all_days, "FirstDefendantID", "left").select(
        "CaseEventID", "Coming", "Label", "Texted", "Type", "Hour", (F.round(rate * HISTORY_STEPS) / HISTORY_STEPS).alias("History")
    )
    features = ["Texted", "Type", "Hour", "History"]
    cells = rows.where("Label is not null").groupBy("Label", *features).agg(F.count(F.lit(1)).cast("double").alias("Weight"))
    # One sorted partition: the model then does not depend on how the hearings were stored.
    cells = cut_lineage(cells.coalesce(1).sortWithinPartitions("Label", *features))
    codes = ["Type", "Hour"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=codes, outputCols=["TypeIndex", "HourIndex"], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["TypeIndex", "HourIndex"], outputCols=["TypeVector", "HourVector"]),
        VectorAssembler(inputCols=["Texted", "History", "TypeVector", "HourVector"], outputCol="Features"),
        LogisticRegression(featuresCol="Features", labelCol="Label", weightCol="Weight", probabilityCol="Probability", regParam=0.001, maxIter=50),
    ]).fit(cells)
    return model.transform(rows.where("Coming")).select("CaseEventID", vector_to_array("Probability")[1].alias("MissProbability"))


def run_reminder_appearance_effect(spark: SparkSession, path: str) -> DataFrame:
    return reminder_appearance_effect(load_tables(spark, path))


def run_missed_hearing_notice(spark: SparkSession, path: str) -> DataFrame:
    return missed_hearing_notice(load_tables(spark, path))


def run_missed_hearing_risk(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return missed_hearing_risk(load_tables(spark, path), as_of)


# Reference SQL (DuckDB) of what the appearance rates are.
REMINDER_APPEARANCE_EFFECT_SQL = """
WITH hearings AS (
    SELECT dense_rank() OVER (ORDER BY CaseID, EventID, CaseEventTypeID, CaseStartDateTime) AS Hearing, * FROM case_hearings
), results AS (
    SELECT DISTINCT ON (Hearing) Hearing, upper(regexp_replace(Outcome, '^\\s+|\\s+$', '', 'g')) AS Result
    FROM hearings JOIN hearing_outcomes USING (CaseEventID) ORDER BY Hearing, RecordedAt DESC, OutcomeID DESC
), texted AS (
    SELECT DISTINCT Hearing FROM hearings JOIN sent_messages USING (CaseEventID) WHERE timezone('America/New_York', SentAt) < CaseStartDateTime
), one AS (SELECT DISTINCT Hearing, CaseEventTypeID, CaseStartDateTime FROM hearings)
SELECT CAST(date_trunc('week', CaseStartDateTime) AS DATE) AS HearingWeek, EventTypeCode, Hearing IN (FROM texted) AS Texted,
       count(*) AS Hearings, count(*) FILTER (Result = 'APPEARED') AS Appeared, Appeared / Hearings AS AppearanceRate
FROM one JOIN results USING (Hearing) LEFT JOIN hearing_types ON EventTypeID = CaseEventTypeID
WHERE Result IN ('APPEARED', 'FAILED TO APPEAR') GROUP BY ALL
"""

# Reference SQL (DuckDB) of the notice given of missed hearings.
MISSED_HEARING_NOTICE_SQL = """
WITH hearings AS (
    SELECT min(CaseEventID) OVER (PARTITION BY CaseID, EventID, CaseEventTypeID, CaseStartDateTime) AS Hearing, * FROM case_hearings
), results AS (
    SELECT Hearing, arg_max(upper(regexp_replace(Outcome, '^\\s+|\\s+$', '', 'g')), (RecordedAt, OutcomeID)) AS Result
    FROM hearings JOIN hearing_outcomes USING (CaseEventID) GROUP BY Hearing
), texts AS (
    SELECT MessageID, Hearing, CaseStartDateTime AS Start FROM sent_messages JOIN hearings USING (CaseEventID)
    WHERE timezone('America/New_York', SentAt) < CaseStartDateTime
), replies AS (
    SELECT Hearing, a.ReceivedAt AS RepliedAt, Body, row_number() OVER (PARTITION BY Hearing ORDER BY a.ReceivedAt DESC, ReplyID DESC) AS Place
    FROM (""" + REPLY_ATTRIBUTION_SQL + """) a JOIN texts USING (MessageID) JOIN (SELECT ReplyID, min(Body) AS Body FROM inbound_replies GROUP BY ALL) USING (ReplyID)
    WHERE timezone('America/New_York', a.ReceivedAt) < Start
)
SELECT CaseEventID, CaseID, CaseStartDateTime, (SELECT count(*) FROM texts t WHERE t.Hearing = h.Hearing) AS TextCount,
       (SELECT min(StatusTime) FROM status_callbacks JOIN texts t USING (MessageID)
        WHERE t.Hearing = h.Hearing AND Status = 'delivered' AND timezone('America/New_York', StatusTime) < Start) AS FirstDeliveredAt,
       r.RepliedAt, r.Body AS ReplyBody
FROM hearings h JOIN results USING (Hearing) LEFT JOIN replies r ON r.Hearing = h.Hearing AND Place = 1
WHERE h.CaseEventID = h.Hearing AND Result = 'FAILED TO APPEAR'
"""
