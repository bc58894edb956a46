"""Hearing calendar analytics: loads, mixes, ages and schedules.

All are group-bys over the hearing fact table with small dimension joins.
Session and code tables are joined as they are; adaptive execution
broadcasts them when small and splits the standing session's hot key when a
shuffle join is chosen. Counts of distinct values use Spark's two-level
distinct aggregation, so no group is collected in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions.timeutil import as_date, at_time_of_day, day_start, seconds_of_day
from docketflow.operators.reminders import with_room_description
from docketflow.sources.tables import Tables, load_tables


def hearing_date(ts: Column | str = "CaseStartDateTime") -> Column:
    """Calendar date of a zoneless court time (no zone shift)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def with_type_code(hearings: DataFrame, types: DataFrame) -> DataFrame:
    """Attach EventTypeCode by CaseEventTypeID; NULL when no type matches."""
    codes = types.select("EventTypeID", "EventTypeCode")
    return hearings.join(codes, hearings["CaseEventTypeID"] == codes["EventTypeID"], "left").drop("EventTypeID")


def courtroom_daily_load(t: Tables) -> DataFrame:
    """Hearings, cases and sessions per courtroom and day, from one row per session, day and case."""
    hearings = t.case_hearings.groupBy("EventID", hearing_date().alias("HearingDate"), "CaseID").agg(F.count(F.lit(1)).alias("n"))
    return (
        hearings.join(t.court_sessions.select("EventID", "CourtRoomCode"), "EventID")
        .groupBy("CourtRoomCode", "HearingDate")
        .agg(
            F.sum("n").alias("HearingCount"),
            F.countDistinct("CaseID").alias("CaseCount"),
            F.countDistinct("EventID").alias("SessionCount"),
        )
    )


def busiest_sessions(t: Tables, top: int = 20) -> DataFrame:
    """The ``top`` sessions by hearing count, ties to the smaller EventID.

    The ranking is a per-partition top-k merged on the driver side by
    ``TakeOrderedAndProject``; only ``top`` rows ever leave the executors.
    """
    hearings = t.case_hearings
    total = hearings.select(F.count(F.lit(1))).scalar()
    counts = hearings.groupBy("EventID").agg(F.count(F.lit(1)).alias("HearingCount"))
    ranked = counts.orderBy(F.col("HearingCount").desc(), F.col("EventID").asc_nulls_last()).limit(top)
    ranked = ranked.withColumn(
        "Rank",
        F.row_number().over(Window.orderBy(F.col("HearingCount").desc(), F.col("EventID").asc_nulls_last())),
    )
    sessions = t.court_sessions.select("EventID", "CourtRoomCode", "JudgeName")
    return ranked.join(sessions, "EventID", "left").select(
        F.col("Rank").cast("int").alias("Rank"),
        "EventID",
        "CourtRoomCode",
        "JudgeName",
        "HearingCount",
        (F.col("HearingCount") / total).cast("double").alias("Share"),
    )


def judge_weekly_calendar(t: Tables) -> DataFrame:
    """Hearings, sessions and rooms per judge and week, from one row per session and week."""
    hearings = t.case_hearings.groupBy("EventID", week_start(hearing_date()).alias("WeekStart")).agg(F.count(F.lit(1)).alias("n"))
    return (
        hearings.join(t.court_sessions.select("EventID", "CourtRoomCode", "JudgeName"), "EventID")
        .groupBy("JudgeName", "WeekStart")
        .agg(
            F.sum("n").alias("HearingCount"),
            F.countDistinct("EventID").alias("SessionCount"),
            F.countDistinct("CourtRoomCode").alias("RoomCount"),
        )
    )


def hearing_type_monthly_mix(t: Tables) -> DataFrame:
    monthly = (
        with_type_code(t.case_hearings, t.hearing_types)
        .groupBy(F.trunc(hearing_date(), "month").alias("Month"), "EventTypeCode")
        .agg(F.count(F.lit(1)).alias("HearingCount"))
    )
    return monthly.withColumn(
        "Share", (F.col("HearingCount") / F.sum("HearingCount").over(Window.partitionBy("Month"))).cast("double")
    )


def _hearing_ages(t: Tables) -> DataFrame:
    cases = t.cases.where(F.col("FiledDate").isNotNull()).select("CaseID", "FiledDate")
    return with_type_code(
        t.case_hearings.join(cases, "CaseID").withColumn("AgeDays", F.datediff(hearing_date(), F.col("FiledDate"))),
        t.hearing_types,
    )


def case_age_at_hearing(t: Tables) -> DataFrame:
    return _hearing_ages(t).groupBy("EventTypeCode").agg(
        F.count(F.lit(1)).alias("HearingCount"),
        F.min("AgeDays").cast("int").alias("MinAgeDays"),
        F.max("AgeDays").cast("int").alias("MaxAgeDays"),
        F.avg("AgeDays").cast("double").alias("AvgAgeDays"),
        F.count_if(F.col("AgeDays") < 0).alias("NegativeCount"),
    )


def approx_hearing_age_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of case age per hearing type, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per partition and group, so a
    dominant hearing type costs no more memory than a rare one; the rank error
    is at most 1/accuracy of the group's size.
    """
    return _hearing_ages(t).groupBy("EventTypeCode").agg(
        F.count(F.lit(1)).alias("HearingCount"),
        F.percentile_approx("AgeDays", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "EventTypeCode",
        "HearingCount",
        F.col("q")[0].cast("double").alias("P50Days"),
        F.col("q")[1].cast("double").alias("P90Days"),
    )


def next_hearing_per_case(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    day = as_date(as_of)
    ahead = t.case_hearings.where(F.col("CaseStartDateTime") >= day_start(day))
    return (
        ahead.groupBy("CaseID")
        .agg(
            F.min(F.struct("CaseStartDateTime", "CaseEventID", "EventID")).alias("n"),
            F.count(F.lit(1)).alias("HearingsAhead"),
        )
        .select(
            "CaseID",
            F.col("n.CaseEventID").alias("NextCaseEventID"),
            F.col("n.EventID").alias("NextEventID"),
            F.col("n.CaseStartDateTime").alias("NextStart"),
            "HearingsAhead",
        )
    )


def hearing_double_entries(t: Tables) -> DataFrame:
    return (
        t.case_hearings.groupBy("CaseID", "EventID", "CaseEventTypeID", "CaseStartDateTime")
        .agg(
            F.count(F.lit(1)).alias("EntryCount"),
            F.min("CaseEventID").alias("FirstCaseEventID"),
            F.max("CaseEventID").alias("LastCaseEventID"),
        )
        .where(F.col("EntryCount") >= 2)
    )


def session_room_descriptions(t: Tables) -> DataFrame:
    """Every session with the CourtRoom description of its room code, or NULL."""
    return with_room_description(t.court_sessions.select("EventID", "CourtRoomCode"), t.lookup_codes).select(
        "EventID", "CourtRoomCode", "CourtRoom"
    )


def expand_daily_schedule(schedules: DataFrame, first_col: str = "FirstDay", last_col: str = "LastDay", seconds_col: str = "TimeOfDay") -> DataFrame:
    """One row per schedule and day from ``first_col`` to ``last_col``, both included.

    The start is that day at ``seconds_col`` seconds after midnight, as a
    zoneless wall-clock time, so a daylight-saving change never moves the hour.
    A schedule whose last day is before its first gives no rows. Other columns
    are carried through; the helper columns are dropped.
    """
    days = F.sequence(F.col(first_col), F.col(last_col), F.expr("INTERVAL 1 DAY"))
    expanded = schedules.where(F.col(first_col) <= F.col(last_col)).withColumn("__day", F.explode(days))
    return expanded.withColumn(
        "CaseStartDateTime", at_time_of_day(F.col("__day"), F.col(seconds_col))
    ).drop("__day", first_col, last_col, seconds_col)


def schedule_from_hearing(hearings: DataFrame, offset_first: int, offset_last: int) -> DataFrame:
    """Schedules that repeat a hearing's time of day from ``offset_first`` to ``offset_last`` days after it."""
    d = hearing_date()
    return hearings.select(
        F.col("CaseEventID").alias("SourceCaseEventID"),
        "CaseID",
        "EventID",
        "CaseEventTypeID",
        F.date_add(d, offset_first).alias("FirstDay"),
        F.date_add(d, offset_last).alias("LastDay"),
        seconds_of_day("CaseStartDateTime").alias("TimeOfDay"),
    )


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_courtroom_daily_load(spark: SparkSession, path: str) -> DataFrame:
    return courtroom_daily_load(load_tables(spark, path))


def run_busiest_sessions(spark: SparkSession, path: str) -> DataFrame:
    return busiest_sessions(load_tables(spark, path))


def run_judge_weekly_calendar(spark: SparkSession, path: str) -> DataFrame:
    return judge_weekly_calendar(load_tables(spark, path))


def run_hearing_type_monthly_mix(spark: SparkSession, path: str) -> DataFrame:
    return hearing_type_monthly_mix(load_tables(spark, path))


def run_case_age_at_hearing(spark: SparkSession, path: str) -> DataFrame:
    return case_age_at_hearing(load_tables(spark, path))


def run_approx_hearing_age_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_hearing_age_quantiles(load_tables(spark, path))


def run_next_hearing_per_case(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return next_hearing_per_case(load_tables(spark, path), as_of)


def run_hearing_double_entries(spark: SparkSession, path: str) -> DataFrame:
    return hearing_double_entries(load_tables(spark, path))


def run_session_room_descriptions(spark: SparkSession, path: str) -> DataFrame:
    return session_room_descriptions(load_tables(spark, path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

COURTROOM_DAILY_LOAD_SQL = """
SELECT s.CourtRoomCode, CAST(h.CaseStartDateTime AS DATE) AS HearingDate, count(*) AS HearingCount,
       count(DISTINCT h.CaseID) AS CaseCount, count(DISTINCT h.EventID) AS SessionCount
FROM case_hearings h JOIN court_sessions s ON s.EventID = h.EventID
GROUP BY 1, 2
"""

BUSIEST_SESSIONS_SQL = """
WITH c AS (SELECT EventID, count(*) AS HearingCount FROM case_hearings GROUP BY EventID),
r AS (SELECT EventID, HearingCount, row_number() OVER (ORDER BY HearingCount DESC, EventID ASC NULLS LAST) AS Rank FROM c)
SELECT CAST(r.Rank AS INTEGER) AS Rank, r.EventID, s.CourtRoomCode, s.JudgeName, r.HearingCount,
       r.HearingCount / (SELECT count(*) FROM case_hearings) AS Share
FROM r LEFT JOIN court_sessions s ON s.EventID = r.EventID
WHERE r.Rank <= 20
"""

JUDGE_WEEKLY_CALENDAR_SQL = """
SELECT s.JudgeName, CAST(date_trunc('week', CAST(h.CaseStartDateTime AS DATE)) AS DATE) AS WeekStart,
       count(*) AS HearingCount, count(DISTINCT h.EventID) AS SessionCount, count(DISTINCT s.CourtRoomCode) AS RoomCount
FROM case_hearings h JOIN court_sessions s ON s.EventID = h.EventID
GROUP BY 1, 2
"""

HEARING_TYPE_MONTHLY_MIX_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', h.CaseStartDateTime) AS DATE) AS Month, t.EventTypeCode, count(*) AS HearingCount
  FROM case_hearings h LEFT JOIN hearing_types t ON t.EventTypeID = h.CaseEventTypeID
  GROUP BY 1, 2)
SELECT Month, EventTypeCode, HearingCount, HearingCount / sum(HearingCount) OVER (PARTITION BY Month) AS Share FROM m
"""

_AGES_SQL = """
SELECT t.EventTypeCode, CAST(h.CaseStartDateTime AS DATE) - c.FiledDate AS AgeDays
FROM case_hearings h
JOIN cases c ON c.CaseID = h.CaseID AND c.FiledDate IS NOT NULL
LEFT JOIN hearing_types t ON t.EventTypeID = h.CaseEventTypeID
"""

CASE_AGE_AT_HEARING_SQL = (
    "SELECT EventTypeCode, count(*) AS HearingCount, CAST(min(AgeDays) AS INTEGER) AS MinAgeDays, "
    "CAST(max(AgeDays) AS INTEGER) AS MaxAgeDays, avg(AgeDays) AS AvgAgeDays, "
    "count(*) FILTER (WHERE AgeDays < 0) AS NegativeCount FROM (" + _AGES_SQL + ") GROUP BY EventTypeCode"
)

NEXT_HEARING_PER_CASE_SQL = """
SELECT CaseID, arg_min(CaseEventID, (CaseStartDateTime, CaseEventID)) AS NextCaseEventID,
       arg_min(EventID, (CaseStartDateTime, CaseEventID)) AS NextEventID,
       min(CaseStartDateTime) AS NextStart, count(*) AS HearingsAhead
FROM case_hearings WHERE CaseStartDateTime >= CAST(DATE '{as_of}' AS TIMESTAMP)
GROUP BY CaseID
"""

HEARING_DOUBLE_ENTRIES_SQL = """
SELECT CaseID, EventID, CaseEventTypeID, CaseStartDateTime, count(*) AS EntryCount,
       min(CaseEventID) AS FirstCaseEventID, max(CaseEventID) AS LastCaseEventID
FROM case_hearings GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

SESSION_ROOM_DESCRIPTIONS_SQL = """
SELECT s.EventID, s.CourtRoomCode,
       (SELECT min(l.LookupDescription) FROM lookup_codes l
         WHERE l.LookupType = 'CourtRoom' AND l.LookupCode = s.CourtRoomCode) AS CourtRoom
FROM court_sessions s
"""
