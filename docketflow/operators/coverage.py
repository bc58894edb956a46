"""Why hearings do or do not reach someone, and who needs another channel.

``hearing_coverage_report`` explains every hearing's outcome for a run date.
Only hearings inside the due window need the case, link and phone lookups, so
the per-case outcome is computed for those cases alone (a set bounded by one
day's hearings) and joined to the due hearings; every other hearing takes
'outside_window' in a join-free branch, so the fact table is never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.phones import is_strict_type, is_textable, phone_e164
from docketflow.functions.text import trim_ws
from docketflow.functions.timeutil import as_date, day_start
from docketflow.operators.reminders import LEAD_DAYS, textable_numbers
from docketflow.sources.tables import Tables, load_tables

# Outcome of a due hearing, from worst to best.
COVERAGE_REASONS = ["no_defendant_link", "no_phone", "no_accepted_phone_type", "only_invalid_numbers", "reachable"]


def party_phone_flags(phones: DataFrame) -> DataFrame:
    """Per party: any entry, any strictly accepted type, any accepted valid number."""
    accepted = F.coalesce(is_strict_type("PhoneType"), F.lit(False))
    usable = accepted & phone_e164("PhoneNumber").isNotNull()
    return phones.groupBy("PartyID").agg(
        F.max(accepted).alias("HasAccepted"),
        F.max(usable).alias("HasUsable"),
    )


def case_reason_ranks(t: Tables, cases: DataFrame) -> DataFrame:
    """Per case of ``cases`` (CaseID, FirstDefendantID): the index of its best reason.

    The index points into ``COVERAGE_REASONS``; a case listed twice keeps its
    best outcome. Phone entries are cut to the cases' first defendants before
    they are grouped.
    """
    # Repeated link rows only repeat a case's candidate ranks, which the max
    # per case absorbs, so the links need no distinct of their own.
    links = t.case_parties.select(F.col("CaseID").alias("LinkCaseID"), F.col("PartyID").alias("LinkPartyID"))
    flags = party_phone_flags(
        t.party_phones.join(cases.select(F.col("FirstDefendantID").alias("PartyID")), "PartyID", "left_semi")
    )
    return (
        cases.join(
            links,
            (F.col("CaseID") == F.col("LinkCaseID")) & (F.col("FirstDefendantID") == F.col("LinkPartyID")),
            "left",
        )
        .join(flags, F.col("FirstDefendantID") == F.col("PartyID"), "left")
        .select(
            "CaseID",
            F.when(F.col("LinkCaseID").isNull(), 0)
            .when(F.col("PartyID").isNull(), 1)
            .when(~F.coalesce(F.col("HasAccepted"), F.lit(False)), 2)
            .when(~F.coalesce(F.col("HasUsable"), F.lit(False)), 3)
            .otherwise(4)
            .alias("Rank"),
        )
        .groupBy("CaseID")
        .agg(F.max("Rank").alias("Rank"))
    )


def hearing_coverage_report(t: Tables, as_of: dt.date | str | None = None, lead_days: int = LEAD_DAYS) -> DataFrame:
    """One row per hearing: CaseEventID, CaseID and the first reason that applies."""
    day = as_date(as_of)
    lo = day + dt.timedelta(days=lead_days)
    ts = F.col("CaseStartDateTime")
    # The bare range reaches the Parquet scan; NULL start times fall outside.
    in_window = (ts >= day_start(lo)) & (ts < day_start(lo + dt.timedelta(days=1)))
    due_hearings = t.case_hearings.where(in_window).select("CaseEventID", "CaseID")
    due_cases = due_hearings.select("CaseID").distinct()
    cases = t.cases.select("CaseID", "FirstDefendantID").join(due_cases, "CaseID", "left_semi").distinct()
    ranked = case_reason_ranks(t, cases)
    reasons = F.array(*[F.lit(r) for r in COVERAGE_REASONS])
    # Only due hearings are joined; the rest of the fact table passes through
    # with its reason and is never shuffled.
    due = due_hearings.join(ranked, "CaseID", "left").select(
        "CaseEventID",
        "CaseID",
        F.when(F.col("Rank").isNull(), F.lit("no_defendant_link"))
        .otherwise(F.element_at(reasons, (F.col("Rank") + 1).cast("int")))
        .alias("Reason"),
    )
    outside = t.case_hearings.where(~F.coalesce(in_window, F.lit(False))).select(
        "CaseEventID", "CaseID", F.lit("outside_window").alias("Reason")
    )
    return due.unionByName(outside)


def reminder_coverage_trend(t: Tables) -> DataFrame:
    """Per week of hearing date: hearings by coverage reason and the share reachable by text.

    Each hearing is judged as on its own run date (so 'outside_window' never
    applies): the first reason of ``COVERAGE_REASONS`` that holds for its
    case's first defendant. Weeks start on Monday; hearings without a start
    time are left out. Hearings are first counted per (case, week), a
    partially aggregated step, so the join to the per-case reasons moves one
    row per case and week rather than one per hearing.
    """
    per_case_week = (
        t.case_hearings.where(F.col("CaseStartDateTime").isNotNull())
        .groupBy("CaseID", F.to_date(F.date_trunc("week", "CaseStartDateTime")).alias("WeekStart"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = case_reason_ranks(t, t.cases.select("CaseID", "FirstDefendantID"))
    rank = F.coalesce(F.col("Rank"), F.lit(0))
    counts = [
        F.sum(F.when(rank == i, F.col("n")).otherwise(0)).cast("long").alias(_camel(reason))
        for i, reason in enumerate(COVERAGE_REASONS)
    ]
    weekly = per_case_week.join(ranked, "CaseID", "left").groupBy("WeekStart").agg(
        F.sum("n").cast("long").alias("Hearings"), *counts
    )
    return weekly.withColumn("ReachableShare", (F.col("Reachable") / F.col("Hearings")).cast("double"))


def _camel(reason: str) -> str:
    return "".join(w[:1].upper() + w[1:] for w in reason.split("_"))


def unreachable_defendants(t: Tables, as_of: dt.date | str | None = None, horizon_days: int = 14) -> DataFrame:
    """First defendants with hearings in the next ``horizon_days`` and no valid textable number."""
    day = as_date(as_of)
    ts = F.col("CaseStartDateTime")
    upcoming = t.case_hearings.where(
        (ts >= day_start(day + dt.timedelta(days=1))) & (ts < day_start(day + dt.timedelta(days=horizon_days + 1)))
    ).select("CaseID", "CaseStartDateTime")
    # Cases, then phone entries, are cut to those of upcoming hearings before
    # the distinct and the number parsing, so neither shuffles a whole table.
    cases = (
        t.cases.select("CaseID", F.col("FirstDefendantID").alias("PartyID"))
        .join(upcoming.select("CaseID"), "CaseID", "left_semi")
        .distinct()
    )
    phones = t.party_phones.join(cases.select("PartyID"), "PartyID", "left_semi")
    reachable = textable_numbers(phones).select("PartyID").distinct()
    return (
        upcoming.join(cases, "CaseID")
        .join(reachable, "PartyID", "left_anti")
        .groupBy("PartyID")
        .agg(
            F.countDistinct("CaseID").alias("CaseCount"),
            F.count(F.lit(1)).alias("HearingCount"),
            F.min("CaseStartDateTime").alias("FirstHearing"),
        )
    )


def co_defendant_contacts(t: Tables, as_of: dt.date | str | None = None, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Textable contacts of the other defendants on cases with a due hearing."""
    day = as_date(as_of)
    lo = day + dt.timedelta(days=lead_days)
    ts = F.col("CaseStartDateTime")
    due = t.case_hearings.where((ts >= day_start(lo)) & (ts < day_start(lo + dt.timedelta(days=1)))).select(
        "CaseEventID", "CaseID", F.col("CaseStartDateTime").alias("EventDateTime")
    )
    cases = t.cases.select("CaseID", "FirstDefendantID")
    co = t.case_parties.where(F.upper(trim_ws("ConnectionType")).isin("DEFENDANT", "CO-DEFENDANT")).select(
        "CaseID", "CasePartyID", "PartyID"
    )
    others = due.join(cases, "CaseID").join(co, "CaseID").where(F.col("PartyID") != F.col("FirstDefendantID"))
    phones = t.party_phones.join(others.select("PartyID"), "PartyID", "left_semi")
    return (
        others.join(textable_numbers(phones), "PartyID")
        .select("CaseEventID", "CaseID", "CasePartyID", "PartyID", "EventDateTime", "PhoneE164")
        .distinct()
    )


def run_hearing_coverage_report(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return hearing_coverage_report(load_tables(spark, path), as_of)


def run_reminder_coverage_trend(spark: SparkSession, path: str) -> DataFrame:
    return reminder_coverage_trend(load_tables(spark, path))


def run_unreachable_defendants(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return unreachable_defendants(load_tables(spark, path), as_of)


def run_co_defendant_contacts(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return co_defendant_contacts(load_tables(spark, path), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); ``{as_of}`` is an ISO date.

# E.164 of ``PhoneNumber`` after dropping a trailing extension, '' when invalid.
E164_SQL = (
    "regexp_extract(regexp_replace(regexp_replace(PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', ''),"
    " '[^0-9]', '', 'g'), '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1)"
)
TEXTABLE_SQL = "upper(regexp_replace(regexp_replace(PhoneType, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) IN ('CELL', 'MOBILE', 'CELL PHONE')"

HEARING_COVERAGE_REPORT_SQL = """
WITH flags AS (
  SELECT PartyID,
         coalesce(bool_or(coalesce(PhoneType IN ('CELL', 'MOBILE'), false)), false) AS acc,
         coalesce(bool_or(coalesce(PhoneType IN ('CELL', 'MOBILE'), false) AND """ + E164_SQL + """ <> ''), false) AS usable
  FROM party_phones GROUP BY PartyID),
links AS (SELECT DISTINCT CaseID, PartyID FROM case_parties),
ranked AS (
  SELECT c.CaseID, max(CASE WHEN l.CaseID IS NULL THEN 0 WHEN f.PartyID IS NULL THEN 1
                            WHEN NOT f.acc THEN 2 WHEN NOT f.usable THEN 3 ELSE 4 END) AS r
  FROM (SELECT DISTINCT CaseID, FirstDefendantID FROM cases) c
  LEFT JOIN links l ON l.CaseID = c.CaseID AND l.PartyID = c.FirstDefendantID
  LEFT JOIN flags f ON f.PartyID = c.FirstDefendantID
  GROUP BY c.CaseID)
SELECT h.CaseEventID, h.CaseID,
       CASE WHEN NOT coalesce(h.CaseStartDateTime >= DATE '{as_of}' + INTERVAL 7 DAY
                              AND h.CaseStartDateTime < DATE '{as_of}' + INTERVAL 8 DAY, false) THEN 'outside_window'
            WHEN r.r IS NULL OR r.r = 0 THEN 'no_defendant_link'
            WHEN r.r = 1 THEN 'no_phone'
            WHEN r.r = 2 THEN 'no_accepted_phone_type'
            WHEN r.r = 3 THEN 'only_invalid_numbers'
            ELSE 'reachable' END AS Reason
FROM case_hearings h LEFT JOIN ranked r ON r.CaseID = h.CaseID
"""

REMINDER_COVERAGE_TREND_SQL = """
WITH flags AS (
  SELECT PartyID,
         coalesce(bool_or(coalesce(PhoneType IN ('CELL', 'MOBILE'), false)), false) AS acc,
         coalesce(bool_or(coalesce(PhoneType IN ('CELL', 'MOBILE'), false) AND """ + E164_SQL + """ <> ''), false) AS usable
  FROM party_phones GROUP BY PartyID),
links AS (SELECT DISTINCT CaseID, PartyID FROM case_parties),
ranked AS (
  SELECT c.CaseID, max(CASE WHEN l.CaseID IS NULL THEN 0 WHEN f.PartyID IS NULL THEN 1
                            WHEN NOT f.acc THEN 2 WHEN NOT f.usable THEN 3 ELSE 4 END) AS r
  FROM cases c
  LEFT JOIN links l ON l.CaseID = c.CaseID AND l.PartyID = c.FirstDefendantID
  LEFT JOIN flags f ON f.PartyID = c.FirstDefendantID
  GROUP BY c.CaseID),
h AS (
  SELECT CAST(date_trunc('week', h.CaseStartDateTime) AS DATE) AS WeekStart, coalesce(r.r, 0) AS r
  FROM case_hearings h LEFT JOIN ranked r ON r.CaseID = h.CaseID
  WHERE h.CaseStartDateTime IS NOT NULL)
SELECT WeekStart, count(*) AS Hearings,
       count(*) FILTER (WHERE r = 0) AS NoDefendantLink,
       count(*) FILTER (WHERE r = 1) AS NoPhone,
       count(*) FILTER (WHERE r = 2) AS NoAcceptedPhoneType,
       count(*) FILTER (WHERE r = 3) AS OnlyInvalidNumbers,
       count(*) FILTER (WHERE r = 4) AS Reachable,
       CAST(count(*) FILTER (WHERE r = 4) AS DOUBLE) / count(*) AS ReachableShare
FROM h GROUP BY WeekStart
"""

UNREACHABLE_DEFENDANTS_SQL = """
SELECT c.FirstDefendantID AS PartyID, count(DISTINCT h.CaseID) AS CaseCount, count(*) AS HearingCount,
       min(h.CaseStartDateTime) AS FirstHearing
FROM case_hearings h
JOIN (SELECT DISTINCT CaseID, FirstDefendantID FROM cases) c ON c.CaseID = h.CaseID
WHERE h.CaseStartDateTime >= DATE '{as_of}' + INTERVAL 1 DAY
  AND h.CaseStartDateTime < DATE '{as_of}' + INTERVAL 15 DAY
  AND c.FirstDefendantID NOT IN (
      SELECT PartyID FROM party_phones WHERE PartyID IS NOT NULL AND """ + TEXTABLE_SQL + " AND " + E164_SQL + """ <> '')
GROUP BY c.FirstDefendantID
"""

CO_DEFENDANT_CONTACTS_SQL = """
SELECT DISTINCT h.CaseEventID, h.CaseID, cp.CasePartyID, cp.PartyID, h.CaseStartDateTime AS EventDateTime,
       '+1' || """ + E164_SQL.replace("PhoneNumber", "pp.PhoneNumber") + """ AS PhoneE164
FROM case_hearings h
JOIN cases c ON c.CaseID = h.CaseID
JOIN case_parties cp ON cp.CaseID = h.CaseID
JOIN party_phones pp ON pp.PartyID = cp.PartyID
WHERE h.CaseStartDateTime >= DATE '{as_of}' + INTERVAL 7 DAY
  AND h.CaseStartDateTime < DATE '{as_of}' + INTERVAL 8 DAY
  AND upper(regexp_replace(cp.ConnectionType, '^\\s+|\\s+$', '', 'g')) IN ('DEFENDANT', 'CO-DEFENDANT')
  AND cp.PartyID <> c.FirstDefendantID
  AND """ + TEXTABLE_SQL.replace("PhoneType", "pp.PhoneType") + """
  AND """ + E164_SQL.replace("PhoneNumber", "pp.PhoneNumber") + """ <> ''
"""
