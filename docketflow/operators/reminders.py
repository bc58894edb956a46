"""Reminder lists: who to text about which hearing, at which number.

``upcoming_hearing_reminders`` is the production reminder query: hearings on
the day ``lead_days`` after the run date, for each case's first defendant,
one row per accepted phone entry (type exactly CELL or MOBILE), with dirty
values kept as stored. ``clean_reminder_list`` is the same list with parsed,
deduplicated phone numbers. ``reminder_backfill`` runs the list for a range
of run dates in one pass.

Plan shape: the hearing fact table is filtered on its start time first (the
range reaches the Parquet scan), then joined outward to cases, the
first-defendant link, phones and sessions. Adaptive execution broadcasts the
sides that are small, such as code tables or one day's hearings, and
splits skewed join keys (for example a standing session) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.phones import is_strict_type, is_textable, phone_e164
from docketflow.functions.timeutil import as_date, day_start
from docketflow.schemas import CLEAN_REMINDER_COLUMNS, REMINDER_COLUMNS
from docketflow.sources.tables import Tables, load_tables

LEAD_DAYS = 7


def due_hearings(hearings: DataFrame, first_day: dt.date, last_day: dt.date, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Hearings due for run dates ``first_day`` to ``last_day``.

    The window is [first_day + lead, last_day + lead + 1) in zoneless court
    time, written as a range on the bare column so Parquet statistics prune it.
    """
    lo = day_start(first_day + dt.timedelta(days=lead_days))
    hi = day_start(last_day + dt.timedelta(days=lead_days + 1))
    ts = F.col("CaseStartDateTime")
    return hearings.where((ts >= lo) & (ts < hi))


def courtroom_descriptions(lookup: DataFrame, family: str = "CourtRoom") -> DataFrame:
    """``LookupCode -> LookupDescription`` of one code family, one row per code.

    Codes are compared exactly. Should a code be listed twice, the smallest
    description wins, so a bad lookup row can never multiply reminder rows.
    """
    return (
        lookup.where(F.col("LookupType") == F.lit(family))
        .groupBy("LookupCode")
        .agg(F.min("LookupDescription").alias("LookupDescription"))
    )


def with_room_description(df: DataFrame, lookup: DataFrame, code_col: str = "CourtRoomCode", out: str = "CourtRoom") -> DataFrame:
    """Left-join the CourtRoom description of ``code_col``; unknown codes give NULL."""
    rooms = courtroom_descriptions(lookup)
    return (
        df.join(rooms, df[code_col] == rooms["LookupCode"], "left")
        .drop("LookupCode")
        .withColumnRenamed("LookupDescription", out)
    )


def _linked_hearings(t: Tables, hearings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Hearings joined to their case, first-defendant link, session and type.

    ``carry`` names extra hearing columns (such as RunDate) kept in the result.
    """
    cases = t.cases.select("CaseID", "CaseNumber", "FirstDefendantID")
    links = t.case_parties.select(F.col("CaseID").alias("LinkCaseID"), "PartyID", "CasePartyID")
    sessions = t.court_sessions.select("EventID", "CourtRoomCode")
    types = t.hearing_types.select("EventTypeID", "EventTypeDescription")
    h = hearings.select("CaseID", "EventID", "CaseEventTypeID", "CaseStartDateTime", *carry)
    df = (
        h.join(cases, "CaseID")
        .join(links, (F.col("CaseID") == F.col("LinkCaseID")) & (F.col("FirstDefendantID") == F.col("PartyID")))
        .join(sessions, "EventID")
        .join(types, F.col("CaseEventTypeID") == F.col("EventTypeID"))
    )
    return with_room_description(df, t.lookup_codes).withColumnRenamed("CaseStartDateTime", "EventDateTime")


def order_reminders(df: DataFrame) -> DataFrame:
    """Sort by hearing time, then case number; other columns break ties."""
    keys = ["EventDateTime", "CaseNumber"] + [c for c in df.columns if c not in ("EventDateTime", "CaseNumber")]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in keys])


def accepted_phones(phones: DataFrame) -> DataFrame:
    """Phone entries whose type is exactly CELL or MOBILE."""
    return phones.where(is_strict_type("PhoneType")).select("PartyID", "PhoneType", "PhoneNumber")


def textable_numbers(phones: DataFrame) -> DataFrame:
    """One row per party and valid number among its textable entries.

    The type filter runs before numbers are collapsed, so a HOME entry of a
    number never hides a CELL entry of the same number.
    """
    return (
        phones.where(is_textable("PhoneType"))
        .select("PartyID", phone_e164("PhoneNumber").alias("PhoneE164"))
        .where(F.col("PhoneE164").isNotNull())
        .distinct()
    )


def _phones_of(t: Tables, hearings: DataFrame) -> DataFrame:
    """Phone entries of the first defendants of ``hearings`` only.

    Parsing and collapsing numbers shuffles the entries, so they are first cut
    down to the due first defendants with a semi-join (broadcast when that set
    is small, as one day's reminders are). The set comes from the hearings and
    their cases alone, a superset of the linked parties that does not repeat
    the session, type and room joins.
    """
    due = hearings.select("CaseID").join(t.cases.select("CaseID", F.col("FirstDefendantID").alias("PartyID")), "CaseID")
    return t.party_phones.join(due.select("PartyID").distinct(), "PartyID", "left_semi")


def upcoming_hearing_reminders(t: Tables, as_of: dt.date | str | None = None, lead_days: int = LEAD_DAYS, ordered: bool = True) -> DataFrame:
    """The reminder list for one run date (defaults to today in court time)."""
    day = as_date(as_of)
    hearings = due_hearings(t.case_hearings, day, day, lead_days)
    df = _linked_hearings(t, hearings).join(accepted_phones(t.party_phones), "PartyID")
    out = df.select(*REMINDER_COLUMNS).distinct()
    return order_reminders(out) if ordered else out


def reminder_backfill(t: Tables, first_day: dt.date | str, last_day: dt.date | str, lead_days: int = LEAD_DAYS) -> DataFrame:
    """The reminder list of every run date in [first_day, last_day], in one pass.

    Each hearing belongs to exactly one run date (its date minus the lead), so
    one wide range filter replaces one query per day.
    """
    first, last = as_date(first_day), as_date(last_day)
    hearings = due_hearings(t.case_hearings, first, last, lead_days).withColumn(
        "RunDate", F.date_sub(F.to_date("CaseStartDateTime"), lead_days)
    )
    df = _linked_hearings(t, hearings, ("RunDate",)).join(accepted_phones(t.party_phones), "PartyID")
    return df.select("RunDate", *REMINDER_COLUMNS).distinct()


def clean_reminder_list(t: Tables, as_of: dt.date | str | None = None, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Reminder list with one row per due hearing and valid textable number."""
    day = as_date(as_of)
    hearings = due_hearings(t.case_hearings, day, day, lead_days)
    linked = _linked_hearings(t, hearings)
    df = linked.join(textable_numbers(_phones_of(t, hearings)), "PartyID")
    return df.select(*CLEAN_REMINDER_COLUMNS).distinct()


def reminder_contacts(t: Tables, first: dt.date, last: dt.date, lead_days: int = LEAD_DAYS) -> tuple[DataFrame, DataFrame]:
    """The due hearings of every run date in a range with their first defendant, and those defendants' textable numbers."""
    hearings = due_hearings(t.case_hearings, first, last, lead_days).withColumn(
        "RunDate", F.date_sub(F.to_date("CaseStartDateTime"), lead_days)
    )
    return _linked_hearings(t, hearings, ("RunDate",)), textable_numbers(_phones_of(t, hearings))


def clean_reminder_backfill(t: Tables, first_day: dt.date | str, last_day: dt.date | str, lead_days: int = LEAD_DAYS) -> DataFrame:
    """``clean_reminder_list`` for every run date in a range, tagged RunDate."""
    linked, numbers = reminder_contacts(t, as_date(first_day), as_date(last_day), lead_days)
    return linked.join(numbers, "PartyID").select("RunDate", *CLEAN_REMINDER_COLUMNS).distinct()


def daily_reminder_volume(t: Tables, first_day: dt.date | str, last_day: dt.date | str, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Per run date: cleaned reminders, distinct cases and distinct numbers.

    Every date in the range gets a row, including days with nothing to send.
    """
    first, last = as_date(first_day), as_date(last_day)
    lists = clean_reminder_backfill(t, first, last, lead_days)
    per_day = lists.groupBy("RunDate").agg(
        F.count(F.lit(1)).alias("MessageCount"),
        F.countDistinct("CaseID").alias("CaseCount"),
        F.countDistinct("PhoneE164").alias("NumberCount"),
    )
    days = t.spark.sql(
        f"SELECT explode(sequence(DATE'{first.isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 DAY)) AS RunDate"
    ) if first <= last else t.spark.createDataFrame([], "RunDate date")
    return (
        days.join(per_day, "RunDate", "left")
        .select(
            "RunDate",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("MessageCount", "CaseCount", "NumberCount")],
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_upcoming_hearing_reminders(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return upcoming_hearing_reminders(load_tables(spark, path), as_of)


def run_reminder_backfill(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    return reminder_backfill(load_tables(spark, path), first_day, last_day)


def run_clean_reminder_list(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    return clean_reminder_list(load_tables(spark, path), as_of)


def run_daily_reminder_volume(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    return daily_reminder_volume(load_tables(spark, path), first_day, last_day)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return. ``{as_of}``,
# ``{first_day}`` and ``{last_day}`` are ISO dates.

# Hearings a week after a run date, and each case's first defendant.
DUE_AND_DEFENDANTS_SQL = """
WITH rooms AS (
    SELECT LookupCode AS CourtRoomCode, min(LookupDescription) AS CourtRoom
    FROM lookup_codes WHERE LookupType = 'CourtRoom' GROUP BY LookupCode
), due AS (
    SELECT CAST(CaseStartDateTime AS DATE) - 7 AS RunDate, CaseID, CaseStartDateTime AS EventDateTime, EventTypeDescription, CourtRoom
    FROM case_hearings
    SEMI JOIN (SELECT CAST(d AS DATE) + 7 AS Day FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) g(d)) days
        ON CAST(CaseStartDateTime AS DATE) = days.Day
    JOIN (SELECT EventTypeID AS CaseEventTypeID, EventTypeDescription FROM hearing_types) USING (CaseEventTypeID)
    JOIN court_sessions USING (EventID)
    LEFT JOIN rooms USING (CourtRoomCode)
), defendants AS (
    SELECT CaseID, CaseNumber, PartyID, CasePartyID FROM case_parties JOIN cases USING (CaseID) WHERE PartyID = FirstDefendantID
)
"""

REMINDER_BACKFILL_SQL = DUE_AND_DEFENDANTS_SQL + """
SELECT DISTINCT RunDate, CaseID, CasePartyID, CaseNumber, EventTypeDescription, EventDateTime, CourtRoom, PhoneType, PhoneNumber
FROM due JOIN defendants USING (CaseID)
JOIN (FROM party_phones WHERE PhoneType = 'CELL' OR PhoneType = 'MOBILE') USING (PartyID)
"""

UPCOMING_HEARING_REMINDERS_SQL = (
    "SELECT * EXCLUDE (RunDate) FROM ("
    + REMINDER_BACKFILL_SQL.replace("{first_day}", "{as_of}").replace("{last_day}", "{as_of}")
    + ") ORDER BY EventDateTime, CaseNumber"
)

# Valid textable numbers per party, shared by the cleaned-list statements.
TEXTABLE_NUMBERS_SQL = """
SELECT DISTINCT PartyID, '+1' || regexp_extract(
         regexp_replace(regexp_replace(PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', ''), '[^0-9]', '', 'g'),
         '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1) AS PhoneE164
FROM party_phones
WHERE upper(regexp_replace(regexp_replace(PhoneType, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
      IN ('CELL', 'MOBILE', 'CELL PHONE')
  AND regexp_extract(
         regexp_replace(regexp_replace(PhoneNumber, '(?i)\\s*(?:ext\\.?|x)\\s*([0-9]+)\\s*$', ''), '[^0-9]', '', 'g'),
         '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1) <> ''
"""

CLEAN_REMINDER_BACKFILL_SQL = DUE_AND_DEFENDANTS_SQL + """
SELECT DISTINCT RunDate, CaseID, CasePartyID, CaseNumber, EventTypeDescription, EventDateTime, CourtRoom, PhoneE164
FROM due JOIN defendants USING (CaseID)
JOIN (""" + TEXTABLE_NUMBERS_SQL + """) USING (PartyID)
"""

CLEAN_REMINDER_LIST_SQL = (
    "SELECT CaseID, CasePartyID, CaseNumber, EventTypeDescription, EventDateTime, CourtRoom, PhoneE164 FROM ("
    + CLEAN_REMINDER_BACKFILL_SQL.replace("{first_day}", "{as_of}").replace("{last_day}", "{as_of}")
    + ")"
)

DAILY_REMINDER_VOLUME_SQL = """
WITH lists AS (""" + CLEAN_REMINDER_BACKFILL_SQL + """),
days AS (SELECT CAST(d AS DATE) AS RunDate
         FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) g(d))
SELECT days.RunDate,
       count(lists.CaseID) AS MessageCount,
       count(DISTINCT lists.CaseID) AS CaseCount,
       count(DISTINCT lists.PhoneE164) AS NumberCount
FROM days LEFT JOIN lists ON lists.RunDate = days.RunDate
GROUP BY days.RunDate
"""
