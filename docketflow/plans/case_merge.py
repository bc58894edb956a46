"""Merge cases that were entered twice, under an old and a new form of their number.

Cases with one first defendant and one case number, in standard form, are the same
case. The earliest entry is kept, and so is the earliest of hearings that then
coincide; people, outcomes and messages move to what is kept. No row that records an
event is lost, and merging the merged tables changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.cases import normalize_case_numbers
from docketflow.session import fresh_dir
from docketflow.sources.tables import Tables, load_tables

_SAME_HEARING = ["KeptCaseID", "EventID", "CaseEventTypeID", "CaseStartDateTime"]


def kept_cases(cases: DataFrame) -> DataFrame:
    """``CaseID`` and ``KeptCaseID`` of each case. A blank number or an unknown defendant matches no other case."""
    numbers = normalize_case_numbers(cases).where("CaseNumberClean <> ''").select("CaseID", "CaseNumberClean")
    same = ["FirstDefendantID", "CaseNumberClean"]
    known = cases.select("CaseID", "FirstDefendantID").join(numbers, "CaseID")
    first = known.groupBy(*same).agg(F.min("CaseID").alias("KeptCaseID"))
    moved = known.join(first, same).where("CaseID > KeptCaseID").select("CaseID", "KeptCaseID").distinct()
    return cases.select("CaseID").distinct().join(moved, "CaseID", "left").select("CaseID", F.coalesce("KeptCaseID", "CaseID").alias("KeptCaseID"))


def kept_hearings(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """Each hearing's ``CaseEventID`` and ``CaseID``, and the ``KeptCaseEventID`` and ``KeptCaseID`` that replace them.

    ``cases`` is the result of ``kept_cases``. A hearing of a case that is not among them keeps its case.
    """
    placed = hearings.join(cases, "CaseID", "left").withColumn("KeptCaseID", F.coalesce("KeptCaseID", "CaseID"))
    repeated = placed.groupBy(*_SAME_HEARING).agg(F.min("CaseEventID").alias("KeptCaseEventID"), F.count(F.lit(1)).alias("n")).where("n > 1")
    every, first = placed.alias("every"), repeated.alias("first")
    equal = reduce(lambda a, b: a & b, (F.col(f"every.{c}").eqNullSafe(F.col(f"first.{c}")) for c in _SAME_HEARING))
    return every.join(first, equal, "left").select("CaseEventID", "CaseID", F.coalesce("KeptCaseEventID", "CaseEventID").alias("KeptCaseEventID"), "every.KeptCaseID")


def write_merged_cases(t: Tables, folder: str) -> DataFrame:
    """Write the merged tables as ``<table>.parquet`` into ``folder`` and return the stored ids of ``kept_hearings``.

    The tables are cases, case_hearings, case_parties (a person's earliest entry in each
    case), hearing_outcomes and sent_messages. The ids are stored first, as
    ``kept_cases`` and ``kept_hearings``. Running again after a stop replaces them all.
    """
    spark = t.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    cases = stored(kept_cases(t.cases), "kept_cases")
    hearings = stored(kept_hearings(t.case_hearings, cases), "kept_hearings")
    people = t.case_parties.join(cases, "CaseID", "left").withColumn("CaseID", F.coalesce("KeptCaseID", "CaseID")).select(t.case_parties.columns)
    unnamed = F.when(F.col("PartyID").isNull(), F.col("CasePartyID"))  # entries without a person are not known to be one
    once = people.groupBy("CaseID", "PartyID", unnamed.alias("unnamed")).agg(F.min_by(F.struct(*people.columns), "CasePartyID").alias("first"))
    moved = hearings.select("CaseEventID", "KeptCaseEventID").where("CaseEventID <> KeptCaseEventID").distinct()
    gone = cases.where("CaseID <> KeptCaseID")
    new_case = hearings.where("CaseEventID = KeptCaseEventID").select("CaseEventID", "KeptCaseID").distinct()

    def follow(events: DataFrame) -> DataFrame:
        kept = events.join(moved, "CaseEventID", "left").withColumn("CaseEventID", F.coalesce("KeptCaseEventID", "CaseEventID"))
        return kept.select(events.columns)

    merged = {
        "cases": t.cases.join(gone, "CaseID", "left_anti").select(t.cases.columns),
        "case_hearings": t.case_hearings.join(new_case, "CaseEventID").withColumn("CaseID", F.col("KeptCaseID")).select(t.case_hearings.columns),
        "case_parties": once.select("first.*"),
        "hearing_outcomes": follow(t.hearing_outcomes),
        "sent_messages": follow(t.sent_messages),
    }
    for name, table in merged.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return hearings


def run_reentered_case_merge(spark: SparkSession, path: str) -> DataFrame:
    """Merge the cases of ``path`` into a new folder; returns what became of each hearing."""
    return write_merged_cases(load_tables(spark, path), fresh_dir(spark, "merged-cases"))


# Reference SQL (DuckDB) of what became of each hearing.
REENTERED_CASE_MERGE_SQL = """
WITH numbers AS (
    SELECT CaseID, FirstDefendantID, regexp_replace(CaseNumber, '^\\s+|\\s+$', '', 'g') AS Number FROM cases
), clean AS (
    SELECT CaseID, FirstDefendantID, CASE WHEN regexp_full_match(Number, '[0-9]{2}CR[0-9]{6}')
        THEN 'CR-' || if(CAST(left(Number, 2) AS INT) <= 69, '20', '19') || left(Number, 2) || '-' || right(Number, 6) ELSE Number END AS Clean FROM numbers
), kept AS (
    SELECT CaseID, CASE WHEN Clean <> '' AND FirstDefendantID IS NOT NULL THEN min(CaseID) OVER (PARTITION BY FirstDefendantID, Clean) ELSE CaseID END AS KeptCaseID FROM clean
), placed AS (SELECT h.*, coalesce(k.KeptCaseID, h.CaseID) AS KeptCaseID FROM case_hearings h LEFT JOIN kept k USING (CaseID))
SELECT CaseEventID, CaseID, min(CaseEventID) OVER (PARTITION BY KeptCaseID, EventID, CaseEventTypeID, CaseStartDateTime) AS KeptCaseEventID, KeptCaseID FROM placed
"""
