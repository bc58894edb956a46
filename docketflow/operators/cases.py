"""Case-number normalisation and related-case grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.text import trim_ws
from docketflow.operators.graph import connected_components, with_component_sizes
from docketflow.sources.tables import read_table

# Standard case number: CR, four-digit year, six-digit sequence.
STANDARD_CASE_NUMBER = r"^CR-[0-9]{4}-[0-9]{6}\z"
# Legacy case number: two-digit year, CR, six-digit sequence.
LEGACY_CASE_NUMBER = r"^([0-9]{2})CR([0-9]{6})\z"
# Two-digit legacy years up to this value belong to the 2000s, later ones to the 1900s.
LEGACY_CENTURY_PIVOT = 69
# Connection types that make a party a defendant on a case.
DEFENDANT_ROLES = ("DEFENDANT", "CO-DEFENDANT")


def normalize_case_numbers(cases: DataFrame) -> DataFrame:
    """CaseID, the standard-form number, the original format, and whether it collides.

    Collisions are found by counting each cleaned number with a partially
    aggregated group-by and joining back only the (rare) repeated numbers,
    rather than a window that would put a common value in one task.
    """
    raw = F.col("CaseNumber")
    trimmed = trim_ws(raw)
    yy = F.regexp_extract(trimmed, LEGACY_CASE_NUMBER, 1)
    seq = F.regexp_extract(trimmed, LEGACY_CASE_NUMBER, 2)
    century = F.when(yy.cast("int") <= LEGACY_CENTURY_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    fmt = (
        F.when(raw.rlike(STANDARD_CASE_NUMBER), F.lit("standard"))
        .when(trimmed.rlike(STANDARD_CASE_NUMBER), F.lit("padded"))
        .when(trimmed.rlike(LEGACY_CASE_NUMBER), F.lit("legacy"))
        .otherwise(F.lit("unknown"))
    )
    clean = F.when(fmt == "legacy", F.concat(F.lit("CR-"), century, yy, F.lit("-"), seq)).otherwise(trimmed)
    df = cases.select("CaseID", clean.alias("CaseNumberClean"), fmt.alias("NumberFormat"))
    repeated = (
        df.where(F.col("CaseNumberClean").isNotNull())
        .groupBy("CaseNumberClean")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("CaseNumberClean", F.lit(True).alias("Collision"))
    )
    return df.join(repeated, "CaseNumberClean", "left").select(
        "CaseID", "CaseNumberClean", "NumberFormat", F.coalesce("Collision", F.lit(False)).alias("Collision")
    )


def case_link_components(cases: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of cases connected through shared defendants, directly or by chains."""
    case_ids = cases.select(F.col("CaseID").alias("node"))
    first = cases.select(F.col("CaseID").alias("node"), F.col("FirstDefendantID").alias("hub"))
    others = (
        links.where(F.upper(trim_ws("ConnectionType")).isin(*DEFENDANT_ROLES))
        .join(cases.select("CaseID"), "CaseID", "left_semi")
        .select(F.col("CaseID").alias("node"), F.col("PartyID").alias("hub"))
    )
    labels = with_component_sizes(connected_components(case_ids, first.unionByName(others)))
    return cases.select("CaseID").join(
        labels.select(F.col("node").alias("CaseID"), F.col("component").alias("ComponentID"), F.col("size").alias("ComponentSize")),
        "CaseID",
    )


def run_normalize_case_numbers(spark: SparkSession, path: str) -> DataFrame:
    return normalize_case_numbers(read_table(spark, path, "cases"))


def run_case_link_components(spark: SparkSession, path: str) -> DataFrame:
    return case_link_components(read_table(spark, path, "cases"), read_table(spark, path, "case_parties"))


NORMALIZE_CASE_NUMBERS_SQL = """
WITH t AS (
  SELECT CaseID, CaseNumber, regexp_replace(CaseNumber, '^\\s+|\\s+$', '', 'g') AS tr FROM cases),
f AS (
  SELECT CaseID, tr,
         CASE WHEN regexp_full_match(CaseNumber, 'CR-[0-9]{{4}}-[0-9]{{6}}') THEN 'standard'
              WHEN regexp_full_match(tr, 'CR-[0-9]{{4}}-[0-9]{{6}}') THEN 'padded'
              WHEN regexp_full_match(tr, '[0-9]{{2}}CR[0-9]{{6}}') THEN 'legacy'
              ELSE 'unknown' END AS NumberFormat
  FROM t),
c AS (
  SELECT CaseID, NumberFormat,
         CASE WHEN NumberFormat = 'legacy'
              THEN 'CR-' || CASE WHEN CAST(substr(tr, 1, 2) AS INTEGER) <= 69 THEN '20' ELSE '19' END
                   || substr(tr, 1, 2) || '-' || substr(tr, 5, 6)
              ELSE tr END AS CaseNumberClean
  FROM f)
SELECT CaseID, CaseNumberClean, NumberFormat,
       coalesce(CaseNumberClean IN (SELECT CaseNumberClean FROM c WHERE CaseNumberClean IS NOT NULL
                                    GROUP BY 1 HAVING count(*) > 1), false) AS Collision
FROM c
"""
