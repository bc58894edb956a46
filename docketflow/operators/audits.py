"""Integrity audits of the court tables.

The case database rejects bad writes; an extract does not. These jobs report
the declared constraints an extract breaks, without fixing anything:
NULLs in required columns, repeated primary or unique keys, and foreign keys
naming no parent row.

Each check is one aggregation per table. Key checks group by the key; as nearly every
row has its own, large tables are dealt out in parts of bounded size. Foreign-key checks group a parent's
keys together with all values that name them, so nothing is joined. Rows of large tables are dealt out
by their own key first: a task then holds few values, and a value that many rows name is counted by many tasks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.functions.text import trim_ws
from docketflow.schemas import COURT_TABLES
from docketflow.sources.tables import court_tables

# Unique keys that one task holds, at about 200 bytes each.
KEYS_PER_TASK = 1_000_000
INTEGRITY_SCHEMA = "TableName string, Rule string, Columns string, KeyValue string, RowCount bigint"


def _union_all(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, ColumnName, NullCount)`` for required columns holding NULLs."""
    frames = []
    for name, df in tables.items():
        spec = COURT_TABLES[name]
        cols = [c for c in spec.required if c in df.columns]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "ColumnName", "NullCount")
        frames.append(
            long.where(F.col("NullCount") > 0).select(F.lit(name).alias("TableName"), "ColumnName", "NullCount")
        )
    spark = next(iter(tables.values())).sparkSession
    return _union_all(frames, spark, "TableName string, ColumnName string, NullCount bigint")


def _key_text(cols: tuple[str, ...]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _parts(df: DataFrame) -> int:
    return math.ceil(df.count() / KEYS_PER_TASK)


def _dealt_out(rows: DataFrame, parts: int, *cols: str) -> DataFrame:
    """The rows of a large table in ``parts`` partitions by ``cols``; those of a small one as they are."""
    # A stated number of partitions stays, where adaptive execution would merge small ones.
    return rows.repartition(parts, *cols) if parts > 1 else rows


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, Columns, KeyValue, RowCount)`` per key value held twice or more.

    Values compare exactly; keys with a NULL part are not checked.
    """
    frames = []
    for name, df in tables.items():
        parts = _parts(df)
        for key in COURT_TABLES[name].keys:
            counts = _dealt_out(df.dropna(subset=list(key)), parts, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("RowCount"))
            frames.append(
                counts.where(F.col("RowCount") > 1).select(
                    F.lit(name).alias("TableName"),
                    F.lit(",".join(key)).alias("Columns"),
                    _key_text(key).alias("KeyValue"),
                    "RowCount",
                )
            )
    spark = next(iter(tables.values())).sparkSession
    return _union_all(frames, spark, "TableName string, Columns string, KeyValue string, RowCount bigint")


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(TableName, ColumnName, OrphanValue, RowCount)`` per non-NULL child value with no parent.

    All foreign keys that name one parent (three point at parties) are counted in one
    group-by with the parent's own keys, so a task holds each value once, not each child row.
    """
    parts = {name: _parts(df) for name, df in tables.items()}
    children: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for name in tables:
        for col, parent, parent_col in COURT_TABLES[name].foreign_keys:
            if parent in tables:
                children.setdefault((parent, parent_col), []).append((name, col))
    frames = []
    for parent, columns in children.items():
        values = [
            _dealt_out(tables[name].where(F.col(col).isNotNull()), parts[name], *{COURT_TABLES[name].key_column: 0, col: 0})
            .select(F.col(col).cast("long").alias("OrphanValue"), F.lit(i).alias("source"))
            for i, (name, col) in enumerate([parent, *columns])
        ]
        counts = reduce(DataFrame.unionByName, values).groupBy("OrphanValue").agg(
            *[F.count_if(F.col("source") == i).alias(f"rows_{i}") for i in range(len(values))]
        )
        per_column = F.array(*[
            F.struct(F.lit(name).alias("TableName"), F.lit(col).alias("ColumnName"), F.col(f"rows_{i}").alias("RowCount"))
            for i, (name, col) in enumerate(columns, 1)
        ])
        orphans = counts.where(F.col("rows_0") == 0).select("OrphanValue", F.inline(per_column)).where(F.col("RowCount") > 0)
        frames.append(orphans.select("TableName", "ColumnName", "OrphanValue", "RowCount"))
    spark = next(iter(tables.values())).sparkSession
    return _union_all(frames, spark, "TableName string, ColumnName string, OrphanValue bigint, RowCount bigint")


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All constraint violations in one table of (TableName, Rule, Columns, KeyValue, RowCount)."""
    nn = null_counts(tables).select(
        "TableName",
        F.lit("not_null").alias("Rule"),
        F.col("ColumnName").alias("Columns"),
        F.lit(None).cast("string").alias("KeyValue"),
        F.col("NullCount").alias("RowCount"),
    )
    uq = repeated_keys(tables).select("TableName", F.lit("unique").alias("Rule"), "Columns", "KeyValue", "RowCount")
    fk = orphan_keys(tables).select(
        "TableName",
        F.lit("foreign_key").alias("Rule"),
        F.col("ColumnName").alias("Columns"),
        F.col("OrphanValue").cast("string").alias("KeyValue"),
        "RowCount",
    )
    return nn.unionByName(uq).unionByName(fk)


def violations_per_table(audit: DataFrame) -> DataFrame:
    """Total offending rows per table in an integrity audit."""
    return audit.groupBy("TableName").agg(F.sum("RowCount").cast("long").alias("Violations"))


# White space that profiling trims: space, tab, newline, carriage return.
_PROFILE_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, NULLs, blank strings and space-padded strings.

    One aggregation pass per table computes every column's counts at once.
    """
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            cols.append(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
            if isinstance(f.dataType, T.StringType):
                stripped = F.regexp_replace(c, _PROFILE_WS, "")
                aggs.append(F.count_if(stripped == "").alias(f"{f.name}__blank"))
                aggs.append(F.count_if((stripped != "") & (stripped != c)).alias(f"{f.name}__padded"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"{f.name}__blank"))
                aggs.append(F.lit(0).cast("long").alias(f"{f.name}__padded"))
        row = df.agg(*aggs)
        per_col = row.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("ColumnName"),
                            F.col(f"{c}__null").alias("NullCount"),
                            F.col(f"{c}__blank").alias("BlankCount"),
                            F.col(f"{c}__padded").alias("PaddedCount"),
                        )
                        for c in cols
                    ]
                )
            ).alias("p"),
            F.col("__rows").alias("RowCount"),
        )
        frames.append(
            per_col.select(
                F.lit(name).alias("TableName"),
                "p.ColumnName",
                "RowCount",
                "p.NullCount",
                "p.BlankCount",
                "p.PaddedCount",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def unmapped_room_codes(sessions: DataFrame, lookup: DataFrame, hearings: DataFrame) -> DataFrame:
    """Session room codes with no exact CourtRoom lookup row, with affected sessions and hearings."""
    rooms = lookup.where(F.col("LookupType") == "CourtRoom").select(F.col("LookupCode").alias("CourtRoomCode")).distinct()
    unmapped = sessions.where(F.col("CourtRoomCode").isNotNull()).join(rooms, "CourtRoomCode", "left_anti")
    per_session = hearings.groupBy("EventID").agg(F.count(F.lit(1)).alias("n"))
    return (
        unmapped.select("CourtRoomCode", "EventID")
        .join(per_session, "EventID", "left")
        .groupBy("CourtRoomCode")
        .agg(
            F.count(F.lit(1)).alias("SessionCount"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("HearingCount"),
        )
    )


# Tables whose first column is an integer surrogate key.
NUMBERED_TABLES = ["hearing_types", "parties", "cases", "case_parties", "party_phones", "court_sessions", "case_hearings"]


def max_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Highest key per numbered table; NULL for an empty table."""
    frames = []
    for name in NUMBERED_TABLES:
        key = COURT_TABLES[name].key_column
        frames.append(
            tables[name].agg(F.max(key).cast("long").alias("MaxKey")).select(
                F.lit(name).alias("TableName"), F.lit(key).alias("KeyColumn"), "MaxKey"
            )
        )
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    return integrity_audit(court_tables(spark, path))


def run_audit_not_null(spark: SparkSession, path: str) -> DataFrame:
    return null_counts(court_tables(spark, path))


def run_audit_unique(spark: SparkSession, path: str) -> DataFrame:
    return repeated_keys(court_tables(spark, path))


def run_audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return orphan_keys(court_tables(spark, path))


def run_missing_value_profile(spark: SparkSession, path: str) -> DataFrame:
    return missing_value_profile(court_tables(spark, path))


def run_unmapped_room_codes(spark: SparkSession, path: str) -> DataFrame:
    t = court_tables(spark, path)
    return unmapped_room_codes(t["court_sessions"], t["lookup_codes"], t["case_hearings"])


def run_max_keys(spark: SparkSession, path: str) -> DataFrame:
    return max_keys(court_tables(spark, path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The per-constraint statements are assembled from the
# same declared constraints as the jobs, one SELECT per rule.


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{name}' AS TableName, '{c}' AS ColumnName, count(*) AS NullCount FROM {name} WHERE {c} IS NULL HAVING count(*) > 0"
        for name, spec in COURT_TABLES.items()
        for c in spec.required
    ]
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for name, spec in COURT_TABLES.items():
        for key in spec.keys:
            text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
            cond = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{name}' AS TableName, '{','.join(key)}' AS Columns, {text} AS KeyValue, count(*) AS RowCount "
                f"FROM {name} WHERE {cond} GROUP BY {', '.join(key)} HAVING count(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for name, spec in COURT_TABLES.items():
        for col, parent, pcol in spec.foreign_keys:
            parts.append(
                f"SELECT '{name}' AS TableName, '{col}' AS ColumnName, {col} AS OrphanValue, count(*) AS RowCount "
                f"FROM {name} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
                f"GROUP BY {col}"
            )
    return "\nUNION ALL\n".join(parts)


AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_UNIQUE_SQL = _unique_sql()
AUDIT_FOREIGN_KEYS_SQL = _foreign_key_sql()

INTEGRITY_AUDIT_SQL = f"""
SELECT TableName, 'not_null' AS Rule, ColumnName AS Columns, CAST(NULL AS VARCHAR) AS KeyValue, NullCount AS RowCount
FROM ({AUDIT_NOT_NULL_SQL})
UNION ALL
SELECT TableName, 'unique' AS Rule, Columns, KeyValue, RowCount FROM ({AUDIT_UNIQUE_SQL})
UNION ALL
SELECT TableName, 'foreign_key' AS Rule, ColumnName AS Columns, CAST(OrphanValue AS VARCHAR) AS KeyValue, RowCount
FROM ({AUDIT_FOREIGN_KEYS_SQL})
"""


def _profile_sql() -> str:
    parts = []
    for name, spec in COURT_TABLES.items():
        for f in spec.schema.fields:
            if isinstance(f.dataType, T.StringType):
                s = f"regexp_replace({f.name}, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')"
                blank = f"count(*) FILTER (WHERE {s} = '')"
                padded = f"count(*) FILTER (WHERE {s} <> '' AND {s} <> {f.name})"
            else:
                blank = padded = "0"
            parts.append(
                f"SELECT '{name}' AS TableName, '{f.name}' AS ColumnName, count(*) AS RowCount, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS NullCount, {blank} AS BlankCount, {padded} AS PaddedCount FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _profile_sql()

UNMAPPED_ROOM_CODES_SQL = """
SELECT s.CourtRoomCode, count(*) AS SessionCount, coalesce(sum(h.n), 0) AS HearingCount
FROM court_sessions s
LEFT JOIN (SELECT EventID, count(*) AS n FROM case_hearings GROUP BY EventID) h ON h.EventID = s.EventID
WHERE s.CourtRoomCode IS NOT NULL
  AND s.CourtRoomCode NOT IN (SELECT LookupCode FROM lookup_codes WHERE LookupType = 'CourtRoom')
GROUP BY s.CourtRoomCode
"""

MAX_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS TableName, '{COURT_TABLES[n].key_column}' AS KeyColumn, max({COURT_TABLES[n].key_column}) AS MaxKey FROM {n}"
    for n in NUMBERED_TABLES
)
