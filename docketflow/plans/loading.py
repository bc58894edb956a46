"""Load the court tables into the store.

Steps: read every table with its declared schema; fill schema defaults for
columns an extract omits; audit the rows against the declared constraints
and save the findings (violations are reported, never fixed); write each
table unchanged; lay hearings out by day; register the stored tables for SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow.operators.audits import INTEGRITY_AUDIT_SQL, integrity_audit, violations_per_table
from docketflow.plans import namespace
from docketflow.plans.storage import write_hearing_days
from docketflow.schemas import COURT_TABLES
from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each absent defaulted column with its default; present columns stay as they are.

    Columns come out in the declared order.
    """
    spec = COURT_TABLES[table]
    for col, value in spec.defaults.items():
        if col not in df.columns:
            df = df.withColumn(col, F.lit(value))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an extract with the declared types of the columns it has, then fill defaults."""
    spec = COURT_TABLES[table]
    location = table_path(path, table)
    present = set(spark.read.parquet(location).columns)
    fields = [f for f in spec.schema.fields if f.name in present]
    return with_defaults(spark.read.schema(StructType(fields)).parquet(location), table)


def load_court_tables(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Load the eight tables from ``source`` into ``store``; one summary row per table."""
    tables = {name: read_extract(spark, source, name) for name in COURT_TABLES}
    audit = integrity_audit(tables)
    audit.write.mode("overwrite").parquet(f"{store}/_audit")
    findings = spark.read.parquet(f"{store}/_audit")

    read_counts, locations = [], {}
    for name, df in tables.items():
        locations[name] = f"{store}/{name}"
        df.write.mode("overwrite").parquet(locations[name])
        read_counts.append(df.agg(F.count(F.lit(1)).alias("RowsRead")).select(F.lit(name).alias("TableName"), "RowsRead"))
    write_hearing_days(spark.read.parquet(locations["case_hearings"]), f"{store}/case_hearings_by_day")
    namespace.register(spark, locations, database_dir=f"{store}/_catalog")

    written = reduce(
        DataFrame.unionByName,
        [
            spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("RowsWritten")).select(F.lit(n).alias("TableName"), "RowsWritten")
            for n, loc in locations.items()
        ],
    )
    return (
        reduce(DataFrame.unionByName, read_counts)
        .join(written, "TableName")
        .join(violations_per_table(findings), "TableName", "left")
        .select("TableName", "RowsRead", "RowsWritten", F.coalesce("Violations", F.lit(0)).cast("long").alias("Violations"))
    )


def run_court_tables_load(spark: SparkSession, path: str) -> DataFrame:
    return load_court_tables(spark, path, fresh_dir(spark, "court-store"))


COURT_TABLES_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS TableName, (SELECT count(*) FROM {n}) AS RowsRead, (SELECT count(*) FROM {n}) AS RowsWritten, "
    f"coalesce((SELECT sum(RowCount) FROM ({INTEGRITY_AUDIT_SQL}) WHERE TableName = '{n}'), 0) AS Violations"
    for n in COURT_TABLES
)
