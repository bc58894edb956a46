"""Stored tables: the hearing-day store, exports, appends and merges.

* ``write_hearing_days`` lays hearings out by HearingDate so a reminder run
  reads only its days (partition pruning); rewriting replaces only the days
  present in the input (dynamic partition overwrite).
* ``export_rows`` saves a result as Parquet, JSON lines or CSV so that reading
  it back with the declared schema gives the same rows: '' stays distinct from
  NULL, white space and quotes survive, and zoneless times do not shift.
* ``append_batch`` appends a batch by column name into its own folder, named
  by batch id, so a rerun replaces rather than duplicates it.
* ``merge_batch`` adds changed and new rows as a numbered batch, and
  ``read_merged`` takes each key's row from the latest finished batch, so
  readers see a batch wholly or not at all.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.functions.timeutil import as_date
from docketflow.operators.reminders import upcoming_hearing_reminders
from docketflow.schemas import COURT_TABLES, REMINDER_SCHEMA
from docketflow.session import fresh_dir
from docketflow.sources import fs
from docketflow.sources.tables import load_tables, read_table

# Hearings that one task sorts and writes, at about 130 bytes each.
HEARINGS_PER_TASK = 1_000_000
HEARING_STORE_SCHEMA = T.StructType(COURT_TABLES["case_hearings"].schema.fields + [T.StructField("HearingDate", T.DateType())])


# ---------------------------------------------------------------------------
# Hearing-day store.


def clear_days(spark: SparkSession, folder: str, column: str, days: list[dt.date], schema: T.StructType) -> None:
    """Leave the given days of a table partitioned by ``column`` without rows, where they have any."""
    stored = set(fs.list_names(spark, folder))
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for day in days:
        if f"{column}={day.isoformat()}" in stored:
            empty.write.mode("overwrite").parquet(f"{folder}/{column}={day.isoformat()}")


def write_hearing_days(
    hearings: DataFrame, store_dir: str, partitions: int | None = None, covers: tuple[dt.date | str, dt.date | str] | None = None
) -> None:
    """Write hearings partitioned by the calendar date of CaseStartDateTime.

    Rows are range-partitioned on (HearingDate, CaseEventID) first, so each
    task writes a few large files for consecutive days instead of one small
    file per day, and a busy day spreads over several tasks. ``covers`` names the
    first and last day that ``hearings`` is complete for: stored days among them
    that have no hearing now are emptied, so a moved hearing leaves no old copy.
    """
    spark = hearings.sparkSession
    if covers:
        first, last = map(as_date, covers)
        held = {r[0] for r in hearings.select(F.to_date("CaseStartDateTime")).distinct().collect()}
        days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
        clear_days(spark, store_dir, "HearingDate", [d for d in days if d not in held], HEARING_STORE_SCHEMA)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(hearings.count() / HEARINGS_PER_TASK))
    (
        hearings.withColumn("HearingDate", F.to_date("CaseStartDateTime"))
        .repartitionByRange(n, "HearingDate", "CaseEventID")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("HearingDate")
        .parquet(store_dir)
    )


def read_hearing_days(spark: SparkSession, store_dir: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Hearings with HearingDate in [first_day, last_day]; only those day folders are read."""
    first, last = as_date(first_day), as_date(last_day)
    d = F.col("HearingDate")
    return spark.read.schema(HEARING_STORE_SCHEMA).parquet(store_dir).where(
        (d >= F.lit(first.isoformat()).cast("date")) & (d <= F.lit(last.isoformat()).cast("date"))
    )


def run_hearing_day_store(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    store = fresh_dir(spark, "hearing-days")
    write_hearing_days(read_table(spark, path, "case_hearings"), store)
    return read_hearing_days(spark, store, first_day, last_day)


# ---------------------------------------------------------------------------
# Exports that read back exactly.

# Marker written for NULL in delimited text; '' is written as a quoted empty field.
CSV_NULL_MARKER = "\\N"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
EXPORT_FORMATS = ("parquet", "json", "csv")


def _texts(schema: T.StructType, change: Callable[[Column], Column]) -> list[Column]:
    """All columns, the text ones changed."""
    return [change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]


def export_rows(df: DataFrame, out_dir: str, fmt: str) -> None:
    """Write ``df`` to ``out_dir`` (replacing its contents) as parquet, json or csv."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(out_dir)
    elif fmt == "json":
        writer.option("ignoreNullFields", "true").option("timestampNTZFormat", _CSV_OPTIONS["timestampNTZFormat"]).json(out_dir)
    else:
        # A text that looks like the marker gets one more backslash, which reading takes off again.
        df = df.select(*_texts(df.schema, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)))
        df.write.mode("overwrite").options(**{k: v for k, v in _CSV_OPTIONS.items() if k != "emptyValue"}).option("emptyValue", '""').csv(out_dir)


def read_export(spark: SparkSession, out_dir: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(out_dir)
    if fmt == "json":
        return reader.option("timestampNTZFormat", _CSV_OPTIONS["timestampNTZFormat"]).json(out_dir)
    rows = reader.options(**_CSV_OPTIONS).csv(out_dir)
    return rows.select(*_texts(schema, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c)))


def run_reminder_list_export(spark: SparkSession, path: str, as_of: dt.date | str | None = None, fmt: str = "csv") -> DataFrame:
    out = fresh_dir(spark, f"reminders-{fmt}")
    export_rows(upcoming_hearing_reminders(load_tables(spark, path), as_of, ordered=False), out, fmt)
    return read_export(spark, out, fmt, REMINDER_SCHEMA)


# ---------------------------------------------------------------------------
# Appends recorded by batch.


def append_batch(df: DataFrame, table_dir: str, batch_id: str, schema: T.StructType) -> bool:
    """Append ``df`` to the table by column name, once per ``batch_id``.

    Returns False (and writes nothing) when the batch is already stored.
    """
    spark = df.sparkSession
    target = f"{table_dir}/batch={batch_id}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        return False
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    rows.write.mode("overwrite").parquet(target)
    return True


def _finished_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the batches that were written to the end."""
    names = sorted(n for n in fs.list_names(spark, table_dir) if n.startswith("batch="))
    return [f"{table_dir}/{n}" for n in names if fs.exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished batches."""
    batches = _finished_batches(spark, table_dir)
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Merges: the latest batch that holds a key has its row.


def merge_batch(df: DataFrame, table_dir: str, batch_id: str, schema: T.StructType, key: str) -> bool:
    """Add new rows and new versions of rows to a merged table, once per ``batch_id``.

    Batches are numbered in the order they are added. Within a batch, one row per key survives (the
    greatest, so a rerun gives the same). Returns False if the batch is already merged. One job at a time may merge.
    """
    spark = df.sparkSession
    names = [n for n in fs.list_names(spark, table_dir) if n.startswith("batch=")]
    name = quote(batch_id, safe="")
    if any(folder.rpartition("/")[2].partition(".")[2] == name for folder in _finished_batches(spark, table_dir)):
        return False
    number = max((int(n[len("batch="):].partition(".")[0]) for n in names), default=0) + 1
    others = [f.name for f in schema.fields if f.name != key]
    latest = df.groupBy(key).agg(F.max(F.struct(*others)).alias("row"))
    latest.select(*[F.col(f.name if f.name == key else f"row.{f.name}").cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(
        f"{table_dir}/batch={number:08d}.{name}"
    )
    return True


def read_merged(spark: SparkSession, table_dir: str, schema: T.StructType, key: str) -> DataFrame:
    """The merged table: for each key its row in the latest finished batch."""
    batches = _finished_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).option("basePath", table_dir).parquet(*batches)
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[f.name for f in schema.fields]), "batch").alias("row"))
    return latest.select("row.*")


HEARING_DAY_STORE_SQL = """
SELECT CaseEventID, CaseID, EventID, CaseEventTypeID, CaseStartDateTime, CAST(CaseStartDateTime AS DATE) AS HearingDate
FROM case_hearings
WHERE CAST(CaseStartDateTime AS DATE) BETWEEN DATE '{first_day}' AND DATE '{last_day}'
"""
