"""The scheduled daily reminder run: build the cleaned list and publish it to a queue.

The queue is a folder partitioned by RunDate. A run builds the lists of all
pending run dates in one distributed pass over the hearing-day store (only
the days it needs are read) and replaces those dates' partitions (dynamic
partition overwrite). Before it touches a date it marks the date as started, and
afterwards as finished. Marks are numbered and never removed: a date is finished if its latest start
was finished, so a run that stops at any point is made up for by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketflow.functions.timeutil import as_date
from docketflow.operators.reminders import LEAD_DAYS, clean_reminder_backfill
from docketflow.plans.storage import clear_days, read_hearing_days, write_hearing_days
from docketflow.schemas import CLEAN_REMINDER_COLUMNS
from docketflow.session import fresh_dir
from docketflow.sources import fs
from docketflow.sources.tables import Tables, load_tables, read_table
from docketflow.streaming.jobs import QUEUE_SCHEMA


def _attempts(spark: SparkSession, queue_dir: str) -> dict[dt.date, tuple[int, bool]]:
    """Per run date, the number of its latest attempt and whether that was finished."""
    latest: dict[dt.date, tuple[int, bool]] = {}
    for name in fs.list_names(spark, f"{queue_dir}/_runs"):
        date, number, state = name.split(".", 2)
        if state in ("started", "finished"):
            day = dt.date.fromisoformat(date)
            latest[day] = max(latest.get(day, (0, False)), (int(number), state == "finished"))
    return latest


def finished_dates(spark: SparkSession, queue_dir: str) -> set[dt.date]:
    return {day for day, (_, finished) in _attempts(spark, queue_dir).items() if finished}


def publish_reminders(
    t: Tables, store_dir: str, queue_dir: str, first_day: dt.date | str, last_day: dt.date | str, rerun: bool = False
) -> list[dt.date]:
    """Publish the cleaned lists of every unfinished run date in the range; returns the dates run.

    ``rerun`` also replaces the lists of finished dates. A date whose list is empty now
    keeps no rows of an earlier run.
    """
    spark = t.spark
    first, last = as_date(first_day), as_date(last_day)
    attempts = _attempts(spark, queue_dir)
    pending = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pending = [d for d in pending if rerun or not attempts.get(d, (0, False))[1]]
    if not pending:
        return []

    def mark(state: str) -> None:
        for d in pending:
            fs.write_text(spark, f"{queue_dir}/_runs/{d.isoformat()}.{attempts.get(d, (0, False))[0] + 1:06d}.{state}", "")

    mark("started")
    lo, hi = min(pending), max(pending)
    hearings = read_hearing_days(
        spark, store_dir, lo + dt.timedelta(days=LEAD_DAYS), hi + dt.timedelta(days=LEAD_DAYS)
    ).drop("HearingDate")
    lists = clean_reminder_backfill(t.with_table("case_hearings", hearings), lo, hi).where(
        F.col("RunDate").isin([d.isoformat() for d in pending])
    )
    counted = Observation()
    counts = [F.count_if(F.col("RunDate") == F.lit(d)).alias(d.isoformat()) for d in pending]
    (
        lists.select(*CLEAN_REMINDER_COLUMNS, "RunDate")
        .observe(counted, *counts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("RunDate")
        .parquet(queue_dir)
    )
    clear_days(spark, queue_dir, "RunDate", [d for d in pending if not counted.get[d.isoformat()]], StructType.fromDDL(QUEUE_SCHEMA))
    mark("finished")
    return pending


def read_queue(spark: SparkSession, queue_dir: str) -> DataFrame:
    if not any(n.startswith("RunDate=") for n in fs.list_names(spark, queue_dir)):
        return spark.createDataFrame([], QUEUE_SCHEMA).select("RunDate", *CLEAN_REMINDER_COLUMNS)
    return spark.read.schema(QUEUE_SCHEMA).parquet(queue_dir).select("RunDate", *CLEAN_REMINDER_COLUMNS)


def run_daily_reminder_run(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    work = fresh_dir(spark, "daily-run")
    store, queue = f"{work}/hearing-days", f"{work}/queue"
    write_hearing_days(read_table(spark, path, "case_hearings"), store)
    publish_reminders(load_tables(spark, path), store, queue, first_day, last_day)
    return read_queue(spark, queue)
