"""Streaming jobs across restarts and reordering; stored tables round-trip exactly."""

import datetime as dt
import os
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketflow.operators import reminders
from docketflow.plans import loading, namespace, publishing, storage
from docketflow.schemas import COURT_TABLES, REMINDER_SCHEMA
from docketflow.sources.tables import load_tables, read_table
from tests.conftest import table_dir
from tests.oracle import assert_same, duck, norm_rows

AS_OF = "2026-03-02"


def _split_into_files(spark, df, folder, parts, order_col, reverse=False):
    """Write ``df`` as ``parts`` files, each a slice of ``order_col`` order (optionally reversed)."""
    ordered = df.withColumn("__slice", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    slices = range(1, parts + 1)
    for i, s in enumerate(reversed(slices) if reverse else slices):
        ordered.where(F.col("__slice") == s).drop("__slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


@pytest.mark.parametrize("fmt", storage.EXPORT_FORMATS)
def test_export_round_trip_keeps_every_value(spark, scratch, fmt):
    # Made-up reminder rows with the awkward values an export must keep.
    rows = [
        (1, 10, "CR-2026-000001", "Arraignment", dt.datetime(2026, 3, 9, 0, 0), None, "CELL", ""),
        (2, 11, " CR-2026-000002\t", 'Say "hi", ok', dt.datetime(2026, 3, 9, 8, 30, 0, 123456), "Room, 1A", "MOBILE", "  404-555-0101 ext. 12 "),
        (3, 12, "26CR000111", "Año\nnuevo", dt.datetime(1900, 1, 1, 0, 0), "", "CELL", "UNKNOWN"),
        (3, 12, "26CR000111", "Año\nnuevo", dt.datetime(1900, 1, 1, 0, 0), "", "CELL", "UNKNOWN"),
    ]
    df = spark.createDataFrame(rows, REMINDER_SCHEMA)
    out = f"{scratch}/out"
    storage.export_rows(df, out, fmt)
    storage.export_rows(df, out, fmt)
    back = storage.read_export(spark, out, fmt, REMINDER_SCHEMA)
    assert norm_rows(back.collect()) == norm_rows(rows)


def test_reminder_list_export_matches_reminders(spark):
    path = table_dir("sf0.01")
    for fmt in storage.EXPORT_FORMATS:
        got = storage.run_reminder_list_export(spark, path, as_of=AS_OF, fmt=fmt)
        assert_same(got, duck(path), reminders.UPCOMING_HEARING_REMINDERS_SQL.format(as_of=AS_OF))


def test_hearing_day_store_reads_only_its_days(spark, scratch):
    path = table_dir("sf0.01")
    store = f"{scratch}/days"
    storage.write_hearing_days(read_table(spark, path, "case_hearings"), store)
    storage.write_hearing_days(read_table(spark, path, "case_hearings"), store)
    got = storage.read_hearing_days(spark, store, "2026-03-09", "2026-03-15")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(HearingDate" in plan
    assert_same(got, duck(path), storage.HEARING_DAY_STORE_SQL.format(first_day="2026-03-09", last_day="2026-03-15"))
    days = [n for n in os.listdir(store) if n.startswith("HearingDate=")]
    assert "HearingDate=1900-01-01" in days or not read_table(spark, path, "case_hearings").where(
        F.to_date("CaseStartDateTime") == F.lit("1900-01-01").cast("date")
    ).count()


def test_merge_is_idempotent_and_whole(spark, scratch):
    schema, table = COURT_TABLES["case_hearings"].schema, f"{scratch}/v"
    base = [
        (1, 1, 1, 1, dt.datetime(2026, 1, 5, 9)),
        (2, 1, 1, 1, dt.datetime(2026, 1, 6, 9)),
        (3, 2, 1, 1, dt.datetime(2026, 1, 7, 9)),
        (4, 2, 1, 1, None),
    ]
    merge = lambda rows, batch_id: storage.merge_batch(spark.createDataFrame(rows, schema), table, batch_id, schema, "CaseEventID")
    assert merge(base, "initial")
    # Hearing 2 moves from Jan 6 to Jan 13, hearing 5 is new on Jan 7; the others stay.
    batch = [(2, 1, 1, 1, dt.datetime(2026, 1, 13, 9)), (5, 3, 1, 1, dt.datetime(2026, 1, 7, 10))]
    assert merge(batch, "b1")
    first = norm_rows(storage.read_merged(spark, table, schema, "CaseEventID").collect())
    assert first == norm_rows([base[0], batch[0], *base[2:], batch[1]])
    assert not merge(batch, "b1")
    assert norm_rows(storage.read_merged(spark, table, schema, "CaseEventID").collect()) == first


def test_append_batch_records_batches(spark, scratch):
    schema = COURT_TABLES["case_hearings"].schema
    rows = [(1, 1, 1, 1, dt.datetime(2026, 1, 5, 9)), (1, 1, 1, 1, dt.datetime(2026, 1, 5, 9))]
    df = spark.createDataFrame(rows, schema)
    assert storage.append_batch(df.select(*reversed(df.columns)), f"{scratch}/a", "b1", schema)
    assert not storage.append_batch(df, f"{scratch}/a", "b1", schema)
    assert storage.read_appended(spark, f"{scratch}/a", schema).count() == 2


def test_sql_namespace_runs_production_query(spark):
    path = table_dir("sf0.01")
    got = namespace.run_court_sql_namespace(spark, path, as_of=AS_OF)
    assert_same(got, duck(path), reminders.UPCOMING_HEARING_REMINDERS_SQL.format(as_of=AS_OF))
    lower = spark.sql("select count(*) from TBLCASE").first()[0]
    qualified = spark.sql("select count(*) from dbo.tblcase").first()[0]
    assert lower == qualified == read_table(spark, path, "cases").count()
    assert spark.sql("select dbo.FNGETLOOKUPDESCRIPTION('no-such-code', 'CourtRoom')").first()[0] is None


def test_court_tables_load_reports_counts_and_violations(spark, scratch):
    path = table_dir("odd")
    from docketflow.plans.loading import COURT_TABLES_LOAD_SQL

    got = loading.load_court_tables(spark, path, f"{scratch}/store")
    assert_same(got, duck(path), COURT_TABLES_LOAD_SQL)
    assert os.path.isdir(f"{scratch}/store/case_hearings_by_day")


def test_daily_run_publishes_once_and_resumes(spark, scratch):
    path = table_dir("sf0.01")
    t = load_tables(spark, path)
    store, queue = f"{scratch}/days", f"{scratch}/queue"
    storage.write_hearing_days(t.case_hearings, store)
    assert len(publishing.publish_reminders(t, store, queue, "2026-03-02", "2026-03-04")) == 3
    assert publishing.publish_reminders(t, store, queue, "2026-03-02", "2026-03-04") == []
    assert len(publishing.publish_reminders(t, store, queue, "2026-03-02", "2026-03-08")) == 4
    got = publishing.read_queue(spark, queue)
    assert_same(
        got, duck(path), reminders.CLEAN_REMINDER_BACKFILL_SQL.format(first_day="2026-03-02", last_day="2026-03-08")
    )
