"""Stored tables after interruptions, reruns and moved rows; webhook bodies and texts that are out of the ordinary."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docketflow.operators import cases, requests
from docketflow.plans import publishing, storage
from docketflow.schemas import COURT_TABLES
from docketflow.sources import fs
from docketflow.sources.tables import load_tables
from tests.conftest import table_dir

HEARINGS = COURT_TABLES["case_hearings"].schema


def hearings(spark, *rows):
    return spark.createDataFrame([(k, 1, 1, 1, dt.datetime(2031, 5, day, 9)) for k, day in rows], HEARINGS)


def days(df):
    return sorted((r["CaseEventID"], r["CaseStartDateTime"].day) for r in df.collect())


def merge(spark, table, rows, batch_id):
    return storage.merge_batch(hearings(spark, *rows), table, batch_id, HEARINGS, "CaseEventID")


def merged(spark, table):
    return days(storage.read_merged(spark, table, HEARINGS, "CaseEventID"))


def test_an_interrupted_merge_leaves_the_old_table(spark, scratch):
    table = f"{scratch}/h"
    assert merge(spark, table, [(1, 1), (2, 2)], "first")
    # What a job leaves that stops while it writes: files, but no mark of success.
    hearings(spark, (2, 9), (3, 3)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch=00000002.a")
    assert merged(spark, table) == [(1, 1), (2, 2)]
    assert storage.read_appended(spark, table, HEARINGS).count() == 2
    assert merge(spark, table, [(2, 9), (3, 3)], "a")
    assert merged(spark, table) == [(1, 1), (2, 9), (3, 3)]


def test_an_old_batch_does_not_undo_a_newer_one(spark, scratch):
    table = f"{scratch}/h"
    assert merge(spark, table, [(1, 1)], "first")
    assert merge(spark, table, [(1, 2)], "a/1") and merge(spark, table, [(1, 3)], "b")
    assert not merge(spark, table, [(1, 2)], "a/1")
    assert merged(spark, table) == [(1, 3)]


@pytest.mark.parametrize("step", ["started", "write", "clear", "finished"])
def test_a_stopped_rerun_is_made_up_for_by_the_next_run(spark, scratch, monkeypatch, step):
    t, first, last = load_tables(spark, table_dir("sf0.01")), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    store, queue = f"{scratch}/days", f"{scratch}/queue"
    storage.write_hearing_days(t.case_hearings, store)
    publishing.publish_reminders(t, store, queue, first, last)
    rows = lambda: sorted(map(repr, publishing.read_queue(spark, queue).collect()))
    before = rows()
    assert before

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        if step == "write":
            patch.setattr(publishing, "clean_reminder_backfill", stop)
        elif step == "clear":
            patch.setattr(publishing, "clear_days", stop)
        else:
            write = fs.write_text
            patch.setattr(fs, "write_text", lambda s, path, text: stop() if path.endswith(f"{last}.000002.{step}") else write(s, path, text))
        with pytest.raises(InterruptedError):
            publishing.publish_reminders(t, store, queue, first, last, rerun=True)
    if step == "write":  # as if it had stopped after the old rows were gone
        storage.clear_days(spark, queue, "RunDate", [first, last], publishing.StructType.fromDDL(publishing.QUEUE_SCHEMA))
    again = publishing.publish_reminders(t, store, queue, first, last)
    assert again == ([first] if step == "started" else [last] if step == "finished" else [first, last])
    assert rows() == before


def test_many_hearings_are_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "HEARINGS_PER_TASK", 10, raising=False)
    rows = [(k, 1) for k in range(400)]
    storage.write_hearing_days(hearings(spark, *rows), f"{scratch}/days")
    stored = storage.read_hearing_days(spark, f"{scratch}/days", "2031-05-01", "2031-05-01")
    assert days(stored) == rows and len(stored.inputFiles()) > 30


def test_a_moved_hearing_leaves_its_old_day(spark, scratch):
    store = f"{scratch}/days"
    storage.write_hearing_days(hearings(spark, (1, 1), (2, 2), (3, 9)), store)
    storage.write_hearing_days(hearings(spark, (1, 2), (2, 2)), store, covers=("2031-05-01", "2031-05-05"))
    assert days(storage.read_hearing_days(spark, store, "2031-05-01", "2031-05-31")) == [(1, 2), (2, 2), (3, 9)]


def test_a_rerun_replaces_a_finished_date_even_by_an_empty_list(spark, scratch):
    t, date = load_tables(spark, table_dir("sf0.01")), dt.date(2026, 3, 2)
    store, queue = f"{scratch}/days", f"{scratch}/queue"
    storage.write_hearing_days(t.case_hearings, store)
    assert publishing.publish_reminders(t, store, queue, date, date) == [date]
    assert publishing.read_queue(spark, queue).count() > 0
    storage.write_hearing_days(t.case_hearings.limit(0), store, covers=("2026-03-09", "2026-03-09"))
    assert publishing.publish_reminders(t, store, queue, date, date) == []
    assert publishing.publish_reminders(t, store, queue, date, date, rerun=True) == [date]
    assert publishing.read_queue(spark, queue).count() == 0


def test_webhook_bodies_with_missing_pairs_and_bare_percent_signs(spark):
    bodies = ["From=%2B1", "From=1&Body=100% sure%21", "Body=x", "MessageID=12&MessageStatus=sent", "MessageID=12%0A&MessageStatus=sent", "MessageID=3", ""]
    rows = [(k, h, dt.datetime(2031, 1, 1), json.dumps({"path": "/", "body": b})) for k, b in enumerate(bodies) for h in ["response" if k < 3 else "status"]]
    log = spark.createDataFrame(rows, COURT_TABLES.get("webhook_requests", None) or "RequestID long, Handler string, ReceivedAt timestamp, Payload string")
    assert sorted((r["FromNumber"], r["Body"]) for r in requests.parse_reply_webhooks(log).collect()) == [("+1", ""), ("1", "100% sure!")]
    assert [(r["RequestID"], r["MessageID"]) for r in requests.parse_status_webhooks(log).collect()] == [(3, 12)]


def test_csv_keeps_texts_like_its_null_marker(spark, scratch):
    df = spark.createDataFrame([(t,) for t in ("\\N", "\\\\N", None, "", "N", "\\", "a\\N", "\\N\n")], "t string")
    storage.export_rows(df, f"{scratch}/x", "csv")
    got = storage.read_export(spark, f"{scratch}/x", "csv", df.schema)
    assert sorted(map(str, (r[0] for r in got.collect()))) == sorted(map(str, (r[0] for r in df.collect())))


def test_a_trailing_line_break_is_padding(spark):
    df = spark.createDataFrame([(1, "CR-2031-000001\n"), (2, "CR-2031-000002")], "CaseID long, CaseNumber string").withColumn("CaseType", F.lit("x"))
    assert {r["CaseID"]: r[2] for r in cases.normalize_case_numbers(df).collect()} == {1: "padded", 2: "standard"}
