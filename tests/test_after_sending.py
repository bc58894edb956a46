"""Corrections, follow-ups and texts on small made-up rows; risks of missed hearings on stored ones."""

import datetime as dt
import re

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from docketflow.operators import appearances, follow_up, messaging, reminder_texts
from docketflow.plans.corrections import CORRECTION_SCHEMA, queue_corrections, reminder_corrections
from docketflow.plans.storage import read_appended
from docketflow.schemas import ALL_TABLES
from docketflow.sources.tables import Tables, load_tables
from tests.conftest import table_dir

AS_OF = "2026-03-02"


def tables(spark, **rows):
    empty = {name: [] for name in ALL_TABLES}
    return Tables(spark, **{name: spark.createDataFrame(r, ALL_TABLES[name].schema) for name, r in (empty | rows).items()})


def at(day, hour=9, minute=0):
    return dt.datetime(2031, 5, day, hour, minute)


def test_risks_rank_misses_and_ignore_what_happened_later(spark):
    t = load_tables(spark, table_dir("sf0.01"))
    risks = appearances.missed_hearing_risk(t, AS_OF)
    coming = t.case_hearings.where(F.col("CaseStartDateTime") >= F.lit(AS_OF).cast("timestamp_ntz"))
    assert risks.count() == coming.count()
    scores = {r[0]: r[1] for r in risks.collect()}
    assert all(0 <= p <= 1 for p in scores.values())
    final = appearances.latest_outcomes(t.hearing_outcomes).select("CaseEventID", F.col("Last.Outcome").alias("Outcome"))
    judged = risks.join(final, "CaseEventID").where(F.col("Outcome").isin("APPEARED", "FAILED TO APPEAR"))
    judged = judged.select(array_to_vector(F.array(1 - F.col("MissProbability"), "MissProbability")).alias("rawPrediction"), (F.col("Outcome") == "FAILED TO APPEAR").cast("double").alias("label"))
    assert BinaryClassificationEvaluator().evaluate(judged) >= 0.6

    midnight = F.lit(AS_OF).cast("timestamp_ntz")
    late = F.col("RecordedAt") >= midnight
    outcomes = t.hearing_outcomes.withColumn("Outcome", F.when(late, "FAILED TO APPEAR").otherwise(F.col("Outcome")))
    sent = t.sent_messages.where(F.col("SentAt") < F.lit("2026-03-02 05:00:00").cast("timestamp"))
    other = t.with_table("hearing_outcomes", outcomes.repartition(5)).with_table("sent_messages", sent)
    assert {r[0]: r[1] for r in appearances.missed_hearing_risk(other, AS_OF).collect()} == scores


def test_risks_before_any_outcome_or_with_only_one_kind(spark):
    hearings = [(1, 1, 1, 1, at(1)), (2, 1, 1, 1, at(20)), (3, None, None, None, at(21))]
    t = tables(spark, case_hearings=hearings, hearing_outcomes=[(1, 1, " appeared ", at(1, 12))])
    risks = lambda day: sorted(map(tuple, appearances.missed_hearing_risk(t, day).collect()))
    assert risks("2031-05-01") == [(1, 0.5), (2, 0.5), (3, 0.5)]
    assert risks("2031-05-10") == [(2, 0.0), (3, 0.0)]


def test_texting_or_entering_a_hearing_twice_changes_no_rate(spark):
    rows = dict(
        hearing_types=[(1, "ARR", "Arraignment")], case_hearings=[(1, 1, 1, 1, at(7)), (2, 2, 1, 1, at(7)), (3, 3, 1, 9, at(8))],
        hearing_outcomes=[(1, 1, "APPEARED", at(7)), (2, 2, "APPEARED", at(7)), (3, 2, "failed to appear ", at(7)), (4, 3, "WAIVED", at(8))],
        sent_messages=[(1, 1, "+1", at(1), None), (2, 2, "+1", at(20), None)],
    )
    rates = lambda **more: sorted(map(tuple, appearances.reminder_appearance_effect(tables(spark, **(rows | more))).collect()))
    want = [(dt.date(2031, 5, 5), "ARR", False, 1, 0, 0.0), (dt.date(2031, 5, 5), "ARR", True, 1, 1, 1.0)]
    assert rates() == want
    assert rates(case_hearings=rows["case_hearings"] + [(4, 1, 1, 1, at(7))], sent_messages=rows["sent_messages"] + [(3, 4, "+1", at(2), None)]) == want


def test_notice_counts_only_what_came_before_the_hearing(spark):
    # Made-up messages; times are UTC, and court time is four hours behind.
    rows = dict(
        case_hearings=[(1, 1, 1, 1, at(7)), (2, 1, 1, 1, at(7)), (3, 2, 1, 1, at(7)), (4, 3, None, 1, at(7)), (5, 4, 1, 1, at(7))],
        hearing_outcomes=[(1, 2, " Failed to appear", at(8)), (2, 3, "FAILED TO APPEAR", at(8)), (3, 3, "APPEARED", at(9)), (4, 4, "FAILED TO APPEAR", at(8))],
        sent_messages=[(1, 1, "+12015550100", at(6), None), (2, 2, "+12015550101", at(7, 12, 59), None), (3, 2, "+12015550101", at(7, 13), None)],
        status_callbacks=[(1, 1, "delivered", at(6, 2), at(6, 3), None), (2, 1, "sent", at(6, 1), at(6, 1), None), (3, 2, "delivered", at(7, 14), at(7, 14), None)],
        inbound_replies=[(1, "2015550100", at(6, 10), "Yes ", None), (2, "2015550100", at(6, 10), "no?", None), (3, "2015550101", at(7, 13), "late", None)],
    )
    notice = lambda **more: sorted(tuple(r) for r in appearances.missed_hearing_notice(tables(spark, **(rows | more))).collect())
    want = [(1, 1, at(7), 2, at(6, 2), at(6, 10), "no?"), (4, 3, at(7), 0, None, None, None)]
    assert notice() == want
    assert notice(status_callbacks=rows["status_callbacks"] * 2, inbound_replies=rows["inbound_replies"] * 2) == want


@pytest.mark.parametrize("job", [appearances.missed_hearing_notice, messaging.reply_rate_by_hearing_type, messaging.unanswered_reminders])
def test_only_code_tables_are_broadcast(spark, job):
    """Messages, replies and hearings grow, and what is broadcast passes whole through Spark's driver."""
    # Made-up messages, few enough that Spark would broadcast any of them.
    ids = range(1, 41)
    t = tables(
        spark, hearing_types=[(1, "ARR", "Arraignment")], case_hearings=[(i, i, 1, 1, at(7)) for i in ids],
        hearing_outcomes=[(i, i, "FAILED TO APPEAR", at(8)) for i in ids],
        sent_messages=[(i, i, f"+120155501{i:02}", at(5), None) for i in ids],
        status_callbacks=[(i, i, "delivered", at(5, 10), at(5, 10), None) for i in ids],
        inbound_replies=[(i, f"20155501{i:02}", at(5 + i % 2, 9 + i % 3, 30), "Yes", None) for i in ids if i % 4],
    )
    found = job(t)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"CaseEventTypeID"}


def test_corrections_follow_what_the_text_said(spark, scratch):
    sessions = [(1, "3A", None), (2, "3A", None), (3, "4B", None)]
    old = [(k, k, 1, 1, at(7)) for k in range(1, 7)]
    sent = [(k, k, "+12015550100", at(1), None) for k in range(1, 7)] + [(9, 2, "+12015550100", at(1), None), (10, 2, "+12015550101", at(1), None)]
    stored = tables(spark, case_hearings=old, court_sessions=sessions, sent_messages=sent)
    find = lambda hearings: reminder_corrections(stored, tables(spark, case_hearings=hearings, court_sessions=sessions), "2031-05-01")
    assert find(old).isEmpty()
    # 1 has another session in the same room, 2 moved, 3 is gone, 4 lives on as 40, 5 has another room, 6 has none.
    new = [(1, 1, 2, 1, at(7)), (2, 2, 1, 1, at(8)), (40, 4, 1, 1, at(7)), (5, 5, 3, 1, at(7)), (6, 6, None, 1, at(7))]
    got = sorted((r["CaseEventID"], r["ToNumber"][-1], r["Change"], r["NewStart"] and r["NewStart"].day, r["NewRoom"]) for r in find(new).collect())
    assert got == [(2, "0", "changed", 8, "3A"), (2, "1", "changed", 8, "3A"), (3, "0", "removed", None, None), (5, "0", "changed", 7, "4B"), (6, "0", "changed", 7, None)]

    queue = f"{scratch}/queue"
    assert queue_corrections(find(new), queue, "monday") and not queue_corrections(find(new), queue, "monday")
    later = new[1:] + [(1, 1, 1, 1, at(9))]
    assert queue_corrections(find(later), queue, "tuesday")
    assert read_appended(spark, queue, CORRECTION_SCHEMA).groupBy("CaseEventID", "ToNumber").count().where("count > 1").isEmpty()
    assert read_appended(spark, queue, CORRECTION_SCHEMA).count() == 6


def test_follow_up_only_when_every_message_failed(spark):
    sent = [(1, 1, "+12015550100", at(1), None), (2, 1, "+12015550101", at(1), None), (3, 2, "+12015550100", at(1), None), (4, 2, "+12015550101", at(1), None), (5, 3, "+12015550100", at(1), None)]
    callbacks = [(k, m, s, at(1, h), at(1, h), None) for k, m, s, h in [(1, 1, "failed", 2), (2, 1, "sent", 1), (3, 2, "undelivered", 1), (4, 3, "failed", 1), (5, 4, "delivered", 1), (6, 5, "failed", 1)]]
    phones = [(k, 7, y, n) for k, (y, n) in enumerate([("cell ", "201-555-0102"), ("CELL", "(201) 555-0102"), ("CELL", "2015550100"), ("HOME", "2015550109")])]
    cases = [(1, "a", 7, "C", None), (3, "b", 8, "C", None)]
    t = tables(spark, case_hearings=[(k, k if k == 3 else 1, 1, 1, at(7)) for k in (1, 2, 3)] + [(4, 99, 1, 1, at(7))], sent_messages=sent, status_callbacks=callbacks, party_phones=phones, cases=cases)
    assert sorted(map(tuple, follow_up.failed_reminder_follow_up(t, "2031-05-01").select("CaseEventID", "PartyID", "PhoneE164").collect())) == [(1, 7, "+12015550102"), (3, 8, None)]
    assert follow_up.failed_reminder_follow_up(t, "2031-05-08").isEmpty()


def test_one_text_names_every_hearing_once(spark):
    t = tables(
        spark, cases=[(1, " CR-2031-000001 ", 7, "C", None), (2, "CR-2031-000002", 7, "C", None)], case_parties=[(1, 1, 7, "D"), (2, 2, 7, "D")],
        party_phones=[(1, 7, "CELL", "2015550102"), (2, 7, "MOBILE", "201-555-0103")], court_sessions=[(1, "3A", None), (2, "?", None)],
        hearing_types=[(1, "ARR", "Arraignment")], lookup_codes=[("CourtRoom", "3A", "Courtroom 3A")],
        case_hearings=[(1, 1, 1, 1, at(8, 9, 5)), (2, 1, 1, 1, at(8, 9, 5)), (3, 2, 2, 1, at(8, 0)), (4, 2, 1, 1, at(8, 13, 30))],
    )
    got = reminder_texts.reminder_texts(t, "2031-05-01", "2031-05-02").collect()
    assert {r["PhoneE164"] for r in got} == {"+12015550102", "+12015550103"} and len(got) == 2 and got[0]["HearingCount"] == 3
    assert got[0]["MessageText"] == (
        "Court reminder for Thursday, May 8, 2031: case CR-2031-000002 (Arraignment); "
        "case CR-2031-000001 (Arraignment) at 9:05 AM in Courtroom 3A; case CR-2031-000002 (Arraignment) at 1:30 PM in Courtroom 3A."
    )
