"""Approximate, sampled and learned queries against exact answers or held-out labels."""

import math

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from docketflow.operators import hearings, messaging, models, phone_cleaning
from docketflow.sources.tables import load_tables, read_table
from tests.conftest import table_dir
from tests.oracle import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_recipients_within_five_percent(spark, scale):
    got = {r.SendDate: r for r in messaging.run_approx_distinct_recipients_daily(spark, table_dir(scale)).collect()}
    exact = duck(table_dir(scale)).execute(
        "SELECT CAST(timezone('America/New_York', SentAt) AS DATE) d, count(*), count(DISTINCT ToNumber) "
        "FROM sent_messages GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for d, n, distinct in exact:
        assert got[d].Messages == n
        assert abs(got[d].ApproxRecipients - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", SCALES)
def test_approx_age_quantiles_rank_error(spark, scale):
    got = hearings.run_approx_hearing_age_quantiles(spark, table_dir(scale)).collect()
    con = duck(table_dir(scale))
    ages = con.execute(
        "SELECT t.EventTypeCode, CAST(h.CaseStartDateTime AS DATE) - c.FiledDate FROM case_hearings h "
        "JOIN cases c ON c.CaseID = h.CaseID AND c.FiledDate IS NOT NULL "
        "LEFT JOIN hearing_types t ON t.EventTypeID = h.CaseEventTypeID"
    ).fetchall()
    groups = {}
    for code, age in ages:
        groups.setdefault(code, []).append(age)
    assert {r.EventTypeCode for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.EventTypeCode])
        n = len(values)
        assert r.HearingCount == n
        for p, v in ((0.5, r.P50Days), (0.9, r.P90Days)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.005 * n <= p * n <= hi + 0.005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_phone_entries_thresholds(spark, scale):
    con = duck(table_dir(scale))
    n = con.execute("SELECT count(*) FROM party_phones").fetchone()[0]
    counts = dict(con.execute("SELECT PhoneNumber, count(*) FROM party_phones GROUP BY 1").fetchall())
    got = {r.PhoneNumber: r.ApproxCount for r in phone_cleaning.run_frequent_phone_entries(spark, table_dir(scale)).collect()}
    for value, c in counts.items():
        if c > 0.01 * n:
            assert value in got
        if c < 0.009 * n:
            assert value not in got
    for value, approx in got.items():
        assert abs(approx - counts[value]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample_sizes_and_repeatability(spark, scale):
    path = table_dir(scale)
    a = phone_cleaning.run_stratified_phone_sample(spark, path, k=100, seed=7).collect()
    b = phone_cleaning.run_stratified_phone_sample(spark, path, k=100, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    statuses = {
        r.PartyPhoneID: r
        for r in phone_cleaning.normalize_phones(read_table(spark, path, "party_phones"))
        .join(read_table(spark, path, "party_phones"), "PartyPhoneID")
        .select("PartyPhoneID", "PhoneStatus", "PhoneNumber")
        .collect()
    }
    per_status = {}
    for r in statuses.values():
        per_status[r.PhoneStatus] = per_status.get(r.PhoneStatus, 0) + 1
    got = {}
    for r in a:
        got[r.PhoneStatus] = got.get(r.PhoneStatus, 0) + 1
        assert statuses[r.PartyPhoneID].PhoneStatus == r.PhoneStatus
        assert statuses[r.PartyPhoneID].PhoneNumber == r.PhoneNumber
    assert len({r.PartyPhoneID for r in a}) == len(a)
    for status, n in per_status.items():
        assert got.get(status, 0) == min(100, n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_failure_model_auc(spark, scale):
    t = load_tables(spark, table_dir(scale))
    scores = models.delivery_failure_scores(t)
    assert scores.count() == t.sent_messages.count()
    assert scores.where((F.col("FailureProbability") < 0) | (F.col("FailureProbability") > 1)).count() == 0
    held = scores.join(models.failure_labels(t.status_callbacks), "MessageID").where(F.col("MessageID") % 5 == 0)
    auc = BinaryClassificationEvaluator(rawPredictionCol="FailureProbability", labelCol="Label").evaluate(held)
    assert auc >= 0.62


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reply_intent_accuracy_and_normalisation(spark, scale):
    replies = read_table(spark, table_dir(scale), "inbound_replies")
    got = models.reply_intents(replies)
    assert got.count() == replies.select("ReplyID").distinct().count()
    assert got.where(~F.col("Intent").isin(*models.INTENTS)).count() == 0
    held = got.join(replies.dropDuplicates(["ReplyID"]), "ReplyID").where(
        F.col("IntentLabel").isNotNull() & (F.col("ReplyID") % 5 == 0)
    )
    right = held.where(F.col("Intent") == F.col("IntentLabel")).count()
    assert right >= 0.7 * held.count()


def test_reply_intent_ignores_case_padding_and_width(spark):
    replies = read_table(spark, table_dir("sf0.01"), "inbound_replies")
    # Made-up replies: the same words in other letter case, padding and full-width forms.
    extra = spark.createDataFrame(
        [(9_000_001, "+14045550101", None, "  stop  ", None), (9_000_002, "+14045550101", None, "ＳＴＯＰ", None),
         (9_000_003, "+14045550101", None, "STOP", None)],
        "ReplyID long, FromNumber string, ReceivedAt timestamp, Body string, IntentLabel string",
    )
    got = {r.ReplyID: r.Intent for r in models.reply_intents(replies.unionByName(extra)).collect()}
    assert got[9_000_001] == got[9_000_002] == got[9_000_003]


def test_stratified_sample_ignores_copies(spark):
    """With entries repeated up to three times, the sample is the k smallest distinct entries per status."""
    from pyspark.sql import Window

    rows = []
    for i in range(300):
        number = ["404-555-01%02d" % (i % 100), "555", "", "12"][i % 4]
        rows += [(i, i % 50, "CELL", number)] * (1 + i % 3)
    phones = spark.createDataFrame(rows, "PartyPhoneID long, PartyID long, PhoneType string, PhoneNumber string")
    got = phone_cleaning.stratified_phone_sample(phones, k=5, seed=3, buckets=4).collect()

    entries = phones.select("PartyPhoneID", "PhoneNumber").distinct().select(
        "PartyPhoneID", "PhoneNumber", phone_cleaning.phone_status("PhoneNumber").alias("PhoneStatus"),
        F.xxhash64(F.lit(3), "PartyPhoneID", "PhoneNumber").alias("u"),
    )
    ranked = entries.withColumn(
        "r", F.row_number().over(Window.partitionBy("PhoneStatus").orderBy("u", "PartyPhoneID", "PhoneNumber"))
    )
    want = ranked.where("r <= 5").select("PartyPhoneID", "PhoneStatus", "PhoneNumber").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_quiet_hours_edges_and_daylight_saving(spark):
    import datetime as dt

    from docketflow.sources.tables import Tables

    utc = dt.timezone.utc
    sends = [
        # Court time is UTC-5 in January and UTC-4 after 8 March 2026.
        (1, 1, "+14045550101", dt.datetime(2026, 1, 10, 12, 59, 59, tzinfo=utc), "en"),  # 07:59:59 local: early
        (2, 1, "+14045550101", dt.datetime(2026, 1, 10, 13, 0, 0, tzinfo=utc), "en"),  # 08:00: allowed
        (3, 1, "+14045550101", dt.datetime(2026, 1, 11, 1, 59, 59, tzinfo=utc), "en"),  # 20:59:59: allowed
        (4, 1, "+14045550101", dt.datetime(2026, 1, 11, 2, 0, 0, tzinfo=utc), "en"),  # 21:00 on Jan 10: late
        (5, 2, "+14045550102", dt.datetime(2026, 3, 9, 12, 30, tzinfo=utc), "en"),  # 08:30 daylight time: allowed
        (6, 2, "+14045550102", dt.datetime(2026, 3, 9, 11, 30, tzinfo=utc), "en"),  # 07:30 daylight time: early
    ]
    df = spark.createDataFrame(sends, "MessageID long, CaseEventID long, ToNumber string, SentAt timestamp, Language string")
    t = Tables(spark, sent_messages=df)
    got = {r["MessageID"]: (r["Side"], str(r["LocalSentDate"])) for r in messaging.quiet_hours_sends(t).collect()}
    assert got == {1: ("early", "2026-01-10"), 4: ("late", "2026-01-10"), 6: ("early", "2026-03-09")}
