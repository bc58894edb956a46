"""Delivery and reply analytics over the messaging logs.

The gateway redelivers callbacks and replies as exact copies. Where only a
maximum matters (a message's final status, a reply's match) copies are
harmless and no deduplication shuffle is spent; where counts matter the
copies are collapsed by their id first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions.phones import area_code, dialable_digits, e164_from_digits
from docketflow.functions.timeutil import as_date, local_date, local_wall_clock
from docketflow.operators.asof import latest_within
from docketflow.operators.ordered import with_min_over_later, with_previous
from docketflow.operators.hearings import with_type_code
from docketflow.operators.reminders import CLEAN_REMINDER_LIST_SQL, clean_reminder_list
from docketflow.sources.tables import Tables, load_tables

FAILED_STATUSES = ("undelivered", "failed")
REPLY_LOOKBACK_DAYS = 7


def final_status(callbacks: DataFrame) -> DataFrame:
    """Per message: the callback with the latest StatusTime, ties to the highest CallbackID."""
    return callbacks.groupBy("MessageID").agg(
        F.max(F.struct("StatusTime", "CallbackID", "Status", "ErrorCode")).alias("final")
    ).select("MessageID", F.col("final.Status").alias("FinalStatus"))


def distinct_callbacks(callbacks: DataFrame) -> DataFrame:
    """One row per CallbackID (redelivered copies collapsed deterministically)."""
    cols = [c for c in callbacks.columns if c != "CallbackID"]
    return callbacks.groupBy("CallbackID").agg(F.max(F.struct(*cols)).alias("c")).select("CallbackID", "c.*")


def delivery_funnel_daily(t: Tables) -> DataFrame:
    status = F.col("FinalStatus")
    return (
        t.sent_messages.select("MessageID", local_date("SentAt").alias("SendDate"))
        .join(final_status(t.status_callbacks), "MessageID", "left")
        .groupBy("SendDate")
        .agg(
            F.count(F.lit(1)).alias("Messages"),
            F.count_if(status == "delivered").alias("Delivered"),
            F.count_if(status == "undelivered").alias("Undelivered"),
            F.count_if(status == "failed").alias("Failed"),
            F.count_if(status.isNull() | ~status.isin("delivered", "undelivered", "failed")).alias("Pending"),
        )
    )


def delivery_rate_by_area_code(t: Tables) -> DataFrame:
    status = F.col("FinalStatus")
    return (
        t.sent_messages.select("MessageID", area_code("ToNumber").alias("AreaCode"))
        .join(final_status(t.status_callbacks), "MessageID", "left")
        .groupBy("AreaCode")
        .agg(
            F.count(F.lit(1)).alias("Messages"),
            F.count_if(status == "delivered").alias("Delivered"),
            F.count_if(status.isin(*FAILED_STATUSES)).alias("Failed"),
        )
        .withColumn("DeliveryRate", (F.col("Delivered") / F.col("Messages")).cast("double"))
    )


def status_transition_counts(t: Tables) -> DataFrame:
    """Counts of consecutive status pairs per message, in status-time order.

    Each callback's predecessor comes from ``ordered.with_previous``, which
    splits a message with very many callbacks over several tasks.
    """
    cb = distinct_callbacks(t.status_callbacks).select("MessageID", "StatusTime", "CallbackID", "Status")
    paired = with_previous(cb, "MessageID", ["StatusTime", "CallbackID"], ["Status"], out="prev")
    return (
        paired.select(F.coalesce(F.col("prev.Status"), F.lit("start")).alias("FromStatus"), F.col("Status").alias("ToStatus"))
        .groupBy("FromStatus", "ToStatus")
        .agg(F.count(F.lit(1)).alias("TransitionCount"))
    )


def _micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_callbacks(t: Tables, threshold_seconds: int = 3600) -> DataFrame:
    """Callbacks received more than an hour after their status time.

    Superseded: a callback of the same message with a later StatusTime had
    already been received. The earliest ReceivedAt over strictly later status
    times (``ordered.with_min_over_later``) answers this without pairing
    callbacks, and splits a message with very many callbacks over tasks.
    """
    cb = distinct_callbacks(t.status_callbacks).select(
        "CallbackID", "MessageID", "Status", "ReceivedAt", "StatusTime", F.unix_micros("StatusTime").alias("__st")
    )
    delay = _micros_between("ReceivedAt", "StatusTime")
    return (
        with_min_over_later(cb, "MessageID", "__st", "ReceivedAt", "__newer_seen")
        .where(delay > F.lit(threshold_seconds * 1_000_000))
        .select(
            "CallbackID",
            "MessageID",
            "Status",
            F.floor(delay / F.lit(1_000_000)).cast("long").alias("DelaySeconds"),
            F.coalesce(F.col("__newer_seen") < F.col("ReceivedAt"), F.lit(False)).alias("Superseded"),
        )
    )


def duplicate_callbacks(t: Tables) -> DataFrame:
    cols = t.status_callbacks.columns
    return (
        t.status_callbacks.groupBy("CallbackID")
        .agg(F.count(F.lit(1)).alias("Copies"), F.countDistinct(F.struct(*cols)).alias("__variants"))
        .where(F.col("Copies") >= 2)
        .select("CallbackID", "Copies", (F.col("__variants") == 1).alias("AllIdentical"))
    )


def double_texted_hearings(t: Tables) -> DataFrame:
    return (
        t.sent_messages.groupBy("CaseEventID", "ToNumber")
        .agg(
            F.count(F.lit(1)).alias("MessageCount"),
            F.min("SentAt").alias("FirstSentAt"),
            F.max("SentAt").alias("LastSentAt"),
            F.min("MessageID").alias("FirstMessageID"),
        )
        .where(F.col("MessageCount") >= 2)
    )


def reply_e164(from_number: Column | str) -> Column:
    """E.164 form of a reply's sender: its digits, 10 or 11 starting with 1."""
    return e164_from_digits(dialable_digits(from_number, strip_extension=False))


def attribute_replies(replies: DataFrame, sent: DataFrame, lookback_days: int = REPLY_LOOKBACK_DAYS) -> DataFrame:
    """One row per ReplyID: ReplyE164, ReceivedAt and the matched MessageID and CaseEventID."""
    r = replies.dropDuplicates(["ReplyID"]).select("ReplyID", reply_e164("FromNumber").alias("ReplyE164"), "ReceivedAt")
    matches = latest_within(
        r, sent, "ReplyE164", "ReceivedAt", "ToNumber", "SentAt", "MessageID", ["CaseEventID"],
        lookback_days=lookback_days, probe_id="ReplyID",
    )
    return r.join(matches.hint("merge"), "ReplyID", "left").select(
        "ReplyID", "ReplyE164", "ReceivedAt",
        F.col("match.MessageID").alias("MessageID"), F.col("match.CaseEventID").alias("CaseEventID"),
    )


def unanswered_reminders(t: Tables) -> DataFrame:
    # Merged joins: both sides grow with the messages, and neither should be collected for a broadcast.
    delivered = final_status(t.status_callbacks).where(F.col("FinalStatus") == "delivered").select("MessageID")
    answered = attribute_replies(t.inbound_replies, t.sent_messages).where(F.col("MessageID").isNotNull()).select("MessageID")
    return (
        t.sent_messages.select("MessageID", "CaseEventID", "ToNumber")
        .join(delivered.hint("merge"), "MessageID", "left_semi")
        .join(answered.hint("merge"), "MessageID", "left_anti")
    )


def reply_rate_by_hearing_type(t: Tables) -> DataFrame:
    # Merged joins: hearings and replied messages grow, and neither should be collected for a broadcast.
    replied = (
        attribute_replies(t.inbound_replies, t.sent_messages)
        .where(F.col("MessageID").isNotNull())
        .select("MessageID")
        .distinct()
        .withColumn("Replied", F.lit(True))
    )
    hearings = t.case_hearings.select("CaseEventID", "CaseEventTypeID")
    msgs = with_type_code(t.sent_messages.select("MessageID", "CaseEventID").join(hearings.hint("merge"), "CaseEventID", "left"), t.hearing_types)
    return (
        msgs.join(replied.hint("merge"), "MessageID", "left")
        .groupBy("EventTypeCode")
        .agg(F.count(F.lit(1)).alias("Messages"), F.count_if(F.col("Replied")).alias("RepliedMessages"))
        .withColumn("ReplyRate", (F.col("RepliedMessages") / F.col("Messages")).cast("double"))
    )


def sent_vs_planned(t: Tables, day: dt.date | str) -> DataFrame:
    """Planned reminders of run date ``day`` against messages sent that court-local day."""
    d = as_date(day)
    planned = clean_reminder_list(t, d).select("CaseID", "EventDateTime", "PhoneE164").distinct()
    # A pushable instant range that surely contains the local day, then the exact test.
    lo, hi = _utc_midnight_micros(d - dt.timedelta(days=1)), _utc_midnight_micros(d + dt.timedelta(days=2))
    sent = (
        t.sent_messages.where(
            (F.col("SentAt") >= F.timestamp_micros(F.lit(lo))) & (F.col("SentAt") < F.timestamp_micros(F.lit(hi)))
        )
        .where(local_date("SentAt") == F.lit(d.isoformat()).cast("date"))
        .join(t.case_hearings.select("CaseEventID", "CaseID", F.col("CaseStartDateTime").alias("EventDateTime")), "CaseEventID")
        .groupBy("CaseID", "EventDateTime", F.col("ToNumber").alias("PhoneE164"))
        .agg(F.count(F.lit(1)).alias("SentCount"))
    )
    keys = ["CaseID", "EventDateTime", "PhoneE164"]
    joined = planned.withColumn("__planned", F.lit(True)).join(sent, keys, "full_outer")
    return joined.select(
        *keys,
        F.when(F.col("__planned") & F.col("SentCount").isNotNull(), F.lit("sent_as_planned"))
        .when(F.col("__planned"), F.lit("planned_not_sent"))
        .otherwise(F.lit("sent_not_planned"))
        .alias("Outcome"),
        F.coalesce("SentCount", F.lit(0)).cast("long").alias("SentCount"),
    )


def _utc_midnight_micros(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, fractions: list[float], bucket_width: int) -> DataFrame:
    """Exact nearest-rank percentiles per group without gathering a group in one task.

    Rank r = ceil(p * n); the answer is the smallest value whose cumulative
    count reaches r. Values are first counted per coarse bucket (partially
    aggregated), cumulative counts over those few buckets locate the bucket
    holding rank r, and only that bucket is counted per exact value.
    Returns ``group, p, v``.
    """
    v = F.col(value)
    sized = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    coarse = df.groupBy(group, F.floor(v / bucket_width).alias("__b")).agg(F.count(F.lit(1)).alias("__c"))
    wb = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.withColumn("__cum", F.sum("__c").over(wb))
    ps = F.explode(F.array(*[F.lit(float(p)) for p in fractions])).alias("p")
    targets = sized.select(group, "__n", ps).withColumn("__r", F.ceil(F.col("p") * F.col("__n")).cast("long"))
    located = (
        targets.join(coarse, group)
        .where((F.col("__cum") >= F.col("__r")) & (F.col("__cum") - F.col("__c") < F.col("__r")))
        .select(group, "p", "__r", "__b", (F.col("__cum") - F.col("__c")).alias("__before"))
    )
    fine = (
        df.withColumn("__b", F.floor(v / bucket_width))
        .join(located, [group, "__b"])
        .groupBy(group, "p", "__r", "__before", v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    wv = Window.partitionBy(group, "p").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        fine.withColumn("__cum", F.col("__before") + F.sum("__c").over(wv))
        .where(F.col("__cum") >= F.col("__r"))
        .groupBy(group, "p")
        .agg(F.min("__v").alias("v"))
    )


def callback_latency_stats(t: Tables) -> DataFrame:
    cb = distinct_callbacks(t.status_callbacks).select(
        "Status", F.floor(_micros_between("ReceivedAt", "StatusTime") / F.lit(1000)).cast("long").alias("DelayMs")
    )
    pct = nearest_rank_percentiles(cb, "Status", "DelayMs", [0.5, 0.95], bucket_width=60_000)
    wide = pct.groupBy("Status").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("v"))).alias("P50DelayMs"),
        F.max(F.when(F.col("p") == 0.95, F.col("v"))).alias("P95DelayMs"),
    )
    stats = cb.groupBy("Status").agg(F.count(F.lit(1)).alias("Callbacks"), F.max("DelayMs").alias("MaxDelayMs"))
    return stats.join(wide, "Status", "left").select("Status", "Callbacks", "P50DelayMs", "P95DelayMs", "MaxDelayMs")


# Court-local hours in which reminders may be sent: from 08:00 up to, not including, 21:00.
SEND_WINDOW_START_HOUR = 8
SEND_WINDOW_END_HOUR = 21


def quiet_hours_sends(t: Tables, start_hour: int = SEND_WINDOW_START_HOUR, end_hour: int = SEND_WINDOW_END_HOUR) -> DataFrame:
    """Messages sent outside the court-local sending window, marked 'early' or 'late'.

    Automated texts should not reach people at night; this lists every send
    whose court-local wall-clock hour is before ``start_hour`` or at or after
    ``end_hour``. One filtered scan of the send log, with no shuffle.
    """
    local = local_wall_clock("SentAt")
    hour = F.hour(local)
    return t.sent_messages.where((hour < start_hour) | (hour >= end_hour)).select(
        "MessageID",
        "CaseEventID",
        "ToNumber",
        local.alias("LocalSentAt"),
        F.to_date(local).alias("LocalSentDate"),
        F.when(hour < start_hour, F.lit("early")).otherwise(F.lit("late")).alias("Side"),
    )


def message_local_dates(t: Tables) -> DataFrame:
    return t.sent_messages.select(
        "MessageID",
        local_wall_clock("SentAt").alias("LocalSentAt"),
        local_date("SentAt").alias("LocalSentDate"),
    )


def approx_distinct_recipients_daily(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Messages per court-local send date and an HLL sketch estimate of distinct numbers.

    DataSketches HLL keeps small sets in exact list and set modes and switches
    to a 2^lg_config_k-bucket sketch (about 0.8% standard error at 14) for
    large days; the per-day sketches are mergeable, so longer periods can be
    rolled up from stored daily sketches without rescanning sends.
    """
    return (
        t.sent_messages.groupBy(local_date("SentAt").alias("SendDate"))
        .agg(
            F.count(F.lit(1)).alias("Messages"),
            F.hll_sketch_estimate(F.hll_sketch_agg("ToNumber", lg_config_k)).cast("double").alias("ApproxRecipients"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a table folder.


def run_delivery_funnel_daily(spark: SparkSession, path: str) -> DataFrame:
    return delivery_funnel_daily(load_tables(spark, path))


def run_delivery_rate_by_area_code(spark: SparkSession, path: str) -> DataFrame:
    return delivery_rate_by_area_code(load_tables(spark, path))


def run_status_transition_counts(spark: SparkSession, path: str) -> DataFrame:
    return status_transition_counts(load_tables(spark, path))


def run_late_callbacks(spark: SparkSession, path: str) -> DataFrame:
    return late_callbacks(load_tables(spark, path))


def run_duplicate_callbacks(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_callbacks(load_tables(spark, path))


def run_double_texted_hearings(spark: SparkSession, path: str) -> DataFrame:
    return double_texted_hearings(load_tables(spark, path))


def run_unanswered_reminders(spark: SparkSession, path: str) -> DataFrame:
    return unanswered_reminders(load_tables(spark, path))


def run_reply_rate_by_hearing_type(spark: SparkSession, path: str) -> DataFrame:
    return reply_rate_by_hearing_type(load_tables(spark, path))


def run_sent_vs_planned_reconciliation(spark: SparkSession, path: str, day: dt.date | str | None = None) -> DataFrame:
    return sent_vs_planned(load_tables(spark, path), as_date(day))


def run_callback_latency_stats(spark: SparkSession, path: str) -> DataFrame:
    return callback_latency_stats(load_tables(spark, path))


def run_message_local_dates(spark: SparkSession, path: str) -> DataFrame:
    return message_local_dates(load_tables(spark, path))


def run_quiet_hours_sends(spark: SparkSession, path: str) -> DataFrame:
    return quiet_hours_sends(load_tables(spark, path))


def run_approx_distinct_recipients_daily(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_recipients_daily(load_tables(spark, path))


def run_reply_attribution_batch(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return attribute_replies(t.inbound_replies, t.sent_messages)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FINAL_STATUS_SQL = """
SELECT MessageID, arg_max(Status, (StatusTime, CallbackID)) AS FinalStatus FROM status_callbacks GROUP BY MessageID
"""

DISTINCT_CALLBACKS_SQL = """
SELECT DISTINCT ON (CallbackID) * FROM status_callbacks ORDER BY CallbackID
"""

DELIVERY_FUNNEL_DAILY_SQL = """
SELECT CAST(timezone('America/New_York', m.SentAt) AS DATE) AS SendDate, count(*) AS Messages,
       count(*) FILTER (WHERE f.FinalStatus = 'delivered') AS Delivered,
       count(*) FILTER (WHERE f.FinalStatus = 'undelivered') AS Undelivered,
       count(*) FILTER (WHERE f.FinalStatus = 'failed') AS Failed,
       count(*) FILTER (WHERE f.FinalStatus IS NULL OR f.FinalStatus NOT IN ('delivered', 'undelivered', 'failed')) AS Pending
FROM sent_messages m LEFT JOIN (""" + FINAL_STATUS_SQL + """) f ON f.MessageID = m.MessageID
GROUP BY 1
"""

DELIVERY_RATE_BY_AREA_CODE_SQL = """
SELECT CASE WHEN regexp_full_match(m.ToNumber, '\\+1[0-9]{{10}}') THEN substr(m.ToNumber, 3, 3) ELSE 'other' END AS AreaCode,
       count(*) AS Messages,
       count(*) FILTER (WHERE f.FinalStatus = 'delivered') AS Delivered,
       count(*) FILTER (WHERE f.FinalStatus IN ('undelivered', 'failed')) AS Failed,
       count(*) FILTER (WHERE f.FinalStatus = 'delivered') / count(*) AS DeliveryRate
FROM sent_messages m LEFT JOIN (""" + FINAL_STATUS_SQL + """) f ON f.MessageID = m.MessageID
GROUP BY 1
"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT coalesce(lag(Status) OVER (PARTITION BY MessageID ORDER BY StatusTime, CallbackID), 'start') AS FromStatus,
       Status AS ToStatus
FROM (""" + DISTINCT_CALLBACKS_SQL + """)
"""
STATUS_TRANSITION_COUNTS_SQL = (
    "SELECT FromStatus, ToStatus, count(*) AS TransitionCount FROM (" + STATUS_TRANSITION_COUNTS_SQL + ") GROUP BY 1, 2"
)

LATE_CALLBACKS_SQL = """
WITH c AS (""" + DISTINCT_CALLBACKS_SQL + """)
SELECT a.CallbackID, a.MessageID, a.Status,
       CAST(floor((epoch_us(a.ReceivedAt) - epoch_us(a.StatusTime)) / 1000000) AS BIGINT) AS DelaySeconds,
       EXISTS (SELECT 1 FROM c b WHERE b.MessageID = a.MessageID AND b.StatusTime > a.StatusTime
                                   AND b.ReceivedAt < a.ReceivedAt) AS Superseded
FROM c a
WHERE epoch_us(a.ReceivedAt) - epoch_us(a.StatusTime) > 3600000000
"""

DUPLICATE_CALLBACKS_SQL = """
SELECT CallbackID, count(*) AS Copies,
       count(DISTINCT (MessageID, Status, StatusTime, ReceivedAt, ErrorCode)) = 1 AS AllIdentical
FROM status_callbacks GROUP BY CallbackID HAVING count(*) >= 2
"""

DOUBLE_TEXTED_HEARINGS_SQL = """
SELECT CaseEventID, ToNumber, count(*) AS MessageCount, min(SentAt) AS FirstSentAt, max(SentAt) AS LastSentAt,
       min(MessageID) AS FirstMessageID
FROM sent_messages GROUP BY 1, 2 HAVING count(*) >= 2
"""

REPLY_ATTRIBUTION_SQL = """
WITH r AS (
  SELECT DISTINCT ON (ReplyID) ReplyID, ReceivedAt,
         CASE WHEN regexp_extract(regexp_replace(FromNumber, '[^0-9]', '', 'g'), '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1) <> ''
              THEN '+1' || regexp_extract(regexp_replace(FromNumber, '[^0-9]', '', 'g'), '^1?([2-9][0-9]{{2}}[2-9][0-9]{{6}})$', 1)
         END AS ReplyE164
  FROM inbound_replies ORDER BY ReplyID)
SELECT r.ReplyID, r.ReplyE164, r.ReceivedAt,
       arg_max(m.MessageID, (m.SentAt, m.MessageID)) AS MessageID,
       arg_max(m.CaseEventID, (m.SentAt, m.MessageID)) AS CaseEventID
FROM r LEFT JOIN sent_messages m
  ON m.ToNumber = r.ReplyE164 AND m.SentAt <= r.ReceivedAt AND m.SentAt >= r.ReceivedAt - INTERVAL 7 DAY
GROUP BY r.ReplyID, r.ReplyE164, r.ReceivedAt
"""

UNANSWERED_REMINDERS_SQL = """
SELECT m.MessageID, m.CaseEventID, m.ToNumber
FROM sent_messages m JOIN (""" + FINAL_STATUS_SQL + """) f ON f.MessageID = m.MessageID AND f.FinalStatus = 'delivered'
WHERE m.MessageID NOT IN (SELECT MessageID FROM (""" + REPLY_ATTRIBUTION_SQL + """) WHERE MessageID IS NOT NULL)
"""

REPLY_RATE_BY_HEARING_TYPE_SQL = """
WITH replied AS (SELECT DISTINCT MessageID FROM (""" + REPLY_ATTRIBUTION_SQL + """) WHERE MessageID IS NOT NULL)
SELECT t.EventTypeCode, count(*) AS Messages, count(rp.MessageID) AS RepliedMessages,
       count(rp.MessageID) / count(*) AS ReplyRate
FROM sent_messages m
LEFT JOIN case_hearings h ON h.CaseEventID = m.CaseEventID
LEFT JOIN hearing_types t ON t.EventTypeID = h.CaseEventTypeID
LEFT JOIN replied rp ON rp.MessageID = m.MessageID
GROUP BY 1
"""

CALLBACK_LATENCY_STATS_SQL = """
WITH c AS (SELECT Status, CAST(floor((epoch_us(ReceivedAt) - epoch_us(StatusTime)) / 1000) AS BIGINT) AS DelayMs
           FROM (""" + DISTINCT_CALLBACKS_SQL + """)),
r AS (SELECT Status, DelayMs, row_number() OVER (PARTITION BY Status ORDER BY DelayMs) AS rn,
             count(*) OVER (PARTITION BY Status) AS n FROM c)
SELECT Status, max(n) AS Callbacks,
       min(DelayMs) FILTER (WHERE rn >= ceil(0.5 * n)) AS P50DelayMs,
       min(DelayMs) FILTER (WHERE rn >= ceil(0.95 * n)) AS P95DelayMs,
       max(DelayMs) AS MaxDelayMs
FROM r GROUP BY Status
"""

QUIET_HOURS_SENDS_SQL = """
SELECT MessageID, CaseEventID, ToNumber, timezone('America/New_York', SentAt) AS LocalSentAt,
       CAST(timezone('America/New_York', SentAt) AS DATE) AS LocalSentDate,
       CASE WHEN hour(timezone('America/New_York', SentAt)) < 8 THEN 'early' ELSE 'late' END AS Side
FROM sent_messages
WHERE hour(timezone('America/New_York', SentAt)) < 8 OR hour(timezone('America/New_York', SentAt)) >= 21
"""

MESSAGE_LOCAL_DATES_SQL = """
SELECT MessageID, timezone('America/New_York', SentAt) AS LocalSentAt,
       CAST(timezone('America/New_York', SentAt) AS DATE) AS LocalSentDate
FROM sent_messages
"""

_SENT_VS_PLANNED_TEMPLATE = """
WITH planned AS (SELECT DISTINCT CaseID, EventDateTime, PhoneE164 FROM ({clean_list})),
sent AS (
  SELECT h.CaseID, h.CaseStartDateTime AS EventDateTime, m.ToNumber AS PhoneE164, count(*) AS SentCount
  FROM sent_messages m JOIN case_hearings h ON h.CaseEventID = m.CaseEventID
  WHERE CAST(timezone('America/New_York', m.SentAt) AS DATE) = DATE '{as_of}'
  GROUP BY 1, 2, 3)
SELECT coalesce(p.CaseID, s.CaseID) AS CaseID, coalesce(p.EventDateTime, s.EventDateTime) AS EventDateTime,
       coalesce(p.PhoneE164, s.PhoneE164) AS PhoneE164,
       CASE WHEN p.CaseID IS NOT NULL AND s.CaseID IS NOT NULL THEN 'sent_as_planned'
            WHEN p.CaseID IS NOT NULL THEN 'planned_not_sent' ELSE 'sent_not_planned' END AS Outcome,
       coalesce(s.SentCount, 0) AS SentCount
FROM planned p FULL OUTER JOIN sent s
  ON p.CaseID = s.CaseID AND p.EventDateTime = s.EventDateTime AND p.PhoneE164 = s.PhoneE164
"""

SENT_VS_PLANNED_RECONCILIATION_SQL = _SENT_VS_PLANNED_TEMPLATE.replace("{clean_list}", CLEAN_REMINDER_LIST_SQL)
