"""Webhook request logs: validation, log lines, response envelopes and payload parsing.

The handlers receive JSON requests and answer with a fixed envelope. These
jobs replay the request log as DataFrames: payloads are parsed once with
``try_parse_json`` into a variant (invalid or truncated JSON gives NULL), and
members are read with typed variant accessors, all inside the JVM.
Form-encoded bodies are split and URL-decoded with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.session import fresh_dir
from docketflow.sources.tables import read_table

LOG_PREFIX = "request: "
MAIN_BODY_PREFIX = "hello cdk. path hit: "
# Fixed response bodies of the handlers other than main, as they answer.
HANDLER_BODIES = {
    "sender": "this lambda will read from an sqs queue\n {}",
    "response": "this lambda handles message responses from trudialog.",
    "status": "this lambda handles fetching message statuses",
}
RESPONSE_HEADERS = {"Content-Type": "application/json"}


def parsed_payload(payload: Column | str = "Payload") -> Column:
    """The payload as a variant, or NULL when it is not valid JSON."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def string_member(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object when it is a string, else NULL."""
    path = f"$.{name}"
    member = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(v, path, "string"))


def with_payload(requests: DataFrame) -> DataFrame:
    return requests.withColumn("__v", parsed_payload("Payload"))


def request_log_lines(requests: DataFrame) -> DataFrame:
    """'request: ' and the payload object re-serialised as JSON; NULL when not an object."""
    r = with_payload(requests)
    return r.select(
        "RequestID",
        "Handler",
        F.when(is_object(F.col("__v")), F.concat(F.lit(LOG_PREFIX), F.to_json(F.col("__v")))).alias("LogLine"),
    )


def request_envelopes(requests: DataFrame) -> DataFrame:
    """The response each handler gives, or NULLs for a request it cannot serve."""
    r = with_payload(requests)
    v = F.col("__v")
    path = string_member(v, "path")
    valid = is_object(v) & ((F.col("Handler") != "main") | path.isNotNull())
    body = F.when(F.col("Handler") == "main", F.concat(F.lit(MAIN_BODY_PREFIX), path, F.lit("\n")))
    for handler, text in HANDLER_BODIES.items():
        body = body.when(F.col("Handler") == handler, F.lit(text))
    headers = F.create_map(*[F.lit(x) for kv in RESPONSE_HEADERS.items() for x in kv])
    return r.select(
        "RequestID",
        "Handler",
        path.alias("Path"),
        valid.alias("Valid"),
        F.when(valid, F.lit(200)).alias("StatusCode"),
        F.when(valid, headers).alias("Headers"),
        F.when(valid, body).alias("Body"),
    )


def rejection_reason(payload: Column, v: Column) -> Column:
    """First of null_payload, bad_json, no_path; NULL for a request that can be handled."""
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(~is_object(v), F.lit("bad_json"))
        .when(string_member(v, "path").isNull(), F.lit("no_path"))
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests that can be handled, quarantined requests with a Reason)."""
    r = with_payload(requests).withColumn("Reason", rejection_reason(F.col("Payload"), F.col("__v")))
    clean = r.where(F.col("Reason").isNull()).drop("__v", "Reason")
    bad = r.where(F.col("Reason").isNotNull()).select("RequestID", "Handler", "ReceivedAt", "Reason")
    return clean, bad


def quarantine_requests(spark: SparkSession, requests: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write handled requests on and failing ones aside; return the quarantine as stored.

    Both outputs are produced from one cached validation pass.
    """
    validated = with_payload(requests).withColumn("Reason", rejection_reason(F.col("Payload"), F.col("__v"))).drop("__v")
    validated = validated.persist()
    try:
        validated.where(F.col("Reason").isNull()).drop("Reason").write.mode("overwrite").parquet(clean_dir)
        validated.where(F.col("Reason").isNotNull()).select("RequestID", "Handler", "ReceivedAt", "Reason").write.mode(
            "overwrite"
        ).parquet(quarantine_dir)
    finally:
        validated.unpersist()
    return spark.read.schema("RequestID bigint, Handler string, ReceivedAt timestamp, Reason string").parquet(quarantine_dir)


def _form_pairs(body: Column) -> Column:
    """Array of (k, v) structs of a form-encoded body, both URL-decoded; a ``%`` that encodes nothing stays."""

    def decoded(text: Column) -> Column:
        return F.try_url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))

    return F.transform(
        F.split(body, "&"),
        lambda p: F.struct(
            decoded(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, decoded(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias("v"),
        ),
    )


def form_value(pairs: Column, key: str) -> Column:
    """Value of the first pair named ``key``, or NULL when absent."""
    return F.get(F.filter(pairs, lambda kv: kv["k"] == F.lit(key)), 0)["v"]


def _form_requests(requests: DataFrame, handler: str) -> DataFrame:
    r = requests.where(F.col("Handler") == handler).dropDuplicates(["RequestID"])
    r = with_payload(r)
    body = F.when(is_object(F.col("__v")), string_member(F.col("__v"), "body"))
    return r.select("RequestID", "ReceivedAt", _form_pairs(body).alias("__pairs")).where(F.col("__pairs").isNotNull())


def parse_status_webhooks(requests: DataFrame) -> DataFrame:
    """Typed delivery callbacks from logged status-handler requests."""
    r = _form_requests(requests, "status")
    mid = form_value(F.col("__pairs"), "MessageID")
    status = form_value(F.col("__pairs"), "MessageStatus")
    return r.where(mid.rlike(r"\A[0-9]+\z") & (status != "") & mid.try_cast("long").isNotNull()).select(
        "RequestID", mid.cast("long").alias("MessageID"), status.alias("Status"), "ReceivedAt"
    )


def parse_reply_webhooks(requests: DataFrame) -> DataFrame:
    """Typed inbound replies from logged reply-handler requests."""
    r = _form_requests(requests, "response")
    sender = form_value(F.col("__pairs"), "From")
    body = F.coalesce(form_value(F.col("__pairs"), "Body"), F.lit(""))
    return r.where(sender.isNotNull()).select("RequestID", sender.alias("FromNumber"), body.alias("Body"), "ReceivedAt")


def run_request_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return request_log_lines(read_table(spark, path, "webhook_requests"))


def run_request_envelopes(spark: SparkSession, path: str) -> DataFrame:
    return request_envelopes(read_table(spark, path, "webhook_requests"))


def run_malformed_request_quarantine(spark: SparkSession, path: str) -> DataFrame:
    out = fresh_dir(spark, "requests")
    return quarantine_requests(spark, read_table(spark, path, "webhook_requests"), f"{out}/clean", f"{out}/quarantine")


def run_parse_status_webhooks(spark: SparkSession, path: str) -> DataFrame:
    return parse_status_webhooks(read_table(spark, path, "webhook_requests"))


def run_parse_reply_webhooks(spark: SparkSession, path: str) -> DataFrame:
    return parse_reply_webhooks(read_table(spark, path, "webhook_requests"))
