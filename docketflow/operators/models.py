"""Learned scores: delivery-failure risk of each sent reminder and the intent of each reply.

Both train Spark ML pipelines on the labelled rows outside a held-out slice
(ids divisible by ``holdout_every``) and score every row; the held-out slice
measures quality. Training and scoring are distributed; only model
coefficients reach the driver.

Delivery failure features come from the message itself (language tag, area
code, court-local send hour and weekday, whether it repeats an earlier text
for the same hearing) and from other messages' outcomes: failure rates of
its number, area code and language among training messages, each leaving
the message's own label out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.functions.phones import area_code
from docketflow.functions.timeutil import local_wall_clock
from docketflow.operators.messaging import FAILED_STATUSES, final_status
from docketflow.sources.tables import Tables, load_tables

HOLDOUT_EVERY = 5
INTENTS = ("confirm", "opt_out", "reschedule", "question", "other")


def _in_training(id_col: str, holdout_every: int) -> Column:
    return F.pmod(F.col(id_col), F.lit(holdout_every)) != 0


def failure_labels(callbacks: DataFrame) -> DataFrame:
    """MessageID and Label: 1 for a final undelivered/failed, 0 for delivered."""
    s = F.col("FinalStatus")
    return final_status(callbacks).select(
        "MessageID", F.when(s.isin(*FAILED_STATUSES), 1.0).when(s == "delivered", 0.0).alias("Label")
    ).where(F.col("Label").isNotNull())


def with_leave_one_out_rate(df: DataFrame, key: str, out: str, prior: float, strength: float = 5.0) -> DataFrame:
    """Add ``out``: the smoothed failure rate of ``key`` among training rows, leaving the row's own label out.

    Per-key sums are a partially aggregated group-by joined back on the key,
    so a common key (a language, a shared line) never gathers in one task.
    """
    stats = (
        df.where("__train")
        .groupBy(key)
        .agg(F.sum("Label").alias("__f"), F.count(F.lit(1)).cast("double").alias("__n"))
    )
    own = F.when(F.col("__train"), F.col("Label")).otherwise(F.lit(0.0))
    own_n = F.when(F.col("__train"), F.lit(1.0)).otherwise(F.lit(0.0))
    fails = F.coalesce(F.col("__f"), F.lit(0.0)) - own
    n = F.coalesce(F.col("__n"), F.lit(0.0)) - own_n
    return (
        df.join(stats, key, "left")
        .withColumn(out, (fails + F.lit(prior * strength)) / (n + F.lit(strength)))
        .drop("__f", "__n")
    )


def delivery_failure_scores(t: Tables, holdout_every: int = HOLDOUT_EVERY) -> DataFrame:
    """MessageID and FailureProbability for every sent message."""
    labels = failure_labels(t.status_callbacks)
    local = local_wall_clock("SentAt")
    # The first text per (hearing, number) by a partially aggregated min, joined
    # back, rather than a window that would gather a busy pair in one task.
    first_text = t.sent_messages.groupBy("CaseEventID", "ToNumber").agg(
        F.min(F.struct("SentAt", "MessageID")).MessageID.alias("__first")
    )
    msgs = (
        t.sent_messages.join(labels, "MessageID", "left")
        .join(first_text, ["CaseEventID", "ToNumber"], "left")
        .withColumn("__train", F.col("Label").isNotNull() & _in_training("MessageID", holdout_every))
        .select(
            "MessageID",
            "Label",
            "__train",
            "ToNumber",
            F.coalesce(F.col("Language"), F.lit("<none>")).alias("Lang"),
            area_code("ToNumber").alias("Area"),
            F.hour(local).cast("double").alias("Hour"),
            F.dayofweek(local).cast("string").alias("Weekday"),
            (F.col("MessageID") != F.coalesce(F.col("__first"), F.col("MessageID"))).cast("double").alias("Repeat"),
        )
    )
    prior = float(msgs.where("__train").agg(F.avg("Label")).first()[0] or 0.0)
    feats = with_leave_one_out_rate(msgs, "ToNumber", "NumberRate", prior)
    feats = with_leave_one_out_rate(feats, "Area", "AreaRate", prior)
    feats = with_leave_one_out_rate(feats, "Lang", "LangRate", prior)
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in ("Lang", "Weekday")
    ]
    encoder = OneHotEncoder(inputCols=["Lang_i", "Weekday_i"], outputCols=["Lang_v", "Weekday_v"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["Lang_v", "Weekday_v", "Hour", "Repeat", "NumberRate", "AreaRate", "LangRate"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="Label", maxIter=20, regParam=0.001)
    # Reused by fitting and scoring; recomputable from lineage if an executor is lost.
    feats = feats.persist()
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(feats.where("__train"))
    return model.transform(feats).select(
        "MessageID", vector_to_array("probability")[1].cast("double").alias("FailureProbability")
    )


@F.pandas_udf(T.StringType())
def normalized_text(body: pd.Series) -> pd.Series:
    """Compatibility-normalised, trimmed, lower-cased text (full-width letters fold to ASCII)."""
    return body.map(lambda b: "" if b is None else unicodedata.normalize("NFKC", b).strip().lower())


def reply_intents(replies: DataFrame, holdout_every: int = HOLDOUT_EVERY) -> DataFrame:
    """ReplyID and Intent for every distinct reply."""
    r = replies.dropDuplicates(["ReplyID"]).select(
        "ReplyID", "IntentLabel", normalized_text(F.col("Body")).alias("Text")
    )
    # Words are runs of letters and digits; other symbols (emoji, '?') are kept as their own tokens.
    tokens = F.filter(
        F.split(F.regexp_replace("Text", r"([^\p{L}\p{N}\s])", " $1 "), r"\s+"), lambda x: x != ""
    )
    r = r.withColumn("Words", F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("<empty>"))))
    r = r.withColumn("Whole", F.array(F.concat(F.lit("="), F.col("Text"))))
    bigrams = NGram(n=2, inputCol="Words", outputCol="Bigrams")
    r = bigrams.transform(r).withColumn("Terms", F.concat("Words", "Bigrams", "Whole")).select(
        "ReplyID", "IntentLabel", "Terms"
    )
    # Reused by every optimiser pass and by scoring; recomputable from lineage if an executor is lost.
    r = r.persist()
    train = r.where(F.col("IntentLabel").isin(*INTENTS) & _in_training("ReplyID", holdout_every))
    label_index = StringIndexer(inputCol="IntentLabel", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="Terms", outputCol="tf", numFeatures=1 << 16),
            NaiveBayes(featuresCol="tf", labelCol="label", smoothing=0.5, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="Intent", labels=label_index.labels),
        ]
    )
    model = pipeline.fit(label_index.transform(train))
    return model.transform(r).select("ReplyID", "Intent")


def run_delivery_failure_model(spark: SparkSession, path: str) -> DataFrame:
    return delivery_failure_scores(load_tables(spark, path))


def run_reply_intent_classifier(spark: SparkSession, path: str) -> DataFrame:
    return reply_intents(load_tables(spark, path).inbound_replies)
