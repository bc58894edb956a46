"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the
columns of the documents table; the last one returns packed sequences. Between stages
the documents are written to the shared work folder and read again, so a lost executor
or a restart costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import decontamination, packing, personal_data, quality_rules, simhash_dedup
from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``document``, with a unique number ``row`` each, stored so that it stays the same in every scan."""
    stored = fresh_dir(spark, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")).write.parquet(stored)
    return spark.read.parquet(stored)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat this id one stays, and one without an id only where its group has no other.
    """
    rows = _numbered(spark, docs)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _numbered(spark, docs)
    found = decontamination.find_contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), spark.read.parquet(table_path(folder, "benchmark")))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text")).alias("document")
    masked = personal_data.find_personal_data(docs.select(others, "text"), personal_data.train(docs))
    new = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*((new[c] if c in new else F.col("document")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of ``folder``; returns the packed sequences."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
