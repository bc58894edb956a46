"""Labelled examples for the nearest-neighbour classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: int = 0) -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents, chosen by a hash of their id.

    Rows without a label are left out, and a repeated row of labels counts once.
    The chosen labels are broadcast; ``most`` bounds their number.
    """
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(most)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
