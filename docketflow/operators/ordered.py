"""Per-key ordered lookups that split a busy key over many tasks.

A window partitioned by a key holds each key in one task. When one key may
hold a large share of all rows (a message with a flood of callbacks), the
rows are instead range-partitioned on (key, order): a busy key then spans
several consecutive partitions, each computes its part with a window over
(key, partition), and a small summary carries values across partition
boundaries. Only keys that cross a boundary need a carried value,
at most one per partition, so the carried rows are broadcast and the rows
themselves are not shuffled again to join them. The range-partitioned rows
are checkpointed first, so every step sees the same boundaries even if a
task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.session import cut_lineage


def _ranged(df: DataFrame, cols: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *cols).withColumn("__p", F.spark_partition_id()))


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str], out: str = "prev", partitions: int | None = None) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the preceding row of the same key in ``order``.

    NULL for each key's first row. ``order`` should identify rows within a key.
    """
    ranged = _ranged(df, [key, *order], partitions)
    w = Window.partitionBy(key, "__p").orderBy(*order)
    local = ranged.withColumn(out, F.lag(F.struct(*cols)).over(w))
    # The last row of each partition: if its key goes on in the next partition
    # that has rows, it precedes the first row there. One row per partition
    # is few enough for one window and a broadcast, whatever the data's size.
    last = ranged.groupBy("__p").agg(F.max(F.struct(F.col(key).alias("__key"), *order, *cols)).alias("__last"))
    before = F.lag("__last").over(Window.orderBy("__p"))
    carry = last.select("__p", before.alias("__last")).where(F.col("__last").isNotNull()).select(
        F.col("__last.__key").alias(key), "__p", F.struct(*[F.col(f"__last.{c}").alias(c) for c in cols]).alias("__carry")
    )
    return (
        local.join(F.broadcast(carry), [key, "__p"], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("__carry")))
        .drop("__p", "__carry")
    )


def with_min_over_later(df: DataFrame, key: str, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over rows of the same key with a strictly greater ``order``.

    NULL when no such row exists. Rows with equal (key, order) always share a
    range partition, so "strictly later" is decided within a partition and
    every later partition of the key lies wholly after it.
    """
    ranged = _ranged(df, [key, order], partitions)
    later_here = Window.partitionBy(key, "__p").orderBy(F.col(order).desc()).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__here", F.min(value).over(later_here))
    per_part = ranged.groupBy(key, "__p").agg(F.min(value).alias("__pmin"))
    later_parts = Window.partitionBy(key).orderBy(F.col("__p").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(key, "__p", F.min("__pmin").over(later_parts).alias("__after")).where(
        F.col("__after").isNotNull()
    )
    # Only a partition's last key can continue into a later partition, so at
    # most one carry row per partition remains: a proven bound to broadcast.
    return (
        local.join(F.broadcast(carry), [key, "__p"], "left")
        .withColumn(out, F.least(F.col("__here"), F.col("__after")))
        .drop("__p", "__here", "__after")
    )
