"""Numbering new rows after the highest existing key.

A global ``row_number`` would sort every new row in one task. Instead the
keyless rows are range-partitioned on the stated order, numbered within
each partition, and shifted by the row counts of the partitions before them
(one small row per partition). The range-partitioned rows are checkpointed
first, so counting and numbering see the same partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.session import cut_lineage


def max_key(df: DataFrame, key: str) -> int:
    """Highest non-NULL key, 0 for none."""
    return int(df.agg(F.max(key)).first()[0] or 0)


def assign_keys(df: DataFrame, key: str, order_by: list[str], out: str = "AssignedID", partitions: int | None = None) -> DataFrame:
    """Copy ``key`` into ``out``, numbering rows without a key from max(key) + 1 in ``order_by`` order.

    Numbers are consecutive with no gaps and do not depend on partitioning:
    rows equal in ``order_by`` are ordered by their other sortable columns.
    """
    spark = df.sparkSession
    start = max_key(df, key)
    keyed = df.where(F.col(key).isNotNull()).withColumn(out, F.col(key))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The other sortable columns break ties of ``order_by``: range partitioning
    # then splits a common order value over several tasks, and equal-ordered
    # rows get the same numbers however the input is partitioned.
    nested = (T.ArrayType, T.MapType, T.StructType, T.VariantType)
    ties = [f.name for f in df.schema.fields if f.name not in order_by and f.name != key and not isinstance(f.dataType, nested)]
    order_by = [*order_by, *ties]
    ranged = cut_lineage(
        df.where(F.col(key).isNull()).repartitionByRange(n, *order_by).withColumn("__p", F.spark_partition_id())
    )
    counts = ranged.groupBy("__p").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.select(
        "__p",
        (F.sum("__c").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).fillna(0, ["__before"])
    numbered = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__p").orderBy(*order_by)))
    assigned = (
        numbered.join(F.broadcast(offsets), "__p")
        .withColumn(out, (F.lit(start) + F.col("__before") + F.col("__rn")).cast("long"))
        .drop("__p", "__rn", "__before")
    )
    return keyed.unionByName(assigned)
