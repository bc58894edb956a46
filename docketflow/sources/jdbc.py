"""Extract a table from the case database over JDBC in parallel key ranges.

Spark splits ``[lower, upper]`` of an integer key into ``partitions`` ranges
and reads each in its own task. Bounds are read from the database first when
not given. Zoneless timestamps stay zoneless (``preferTimestampNTZ``). The
extract is written to the store as Parquet so later jobs (and the integrity
audit) read one consistent copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from docketflow.schemas import ALL_TABLES


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple[int, int]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``key``."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    lo, hi = bounds or key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=props
    )


def extract_table(
    spark: SparkSession, url: str, source_table: str, name: str, out_dir: str, partitions: int, properties: dict[str, str] | None = None
) -> DataFrame:
    """Extract ``source_table`` into ``out_dir/<name>.parquet`` with the declared schema of ``name``.

    Ranges need an integer key. A table with a text key, such as the small code
    lookup, is read by one query.
    """
    spec = ALL_TABLES[name]
    if isinstance(spec.schema[spec.key_column].dataType, IntegralType):
        df = read_jdbc(spark, url, source_table, spec.key_column, partitions, properties)
    else:
        df = spark.read.jdbc(url, source_table, properties={"preferTimestampNTZ": "true", **(properties or {})})
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    target = f"{out_dir.rstrip('/')}/{name}.parquet"
    typed.write.mode("overwrite").parquet(target)
    return spark.read.schema(spec.schema).parquet(target)
