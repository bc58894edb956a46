"""Read the court and messaging tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketflow.schemas import ALL_TABLES, COURT_TABLES


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(ALL_TABLES[name].schema).parquet(table_path(path, name))


class Tables:
    """The tables of one folder, read lazily on first access by name.

    ``t.case_hearings`` returns the DataFrame of ``case_hearings.parquet``.
    Tables can also be supplied directly, which tests and jobs use to run the
    same operators over in-memory or freshly written data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._path = path
        self._frames: dict[str, DataFrame] = dict(frames)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if name not in ALL_TABLES:
                raise AttributeError(name)
            if self._path is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self._spark, self._path, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self._spark, self._path, **frames)


def load_tables(spark: SparkSession, path: str) -> Tables:
    """The bundle of all tables in ``path``."""
    return Tables(spark, path)


def court_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The eight court tables of ``path``, keyed by table name."""
    return {name: read_table(spark, path, name) for name in COURT_TABLES}
