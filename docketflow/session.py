"""Session-level helpers: shared work folders, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that "
                "write intermediate tables or checkpoints"
            )
        root = tempfile.mkdtemp(prefix="docketflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def arrow_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Queries run inside hand rows to Python in Arrow batches of about ``max_bytes``, or one longer row.

    A task and its Python worker hold several copies of a batch, and Spark's own
    limit is 64 MB. The session's setting is put back at the end.
    """
    before = spark.conf.get(BATCH_BYTES_CONF, None)
    spark.conf.set(BATCH_BYTES_CONF, str(max_bytes))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, before)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` or None when it is remote."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
