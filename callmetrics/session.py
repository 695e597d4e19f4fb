"""Session-level helpers: the shared work folder and size-checked broadcasts.

Operators never change session settings.  Folders that jobs write to live
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a
lost executor or a new session still finds them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension that may be broadcast to every executor.
# Site rows are a few hundred bytes, so this bounds a broadcast to tens of MB.
BROADCAST_MAX_ROWS = 100_000

# Call lines that one task sorts or numbers at a time: some 150 MB, so that it needn't spill.
ROWS_PER_TASK = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context or ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh folder of its own (as in tests); a
    cluster session without a shared folder is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="callmetrics-")
    sc.setCheckpointDir(base)
    return (sc.getCheckpointDir() or base).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path for one run's outputs under the shared folder; nothing exists there yet."""
    return f"{shared_dir(spark)}/callmetrics/{label}-{uuid.uuid4().hex[:12]}"


def tasks_for(rows: int) -> int:
    """The number of tasks that gives each at most about ``ROWS_PER_TASK`` of ``rows`` rows."""
    return max(1, -(-rows // ROWS_PER_TASK))


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder under the shared folder and reads
    it from there, so later steps neither compute it again nor depend on any
    executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged.

    Beyond the bound the join falls back to a shuffle join, where adaptive
    execution splits skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
