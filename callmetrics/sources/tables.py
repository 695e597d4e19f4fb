"""The delivered input tables, read from a folder of Parquet files.

``call_records`` holds one row per delivered CSV line of the switches' call
detail records, every field still text, with the file it came in and when
that file landed.  ``cell_sites`` is the site list as delivered, also text.
``landed_files`` is the landing zone's manifest of delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.session import tasks_for

CALL_COLUMNS = [
    "call_id",
    "subscriber_id",
    "tower_id",
    "start_ts",
    "duration_seconds",
    "end_cause",
    "direction",
    "technology",
]
CALL_LINEAGE = ["source_file", "landed_at"]
SITE_COLUMNS = [
    "tower_id",
    "site_name",
    "city",
    "district",
    "capacity_channels",
    "commissioned_on",
]
MANIFEST_COLUMNS = ["source_file", "feed", "landed_at", "row_count", "byte_size"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def delivery(spark: SparkSession, base_dir: str) -> str:
    """Names the state of the delivered calls and sites by their files' paths, sizes and times; reads no file."""
    paths = [table_path(base_dir, name) for name in ("call_records", "cell_sites")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first()
    return f"{row.n}:{row.h}"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spreads a scan that arrived as fewer splits than the cluster has cores.

    A small table stored as one Parquet row group is read by one task, which
    would then also run every step before the first shuffle alone.  Hashing
    on ``key`` (the column the first shuffle groups by) lets that shuffle be
    the only one.  A table with enough splits is returned unchanged, keeping
    its map-side partial steps before the shuffle, unless a core's share exceeds
    ``session.ROWS_PER_TASK`` rows: adaptive execution merges partitions by their
    compressed size, and a task would then sort more than fits in memory.  The number
    of partitions then follows the rows (counted from the files' footers), so a
    task's share stays the same however large the table grows.
    """
    spark = df.sparkSession
    cores, needed = spark.sparkContext.defaultParallelism, tasks_for(df.count())
    if df.rdd.getNumPartitions() >= cores and needed <= cores:
        return df
    tasks = max(cores, needed)
    return df.repartition(tasks, key) if key else df.repartition(tasks)


def read_call_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(base_dir, "call_records")), key="call_id")


def read_cell_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "cell_sites"))


def read_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "landed_files"))
