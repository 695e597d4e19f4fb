"""Named tables in the session catalog, replaced by re-pointing.

A table is written to a new folder under a root, then the catalog name is
pointed at it.  Replacing a table therefore never deletes or overwrites
files: earlier versions stay where they were, and a reader holding the old
location is not disturbed mid-read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NAMESPACE = "callmetrics"


def ensure_namespace(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> None:
    """Creates the namespace if absent, located under ``root``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")


def table_name(name: str, namespace: str = NAMESPACE) -> str:
    return f"{namespace}.{name}"


def save_table(
    df: DataFrame,
    name: str,
    root: str,
    namespace: str = NAMESPACE,
    partition_by: list[str] | None = None,
    expected: int | None = None,
    built_from: str | None = None,
) -> int:
    """Writes ``df`` as a new Parquet version of table ``name`` and returns its row count.

    The count is read back from the written files' footers, so it checks
    what actually landed without a second pass over the data.  If it differs
    from ``expected`` the name stays with the version before.  ``built_from``
    is kept with the table and names the input of this version.
    """
    spark = df.sparkSession
    ensure_namespace(spark, root, namespace)
    path = f"{root}/tables/{name}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")  # row hashes hardly shrink otherwise
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = spark.read.parquet(path).count()
    if expected is not None:
        check_equal(name, written, expected)
    point_table(spark, table_name(name, namespace), path, df.schema, partitioned=bool(partition_by))
    if built_from is not None:
        spark.sql(f"ALTER TABLE {table_name(name, namespace)} SET TBLPROPERTIES ('built_from' = '{built_from} {path.rsplit('/', 1)[1]}')")
    return written


def is_built_from(spark: SparkSession, name: str, source: str, namespace: str = NAMESPACE) -> bool:
    """Whether the table exists and the version it now stands for was saved as built from ``source``."""
    full = table_name(name, namespace)
    if not spark.catalog.tableExists(full):
        return False
    stamp = spark.sql(f"SHOW TBLPROPERTIES {full}").where("key = 'built_from'").first()
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
    return stamp is not None and place is not None and stamp.value == f"{source} {place.data_type.rstrip('/').rsplit('/', 1)[1]}"


def point_table(
    spark: SparkSession, name: str, path: str, schema: StructType, source: str = "parquet", partitioned: bool = False, **options: str
) -> None:
    """Has the catalog name read the files in ``path``.

    If the name stands for a table with the same columns, its location changes
    by one catalog statement, so that a reader finds the version before or the new one, and
    never no table.  Partitions have locations of their own: a partitioned table is declared anew.
    """
    columns = [(f.name, f.dataType) for f in schema.fields]
    if not partitioned and spark.catalog.tableExists(name) and columns == [(f.name, f.dataType) for f in spark.table(name).schema.fields]:
        if not any(r.col_name == "# Partition Information" for r in spark.sql(f"DESCRIBE TABLE {name}").collect()):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=source, schema=schema, **options)
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def read_table(spark: SparkSession, name: str, columns: list[str] | None = None,
               namespace: str = NAMESPACE) -> DataFrame:
    """Scans a named table, optionally projected (the projection reaches the Parquet scan)."""
    df = spark.table(table_name(name, namespace))
    return df.select(*columns) if columns else df


class CheckFailed(AssertionError):
    """A row-count or reconciliation check did not hold."""


def check_equal(label: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise CheckFailed(f"{label}: expected {expected} rows, found {actual}")
