"""What several text operators share: reading tables, intermediate results
that survive lost executors, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.session import new_run_dir

WORD_SPLIT = r"[\x20\x09-\x0D]+"
"""White space between words: space, tab, line breaks, vertical tab and form feed."""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and read it from there, so later steps neither compute it again nor
    depend on any executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the
    component is named by one of its nodes.

    Each pass points every node at the neighbour (or itself) with the
    smallest pseudo-random rank and contracts the links to those neighbours.
    Ranks change with each pass, so long chains shrink by a constant share
    per pass just as stars do.  Self-links and repeated links do no harm; an
    empty link table gives an empty result.
    """
    links = saved(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    members = None
    turn = 0
    while members is None or not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("r"), F.col(c).alias("n"))
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("m"))
        parent = saved(near.select(F.col("a").alias("node"), F.least("m", rank("a"))["n"].alias("parent")), "parents")
        to_a = parent.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        to_b = parent.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        if members is None:
            members = parent.select("node", F.col("parent").alias("component"))
        else:
            step = parent.select(F.col("node").alias("component"), "parent")
            members = members.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        links = saved(
            links.join(to_a, "a").join(to_b, "b").where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    return members
