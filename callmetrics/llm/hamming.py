"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, four for each 64-bit word.  If the first ``s`` of ``m``
segments have been searched up to ``r`` differing bits and the others up to ``r - 1``, a code not seen yet
differs in at least ``r * m + s`` bits.  The radius grows from 0, in the end segment by segment, and a query is
finished when its k-th verified distance is below that.  Until then it takes in
only codes that are no further away than the k-th one found so far.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callmetrics.llm.common import saved, table

WIDTH = 16
"""Bits of a segment."""

COSTLY = range(3, 6)
"""Radii at which each segment is searched in a step of its own; beyond, few queries are left."""


def sign_code(vector: Column, words: int = 1) -> Column:
    """Signs of a vector's components as bits, 64 to a word: a struct of longs.

    Components that a vector doesn't have count as not positive; null stays null.
    """
    none = F.lit(0).cast("long")
    bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))).otherwise(none)
    word = lambda w: F.aggregate(F.transform(F.slice(vector, 64 * w + 1, 64), bit), none, lambda code, b: code.bitwiseOR(b))
    return F.when(vector.isNotNull(), F.struct(*[word(w).alias(f"w{w}") for w in range(words)]))


def _segment(word: Column, s: int) -> Column:
    return F.shiftrightunsigned(word, s * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int")


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` with the fewest differing bits for each row of ``queries``.

    Both have ``id`` and ``code``, a long or a struct of longs; rows with a null are left out.  Returns
    ``(query_id, rank, id, distance)``; of equally distant rows the smaller ids come
    first, and a query's own id is not among its results.  Fewer than ``k`` rows
    come back only where the table has no more.

    Equal codes are searched once, and of each only the ``k + 1`` smallest ids can matter.
    """
    if isinstance(codes.schema["code"].dataType, LongType):
        codes, queries = (df.withColumn("code", F.when(F.col("code").isNotNull(), F.struct(F.col("code").alias("w0")))) for df in (codes, queries))
    names = codes.schema["code"].dataType.names
    words = lambda code: [F.col(f"{code}.{name}") for name in names]
    segments_of = lambda code: [_segment(word, s) for word in words(code) for s in range(64 // WIDTH)]
    total = len(names) * 64 // WIDTH
    valid = "id IS NOT NULL AND code IS NOT NULL"
    first_ids = codes.where(valid).dropDuplicates(["id", "code"]).withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k + 1)
    index = saved(first_ids.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    rows = index.agg(F.sum(F.size("ids"))).first()[0] or 0
    wanted = min(k + 1, rows)
    asked = saved(queries.where(valid).select("id", "code").distinct(), "queries")
    segments = index.select(F.col("code").alias("other"), "ids", F.posexplode(F.array(*segments_of("code"))).alias("s", "part"))
    apart = [own.bitwiseXOR(other) for own, other in zip(words("code"), words("other"))]
    distance = reduce(Column.__add__, map(F.bit_count, apart))
    segment_distances = [F.bit_count(_segment(word, s)) for word in apart for s in range(64 // WIDTH)]
    best_first = Window.partitionBy("code").orderBy("distance", "id")
    open_queries, best, finished = asked.select("code", F.lit(64 * len(names)).alias("furthest")).distinct(), None, []
    steps = [(r, found) for r in range(WIDTH + 1) for found in ([[s] for s in range(total)] if r in COSTLY else [range(total)])]
    for radius, searched in steps if rows else ():
        flips = F.expr(f"array({', '.join(str(sum(1 << b for b in bits)) for bits in combinations(range(WIDTH), radius))})")
        own = F.array(*[F.struct(F.lit(s).alias("s"), segments_of("code")[s].alias("own")) for s in searched])
        probes = open_queries.select("code", "furthest", F.explode(own).alias("at")).select("*", F.explode(flips).alias("flip"))
        probes = probes.select("code", "furthest", "at.s", F.col("at.own").bitwiseXOR(F.col("flip")).alias("part"))
        # A code is met by the first of its nearest segments only: once over all steps.
        nearest_segment = reduce(Column.__and__, [d >= F.lit(radius) + (F.lit(s) < F.col("s")).cast("int") for s, d in enumerate(segment_distances)])
        # Spark takes the probes for as few as the queries they come from, and would broadcast them.
        met = probes.join(segments.hint("merge"), ["s", "part"]).where(nearest_segment & (distance <= F.col("furthest")))
        met = met.select("code", distance.alias("distance"), F.explode("ids").alias("id"))
        if best is not None:
            met = met.union(best.join(open_queries, "code", "left_semi"))
        ranked = met.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k + 1)
        best = saved(ranked, "nearest").drop("rank")
        covered = total * radius + searched[-1]
        reached = best.groupBy("code").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        done = reached.where((F.col("n") >= wanted) & ((F.col("last") <= covered) | F.lit((radius, searched) == steps[-1])))
        finished.append(best.join(done, "code", "left_semi"))
        still = open_queries.join(done, "code", "left_anti").join(reached.where(F.col("n") > k), "code", "left")
        open_queries = saved(still.select("code", F.coalesce("last", "furthest").alias("furthest")), "open")
        if open_queries.isEmpty():
            break
    if not finished:
        return asked.where("false").select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).alias("distance"))
    found = reduce(DataFrame.union, finished)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        asked.select(F.col("id").alias("query_id"), "code").join(found, "code").where(F.col("query_id") != F.col("id"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings by sign code for every embedding whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    codes = saved(vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding"), max(1, -(-longest // 64))).alias("code")), "sign-codes")
    return nearest(codes, codes.where("id % 20 = 0")).withColumnsRenamed({"query_id": "vec_id", "id": "neighbour_id"})
