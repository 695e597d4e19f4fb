"""Deleting passages that repeat: runs of whole lines that stood earlier already.

The corpus is read as sequences of line ids.  A suffix array over them is
built by prefix doubling: positions are ranked by their line, then by the
first 2, 4, 8 ... lines from there on, each ranking sorting pairs of the
ranks before.  Suffixes that share a prefix of at least ``min_words`` words form an
interval of that order, and two overlapping ranks name any such prefix exactly.  In
each interval the earliest position is the original, the others are later copies.

Since blank lines are passed over, a prefix of ``min_words`` words has at most that
many lines, which bounds the number of doublings whatever the size of the
corpus.  A line that occurs once can't be part of a repeated run, so only
repeated lines are ranked at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table
from callmetrics.session import bounded_broadcast

RANKS_TO_BROADCAST = 500_000
"""Rows of three numbers that every executor may hold; beyond it the joins shuffle."""


def _line_ids(text: Column) -> Column:
    """For each line with words: its number, two halves of a 128-bit hash and its words."""

    @F.arrow_udf("array<struct<line:int,h1:bigint,h2:bigint,words:int>>")
    def line_ids(texts: pa.Array) -> pa.Array:
        numbers, hashes, words, ends = [], [], [], [0]
        for text in texts:
            for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                if n := len(line.split()):
                    numbers.append(number)
                    hashes.append(xxhash.xxh3_128_digest(line.strip()))
                    words.append(n)
            ends.append(len(numbers))
        halves = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
        items = pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(words, pa.int32())],
            ["line", "h1", "h2", "words"],
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)

    return line_ids(text.cast("binary"))


def _ranks(positions: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Rank, in sort order, of every pair (first, second) that occurs more than once."""
    pairs = positions.groupBy(F.col(first).alias("p1"), F.col(second).alias("p2")).count().where("count > 1 AND p2 IS NOT NULL")
    # The id grows along the sorted partitions, so it keeps the order.
    ranks = saved(pairs.select("p1", "p2").orderBy("p1", "p2").withColumn(name, F.monotonically_increasing_id()), "ranks")
    return bounded_broadcast(ranks, RANKS_TO_BROADCAST)


def repeated_lines(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, text_hash, lines)``: numbers (from 0) of the lines to delete, for documents that have any.

    A line goes if it lies in a run of lines, of ``min_words`` words or more in
    all, that also starts at an earlier position: in a document with a smaller id
    or further up in the same one.  Null ids come first.  Lines are compared
    without outer white space.  Rows that agree in id and text count as one document.
    """
    lines = saved(
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(_line_ids(F.col(text))).alias("i", "l"))
        .select("id", "text_hash", "i", "l.*"),
        "lines",
    )
    known = _ranks(lines, "h1", "h2", "r0")
    in_doc = Window.partitionBy("id", "text_hash").orderBy("i")
    stretch = Window.partitionBy("id", "text_hash", "stretch")
    ahead = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    behind = stretch.orderBy("after").rangeBetween(-(min_words - 1), 0)
    runs = (
        lines.join(known, (F.col("h1") == F.col("p1")) & (F.col("h2") == F.col("p2")))
        .select("id", "text_hash", "i", "line", "words", "r0", F.lag("i").over(in_doc).alias("previous"), F.dense_rank().over(in_doc).alias("n"))
        .where("previous IS NULL OR previous <> i")  # repeated rows
        .withColumn("stretch", F.col("i") - F.col("n"))
        .withColumn("after", F.sum("words").over(stretch.orderBy("i")))
        .withColumn("before", F.col("after") - F.col("words"))
        .withColumn("total", F.max("after").over(stretch))
        .where(F.col("total") >= min_words)
        # Lines of the shortest run of min_words words that starts or ends here, if there is one.
        .withColumn("down", F.when(F.max("after").over(ahead) - F.col("before") >= min_words, F.count("*").over(ahead)))
        .withColumn("up", F.when(F.col("after") - F.min("before").over(behind) >= min_words, F.count("*").over(behind)))
        .drop("previous", "n", "words", "total")
    )
    runs = saved(runs, "runs")
    longest = runs.agg(F.max(F.greatest("down", "up"))).first()[0]
    if longest is None:
        return runs.where("false").select("id", "text_hash", F.array("line").alias("lines"))
    by_line = stretch.orderBy("i")
    levels = range(longest.bit_length())
    for k in levels[1:]:
        pairs = runs.withColumn("next", F.lead(f"r{k - 1}", 1 << (k - 1)).over(by_line))
        ranked = _ranks(pairs, f"r{k - 1}", "next", f"r{k}")
        match = (F.col(f"r{k - 1}") == F.col("p1")) & (F.col("next") == F.col("p2"))
        runs = saved(pairs.join(ranked, match, "left").drop("p1", "p2", "next"), "runs")

    # A run of n lines is named by n and, for the largest 2^k <= n, the ranks of
    # its first and of its last 2^k lines.
    ends = [F.lag(f"r{k}", (1 << k) - 1).over(by_line).alias(f"e{k}") for k in levels]
    runs = runs.select("*", *ends)

    def named(n: str, start: Column, first, last) -> Column:
        of_size = lambda k: (F.col(n) >= 1 << k) & (F.col(n) < 2 << k)
        fields = lambda k: F.struct(F.col(n).alias("n"), first(f"r{k}").alias("a"), last(f"e{k}").alias("b"), start.alias("start"))
        return F.coalesce(*[F.when(of_size(k), fields(k)) for k in levels])

    down = named("down", F.col("i"), F.col, lambda c: F.last(c).over(ahead))
    up = named("up", F.col("i") - F.col("up") + 1, lambda c: F.first(c).over(behind), F.col)
    found = runs.select("id", "text_hash", F.array(down, up).alias("both")).select("id", "text_hash", F.explode("both").alias("run"))
    found = found.select("id", "text_hash", "run.*")
    found = saved(found.where("a IS NOT NULL AND b IS NOT NULL"), "found")
    place = F.struct("id", "text_hash", "start")
    originals = (
        found.groupBy("n", "a", "b").agg(F.min(place).alias("original"), F.max(place).alias("latest"))
        .where("original < latest").drop("latest")
    )
    copies = found.join(originals, ["n", "a", "b"]).where(place > F.col("original"))
    numbered = runs.select(F.col("id").alias("of"), "text_hash", "i", "line")
    deleted = copies.select("id", "text_hash", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("i"))
    same_place = F.col("id").eqNullSafe(F.col("of")) & (deleted["text_hash"] == numbered["text_hash"]) & (deleted["i"] == numbered["i"])
    return (
        deleted.join(numbered, same_place).select("id", deleted["text_hash"], "line")
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the text shortened by what ``repeated_lines`` finds.

    Every row stays, with all columns; a copy of a whole document is left with
    an empty text.  Texts without such lines, null ones included, are untouched.
    """
    return _shortened(docs, min_words, id, text).drop("_deleted_lines")


def _shortened(docs: DataFrame, min_words: int, id: str, text: str) -> DataFrame:
    found = bounded_broadcast(saved(repeated_lines(docs, min_words, id, text), "deleted"))  # else all texts move
    match = docs[id].eqNullSafe(found["id"]) & (F.xxhash64(docs[text]) == found["text_hash"])
    lines = F.split(docs[text], "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found["lines"])
    short = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    columns = [F.when(found["lines"].isNull(), docs[c]).otherwise(short).alias(c) if c == text else docs[c] for c in docs.columns]
    return docs.join(found, match, "left").select(*columns, found["lines"].alias("_deleted_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after later copies of passages of 50 words or more are deleted, and the numbers of the lines deleted."""
    short = _shortened(table(spark, tables_dir, "documents"), 50, "doc_id", "text")
    return short.select("doc_id", "text", F.coalesce("_deleted_lines", F.array().cast("array<int>")).alias("deleted_lines"))
