"""Mixing sources to target weights, by whole documents.

Each source has a target number of words, and so a rate at which its documents
are taken: the whole part is taken of every document, the rest is a
fractional copy that has to become none or one.  Pivotal rounding settles
the fractions: of two documents one hands words to the other until either
has no copy or a whole one, in the direction that a coin decides whose odds
leave every document's expected number of copies as it was.  No words are
lost on the way, so a source ends within one document of its target.

The documents of a source are settled in blocks of about 64 side by side, the
one document left in each block goes on to the next level, and so on up a
tree until one is left for a source.  No task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table, word_count
from callmetrics.session import bounded_broadcast

BLOCK = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, documents, target)`` from ``sizes`` ``(source, size)``.

    Sources in code point order, null last, have the ``weights`` in turn and
    share ``share`` times all words by them.  A source's target stops at ``most``
    times its words; the excess goes to the others by weight, until no target is above.

    One row per source passes through one task, never the documents.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = Window.orderBy(F.col("source").isNull(), "source")
    weighed = by_source.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(place) - 1) % len(weights)))
    # In order of room per weight, the sources that reach their limit come first.
    room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = room.rowsBetween(Window.unboundedPreceding, -1), room.rowsBetween(0, Window.unboundedFollowing)
    level = (
        share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    levelled = weighed.select(
        "*", (most * F.col("source_size") > level * F.col("weight")).alias("below"), F.struct(F.row_number().over(room), level.alias("words")).alias("level")
    )
    shared = F.min(F.when(F.col("below"), F.col("level"))).over(everything)["words"]
    # least() passes over a null level, which means that all sources are at their limit.
    return levelled.select(
        "source", "source_size", "documents", F.least(most * F.col("source_size"), shared * F.col("weight")).cast("double").alias("target")
    )


def _coin(id: Column, level: int) -> Column:
    """Pseudo-random number from 0 to 1, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(id, F.lit(level)), 11) / float(1 << 53)


def _settle(items: Column, level: int) -> Column:
    """Pivotal rounding along an array: documents settled, and the one left with a fraction."""

    def step(state: Column, x: Column) -> Column:
        c = state["left"]
        up = F.least((1 - c["part"]) * c["size"], x["part"] * x["size"])  # words that c could get from x
        down = F.least(c["part"] * c["size"], (1 - x["part"]) * x["size"])  # and x from c
        moved = F.when(_coin(x["key"], level) * (up + down) < down, up).otherwise(-down)
        mine, other = c["part"] + moved / c["size"], x["part"] - moved / x["size"]
        # Whichever of the two is nearer to a whole number has reached it.
        mine_done = F.abs(mine - F.round(mine)) * c["size"] <= F.abs(other - F.round(other)) * x["size"]
        done = F.when(mine_done, c.withField("part", F.round(mine))).otherwise(x.withField("part", F.round(other)))
        left = F.when(mine_done, x.withField("part", other)).otherwise(c.withField("part", mine))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("left"))

    start = F.struct(F.slice(items, 1, 0).alias("done"), F.get(items, F.lit(0)).alias("left"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


def copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the targets of the sources.

    The first table has ``(id, text_hash, source, size, rows, copies)``; rows
    that agree in id, text and source count as one document of ``rows`` times
    the size, and each of them is taken ``copies`` times.  Documents without words
    don't matter to a target and are taken at their source's rate, by a coin of their own;
    a source without any words is taken once.
    """
    documents = saved(
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("id", "text_hash", "source", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    targets = saved(source_targets(documents.select("source", F.explode(F.array_repeat("size", F.col("rows").cast("int"))).alias("size")), weights, share, most), "targets")
    rates = bounded_broadcast(targets.select(F.col("source").alias("of"), "documents", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)).alias("rate")))
    items = documents.join(rates, documents["source"].eqNullSafe(rates["of"])).select(
        F.struct(
            (F.col("size") * F.col("rows")).alias("size"), F.xxhash64("id", "text_hash").alias("key"), "id", "text_hash", "source", "rows",
            F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("part"), "documents",
        ).alias("item")
    )
    done = lambda item, part: (item["whole"] + part).cast("int").alias("copies")
    out = [items.where("item.size = 0").select("item", done(F.col("item"), (_coin(F.col("item.key"), 0) < F.col("item.part")).cast("int")))]
    left = items.where("item.size > 0")
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    level, reach = 1, BLOCK
    while True:
        blocks = F.ceil(F.col("item.documents") / reach)
        block = F.pmod(F.xxhash64("item.key", F.lit(-level)), blocks)
        settled = saved(
            left.groupBy("item.source", block.alias("block"))
            .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
            .select(_settle(F.col("items"), level).alias("s")).select("s.*"),
            "settled",
        )
        out.append(settled.select(F.explode("done").alias("item")).select("item", done(F.col("item"), F.col("item.part"))))
        left = settled.select(F.col("left").alias("item"))
        if reach >= most_documents:
            break
        level, reach = level + 1, reach * BLOCK
    out.append(left.select("item", done(F.col("item"), F.round("item.part"))))
    taken = out[0]
    for more in out[1:]:
        taken = taken.union(more)
    columns = ["item.id", "item.text_hash", "item.source", (F.col("item.size") / F.col("item.rows")).cast("long").alias("size"), "item.rows", "copies"]
    return taken.select(*columns), targets


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix: every row of ``docs`` as often as it is taken, with all columns unchanged."""
    taken = saved(copies(docs, weights, share, most)[0].where("copies > 0").select("id", "text_hash", F.col("source").alias("of"), "copies"), "copies")
    match = docs["doc_id"].eqNullSafe(taken["id"]) & (F.xxhash64(docs["text"]) == taken["text_hash"]) & docs["source"].eqNullSafe(taken["of"])
    again = F.explode(F.array_repeat(F.lit(True), taken["copies"])).alias("_again")
    return docs.join(taken, match).select(*[docs[c] for c in docs.columns], again).drop("_again")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all documents takes of each, beside the sizes and targets of their sources."""
    taken, targets = copies(table(spark, tables_dir, "documents"))
    targets = bounded_broadcast(targets.withColumnRenamed("source", "of"))
    rows = taken.select("*", F.explode(F.array_repeat(F.lit(True), F.col("rows").cast("int"))).alias("row"))
    return rows.join(targets, rows["source"].eqNullSafe(targets["of"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
