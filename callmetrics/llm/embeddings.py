"""Near-copies among embeddings by an inverted multi-index.

Vectors are cut in halves, each half has its own codebook, and the pairs of
codewords form a grid of cells.  A vector looks for its near-copies in the
cells nearest to it, in the order of summed distances of both halves, and goes on for
as many cells as would find the wanted share of neighbours that lie just at the
threshold.  What it meets there is verified by cosine in double precision.

Equal vectors are one row throughout.  A full cell is cut into blocks, each
task compares two blocks, and what leaves it is a count of links per vector
and a spanning tree of them, not the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import connected_components, saved, table

BLOCK = 2048


@dataclass
class MultiIndex:
    books: tuple[np.ndarray, np.ndarray]  # codewords of the first and second halves
    visits: int = 1

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        cut = self.books[0].shape[1]
        return [
            ((half[:, None, :] - book[None]) ** 2).sum(axis=2) if len(half) * book.size < 1 << 22
            else (half**2).sum(axis=1)[:, None] - 2 * half @ book.T + (book**2).sum(axis=1)
            for half, book in zip((vectors[:, :cut], vectors[:, cut:]), self.books)
        ]

    def cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """Numbers of the nearest cells of each vector, nearest first.

        Of the cells in order of distance, the ``n``-th has codewords whose
        places in the two sorted lists have a product of at most ``n``; only those are looked at.
        """
        visits = visits or self.visits
        first, second = self._distances(vectors)
        order1, order2 = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        i, j = np.array([(i, j) for i in range(first.shape[1]) for j in range(second.shape[1]) if (i + 1) * (j + 1) <= visits]).T
        sums = np.take_along_axis(first, order1, 1)[:, i] + np.take_along_axis(second, order2, 1)[:, j]
        best = np.argsort(sums, axis=1, kind="stable")[:, :visits]
        cells = order1[:, i] * second.shape[1] + order2[:, j]
        return np.take_along_axis(cells, best, 1)


def _codebook(points: np.ndarray, codewords: int, random: np.random.Generator) -> np.ndarray:
    """K-means from a random start."""
    book = points[random.choice(len(points), codewords, replace=False)]
    for _ in range(15):
        nearest = ((points**2).sum(axis=1)[:, None] - 2 * points @ book.T + (book**2).sum(axis=1)).argmin(axis=1)
        book = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else book[c] for c in range(codewords)])
    return book


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for about 200 of ``rows`` vectors a cell, and the cells to visit.

    For each sampled vector a neighbour at exactly the threshold is made up in
    a random direction; the visits are those that find ``recall`` of them.
    """
    random = np.random.default_rng(11)
    codewords = int(min(max(1, (rows / 200) ** 0.5), 256, len(sample)))
    cut = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :cut], codewords, random), _codebook(sample[:, cut:], codewords, random)))
    some = sample[:2000]
    away = random.normal(size=some.shape)
    away -= (away * some).sum(axis=1)[:, None] * some
    away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
    home = index.cells(cosine * some + (1 - cosine**2) ** 0.5 * away, 1)
    found = np.argmax(index.cells(some, codewords**2) == home, axis=1)
    index.visits = int(np.quantile(found, recall, method="higher")) + 1
    return index


def _compare(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the residents of a cell and the vectors that visit it: counts, and a tree of each group."""
    here, guests = block[~block["guest"]], block[block["guest"]]
    if here.empty or guests.empty:
        return pd.DataFrame({"node": [], "links": [], "root": []})
    a, b = np.stack(guests["unit"]), np.stack(here["unit"])
    a_id, b_id = guests["node"].to_numpy(), here["node"].to_numpy()
    linked = (a @ b.T >= cosine) & (a_id[:, None] != b_id)
    a_links = linked @ here["copies"].to_numpy(np.int64)
    b_links = np.zeros(len(here), np.int64)
    homes, b_visits = guests["home"].to_numpy(), np.stack(here["cells"])
    for home in np.unique(homes[linked.any(axis=1)]):  # residents that don't visit the guest's cell in turn
        blind = ~(b_visits == home).any(axis=1)
        if blind.any():
            rows = homes == home
            b_links += blind * (guests["copies"].to_numpy(np.int64)[rows] @ linked[rows])
    a_root, b_root = a_id.copy(), b_id.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b_root, np.where(linked, a_root[:, None], far).min(axis=0))
        new_a = np.minimum(a_root, np.where(linked, new_b, far).min(axis=1))
        if (new_a == a_root).all() and (new_b == b_root).all():
            break
        a_root, b_root = new_a, new_b
    out = pd.DataFrame({"node": np.concatenate((a_id, b_id)), "links": np.concatenate((a_links, b_links)), "root": np.concatenate((a_root, b_root))})
    return out[(out["links"] > 0) | (out["root"] != out["node"])]


def _linked(classes: DataFrame, rows: int, cosine: float, recall: float, max_sample: int) -> DataFrame:
    """``(of, same, n_links, component_id)``: label, vector, links and group of each of ``rows`` distinct vectors of one length."""
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(max_sample).select("unit").toPandas()["unit"]
    index = fit_index(np.stack(sample), rows, cosine, recall)

    @F.pandas_udf("array<int>")
    def nearest_cells(units: pd.Series) -> pd.Series:
        return pd.Series(list(index.cells(np.stack(units)).astype(np.int32))) if len(units) else pd.Series([], dtype=object)

    placed = saved(classes.select("label", "node", "copies", "unit", nearest_cells("unit").alias("cells")), "placed")
    home = F.get("cells", F.lit(0)).alias("home")
    guests = placed.select("label", F.explode("cells").alias("cell"), "node", "copies", "unit", home, F.lit(None).cast("array<int>").alias("cells"), F.lit(True).alias("guest"))
    residents = placed.select("label", home.alias("cell"), "node", "copies", "unit", home, "cells", F.lit(False).alias("guest"))
    blocks = lambda n: F.ceil(F.count(F.when(n, 1)) / BLOCK).cast("int")
    sizes = (
        placed.select("label", F.explode("cells").alias("cell"), F.get("cells", F.lit(0)).alias("home")).groupBy("label", "cell")
        .agg(blocks(F.col("cell") == F.col("home")).alias("resident_blocks"), blocks(F.lit(True)).alias("guest_blocks"))
        .where("resident_blocks > 0")
    )
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    dealt = guests.join(sizes, ["label", "cell"]).select("*", own("guest_blocks").alias("g"), spread("resident_blocks").alias("r")).union(
        residents.join(sizes, ["label", "cell"]).select("*", spread("guest_blocks").alias("g"), own("resident_blocks").alias("r"))
    )
    found = saved(
        dealt.groupBy("label", "cell", "g", "r").applyInPandas(lambda block: _compare(block, cosine), "node long, links long, root long"), "links"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    names = groups.groupBy("component").agg(F.min("node").alias("name"))
    named = groups.join(names, "component").select("node", "name")
    return classes.join(links, "node", "left").join(named, "node", "left").select(
        F.col("label").alias("of"), F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("name", "node").alias("component_id")
    )


def near_copies(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.98, max_sample: int = 20_000, id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``(id, n_links, component_id)`` for every row.

    Vectors are compared when their labels are equal and not null.  Null and
    zero vectors and those with null or non-finite components link with nothing.
    Vectors of each length have an index of their own, with codebooks fitted on
    at most ``max_sample`` of them, chosen by a hash; all are indexed.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    usable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    classes = saved(
        usable.groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .select("label", "v", "node", "copies", F.transform("v", lambda x: x / norm).alias("unit")),
        "vectors",
    )
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    widths = classes.groupBy(F.size("v").alias("n")).count().orderBy("n").collect()
    if not widths:
        return alone
    per_class = reduce(DataFrame.union, [_linked(classes.where(F.size("v") == w.n), w["count"], cosine, recall, max_sample) for w in widths])
    linked = usable.join(per_class, (F.col("label") == F.col("of")) & (F.col("v") == F.col("same"))).select("id", "n_links", "component_id")
    return linked.union(alone.join(linked.select(F.col("id").alias("seen")), F.col("id") == F.col("seen"), "left_anti"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding: its near-copies of the same label, its group, and whether it stands for the group."""
    found = near_copies(table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
