"""Merkle manifest of a dataset: one digest vouches for every row.

Each row is a leaf.  The leaves of a group, such as a source, form a tree in
which every run of 16 nodes has a common parent, and the roots of the groups
form one more tree.  A row is proved by the siblings on its way up.

Trees are stored as aligned subtrees of 4,096 leaves, whose roots are the leaves of the
next layer of subtrees, and so on.  Within a subtree the nodes lie in van Emde Boas
order: the tree is cut at half its height, the top part comes first, then each
of the parts below it, all laid out in the same way.  A node's address follows
by arithmetic alone, both when the tree is built and when siblings are looked up, and nodes
that are used together lie close together whatever the size of a cache.

No task holds more than one subtree, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

BITS = 4
"""Binary logarithm of the number of children."""

HEIGHT = 3
"""Steps from the leaves of a subtree to its root."""

LEAVES = 1 << BITS * HEIGHT


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """SHA-256 over each value as ``size:value`` (size in bytes), a null as ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _size(levels: int) -> int:
    return ((1 << BITS * levels) - 1) // ((1 << BITS) - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes with numbers ``index`` at a depth stand in a tree of so many levels."""
    base = np.zeros_like(index)
    while depth:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        part = index >> BITS * depth
        base = base + _size(top) + part * _size(levels)
        index = index - (part << BITS * depth)
    return base


def _steps(nodes: int) -> int:
    """Levels above so many nodes."""
    return -(-(nodes - 1).bit_length() // BITS)


def lay_out(leaves: list[str], height: int) -> bytes:
    """The subtree over ``leaves``, root first; nodes beyond the last leaf are zero."""
    out = np.zeros((_size(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        out[address(height + 1, depth, np.arange(len(leaves)))] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [digest(*leaves[i : i + (1 << BITS)]) for i in range(0, len(leaves), 1 << BITS)]
    return out.tobytes()


def siblings(nodes: bytes, height: int, count: int) -> list[tuple[list[str], list[str]]]:
    """For each leaf of a subtree with ``count`` leaves: what stands left and right of its way up, level by level."""
    stored, paths = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [([], [])]
    for depth in range(1, height + 1):
        n = -(-count // (1 << BITS * (height - depth)))
        level = stored[address(height + 1, depth, np.arange(n))].tobytes().hex()
        below = []
        for i in range(n):
            first, last = i >> BITS << BITS, min(n, ((i >> BITS) + 1) << BITS)
            left, right = paths[i >> BITS]
            below.append(([level[first * 64 : i * 64], *left], [level[(i + 1) * 64 : last * 64], *right]))
        paths = below
    return paths


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``position``, from 0, of each row within its ``tree``, and ``total``, the tree's number of rows.

    Rows are sorted in ranges, so that a large tree is spread over many tasks;
    ranges are then shifted by what stands in earlier ones.
    """
    sorted_rows = saved(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
        "ranked",
    )
    tree = Window.partitionBy("tree")
    parts = sorted_rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return sorted_rows.join(starts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


@dataclass
class Forest:
    """Trees in layers of subtrees, lowest first, and the root of each tree.

    Layers have ``(tree, block, total, height, leaves, nodes)``: ``total`` counts the nodes that
    the layer's subtrees stand on, in the whole tree, ``leaves`` those of this subtree.
    """

    layers: list[DataFrame]
    roots: DataFrame


def build(leaves: DataFrame) -> Forest:
    """Trees over ``(tree, position, total, leaf)`` with positions from 0 in each tree."""

    def subtree(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        tree, position, total = rows["tree"].iloc[0], int(rows["position"].iloc[0]), int(rows["total"].iloc[0])
        height = min(HEIGHT, _steps(total))
        nodes = lay_out(rows["leaf"].tolist(), height)
        return pd.DataFrame({"tree": [tree], "block": [position // LEAVES], "total": [total], "height": [height], "leaves": [len(rows)], "nodes": [nodes]})

    layers, nodes = [], leaves.select("tree", "position", "total", "leaf")
    while not layers or not layers[-1].where(F.col("total") > LEAVES).isEmpty():
        if layers:
            nodes = layers[-1].where(F.col("total") > LEAVES).select(
                "tree", F.col("block").alias("position"), F.ceil(F.col("total") / LEAVES).alias("total"), _root().alias("leaf")
            )
        grouped = nodes.groupBy("tree", F.floor(F.col("position") / LEAVES))
        layers.append(saved(grouped.applyInPandas(subtree, "tree string, block long, total long, height int, leaves int, nodes binary"), "subtrees"))
    roots = [layer.where(F.col("total") <= LEAVES).select("tree", _root().alias("root")) for layer in layers]
    return Forest(layers, reduce(DataFrame.union, roots))


def _root() -> Column:
    return F.lower(F.hex(F.substring("nodes", 1, 32)))


def _leaf_paths(subtrees: DataFrame) -> DataFrame:
    """``(tree, position, lefts, rights)`` for each leaf of subtrees that know the way up from their own root."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                paths = siblings(b.nodes, b.height, b.leaves)
                yield pd.DataFrame({
                    "tree": b.tree, "position": b.block * LEAVES + np.arange(b.leaves),
                    "lefts": [[*left, *b.lefts] for left, _ in paths], "rights": [[*right, *b.rights] for _, right in paths],
                })

    return subtrees.mapInPandas(explode, "tree string, position long, lefts array<string>, rights array<string>")


def _with_paths(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """The lowest subtrees of a forest with the siblings on the way up from their roots.

    ``above`` has ``(tree, lefts, rights)``, the way up from each tree's root; without it those are the top.
    """
    none = F.array().cast("array<string>")
    found = None
    for layer in reversed(forest.layers):
        tops = layer.where(F.col("total") <= LEAVES)
        tops = tops.withColumns({"lefts": none, "rights": none}) if above is None else tops.join(above, "tree")
        if found is not None:
            ways = _leaf_paths(found).withColumnRenamed("position", "block")
            tops = tops.unionByName(layer.where(F.col("total") > LEAVES).join(ways, ["tree", "block"]))
        found = tops
    return found


def check(claims: DataFrame, forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """``(tree, id, leaf, proof_sha256, folded_root)`` for each of ``claims``, rows of ``(tree, position, id, found)``.

    ``leaf`` is the stored one, ``proof_sha256`` covers the siblings on its way up, and ``folded_root`` is what the
    leaf ``found`` gives with them: the true root if it is the stored one.
    """

    def fold(rows: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
        out = []
        for s in subtree.itertuples():
            paths, upper = siblings(s.nodes, s.height, s.leaves), list(zip(s.lefts, s.rights))
            stored, rest = np.frombuffer(s.nodes, np.uint8).reshape(-1, 32), "".join(left + right for left, right in upper)
            leaves = stored[address(s.height + 1, s.height, np.arange(s.leaves))].tobytes().hex()
            for id, position, node in zip(rows["id"], rows["position"] % LEAVES, rows["found"]):
                own = list(zip(*paths[position]))
                for left, right in (*own, *upper):
                    node = digest(left, node, right)
                proof = digest(*(left + right for left, right in own), rest)
                out.append((s.tree, id, leaves[position * 64 : position * 64 + 64], proof, node))
        return pd.DataFrame(out, columns=["tree", "id", "leaf", "proof_sha256", "folded_root"])

    subtrees = _with_paths(forest, above).groupBy("tree", "block")
    claims = claims.select("tree", "position", "id", "found", F.floor(F.col("position") / LEAVES).alias("block")).groupBy("tree", "block")
    return claims.cogroup(subtrees).applyInPandas(fold, "tree string, id string, leaf string, proof_sha256 string, folded_root string")


def manifest(
    docs: DataFrame, found: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS, id: str = "doc_id", by: str = "source"
) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root)`` for every row of ``docs``.

    Leaves cover ``fields`` and stand in the order of ``id`` within their group ``by``; groups stand in the order of
    their names' bytes, null first, and ``subroot`` is the root of the row's group.  ``found`` gives fields as they are found
    when the manifest is checked; ``folded_root`` differs from ``root`` where a row is not what it was.

    Null ids come first, and of equal ids the one with the smaller leaf, so repeated rows are leaves of their own.
    Null, empty and very long fields are leaves like any others, other columns play no part, and an empty table has an empty manifest.
    """
    now = [(found or {}).get(f, F.col(f)) for f in fields]
    # A group's key is not null and sorts like its name, null first.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(by)), F.lit("")).alias("tree"), F.col(id).alias("id"), leaf(*map(F.col, fields)).alias("leaf"), leaf(*now).alias("found"))
    rows = saved(ranked(saved(rows, "leaves"), "id", "leaf"), "leaves-in-order")
    groups = build(rows)
    tops = saved(ranked(groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("leaf")), "group"), "groups")
    whole = build(tops)
    root = whole.roots.first()
    above = _leaf_paths(_with_paths(whole)).join(tops.select("position", "group"), "position").select(F.col("group").alias("tree"), "lefts", "rights")
    checked = check(rows.withColumn("id", F.col("id").cast("string")), groups, above)
    return checked.join(groups.roots.withColumnRenamed("root", "subroot"), "tree").select(
        F.col("id").cast(docs.schema[id].dataType).alias(id), "leaf", "subroot", F.lit(root and root["root"]).alias("root"), "proof_sha256", "folded_root"
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a fifth of the texts have lost their capitals."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    proved = manifest(table(spark, tables_dir, "documents"), {"text": F.when(tampered, small).otherwise(F.col("text"))})
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
