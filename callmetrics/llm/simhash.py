"""Near-copies of documents by 64-bit SimHash fingerprints.

Two texts are linked when their fingerprints differ in few bits.  Links are
found without comparing all pairs: a fingerprint is a ring of eight
segments, and if two fingerprints differ in at most ``t`` bits, then some
start on the ring exists from which every chain of ``l`` consecutive segments
differs in at most ``l * t / 8`` bits (the pigeonring principle).  For three
bits that means two equal segments, then at most one differing bit up to the
fifth, two up to the seventh.  The equal part, with all but one of the
segments that may hold one bit, is the join key; the longer chains prune what
meets on a key before the full distance is checked.

Equal fingerprints are one node of the link graph, so a text copied millions
of times costs one row there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import connected_components, saved, table
from callmetrics.session import bounded_broadcast

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint_bytes(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.zeros(-(-n // 255) * 255, dtype=np.uint64)
    hashes[:n] = [digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())]
    blocks = hashes.reshape(-1, 255)
    counts = np.empty((8, 8), dtype=np.int64)  # [byte, bit]: hashes with that bit set
    for bit in range(8):
        # 255 one-bit numbers added up fit the byte that they stand in
        sums = ((blocks >> np.uint64(bit)) & _LOW_BITS).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over ``shingle``-word sequences of the lower-cased (A-Z) text.

    A shorter text counts as one sequence; null and wordless texts give 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_bytes(t, shingle) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _chains(max_distance: int) -> tuple[int, int]:
    """Segments that must be equal, and segments that may differ in one bit in all."""
    budget = [n * max_distance // SEGMENTS for n in range(SEGMENTS + 1)]
    return budget.count(0) - 1, sum(b <= 1 for b in budget) - 1


def _top(segments: int) -> int:
    """Mask (signed) of the first ``segments`` segments."""
    mask = ((1 << segments * WIDTH) - 1) << (64 - segments * WIDTH)
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``fp`` at most ``max_distance`` bits apart."""
    if not 1 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be 1 to {SEGMENTS - 1}")
    equal, single = _chains(max_distance)
    rotated = F.array(
        *[
            F.shiftleft("fp", s * WIDTH).bitwiseOR(F.shiftrightunsigned("fp", 64 - s * WIDTH)) if s else F.col("fp")
            for s in range(SEGMENTS)
        ]
    )
    # Of the segments that may hold one differing bit, each in turn is left out of the key.
    masks = [_top(single) & ~(_top(k + 1) ^ _top(k)) for k in range(equal, single)] or [_top(equal)]
    ring = prints.select("fp", F.posexplode(rotated).alias("start", "ring"))
    keyed = ring.select(
        "fp", "ring", F.posexplode(F.array(*[F.col("ring").bitwiseAND(F.lit(m)) for m in masks])).alias("left_out", "part"), "start"
    ).select("fp", "ring", F.struct("part", (F.col("start") * len(masks) + F.col("left_out")).cast("short").alias("no")).alias("key"))
    keyed = keyed.select("fp", "ring", F.col("key.part").alias("part"), F.col("key.no").alias("no"))
    left, right = keyed.alias("l"), keyed.alias("r")
    differing = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    within = [
        F.bit_count(differing.bitwiseAND(F.lit(_top(n)))) <= n * max_distance // SEGMENTS for n in range(equal + 1, SEGMENTS + 1)
    ]
    condition = (F.col("l.part") == F.col("r.part")) & (F.col("l.no") == F.col("r.no")) & (F.col("l.fp") < F.col("r.fp"))
    for chain in within:
        condition &= chain
    return left.join(right, condition).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, text_hash, fp, component)`` for every row of ``docs``.

    ``component`` is a fingerprint that stands for all documents reachable by
    links.  Texts without words, null ones included, share fingerprint 0 and
    so one component.  Repeated rows are copies like any others.
    """
    prints = saved(
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle).alias("fp")),
        "fingerprints",
    )
    groups = connected_components(link_fingerprints(prints.select("fp").distinct(), max_distance))
    return prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "id", "text_hash", "fp", F.coalesce("component", "fp").alias("component")
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of ``docs``, all columns unchanged, with one of each group of near-copies.

    The smallest id stays (a null id only where a group has no other).  Of
    rows that agree in id and text one stays.
    """
    found = near_copies(docs, shingle, max_distance, id, text).select("component", F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash").alias("row"))
    found = saved(found.groupBy("component", "row").agg(F.count("*").alias("rows")), "near-copies")
    first = found.groupBy("component").agg(F.min("row").alias("first"), F.count("*").alias("members")).where("members > 1")
    dropped = bounded_broadcast(saved(found.join(first, "component").where("row <> first").select("row.id", "row.text_hash"), "dropped"))
    match = docs[id].eqNullSafe(dropped["id"]) & (F.xxhash64(docs[text]) == dropped["text_hash"])
    out = docs.join(dropped, match, "left_anti")
    return out if found.where("rows > 1").isEmpty() else out.dropDuplicates([id, text])


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document; the group is named by its smallest doc_id."""
    found = near_copies(table(spark, tables_dir, "documents"))
    names = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(names, "component").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
