"""Document fingerprints by a homomorphic multiset hash.

A text is a multiset of its paragraphs, and of pieces of the longer ones.  Each
element is hashed to a wide vector of plus and minus ones, and the vectors are
added modulo 2**16.  The sum doesn't depend on the order of paragraphs; one is put in or taken out
by adding or subtracting its vector, without the rest of the text; and two texts joined by
a line break have the sum of both fingerprints.

What two texts share shows in the angle between their vectors, as signs of
unlike elements cancel each other out.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import table

LANES = 512
"""Width of a fingerprint, the bits of a BLAKE2b digest."""

PIECE = 64
"""Mean length in bytes of the pieces of a paragraph, a power of two."""

_BLOCK, _STRETCH = 4096, 1 << 20


def pieces(paragraph: bytes) -> list[bytes]:
    """Where a paragraph is cut depends on the eight bytes before the cut alone, so that an edit moves no cut far from it."""
    cuts, view = [0], np.frombuffer(paragraph, np.uint8)
    for start in range(0, len(view) - 8, _STRETCH):
        at = view[start : start + _STRETCH + 8].astype(np.uint32)
        mixed = np.zeros(len(at) - 8, np.uint32)
        for i in range(8):
            mixed = (mixed + at[i : i - 8]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        cuts += (np.flatnonzero(mixed % PIECE == 0) + start + 8).tolist()
    return [paragraph[a:b] for a, b in zip(cuts, [*cuts[1:], len(paragraph)])]


def elements(text: str) -> Iterator[bytes]:
    """Paragraphs, which are lines and start with a line break here, and the pieces of those that have several."""
    for paragraph in text.encode().split(b"\n"):
        yield b"\n" + paragraph
        parts = pieces(paragraph)
        if len(parts) > 1:
            yield from parts


def fingerprint(text: str) -> np.ndarray:
    """The sum of the text's elements.  An empty text has one paragraph, an empty one."""
    total, digests = np.zeros(LANES, np.int64), []

    def add() -> None:
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, LANES // 8), axis=1)
        np.add(total, 2 * bits.sum(axis=0, dtype=np.int64) - len(digests), out=total)
        digests.clear()

    for element in elements(text):
        digests.append(blake2b(element).digest())
        if len(digests) == _BLOCK:
            add()
    if digests:
        add()
    return total.astype(np.int16)


def edited(print_: np.ndarray, old: str, new: str, kept: int) -> np.ndarray:
    """The fingerprint of ``new`` from that of ``old``, whose first ``kept`` characters it shares: only later paragraphs are hashed."""
    start = old.rfind("\n", 0, kept) + 1
    return print_ - fingerprint(old[start:]) + fingerprint(new[start:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine of two fingerprints: 1 for equal ones, about the share of common elements otherwise, at least 0."""
    if (a == b).all():
        return 1.0
    a, b = a.astype(np.float64), b.astype(np.float64)
    return float(min(1.0, max(0.0, a @ b / max(1e-12, np.sqrt((a @ a) * (b @ b))))))


def written_out(print_: np.ndarray) -> str:
    return base64.b64encode(print_.astype("<i2").tobytes()).decode()


def with_next(docs: DataFrame, id: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """``(range, last, id, text)``: rows in ranges of ascending ``id``, each range followed by the first row of the next one.

    That row has ``last`` set, and the first row of all follows the last range, so every row's successor is in its own range.
    Null ids come first, and of equal ids the smaller text.  Ranges are cut at approximate
    quantiles of the ids; ``ranges`` is eight for each shuffle partition unless given.
    """
    spark = docs.sparkSession
    ranges = ranges or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(id).cast("double").alias("place"))
    cuts = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(cuts or [])), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(rows.fillna(-float("inf"), "place"))
    else:
        rows = rows.withColumn("range", F.lit(0.0))
    row = F.struct("id", "text")
    first_ids = rows.groupBy("range").agg(F.min(F.struct("id"))["id"].alias("first")).orderBy("range").collect()  # a row for each range
    if not first_ids:
        return rows.select("range", F.lit(False).alias("last"), "id", "text")
    before = {r["range"]: first_ids[i - 1]["range"] for i, r in enumerate(first_ids)}
    named = [r["first"] for r in first_ids if r["first"] is not None]
    heads = rows.where(F.col("id").isin(named) | F.col("id").isNull()).groupBy("range").agg(F.min(row).alias("row"))
    moved = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    guests = heads.select(F.element_at(moved, F.col("range")).alias("range"), F.lit(True).alias("last"), "row.*")
    return rows.select("range", F.lit(False).alias("last"), "id", "text").union(guests)


def fingerprints(text: Column) -> Column:
    """Fingerprints of a text column, null texts counting as empty; equal multisets of paragraphs give equal strings."""

    @F.arrow_udf("string")
    def multiset_hash(texts: pa.Array) -> pa.Array:
        return pa.array([written_out(fingerprint(_text(t.as_py()))) for t in texts], pa.string())

    return multiset_hash(text.cast("binary"))


def _text(data: bytes | None) -> str:
    return (data or b"").decode("utf-8", "replace")


def end_replaced(text: str, other: str) -> tuple[str, int]:
    """``text`` with the start of ``other`` in place of its last quarter, and the number of characters kept."""
    quarter = len(text) // 4
    kept = len(text) - quarter
    return text[:kept] + other[:quarter], kept


def compare(
    docs: DataFrame, edit: Callable[[str, str], tuple[str, int]] = end_replaced, id: str = "doc_id", text: str = "text", ranges: int | None = None
) -> DataFrame:
    """``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)`` for every row.

    ``edit`` makes another text of a row's own and the next row's, and says how many characters at the start stay.
    The fingerprint is held against those of the edited text and of the next row's text; the first row follows the last.

    Null texts count as empty, bytes that aren't UTF-8 as replacement characters.  Repeated rows are
    rows like any others, a single row is its own successor, and an empty table has an empty result.
    """
    type_ = docs.schema[id].dataType.simpleString()

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            ids, out = [], []
            for range_, id, data in zip(*(batch.column(c).to_pylist() for c in ("range", "id", "text"))):
                own = _text(data)
                print_ = fingerprint(own)
                if before and before[0] == range_:
                    _, of, old, old_print = before
                    new, kept = edit(old, own)
                    new_print = edited(old_print, old, new, kept)
                    ids.append(of)
                    out.append((len(old), sha256(new.encode()).hexdigest(), written_out(old_print), written_out(new_print), likeness(old_print, new_print), likeness(old_print, print_)))
                before = range_, id, own, print_
            columns = [pa.array(column, type) for column, type in zip(zip(*out) if out else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("id").type), *columns], names=names)

    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    rows = with_next(docs.select(id, F.col(text).cast("binary").alias(text)), id, text, ranges)
    rows = rows.repartition("range").sortWithinPartitions("range", "last", "id", "text").select("range", "id", "text")
    return rows.mapInArrow(follow, f"`{id}` {type_}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    return compare(table(spark, tables_dir, "documents"))
