"""Quality of documents by a factorisation machine.

A document is a sparse vector: its hashed words (log counts), statistics of its
structure, and its declared length.  Besides a weight for each feature, the
model has a few latent factors for each, and every pair of features interacts
by the product of their factors.  The sum over all pairs is half the
difference between the square of a sum and a sum of squares, so that scoring
takes time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import table

BUCKETS = 1 << 15
"""Hashed word features."""

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),  # capitals
        (_BYTES >= 97) & (_BYTES <= 122),  # small letters
        (_BYTES >= 48) & (_BYTES <= 57),  # digits
        np.isin(_BYTES, list(b".,;:?'\"-")),  # ordinary punctuation
        (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, list(b".,;:?'\"-")) & ~np.array([chr(b).isalnum() for b in _BYTES]),
        np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),  # white space
        _BYTES >= 128,  # parts of letters beyond ASCII
    ],
    axis=1,
).astype(np.float64)
STATISTICS = _CLASSES.shape[1] + 8


def features(text: bytes | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; statistics come first, then words by bucket."""
    text = text or b""
    words = text.split()
    counts = Counter(words)
    n, size = len(words), max(1, len(text))
    lines = text.split(b"\n")
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    stats = np.empty(STATISTICS)
    stats[: _CLASSES.shape[1]] = 3 * (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES) / size
    stats[_CLASSES.shape[1] :] = (
        np.log1p(n) / 5,
        len(text) / max(1, n) / 8,
        len(counts) / max(1, n),
        max(counts.values(), default=0) / max(1, n),
        len(set(lines)) / len(lines),
        np.log1p(size / len(lines)) / 5,
        np.log1p(n_chars) / 8 if known else 0.0,
        1.0 - known,
    )
    at = np.fromiter((zlib.crc32(w) % BUCKETS for w in counts), np.int64, len(counts)) + STATISTICS
    values = np.log1p(np.fromiter(counts.values(), np.float64, len(counts)))
    values /= max(1e-9, np.sqrt((values**2).sum()))
    return np.concatenate((np.arange(STATISTICS), at)), np.concatenate((stats, values))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # [feature]
    factors: np.ndarray  # [feature, factor]

    def logits(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return self._sums(*_flat(rows))[0]

    def _sums(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vx = self.factors[at] * x[:, None]
        sums = np.add.reduceat(vx, starts)
        squares = np.add.reduceat((vx**2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[at] * x, starts) + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def _flat(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *(len(at) for at, _ in rows)])[:-1]
    return np.concatenate([at for at, _ in rows]), np.concatenate([x for _, x in rows]), starts


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 8, passes: int = 12, step: float = 0.1, shrink: float = 1e-4
) -> FactorisationMachine:
    """Logistic loss, minimised by AdaGrad over small batches in a fixed pseudo-random order."""
    random = np.random.default_rng(7)
    size = STATISTICS + BUCKETS
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, factors)))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, factors), 1e-2), 1e-2
    for _ in range(passes if 0 < labels.sum() < len(labels) else 0):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, -(-len(order) // 128)):
            at, x, starts = _flat([rows[i] for i in batch])
            logits, sums = model._sums(at, x, starts)
            error = (1 / (1 + np.exp(-logits)) - labels[batch]) / len(batch)
            row = np.repeat(np.arange(len(batch)), np.diff(np.append(starts, len(at))))
            slope = (error[row] * x)[:, None]
            touched, back = np.unique(at, return_inverse=True)
            gradient = np.zeros((len(touched), factors + 1))
            np.add.at(gradient, back, np.hstack((slope, slope * (sums[row] - model.factors[at] * x[:, None]))))
            gradient += shrink * np.hstack((model.weights[touched, None], model.factors[touched]))
            seen_b += error.sum() ** 2
            model.bias -= step * error.sum() / seen_b**0.5
            seen_w[touched] += gradient[:, 0] ** 2
            seen_v[touched] += gradient[:, 1:] ** 2
            model.weights[touched] -= step * gradient[:, 0] / np.sqrt(seen_w[touched])
            model.factors[touched] -= step * gradient[:, 1:] / np.sqrt(seen_v[touched])
    return FactorisationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = 8000) -> FactorisationMachine:
    """Fit on the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); null labels are left
    out, and of several labels for an id the largest counts.  At most
    ``max_examples`` labelled rows are used, chosen by a hash of their id, and
    their features (not their texts) are gathered on the driver.  Without
    examples of both kinds every score is the share of label 1.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_examples)
    )

    @F.pandas_udf("struct<at:array<int>,x:array<float>>")
    def featurise(texts: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        rows = [features(t, c) for t, c in zip(texts, n_chars)]
        return pd.DataFrame({"at": [r[0].astype(np.int32) for r in rows], "x": [r[1].astype(np.float32) for r in rows]})

    examples = (
        docs.select(F.col("doc_id").alias("labelled_id"), F.col("text").cast("binary").alias("text"), F.col("n_chars").cast("double").alias("n_chars"))
        .join(F.broadcast(chosen), "labelled_id")
        .select("labelled_id", "label", featurise("text", "n_chars").alias("f"))
        .select("labelled_id", "label", "f.at", "f.x")
        .toPandas()
        .drop_duplicates("labelled_id")
        .sort_values("labelled_id")
    )
    rows = [(np.asarray(at, np.int64), np.asarray(x, np.float64)) for at, x in zip(examples["at"], examples["x"])]
    return fit(rows, examples["label"].to_numpy(np.float64))


def score(model: FactorisationMachine, text: Column, n_chars: Column) -> Column:
    """Probability that a text is of label 1; a null or empty text has only its structure to go by."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i in range(0, len(texts), 256):
            rows = [features(t, c) for t, c in zip(texts[i : i + 256], sizes[i : i + 256])]
            out[i : i + 256] = 1 / (1 + np.exp(-model.logits(rows)))
        return pd.Series(out)

    return quality(text.cast("binary"), n_chars.cast("double"))


THRESHOLD = 0.3
"""Documents that score lower are taken to be of poor quality."""


def _held_out(id: Column) -> Column:
    """A fifth of the ids, whose labels no model sees."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def _model(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    return train(docs, labels.where(~_held_out(F.col("doc_id"))), "quality")


def reject_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs``, all columns unchanged, that do not score as poor."""
    return docs.where(score(_model(docs, labels), docs["text"], docs["n_chars"]) >= THRESHOLD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = _model(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", score(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
