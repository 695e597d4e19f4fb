"""Toxicity of documents by their nearest labelled examples.

Texts and examples are TF-IDF vectors in which every word of the examples has a
term of its own, or shares one with words of the same beginning if that tells toxic
examples better from others.  A term weighs more the surer it is that toxic and other examples use it
unlike often, so that a single insult counts in a long text.  The exact nearest examples by cosine come from an
inverted index in blocks: each posting list keeps the largest weight of every block of examples, so the sum of
those over a text's terms bounds every cosine in the block, and blocks that
can't reach the nearest ones found so far are passed over.  The neighbours vote with
their cosine as weight, votes are calibrated on examples kept out of the index, and the
neighbours are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table

BLOCK = 64
FIRST = 8
"""Blocks that are searched before any is passed over."""

MANY = 0.5
"""If the common terms alone can't rule out more than the rest of the blocks, posting lists are read whole."""

COMMON = 1 / 16
"""Terms in more than this share of the examples have a weight stored for every example instead of a list."""

NEAREST = 40
THRESHOLD = 0.3
"""Texts that score this or more are taken to be toxic."""

BEGINNINGS = (4, 5, 6, 7)
"""Lengths, in characters, of word beginnings that may tell: languages that
build words from parts vary their insults."""

DOUBT = 10.0
"""Chi-square at which a term has half its full weight."""

_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes | None) -> list[str]:
    """Words of a UTF-8 text without ASCII punctuation, in lower case."""
    return (text or b"").translate(_LETTERS).decode("utf-8", "replace").lower().split()


def forms(word: str) -> list[int]:
    """Hashes of the word and of its beginnings; 0 for beginnings it is too short for."""
    return [xxhash.xxh3_64_intdigest(word) >> 1, *(xxhash.xxh3_64_intdigest(f"{word[:n]}*") >> 1 if len(word) > n else 0 for n in BEGINNINGS)]


def _ranges(starts: np.ndarray, ends: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and for each the value of its range."""
    lengths = ends - starts
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    at += np.arange(len(at))
    return at, np.repeat(value, lengths)


def _unit(value: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """Weights over their vector's length, in steps so coarse that sums of products are exact in any order."""
    return np.round(value / length * 2**20) / 2**20


class Terms:
    """Terms of a set of examples: ``hashes`` in rising order, and how well each tells toxic examples from others.

    ``example`` and ``word`` have an entry for every distinct word of every example:
    the example's number and the word's row in ``found``, which holds the hashes of its forms.
    """

    def __init__(self, example: np.ndarray, word: np.ndarray, found: np.ndarray, toxic: np.ndarray):
        n, rate = len(toxic), (toxic.sum() + 1) / (len(toxic) + 2)
        used = np.bincount(word, minlength=len(found)) > 0
        found, word = found[used], (np.cumsum(used) - 1)[word]
        chosen, best, telling = found[:, 0].copy(), np.full(len(found), -1.0), np.zeros(len(found))
        for form in found.T:
            hashes, at = np.unique(form, return_inverse=True)
            pairs = np.unique(at[word] * n + example)  # a form counts once for each example
            seen = np.bincount(pairs // n, minlength=len(hashes))
            bad = np.bincount(pairs // n, toxic[pairs % n], minlength=len(hashes))
            chi = (bad - seen * rate) ** 2 / (seen * rate * (1 - rate) + 1)
            share = chi / (chi + DOUBT)
            worth = np.where(hashes == 0, -1.0, share * (np.log((1 + n) / (1 + seen)) + 1))[at]
            better = worth > best
            chosen[better], best[better], telling[better] = form[better], worth[better], share[at][better]
        self.hashes, first = np.unique(chosen, return_index=True)
        self.worth, self.telling = best[first].astype(np.float32), telling[first].astype(np.float32)
        self.known: dict[str, int] = {}

    def numbers(self, found: np.ndarray) -> np.ndarray:
        """For the forms of each word the number of its most telling term, or -1 if it has none."""
        if not len(self.hashes) or not len(found):
            return np.full(len(found), -1)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        worth = np.where(self.hashes[at] == found, self.worth[at], -1.0)
        best = worth.argmax(axis=1)[:, None]
        return np.where(np.take_along_axis(worth, best, 1) < 0, -1, np.take_along_axis(at, best, 1))[:, 0]

    def of(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and how often each occurs."""
        counts = Counter(words(text))
        at = list(map(self.known.get, counts))
        if None in at:
            new = [word for word, number in zip(counts, at) if number is None]
            if len(self.known) > 300_000:
                self.known.clear()
                new = list(counts)
            self.known.update(zip(new, self.numbers(np.array([forms(word) for word in new], np.int64)).tolist()))
            at = list(map(self.known.get, counts))
        at, n = np.array(at, np.int64), np.array(list(counts.values()), np.int64)
        terms, place = np.unique(at[at >= 0], return_inverse=True)
        return terms, np.bincount(place, n[at >= 0], minlength=len(terms))


class Examples:
    """Labelled examples in posting lists with block maxima.

    ``example``, ``term`` and ``counts`` have an entry for every word of every example,
    ``weights`` one for each term, ``toxic`` and ``ids`` one for each example.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, counts: np.ndarray, weights: np.ndarray, toxic: np.ndarray, ids: np.ndarray):
        n = max(1, len(ids))
        pairs, at = np.unique(term * n + example, return_inverse=True)
        term, example = pairs // n, pairs % n
        value = (1 + np.floor(np.log2(np.bincount(at, counts, minlength=len(pairs))))) * weights[term]
        value = _unit(value, np.sqrt(np.bincount(example, value**2, minlength=n))[example])
        # Examples with the same strongest term share blocks, which keeps the bounds tight.
        strongest = np.full(len(ids), -1)
        rising = np.argsort(value, kind="stable")
        strongest[example[rising]] = term[rising]
        order = np.lexsort((ids, strongest))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        row = place[example]
        by_term = np.lexsort((row, term))
        term, row, value = term[by_term], row[by_term], value[by_term]
        common = np.bincount(term, minlength=len(weights)) > n * COMMON
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.columns = np.zeros((common.sum(), len(ids)))
        listed = ~common[term]
        self.columns[self.column[term[~listed]], row[~listed]] = value[~listed]
        term, row, value = term[listed], row[listed], value[listed]
        self.weights, self.toxic, self.ids = weights, toxic[order], ids[order]
        self.rate = (toxic.sum() + 1) / (len(ids) + 2)
        self.rows, self.values = row, value
        block = row // BLOCK
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.blocks, self.parts = block[first], np.append(first, len(term))
        self.highest = np.maximum.reduceat(self.values, first) if len(first) else self.values
        self.lists = np.searchsorted(term[first], np.arange(len(weights) + 1))
        self.slope, self.offset = 1.0, 0.0

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of a text's terms, of unit length together."""
        value = (1 + np.floor(np.log2(counts))) * self.weights[terms]
        return _unit(value, max(1e-12, np.sqrt((value**2).sum())))

    def neighbours(self, texts: list[tuple[np.ndarray, np.ndarray]], nearest: int = NEAREST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, given by its terms and their counts, rows and cosines of the nearest examples that share a term.

        Of equally near ones those with the smallest id count.
        """
        for start in range(0, len(texts), BLOCK):
            some = [(terms, self.vector(terms, counts)) for terms, counts in texts[start : start + BLOCK]]
            common = np.zeros((len(some), len(self.columns)))
            for row, (terms, vector) in zip(common, some):
                column = self.column[terms]
                row[column[column >= 0]] = vector[column >= 0]
            for cosines, (terms, vector) in zip(common @ self.columns, some):
                yield self._search(cosines, terms, vector, nearest)

    def _search(self, cosines: np.ndarray, terms: np.ndarray, vector: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest examples, where ``cosines`` holds the part of the common terms."""
        n = len(self.ids)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0)
        parts, weight = _ranges(self.lists[terms], self.lists[terms + 1], vector)
        block = self.blocks[parts]
        bounds = np.maximum.reduceat(cosines, np.arange(0, n, BLOCK))
        bounds += np.bincount(block, self.highest[parts] * weight, minlength=len(bounds))
        least = np.partition(cosines, n - nearest)[n - nearest] if n > nearest else 0.0
        if (bounds >= least).mean() > MANY:
            at, weights = _ranges(self.parts[self.lists[terms]], self.parts[self.lists[terms + 1]], vector)
            weights *= self.values[at]
            return self._nearest(cosines + np.bincount(self.rows[at], weights, minlength=n), nearest)
        early = np.zeros(len(bounds), bool)
        early[np.argsort(-bounds, kind="stable")[:FIRST]] = True
        for searched in (early, ~early):
            here = np.flatnonzero((searched & (bounds >= least))[block])
            at, weights = _ranges(self.parts[parts[here]], self.parts[parts[here] + 1], weight[here])
            weights *= self.values[at]
            cosines = cosines + np.bincount(self.rows[at], weights, minlength=n)
            if n > nearest:
                least = np.partition(cosines, n - nearest)[n - nearest]
        return self._nearest(cosines, nearest)

    def _nearest(self, cosines: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(cosines)
        least = np.partition(cosines, n - nearest)[n - nearest] if n > nearest else 0.0
        rows = np.flatnonzero((cosines > 0) & (cosines >= least))
        rows = rows[np.lexsort((self.ids[rows], -cosines[rows]))[:nearest]]
        return rows, cosines[rows]

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of the cosine-weighted vote, drawn to the rate of all examples."""
        share = (self.toxic[rows] @ cosines + self.rate) / (cosines.sum() + 1)
        return float(np.log(share / (1 - share)))

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """Probability of toxicity of each text, and the documents whose labels speak for it, nearest first."""
        for rows, cosines in self.neighbours(texts):
            yield 1 / (1 + np.exp(-self.slope * self.vote(rows, cosines) - self.offset)), self.ids[rows].tolist()


def rarity(documents: int, having: np.ndarray) -> np.ndarray:
    return np.log((1 + documents) / (1 + having)) + 1


@dataclass
class Labelled:
    """Labelled examples by their words.

    ``example``, ``word`` and ``counts`` have an entry for every distinct word of every example, by rising example;
    ``found`` has the hashes of each word's forms, ``toxic`` and ``ids`` an entry for each example.
    """

    example: np.ndarray
    word: np.ndarray
    counts: np.ndarray
    found: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray

    def votes(self, left_out: np.ndarray) -> np.ndarray:
        """Votes of the other examples on those left out, whose labels don't count."""
        kept, n = ~left_out, len(self.ids)
        number, mine = np.cumsum(kept) - 1, kept[self.example]
        terms = Terms(number[self.example[mine]], self.word[mine], self.found, self.toxic[kept])
        at = terms.numbers(self.found)[self.word]
        having = np.bincount(np.unique(at[mine] * n + self.example[mine]) // n, minlength=len(terms.hashes))
        index = Examples(number[self.example[mine]], at[mine], self.counts[mine], rarity(kept.sum(), having) * terms.telling, self.toxic[kept], self.ids[kept])
        starts = np.searchsorted(self.example, np.arange(n + 1))
        texts = []
        for i in np.flatnonzero(left_out):
            own = slice(starts[i], starts[i + 1])
            its, place = np.unique(at[own][at[own] >= 0], return_inverse=True)
            texts.append((its, np.bincount(place, self.counts[own][at[own] >= 0], minlength=len(its))))
        return np.array([index.vote(*nearest) for nearest in index.neighbours(texts)])


def calibration(spark: SparkSession, labelled: Labelled, folds: int = 5) -> tuple[float, float]:
    """Slope and offset that turn the log-odds of votes into those of toxicity.

    The examples of each fold are voted on by the others, whose labels alone decide the weights of terms.  Each fold is a task
    and has its share of toxic examples.
    """
    fold = np.empty(len(labelled.ids), np.int64)
    fold[np.argsort(labelled.toxic, kind="stable")] = np.arange(len(fold)) % folds
    shared = spark.sparkContext.broadcast(labelled)

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["id"]:
                if (fold == k).any():
                    yield pd.DataFrame({"example": np.flatnonzero(fold == k), "vote": shared.value.votes(fold == k)})

    found = spark.range(0, folds, 1, folds).mapInPandas(voted, "example long, vote double").toArrow()
    shared.destroy()
    votes, toxic = np.zeros(len(labelled.ids)), labelled.toxic
    votes[found["example"].to_numpy()] = found["vote"].to_numpy()
    x, w = np.column_stack((votes, np.ones(len(votes)))), np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method in short steps, held near slope 1 and offset 0
        p = (1 + np.tanh(x @ w / 2)) / 2
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (p - toxic) + w - [1.0, 0.0])
        w -= step / max(1.0, np.abs(step).max())
    return float(max(w[0], 0.1)), float(w[1])


def score_documents(docs: DataFrame, labels: DataFrame, max_examples: int = 8000) -> DataFrame:
    """``(doc_id, score, evidence)`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is left out, of several
    the largest counts).  At most ``max_examples`` labelled documents, chosen by
    a hash of their id, serve as examples, equal texts as one; how rare a term is follows from all
    of ``docs``.  A text without words of the examples, such as an empty or null one, gets the rate of
    all examples, and no evidence.
    """
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    examples = texts.join(F.broadcast(saved(chosen, "examples")), "id").groupBy("text").agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"))

    @F.pandas_udf("struct<words:binary,counts:binary>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [Counter(words(text)) for text in texts]
        return pd.DataFrame({
            "words": [np.array([forms(word)[0] for word in c], np.int64).tobytes() for c in found],
            "counts": [np.array(list(c.values()), np.int32).tobytes() for c in found],
        })

    def vocabulary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            new = {word for text in batch["text"] for word in words(text)} - seen
            seen |= new
            yield pd.DataFrame({"forms": [forms(word) for word in new]})

    examples = saved(examples, "example-texts")
    found = examples.select("text").mapInPandas(vocabulary, "forms array<long>").groupBy(F.col("forms")[0].alias("word")).agg(F.min("forms").alias("forms"))
    found = found.select(*[F.col("forms")[k].alias(f"f{k}") for k in range(1 + len(BEGINNINGS))]).toArrow()
    found = np.column_stack([column.to_numpy() for column in found.columns]).astype(np.int64)
    found = found[np.argsort(found[:, 0])]
    rows = examples.select("id", "toxic", counted("text").alias("w")).select("id", "toxic", "w.*").toArrow().sort_by("id")  # max_examples at most
    word = [np.searchsorted(found[:, 0], np.frombuffer(w.as_py(), np.int64)).astype(np.int32) for w in rows["words"]]
    labelled = Labelled(
        np.repeat(np.arange(len(word)), [len(w) for w in word]), np.concatenate([np.zeros(0, np.int32), *word]),
        np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(c.as_py(), np.int32) for c in rows["counts"])]), found,
        rows["toxic"].to_numpy().astype(np.float64), rows["id"].to_numpy().astype(np.int64),
    )
    del rows, word

    spark = docs.sparkSession
    slope, offset = calibration(spark, labelled) if len(labelled.ids) else (1.0, 0.0)
    terms = Terms(labelled.example, labelled.word, found, labelled.toxic)
    shared_terms = spark.sparkContext.broadcast(terms)  # a few numbers for each word of the examples

    def having(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared_terms.value
        total = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[known.of(text)[0]] += 1
        at = np.flatnonzero(total)
        yield pd.DataFrame({"term": at, "n": total[at]})

    seen = texts.select("text").mapInPandas(having, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms.hashes))
    total[seen["term"].to_numpy()] = seen["n"].to_numpy()
    at = terms.numbers(found)[labelled.word]
    index = Examples(labelled.example, at, labelled.counts, rarity(docs.count(), total) * terms.telling, labelled.toxic, labelled.ids)
    index.slope, index.offset = slope, offset
    shared_index = spark.sparkContext.broadcast(index)

    @F.pandas_udf("struct<score:double,evidence:array<bigint>>")
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        distinct = list(dict.fromkeys(texts))  # copies often lie together
        scored = dict(zip(distinct, shared_index.value.scores([shared_terms.value.of(text) for text in distinct])))
        return pd.DataFrame([scored[text] for text in texts], columns=["score", "evidence"])

    return texts.select("id", toxicity("text").alias("s")).select(F.col("id").alias("doc_id"), "s.score", "s.evidence")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and evidence of every document, and whether its label was held out from the examples."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, tables_dir, "labels").where(~held_out)
    scored = score_documents(table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
