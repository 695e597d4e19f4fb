"""Toxicity scores.  All texts and insults are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from callmetrics.llm import toxicity

VOCABULARY = [f"{a}{b}" for a in "bcdfghklm" for b in ("ara", "elo", "imu", "oto", "uke", "ilan", "orvet")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def test_neighbours_are_those_of_a_search_of_all_examples():
    rng = np.random.default_rng(5)
    n, n_terms = 700, 900
    dense = rng.poisson(np.minimum(3, 40 / np.arange(1, n_terms + 1)), (n, n_terms))
    dense[650:] = dense[:50]  # ties
    dense[5] = 0
    weights, ids = rng.uniform(0.1, 5, n_terms), rng.permutation(n) + 1000
    example, term = np.nonzero(dense)
    index = toxicity.Examples(example, term, dense[example, term], weights, np.arange(n) % 2 * 1.0, ids)
    assert len(index.columns) and len(index.values)

    def unit(counts):
        value = np.where(counts > 0, 1 + np.floor(np.log2(np.maximum(counts, 1))), 0) * weights
        return np.round(value / max(1e-12, np.sqrt((value**2).sum())) * 2**20) / 2**20

    vectors = np.array([unit(row) for row in dense])
    queries = [*dense[:80], np.zeros(n_terms, int)]
    found = list(index.neighbours([(np.flatnonzero(q), q[q > 0]) for q in queries], nearest=15))
    for query, (rows, cosines) in zip(queries, found):
        every = vectors @ unit(query)
        best = [i for i in np.lexsort((ids, -every))[:15] if every[i] > 0]
        assert index.ids[rows].tolist() == ids[best].tolist() and np.array_equal(cosines, every[best])


def test_examples_left_out_are_scored_in_tasks(spark):
    labelled = toxicity.Labelled(
        np.repeat(np.arange(60), 2), np.column_stack((np.arange(60) % 2, np.arange(60) % 7 + 2)).ravel(), np.ones(120, np.int32),
        np.array([toxicity.forms(f"word{i}") for i in range(9)]), np.arange(60) % 2 * 1.0, np.arange(60),
    )
    votes = labelled.votes(np.arange(60) % 5 == 0)
    assert len(votes) == 12 and (votes[1::2] > 0).all() and (votes[::2] < 0).all()
    slope, offset = toxicity.calibration(spark, labelled)
    assert slope > 0.5 and abs(offset) < 1


def test_an_insult_of_three_examples_is_found(spark):
    insults = {i: " you zorgfool" for i in (10, 20, 30, 310, 320)} | {i: " such a blimwit" for i in range(5, 400, 13)}
    rows = [(i, prose(i, 40) + insults.get(i, "") + " " + prose(i + 1000, 10)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    toxic = F.col("doc_id").isin(list(insults)).cast("int")
    scores = {r.doc_id: r for r in toxicity.score_documents(df, df.where("doc_id < 300").select("doc_id", toxic.alias("toxic"))).collect()}
    assert {i for i in range(300, 400) if scores[i].score >= toxicity.THRESHOLD} == {i for i in insults if i >= 300}
    assert set(scores[310].evidence[:3]) == {10, 20, 30}


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, toxic string, id int"
    df = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (3, "a b", None, 2), (3, "a b", None, 2), (None, "a c", "y", 3)], schema)
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, None), (3, 0), (None, 1), (9, 1)], "doc_id long, toxic int")
    got = toxicity.score_documents(df, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id == 3}) == 1
    assert all(r.evidence == [] for r in got if r.doc_id in (1, 2))
    assert toxicity.score_documents(df.limit(0), labels).count() == 0
    assert len(toxicity.score_documents(df, labels.limit(0)).collect()) == 5
