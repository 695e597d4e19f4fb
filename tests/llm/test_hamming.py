"""Nearest sign codes against all distances, on vectors made up for the test."""

from __future__ import annotations

import random

import pytest

from callmetrics.llm import hamming


@pytest.mark.parametrize("size", [64, 100])
def test_neighbours_by_all_signs(spark, size):
    rng = random.Random(size)
    vectors = [[rng.choice([-1.0, 0.5]) for _ in range(size)] for _ in range(300)]
    vectors += [[-x if rng.random() < 0.08 else x for x in v] for v in vectors[:40] for _ in range(6)] + [vectors[0]] * 12
    rows = spark.createDataFrame([*enumerate(vectors), (-1, None)], "id long, v array<double>")
    codes = rows.select("id", hamming.sign_code(rows["v"], 2 if size > 64 else 1).alias("code"))
    got = {}
    for r in hamming.nearest(codes, codes.where("id % 90 = 0"), 4).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    assert set(got) == set(range(0, len(vectors), 90))
    for q, found in got.items():
        best = sorted((sum((a > 0) != (b > 0) for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert sorted(found) == [(n, *b) for n, b in enumerate(best, 1)]
