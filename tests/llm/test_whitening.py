"""Whitening against a dense eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from callmetrics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string"


def dense(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], (centred @ axes)[:, ::-1]


@pytest.mark.parametrize("size, spread", [(64, 0.0), (64, 10.0), (5, 1.0)])
def test_components_are_those_of_a_dense_solver(spark, size, spread):
    """A flat spectrum, one with a dominating direction, and vectors with fewer than eight entries."""
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(900, size)) + spread * rng.normal(size=(900, 1)) * rng.normal(size=size)).astype(np.float32)
    rows = [(i, v.tolist(), None, "", "") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "", ""), (-2, [None] * size, 1, "", ""), (-3, [float("nan")] * size, 1, "", ""), (-4, [float("inf")] * size, 1, "", ""), (-5, [], 1, "", "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(2)).toPandas().sort_values(["id", "component"])
    count = min(8, size)
    assert len(found) == 900 * count and set(found["n"]) == {900}
    x, values, projected = dense(vectors)
    got = found["whitened"].to_numpy().reshape(900, count)
    want = projected[:, :count] / np.sqrt(values[:count])
    want *= np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-8
    assert np.allclose(found["explained"].to_numpy()[:count], (values / values.sum())[:count], rtol=1e-9)
    assert 0 <= found["identity_error"].max() < 1e-9
    exact = ((900 * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert found["deviation"].astype(object).map(int).tolist() == np.repeat(exact, count).tolist()


def test_vectors_without_variance(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, [1.0, 2.0], 1, "", "")] * 3)).count() == 0
    # Two lengths; the pairs vary in one direction only.
    rows = [(i, [float(i), 2.0 * i], 1, "", "") for i in range(6)] + [(9, [1.0], 1, "", "")]
    found = whitening.whiten(frame(rows)).collect()
    assert {(r.id, r.component) for r in found} == {(i, 1) for i in range(6)} and abs(found[0].explained - 1) < 1e-9


def test_unreachable_precision_is_an_error():
    class Noisy:
        def __matmul__(self, block):
            return np.diag(np.arange(64.0)) @ block + np.random.normal(size=block.shape)

    with pytest.raises(ArithmeticError):
        whitening.leading_eigenpairs(Noisy(), 64, 8, rounds=5)
