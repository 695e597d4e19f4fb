"""Audits, call-level views and ordinals against reference SQL."""

from __future__ import annotations

import math

import pytest

from callmetrics.jobs import calls
from tests.conftest import assert_same_rows, run_sql, to_pandas


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_distinct_subscribers_within_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = to_pandas(calls.distinct_subscribers_per_tower_day(spark, base))
    exact = run_sql(base, calls.EXACT_DISTINCT_SUBSCRIBERS_SQL)
    got["call_date"] = got["call_date"].astype(str)
    exact["call_date"] = exact["call_date"].astype(str).str[:10]
    merged = got.merge(exact, on=["tower_id", "call_date"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["calls"] == merged["calls_exact"]).all()
    assert (merged["subscribers"] <= merged["calls"]).all()
    rel = (merged["subscribers"] - merged["subscribers_exact"]).abs() / merged["subscribers_exact"]
    assert rel.max() <= 0.05


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_duration_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = to_pandas(calls.call_duration_quantiles(spark, base)).set_index("tower_id")
    exact = run_sql(base, calls.SORTED_DURATIONS_SQL).set_index("tower_id")
    assert set(got.index) == set(exact.index)
    for tower, row in got.iterrows():
        durations = list(exact.loc[tower, "durations"])
        n = len(durations)
        assert row["calls"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, v in enumerate(durations) if v == row[col]]
            assert positions, f"{tower} {col}={row[col]} is not a duration of the tower"
            assert min(abs(p - target) for p in positions) <= slack + 1e-9
