"""Shape of the physical plans: no Python in the hot path, partial top-1 before the dedupe
shuffle, no unpartitioned window over call rows, and the same answer without broadcasts."""

from __future__ import annotations

import re

from callmetrics.jobs import layers as jobs
from callmetrics.operators import quality
from callmetrics.plans import layers
from callmetrics.sources.tables import read_call_records, read_cell_sites
from tests.conftest import assert_same_rows, to_pandas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_stays_on_the_jvm(spark, small_dir):
    plan = _plan(jobs.gold(spark, small_dir))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


def test_dedupe_limits_before_shuffling(spark, small_dir):
    # Shaped like a large input: many splits, so the scan is not spread first.
    many_splits = spark.read.parquet(f"{small_dir}/call_records.parquet").repartition(32)
    plan = _plan(quality.dedupe_first_landed(many_splits))
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(call_id" in line]
    assert partial and exchange and min(exchange) < max(partial)


def test_no_single_partition_step_over_call_rows(spark, small_dir):
    for job in (jobs.gold, jobs.carryover_peak_concurrency, jobs.tower_daily_peak_concurrency,
                jobs.concurrency_timeline):
        assert "SinglePartition" not in _plan(job(spark, small_dir)), job.__name__


def test_same_gold_without_broadcasting_the_site_list(spark, odd_dir):
    calls, sites = read_call_records(spark, odd_dir), read_cell_sites(spark, odd_dir)
    small = layers.build_silver(calls, sites)
    large = layers.build_silver(calls, sites, max_broadcast_rows=1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(layers.build_gold(large.calls, large.sites))
        assert "BroadcastExchange" not in plan
        a = to_pandas(layers.build_gold(large.calls, large.sites))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    b = to_pandas(layers.build_gold(small.calls, small.sites))
    assert_same_rows(a, b, list(b.columns))
