"""Silver and gold against reference SQL over the delivered tables."""

from __future__ import annotations

import pytest

from callmetrics.jobs import layers as jobs
from callmetrics.jobs import reports
from callmetrics.plans.tables import CheckFailed, read_table, save_table
from tests.conftest import assert_same_rows, run_sql, to_pandas

CASES = [
    (jobs.call_dedupe_survivors, jobs.CALL_DEDUPE_SURVIVORS_SQL),
    (jobs.silver_sites_conform, jobs.SILVER_SITES_SQL),
    (jobs.silver_calls_build, jobs.SILVER_CALLS_SQL),
    (jobs.silver_reject_log, jobs.SILVER_REJECTS_SQL),
    (jobs.strict_reject_log, jobs.STRICT_REJECTS_SQL),
    (jobs.hourly_call_stats, jobs.HOURLY_CALL_STATS_SQL),
    (jobs.tower_hour_peak_concurrency, jobs.PEAK_CONCURRENCY_SQL),
    (jobs.gold_tower_hour_build, jobs.GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = to_pandas(job(spark, base))
    want = run_sql(base, sql)
    assert_same_rows(got, want, list(want.columns))


def test_layer_jobs_replace_their_tables(spark, small_dir):
    gold = jobs.gold_tower_hour_build(spark, small_dir)
    jobs.silver_sites_conform(spark, small_dir)
    for name, sql in [
        ("silver_sites", jobs.SILVER_SITES_SQL),
        ("silver_calls", jobs.SILVER_CALLS_SQL),
        ("silver_rejects", jobs.SILVER_REJECTS_SQL),
        ("gold_tower_hour", jobs.GOLD_SQL),
    ]:
        assert read_table(spark, name).count() == len(run_sql(small_dir, sql)), name
    assert gold.count() > 0


def test_a_table_with_a_wrong_count_is_not_published(spark, tmp_path):
    save_table(spark.range(3), "counted", str(tmp_path), expected=3)
    with pytest.raises(CheckFailed):
        save_table(spark.range(4), "counted", str(tmp_path), expected=5)
    assert read_table(spark, "counted").count() == 3


def test_drop_rate_reports_skip_the_concurrency_sweep(spark, small_dir):
    plan = reports.worst_hour_per_tower(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "inline" not in plan
