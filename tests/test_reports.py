"""Gold reports against reference SQL over the delivered tables."""

from __future__ import annotations

import pytest

from callmetrics.jobs import reports as jobs
from tests.conftest import assert_same_rows, run_sql, to_pandas

CASES = [
    (jobs.worst_hour_per_tower, jobs.WORST_HOUR_PER_TOWER_SQL),
    (jobs.persistent_drop_watchlist, jobs.PERSISTENT_DROP_WATCHLIST_SQL),
    (jobs.drop_rate_by_peak_concurrency, jobs.DROP_RATE_BY_PEAK_CONCURRENCY_SQL),
    (jobs.overall_drop_totals, jobs.OVERALL_DROP_TOTALS_SQL),
    (jobs.dashboard_scope_kpis, jobs.DASHBOARD_SCOPE_KPIS_SQL),
    (jobs.data_coverage_summary, jobs.DATA_COVERAGE_SUMMARY_SQL),
    (jobs.city_choices, jobs.CITY_CHOICES_SQL),
    (jobs.tower_choices, jobs.TOWER_CHOICES_SQL),
    (jobs.tower_drop_ranking, jobs.TOWER_DROP_RANKING_SQL),
    (jobs.top_drop_rate_towers, jobs.TOP_DROP_RATE_TOWERS_SQL),
    (jobs.hourly_drop_profile, jobs.HOURLY_DROP_PROFILE_SQL),
    (jobs.daily_tower_drop_rate, jobs.DAILY_TOWER_DROP_RATE_SQL),
    (jobs.gold_preview, jobs.GOLD_PREVIEW_SQL),
    (jobs.scoped_gold_rows, jobs.SCOPED_GOLD_ROWS_SQL),
    (jobs.tower_hour_of_day_rates, jobs.TOWER_HOUR_OF_DAY_RATES_SQL),
    (jobs.city_hour_drop_matrix, jobs.CITY_HOUR_DROP_MATRIX_SQL),
    (jobs.drop_rate_by_city_district, jobs.DROP_RATE_BY_CITY_DISTRICT_SQL),
    (jobs.utilisation_band_summary, jobs.UTILISATION_BAND_SUMMARY_SQL),
    (jobs.consecutive_bad_day_runs, jobs.CONSECUTIVE_BAD_DAY_RUNS_SQL),
    (jobs.tower_hour_drop_anomalies, jobs.TOWER_HOUR_DROP_ANOMALIES_SQL),
    (jobs.week_over_week_drop_change, jobs.WEEK_OVER_WEEK_DROP_CHANGE_SQL),
    (jobs.busiest_hour_per_tower, jobs.BUSIEST_HOUR_PER_TOWER_SQL),
    (jobs.capacity_breach_hours, jobs.CAPACITY_BREACH_HOURS_SQL),
    (jobs.tower_drop_trend, jobs.TOWER_DROP_TREND_SQL),
    (jobs.city_dashboard_pages, jobs.CITY_DASHBOARD_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = to_pandas(job(spark, base))
    want = run_sql(base, sql)
    assert_same_rows(got, want, list(want.columns))
