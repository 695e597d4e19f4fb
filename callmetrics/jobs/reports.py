"""Report jobs over the gold table, each computed from the delivered tables.

Dashboard jobs use the default scope: every non-NULL city and all towers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from callmetrics.jobs.layers import call_counts, gold, gold_tower_hour_build
from callmetrics.jobs.refsql import GOLD_CTES, pct
from callmetrics.operators import pages, reports
from callmetrics.plans.tables import is_built_from, read_table, save_table
from callmetrics.session import new_run_dir
from callmetrics.sources.tables import delivery


def scoped_report(
    spark: SparkSession,
    base_dir: str,
    report: Callable[[DataFrame], DataFrame],
    cities: Sequence[str] | None = None,
    towers: Sequence[str] | None = None,
) -> DataFrame:
    """``report``, one of ``operators.reports``, over the gold rows of the chosen cities and towers.

    Reads the saved ``gold_tower_hour`` and no call lines if that was built from the files now in
    ``base_dir``; otherwise gold is computed from them.
    """
    saved = is_built_from(spark, "gold_tower_hour", delivery(spark, base_dir))
    rows = read_table(spark, "gold_tower_hour") if saved else gold(spark, base_dir)
    return report(reports.scope(rows, cities, towers))


def worst_hour_per_tower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: each tower's worst hour of day beside the tower's overall rate."""
    return reports.worst_hour_per_tower(call_counts(spark, base_dir))


def persistent_drop_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: towers above 5% drops on more than 10 days."""
    return reports.watchlist(call_counts(spark, base_dir))


def drop_rate_by_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: drop rate per peak-concurrency value."""
    return reports.drop_rate_by_concurrency(gold(spark, base_dir))


def overall_drop_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row totals: rows, calls, drops and the overall rate."""
    return reports.overall_totals(call_counts(spark, base_dir))


def dashboard_scope_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures for the default scope."""
    return reports.scope_kpis(reports.scope(gold(spark, base_dir)))


def data_coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of the whole gold table."""
    return reports.data_coverage(call_counts(spark, base_dir))


def city_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities a user may pick."""
    return reports.city_options(call_counts(spark, base_dir))


def tower_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Towers a user may pick within the default cities."""
    return reports.tower_options(call_counts(spark, base_dir))


def tower_drop_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, drops and rate per tower and city in scope."""
    return reports.tower_ranking(reports.scope(call_counts(spark, base_dir)))


def top_drop_rate_towers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve towers with the highest rate in scope."""
    return reports.top_towers(reports.scope(call_counts(spark, base_dir)))


def hourly_drop_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop rate by hour of day in scope."""
    return reports.hourly_profile(reports.scope(call_counts(spark, base_dir)))


def daily_tower_drop_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, drops and rate per tower and day."""
    return reports.daily_drop_rate(call_counts(spark, base_dir))


def gold_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 500 scope rows in key order."""
    return reports.preview(reports.scope(gold(spark, base_dir)))


def scoped_gold_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows of the default scope, unchanged."""
    return reports.scope(gold(spark, base_dir))


def tower_hour_of_day_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tower and hour of day with the hour's and the tower's rates."""
    return reports.tower_hour_of_day_rates(call_counts(spark, base_dir))


def city_hour_drop_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop rate per city and hour of day."""
    return reports.city_hour_matrix(call_counts(spark, base_dir))


def drop_rate_by_city_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Towers, calls, drops and rate per city and district."""
    return reports.city_district_rates(call_counts(spark, base_dir))


def utilisation_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tower-hours, calls and drop rate per utilisation band."""
    return reports.utilisation_bands(gold(spark, base_dir))


def consecutive_bad_day_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest streak of consecutive days above 5% per tower."""
    return reports.bad_day_runs(call_counts(spark, base_dir))


def tower_hour_drop_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tower-hours far above the tower's usual rate for that hour of day."""
    return reports.drop_anomalies(call_counts(spark, base_dir))


def week_over_week_drop_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rate per tower and its change from the previous week."""
    return reports.week_over_week(call_counts(spark, base_dir))


def busiest_hour_per_tower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tower's busiest hour of day and its share of the tower's calls."""
    return reports.busiest_hour(call_counts(spark, base_dir))


def capacity_breach_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tower-hours whose peak concurrency exceeded channel capacity."""
    return reports.capacity_breaches(gold(spark, base_dir))


def tower_drop_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of each tower's daily drop rate."""
    return reports.drop_trend(call_counts(spark, base_dir))


def save_city_pages(spark: SparkSession) -> DataFrame:
    """Replaces ``city_pages`` from the saved gold table, without reading raw calls."""
    save_table(pages.city_pages(read_table(spark, "gold_tower_hour")), "city_pages", new_run_dir(spark, "city-pages"))
    return read_table(spark, "city_pages")


def city_dashboard_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds and saves gold, then every dashboard view worked out for each city, so that a page opens at once."""
    gold_tower_hour_build(spark, base_dir)
    return save_city_pages(spark)


def _on_gold(select: str) -> str:
    return "WITH " + GOLD_CTES + ",\n" + select


_TOWER_HOUR = """th AS (SELECT tower_id, hour_of_day, sum(calls) AS calls, sum(dropped_calls) AS drops
  FROM gold GROUP BY ALL)"""
_DAILY = """daily AS (SELECT tower_id, call_date, sum(calls) AS calls, sum(dropped_calls) AS drops
  FROM gold GROUP BY ALL)"""

# An hour is the worst if no other hour of its tower has a higher rate, nor an earlier one the same.
WORST_HOUR_PER_TOWER_SQL = _on_gold(f"""rated AS (
  SELECT tower_id AS tower, hour_of_day AS hour, sum(calls) AS n, sum(dropped_calls) AS lost,
    coalesce(sum(dropped_calls) / sum(calls), -1) AS rate FROM gold GROUP BY ALL)
SELECT tower AS tower_id, hour AS hour_of_day, n AS calls, lost AS drops, {pct('lost', 'n')} AS worst_hour_pct,
  (SELECT {pct('sum(every.lost)', 'sum(every.n)')} FROM rated every WHERE every.tower = this.tower) AS tower_pct
FROM rated this
WHERE NOT EXISTS (FROM rated other WHERE other.tower = this.tower
  AND (other.rate > this.rate OR other.rate = this.rate AND other.hour < this.hour))""")

# Each day of a tower is held against the limit by itself.
PERSISTENT_DROP_WATCHLIST_SQL = _on_gold("""limits AS (
  SELECT tower_id, call_date, sum(coalesce(dropped_calls, 0) * 20 - calls) AS excess FROM gold GROUP BY ALL)
SELECT towers.tower_id, (SELECT count(*) FROM limits WHERE limits.tower_id = towers.tower_id AND excess > 0) AS days_above_5_pct
FROM (SELECT DISTINCT tower_id FROM gold) towers
WHERE (SELECT count(*) FROM limits WHERE limits.tower_id = towers.tower_id AND excess > 0) > 10""")

DROP_RATE_BY_PEAK_CONCURRENCY_SQL = _on_gold(f"""pc AS (SELECT peak_concurrent, sum(calls) AS calls,
  sum(dropped_calls) AS drops FROM gold GROUP BY ALL)
SELECT peak_concurrent, calls, drops, {pct('drops', 'calls')} AS drop_rate_pct FROM pc""")

OVERALL_DROP_TOTALS_SQL = _on_gold(f"""t AS (SELECT count(*) AS gold_rows, sum(calls) AS total_calls,
  sum(dropped_calls) AS total_drops FROM gold)
SELECT gold_rows, total_calls, total_drops, {pct('total_drops', 'total_calls')} AS overall_drop_rate,
  total_drops / nullif(total_calls, 0) AS drop_fraction FROM t""")

DASHBOARD_SCOPE_KPIS_SQL = _on_gold("""s AS (SELECT * FROM gold WHERE city IS NOT NULL)
SELECT coalesce(sum(calls), 0) AS total_calls, coalesce(sum(dropped_calls), 0) AS total_drops,
  coalesce(100.0 * sum(dropped_calls) / nullif(sum(calls), 0), 0.0) AS drop_rate,
  count(DISTINCT tower_id) AS tower_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * avg(utilisation) END AS avg_util
FROM s""")

DATA_COVERAGE_SUMMARY_SQL = _on_gold("""t AS (SELECT min(call_date) AS first_date, max(call_date) AS last_date,
  count(DISTINCT tower_id) AS tower_count, count(*) AS gold_rows FROM gold)
SELECT *, strftime(first_date, '%d %b %Y') || ' — ' || strftime(last_date, '%d %b %Y') AS period_label
FROM t""")

CITY_CHOICES_SQL = _on_gold("c AS (SELECT DISTINCT city FROM gold WHERE city IS NOT NULL)\nSELECT city FROM c")

TOWER_CHOICES_SQL = _on_gold(
    "t AS (SELECT DISTINCT tower_id FROM gold WHERE city IS NOT NULL)\nSELECT tower_id FROM t")

TOWER_DROP_RANKING_SQL = _on_gold("""r AS (SELECT tower_id, city, sum(calls) AS calls,
  sum(dropped_calls) AS drops FROM gold WHERE city IS NOT NULL GROUP BY ALL)
SELECT tower_id, city, calls, drops, 100.0 * drops / nullif(calls, 0) AS drop_rate_pct FROM r""")

TOP_DROP_RATE_TOWERS_SQL = _on_gold(f"""r AS (SELECT tower_id, city, sum(calls) AS calls,
  sum(dropped_calls) AS drops FROM gold WHERE city IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY 100.0 * drops / nullif(calls, 0) DESC NULLS LAST,
  tower_id, city) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, tower_id, city, calls, drops, {pct('drops', 'calls')} AS drop_rate_pct
FROM ranked WHERE rank <= 12""")

HOURLY_DROP_PROFILE_SQL = _on_gold("""h AS (SELECT hour_of_day, sum(calls) AS calls,
  sum(dropped_calls) AS drops FROM gold WHERE city IS NOT NULL GROUP BY ALL)
SELECT hour_of_day, calls, drops, 100.0 * drops / nullif(calls, 0) AS drop_rate_pct FROM h""")

DAILY_TOWER_DROP_RATE_SQL = _on_gold(_DAILY + """
SELECT tower_id, call_date, calls, drops, drops / nullif(calls, 0) AS drop_rate FROM daily""")

GOLD_PREVIEW_SQL = _on_gold("""p AS (SELECT * FROM gold WHERE city IS NOT NULL
  ORDER BY tower_id, call_date, hour_of_day LIMIT 500)
SELECT * FROM p""")

SCOPED_GOLD_ROWS_SQL = _on_gold("s AS (SELECT * FROM gold WHERE city IS NOT NULL)\nSELECT * FROM s")

TOWER_HOUR_OF_DAY_RATES_SQL = _on_gold(_TOWER_HOUR + f"""
SELECT tower_id, hour_of_day, calls, drops, {pct('drops', 'calls')} AS hour_pct,
  {pct('sum(drops) OVER (PARTITION BY tower_id)', 'sum(calls) OVER (PARTITION BY tower_id)')} AS tower_pct
FROM th""")

CITY_HOUR_DROP_MATRIX_SQL = _on_gold("""m AS (SELECT city, hour_of_day, sum(calls) AS calls,
  sum(dropped_calls) AS drops FROM gold GROUP BY ALL)
SELECT city, hour_of_day, calls, drops, drops / nullif(calls, 0) AS drop_rate FROM m""")

DROP_RATE_BY_CITY_DISTRICT_SQL = _on_gold("""m AS (SELECT city, district, count(DISTINCT tower_id) AS towers,
  sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL)
SELECT city, district, towers, calls, drops, drops / nullif(calls, 0) AS drop_rate FROM m""")

UTILISATION_BAND_SUMMARY_SQL = _on_gold("""b AS (SELECT CASE WHEN utilisation IS NULL THEN 'unknown'
    WHEN utilisation < 0.25 THEN 'under_25' WHEN utilisation < 0.5 THEN '25_to_50'
    WHEN utilisation < 0.75 THEN '50_to_75' WHEN utilisation < 1 THEN '75_to_100'
    ELSE 'full_or_over' END AS band, calls, dropped_calls FROM gold),
s AS (SELECT band, count(*) AS tower_hours, sum(calls) AS calls, sum(dropped_calls) AS drops
  FROM b GROUP BY band)
SELECT band, tower_hours, calls, drops, drops / nullif(calls, 0) AS drop_rate FROM s""")

CONSECUTIVE_BAD_DAY_RUNS_SQL = _on_gold(_DAILY + """,
bad AS (SELECT tower_id, call_date FROM daily WHERE calls > 0 AND drops * 20 > calls),
isl AS (SELECT tower_id, call_date,
  call_date - CAST(row_number() OVER (PARTITION BY tower_id ORDER BY call_date) AS INTEGER) AS island FROM bad),
runs AS (SELECT tower_id, island, count(*) AS len, min(call_date) AS run_start, max(call_date) AS run_end
  FROM isl GROUP BY ALL)
SELECT tower_id, sum(len) AS bad_days, max(len) AS longest_run,
  arg_min(run_start, (-len, run_start)) AS run_start, arg_min(run_end, (-len, run_start)) AS run_end
FROM runs GROUP BY tower_id""")

TOWER_HOUR_DROP_ANOMALIES_SQL = _on_gold("""b AS (SELECT *,
  sum(calls) OVER (PARTITION BY tower_id, hour_of_day) AS bc,
  sum(dropped_calls) OVER (PARTITION BY tower_id, hour_of_day) AS bd FROM gold)
SELECT tower_id, call_date, hour_of_day, calls, dropped_calls, drop_rate, bd / bc AS baseline_rate
FROM b WHERE calls >= 20 AND dropped_calls >= 3 AND bc > 0
  AND CAST(dropped_calls AS HUGEINT) * bc >= 3 * CAST(bd AS HUGEINT) * calls""")

WEEK_OVER_WEEK_DROP_CHANGE_SQL = _on_gold("""w AS (SELECT tower_id, CAST(date_trunc('week', call_date) AS DATE) AS week_start,
  sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL),
r AS (SELECT *, drops / nullif(calls, 0) AS drop_rate FROM w)
SELECT a.tower_id, a.week_start, a.calls, a.drops, a.drop_rate, p.drop_rate AS prev_drop_rate,
  a.drop_rate - p.drop_rate AS change
FROM r a LEFT JOIN r p ON p.tower_id = a.tower_id AND p.week_start = a.week_start - 7""")

BUSIEST_HOUR_PER_TOWER_SQL = _on_gold("""th AS (SELECT tower_id, hour_of_day, sum(calls) AS calls
  FROM gold GROUP BY ALL)
SELECT tower_id, hour_of_day, calls, calls / sum(calls) OVER (PARTITION BY tower_id) AS share
FROM th QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY calls DESC, hour_of_day) = 1""")

CAPACITY_BREACH_HOURS_SQL = _on_gold("""b AS (SELECT tower_id, call_date, hour_of_day, capacity_channels,
  peak_concurrent, utilisation, calls, dropped_calls FROM gold
  WHERE capacity_channels > 0 AND peak_concurrent > capacity_channels)
SELECT * FROM b""")

TOWER_DROP_TREND_SQL = _on_gold(_DAILY + """,
d AS (SELECT tower_id, call_date, drops / nullif(calls, 0) AS y,
  CAST(call_date - (SELECT min(call_date) FROM gold) AS DOUBLE) AS x FROM daily),
v AS (SELECT * FROM d WHERE y IS NOT NULL)
SELECT tower_id, count(*) AS days,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope_per_day, avg(y) AS mean_rate
FROM v GROUP BY tower_id""")


CITY_DASHBOARD_PAGES_SQL = _on_gold(f"""s AS (SELECT * FROM gold WHERE city IS NOT NULL),
t AS (SELECT city, tower_id, sum(calls) AS calls, sum(dropped_calls) AS drops FROM s GROUP BY ALL),
h AS (SELECT city, hour_of_day, sum(calls) AS calls, sum(dropped_calls) AS drops FROM s GROUP BY ALL),
p AS (SELECT city, peak_concurrent, sum(calls) AS calls, sum(dropped_calls) AS drops FROM s GROUP BY ALL),
d AS (SELECT city, tower_id, call_date, sum(calls) AS calls, sum(dropped_calls) AS drops FROM s GROUP BY ALL),
w AS (SELECT city, tower_id, count_if(drops * 20 > calls AND calls > 0) AS days FROM d GROUP BY ALL HAVING days > 10)
SELECT city, 'total' AS view, 1 AS position, 'all' AS item, sum(calls) AS calls, coalesce(sum(dropped_calls), 0) AS drops,
  coalesce(100.0 * sum(dropped_calls) / nullif(sum(calls), 0), 0) AS drop_rate_pct, count(DISTINCT tower_id) AS tower_count,
  100.0 * avg(utilisation) AS avg_util, NULL AS days_above_5_pct FROM s GROUP BY city
UNION ALL (SELECT city, 'tower', row_number() OVER (PARTITION BY city ORDER BY drops / nullif(calls, 0) DESC NULLS LAST, tower_id) AS n,
  tower_id, calls, drops, {pct('drops', 'calls')}, NULL, NULL, NULL FROM t QUALIFY n <= 12)
UNION ALL SELECT city, 'hour', row_number() OVER (PARTITION BY city ORDER BY hour_of_day), hour_of_day::VARCHAR, calls, drops,
  100.0 * drops / nullif(calls, 0), NULL, NULL, NULL FROM h
UNION ALL SELECT city, 'peak', row_number() OVER (PARTITION BY city ORDER BY peak_concurrent), peak_concurrent::VARCHAR, calls, drops,
  {pct('drops', 'calls')}, NULL, NULL, NULL FROM p
UNION ALL SELECT city, 'watchlist', row_number() OVER (PARTITION BY city ORDER BY days DESC, tower_id), tower_id, NULL, NULL,
  NULL, NULL, NULL, days FROM w""")

REPORT_ROWS_SQL = _on_gold(f"""th AS (SELECT tower_id, hour_of_day, sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL),
tw AS (SELECT tower_id, sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL),
worst AS (SELECT *, {pct('drops', 'calls')} AS rate FROM th
  QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY drops / nullif(calls, 0) DESC NULLS LAST, hour_of_day) = 1),
d AS (SELECT tower_id, call_date, sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL),
w AS (SELECT tower_id, count_if(drops * 20 > calls AND calls > 0) AS days FROM d GROUP BY ALL HAVING days > 10),
p AS (SELECT peak_concurrent, sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold GROUP BY ALL),
o AS (SELECT count(*) AS n, sum(calls) AS calls, sum(dropped_calls) AS drops FROM gold)
SELECT 'worst_hour' AS report, row_number() OVER (ORDER BY rate DESC NULLS LAST, tower_id) AS position, tower_id, hour_of_day,
  NULL AS peak_concurrent, NULL AS days_above_5_pct, NULL AS gold_rows, worst.calls, worst.drops, rate AS rate_pct,
  {pct('tw.drops', 'tw.calls')} AS tower_pct FROM worst JOIN tw USING (tower_id)
UNION ALL SELECT 'watchlist', row_number() OVER (ORDER BY days DESC, tower_id), tower_id, NULL, NULL, days, NULL, NULL, NULL, NULL, NULL FROM w
UNION ALL SELECT 'peak', row_number() OVER (ORDER BY peak_concurrent), NULL, NULL, peak_concurrent, NULL, NULL, calls, drops,
  {pct('drops', 'calls')}, NULL FROM p
UNION ALL SELECT 'totals', 1, NULL, NULL, NULL, NULL, n, calls, drops, {pct('drops', 'calls')}, NULL FROM o""")
