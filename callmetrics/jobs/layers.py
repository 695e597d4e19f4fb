"""Jobs that build and check the bronze, silver and gold layers.

Jobs whose purpose is to replace a table write it under a fresh folder of the
shared checkpoint folder, point the catalog name at it, check its row count
and return the table as written.  The others are lazy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.jobs.refsql import GOLD_CTES, SILVER_CTES
from callmetrics.operators import intervals, metrics, quality
from callmetrics.plans import layers
from callmetrics.plans.tables import check_equal, read_table, save_table
from callmetrics.session import new_run_dir
from callmetrics.sources.tables import delivery, read_call_records, read_cell_sites

log = logging.getLogger(__name__)


def silver_layer(spark: SparkSession, base_dir: str) -> layers.Silver:
    """Silver sites and parsed survivors computed from the delivered tables (lazy)."""
    return layers.build_silver(read_call_records(spark, base_dir), read_cell_sites(spark, base_dir))


def gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold table computed from the delivered tables (lazy)."""
    s = silver_layer(spark, base_dir)
    return layers.build_gold(s.calls, s.sites)


def call_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold without peak concurrency and utilisation, computed from the delivered tables (lazy)."""
    s = silver_layer(spark, base_dir)
    return metrics.tower_hour_counts(s.calls, s.sites)


def silver_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid silver calls computed from the delivered tables (lazy)."""
    return silver_layer(spark, base_dir).calls


def bronze_sites_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the site list as the all-text ``bronze_sites`` table and checks its row count."""
    sites = read_cell_sites(spark, base_dir)
    root = new_run_dir(spark, "bronze-sites")
    save_table(layers.bronze_sites(sites), "bronze_sites", root, expected=sites.count())
    return read_table(spark, "bronze_sites")


def bronze_calls_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands every call line as the all-text ``bronze_calls`` table and checks its row count."""
    calls = read_call_records(spark, base_dir)
    root = new_run_dir(spark, "bronze-calls")
    save_table(layers.bronze_calls(calls), "bronze_calls", root, expected=calls.count())
    return read_table(spark, "bronze_calls")


def call_dedupe_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per call id: the earliest landed copy, all ten columns unchanged."""
    return quality.dedupe_first_landed(read_call_records(spark, base_dir))


def silver_sites_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces ``silver_sites``: the typed site list, one row per tower.  Towers listed more than once are logged."""
    sites = read_cell_sites(spark, base_dir)
    repeated = sites.groupBy("tower_id").count().where("count > 1")
    if n := repeated.count():
        some = ", ".join(str(r.tower_id) for r in repeated.orderBy("tower_id").limit(20).collect())
        log.warning("site list: %d tower ids are listed more than once, first of all %s", n, some)
    expected = sites.select("tower_id").distinct().count()
    save_table(quality.conform_sites(sites), "silver_sites", new_run_dir(spark, "silver-sites"), expected=expected)
    return read_table(spark, "silver_sites")


def silver_calls_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces ``silver_calls``, the deduplicated, typed, valid calls, and in the same run ``silver_rejects``."""
    layers.save_silver(silver_layer(spark, base_dir), new_run_dir(spark, "silver-calls"))
    return read_table(spark, "silver_calls")


def silver_reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces ``silver_rejects``: one row per surviving call and failed validation rule."""
    save_table(silver_layer(spark, base_dir).rejects(), "silver_rejects", new_run_dir(spark, "silver-rejects"))
    return read_table(spark, "silver_rejects")


def strict_reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces ``silver_rejects`` by the log with ``start_not_timestamp``, which accounts for every survivor missing from silver."""
    rejects = silver_layer(spark, base_dir).rejects(strict=True)
    save_table(rejects, "silver_rejects", new_run_dir(spark, "silver-rejects"))
    return read_table(spark, "silver_rejects")


def gold_tower_hour_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replaces ``gold_tower_hour``: per site, date and start hour volume, drops, mean duration, peak concurrency, utilisation.

    Silver is replaced first; the calls summed over gold must equal its rows.
    """
    calls = silver_calls_build(spark, base_dir)
    written = layers.build_gold(calls, silver_layer(spark, base_dir).sites)
    save_table(written, "gold_tower_hour", new_run_dir(spark, "gold"), built_from=delivery(spark, base_dir))
    table = read_table(spark, "gold_tower_hour")
    check_equal("calls in gold_tower_hour", table.agg(F.sum("calls")).first()[0] or 0, calls.count())
    return table


def hourly_call_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, date and start hour: valid calls, dropped calls and mean duration."""
    return metrics.hourly_stats(silver_calls(spark, base_dir))


def tower_hour_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak calls in progress per site and start hour, counting calls started in that hour."""
    return intervals.peak_concurrency(silver_calls(spark, base_dir))


def concurrency_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net change and calls in progress at every start or end instant, per site and start hour."""
    return intervals.concurrency_timeline(silver_calls(spark, base_dir))


def carryover_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """True peak of calls in progress per site and clock hour, carried-over calls included."""
    return intervals.clock_hour_peaks(silver_calls(spark, base_dir))


def tower_daily_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily peak of calls in progress per site, carried over midnight, and when it was first reached."""
    return intervals.daily_peaks(silver_calls(spark, base_dir))


CALL_DEDUPE_SURVIVORS_SQL = (
    "WITH " + SILVER_CTES + "\nSELECT call_id, subscriber_id, tower_id, start_ts, duration_seconds, "
    "end_cause, direction, technology, source_file, landed_at FROM survivors"
)
SILVER_SITES_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_sites"
SILVER_CALLS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM silver_calls"
SILVER_REJECTS_SQL = "WITH " + SILVER_CTES + """
SELECT call_id, 'duration_not_numeric' AS reason FROM typed WHERE duration_int IS NULL
UNION ALL SELECT call_id, 'unknown_tower' FROM typed WHERE NOT known
UNION ALL SELECT call_id, 'duration_out_of_range' FROM typed
  WHERE duration_int IS NOT NULL AND (duration_int < 0 OR duration_int > 7200)"""
STRICT_REJECTS_SQL = SILVER_REJECTS_SQL + """
UNION ALL SELECT call_id, 'start_not_timestamp' FROM typed WHERE start_time IS NULL"""
GOLD_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold"
HOURLY_CALL_STATS_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold_counts"
PEAK_CONCURRENCY_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold_peaks"
BRONZE_CALLS_SQL = """
SELECT call_id, subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction, technology,
  source_file AS _source_file, landed_at AS _ingested_at,
  sha256(concat_ws('||', call_id, subscriber_id, tower_id, start_ts, duration_seconds,
                   end_cause, direction, technology)) AS _row_hash
FROM call_records"""

CONCURRENCY_TIMELINE_SQL = "WITH " + GOLD_CTES + """,
pts AS (SELECT tower_id, call_date, hour_of_day, start_time AS event_ts, 1 AS delta FROM gold_calls
  UNION ALL SELECT tower_id, call_date, hour_of_day, end_ts, -1 FROM gold_calls),
net AS (SELECT tower_id, call_date, hour_of_day, event_ts, sum(delta) AS net_change FROM pts GROUP BY ALL)
SELECT *, sum(net_change) OVER (PARTITION BY tower_id, call_date, hour_of_day ORDER BY event_ts) AS in_progress
FROM net"""

# Brute force: the level at an instant is the number of calls with
# start <= t < end; a period's peak is the largest level at its own start or
# at any start inside it.
_PERIOD_PEAKS = """
periods AS (
  SELECT DISTINCT tower_id, p FROM (
    SELECT tower_id, date_trunc('{unit}', start_time) AS p FROM silver_calls
    UNION ALL
    SELECT tower_id, unnest(generate_series(date_trunc('{unit}', start_time),
      date_trunc('{unit}', end_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 {unit})) FROM silver_calls
    WHERE end_ts > start_time)),
inst AS (SELECT tower_id, p, p AS t FROM periods
  UNION SELECT tower_id, date_trunc('{unit}', start_time), start_time FROM silver_calls),
lvl AS (SELECT i.tower_id, i.p, i.t, count(c.start_time) AS level
  FROM inst i LEFT JOIN silver_calls c ON c.tower_id = i.tower_id AND c.start_time <= i.t AND i.t < c.end_ts
  GROUP BY ALL),
pk AS (SELECT tower_id, p, max(level) AS peak FROM lvl GROUP BY ALL)"""

CARRYOVER_PEAK_CONCURRENCY_SQL = "WITH " + SILVER_CTES + "," + _PERIOD_PEAKS.format(unit="hour") + """,
car AS (SELECT pe.tower_id, pe.p,
  (SELECT count(*) FROM silver_calls c WHERE c.tower_id = pe.tower_id AND c.start_time < pe.p AND c.end_ts > pe.p)
    AS carried_in,
  (SELECT count(*) FROM silver_calls c WHERE c.tower_id = pe.tower_id AND c.start_time >= pe.p
     AND c.start_time < pe.p + INTERVAL 1 HOUR) AS started
  FROM periods pe)
SELECT pk.tower_id, CAST(pk.p AS DATE) AS call_date, CAST(hour(pk.p) AS INTEGER) AS hour_of_day,
  pk.peak AS peak_in_progress, car.carried_in, car.started
FROM pk JOIN car USING (tower_id, p)"""

TOWER_DAILY_PEAK_CONCURRENCY_SQL = "WITH " + SILVER_CTES + "," + _PERIOD_PEAKS.format(unit="day") + """
SELECT pk.tower_id, CAST(pk.p AS DATE) AS call_date, pk.peak AS peak_in_progress,
  CASE WHEN pk.peak > 0 THEN (SELECT min(l.t) FROM lvl l WHERE l.tower_id = pk.tower_id AND l.p = pk.p
    AND l.level = pk.peak) END AS first_peak_at
FROM pk"""

BRONZE_SITES_HASH_SQL = """
SELECT tower_id, site_name, city, district, capacity_channels, commissioned_on,
  sha256(concat_ws('||', tower_id, site_name, city, district, capacity_channels, commissioned_on)) AS _row_hash
FROM cell_sites"""
