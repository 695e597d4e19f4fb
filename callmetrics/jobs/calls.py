"""Jobs over valid calls: subscriber experience, redials, mixes and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callmetrics.jobs.layers import silver_calls
from callmetrics.jobs.refsql import SILVER_CTES
from callmetrics.operators import subscribers


def subscriber_drop_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per subscriber: calls, drops, drop rate, towers used and talk time."""
    return subscribers.drop_experience(silver_calls(spark, base_dir))


def repeated_drop_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers with at least three dropped calls on one day."""
    return subscribers.repeated_drops(silver_calls(spark, base_dir))


def top_subscribers_by_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred subscribers with the most valid calls."""
    return subscribers.top_subscribers(silver_calls(spark, base_dir))


def distinct_subscribers_per_tower_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers per site and day."""
    return subscribers.distinct_subscribers(silver_calls(spark, base_dir))


def call_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per site."""
    return subscribers.duration_quantiles(silver_calls(spark, base_dir))


def end_cause_mix_by_tower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid calls per site and cleaned end cause, with shares."""
    return subscribers.end_cause_mix(silver_calls(spark, base_dir))


def drop_rate_by_technology_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, drops and drop rate per technology and direction."""
    return subscribers.technology_direction_rates(silver_calls(spark, base_dir))


def redial_after_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each dropped call, the subscriber's first redial within 60 seconds."""
    return subscribers.redials(silver_calls(spark, base_dir))


def _on_silver(select: str) -> str:
    return "WITH " + SILVER_CTES + ",\n" + select


SUBSCRIBER_DROP_EXPERIENCE_SQL = _on_silver("""g AS (SELECT subscriber_id, count(*) AS calls,
  count_if(is_dropped = 1) AS dropped_calls, count(DISTINCT tower_id) AS towers,
  sum(duration_int) AS talk_seconds FROM silver_calls WHERE subscriber_id IS NOT NULL GROUP BY ALL)
SELECT subscriber_id, calls, dropped_calls, dropped_calls / calls AS drop_rate, towers, talk_seconds FROM g""")

REPEATED_DROP_SUBSCRIBERS_SQL = _on_silver("""g AS (SELECT subscriber_id, CAST(start_time AS DATE) AS call_date,
  count_if(is_dropped = 1) AS drops, count(*) AS calls,
  count(DISTINCT CASE WHEN is_dropped = 1 THEN tower_id END) AS towers
  FROM silver_calls WHERE subscriber_id IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE drops >= 3""")

TOP_SUBSCRIBERS_BY_CALLS_SQL = _on_silver("""g AS (SELECT subscriber_id, count(*) AS calls,
  count_if(is_dropped = 1) AS drops FROM silver_calls WHERE subscriber_id IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY calls DESC, subscriber_id) AS INTEGER) AS rank, * FROM g)
SELECT rank, subscriber_id, calls, drops FROM r WHERE rank <= 100""")

END_CAUSE_MIX_BY_TOWER_SQL = _on_silver("""g AS (SELECT tower_id, end_cause_clean, count(*) AS calls
  FROM silver_calls GROUP BY ALL)
SELECT tower_id, end_cause_clean, calls, calls / sum(calls) OVER (PARTITION BY tower_id) AS share FROM g""")

DROP_RATE_BY_TECHNOLOGY_DIRECTION_SQL = _on_silver("""g AS (SELECT technology, direction, count(*) AS calls,
  count_if(is_dropped = 1) AS drops FROM silver_calls GROUP BY ALL)
SELECT technology, direction, calls, drops, drops / calls AS drop_rate FROM g""")

REDIAL_AFTER_DROP_SQL = _on_silver("""d AS (SELECT call_id, subscriber_id, tower_id, end_ts FROM silver_calls
  WHERE is_dropped = 1 AND subscriber_id IS NOT NULL),
c AS (SELECT d.call_id AS drop_id, d.subscriber_id AS sub, d.end_ts AS drop_end, s.call_id, s.tower_id,
    s.start_time
  FROM d JOIN silver_calls s ON s.subscriber_id = d.subscriber_id
   AND s.start_time >= d.end_ts AND s.start_time <= d.end_ts + INTERVAL 60 SECOND
   AND s.call_id IS DISTINCT FROM d.call_id),
b AS (SELECT drop_id, sub, drop_end, arg_min((call_id, tower_id, start_time),
    (start_time, call_id IS NULL, call_id)) AS best FROM c GROUP BY ALL)
SELECT d.call_id, d.subscriber_id, d.tower_id, d.end_ts, b.best[1] AS redial_call_id,
  b.best[2] AS redial_tower_id,
  (epoch_us(b.best[3]) - epoch_us(d.end_ts)) / 1000000.0 AS redial_gap_seconds
FROM d LEFT JOIN b ON b.drop_id IS NOT DISTINCT FROM d.call_id AND b.sub = d.subscriber_id
  AND b.drop_end = d.end_ts""")

# Exact distinct subscribers and nearest-rank quantiles, for checking the
# approximate jobs within their stated error.
EXACT_DISTINCT_SUBSCRIBERS_SQL = _on_silver("""g AS (SELECT tower_id, CAST(start_time AS DATE) AS call_date,
  count(*) AS calls, count(DISTINCT subscriber_id) AS subscribers
  FROM silver_calls WHERE subscriber_id IS NOT NULL GROUP BY ALL)
SELECT * FROM g""")

SORTED_DURATIONS_SQL = _on_silver("""s AS (SELECT tower_id, list(duration_int ORDER BY duration_int) AS durations
  FROM silver_calls GROUP BY ALL)
SELECT * FROM s""")

