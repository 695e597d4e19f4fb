"""Jobs that number calls and expand site lists into planned or synthetic traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.jobs.layers import silver_calls
from callmetrics.jobs.refsql import SILVER_CTES
from callmetrics.operators import expand, quality
from callmetrics.sources.tables import CALL_COLUMNS, read_call_records, read_cell_sites

# The period the delivered call records cover.
PERIOD_FIRST_DAY = dt.date(2026, 3, 2)
PERIOD_LAST_DAY = dt.date(2026, 3, 29)


def global_call_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free position of every distinct call id in text order."""
    ids = read_call_records(spark, base_dir).select("call_id").where(F.col("call_id").isNotNull()).distinct()
    return expand.global_ordinal(ids, "call_id")


def band_call_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each valid call among its site's calls in the same load band."""
    return expand.band_ordinals(silver_calls(spark, base_dir))


def tower_hour_calendar_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site crossed with each date and hour of the period, with its load-band plan."""
    sites = quality.conform_sites(read_cell_sites(spark, base_dir))
    return expand.expand_calendar(sites, PERIOD_FIRST_DAY, PERIOD_LAST_DAY)


def call_defect_injection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated call lines with the five defect kinds planted by their ordinal."""
    survivors = quality.dedupe_first_landed(read_call_records(spark, base_dir))
    numbered = expand.global_ordinal(survivors.where(F.col("call_id").isNotNull()), "call_id")
    return expand.inject_defects(numbered).select(*CALL_COLUMNS)


def scaled_call_traffic(spark: SparkSession, base_dir: str, volume: int = 1) -> DataFrame:
    """Synthetic call lines, ``volume`` times those planned from the site list over the period, defects planted."""
    sites = quality.conform_sites(read_cell_sites(spark, base_dir))
    return expand.scaled_traffic(sites, PERIOD_FIRST_DAY, PERIOD_LAST_DAY, volume)


GLOBAL_CALL_ORDINAL_SQL = """
SELECT call_id, row_number() OVER (ORDER BY call_id) AS rn
FROM (SELECT DISTINCT call_id FROM call_records WHERE call_id IS NOT NULL)"""

BAND_CALL_ORDINAL_SQL = "WITH " + SILVER_CTES + """,
b AS (SELECT call_id, tower_id, start_time,
  CASE WHEN hour(start_time) IN (9, 10, 11, 12, 17, 18, 19, 20) THEN 3
       WHEN hour(start_time) IN (6, 7, 8, 13, 14, 15, 16, 21) THEN 2 ELSE 1 END AS band_weight
  FROM silver_calls)
SELECT call_id, tower_id, band_weight,
  row_number() OVER (PARTITION BY tower_id, band_weight ORDER BY start_time, call_id NULLS LAST) AS rb
FROM b"""

TOWER_HOUR_CALENDAR_EXPANSION_SQL = "WITH " + SILVER_CTES + """,
c AS (SELECT s.tower_id, CAST(d.d AS DATE) AS call_date, CAST(h.h AS INTEGER) AS hour_of_day,
    coalesce(s.capacity_channels >= 10, false) AS large,
    CASE WHEN h.h IN (9, 10, 11, 12, 17, 18, 19, 20) THEN 3
         WHEN h.h IN (6, 7, 8, 13, 14, 15, 16, 21) THEN 2 ELSE 1 END AS band_weight
  FROM silver_sites s,
    generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY) AS d(d),
    generate_series(0, 23) AS h(h))
SELECT tower_id, call_date, hour_of_day, band_weight,
  band_weight * CASE WHEN large THEN 6 ELSE 1 END AS planned_calls,
  CASE WHEN large THEN [360, 180, 72][band_weight] ELSE [20, 10, 6][band_weight] END AS drop_period,
  [45, 240, 420][band_weight] AS duration_base
FROM c"""

CALL_DEFECT_INJECTION_SQL = "WITH " + SILVER_CTES + """,
n AS (SELECT *, row_number() OVER (ORDER BY call_id) AS rn FROM survivors WHERE call_id IS NOT NULL),
d AS (SELECT call_id, subscriber_id,
    CASE WHEN rn % 624 = 2 THEN 'T999' ELSE tower_id END AS tower_id, start_ts,
    CASE WHEN rn % 312 = 0 THEN 'NA' WHEN rn % 832 = 3 THEN '-1' ELSE duration_seconds END AS duration_seconds,
    CASE WHEN rn % 416 = 1 THEN ' ' || lower(end_cause) || ' ' ELSE end_cause END AS end_cause,
    direction, technology, rn FROM n)
SELECT * EXCLUDE (rn) FROM d UNION ALL SELECT * EXCLUDE (rn) FROM d WHERE rn % 208 = 5"""
