"""Audit jobs over the delivered tables and the reject log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.jobs.layers import silver_calls, silver_layer
from callmetrics.jobs.refsql import SILVER_CTES
from callmetrics.operators import audits, quality, revisions
from callmetrics.session import fits_broadcast
from callmetrics.sources.tables import read_call_records, read_cell_sites, read_landed_files


def duplicate_call_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call ids delivered more than once, exact repeats told from conflicting versions."""
    return audits.duplicate_calls(read_call_records(spark, base_dir))


def file_relanding_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that landed more than once under the same path."""
    return audits.relanded_files(read_landed_files(spark, base_dir))


def manifest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call file landing's declared line count against the lines received."""
    return audits.manifest_reconciliation(read_landed_files(spark, base_dir), read_call_records(spark, base_dir))


def orphan_tower_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site ids in deduplicated calls that match no listed site, with a likely intended site."""
    return audits.orphan_towers(silver_layer(spark, base_dir).typed, read_cell_sites(spark, base_dir))


def site_list_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites listed repeatedly, in conflicting versions or with unreadable fields."""
    return audits.site_list_faults(read_cell_sites(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and day: valid calls landed more than a day after they ended, and the worst delay."""
    return audits.late_arrivals(silver_calls(spark, base_dir))


def file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered call file: lines, calls it decided, valid and rejected calls, reject rate."""
    return audits.file_quality(read_call_records(spark, base_dir), silver_layer(spark, base_dir).typed)


def reject_reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject rows and distinct rejected calls per reason, with a total over all reasons."""
    return audits.reject_summary(silver_layer(spark, base_dir).rejects())


def correction_impact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tower-days whose figures would change if the latest copy of each call counted instead of the first."""
    sites = read_cell_sites(spark, base_dir)
    keys, small = quality.site_keys(sites), fits_broadcast(sites)
    return revisions.correction_impact(
        read_call_records(spark, base_dir), F.broadcast(keys) if small else keys, spread=not small
    )


def daily_figure_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's calls and drop rate as first published by the morning refresh, and after all late calls."""
    return revisions.restatements(silver_calls(spark, base_dir))


DUPLICATE_CALL_AUDIT_SQL = """
SELECT call_id, count(*) AS copies,
  count(DISTINCT (call_id, subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction,
                  technology)) AS versions,
  count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT (call_id, subscriber_id, tower_id, start_ts, duration_seconds, end_cause, direction,
                  technology)) > 1 AS conflicting
FROM call_records WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1"""

FILE_RELANDING_AUDIT_SQL = """
SELECT source_file, arg_min(feed, (landed_at, feed)) AS feed, count(*) AS landings,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT row_count) > 1 AS counts_differ
FROM landed_files GROUP BY source_file HAVING count(*) > 1"""

MANIFEST_RECONCILIATION_SQL = """
WITH r AS (SELECT source_file, count(*) AS n FROM call_records GROUP BY ALL),
l AS (SELECT *, CAST(row_number() OVER (PARTITION BY source_file ORDER BY landed_at) AS INTEGER) AS landing_no
  FROM landed_files WHERE feed = 'calls')
SELECT l.source_file, l.landed_at, l.landing_no, l.row_count AS declared_rows,
  coalesce(r.n, 0) AS actual_rows,
  CASE WHEN l.landing_no > 1 THEN 'relanded' WHEN coalesce(r.n, 0) = l.row_count THEN 'ok'
       WHEN coalesce(r.n, 0) < l.row_count THEN 'short' ELSE 'extra' END AS status
FROM l LEFT JOIN r USING (source_file)"""

ORPHAN_TOWER_REPORT_SQL = "WITH " + SILVER_CTES + """,
o AS (SELECT * FROM typed WHERE NOT known),
g AS (SELECT tower_id, count(*) AS calls, count(DISTINCT source_file) AS files,
  min(start_time) AS first_start, max(start_time) AS last_start FROM o GROUP BY tower_id),
n AS (SELECT lower(trim(tower_id, ' ')) AS k, min(tower_id) AS near_match FROM cell_sites
  WHERE tower_id IS NOT NULL GROUP BY ALL)
SELECT g.tower_id, g.calls, g.files, g.first_start, g.last_start, n.near_match
FROM g LEFT JOIN n ON n.k = lower(trim(g.tower_id, ' '))"""

SITE_LIST_AUDIT_SQL = """
WITH s AS (SELECT *,
  CASE WHEN regexp_matches(capacity_channels, '^ *[+-]?[0-9]+ *$')
       THEN TRY_CAST(trim(capacity_channels, ' ') AS INTEGER) END AS cap,
  CASE WHEN regexp_matches(commissioned_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(commissioned_on AS DATE) END AS d
  FROM cell_sites),
g AS (SELECT tower_id, count(*) AS listings,
  count(DISTINCT (tower_id, site_name, city, district, capacity_channels, commissioned_on)) AS versions,
  bool_or(coalesce(cap <= 0, true)) AS capacity_bad, bool_or(d IS NULL) AS date_bad,
  bool_or(coalesce(trim(city, ' ') = '', true)) AS city_missing
  FROM s GROUP BY tower_id)
SELECT * FROM g WHERE listings > 1 OR capacity_bad OR date_bad OR city_missing"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + SILVER_CTES + """,
d AS (SELECT tower_id, CAST(start_time AS DATE) AS call_date,
  epoch_us(_ingested_at) - epoch_us(CAST(end_ts AS TIMESTAMP)) AS delay FROM silver_calls)
SELECT tower_id, call_date, count(*) AS calls, count_if(delay > 24 * 3600000000) AS late_calls,
  max(delay) / 3600000000.0 AS max_delay_hours FROM d GROUP BY ALL"""

REJECT_REASON_SUMMARY_SQL = "WITH " + SILVER_CTES + """,
rej AS (
  SELECT call_id, 'duration_not_numeric' AS reason FROM typed WHERE duration_int IS NULL
  UNION ALL SELECT call_id, 'unknown_tower' FROM typed WHERE NOT known
  UNION ALL SELECT call_id, 'duration_out_of_range' FROM typed
    WHERE duration_int IS NOT NULL AND (duration_int < 0 OR duration_int > 7200))
SELECT reason, count(*) AS reject_rows,
  count(DISTINCT call_id) + max(CASE WHEN call_id IS NULL THEN 1 ELSE 0 END) AS distinct_calls
FROM rej GROUP BY reason
UNION ALL
SELECT 'ANY', count(*), count(DISTINCT call_id) + max(CASE WHEN call_id IS NULL THEN 1 ELSE 0 END) FROM rej"""

FILE_QUALITY_REPORT_SQL = "WITH " + SILVER_CTES + """,
d AS (SELECT source_file, count(*) AS first_copies,
    count_if(known AND duration_int BETWEEN 0 AND 7200 AND start_time IS NOT NULL) AS valid_calls,
    count_if(duration_int IS NULL OR NOT known OR duration_int < 0 OR duration_int > 7200) AS rejected_calls
  FROM typed GROUP BY ALL),
l AS (SELECT source_file, count(*) AS lines FROM call_records GROUP BY ALL)
SELECT l.source_file, l.lines, coalesce(d.first_copies, 0) AS first_copies,
  coalesce(d.valid_calls, 0) AS valid_calls, coalesce(d.rejected_calls, 0) AS rejected_calls,
  coalesce(d.rejected_calls, 0) / nullif(coalesce(d.first_copies, 0), 0) AS reject_rate
FROM l LEFT JOIN d USING (source_file)"""


# The silver rules over lines with a call id, and again with the latest copy of each call in place of the first.
_FIRST_COPIES = SILVER_CTES.replace("FROM call_records)", "FROM call_records WHERE call_id IS NOT NULL)")
_LAST_COPIES = (
    _FIRST_COPIES[: _FIRST_COPIES.index("silver_sites AS")]
    .replace("survivors AS", "last_survivors AS")
    .replace("FROM survivors", "FROM last_survivors")
    .replace("typed AS", "last_typed AS")
    .replace("ORDER BY landed_at,", "ORDER BY landed_at DESC,")
)
CORRECTION_IMPACT_REPORT_SQL = "WITH " + _FIRST_COPIES + "," + _LAST_COPIES + """
f AS (SELECT tower_id, CAST(start_time AS DATE) AS call_date, count(*) AS calls, count_if(end_cause_clean = 'DROPPED') AS drops,
  sum(duration_int) AS talk FROM typed WHERE known AND duration_int BETWEEN 0 AND 7200 AND start_time IS NOT NULL GROUP BY ALL),
l AS (SELECT tower_id, CAST(start_time AS DATE) AS call_date, count(*) AS calls, count_if(end_cause_clean = 'DROPPED') AS drops,
  sum(duration_int) AS talk FROM last_typed WHERE known AND duration_int BETWEEN 0 AND 7200 AND start_time IS NOT NULL GROUP BY ALL),
b AS (SELECT tower_id, call_date, coalesce(f.calls, 0) AS first_calls, coalesce(l.calls, 0) AS last_calls,
  coalesce(f.drops, 0) AS first_drops, coalesce(l.drops, 0) AS last_drops,
  coalesce(f.talk, 0) AS first_talk_seconds, coalesce(l.talk, 0) AS last_talk_seconds
  FROM f FULL JOIN l USING (tower_id, call_date))
SELECT * FROM b WHERE first_calls <> last_calls OR first_drops <> last_drops OR first_talk_seconds <> last_talk_seconds"""

DAILY_FIGURE_RESTATEMENT_SQL = "WITH " + SILVER_CTES + """,
r AS (SELECT CAST(start_time AS DATE) AS call_date, is_dropped, epoch_us(_ingested_at) AS landed,
  epoch_us(date_trunc('day', start_time)::TIMESTAMP) + 1800000000 AS half_past FROM silver_calls),
k AS (SELECT *, landed <= half_past + 86400000000 AS early,
  (SELECT min(n) FROM generate_series(1, 400) AS g(n) WHERE landed <= half_past + n * 86400000000) AS refresh FROM r)
SELECT call_date, count_if(early) AS first_calls, count_if(early AND is_dropped = 1) AS first_drops,
  count_if(early AND is_dropped = 1) / nullif(count_if(early), 0) AS first_drop_rate,
  count(*) AS final_calls, count_if(is_dropped = 1) AS final_drops, count_if(is_dropped = 1) / count(*) AS final_drop_rate,
  CAST(max(refresh) AS INTEGER) AS settled_refresh
FROM k GROUP BY call_date"""
