"""Reference SQL building blocks shared by the jobs' reference queries.

DuckDB dialect.  The blocks restate the silver and gold rules independently
of the Spark operators: deduplication by window, parsing guarded by regular
expressions, and peak concurrency by brute-force pairwise counting.
"""

# Named common table expressions: survivors, typed, silver_sites,
# silver_calls.
SILVER_CTES = r"""
survivors AS (
  SELECT * EXCLUDE (_pos) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY call_id
      ORDER BY landed_at, source_file,
        call_id NULLS FIRST, subscriber_id NULLS FIRST, tower_id NULLS FIRST,
        start_ts NULLS FIRST, duration_seconds NULLS FIRST, end_cause NULLS FIRST,
        direction NULLS FIRST, technology NULLS FIRST) AS _pos
    FROM call_records) WHERE _pos = 1
),
typed AS (
  SELECT s.*,
    CASE WHEN regexp_matches(duration_seconds, '^ *[+-]?[0-9]+ *$')
         THEN TRY_CAST(trim(duration_seconds, ' ') AS INTEGER) END AS duration_int,
    CASE WHEN regexp_matches(start_ts,
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
         THEN TRY_CAST(
           regexp_extract(start_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1)
           || ' ' ||
           regexp_extract(start_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 2)
           AS TIMESTAMP) END AS start_time,
    upper(trim(end_cause, ' ')) AS end_cause_clean,
    coalesce(s.tower_id IN (SELECT tower_id FROM cell_sites WHERE tower_id IS NOT NULL), false) AS known
  FROM survivors s
),
silver_sites AS (
  SELECT tower_id, site_name, city, district, capacity_channels, commissioned_on FROM (
    SELECT tower_id, site_name, city, district,
      CASE WHEN regexp_matches(capacity_channels, '^ *[+-]?[0-9]+ *$')
           THEN TRY_CAST(trim(capacity_channels, ' ') AS INTEGER) END AS capacity_channels,
      CASE WHEN regexp_matches(commissioned_on, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(commissioned_on AS DATE) END AS commissioned_on,
      commissioned_on AS date_text
    FROM cell_sites)
  QUALIFY row_number() OVER (PARTITION BY tower_id
    ORDER BY capacity_channels DESC NULLS LAST, site_name NULLS LAST, city NULLS LAST,
             district NULLS LAST, date_text NULLS LAST) = 1
),
silver_calls AS (
  SELECT call_id, subscriber_id, tower_id, start_time,
    start_time + duration_int * INTERVAL 1 SECOND AS end_ts,
    duration_int, end_cause_clean, direction, technology,
    CAST(end_cause_clean = 'DROPPED' AS INTEGER) AS is_dropped,
    source_file AS _source_file, landed_at AS _ingested_at,
    sha256(concat_ws('||', call_id, subscriber_id, tower_id, start_ts, duration_seconds,
                     end_cause, direction, technology)) AS _row_hash
  FROM typed
  WHERE known AND duration_int BETWEEN 0 AND 7200 AND start_time IS NOT NULL
)"""

# Adds gold_counts, gold_peaks and gold after SILVER_CTES.
GOLD_CTES = SILVER_CTES + r""",
gold_calls AS (
  SELECT *, CAST(start_time AS DATE) AS call_date, CAST(hour(start_time) AS INTEGER) AS hour_of_day
  FROM silver_calls
),
gold_counts AS (
  SELECT tower_id, call_date, hour_of_day, count(*) AS calls,
    sum(is_dropped) AS dropped_calls, avg(duration_int) AS avg_duration_seconds
  FROM gold_calls GROUP BY ALL
),
gold_peaks AS (
  SELECT a.tower_id, a.call_date, a.hour_of_day,
    max(CASE WHEN a.start_time < a.end_ts THEN
      (SELECT count(*) FROM gold_calls b
       WHERE b.tower_id = a.tower_id AND b.call_date = a.call_date AND b.hour_of_day = a.hour_of_day
         AND b.start_time <= a.start_time AND a.start_time < b.end_ts)
      ELSE 0 END) AS peak_concurrent
  FROM gold_calls a GROUP BY ALL
),
gold AS (
  SELECT c.tower_id, s.site_name, s.city, s.district, s.capacity_channels,
    c.call_date, c.hour_of_day, c.calls, c.dropped_calls,
    c.dropped_calls / nullif(c.calls, 0) AS drop_rate,
    p.peak_concurrent,
    p.peak_concurrent / nullif(s.capacity_channels, 0) AS utilisation,
    c.avg_duration_seconds
  FROM gold_counts c
  JOIN gold_peaks p USING (tower_id, call_date, hour_of_day)
  LEFT JOIN silver_sites s USING (tower_id)
)"""


def pct(num: str, den: str) -> str:
    """Half-up percentage with two decimals, computed in integers."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN "
        f"CAST((CAST({num} AS HUGEINT) * 20000 + ({den})) // (2 * CAST({den} AS HUGEINT)) AS BIGINT)"
        f" / 100.0 END"
    )
