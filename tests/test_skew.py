"""A site-hour carrying most calls is spread over many tasks and still gives the exact peak."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callmetrics.operators import intervals
from callmetrics.plans.layers import build_silver


def test_hot_site_hour_is_spread_and_exact(spark):
    n = 20_000
    base = F.lit(dt.datetime(2026, 3, 2, 10, 0)).cast("timestamp_ntz")
    hot = spark.range(n).select(
        F.concat(F.lit("H"), F.col("id").cast("string")).alias("call_id"),
        F.lit("HOT").alias("tower_id"),
        F.timestamp_add("SECOND", (F.col("id") * 7919 % 3600).cast("int"), base).alias("start_time"),
        ((F.col("id") * 104729) % 600).cast("int").alias("duration_int"),
        F.lit(0).alias("is_dropped"),
    ).withColumn("end_ts", F.timestamp_add("SECOND", F.col("duration_int"), F.col("start_time")))
    cold = hot.limit(50).withColumn("tower_id", F.lit("COLD"))
    calls = hot.unionByName(cold)

    pts = intervals.start_hour_points(calls).withColumn("_bucket", F.floor(F.unix_micros(
        F.col("event_ts").cast("timestamp")) / 60_000_000))
    spread = pts.repartition(16, *intervals.HOUR_KEYS, "_bucket").groupBy(F.spark_partition_id()).count()
    sizes = [r["count"] for r in spread.collect()]
    assert len(sizes) >= 12 and max(sizes) < 0.2 * sum(sizes)

    got = {r.tower_id: r.peak_concurrent for r in intervals.peak_concurrency(calls).collect()}
    rows = hot.select(F.unix_micros(F.col("start_time").cast("timestamp")).alias("s"),
                      F.unix_micros(F.col("end_ts").cast("timestamp")).alias("e")).collect()
    events = sorted([(r.s, 1) for r in rows] + [(r.e, -1) for r in rows], key=lambda x: (x[0], x[1]))
    level = best = 0
    i = 0
    while i < len(events):
        t = events[i][0]
        while i < len(events) and events[i][0] == t:
            level += events[i][1]
            i += 1
        best = max(best, level)
    assert got["HOT"] == best


def test_busy_site_is_spread_when_sites_are_not_broadcast(spark):
    lines = spark.range(20_000).select(
        F.concat(F.lit("C"), F.col("id")).alias("call_id"),
        F.lit("S").alias("subscriber_id"),
        F.when(F.col("id") % 100 == 0, F.lit("GONE")).otherwise(F.lit("HOT")).alias("tower_id"),
        F.lit("2026-03-02 10:00:00").alias("start_ts"),
        F.lit("60").alias("duration_seconds"),
        *[F.lit(None).cast("string").alias(c) for c in ("end_cause", "direction", "technology")],
        F.lit("f").alias("source_file"),
        F.lit(dt.datetime(2026, 3, 2, 12)).alias("landed_at"),
    )
    sites = spark.createDataFrame([("HOT", "s", "X", "D1", "8", "2020-01-01")],
                                  "tower_id string, site_name string, city string, district string, "
                                  "capacity_channels string, commissioned_on string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        typed = build_silver(lines, sites, max_broadcast_rows=0).typed
        sizes = [r["count"] for r in typed.groupBy(F.spark_partition_id()).count().collect()]
        known = {r.tower_id: (r._known, r["count"]) for r in typed.groupBy("tower_id", "_known").count().collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert known == {"HOT": (True, 19_800), "GONE": (False, 200)}
    assert max(sizes) < 0.4 * sum(sizes)
