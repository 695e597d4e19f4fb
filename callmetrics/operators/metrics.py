"""Gold: valid calls rolled up per site, call date and start hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmetrics.functions import ratio
from callmetrics.operators.intervals import BUCKET_SECONDS, HOUR_KEYS, peak_level, start_hour_points

GOLD_COLUMNS = [
    "tower_id",
    "site_name",
    "city",
    "district",
    "capacity_channels",
    "call_date",
    "hour_of_day",
    "calls",
    "dropped_calls",
    "drop_rate",
    "peak_concurrent",
    "utilisation",
    "avg_duration_seconds",
]


def bucket_by_hour(calls: DataFrame, ts: str = "start_time") -> DataFrame:
    """Adds ``call_date`` and ``hour_of_day`` of the start time (zone-free)."""
    return calls.withColumns({"call_date": F.to_date(ts), "hour_of_day": F.hour(ts)})


def hourly_stats(calls: DataFrame) -> DataFrame:
    """Per site and start hour: ``calls``, ``dropped_calls`` and ``avg_duration_seconds``.

    Busy, unanswered and zero-length calls all count.  ``dropped_calls`` is
    NULL when every cause in the hour is NULL.
    """
    return bucket_by_hour(calls).groupBy(*HOUR_KEYS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("is_dropped").alias("dropped_calls"),
        F.avg("duration_int").alias("avg_duration_seconds"),
    )


def tower_hour_metrics(calls: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Hourly counts and peak concurrency in one pass over the calls.

    The counts ride on the start points of the concurrency sweep, so the
    calls are shuffled once instead of once for the counts and once for the
    sweep, and no join is needed to bring the two together.
    """
    pts = start_hour_points(calls, carry=True)
    p = peak_level(pts, HOUR_KEYS, sums=["_calls", "_drops", "_secs"], bucket_seconds=bucket_seconds)
    return p.select(
        *HOUR_KEYS,
        F.col("_calls").cast("long").alias("calls"),
        F.col("_drops").cast("long").alias("dropped_calls"),
        F.col("peak").alias("peak_concurrent"),
        (F.col("_secs").cast("double") / F.col("_calls").cast("double")).alias("avg_duration_seconds"),
    )


def enrich(metrics: DataFrame, sites: DataFrame) -> DataFrame:
    """Attaches the conformed site attributes and derives the rates.

    ``drop_rate`` = dropped / calls; ``utilisation`` = peak / capacity, not
    capped at 1 and NULL when capacity is NULL or 0.  ``sites`` must hold one
    row per ``tower_id``; the caller decides whether to broadcast it.
    """
    return metrics.join(sites, on="tower_id", how="left").select(
        "tower_id",
        "site_name",
        "city",
        "district",
        "capacity_channels",
        "call_date",
        "hour_of_day",
        "calls",
        "dropped_calls",
        ratio(F.col("dropped_calls"), F.col("calls")).alias("drop_rate"),
        "peak_concurrent",
        ratio(F.col("peak_concurrent"), F.col("capacity_channels")).alias("utilisation"),
        "avg_duration_seconds",
    )


def tower_hour_counts(calls: DataFrame, sites: DataFrame) -> DataFrame:
    """The gold table without peak concurrency and utilisation.

    Reports on volumes and drop rates need no more, and are spared the sweep
    over all starts and ends: calls are summed up before they are shuffled.
    """
    rate = ratio(F.col("dropped_calls"), F.col("calls"))
    full = hourly_stats(calls).join(sites, on="tower_id", how="left").withColumn("drop_rate", rate)
    return full.select(*[c for c in GOLD_COLUMNS if c not in ("peak_concurrent", "utilisation")])


def gold_tower_hour(calls: DataFrame, sites: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The gold table: one row per site, date and start hour that has a valid call."""
    return enrich(tower_hour_metrics(calls, bucket_seconds), sites)
