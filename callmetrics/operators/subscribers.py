"""Subscriber-level views of valid calls.

Subscribers are heavily skewed (a few make a large share of calls), so every
view here is either a grouped aggregation with map-side partial aggregation
or a window over a bounded slice of one subscriber's time line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import epoch_micros_ntz, ratio

REDIAL_WINDOW_SECONDS = 60


def _with_subscriber(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("subscriber_id").isNotNull())


def drop_experience(calls: DataFrame) -> DataFrame:
    """Per subscriber: calls, dropped calls, drop rate, distinct towers and talk time."""
    g = _with_subscriber(calls).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("is_dropped") == 1).cast("long").alias("dropped_calls"),
        F.count_distinct("tower_id").cast("long").alias("towers"),
        F.sum("duration_int").cast("long").alias("talk_seconds"),
    )
    return g.select(
        "subscriber_id", "calls", "dropped_calls",
        ratio(F.col("dropped_calls"), F.col("calls")).alias("drop_rate"), "towers", "talk_seconds",
    )


def repeated_drops(calls: DataFrame, min_drops: int = 3) -> DataFrame:
    """Subscriber-days with at least ``min_drops`` dropped calls, and the towers they dropped on."""
    dropped = F.col("is_dropped") == 1
    g = _with_subscriber(calls).groupBy("subscriber_id", F.to_date("start_time").alias("call_date")).agg(
        F.count_if(dropped).cast("long").alias("drops"),
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct(F.when(dropped, F.col("tower_id"))).cast("long").alias("towers"),
    )
    return g.where(F.col("drops") >= min_drops)


def top_subscribers(calls: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with the most calls (ties to the smaller id), with their drops."""
    g = _with_subscriber(calls).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_dropped") == 1).cast("long").alias("drops")
    )
    order = [F.col("calls").desc(), F.col("subscriber_id").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "subscriber_id", "calls", "drops")


def distinct_subscribers(calls: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per site and call date: calls and the number of distinct subscribers.

    By default the count is exact, in two aggregations: the distinct
    ``(site, date, subscriber)`` triples are found first (deduplicated
    map-side), then counted per site and date, so a busy site-day never
    gathers its subscriber ids in one place.  With ``rsd`` the count is a
    HyperLogLog++ estimate of that relative standard deviation instead,
    capped at the call count; small groups can then be off by a collision.
    """
    subs = _with_subscriber(calls).withColumn("call_date", F.to_date("start_time"))
    if rsd is not None:
        g = subs.groupBy("tower_id", "call_date").agg(
            F.count(F.lit(1)).alias("calls"), F.approx_count_distinct("subscriber_id", rsd).alias("_est")
        )
        return g.select("tower_id", "call_date", "calls",
                        F.least("_est", "calls").cast("long").alias("subscribers"))
    per_sub = subs.groupBy("tower_id", "call_date", "subscriber_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_sub.groupBy("tower_id", "call_date").agg(
        F.sum("_n").cast("long").alias("calls"), F.count(F.lit(1)).alias("subscribers")
    )


def duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: calls and approximate 50th, 90th and 99th percentile durations.

    ``percentile_approx`` keeps a mergeable summary per group, with rank
    error at most ``1 / accuracy`` of the group's size.
    """
    g = calls.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("duration_int", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "tower_id", "calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def end_cause_mix(calls: DataFrame) -> DataFrame:
    """Per site and cleaned end cause: calls and share of the site's calls."""
    g = calls.groupBy("tower_id", "end_cause_clean").agg(F.count(F.lit(1)).alias("calls"))
    return g.withColumn("share", ratio(F.col("calls"), F.sum("calls").over(Window.partitionBy("tower_id"))))


def technology_direction_rates(calls: DataFrame) -> DataFrame:
    """Per radio technology and direction, as written: calls, drops and drop rate."""
    g = calls.groupBy("technology", "direction").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_dropped") == 1).cast("long").alias("drops")
    )
    return g.withColumn("drop_rate", ratio(F.col("drops"), F.col("calls")))


def redials(calls: DataFrame, window_seconds: int = REDIAL_WINDOW_SECONDS) -> DataFrame:
    """For each dropped call, the subscriber's first call starting within ``window_seconds`` of its end.

    The search is an as-of lookup, not a pairwise join.  The subscriber's
    time line is cut into slices of ``window_seconds``; a drop ending in
    slice ``b`` can only be redialled in slices ``b`` and ``b + 1``, so each
    call start is copied into its own slice and the one before.  Inside a
    slice the rows are ordered backwards in time and a running ``last``
    carries the nearest later start to each drop, so no slice ever builds
    pairs.  Among starts at the very instant of the drop's end, the drop
    itself is skipped and the smallest other id is found by a lookup of the
    smallest id per subscriber and instant.
    """
    subs = _with_subscriber(calls)
    width = window_seconds * 1_000_000

    def slice_of(c: str):
        return F.floor(epoch_micros_ntz(c) / F.lit(width)).cast("long")

    drops = subs.where(F.col("is_dropped") == 1)
    probes = drops.select(
        "subscriber_id", slice_of("end_ts").alias("_slice"), F.col("end_ts").alias("_ts"),
        F.col("call_id").alias("_id"), F.lit(0).alias("_kind"), F.lit(None).cast(
            "struct<ts:timestamp_ntz,id:string,tower:string>").alias("_cand"),
        F.col("tower_id").alias("_tower"),
    )
    cand_value = F.struct(F.col("start_time").alias("ts"), F.col("call_id").alias("id"),
                          F.col("tower_id").alias("tower"))
    starts = subs.select(
        "subscriber_id", F.explode(F.array(slice_of("start_time"), slice_of("start_time") - 1)).alias("_slice"),
        F.col("start_time").alias("_ts"), F.col("call_id").alias("_id"), F.lit(1).alias("_kind"),
        cand_value.alias("_cand"), F.lit(None).cast("string").alias("_tower"),
    )
    w = (
        Window.partitionBy("subscriber_id", "_slice")
        .orderBy(F.col("_ts").desc(), F.col("_id").desc_nulls_first(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    after = probes.unionByName(starts).withColumn("_next", F.last("_cand", ignorenulls=True).over(w)).where(
        F.col("_kind") == 0
    )
    same_instant = subs.groupBy("subscriber_id", F.col("start_time").alias("_ts")).agg(
        F.min_by(cand_value, F.struct(F.col("call_id").isNull(), F.col("call_id"))).alias("_first_at")
    )
    joined = after.join(same_instant, on=["subscriber_id", "_ts"], how="left")
    first_at_id = F.col("_first_at.id")
    take_same = F.col("_first_at").isNotNull() & first_at_id.isNotNull() & (
        F.col("_id").isNull() | (first_at_id < F.col("_id"))
    )
    best = F.when(take_same, F.col("_first_at")).otherwise(F.col("_next"))
    in_window = best.isNotNull() & (best["ts"] <= F.timestamp_add("SECOND", F.lit(window_seconds), F.col("_ts")))
    found = F.when(in_window, best)
    gap = (epoch_micros_ntz(found["ts"]) - epoch_micros_ntz(F.col("_ts"))) / F.lit(1_000_000.0)
    return joined.select(
        F.col("_id").alias("call_id"),
        "subscriber_id",
        F.col("_tower").alias("tower_id"),
        F.col("_ts").alias("end_ts"),
        found["id"].alias("redial_call_id"),
        found["tower"].alias("redial_tower_id"),
        gap.alias("redial_gap_seconds"),
    )
