"""Calls in progress over time, from half-open intervals ``[start, end)``.

Each call contributes ``+1`` at its start and ``-1`` at its end.  Points that
share an instant count together (netted, or as peers in a range-framed
window), so back-to-back calls do not overlap and a zero-length call never
counts.  The number of calls in progress after an instant is the running sum
of the points up to and including that instant.

The running sum is computed in two levels so that no task ever holds a whole
group (one busy site may carry a large share of all calls):

1. points are bucketed by a sub-interval of time (ten minutes by default);
   inside each ``(group, bucket)`` a window gives the running sum, and the
   bucket is summarised as its net change and its highest running sum;
2. the small per-bucket summaries of a group are combined in time order:
   the level before a bucket is the sum of the earlier buckets' net changes,
   and the group's peak is the largest ``level before + bucket high``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import day_start, epoch_micros_ntz, hour_start

BUCKET_SECONDS = 600


def _minus_one_micro(ts: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(-1), ts)


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(epoch_micros_ntz(ts) / F.lit(seconds * 1_000_000)).cast("long")


def _dealt(points: DataFrame, keys: list[str], ts: str, delta: str, sums: list[str], bucket_seconds: int) -> DataFrame:
    """The points with their ``_bucket``, shuffled once by ``keys`` and bucket.

    A change that is undone at ``until`` in the same bucket travels as one row
    and becomes two points only where it arrives; most calls are that short.
    """
    bucket, until = _bucket(ts, bucket_seconds), F.col("until")
    undone = [until.alias(ts), (-F.col(delta)).alias(delta), *[F.lit(None).cast(points.schema[c].dataType).alias(c) for c in sums]]
    same = _bucket("until", bucket_seconds) == bucket
    here = F.struct(bucket.alias("_bucket"), ts, delta, *sums, F.when(same, until).alias("until"))
    there = F.struct(_bucket("until", bucket_seconds).alias("_bucket"), *undone, F.lit(None).cast("timestamp_ntz").alias("until"))
    moved = points.select(*keys, F.inline(F.when(same | until.isNull(), F.array(here)).otherwise(F.array(here, there))))
    own = F.struct(ts, delta, *sums)
    return moved.repartition(*keys, "_bucket").select(
        *keys, "_bucket", F.inline(F.when(until.isNull(), F.array(own)).otherwise(F.array(own, F.struct(*undone))))
    )


def net_points(
    points: DataFrame,
    keys: list[str],
    ts: str = "event_ts",
    delta: str = "delta",
    sums: list[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Nets the points of each ``(keys, ts)`` and adds a running level inside time buckets.

    Returns ``keys, _bucket, ts, net_change, _run`` plus each column of
    ``sums`` summed per instant.  Data is shuffled once, on ``keys`` and the
    bucket; the netting, the window and the bucket summary below all reuse
    that partitioning.
    """
    b = _dealt(points, keys, ts, delta, sums, bucket_seconds)
    netted = b.groupBy(*keys, "_bucket", ts).agg(
        F.sum(delta).cast("long").alias("net_change"), *[F.sum(c).alias(c) for c in sums]
    )
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(ts)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return netted.withColumn("_run", F.sum("net_change").over(w))


def _bucket_summaries(netted: DataFrame, keys: list[str], ts: str, sums: list[str]) -> DataFrame:
    return netted.groupBy(*keys, "_bucket").agg(
        F.sum("net_change").alias("_bnet"),
        F.max("_run").alias("_bmax"),
        F.min_by(F.col(ts), F.struct(-F.col("_run"), F.col(ts))).alias("_bfirst"),
        *[F.sum(c).alias(c) for c in sums],
    )


def _with_level_before(summaries: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return summaries.withColumn("_before", F.coalesce(F.sum("_bnet").over(w), F.lit(0)))


def peak_level(
    points: DataFrame,
    keys: list[str],
    ts: str = "event_ts",
    delta: str = "delta",
    sums: list[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Per group: ``peak`` = highest running level, ``first_peak_at`` = earliest instant at it.

    Also returns each column of ``sums`` summed over the group (a sum over
    only NULLs stays NULL).  Inside a bucket the running level comes from a
    window whose range frame includes every point of the same instant, so
    points need no separate netting step.
    """
    sums = list(sums)
    b = _dealt(points, keys, ts, delta, sums, bucket_seconds)
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(ts)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    leveled = b.withColumn("_run", F.sum(delta).over(w))
    summaries = _with_level_before(
        leveled.groupBy(*keys, "_bucket").agg(
            F.sum(delta).alias("_bnet"),
            F.max("_run").alias("_bmax"),
            F.min_by(F.col(ts), F.struct(-F.col("_run"), F.col(ts))).alias("_bfirst"),
            *[F.sum(c).alias(c) for c in sums],
        ),
        keys,
    )
    high = F.col("_before") + F.col("_bmax")
    return summaries.groupBy(*keys).agg(
        F.max(high).cast("long").alias("peak"),
        F.min_by(F.col("_bfirst"), F.struct(-high, F.col("_bucket"))).alias("first_peak_at"),
        *[F.sum(c).alias(c) for c in sums],
    )


def level_series(
    points: DataFrame,
    keys: list[str],
    ts: str = "event_ts",
    delta: str = "delta",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Every distinct instant of each group with ``net_change`` and ``in_progress``."""
    netted = net_points(points, keys, ts, delta, (), bucket_seconds)
    before = _with_level_before(_bucket_summaries(netted, keys, ts, []), keys).select(
        *keys, "_bucket", "_before"
    )
    return netted.join(before, on=[*keys, "_bucket"], how="inner").select(
        *keys,
        ts,
        "net_change",
        (F.col("_before") + F.col("_run")).cast("long").alias("in_progress"),
    )


def start_hour_points(calls: DataFrame, carry: bool = False) -> DataFrame:
    """One row for each call, kept under the call's start hour.

    Groups are ``tower_id, call_date, hour_of_day`` of ``start_time``.  A
    call of positive length gives ``+1`` at its start, undone at its end (``until``);
    a zero-length call, which can never change the level, gives a single
    ``0`` point at its start (its instant still appears in a time line).
    With ``carry`` the row also carries ``_calls`` (1), ``_drops``
    (``is_dropped``) and ``_secs`` (``duration_int``) so the hourly counts
    come out of the same pass.
    """
    positive = F.col("end_ts") > F.col("start_time")
    carried = [F.lit(1).alias("_calls"), F.col("is_dropped").alias("_drops"), F.col("duration_int").cast("long").alias("_secs")]
    return calls.select(
        "tower_id",
        F.to_date("start_time").alias("call_date"),
        F.hour("start_time").alias("hour_of_day"),
        F.col("start_time").alias("event_ts"),
        F.when(positive, 1).otherwise(0).alias("delta"),
        F.when(positive, F.col("end_ts")).alias("until"),
        *(carried if carry else []),
    )


HOUR_KEYS = ["tower_id", "call_date", "hour_of_day"]


def peak_concurrency(calls: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Largest number of calls in progress per site and start hour.

    Only calls that started in the hour count; a call still running from an
    earlier hour is ignored (see :func:`clock_hour_peaks` for the true
    in-progress count).  Returns ``tower_id, call_date, hour_of_day,
    peak_concurrent``.
    """
    p = peak_level(start_hour_points(calls), HOUR_KEYS, bucket_seconds=bucket_seconds)
    return p.select(*HOUR_KEYS, F.col("peak").alias("peak_concurrent"))


def concurrency_timeline(calls: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Net change and running level at every start or end instant, per site and start hour."""
    s = level_series(start_hour_points(calls), HOUR_KEYS, bucket_seconds=bucket_seconds)
    return s.select(*HOUR_KEYS, "event_ts", "net_change", "in_progress")


def _span_points(calls: DataFrame, unit: str, start_of: callable) -> DataFrame:
    """Points for clock periods (hours or days) of each call.

    Every period a call overlaps gets one point, so periods with no start or
    end still appear:

    * the start period: the ``+1`` start point, ``_started`` = 1, undone at
      the call's end (``until``) if that lies in the same period;
    * each later period the call runs into: a zero point at the period's
      start with ``_carried`` = 1 (the call is in progress when it begins);
    * a later end period: the ``-1`` end point, unless the call ends exactly at a
      period boundary (then it is not in progress in that period at all).

    A call lasts at most a few periods, so this emits a small, bounded number
    of rows per call.
    """
    first = start_of("start_time")
    last_busy = start_of(_minus_one_micro(F.col("end_ts")))
    step = F.expr(f"INTERVAL 1 {unit}")
    later = F.when(
        (F.col("end_ts") > F.col("start_time")) & (last_busy > first),
        F.sequence(first + step, last_busy, step),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))

    def point(period: Column, ts: Column, delta: int, started: int, carried: int, until: Column) -> Column:
        return F.struct(period.alias("period"), ts.alias("event_ts"), F.lit(delta).alias("delta"),
                        F.lit(started).alias("_started"), F.lit(carried).alias("_carried"), until.alias("until"))

    never = F.lit(None).cast("timestamp_ntz")
    end_period = start_of("end_ts")
    in_first = end_period == first
    on_boundary = F.col("end_ts") == end_period
    pts = F.concat(
        F.array(point(first, F.col("start_time"), 1, 1, 0, F.when(in_first, F.col("end_ts")))),
        F.transform(later, lambda p: point(p, p, 0, 0, 1, never)),
        F.when(in_first | on_boundary, F.array()).otherwise(F.array(point(end_period, F.col("end_ts"), -1, 0, 0, never))),
    )
    return calls.select("tower_id", F.inline(pts))


def clock_hour_peaks(calls: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """True calls in progress per site and clock hour, carried-over calls included.

    Returns ``tower_id, call_date, hour_of_day, peak_in_progress, carried_in,
    started``: ``carried_in`` counts calls that began before the hour and are
    still running at its start, ``started`` the calls beginning in it.
    """
    pts = _span_points(calls, "HOUR", hour_start)
    p = peak_level(pts, ["tower_id", "period"], sums=["_started", "_carried"],
                   bucket_seconds=bucket_seconds)
    carried = F.coalesce(F.col("_carried"), F.lit(0)).cast("long")
    return p.select(
        "tower_id",
        F.to_date("period").alias("call_date"),
        F.hour("period").alias("hour_of_day"),
        (carried + F.col("peak")).alias("peak_in_progress"),
        carried.alias("carried_in"),
        F.coalesce(F.col("_started"), F.lit(0)).cast("long").alias("started"),
    )


def daily_peaks(calls: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Peak of calls in progress per site and day, counting calls carried over midnight.

    ``first_peak_at`` is the earliest instant of the day at that level
    (possibly midnight itself), NULL when the peak is 0.
    """
    pts = _span_points(calls, "DAY", day_start)
    p = peak_level(pts, ["tower_id", "period"], sums=["_carried"], bucket_seconds=bucket_seconds)
    carried = F.coalesce(F.col("_carried"), F.lit(0)).cast("long")
    peak = carried + F.col("peak")
    return p.select(
        "tower_id",
        F.to_date("period").alias("call_date"),
        peak.alias("peak_in_progress"),
        F.when(peak > 0, F.col("first_peak_at")).alias("first_peak_at"),
    )
