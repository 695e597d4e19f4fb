"""Load of towers by clock hour: silences that point to outages, and the channels a busy hour needs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import hour_start

SILENT_SCHEMA = (
    "tower_id string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_hours bigint, expected_calls double"
)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def silent_periods(hours: DataFrame, site_keys: DataFrame, min_expected: int = 5) -> DataFrame:
    """Unbroken runs of clock hours without calls in which a tower's usual load makes ``min_expected`` calls or more.

    ``hours`` holds the ``calls`` of each tower, date and hour that has any;
    it is read several times, so pass it as written.  ``site_keys`` holds
    each listed tower once.  The period runs from the first to the last date
    with a call.  A run is the gap between two active hours, so silent hours
    are never listed one by one.  A tower without calls is silent throughout
    and has no expected load; without any calls at all there are no rows.
    """
    first, last = hours.agg(F.min("call_date"), F.max("call_date")).first()
    if first is None:
        return hours.sparkSession.createDataFrame([], SILENT_SCHEMA)
    days = (last - first).days + 1
    at = F.datediff("call_date", F.lit(first)) * 24 + F.col("hour_of_day")
    marks = hours.select("tower_id", at.alias("_at")).unionByName(
        site_keys.select("tower_id", F.lit(days * 24).alias("_at"))
    )
    since = F.lag("_at", 1, -1).over(Window.partitionBy("tower_id").orderBy("_at")) + 1
    runs = marks.select("tower_id", since.alias("_from"), "_at").where("_at > _from")

    by_hour = [F.sum(F.when(F.col("hour_of_day") == h, F.col("calls")).otherwise(0)) for h in range(24)]
    loads = hours.groupBy("tower_id").agg(F.array(*by_hour).alias("_loads"))
    length = F.col("_at") - F.col("_from")
    part_of_day = F.slice(F.concat("_loads", "_loads"), F.col("_from") % 24 + 1, length % 24)
    expected = F.floor(length / 24) * _total(F.col("_loads")) + _total(part_of_day)  # times the number of days

    midnight = F.lit(first).cast("timestamp_ntz")
    return (
        runs.join(loads, on="tower_id", how="left")
        .withColumn("_expected", expected)
        .where(F.col("_expected").isNull() | (F.col("_expected") >= min_expected * days))
        .select(
            "tower_id",
            F.timestamp_add("HOUR", F.col("_from"), midnight).alias("silent_from"),
            F.timestamp_add("HOUR", F.col("_at"), midnight).alias("silent_until"),
            length.cast("long").alias("silent_hours"),
            (F.col("_expected") / F.lit(float(days))).alias("expected_calls"),
        )
    )


def busiest_traffic(calls: DataFrame) -> DataFrame:
    """Per tower its largest hourly traffic in erlangs and the start of that hour, the earliest on a tie.

    A call counts in every clock hour it touches, with the time it spends
    there.  Where all calls have zero length, traffic is 0 and the hour NULL.
    """
    begin, end, hour = F.col("start_time"), F.col("end_ts"), F.col("_hour")
    step = F.expr("INTERVAL 1 HOUR")
    touched = F.when(end > begin, F.sequence(hour_start(begin), hour_start(end - F.expr("INTERVAL 0.000001 SECOND")), step))
    pieces = calls.select("tower_id", "start_time", "end_ts", F.explode_outer(touched).alias("_hour"))
    inside = F.timestamp_diff("MICROSECOND", F.greatest(begin, hour), F.least(end, hour + step))
    hourly = pieces.groupBy("tower_id", "_hour").agg(F.sum(inside).alias("_busy"))
    return hourly.groupBy("tower_id").agg(
        F.min_by("_hour", F.struct(-F.col("_busy"), F.col("_hour"))).alias("busy_hour_start"),
        (F.max("_busy") / F.lit(1e6) / F.lit(3600.0)).alias("busy_traffic"),
    )


def channels_needed(traffic: Column, target: float) -> Column:
    """The fewest channels that block at most ``target`` of the calls offered (Erlang B), at least 1."""
    if not 0 < target <= 1:
        raise ValueError("target must be above 0 and at most 1")

    @F.pandas_udf("long")
    def fewest(offered: pd.Series) -> pd.Series:
        load = offered.to_numpy(dtype=float)
        blocked, needed, n = np.ones(len(load)), np.zeros(len(load), dtype=np.int64), 0
        while (needed == 0).any():
            n += 1
            blocked = load * blocked / (n + load * blocked)
            needed[(needed == 0) & (blocked <= target)] = n
        return pd.Series(needed)

    return fewest(traffic)


def channel_plan(calls: DataFrame, sites: DataFrame, target: float = 0.02) -> DataFrame:
    """Channels each tower needs in its busiest hour beside those it has; ``missing_channels`` is negative for spare ones."""
    needed = busiest_traffic(calls).withColumn("required_channels", channels_needed(F.col("busy_traffic"), target))
    return needed.join(sites.select("tower_id", "capacity_channels"), on="tower_id", how="left").select(
        "tower_id", "busy_hour_start", "busy_traffic", "required_channels", "capacity_channels",
        (F.col("required_channels") - F.col("capacity_channels")).alias("missing_channels"),
    )
