"""Reliability reports over the gold table.

A rate above the gold grain is always the sum of drops over the sum of calls,
never a mean of per-row rates.  Sums of ``dropped_calls`` ignore NULLs and are
NULL only when every value is NULL.  Percentages shown rounded are rounded
half-up from the exact fraction; ranking and filtering use unrounded values
or exact integer comparisons.

Dashboard views take a scope: ``cities`` (default: every non-NULL city) and
``towers`` (default: all).  Cities match exactly, case and spaces included;
an empty city list selects nothing, an empty tower list selects every tower.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import pct_half_up, ratio

DROP_RATE_THRESHOLD = 0.05
WATCHLIST_MIN_DAYS = 10


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _fraction(x: float) -> tuple[int, int]:
    f = Fraction(str(x))
    return f.numerator, f.denominator


def above_rate(drops: Column, calls: Column, rate: float) -> Column:
    """Exactly ``drops / calls > rate``; NULL when ``calls`` is 0 or either side is NULL.

    The rate is taken as the decimal fraction written (0.05 = 1/20) and
    compared by integer cross-multiplication, so a day at exactly the rate
    never counts as above it.
    """
    p, q = _fraction(rate)
    return F.when(calls != 0, _dec(drops) * F.lit(q) > _dec(calls) * F.lit(p))


def scope(gold: DataFrame, cities: Sequence[str] | None = None, towers: Sequence[str] | None = None) -> DataFrame:
    """Gold rows of the chosen cities and, if any are listed, the chosen towers."""
    if cities is None:
        g = gold.where(F.col("city").isNotNull())
    elif len(cities) == 0:
        g = gold.where(F.lit(False))
    else:
        g = gold.where(F.col("city").isin(list(cities)))
    if towers:
        g = g.where(F.col("tower_id").isin(list(towers)))
    return g


def _sums(gold: DataFrame, keys: list[str]) -> DataFrame:
    return gold.groupBy(*keys).agg(
        F.sum("calls").cast("long").alias("calls"), F.sum("dropped_calls").cast("long").alias("drops")
    )


def drop_rate_by(gold: DataFrame, keys: list[str], pct: bool = False, rounded: bool = False,
                 name: str | None = None) -> DataFrame:
    """Summed ``calls`` and ``drops`` per key with their rate.

    The rate is a fraction, or a percentage with ``pct``; ``rounded`` rounds
    the percentage half-up to two decimals.
    """
    if rounded:
        rate = pct_half_up(F.col("drops"), F.col("calls"))
    elif pct:
        rate = F.lit(100.0) * ratio(F.col("drops"), F.col("calls"))
    else:
        rate = ratio(F.col("drops"), F.col("calls"))
    return _sums(gold, keys).withColumn(name or ("drop_rate_pct" if pct or rounded else "drop_rate"), rate)


def daily_drop_rate(gold: DataFrame) -> DataFrame:
    """Per tower and day: ``calls``, ``drops``, ``drop_rate`` (unrounded fraction)."""
    return drop_rate_by(gold, ["tower_id", "call_date"])


def watchlist(gold: DataFrame, rate: float = DROP_RATE_THRESHOLD, days: int = WATCHLIST_MIN_DAYS,
              by: Sequence[str] = ("tower_id",)) -> DataFrame:
    """Towers whose daily rate is strictly above ``rate`` on more than ``days`` days."""
    daily = _sums(gold, [*by, "call_date"])
    counted = daily.groupBy(*by).agg(
        F.count_if(above_rate(F.col("drops"), F.col("calls"), rate)).cast("long").alias("days_above_5_pct")
    )
    return counted.where(F.col("days_above_5_pct") > days)


def drop_rate_by_concurrency(gold: DataFrame) -> DataFrame:
    """Per peak-concurrency value: ``calls``, ``drops`` and rounded ``drop_rate_pct``."""
    return drop_rate_by(gold, ["peak_concurrent"], rounded=True)


def tower_hour_of_day_rates(gold: DataFrame) -> DataFrame:
    """Each tower and hour of day pooled over dates, with the tower's overall rate beside it."""
    th = _sums(gold, ["tower_id", "hour_of_day"])
    w = Window.partitionBy("tower_id")
    return th.select(
        "tower_id",
        "hour_of_day",
        "calls",
        "drops",
        pct_half_up(F.col("drops"), F.col("calls")).alias("hour_pct"),
        pct_half_up(F.sum("drops").over(w), F.sum("calls").over(w)).alias("tower_pct"),
    )


def worst_hour_per_tower(gold: DataFrame) -> DataFrame:
    """Each tower's hour of day with the highest pooled drop rate, earliest hour on a tie.

    ``tower_pct`` is computed over all the tower's hours before the best hour
    is picked.  NULL rates rank last.
    """
    th = _sums(gold, ["tower_id", "hour_of_day"])
    w_all = Window.partitionBy("tower_id")
    w_rank = Window.partitionBy("tower_id").orderBy(
        ratio(F.col("drops"), F.col("calls")).desc_nulls_last(), F.col("hour_of_day").asc()
    )
    ranked = th.select(
        "tower_id",
        "hour_of_day",
        "calls",
        "drops",
        pct_half_up(F.col("drops"), F.col("calls")).alias("worst_hour_pct"),
        pct_half_up(F.sum("drops").over(w_all), F.sum("calls").over(w_all)).alias("tower_pct"),
        F.row_number().over(w_rank).alias("_pos"),
    )
    return ranked.where("_pos = 1").drop("_pos")


def overall_totals(gold: DataFrame) -> DataFrame:
    """One row, also for empty input: row count, calls, drops, rate in percent and as fraction."""
    t = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.sum("calls").cast("long").alias("total_calls"),
        F.sum("dropped_calls").cast("long").alias("total_drops"),
    )
    return t.select(
        "gold_rows",
        "total_calls",
        "total_drops",
        pct_half_up(F.col("total_drops"), F.col("total_calls")).alias("overall_drop_rate"),
        ratio(F.col("total_drops"), F.col("total_calls")).alias("drop_fraction"),
    )


def scope_kpis(scoped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures of a scope, or of each group of ``by`` in it; zeros on an empty scope."""
    t = scoped.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(F.sum("dropped_calls"), F.lit(0)).cast("long").alias("total_drops"),
        F.count_distinct("tower_id").cast("long").alias("tower_count"),
        F.avg("utilisation").alias("_util"),
    )
    return t.select(
        *by,
        "total_calls",
        "total_drops",
        F.coalesce(F.lit(100.0) * ratio(F.col("total_drops"), F.col("total_calls")), F.lit(0.0)).alias("drop_rate"),
        "tower_count",
        F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("_util")).alias("avg_util"),
    )


def data_coverage(gold: DataFrame) -> DataFrame:
    """First and last call date, distinct towers, rows and a readable period label."""
    t = gold.agg(
        F.min("call_date").alias("first_date"),
        F.max("call_date").alias("last_date"),
        F.count_distinct("tower_id").cast("long").alias("tower_count"),
        F.count(F.lit(1)).alias("gold_rows"),
    )
    label = F.concat_ws(
        " — ", F.date_format("first_date", "dd MMM yyyy"), F.date_format("last_date", "dd MMM yyyy")
    )
    return t.withColumn("period_label", F.when(F.col("first_date").isNotNull(), label))


def city_options(gold: DataFrame) -> DataFrame:
    """Distinct non-NULL cities, exactly as written."""
    return gold.select("city").where(F.col("city").isNotNull()).distinct()


def tower_options(gold: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Distinct towers among the gold rows of the chosen cities."""
    return scope(gold, cities).select("tower_id").distinct()


def tower_ranking(scoped: DataFrame) -> DataFrame:
    """Per tower and city: ``calls``, ``drops`` and unrounded ``drop_rate_pct``."""
    return drop_rate_by(scoped, ["tower_id", "city"], pct=True)


def top_towers(scoped: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` towers with the highest unrounded rate (NULLs last, ties by tower then city).

    A distributed top-k (``TakeOrderedAndProject``) keeps ``k`` rows per
    partition; ``rank`` and the rounded percentage are added to those rows.
    """
    ranked = tower_ranking(scoped)
    order = [F.col("drop_rate_pct").desc_nulls_last(), F.col("tower_id").asc(), F.col("city").asc()]
    top = ranked.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "tower_id",
        "city",
        "calls",
        "drops",
        pct_half_up(F.col("drops"), F.col("calls")).alias("drop_rate_pct"),
    )


def hourly_profile(scoped: DataFrame) -> DataFrame:
    """Per hour of day in scope: ``calls``, ``drops``, unrounded ``drop_rate_pct``."""
    return drop_rate_by(scoped, ["hour_of_day"], pct=True)


def preview(scoped: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` scope rows in key order."""
    return scoped.orderBy("tower_id", "call_date", "hour_of_day").limit(n)


def city_hour_matrix(gold: DataFrame) -> DataFrame:
    """Per city and hour of day: ``calls``, ``drops``, ``drop_rate``."""
    return drop_rate_by(gold, ["city", "hour_of_day"])


def city_district_rates(gold: DataFrame) -> DataFrame:
    """Per city and district: distinct towers, ``calls``, ``drops``, ``drop_rate``."""
    g = gold.groupBy("city", "district").agg(
        F.count_distinct("tower_id").cast("long").alias("towers"),
        F.sum("calls").cast("long").alias("calls"),
        F.sum("dropped_calls").cast("long").alias("drops"),
    )
    return g.withColumn("drop_rate", ratio(F.col("drops"), F.col("calls")))


# Utilisation bands, lower bounds inclusive: (name, lower, upper).
UTILISATION_BANDS = [
    ("under_25", 0.0, 0.25),
    ("25_to_50", 0.25, 0.5),
    ("50_to_75", 0.5, 0.75),
    ("75_to_100", 0.75, 1.0),
]


def utilisation_band(u: Column) -> Column:
    expr = F.when(u.isNull(), F.lit("unknown"))
    for name, lo, hi in UTILISATION_BANDS:
        expr = expr.when((u >= lo) & (u < hi), F.lit(name))
    return expr.when(u >= 1.0, F.lit("full_or_over"))


def utilisation_bands(gold: DataFrame) -> DataFrame:
    """Per utilisation band: tower-hours, ``calls``, ``drops``, ``drop_rate``."""
    g = gold.groupBy(utilisation_band(F.col("utilisation")).alias("band")).agg(
        F.count(F.lit(1)).alias("tower_hours"),
        F.sum("calls").cast("long").alias("calls"),
        F.sum("dropped_calls").cast("long").alias("drops"),
    )
    return g.withColumn("drop_rate", ratio(F.col("drops"), F.col("calls")))


def bad_day_runs(gold: DataFrame, rate: float = DROP_RATE_THRESHOLD) -> DataFrame:
    """Per tower with a bad day: bad days, longest run of consecutive bad days and its dates.

    Consecutive dates share ``date - position``; each such island is a run.
    The earliest of equally long runs is reported.
    """
    bad = _sums(gold, ["tower_id", "call_date"]).where(above_rate(F.col("drops"), F.col("calls"), rate))
    w = Window.partitionBy("tower_id").orderBy("call_date")
    islands = bad.withColumn("_island", F.date_sub(F.col("call_date"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("tower_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("call_date").alias("_start"), F.max("call_date").alias("_end")
    )
    return runs.groupBy("tower_id").agg(
        F.sum("_len").cast("long").alias("bad_days"),
        F.max("_len").cast("long").alias("longest_run"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("run_start"),
        F.min_by("_end", F.struct(-F.col("_len"), F.col("_start"))).alias("run_end"),
    )


def drop_anomalies(gold: DataFrame, min_calls: int = 20, min_drops: int = 3, factor: float = 3.0) -> DataFrame:
    """Tower-hours whose rate is at least ``factor`` times the tower's pooled rate for that hour of day.

    ``baseline_rate`` pools all dates of the tower and hour of day, the row
    itself included.  The comparison is exact:
    ``dropped * base_calls >= factor * base_drops * calls``.
    """
    w = Window.partitionBy("tower_id", "hour_of_day")
    base = gold.select(
        "tower_id", "call_date", "hour_of_day", "calls", "dropped_calls", "drop_rate",
        F.sum("calls").over(w).alias("_bcalls"), F.sum("dropped_calls").over(w).alias("_bdrops"),
    )
    p, q = _fraction(factor)
    far = (_dec(F.col("dropped_calls")) * _dec(F.col("_bcalls")) * F.lit(q)) >= (
        _dec(F.col("_bdrops")) * _dec(F.col("calls")) * F.lit(p)
    )
    return base.where(
        (F.col("calls") >= min_calls) & (F.col("dropped_calls") >= min_drops) & (F.col("_bcalls") != 0) & far
    ).select(
        "tower_id", "call_date", "hour_of_day", "calls", "dropped_calls", "drop_rate",
        ratio(F.col("_bdrops"), F.col("_bcalls")).alias("baseline_rate"),
    )


def week_over_week(gold: DataFrame) -> DataFrame:
    """Weekly rate per tower (weeks start Monday) and its change from the week before."""
    weekly = drop_rate_by(gold.withColumn("week_start", F.trunc("call_date", "week")), ["tower_id", "week_start"])
    prev = weekly.select(
        "tower_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("drop_rate").alias("prev_drop_rate"),
    )
    return weekly.join(prev, on=["tower_id", "week_start"], how="left").select(
        "tower_id", "week_start", "calls", "drops", "drop_rate", "prev_drop_rate",
        (F.col("drop_rate") - F.col("prev_drop_rate")).alias("change"),
    )


def busiest_hour(gold: DataFrame) -> DataFrame:
    """Each tower's hour of day with the most calls over all dates (earliest on a tie) and its share."""
    th = gold.groupBy("tower_id", "hour_of_day").agg(F.sum("calls").cast("long").alias("calls"))
    w_all = Window.partitionBy("tower_id")
    w_rank = Window.partitionBy("tower_id").orderBy(F.col("calls").desc(), F.col("hour_of_day").asc())
    ranked = th.select(
        "tower_id", "hour_of_day", "calls",
        ratio(F.col("calls"), F.sum("calls").over(w_all)).alias("share"),
        F.row_number().over(w_rank).alias("_pos"),
    )
    return ranked.where("_pos = 1").drop("_pos")


def capacity_breaches(gold: DataFrame) -> DataFrame:
    """Tower-hours whose peak concurrency exceeded the site's channel capacity."""
    return gold.where(
        (F.col("capacity_channels") > 0) & (F.col("peak_concurrent") > F.col("capacity_channels"))
    ).select(
        "tower_id", "call_date", "hour_of_day", "capacity_channels", "peak_concurrent",
        "utilisation", "calls", "dropped_calls",
    )


def drop_trend(gold: DataFrame) -> DataFrame:
    """Least-squares slope per day of each tower's daily drop rate, and its mean.

    The slope does not depend on where day 0 is, so days are counted from the
    tower's own first rated day (small numbers, little rounding) and no
    global minimum date is needed.
    """
    daily = daily_drop_rate(gold).where(F.col("drop_rate").isNotNull())
    first = F.min("call_date").over(Window.partitionBy("tower_id"))
    daily = daily.withColumn("_x", F.datediff("call_date", first).cast("double"))
    x = F.col("_x")
    return daily.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(F.count_distinct("call_date") >= 2, F.regr_slope(F.col("drop_rate"), x)).alias("slope_per_day"),
        F.avg("drop_rate").alias("mean_rate"),
    )


# Display order of the reports: column and whether it descends.
REPORT_ORDERS = {
    "worst_hour": [("rate_pct", True), ("tower_id", False)],
    "watchlist": [("days_above_5_pct", True), ("tower_id", False)],
    "peak": [("peak_concurrent", False)],
    "totals": [],
}


def display_key(report: str) -> Column:
    """A column whose ascending order is the report's display order, NULLs last."""
    parts = [F.lit(0).alias("_all")]
    for name, descending in REPORT_ORDERS[report]:
        c = F.col(name)
        parts += [c.isNull().alias(f"_no_{name}"), (-c if descending else c).alias(name)]
    return F.struct(*parts)
