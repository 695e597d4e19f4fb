"""Silver: deduplicate, type and validate raw rows, logging what is rejected.

Validation rules, each independent of the others:

* ``duration_not_numeric``  - the duration text does not read as a 32-bit integer;
* ``unknown_tower``         - the site key is NULL or not exactly a listed site;
* ``duration_out_of_range`` - a readable duration outside ``[0, 7200]`` seconds;
* ``start_not_timestamp``   - (strict log only) the start time does not read.

A call with an unreadable start but no other fault is kept out of silver; the
default log does not list it, the strict log does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import clean_code, parse_int32, parse_wallclock, parse_ymd_date, row_hash
from callmetrics.sources.tables import CALL_COLUMNS

MIN_DURATION = 0
MAX_DURATION = 7200
SHARES = 64
"""Tasks over which one site's calls are dealt when they are joined with the site list by a shuffle."""

SILVER_CALL_COLUMNS = [
    "call_id",
    "subscriber_id",
    "tower_id",
    "start_time",
    "end_ts",
    "duration_int",
    "end_cause_clean",
    "direction",
    "technology",
    "is_dropped",
    "_source_file",
    "_ingested_at",
    "_row_hash",
]
SILVER_SITE_COLUMNS = [
    "tower_id",
    "site_name",
    "city",
    "district",
    "capacity_channels",
    "commissioned_on",
]


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the first under ``order_by``.  NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a partial per-partition top-1
    (``WindowGroupLimit``) before the shuffle, so a key repeated millions of
    times ships one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pos", F.row_number().over(w)).filter("_pos = 1").drop("_pos")


def dedupe_first_landed(
    calls: DataFrame,
    key: str = "call_id",
    landed: str = "landed_at",
    source: str = "source_file",
    columns: list[str] = CALL_COLUMNS,
) -> DataFrame:
    """The earliest landed copy of each call.

    Ties go to the smaller source file, then to the smaller raw values in
    column order, NULLs first, so the survivor does not depend on
    partitioning.  No validation happens first: an invalid first copy wins
    over a later valid one.
    """
    order = [F.col(landed).asc(), F.col(source).asc()] + [
        F.col(c).asc_nulls_first() for c in columns if c != key
    ]
    return keep_first(calls, [key], order)


def conform_sites(sites: DataFrame) -> DataFrame:
    """Typed site list, one row per ``tower_id``.

    Capacity becomes an integer and the commissioning date a date, NULL when
    unreadable.  A tower listed more than once keeps the listing with the
    largest capacity (NULLs last), then the smallest name, city, district and
    date text.
    """
    typed = sites.select(
        "tower_id",
        "site_name",
        "city",
        "district",
        parse_int32("capacity_channels").alias("capacity_channels"),
        parse_ymd_date("commissioned_on").alias("commissioned_on"),
        F.col("commissioned_on").alias("_date_text"),
    )
    order = [
        F.col("capacity_channels").desc_nulls_last(),
        F.col("site_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("district").asc_nulls_last(),
        F.col("_date_text").asc_nulls_last(),
    ]
    return keep_first(typed, ["tower_id"], order).select(*SILVER_SITE_COLUMNS)


def site_keys(sites: DataFrame) -> DataFrame:
    """Distinct listed site keys, for existence tests."""
    return sites.select("tower_id").where(F.col("tower_id").isNotNull()).distinct()


def parse_calls(df: DataFrame) -> DataFrame:
    """Adds ``duration_int``, ``start_time`` and ``end_cause_clean``; raw text kept."""
    return df.withColumns(
        {
            "duration_int": parse_int32("duration_seconds"),
            "start_time": parse_wallclock("start_ts"),
            "end_cause_clean": clean_code("end_cause"),
        }
    )


def mark_known(df: DataFrame, keys: DataFrame, key: str = "tower_id", flag: str = "_known",
               spread: bool = False) -> DataFrame:
    """Adds a boolean ``flag``: the key exactly matches a row of ``keys`` (NULL never does).

    ``keys`` must be distinct.  The caller decides whether to broadcast it;
    where it is not, ``spread`` deals the calls of one site over ``SHARES``
    tasks and repeats the keys for each, so that no task holds a busy site.
    """
    marked, on = keys.select(key).withColumn(flag, F.lit(True)), [key]
    if spread:
        marked = marked.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        df, on = df.withColumn("_share", F.pmod(F.hash("call_id"), F.lit(SHARES))), [key, "_share"]
    return df.join(marked, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_share")


def typed_survivors(calls: DataFrame, keys: DataFrame, spread: bool = False) -> DataFrame:
    """Deduplicated, parsed calls with the ``_known`` site flag."""
    return mark_known(parse_calls(dedupe_first_landed(calls)), keys, spread=spread)


def _duration_ok(lo: int = MIN_DURATION, hi: int = MAX_DURATION) -> Column:
    return F.col("duration_int").between(lo, hi)


def is_valid(lo: int = MIN_DURATION, hi: int = MAX_DURATION) -> Column:
    """Known site, readable in-range duration, readable start."""
    return F.col("_known") & _duration_ok(lo, hi) & F.col("start_time").isNotNull()


def valid_calls(typed: DataFrame, lo: int = MIN_DURATION, hi: int = MAX_DURATION) -> DataFrame:
    """Silver calls: known site, readable in-range duration, readable start.

    Adds ``end_ts`` (start plus duration) and ``is_dropped`` (1 when the
    cleaned cause is ``DROPPED``, 0 otherwise, NULL when the cause is NULL).
    """
    return typed.where(is_valid(lo, hi)).select(
        "call_id",
        "subscriber_id",
        "tower_id",
        "start_time",
        F.timestamp_add("SECOND", F.col("duration_int"), F.col("start_time")).alias("end_ts"),
        "duration_int",
        "end_cause_clean",
        "direction",
        "technology",
        (F.col("end_cause_clean") == "DROPPED").cast("int").alias("is_dropped"),
        F.col("source_file").alias("_source_file"),
        F.col("landed_at").alias("_ingested_at"),
        row_hash(CALL_COLUMNS).alias("_row_hash"),
    )


def reject_log(
    typed: DataFrame, strict: bool = False, lo: int = MIN_DURATION, hi: int = MAX_DURATION
) -> DataFrame:
    """One row per survivor and failed rule, in a single scan of ``typed``."""
    rules = [
        F.when(F.col("duration_int").isNull(), F.lit("duration_not_numeric")),
        F.when(~F.col("_known"), F.lit("unknown_tower")),
        F.when(F.col("duration_int").isNotNull() & ~_duration_ok(lo, hi), F.lit("duration_out_of_range")),
    ]
    if strict:
        rules.append(F.when(F.col("start_time").isNull(), F.lit("start_not_timestamp")))
    return typed.select("call_id", F.explode(F.array_compact(F.array(*rules))).alias("reason"))
