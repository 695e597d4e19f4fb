"""Data-quality audits of the delivered inputs and of the reject log.

Each audit is a grouped aggregation with map-side partial aggregation, so a
key repeated many times (a call re-sent in many files, a site listed often)
costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmetrics.functions import parse_int32, parse_ymd_date, ratio, unix_micros_delay
from callmetrics.sources.tables import CALL_COLUMNS, SITE_COLUMNS

MICROS_PER_HOUR = 3_600_000_000


def duplicate_calls(call_records: DataFrame) -> DataFrame:
    """Call ids delivered more than once: copies, distinct versions, files and landing span.

    Versions compare the eight call columns with NULLs equal to each other.
    The few repeated ids are picked out first, so only their lines are compared.
    """
    repeated = call_records.where(F.col("call_id").isNotNull()).groupBy("call_id").count().where("count > 1")
    g = call_records.join(repeated, "call_id", "left_semi").groupBy("call_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*CALL_COLUMNS)).cast("long").alias("versions"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return g.withColumn("conflicting", F.col("versions") > 1)


def relanded_files(landed_files: DataFrame) -> DataFrame:
    """Paths listed more than once in the manifest, with whether their declared counts differ."""
    g = landed_files.groupBy("source_file").agg(
        F.min_by("feed", F.struct("landed_at", "feed")).alias("feed"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.count_distinct("row_count") > 1).alias("counts_differ"),
    )
    return g.where(F.col("landings") > 1)


def manifest_reconciliation(landed_files: DataFrame, call_records: DataFrame, feed: str = "calls") -> DataFrame:
    """Each landing of a call file against the lines actually received under its path.

    A path's lines count once whatever its landings; later landings of a
    path are ``relanded``; otherwise ``ok``, ``short`` or ``extra``.
    """
    received = call_records.groupBy("source_file").agg(F.count(F.lit(1)).alias("_received"))
    w = Window.partitionBy("source_file").orderBy("landed_at")
    landings = landed_files.where(F.col("feed") == feed).withColumn(
        "landing_no", F.row_number().over(w).cast("int")
    )
    actual = F.coalesce(F.col("_received"), F.lit(0)).cast("long")
    return landings.join(received, on="source_file", how="left").select(
        "source_file",
        "landed_at",
        "landing_no",
        F.col("row_count").alias("declared_rows"),
        actual.alias("actual_rows"),
        F.when(F.col("landing_no") > 1, F.lit("relanded"))
        .when(actual == F.col("row_count"), F.lit("ok"))
        .when(actual < F.col("row_count"), F.lit("short"))
        .otherwise(F.lit("extra"))
        .alias("status"),
    )


def _near_key(c):
    return F.lower(F.trim(c))


def orphan_towers(typed: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """Site ids of deduplicated calls that match no listed site, with a likely intended site.

    ``near_match`` is the listed id equal after removing surrounding spaces
    and ignoring case (the smallest if several).  ``typed`` is the parsed
    survivors with the ``_known`` site flag.
    """
    g = typed.where(~F.col("_known")).groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    near = cell_sites.where(F.col("tower_id").isNotNull()).groupBy(
        _near_key(F.col("tower_id")).alias("_near")
    ).agg(F.min("tower_id").alias("near_match"))
    return g.join(near, _near_key(g["tower_id"]) == near["_near"], "left").select(
        "tower_id", "calls", "files", "first_start", "last_start", "near_match"
    )


def site_list_faults(cell_sites: DataFrame) -> DataFrame:
    """Sites listed more than once, in conflicting versions, or with unreadable fields."""
    cap = parse_int32("capacity_channels")
    g = cell_sites.groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.struct(*SITE_COLUMNS)).cast("long").alias("versions"),
        F.max(F.coalesce(cap <= 0, F.lit(True))).alias("capacity_bad"),
        F.max(parse_ymd_date("commissioned_on").isNull()).alias("date_bad"),
        F.max(F.coalesce(F.trim(F.col("city")) == "", F.lit(True))).alias("city_missing"),
    )
    return g.where(
        (F.col("listings") > 1) | F.col("capacity_bad") | F.col("date_bad") | F.col("city_missing")
    )


def late_arrivals(calls: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per site and call date: calls, calls landed more than a day after they ended, worst delay.

    The wall-clock end time is read as UTC for the comparison with the
    landing time.
    """
    delay = unix_micros_delay("_ingested_at", "end_ts")
    return calls.groupBy("tower_id", F.to_date("start_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(delay > late_after_hours * MICROS_PER_HOUR).cast("long").alias("late_calls"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rows and distinct calls per reason, plus an ``ANY`` row over all reasons.

    One aggregation with a grand total (``rollup``); a NULL call id counts as
    one distinct call.
    """
    g = rejects.rollup("reason").agg(
        F.count(F.lit(1)).alias("reject_rows"),
        (F.count_distinct("call_id") + F.max(F.col("call_id").isNull().cast("int"))).cast("long")
        .alias("distinct_calls"),
        F.grouping("reason").alias("_total"),
    )
    g = g.withColumn("reason", F.when(F.col("_total") == 1, F.lit("ANY")).otherwise(F.col("reason")))
    total = rejects.sparkSession.range(1).select(F.lit("ANY").alias("reason"))  # also where nothing was rejected
    return g.join(total, "reason", "full").select(
        "reason",
        F.coalesce("reject_rows", F.lit(0).cast("long")).alias("reject_rows"),
        F.coalesce("distinct_calls", F.lit(0).cast("long")).alias("distinct_calls"),
    )


def file_quality(call_records: DataFrame, typed: DataFrame) -> DataFrame:
    """Per delivered call file: lines, calls it decided, how many were valid and how many rejected.

    ``typed`` is the parsed survivors with the ``_known`` site flag (each
    call is decided by the file of its first landed copy).  ``rejected``
    counts survivors failing any of the three logged rules; a survivor whose
    only fault is an unreadable start is neither valid nor rejected.
    """
    dur_ok = F.col("duration_int").between(0, 7200)
    valid = F.col("_known") & dur_ok & F.col("start_time").isNotNull()
    rejected = F.col("duration_int").isNull() | ~F.col("_known") | ~dur_ok
    decided = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("first_copies"),
        F.count_if(valid).cast("long").alias("valid_calls"),
        F.count_if(rejected).cast("long").alias("rejected_calls"),
    )
    lines = call_records.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    out = lines.join(decided, on="source_file", how="left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source_file",
        "lines",
        F.coalesce("first_copies", zero).alias("first_copies"),
        F.coalesce("valid_calls", zero).alias("valid_calls"),
        F.coalesce("rejected_calls", zero).alias("rejected_calls"),
        ratio(F.coalesce("rejected_calls", zero), F.coalesce("first_copies", zero)).alias("reject_rate"),
    )
