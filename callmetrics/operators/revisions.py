"""How published figures move afterwards: corrected copies of calls, and calls that land late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmetrics.functions import day_start, ratio, unix_micros_delay
from callmetrics.operators import quality
from callmetrics.sources.tables import CALL_COLUMNS

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def first_and_last_copies(call_records: DataFrame) -> DataFrame:
    """The earliest and the latest landed copy of each call, flagged ``in_first`` and ``in_last``.

    One row where both read alike.  Ties are settled as in deduplication.
    Copies are reduced before they are shuffled, however often a call was
    sent.  Lines without a call id are left out.
    """
    landed = F.unix_micros("landed_at")
    rest = ["source_file", *[c for c in CALL_COLUMNS if c != "call_id"]]
    ends = call_records.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.min(F.struct(landed.alias("_at"), *rest)).alias("_first"),
        F.min(F.struct((-landed).alias("_at"), *rest)).alias("_last"),
    )
    first, last = (F.col(c).dropFields("_at", "source_file") for c in ("_first", "_last"))
    alike = first.eqNullSafe(last)
    earliest = first.withField("in_first", F.lit(True)).withField("in_last", alike)
    latest = last.withField("in_first", F.lit(False)).withField("in_last", F.lit(True))
    return ends.select("call_id", F.inline(F.when(alike, F.array(earliest)).otherwise(F.array(earliest, latest))))


def correction_impact(call_records: DataFrame, site_keys: DataFrame, spread: bool = False) -> DataFrame:
    """Tower-days whose calls, drops or talk time differ between the first and the last copy of each call.

    Only the copy that counts is parsed and validated, so a correction may
    add, remove or move a call.
    """
    typed = quality.mark_known(quality.parse_calls(first_and_last_copies(call_records)), site_keys, spread=spread)
    figures = []
    for version in ("first", "last"):
        counted = F.col(f"in_{version}")
        figures += [
            F.count_if(counted).cast("long").alias(f"{version}_calls"),
            F.count_if(counted & (F.col("end_cause_clean") == "DROPPED")).cast("long").alias(f"{version}_drops"),
            F.sum(F.when(counted, F.col("duration_int")).otherwise(0)).cast("long").alias(f"{version}_talk_seconds"),
        ]
    names = ("calls", "drops", "talk_seconds")
    days = typed.where(quality.is_valid()).groupBy("tower_id", F.to_date("start_time").alias("call_date")).agg(*figures)
    return days.where(" OR ".join(f"first_{n} <> last_{n}" for n in names)).select(
        "tower_id", "call_date", *[f"{version}_{n}" for n in names for version in ("first", "last")]
    )


def restatements(calls: DataFrame, refresh_minute: int = 30) -> DataFrame:
    """Per call date the calls and drop rate of its first daily refresh beside the final ones.

    The refresh runs ``refresh_minute`` minutes after midnight UTC (06:00 in
    India by default) and sees what has landed by then.  A date's refresh 1
    is the one on the next date; ``settled_refresh`` is the first that sees
    all of the date's calls.
    """
    delay = unix_micros_delay("_ingested_at", day_start("start_time")) - F.lit(refresh_minute * MICROS_PER_MINUTE)
    seen = calls.select(
        F.to_date("start_time").alias("call_date"),
        (F.col("is_dropped") == 1).alias("_dropped"),
        F.greatest(F.lit(1), F.ceil(delay / F.lit(MICROS_PER_DAY)).cast("int")).alias("_refresh"),
    )
    early = F.col("_refresh") == 1
    days = seen.groupBy("call_date").agg(
        F.count_if(early).cast("long").alias("first_calls"),
        F.count_if(early & F.col("_dropped")).cast("long").alias("first_drops"),
        F.count(F.lit(1)).alias("final_calls"),
        F.count_if("_dropped").cast("long").alias("final_drops"),
        F.max("_refresh").alias("settled_refresh"),
    )
    return days.select(
        "call_date",
        "first_calls", "first_drops", ratio(F.col("first_drops"), F.col("first_calls")).alias("first_drop_rate"),
        "final_calls", "final_drops", ratio(F.col("final_drops"), F.col("final_calls")).alias("final_drop_rate"),
        "settled_refresh",
    )
