"""Bronze, silver and gold built from the delivered tables.

Each builder is lazy: it returns DataFrames and runs nothing except the small
row-count check that decides whether the site list is broadcast.  Only
``save_silver`` writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmetrics.operators import ingest, metrics, quality
from callmetrics.plans.tables import save_table
from callmetrics.session import BROADCAST_MAX_ROWS, fits_broadcast
from callmetrics.sources.tables import CALL_COLUMNS, SITE_COLUMNS


def bronze_calls(call_records: DataFrame) -> DataFrame:
    """Call lines as text with their file as ``_source_file`` and landing time as ``_ingested_at``."""
    return ingest.land_bronze(call_records, CALL_COLUMNS, source="source_file", ingested_at="landed_at")


def bronze_sites(cell_sites: DataFrame, source: str | None = None) -> DataFrame:
    """The site list as text; lineage is the file read (or ``source``) and the load time."""
    src = F.lit(source) if source is not None else None
    return ingest.land_bronze(cell_sites, SITE_COLUMNS, source=src)


@dataclass
class Silver:
    sites: DataFrame
    typed: DataFrame

    @property
    def calls(self) -> DataFrame:
        return quality.valid_calls(self.typed)

    def rejects(self, strict: bool = False) -> DataFrame:
        return quality.reject_log(self.typed, strict=strict)


def build_silver(
    call_records: DataFrame, cell_sites: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> Silver:
    """Conformed sites and the deduplicated, parsed, site-checked calls.

    The site list is broadcast only when the delivered list has at most
    ``max_broadcast_rows`` rows (the conformed list is never larger);
    otherwise the site joins are shuffle joins, with busy sites spread out.
    """
    small = fits_broadcast(cell_sites, max_broadcast_rows)
    sites = quality.conform_sites(cell_sites)
    keys = quality.site_keys(cell_sites)
    if small:
        sites, keys = F.broadcast(sites), F.broadcast(keys)
    return Silver(sites=sites, typed=quality.typed_survivors(call_records, keys, spread=not small))


def save_silver(silver: Silver, root: str) -> tuple[int, int]:
    """Replaces ``silver_calls`` and ``silver_rejects`` from one pass over the calls; returns their row counts."""
    typed = silver.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        calls = save_table(quality.valid_calls(typed), "silver_calls", root)
        return calls, save_table(quality.reject_log(typed), "silver_rejects", root)
    finally:
        typed.unpersist()


def build_gold(calls: DataFrame, sites: DataFrame) -> DataFrame:
    """Gold from silver calls and conformed sites (pass ``sites`` broadcast if it is small)."""
    return metrics.gold_tower_hour(calls, sites)
