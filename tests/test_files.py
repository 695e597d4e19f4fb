"""File round trips, the load-once warehouse load and the refresh with its checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callmetrics.jobs import layers
from tests.conftest import assert_same_rows, run_sql, to_pandas


def _multiset(df):
    return df.groupBy(*df.columns).count()


def test_bronze_calls_match_reference(spark, odd_dir):
    got = to_pandas(layers.bronze_calls_load(spark, odd_dir))
    assert_same_rows(got, run_sql(odd_dir, layers.BRONZE_CALLS_SQL), list(got.columns))


def test_bronze_sites_keep_rows_and_hash(spark, odd_dir):
    got = layers.bronze_sites_load(spark, odd_dir)
    want = run_sql(odd_dir, layers.BRONZE_SITES_HASH_SQL)
    cols = ["tower_id", "site_name", "city", "district", "capacity_channels", "commissioned_on", "_row_hash"]
    assert_same_rows(to_pandas(got.select(*cols)), want, cols)
    assert got.where(F.col("_source_file").isNull() | F.col("_ingested_at").isNull()).count() == 0
