"""Redial lookup and global ordinals on small rows built here, including awkward cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callmetrics.operators import quality, subscribers

CALLS = ("call_id string, subscriber_id string, tower_id string, start_time timestamp_ntz, "
         "end_ts timestamp_ntz, duration_int int, is_dropped int")
T = dt.datetime(2026, 3, 2, 10, 0, 0)


def _c(cid, sub, start_s, dur, dropped, tower="T1"):
    s = T + dt.timedelta(seconds=start_s)
    return (cid, sub, tower, s, s + dt.timedelta(seconds=dur), dur, dropped)


def _redials(spark, rows):
    df = spark.createDataFrame(rows, CALLS)
    return {r.call_id: (r.redial_call_id, r.redial_gap_seconds) for r in subscribers.redials(df).collect()}


def test_redial_basics_and_window_edges(spark):
    rows = [
        _c("D1", "S1", 0, 30, 1), _c("R1", "S1", 90, 10, 0),   # redial exactly 60 s after the end
        _c("D2", "S2", 0, 30, 1), _c("R2", "S2", 91, 10, 0),   # 61 s: too late
        _c("D3", "S3", 0, 30, 1), _c("R3b", "S3", 40, 5, 0, "T2"), _c("R3a", "S3", 40, 5, 0),  # tie on start
        _c("D4", "S4", 50, 20, 1), _c("R4", "S4", 65, 5, 0),   # starts before the drop ends: not a redial
    ]
    got = _redials(spark, rows)
    assert got["D1"] == ("R1", 60.0)
    assert got["D2"] == (None, None)
    assert got["D3"] == ("R3a", 10.0)
    assert got["D4"] == (None, None)


def test_zero_length_drop_never_redials_itself(spark):
    rows = [_c("B", "S1", 0, 0, 1), _c("A", "S1", 0, 0, 0), _c("C", "S1", 0, 0, 0)]
    got = _redials(spark, rows)
    assert got["B"] == ("A", 0.0)
    rows = [_c("A", "S1", 0, 0, 1), _c("C", "S1", 0, 0, 0)]
    assert _redials(spark, rows)["A"] == ("C", 0.0)
    assert _redials(spark, [_c("A", "S1", 0, 0, 1)])["A"] == (None, None)


def test_redial_across_slice_boundary_and_null_subscriber(spark):
    rows = [_c("D", "S1", 100, 19, 1), _c("R", "S1", 170, 5, 0), _c("N", None, 0, 5, 1)]
    got = _redials(spark, rows)
    assert got["D"] == ("R", 51.0)
    assert "N" not in got


def test_dedupe_is_idempotent(spark, odd_dir):
    from callmetrics.sources.tables import read_call_records

    once = quality.dedupe_first_landed(read_call_records(spark, odd_dir))
    twice = quality.dedupe_first_landed(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    nulls = once.where(F.col("call_id").isNull()).count()
    assert nulls <= 1
