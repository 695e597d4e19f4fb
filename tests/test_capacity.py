"""Silent periods and channel needs on a few calls whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmetrics.operators import capacity


def test_channels_needed_match_published_erlang_b_values(spark):
    # The standard table for 2% blocking: 2 channels carry 0.2235 erlangs, 6 carry 2.276, 20 carry 13.18, 100 carry 87.97.
    table = {0.0: 1, 0.02: 1, 0.223: 2, 0.224: 3, 2.275: 6, 2.277: 7, 13.18: 20, 13.19: 21, 87.96: 100, 87.98: 101}
    rows = spark.createDataFrame([(a,) for a in table], "a double")
    got = {r.a: r.n for r in rows.select("a", capacity.channels_needed(F.col("a"), 0.02).alias("n")).collect()}
    assert got == table
    with pytest.raises(ValueError):
        capacity.channels_needed(F.col("a"), 0.0)


def test_traffic_is_shared_among_the_hours_a_call_touches(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [
        ("A", day.replace(hour=9, minute=30), day.replace(hour=11)),  # half of hour 9, all of hour 10
        ("A", day.replace(hour=11), day.replace(hour=12)),  # as busy as hour 10, but later
        ("B", day.replace(hour=9), day.replace(hour=9)),  # zero length
    ]
    calls = spark.createDataFrame(rows, "tower_id string, start_time timestamp_ntz, end_ts timestamp_ntz")
    got = {r.tower_id: (r.busy_hour_start, r.busy_traffic) for r in capacity.busiest_traffic(calls).collect()}
    assert got == {"A": (day.replace(hour=10), 1.0), "B": (None, 0.0)}


def test_silence_across_midnight_and_of_unused_towers(spark):
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    hours = [("A", first, h, 6) for h in range(20)] + [("A", second, h, 6) for h in range(2, 24)]
    hours = spark.createDataFrame(hours, "tower_id string, call_date date, hour_of_day int, calls bigint")
    keys = spark.createDataFrame([("A",), ("B",)], "tower_id string")
    got = {tuple(r) for r in capacity.silent_periods(hours, keys, min_expected=18).collect()}
    at = dt.datetime(2026, 3, 2)
    # Hours 20 to 23 usually have 3 calls each (one day of two), hours 0 and 1 as well.
    run = ("A", at.replace(hour=20), dt.datetime(2026, 3, 3, 2), 6, 18.0)
    assert got == {run, ("B", at, dt.datetime(2026, 3, 4), 48, None)}
    assert capacity.silent_periods(hours, keys, min_expected=19).where("tower_id = 'A'").count() == 0
    assert capacity.silent_periods(hours.where("calls < 0"), keys).count() == 0
