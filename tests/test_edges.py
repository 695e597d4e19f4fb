"""Edge cases of the cleaning, metric and report rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callmetrics.functions import parse_int32, parse_wallclock, parse_ymd_date, pct_half_up, row_hash
from callmetrics.operators import intervals, metrics, quality, reports
from callmetrics.plans import layers

RAW = ("call_id string, subscriber_id string, tower_id string, start_ts string, duration_seconds string, "
       "end_cause string, direction string, technology string, source_file string, landed_at timestamp")
SITES = "tower_id string, site_name string, city string, district string, capacity_channels string, commissioned_on string"
T0 = dt.datetime(2026, 3, 3, 0, 0)


def _sites(spark, rows=None):
    rows = rows or [("T1", "Site 1", "Aldmoor", "D1", "2", "2020-01-01"), ("T2", "Site 2", "Brisvale", "D2", "0", "")]
    return spark.createDataFrame(rows, SITES)


def _call(cid, start="2026-03-02 10:00:00", dur="60", cause="NORMAL", tower="T1", sub="S1", f="f1.csv", at=T0):
    return (cid, sub, tower, start, dur, cause, "MO", "4G", f, at)


def _silver(spark, rows, sites=None):
    return layers.build_silver(spark.createDataFrame(rows, RAW), sites if sites is not None else _sites(spark))


def test_row_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    assert hashes[0] == hashes[1] and len(hashes[0]) == 64


def test_first_landed_copy_wins_even_if_invalid(spark):
    s = _silver(spark, [_call("C1", dur="NA", at=T0), _call("C1", dur="60", at=T0 + dt.timedelta(hours=2))])
    assert s.calls.count() == 0
    assert [(r.call_id, r.reason) for r in s.rejects().collect()] == [("C1", "duration_not_numeric")]


def test_survivor_does_not_depend_on_partitioning(spark):
    rows = [_call("C1", dur=str(d), f="same.csv") for d in (90, 30, 60, 45)]
    df = spark.createDataFrame(rows, RAW)
    picks = {quality.dedupe_first_landed(df.repartition(n)).first().duration_seconds for n in (1, 3, 7)}
    assert picks == {"30"}


def test_null_call_ids_form_one_group(spark):
    df = spark.createDataFrame([_call(None, dur="5"), _call(None, dur="6"), _call("C1")], RAW)
    assert quality.dedupe_first_landed(df).count() == 2


@pytest.mark.parametrize("text,value", [
    ("0", 0), ("7200", 7200), ("+5", 5), (" 12 ", 12), ("-1", -1), ("7201", 7201),
    ("NA", None), ("12.5", None), ("1e2", None), ("3000000000", None), ("", None), (None, None), ("16.0", None),
])
def test_integer_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int32("s")).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("2026-03-02 10:00:00", dt.datetime(2026, 3, 2, 10, 0)),
    ("2026-03-02T10:00:00", dt.datetime(2026, 3, 2, 10, 0)),
    ("2026-03-02 10:00:00.250", dt.datetime(2026, 3, 2, 10, 0, 0, 250000)),
    ("2026-03-02 10:00:00+05:30", dt.datetime(2026, 3, 2, 10, 0)),
    ("2026-02-30 10:00:00", None), ("31/03/2026 10:00", None), ("yesterday", None), ("2026-03-02", None),
    (None, None),
])
def test_wallclock_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_wallclock("s")).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("2019-02-03", dt.date(2019, 2, 3)), ("2019/02/03", None), ("03-02-2019", None), ("2019-02-30", None),
    ("", None), (None, None),
])
def test_date_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_ymd_date("s")).first()[0] == value


def test_duration_bounds_and_two_faults(spark):
    rows = [_call("A", dur="0"), _call("B", dur="7200"), _call("C", dur="-1"), _call("D", dur="7201"),
            _call("E", dur="NA", tower="T9"), _call("F", dur="NA", tower=None)]
    s = _silver(spark, rows)
    assert sorted(r.call_id for r in s.calls.collect()) == ["A", "B"]
    got = sorted((r.call_id, r.reason) for r in s.rejects().collect())
    assert got == [("C", "duration_out_of_range"), ("D", "duration_out_of_range"),
                   ("E", "duration_not_numeric"), ("E", "unknown_tower"),
                   ("F", "duration_not_numeric"), ("F", "unknown_tower")]


def test_unreadable_start_is_only_in_strict_log(spark):
    s = _silver(spark, [_call("A", start="2025-13-01 10:00:00")])
    assert s.calls.count() == 0 and s.rejects().count() == 0
    assert [(r.call_id, r.reason) for r in s.rejects(strict=True).collect()] == [("A", "start_not_timestamp")]


def test_site_listed_twice_keeps_largest_capacity_and_calls_once(spark):
    sites = _sites(spark, [("T1", "B name", "X", "D1", "8", "2020-01-01"), ("T1", "A name", "X", "D1", "16", "bad"),
                           ("T1", "A name", "X", "D1", "16", "bad")])
    conformed = quality.conform_sites(sites).collect()
    assert [(r.site_name, r.capacity_channels, r.commissioned_on) for r in conformed] == [("A name", 16, None)]
    assert _silver(spark, [_call("A")], sites).calls.count() == 1


def test_cause_cleaning_trims_spaces_not_tabs(spark):
    s = _silver(spark, [_call("A", cause=" dropped "), _call("B", cause="\tdropped"), _call("C", cause=None)])
    assert {r.call_id: r.is_dropped for r in s.calls.collect()} == {"A": 1, "B": 0, "C": None}


def test_utilisation_is_uncapped_and_null_without_capacity(spark):
    rows = [_call(f"A{i}", start="2026-03-02 10:00:0%d" % i, dur="600") for i in range(3)]
    rows += [_call(f"B{i}", start="2026-03-02 10:00:0%d" % i, dur="600", tower="T2") for i in range(3)]
    s = _silver(spark, rows)
    gold = {r.tower_id: (r.peak_concurrent, r.utilisation) for r in layers.build_gold(s.calls, s.sites).collect()}
    assert gold == {"T1": (3, 1.5), "T2": (3, None)}


def test_hour_of_only_null_causes_has_null_drops(spark):
    s = _silver(spark, [_call("A", cause=None), _call("B", cause=None, start="2026-03-02 10:30:00")])
    row = layers.build_gold(s.calls, s.sites).first()
    assert (row.calls, row.dropped_calls, row.drop_rate) == (2, None, None)


def test_half_up_percentages(spark):
    df = spark.createDataFrame([(201, 20000), (1, 32), (1, 3), (0, 5), (3, 0)], "d long, c long")
    got = [r[0] for r in df.select(pct_half_up(F.col("d"), F.col("c"))).collect()]
    assert got == [1.01, 3.13, 33.33, 0.0, None]


def _gold(spark, rows):
    schema = ("tower_id string, site_name string, city string, district string, capacity_channels int, "
              "call_date date, hour_of_day int, calls bigint, dropped_calls bigint, drop_rate double, "
              "peak_concurrent bigint, utilisation double, avg_duration_seconds double")
    return spark.createDataFrame(rows, schema)


def _g(tower, city, day, hour, calls, drops, util=0.5):
    rate = None if drops is None or calls == 0 else drops / calls
    return (tower, "s", city, "D1", 2, dt.date(2026, 3, day), hour, calls, drops, rate, 1, util, 60.0)


def test_worst_hour_ties_go_to_earlier_hour_and_tower_rate_covers_all_hours(spark):
    g = _gold(spark, [_g("T1", "X", 2, 9, 10, 2), _g("T1", "X", 2, 3, 20, 4), _g("T1", "X", 2, 5, 70, 0)])
    r = reports.worst_hour_per_tower(g).first()
    assert (r.hour_of_day, r.worst_hour_pct, r.tower_pct) == (3, 20.0, 6.0)


def test_empty_scopes(spark):
    g = _gold(spark, [_g("T1", "X", 2, 9, 10, 2), _g("T2", "Y", 2, 9, 10, 2), _g("T3", None, 2, 9, 10, 2)])
    assert reports.scope(g, cities=[]).count() == 0
    k = reports.scope_kpis(reports.scope(g, cities=[])).first()
    assert (k.total_calls, k.total_drops, k.drop_rate, k.tower_count, k.avg_util) == (0, 0, 0.0, 0, 0.0)
    assert reports.scope(g, cities=["X"], towers=[]).count() == 1
    assert reports.scope(g).count() == 2


def test_watchlist_needs_more_than_ten_days_strictly_above(spark):
    rows = [_g("AT", "X", d, 0, 20, 1) for d in range(1, 12)]
    rows += [_g("TEN", "X", d, 0, 20, 2) for d in range(1, 11)]
    rows += [_g("ELEVEN", "X", d, 0, 20, 2) for d in range(1, 12)]
    got = {r.tower_id: r.days_above_5_pct for r in reports.watchlist(_gold(spark, rows)).collect()}
    assert got == {"ELEVEN": 11}


def test_gold_does_not_depend_on_session_zone(spark):
    rows = [_call("A", start="2026-03-29 01:30:00", dur="3600"), _call("B", start="2026-03-08 02:30:00", dur="60")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            s = _silver(spark, rows)
            results.append(sorted(tuple(r) for r in layers.build_gold(s.calls, s.sites).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def _brute_peak(intervals_):
    best = 0
    for s, e in intervals_:
        if s < e:
            best = max(best, sum(1 for s2, e2 in intervals_ if s2 <= s < e2))
    return best


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3599), st.integers(0, 900)), min_size=1, max_size=25),
       st.sampled_from([1, 30, 60, 600]))
def test_sweep_equals_brute_force(spark, calls, width):
    base = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(f"c{i}", "T1", base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s + d), d, 0)
            for i, (s, d) in enumerate(calls)]
    df = spark.createDataFrame(rows, "call_id string, tower_id string, start_time timestamp_ntz, "
                               "end_ts timestamp_ntz, duration_int int, is_dropped int")
    got = intervals.peak_concurrency(df, bucket_seconds=width).first().peak_concurrent
    assert got == _brute_peak([(s, s + d) for s, d in calls])
    fused = metrics.tower_hour_metrics(df, bucket_seconds=width).first()
    assert (fused.calls, fused.peak_concurrent) == (len(calls), got)


def test_numbers_and_dates_before_a_line_break_do_not_parse(spark):
    from callmetrics.functions import parsing

    row = spark.createDataFrame([("30\n", "2026-03-02 10:00:00\n")], "n string, t string")
    assert row.select(parsing.parse_int32("n"), parsing.parse_wallclock("t")).first() == (None, None)


def test_reject_summary_without_rejects(spark):
    from callmetrics.operators import audits

    none = spark.createDataFrame([], "call_id string, reason string")
    assert audits.reject_summary(none).collect() == [("ANY", 0, 0)]
