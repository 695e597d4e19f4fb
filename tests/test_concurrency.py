"""Concurrency sweeps against brute-force SQL and small hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from callmetrics.jobs import layers as jobs
from callmetrics.operators import intervals
from tests.conftest import assert_same_rows, run_sql, to_pandas

CASES = [
    (jobs.concurrency_timeline, jobs.CONCURRENCY_TIMELINE_SQL),
    (jobs.carryover_peak_concurrency, jobs.CARRYOVER_PEAK_CONCURRENCY_SQL),
    (jobs.tower_daily_peak_concurrency, jobs.TOWER_DAILY_PEAK_CONCURRENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_brute_force(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = to_pandas(job(spark, base))
    want = run_sql(base, sql)
    assert_same_rows(got, want, list(want.columns))


def _calls(spark, rows):
    data = []
    for i, (start, secs) in enumerate(rows):
        s = dt.datetime.fromisoformat(start)
        data.append((f"c{i}", "T1", s, s + dt.timedelta(seconds=secs), secs, 0))
    return spark.createDataFrame(
        data, "call_id string, tower_id string, start_time timestamp_ntz, end_ts timestamp_ntz, "
        "duration_int int, is_dropped int")


def _peaks(df):
    return {(r.hour_of_day): r.peak_concurrent for r in intervals.peak_concurrency(df).collect()}


def test_back_to_back_calls_do_not_overlap(spark):
    assert _peaks(_calls(spark, [("2026-03-02 10:00:00", 600), ("2026-03-02 10:10:00", 60)])) == {10: 1}
    assert _peaks(_calls(spark, [("2026-03-02 10:00:00", 601), ("2026-03-02 10:10:00", 60)])) == {10: 2}


def test_zero_length_call_never_counts(spark):
    assert _peaks(_calls(spark, [("2026-03-02 10:00:00", 0)])) == {10: 0}


def test_start_hour_peak_ignores_carried_calls(spark):
    df = _calls(spark, [("2026-03-02 10:59:00", 600), ("2026-03-02 11:01:00", 60)])
    assert _peaks(df) == {10: 1, 11: 1}
    carry = {r.hour_of_day: (r.peak_in_progress, r.carried_in, r.started)
             for r in intervals.clock_hour_peaks(df).collect()}
    assert carry == {10: (1, 0, 1), 11: (2, 1, 1)}


def test_long_call_covers_hours_without_events(spark):
    df = _calls(spark, [("2026-03-02 10:30:00", 6300)])
    carry = {r.hour_of_day: (r.peak_in_progress, r.carried_in, r.started)
             for r in intervals.clock_hour_peaks(df).collect()}
    assert carry == {10: (1, 0, 1), 11: (1, 1, 0), 12: (1, 1, 0)}


def test_call_ending_on_the_hour_is_not_carried(spark):
    df = _calls(spark, [("2026-03-02 10:30:00", 1800)])
    carry = {r.hour_of_day: r.carried_in for r in intervals.clock_hour_peaks(df).collect()}
    assert carry == {10: 0}


def test_daily_peak_across_midnight(spark):
    df = _calls(spark, [("2026-03-02 23:50:00", 1200), ("2026-03-03 00:05:00", 60)])
    rows = {str(r.call_date): (r.peak_in_progress, r.first_peak_at) for r in intervals.daily_peaks(df).collect()}
    assert rows["2026-03-02"] == (1, dt.datetime(2026, 3, 2, 23, 50))
    assert rows["2026-03-03"] == (2, dt.datetime(2026, 3, 3, 0, 5))


def test_peak_does_not_depend_on_bucket_width(spark):
    rows = [("2026-03-02 10:00:00", 300), ("2026-03-02 10:01:30", 400), ("2026-03-02 10:04:59", 10),
            ("2026-03-02 10:05:00", 5), ("2026-03-02 10:30:00", 0), ("2026-03-02 10:06:00", 3600)]
    df = _calls(spark, rows)
    base = {(r.hour_of_day, r.peak_concurrent) for r in intervals.peak_concurrency(df, bucket_seconds=3600).collect()}
    for width in (1, 7, 60, 600):
        got = {(r.hour_of_day, r.peak_concurrent) for r in intervals.peak_concurrency(df, bucket_seconds=width).collect()}
        assert got == base == {(10, 3)}


def test_a_call_is_moved_as_one_row(spark):
    df = _calls(spark, [("2026-03-02 10:00:00", 300), ("2026-03-02 10:01:00", 0), ("2026-03-02 10:55:00", 900)])
    assert intervals.start_hour_points(df).count() == 3
    assert intervals._span_points(df, "DAY", intervals.day_start).count() == 3
    series = intervals.concurrency_timeline(df).orderBy("event_ts").collect()
    assert [(r.event_ts.strftime("%H:%M"), r.net_change, r.in_progress) for r in series] == [
        ("10:00", 1, 1), ("10:01", 0, 1), ("10:05", -1, 0), ("10:55", 1, 1), ("11:10", -1, 0)]
