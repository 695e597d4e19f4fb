"""Reports of chosen cities and towers, from saved gold where it is up to date."""

from __future__ import annotations
from callmetrics.jobs.layers import gold, gold_tower_hour_build
from callmetrics.jobs.reports import scoped_report
from callmetrics.operators import reports
from callmetrics.plans.tables import read_table, save_table
from callmetrics.session import new_run_dir
from tests.conftest import assert_same_rows, to_pandas


def _files(df) -> str:
    return " ".join(df.inputFiles())


def test_saved_gold_serves_only_the_delivery_it_was_built_from(spark, small_dir, odd_dir):
    gold_tower_hour_build(spark, small_dir)
    every = gold(spark, small_dir)
    city = every.where("city IS NOT NULL").agg({"city": "min"}).first()[0]
    got = scoped_report(spark, small_dir, reports.tower_ranking, cities=[city])
    assert "call_records" not in _files(got) and "gold_tower_hour" in _files(got)
    want = to_pandas(reports.tower_ranking(every.where(every.city == city)))
    assert len(want) and set(want.columns) == set(got.columns)
    assert_same_rows(to_pandas(got), want, list(want.columns))

    assert "call_records" in _files(scoped_report(spark, odd_dir, reports.tower_ranking, cities=[city]))
    # Another writer replaces the table without naming its input.
    save_table(read_table(spark, "gold_tower_hour").limit(1), "gold_tower_hour", new_run_dir(spark, "other-gold"))
    assert "call_records" in _files(scoped_report(spark, small_dir, reports.tower_ranking, cities=[city]))
