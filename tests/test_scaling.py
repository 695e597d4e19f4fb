"""Work is divided by the number of rows, also where the input arrives in one piece."""

from __future__ import annotations

import datetime as dt

from callmetrics import session
from callmetrics.sources.tables import spread


def test_partitions_follow_the_rows_where_shuffles_have_few(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    lines = spark.range(3000, numPartitions=8).withColumnRenamed("id", "call_id")
    assert spread(lines, "call_id").rdd.getNumPartitions() == 30
    assert spread(lines.where("call_id < 300"), "call_id").rdd.getNumPartitions() == 8


def test_a_task_gets_no_more_rows_where_shuffles_have_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    lines = spark.range(600, numPartitions=8).withColumnRenamed("id", "call_id")  # more than four cores' share
    assert spread(lines, "call_id").rdd.getNumPartitions() == 6
