"""Epoch units, trailing windows and ISO week keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from engagekit.functions.timecols import iso_week_key_of_date, python_week_key
from engagekit.operators.activity import trailing, trailing_table_unit
from tests.rows import AS_OF, activity


def _kept(df):
    return sorted((r.server_timestamp for r in df.collect()), key=lambda v: (v is None, v))


def test_trailing_window_bounds(spark):
    rows = [(t, "like", "P1", "A", None) for t in (1706054399, 1706054400, 1706745600, None)]
    assert _kept(trailing(activity(spark, rows), AS_OF, 7)) == [1706054400, 1706745600]


def test_milliseconds_row_by_row(spark):
    rows = [(t, "like", "P1", "A", None) for t in (1706054399999, 1706054400000, 1706600000, 1706600000000)]
    assert _kept(trailing(activity(spark, rows), AS_OF, 7)) == [1706600000, 1706054400000, 1706600000000]


def test_table_unit_drops_seconds_when_any_row_is_milliseconds(spark):
    rows = [(t, "like", "P1", "A", None) for t in (1706600000, 1706600000000)]
    assert _kept(trailing_table_unit(activity(spark, rows), AS_OF, 7)) == [1706600000000]


def test_iso_week_keys(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),), (dt.date(2024, 1, 31),)], "d date")
    keys = [r[0] for r in df.select(iso_week_key_of_date(F.col("d"))).collect()]
    assert keys == ["2025_w01", "2020_w53", "2024_w05"]
    assert python_week_key(AS_OF) == "2024_w05"


def test_window_filter_reaches_the_scan(spark, data_dir):
    import os
    from engagekit.session import read_table
    df = trailing(read_table(spark, os.path.join(data_dir, "sf0.01"), "activity"), AS_OF, 7)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(server_timestamp,1706054400)" in plan


def test_trailing_snapshots_double_count_but_calendar_weeks_do_not(spark):
    from engagekit.operators import rollups
    from engagekit.plans.summaries import calendar_students, trailing_snapshots

    like = activity(spark, [(1706184000, "like", "P1", "A", "Junior")])  # 2024-01-25 12:00 UTC
    calendar = rollups.student_rollup(calendar_students(like)).collect()[0]
    assert calendar.like_count == 1
    snaps = trailing_snapshots(spark, like, first_run=1706400000, last_run=1706659200)  # 01-28 .. 01-31
    assert sorted(r.week_key for r in snaps.collect()) == ["2024_w04", "2024_w05"]
    assert rollups.student_rollup(snaps).collect()[0].like_count == 2
