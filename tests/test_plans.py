"""Plan checks: no Python in the metric plans, pruned scans, distributed ranks."""

from __future__ import annotations

import os

from engagekit.plans import monthly, trailing_week


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_stay_in_the_jvm(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (trailing_week.weekly_student_scores, trailing_week.weekly_event_performance,
                trailing_week.weekly_post_performance, monthly.monthly_events):
        plan = _plan(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(trailing_week.weekly_post_performance(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<server_timestamp:bigint,event_type:string,target_id:string>" in plan


def test_event_metric_scans_once(spark, data_dir):
    plan = _plan(trailing_week.weekly_event_performance(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_top_n_is_a_top_k(spark, data_dir):
    plan = _plan(monthly.top_posts(spark, os.path.join(data_dir, "sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_event_merge_scans_once(spark, data_dir):
    plan = _plan(monthly.event_rollup(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_counted_attendance_builds_no_lists(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (monthly.top_events, monthly.summary_events_table, monthly.monthly_events_named):
        assert "collect_list" not in _plan(job(spark, root)), job.__name__
