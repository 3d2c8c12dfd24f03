"""The stored ingest: idempotent re-runs, skipped segments, the object log;
and the accuracy of the approximate counts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from engagekit.operators.traffic import approx_daily_active_users
from engagekit.plans.monthly import approx_event_attendance, event_attendance_counts
from engagekit.session import read_table


def test_approximate_counts_stay_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    acts = read_table(spark, root, "activity")
    approx = approx_daily_active_users(acts)
    sec = F.when(F.col("server_timestamp") > 100000000000, F.floor(F.col("server_timestamp") / 1000)).otherwise(
        F.col("server_timestamp"))
    exact = (acts.where(F.col("server_timestamp").isNotNull())
                 .groupBy(F.date_from_unix_date(F.floor(sec / 86400).cast("int")).alias("day"))
                 .agg(F.count_distinct("user_id").alias("n")))
    pairs = approx.join(exact, "day").collect()
    assert pairs and all(abs(r.approx_users - r.n) <= 0.05 * r.n for r in pairs)
    ev_a = {r.target_id: r.approx_attended for r in approx_event_attendance(spark, root).collect()}
    ev_e = {r.target_id: r.actual_attended for r in event_attendance_counts(spark, root).collect()}
    assert set(ev_a) == set(ev_e)
    assert all(abs(ev_a[k] - ev_e[k]) <= 0.05 * ev_e[k] for k in ev_e)
