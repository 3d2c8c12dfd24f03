"""Merging weekly summaries, the merge guard and week retention."""

from __future__ import annotations

import datetime as dt

from engagekit.operators import rollups
from engagekit.operators.metrics import finalize_students
from engagekit.operators.weeks import week_status
from engagekit.schemas import SUMMARY_WRITES, WEEK_EVENTS, WEEK_POSTS, WEEK_STUDENTS


def _students(spark):
    return spark.createDataFrame([
        ("2024_w01", "A", "Senior", ["E1"], 1, 2),
        ("2024_w02", "A", None, ["E1", "E2", None, "E2"], 0, 1),
        ("2024_w01", "B", "Junior", [], 0, 1)], WEEK_STUDENTS)


def test_student_rollup(spark):
    out = {r.user_id: r for r in rollups.student_rollup(_students(spark)).collect()}
    assert (out["A"].college_year, out["A"].attend_count, out["A"].attended_event_ids,
            out["A"].post_count, out["A"].like_count, out["A"].total_score) == (
        "Senior", 2, ["E1", "E2"], 1, 3, 38)
    assert (out["B"].college_year, out["B"].attend_count, out["B"].total_score) == ("Junior", 0, 1)


def test_year_filled_rollup_hides_known_year(spark):
    out = {r.user_id: r for r in rollups.student_rollup_year_filled(_students(spark)).collect()}
    assert out["A"].college_year == "Alumni"


def test_merge_of_merges_is_the_same(spark):
    weeks = _students(spark)
    whole = finalize_students(rollups.merge_students(weeks)).collect()
    parts = [rollups.merge_students(weeks.where(weeks.week_key == w)) for w in ("2024_w01", "2024_w02")]
    again = finalize_students(rollups.merge_students(parts[0].unionByName(parts[1]))).collect()
    assert sorted(whole) == sorted(again)


def test_event_and_post_rollups(spark):
    ev = spark.createDataFrame([("2024_w01", "E1", 3, 2, ["A"]), ("2024_w02", "E1", 1, 1, ["A", "C"]),
                                ("2024_w02", "E2", 0, 0, ["A"])], WEEK_EVENTS)
    e = {r.target_id: r for r in rollups.event_rollup(ev).collect()}
    assert (e["E1"].views, e["E1"].total_rsvps, e["E1"].actual_attended,
            e["E1"].rsvp_to_attendance_ratio, e["E1"].turnout_vs_rsvp_pct) == (4, 3, 2, 1.5, 66.7)
    assert (e["E2"].actual_attended, e["E2"].rsvp_to_attendance_ratio, e["E2"].turnout_vs_rsvp_pct) == (1, 0.0, 0.0)
    po = spark.createDataFrame([("2024_w01", "P1", 10, 2, 1), ("2024_w02", "P1", 6, 1, 0),
                                ("2024_w02", "P2", 1, 1, 0), ("2024_w01", "P3", 16, 1, 0)], WEEK_POSTS)
    p = {r.target_id: r for r in rollups.post_rollup(po).collect()}
    assert (p["P1"].views, p["P1"].likes, p["P1"].comment_views, p["P1"].engagement_rate_pct) == (16, 3, 1, 25.0)
    assert p["P2"].engagement_rate_pct == 100.0
    assert p["P3"].engagement_rate_pct == 6.2  # 6.25 rounds half to even


def test_guard_skips_empty_and_incomplete_inputs(spark):
    weeks = _students(spark)
    plain = sorted(rollups.student_rollup(weeks).collect())
    guarded = sorted(rollups.student_rollup(weeks, weeks.limit(0), weeks.drop("like_count"), None).collect())
    assert plain == guarded
    assert rollups.student_rollup(weeks.drop("user_id")) is None


def test_attendance_counts_and_estimate_agree(spark):
    ev = spark.createDataFrame([("2024_w01", "E1", 0, 0, [f"u{i}" for i in range(300)]),
                                ("2024_w02", "E1", 0, 0, [f"u{i}" for i in range(150, 450)] + [None]),
                                ("2024_w02", "E2", 0, 0, [])], WEEK_EVENTS)
    exact = {r.target_id: r.actual_attended for r in rollups.event_attendance_counts(ev).collect()}
    approx = {r.target_id: r.approx_attended for r in rollups.approx_event_attendance(ev).collect()}
    assert exact == {"E1": 450, "E2": 0}
    assert abs(approx["E1"] - 450) <= 0.05 * 450 and approx["E2"] == 0.0


def test_week_status(spark):
    t = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(s, f"2024_w0{w}", t) for w in range(1, 7) for s in ("students", "events", "posts")
            if not (w == 3 and s == "posts")]
    rows.append(("posts", "2024_w05", t))  # logged twice
    status = {r.week_key: r.status for r in week_status(spark.createDataFrame(rows, SUMMARY_WRITES)).collect()}
    assert status == {"2024_w01": "stale", "2024_w02": "active", "2024_w03": "incomplete",
                      "2024_w04": "active", "2024_w05": "active", "2024_w06": "active"}
