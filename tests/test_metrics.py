"""The three metrics on hand-built rows: scores and rates, then nulls,
repeats and cancellations."""

from __future__ import annotations

from engagekit.operators.activity import trailing
from engagekit.operators.metrics import event_performance, event_turnout, post_performance, student_scores
from engagekit.operators.traffic import route_counts
from tests.rows import AS_OF, activity

def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_scores_weigh_attendance_posts_and_likes(spark):
    rows = ([("qr_scan_success", e, "ana", "Senior") for e in ("fair", "choir", "fair")]
            + [("create_post_start", None, "ana", "Senior")] * 2 + [("like", "p", "ana", "Senior")] * 3
            + [("rsvp_success", "fair", "bo", "Junior")])
    s = _by(student_scores(trailing(activity(spark, rows), AS_OF)), "user_id")
    assert (s["ana"].attended_event_ids, s["ana"].attend_pts, s["ana"].post_pts, s["ana"].like_pts,
            s["ana"].total_score) == (["choir", "fair"], 30, 10, 3, 43)
    assert (s["bo"].college_year, s["bo"].total_score) == ("Junior", 0)


def test_turnout_with_and_without_the_list_of_attendees(spark):
    rows = ([("view_event", "fair", None, None)] * 4 + [("rsvp_success", "fair", u, None) for u in "abc"]
            + [("qr_scan_success", "fair", "b", None)] * 2 + [("view_event", "quiet", "a", None)])
    full = _by(event_performance(activity(spark, rows)), "target_id")
    counted = _by(event_turnout(activity(spark, rows)), "target_id")
    assert full["fair"].attendee_user_ids == ["b"] and full["quiet"].attendee_user_ids == []
    for e in (full, counted):
        assert (e["fair"].views, e["fair"].total_rsvps, e["fair"].actual_attended, e["fair"].rsvp_to_attendance_ratio,
                e["fair"].turnout_vs_rsvp_pct) == (4, 3, 1, 3.0, 33.3)
        assert (e["quiet"].actual_attended, e["quiet"].turnout_vs_rsvp_pct) == (0, 0.0)


def test_engagement_rate_counts_likes_and_comment_views(spark):
    rows = [("view_post", "p", None, None)] * 8 + [("like", "p", "a", None), ("view_comments", "p", "a", None)] + [
        ("view_comments", "p", "b", None)]
    p = post_performance(activity(spark, rows)).first()
    assert (p.views, p.likes, p.comment_views, p.engagement_rate_pct) == (8, 1, 2, 37.5)


# Nulls, repeated check-ins, cancellations and a session row.
ODD = [
    ("qr_scan_success", "E1", "A", "Freshman"), ("qr_scan_success", "E1", "A", "Sophomore"),
    ("like", None, "A", None), ("session_start", None, "B", None),
    ("qr_scan_success", "E1", None, None), ("rsvp_success", "E1", "A", None),
    ("rsvp_success", "E1", "A", None), ("rsvp_cancel", "E1", "A", None),
    ("like", "P1", "C", "Junior"), ("unlike", "P1", "C", "Junior"),
    ("qr_scan_success", "E2", "C", "Junior"), ("qr_scan_success", None, "C", "Junior"),
    ("create_post_start", "P9", "C", "Junior"), ("create_post_cancel", "P9", "C", "Junior"),
]


def test_nulls_and_repeats(spark):
    df = activity(spark, ODD)
    s = _by(student_scores(df), "user_id")
    assert (s["C"].college_year, s["C"].attend_count, s["C"].post_count, s["C"].like_count,
            s["C"].total_score) == ("Junior", 1, 1, 1, 21)
    assert (s["A"].college_year, s["A"].attend_count, s["A"].like_count, s["A"].total_score) == (
        "Sophomore", 1, 1, 16)
    assert (s["B"].college_year, s["B"].total_score) == ("Alumni", 0)
    e = _by(event_performance(df), "target_id")
    assert (e["E1"].views, e["E1"].total_rsvps, e["E1"].actual_attended,
            e["E1"].rsvp_to_attendance_ratio, e["E1"].turnout_vs_rsvp_pct) == (0, 2, 1, 2.0, 50.0)
    assert (e["E2"].actual_attended, e["E2"].rsvp_to_attendance_ratio, e["E2"].turnout_vs_rsvp_pct) == (1, 0.0, 0.0)
    p = _by(post_performance(df), "target_id")
    assert set(p) == {"P1"} and (p["P1"].likes, p["P1"].engagement_rate_pct) == (1, 0.0)


def test_exact_type_text(spark):
    df = activity(spark, [("Like", "P1", "A", None), ("view_post ", "P1", "A", None),
                          ("QR_SCAN_SUCCESS", "E1", "A", None)])
    s = student_scores(df).collect()[0]
    assert (s.like_count, s.attend_count) == (0, 0)
    assert post_performance(df).count() == 0
    cats = {r.event_type: r.category for r in route_counts(df).collect()}
    assert set(cats.values()) == {"other"}


def test_latest_year_breaks_ties_by_file_then_line(spark):
    rows = [(AS_OF - 10, "like", "P1", "A", "Junior"), (AS_OF - 10, "like", "P1", "A", "Senior"),
            (AS_OF - 20, "like", "P1", "A", "Freshman")]
    s = student_scores(activity(spark, rows)).collect()[0]
    assert s.college_year == "Senior"
