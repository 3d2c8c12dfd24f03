"""The summary store and published reports: replacement, purge, idempotence."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from engagekit.plans.report import SECTIONS, sections_from_tables
from engagekit.plans.summaries import purge_stale_weeks, upsert_recent_weeks, write_all_weeks
from engagekit.schemas import SUMMARY_WRITES, WEEK_STUDENTS
from engagekit.session import read_table
from engagekit.sources import report_store
from engagekit.sources.summary_store import SummaryStore
from tests.rows import AS_OF, activity


def _store(spark):
    return SummaryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


def test_zero_row_week_replaces_old_rows(spark):
    store = _store(spark)
    old = spark.createDataFrame([("2024_w04", "A", "Junior", ["E1"], 1, 1),
                                 ("2024_w03", "B", None, [], 0, 2)], WEEK_STUDENTS)
    store.seed(old, spark.createDataFrame([], "week_key string, target_id string, views long, "
                                              "total_rsvps long, attendee_user_ids array<string>"),
               spark.createDataFrame([], "week_key string, target_id string, views long, likes long, "
                                         "comment_views long"))
    # Activity only in week 5: week 4 must come back empty, week 3 untouched.
    rows = activity(spark, [(AS_OF - 3600, "like", "P1", "C", "Senior")])
    upsert_recent_weeks(spark, rows, store.root, AS_OF)
    first = sorted((r.week_key, r.user_id) for r in store.read("students").collect())
    assert first == [("2024_w03", "B"), ("2024_w05", "C")]
    upsert_recent_weeks(spark, rows, store.root, AS_OF)
    assert sorted((r.week_key, r.user_id) for r in store.read("students").collect()) == first
    logged = {(r.summary, r.week_key) for r in store.writes().collect()}
    assert {("students", "2024_w04"), ("posts", "2024_w05")} <= logged


def test_backfill_and_purge(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = _store(spark)
    weeks = write_all_weeks(spark, read_table(spark, root, "activity"), store.root)
    assert weeks[0] == "2024_w01" and len(weeks) >= 5
    purged = purge_stale_weeks(spark, store.root, keep=4)
    assert purged == weeks[:-4]
    left = {r.week_key for r in store.read("students").select("week_key").distinct().collect()}
    assert left == set(weeks[-4:])
    assert purge_stale_weeks(spark, store.root, keep=4) == []
    # A stale week that is written again is purged again.
    store.replace_weeks("students", store.read("students").limit(1).withColumn("week_key", F.lit(weeks[0])))
    assert purge_stale_weeks(spark, store.root, keep=4) == weeks[:1]
    assert {r.week_key for r in store.read("events").select("week_key").distinct().collect()} <= set(weeks[-4:])


def test_report_publication_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    reports = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    sections = sections_from_tables(spark, root)
    index = {r.section: r.rows for r in report_store.publish(spark, sections, reports, "2024-01-31").collect()}
    back = report_store.read_sections(spark, reports, SECTIONS)
    assert {k: v.count() for k, v in back.items()} == index
    assert report_store.latest_run(spark, reports, SECTIONS) == "2024-01-31"
    # A section made unreadable (bytes that are no JSON) counts as empty.
    for path in glob.glob(f"{reports}/weekly_posts/run_date=2024-01-31/*/*.json"):
        with open(path, "wb") as f:
            f.write(b"\x00\x01 not json\n")
    again = report_store.read_sections(spark, reports, SECTIONS)
    assert again["weekly_posts"].count() == 0
    assert again["student_leaderboard"].count() == index["student_leaderboard"]


def test_nothing_published_reads_as_none(spark):
    assert report_store.read_sections(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), SECTIONS) is None
    assert dt.date(2024, 1, 31).isoformat() == "2024-01-31"
    assert SUMMARY_WRITES.fieldNames() == ["summary", "week_key", "written_at"]


def test_daily_run_is_repeatable(spark, data_dir):
    from engagekit.plans.daily import run_daily

    root = os.path.join(data_dir, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = SummaryStore(spark, f"{base}/summaries")
    store.seed(read_table(spark, root, "week_students"), read_table(spark, root, "week_events"),
               read_table(spark, root, "week_posts"), read_table(spark, root, "summary_writes"))
    args = dict(lines=read_table(spark, root, "log_lines"), listing=read_table(spark, root, "segment_files"),
                activity=read_table(spark, root, "activity"), users=read_table(spark, root, "app_users"),
                events_dim=read_table(spark, root, "campus_events"), posts_dim=read_table(spark, root, "feed_posts"),
                ingest_root=f"{base}/ingest", summary_root=store.root, reports_root=f"{base}/reports",
                work_root=f"{base}/work", as_of=AS_OF)
    first = {r.section: r.rows for r in run_daily(spark, **args).collect()}
    students = sorted(store.read("students").collect())
    second = {r.section: r.rows for r in run_daily(spark, **args).collect()}
    assert first == second and set(first) == set(SECTIONS)
    assert sorted(store.read("students").collect()) == students
    back = report_store.read_sections(spark, f"{base}/reports", SECTIONS)
    assert {k: v.count() for k, v in back.items()} == first


def test_monthly_refresh_decision(spark, data_dir):
    from engagekit.plans.report import MONTHLY_SECTIONS, refresh_monthly

    root = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, root, t) for t in ("week_students", "week_events", "week_posts", "summary_writes")]
    stored = {k: spark.createDataFrame([("kept",)], "user_id string") for k in MONTHLY_SECTIONS}
    empty = dict(stored, monthly_students=spark.createDataFrame([], "user_id string"))
    jan31, feb1 = 1706659200, 1706745600
    carried, refreshed = refresh_monthly(*tables, stored, jan31)
    assert not refreshed and carried["monthly_students"].collect()[0].user_id == "kept"
    assert refresh_monthly(*tables, stored, feb1)[1]
    assert refresh_monthly(*tables, None, jan31)[1]
    assert refresh_monthly(*tables, empty, jan31)[1]
    # With no complete week the recomputed tables are empty and there is no winner.
    no_weeks = tables[3].where("summary = 'students'")
    fresh, _ = refresh_monthly(tables[0], tables[1], tables[2], no_weeks, None, feb1)
    assert fresh["monthly_students"].count() == 0 and fresh["post_of_the_month"].count() == 0


def test_monthly_tables_are_recomputed_once_and_then_carried(spark, data_dir):
    from engagekit.plans.report import MONTHLY_SECTIONS, monthly_refresh

    days = {}
    for r in monthly_refresh(spark, os.path.join(data_dir, "sf0.001")).collect():
        days.setdefault((r.run_date, r.refreshed), {})[r.section] = r.rows
    assert set(days) == {("2024-01-30", True), ("2024-01-31", False)}
    first, second = days.values()
    assert first == second and set(first) == set(MONTHLY_SECTIONS) and first["monthly_students"] > 0


def test_a_partly_damaged_section_counts_as_empty(spark):
    reports = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    report_store.publish(spark, {"posts": spark.range(3)}, reports, "2024-01-31")
    folder, = glob.glob(f"{reports}/posts/run_date=2024-01-31/*")
    with open(f"{folder}/part-damaged.json", "w") as f:  # made-up broken line for the test
        f.write('{"id": 4}\n{"id": \n')
    assert report_store.read_sections(spark, reports, ["posts"])["posts"].count() == 0


def test_a_date_published_again_replaces_the_earlier_attempt_only_when_complete(spark):
    reports = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    report_store.publish(spark, {"a": spark.range(3), "b": spark.range(3)}, reports, "2024-01-31")
    broken = spark.range(4).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        report_store.publish(spark, {"a": spark.range(4), "b": broken}, reports, "2024-01-31")
    assert {k: v.count() for k, v in report_store.read_sections(spark, reports, ["a", "b"]).items()} == {"a": 3, "b": 3}
    report_store.publish(spark, {"a": spark.range(5), "b": spark.range(0)}, reports, "2024-01-31")
    assert {k: v.count() for k, v in report_store.read_sections(spark, reports, ["a", "b"]).items()} == {"a": 5, "b": 0}


def test_an_unreadable_directory_leaves_ids_as_labels(spark, data_dir, tmp_path):
    from engagekit.plans.report import directories, known_rows
    from engagekit.operators.enrich import with_display_name

    users = directories(spark, os.path.join(data_dir, "sf0.001"))[0].select("id", "first_name", "last_name")
    (tmp_path / "users.parquet").write_bytes(b"damaged for the test, not a Parquet file")
    broken = spark.read.schema(users.schema).parquet(str(tmp_path / "users.parquet"))
    ids = users.limit(1).select(F.col("id").alias("user_id"))
    assert known_rows(users, ids, "user_id").select("id").distinct().count() == 1
    label = with_display_name(ids, known_rows(broken, ids, "user_id")).first()
    assert not label.matched and label.display_name == f"User ({label.user_id[:8]})"
    with pytest.raises(Exception, match="made-up failure"):  # not damage: it may pass, so the run stops
        known_rows(users.withColumn("last_name", F.raise_error(F.lit("made-up failure")).cast("string")), ids, "user_id")


def test_report_document_shape(spark, data_dir):
    import json as _json

    from engagekit.plans.report import report_document

    row = report_document(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(row) == 1
    doc = _json.loads(row[0]["document"])
    assert set(doc) == {"last_updated", "student_leaderboard", "weekly", "monthly"}
    first = doc["student_leaderboard"][0]
    assert {"user_id", "college_year", "total_score", "display_name"} <= set(first)
    assert "events" in doc["weekly"] and "posts" in doc["weekly"]
    assert len(doc["student_leaderboard"]) <= 25 and len(doc["monthly"]["events"]) <= 12
    assert all("attendee_user_ids" not in e for e in doc["weekly"]["events"] + doc["monthly"]["events"])
    scores = [s["total_score"] for s in doc["student_leaderboard"]]
    assert scores == sorted(scores, reverse=True)
