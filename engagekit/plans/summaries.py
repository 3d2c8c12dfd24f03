"""Weekly summaries: building them per ISO week, replaying trailing
snapshots, and keeping them in a summary store.

Calendar weeks are disjoint, so merging them never counts a row twice.
Trailing snapshots (the seven days before each daily run, stored under the
run's week) overlap and double-count when merged; they are available as a
replay for comparison.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import DEFAULT_AS_OF, KEEP_WEEKS, SECONDS_PER_DAY, TRAILING_FIRST_RUN
from engagekit.functions.timecols import epoch_seconds, iso_week_key, python_week_key, seconds_in
from engagekit.operators.metrics import accumulate_events, accumulate_posts, accumulate_students
from engagekit.operators.rolling import rolling_student_scores
from engagekit.operators.weeks import stale_weeks
from engagekit.session import fresh_work_dir, read_table
from engagekit.sources.summary_store import SummaryStore

STUDENT_SUMMARY = ["week_key", "user_id", "college_year", "attended_event_ids", "post_count", "like_count"]
EVENT_SUMMARY = ["week_key", "target_id", "views", "total_rsvps", "attendee_user_ids"]
POST_SUMMARY = ["week_key", "target_id", "views", "likes", "comment_views"]


def with_week_key(activity: DataFrame) -> DataFrame:
    """Rows with a time, labelled with the ISO week of their UTC date."""
    return (activity.where(F.col("server_timestamp").isNotNull())
                    .withColumn("week_key", iso_week_key(epoch_seconds("server_timestamp"))))


def calendar_students(activity: DataFrame) -> DataFrame:
    """Per ISO week and user, the mergeable student summary (year not filled)."""
    return accumulate_students(with_week_key(activity), by=["week_key"]).select(*STUDENT_SUMMARY)


def calendar_events(activity: DataFrame) -> DataFrame:
    """Per ISO week and event, views, RSVPs and the checked-in users."""
    return accumulate_events(with_week_key(activity), by=["week_key"]).select(*EVENT_SUMMARY)


def calendar_posts(activity: DataFrame) -> DataFrame:
    """Per ISO week and post, views, likes and comment views."""
    return accumulate_posts(with_week_key(activity), by=["week_key"]).select(*POST_SUMMARY)


def weekly_students_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Student summary of every ISO week in the activity history."""
    return calendar_students(read_table(spark, root, "activity"))


def weekly_events_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Event summary of every ISO week in the activity history."""
    return calendar_events(read_table(spark, root, "activity"))


def weekly_posts_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Post summary of every ISO week in the activity history."""
    return calendar_posts(read_table(spark, root, "activity"))


# ------------------------------------------------------------ trailing snapshots

def last_runs_per_week(first_run: int, last_run: int) -> list[tuple[str, int]]:
    """For daily runs at each UTC midnight from ``first_run`` to ``last_run``,
    the last run of each ISO week: ``(week_key, run instant)``.  A handful of
    rows computed from the parameters, not from data."""
    out: dict[str, int] = {}
    d = int(first_run) - int(first_run) % SECONDS_PER_DAY
    while d <= int(last_run):
        out[python_week_key(d)] = d
        d += SECONDS_PER_DAY
    return sorted(out.items())


def trailing_snapshots(spark: SparkSession, activity: DataFrame, first_run: int = TRAILING_FIRST_RUN,
                       last_run: int = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Replay of trailing daily snapshots: each week keeps the summary of
    the seven days before its last run.

    The runs form a tiny table (one row per week), broadcast for a range
    join: each row meets only the one or two runs whose window holds it.
    """
    runs = spark.createDataFrame(last_runs_per_week(first_run, last_run), "week_key string, run long")
    sec = epoch_seconds("server_timestamp")
    rows = activity.where(F.col("server_timestamp").isNotNull()).withColumn("_sec", sec)
    cond = (F.col("_sec") >= F.col("run") - F.lit(days * SECONDS_PER_DAY)) & (F.col("_sec") < F.col("run"))
    joined = rows.join(F.broadcast(runs), cond, "inner")
    return accumulate_students(joined, by=["week_key"]).select(*STUDENT_SUMMARY)


def weekly_trailing_students(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Trailing weekly student snapshots, replayed from the first run to ``as_of``."""
    return trailing_snapshots(spark, read_table(spark, root, "activity"), TRAILING_FIRST_RUN, as_of)


def rolling_daily_scores(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard as it stood at every UTC midnight (trailing seven days)."""
    return rolling_student_scores(read_table(spark, root, "activity"))


# ------------------------------------------------------------ the summary store

def write_all_weeks(spark: SparkSession, activity: DataFrame, store_root: str) -> list[str]:
    """Backfill: write the three summaries for every week of ``activity``,
    replacing only those weeks, and log each write after its data."""
    store = SummaryStore(spark, store_root)
    weeks = [r[0] for r in with_week_key(activity).select("week_key").distinct().collect()]
    store.replace_weeks("students", calendar_students(activity), weeks)
    store.replace_weeks("events", calendar_events(activity), weeks)
    store.replace_weeks("posts", calendar_posts(activity), weeks)
    return sorted(weeks)


def summary_backfill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild and store the weekly summaries of the whole activity history;
    returns the stored student summary."""
    store_root = store_root or fresh_work_dir(spark, "summaries")
    write_all_weeks(spark, read_table(spark, root, "activity"), store_root)
    return SummaryStore(spark, store_root).read("students")


def summary_roundtrip(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the three weekly summaries of the activity history to a store and
    read them back: rows computed and rows read per summary and week."""
    store_root = store_root or fresh_work_dir(spark, "summaries")
    activity = read_table(spark, root, "activity")
    write_all_weeks(spark, activity, store_root)
    store = SummaryStore(spark, store_root)
    computed = {"students": calendar_students(activity), "events": calendar_events(activity),
                "posts": calendar_posts(activity)}
    out = None
    for name, df in computed.items():
        written = df.groupBy("week_key").agg(F.count(F.lit(1)).alias("rows_written"))
        read = store.read(name).groupBy("week_key").agg(F.count(F.lit(1)).alias("rows_read"))
        part = written.join(read, "week_key", "full").select(
            F.lit(name).alias("summary"), "week_key",
            F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"))
        out = part if out is None else out.unionByName(part)
    return out


def recent_weeks(as_of: int) -> tuple[list[str], int, int]:
    """The ISO week of ``as_of`` and the one before, with their time range."""
    day = _dt.datetime.fromtimestamp(int(as_of), tz=_dt.timezone.utc).date()
    monday = day - _dt.timedelta(days=day.weekday())
    start_day = monday - _dt.timedelta(days=7)
    start = int(_dt.datetime(start_day.year, start_day.month, start_day.day, tzinfo=_dt.timezone.utc).timestamp())
    end = start + 14 * SECONDS_PER_DAY
    return [python_week_key(start), python_week_key(start + 7 * SECONDS_PER_DAY)], start, end


def upsert_recent_weeks(spark: SparkSession, activity: DataFrame, store_root: str,
                        as_of: int = DEFAULT_AS_OF) -> list[str]:
    """Recompute the current and previous ISO week from activity and replace
    exactly those weeks in all three summaries (a week without rows replaces
    its old rows with none); each write is logged last.  Re-running the same
    ``as_of`` writes the same rows."""
    weeks, start, end = recent_weeks(as_of)
    recent = activity.where(seconds_in(start, end))
    store = SummaryStore(spark, store_root)
    store.replace_weeks("students", calendar_students(recent), weeks)
    store.replace_weeks("events", calendar_events(recent), weeks)
    store.replace_weeks("posts", calendar_posts(recent), weeks)
    return weeks


def purge_stale_weeks(spark: SparkSession, store_root: str, keep: int = KEEP_WEEKS) -> list[str]:
    """Retention: remove every row of the complete weeks older than the newest
    ``keep`` from all three summaries, then record the purge.  Incomplete
    weeks stay.  The stale list is a handful of week keys."""
    store = SummaryStore(spark, store_root)
    stale = [r[0] for r in stale_weeks(store.writes(), keep).collect()]
    return store.purge_weeks(stale)


# ------------------------------------------------------------ reference SQL (DuckDB)

_WEEK_ROWS_SQL = """
  select *, strftime(to_timestamp(sec), '%G') || '_w' || strftime(to_timestamp(sec), '%V') as week_key
  from (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                       else server_timestamp end as sec from activity where server_timestamp is not null)
"""

WEEKLY_STUDENTS_CALENDAR_SQL = """
with r as (""" + _WEEK_ROWS_SQL + """)
select week_key, user_id,
  arg_max(college_year, struct_pack(s := sec, f := source_file, q := seq, y := college_year))
    filter (where college_year is not null) as college_year,
  coalesce(list_sort(list(distinct target_id) filter (where event_type = 'qr_scan_success'
    and target_id is not null)), []::varchar[]) as attended_event_ids,
  (count(*) filter (where event_type = 'create_post_start'))::bigint as post_count,
  (count(*) filter (where event_type = 'like'))::bigint as like_count
from r where user_id is not null group by week_key, user_id
"""

WEEKLY_EVENTS_CALENDAR_SQL = """
with r as (""" + _WEEK_ROWS_SQL + """)
select week_key, target_id,
  (count(*) filter (where event_type = 'view_event'))::bigint as views,
  (count(*) filter (where event_type = 'rsvp_success'))::bigint as total_rsvps,
  coalesce(list_sort(list(distinct user_id) filter (where event_type = 'qr_scan_success'
    and user_id is not null)), []::varchar[]) as attendee_user_ids
from r where target_id is not null and event_type in ('view_event', 'rsvp_success', 'qr_scan_success')
group by week_key, target_id
"""

WEEKLY_POSTS_CALENDAR_SQL = """
with r as (""" + _WEEK_ROWS_SQL + """)
select week_key, target_id,
  (count(*) filter (where event_type = 'view_post'))::bigint as views,
  (count(*) filter (where event_type = 'like'))::bigint as likes,
  (count(*) filter (where event_type = 'view_comments'))::bigint as comment_views
from r where target_id is not null and event_type in ('view_post', 'like', 'view_comments')
group by week_key, target_id
"""

SUMMARY_BACKFILL_SQL = WEEKLY_STUDENTS_CALENDAR_SQL

WEEKLY_TRAILING_STUDENTS_SQL = """
with runs as (select d, strftime(d, '%G') || '_w' || strftime(d, '%V') as week_key
    from (select unnest(range(timestamptz '2024-01-08 00:00:00+00', to_timestamp({as_of}) + interval 1 second,
                              interval 1 day)) as d)),
last as (select week_key, epoch(max(d))::bigint as run from runs group by week_key),
r as (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                     else server_timestamp end as sec from activity where server_timestamp is not null),
j as (select r.*, last.week_key from r join last on r.sec >= last.run - 604800 and r.sec < last.run)
select week_key, user_id,
  arg_max(college_year, struct_pack(s := sec, f := source_file, q := seq, y := college_year))
    filter (where college_year is not null) as college_year,
  coalesce(list_sort(list(distinct target_id) filter (where event_type = 'qr_scan_success'
    and target_id is not null)), []::varchar[]) as attended_event_ids,
  (count(*) filter (where event_type = 'create_post_start'))::bigint as post_count,
  (count(*) filter (where event_type = 'like'))::bigint as like_count
from j where user_id is not null group by week_key, user_id
"""

ROLLING_DAILY_SCORES_SQL = """
with r as (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                          else server_timestamp end as sec from activity
           where server_timestamp is not null and user_id is not null),
f as (select r.*, (sec - sec % 86400) + k * 86400 as e from r, range(1, 8) t(k)),
a as (select e, user_id,
    arg_max(college_year, struct_pack(s := sec, f := source_file, q := seq, y := college_year))
      filter (where college_year is not null) as yr,
    count(distinct target_id) filter (where event_type = 'qr_scan_success') as attend_count,
    count(*) filter (where event_type = 'create_post_start') as post_count,
    count(*) filter (where event_type = 'like') as like_count
  from f group by e, user_id)
select to_timestamp(e) as window_end, user_id, coalesce(yr, 'Alumni') as college_year,
  attend_count::bigint as attend_count, post_count::bigint as post_count, like_count::bigint as like_count,
  (15 * attend_count + 5 * post_count + like_count)::bigint as total_score
from a
"""

SUMMARY_ROUNDTRIP_SQL = (
    "select 'students' as summary, week_key, count(*)::bigint as rows_written, count(*)::bigint as rows_read "
    "from (" + WEEKLY_STUDENTS_CALENDAR_SQL + ") group by week_key union all "
    "select 'events', week_key, count(*)::bigint, count(*)::bigint from (" + WEEKLY_EVENTS_CALENDAR_SQL
    + ") group by week_key union all "
    "select 'posts', week_key, count(*)::bigint, count(*)::bigint from (" + WEEKLY_POSTS_CALENDAR_SQL
    + ") group by week_key")
