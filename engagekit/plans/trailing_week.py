"""The live weekly sections: metrics over the trailing seven days.

Each job reads ``activity``, keeps the rows of the trailing window (a filter
that reaches the Parquet scan) and aggregates them once per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import ATTEND_TYPE, DEFAULT_AS_OF, LIKE_TYPE, METRIC_DAYS, POST_TYPE, WEIGHT_ATTEND, WEIGHT_LIKE, WEIGHT_POST
from engagekit.operators.activity import trailing
from engagekit.operators.metrics import event_performance, event_turnout, post_performance, student_scores
from engagekit.operators.ranking import rank_rows
from engagekit.session import read_table


def window_activity(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                    days: int = METRIC_DAYS) -> DataFrame:
    """Activity rows of the trailing ``days`` before ``as_of``."""
    return trailing(read_table(spark, root, "activity"), as_of, days)


def weekly_student_scores(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                          days: int = METRIC_DAYS) -> DataFrame:
    """Student leaderboard of the trailing week: attended events, started
    posts, likes and the weighted score of every student with activity."""
    return student_scores(window_activity(spark, root, as_of, days))


def weekly_event_performance(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                             days: int = METRIC_DAYS) -> DataFrame:
    """Event turnout of the trailing week: views, RSVPs, distinct check-ins
    and turnout ratios."""
    return event_performance(window_activity(spark, root, as_of, days))


def weekly_post_performance(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                            days: int = METRIC_DAYS) -> DataFrame:
    """Post engagement of the trailing week: views, likes, comment views and
    the engagement rate."""
    return post_performance(window_activity(spark, root, as_of, days))


def weekly_leaderboard_ranked(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                              days: int = METRIC_DAYS) -> DataFrame:
    """The published weekly leaderboard: every student ranked by score, ties
    broken by user id."""
    scores = weekly_student_scores(spark, root, as_of, days).select("user_id", "total_score")
    ranked = rank_rows(scores, [F.col("total_score").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "total_score")


def leaderboard_audit(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                      days: int = METRIC_DAYS) -> DataFrame:
    """Each student's published score and rank beside those with every repeated row counted once.

    Rows that are equal in all columns are first reduced to one with its number of copies, so both scores
    come from one pass.  Attendance counts distinct events and is the same in both.
    """
    window = window_activity(spark, root, as_of, days).where("user_id is not null")
    rows = window.groupBy(*window.columns).agg(F.count("*").alias("copies"))
    kind = F.col("event_type")
    points = F.when(kind == POST_TYPE, WEIGHT_POST).when(kind == LIKE_TYPE, WEIGHT_LIKE).otherwise(0)
    attended = F.size(F.collect_set(F.when(kind == ATTEND_TYPE, F.col("target_id")))) * F.lit(WEIGHT_ATTEND)
    scores = rows.groupBy("user_id").agg((attended + F.sum(points)).cast("long").alias("clean_score"),
                                         F.sum(points * (F.col("copies") - 1)).cast("long").alias("extra_points"))
    scores = scores.withColumn("published_score", F.col("clean_score") + F.col("extra_points"))
    for name in ("published", "clean"):
        scores = rank_rows(scores, [F.desc(f"{name}_score"), F.asc("user_id")], f"{name}_rank")
    return scores.select("user_id", "published_score", "published_rank", "clean_score", "clean_rank", "extra_points")


def weekly_events_ranked(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                         days: int = METRIC_DAYS) -> DataFrame:
    """The published weekly events section, ranked by distinct attendees."""
    ev = event_turnout(window_activity(spark, root, as_of, days)).select(
        "target_id", "views", "total_rsvps", "actual_attended")
    ranked = rank_rows(ev, [F.col("actual_attended").desc(), F.col("target_id").asc()])
    return ranked.select("rank", "target_id", "views", "total_rsvps", "actual_attended")


def weekly_posts_ranked(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                        days: int = METRIC_DAYS) -> DataFrame:
    """The published weekly posts section, ranked by views."""
    po = weekly_post_performance(spark, root, as_of, days)
    ranked = rank_rows(po, [F.col("views").desc(), F.col("target_id").asc()])
    return ranked.select("rank", "target_id", "views", "likes", "comment_views", "engagement_rate_pct")


# Reference SQL (DuckDB, over the tables as views) of the trailing-week
# metrics.  ``{cutoff}`` is ``as_of - days * 86400``.
WINDOW_ROWS_SQL = """
  select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                 else server_timestamp end as sec
  from activity
  where server_timestamp is not null
"""

STUDENT_SCORES_SQL = """
with w as (""" + WINDOW_ROWS_SQL + """), win as (select * from w where sec >= {cutoff}),
agg as (
  select user_id,
    arg_max(college_year, struct_pack(s := sec, f := source_file, q := seq, y := college_year))
      filter (where college_year is not null) as college_year,
    coalesce(list_sort(list(distinct target_id) filter (where event_type = 'qr_scan_success'
      and target_id is not null)), []::varchar[]) as attended_event_ids,
    count(*) filter (where event_type = 'create_post_start') as post_count,
    count(*) filter (where event_type = 'like') as like_count
  from win where user_id is not null group by user_id)
select user_id, coalesce(college_year, 'Alumni') as college_year,
  len(attended_event_ids)::bigint as attend_count, attended_event_ids,
  post_count::bigint as post_count, like_count::bigint as like_count,
  (15 * len(attended_event_ids))::bigint as attend_pts, (5 * post_count)::bigint as post_pts,
  like_count::bigint as like_pts,
  (15 * len(attended_event_ids) + 5 * post_count + like_count)::bigint as total_score
from agg
"""

EVENT_PERFORMANCE_SQL = """
with w as (""" + WINDOW_ROWS_SQL + """), win as (select * from w where sec >= {cutoff}
  and target_id is not null and event_type in ('view_event', 'rsvp_success', 'qr_scan_success')),
agg as (
  select target_id,
    count(*) filter (where event_type = 'view_event') as views,
    count(*) filter (where event_type = 'rsvp_success') as total_rsvps,
    coalesce(list_sort(list(distinct user_id) filter (where event_type = 'qr_scan_success'
      and user_id is not null)), []::varchar[]) as ids
  from win group by target_id)
select target_id, views::bigint as views, total_rsvps::bigint as total_rsvps,
  len(ids)::bigint as actual_attended, ids as attendee_user_ids, len(ids)::bigint as attended,
  case when len(ids) > 0 then round_even(total_rsvps::double / len(ids) * 100, 0) / 100 else 0.0 end
    as rsvp_to_attendance_ratio,
  case when total_rsvps > 0 then round_even(len(ids)::double / total_rsvps * 100 * 10, 0) / 10 else 0.0 end
    as turnout_vs_rsvp_pct,
  case when total_rsvps > 0 then round_even(len(ids)::double / total_rsvps * 100 * 10, 0) / 10 else 0.0 end
    as conversion_rate_pct
from agg
"""

POST_PERFORMANCE_SQL = """
with w as (""" + WINDOW_ROWS_SQL + """), win as (select * from w where sec >= {cutoff}
  and target_id is not null and event_type in ('view_post', 'like', 'view_comments')),
agg as (
  select target_id,
    count(*) filter (where event_type = 'view_post') as views,
    count(*) filter (where event_type = 'like') as likes,
    count(*) filter (where event_type = 'view_comments') as comment_views
  from win group by target_id)
select target_id, views::bigint as views, likes::bigint as likes, comment_views::bigint as comment_views,
  case when views > 0 then round_even((likes + comment_views)::double / views * 100 * 10, 0) / 10
       else 0.0 end as engagement_rate_pct
from agg
"""

WEEKLY_LEADERBOARD_RANKED_SQL = """
with s as (""" + STUDENT_SCORES_SQL + """)
select row_number() over (order by total_score desc, user_id asc)::bigint as rank, user_id, total_score
from s
"""

WEEKLY_EVENTS_RANKED_SQL = """
with e as (""" + EVENT_PERFORMANCE_SQL + """)
select row_number() over (order by actual_attended desc, target_id asc)::bigint as rank,
  target_id, views, total_rsvps, actual_attended
from e
"""

WEEKLY_POSTS_RANKED_SQL = """
with p as (""" + POST_PERFORMANCE_SQL + """)
select row_number() over (order by views desc, target_id asc)::bigint as rank,
  target_id, views, likes, comment_views, engagement_rate_pct
from p
"""

LEADERBOARD_AUDIT_SQL = """
with p as (""" + WEEKLY_LEADERBOARD_RANKED_SQL + """),
c as (""" + WEEKLY_LEADERBOARD_RANKED_SQL.replace("from activity", "from (select distinct * from activity)") + """)
select user_id, p.total_score, p.rank, c.total_score, c.rank, p.total_score - c.total_score from p join c using (user_id)
"""
