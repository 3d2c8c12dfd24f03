"""Multi-week tables from stored weekly summaries.

Rollup jobs merge every stored week; monthly jobs merge only the active weeks
(the newest four complete ones, from the summary write log).  The active
weeks are a handful of keys, so restricting a summary to them is a broadcast
semi-join and the merge reads only those partitions of a partitioned store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import KEEP_WEEKS, TOP_EVENTS, TOP_POSTS, TOP_STUDENTS
from engagekit.operators import rollups
from engagekit.operators.enrich import with_event_name
from engagekit.operators.formatting import events_table, posts_table, students_table
from engagekit.operators.metrics import finalize_events, finalize_posts, finalize_students, with_turnout
from engagekit.operators.ranking import rank_rows, top_n
from engagekit.operators.weeks import active_weeks, in_weeks, week_status
from engagekit.session import read_table

def student_order():
    """Score descending, then user id: a total order."""
    return [F.col("total_score").desc(), F.col("user_id").asc()]


def event_order():
    """Distinct attendees descending, then event id."""
    return [F.col("actual_attended").desc(), F.col("target_id").asc()]


def post_order():
    """Rounded engagement rate descending, then views descending, then post id."""
    return [F.col("engagement_rate_pct").desc(), F.col("views").desc(), F.col("target_id").asc()]


def _active(spark: SparkSession, root: str, name: str, keep: int) -> DataFrame:
    return in_weeks(read_table(spark, root, name), active_weeks(read_table(spark, root, "summary_writes"), keep))


# ------------------------------------------------------------ all weeks

def student_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored weekly student summary."""
    return finalize_students(rollups.merge_students(read_table(spark, root, "week_students")))


def event_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored weekly event summary."""
    return finalize_events(rollups.merge_events(read_table(spark, root, "week_events")))


def post_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored weekly post summary."""
    return finalize_posts(rollups.merge_posts(read_table(spark, root, "week_posts")))


def student_rollup_year_filled(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored student week with each missing year filled first."""
    return rollups.student_rollup_year_filled(read_table(spark, root, "week_students"))


def event_attendance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact multi-week attendance per event, without attendee lists."""
    return rollups.event_attendance_counts(read_table(spark, root, "week_events"))


def approx_event_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Approximate multi-week distinct attendees per event."""
    return rollups.approx_event_attendance(read_table(spark, root, "week_events"))


def rollup_skip_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Merge guard: each stored summary is merged together with an empty one, one
    without a required column and a missing one, which are skipped with a warning.

    One row for each student, event and post: summary, id, attended, views and likes,
    null where a summary has no such figure.
    """
    def merged(name: str, required: str, rollup) -> DataFrame:
        weeks = read_table(spark, root, name)
        return rollup(weeks, spark.createDataFrame([], weeks.schema), weeks.drop(required), None)

    def figures(summary: str, df: DataFrame, key: str, **columns: str) -> DataFrame:
        return df.select(F.lit(summary).alias("summary"), F.col(key).alias("id"), *(
            (F.col(columns[c]) if c in columns else F.lit(None).cast("long")).alias(c) for c in ("attended", "views", "likes")))

    students = merged("week_students", "attended_event_ids", rollups.student_rollup)
    events = merged("week_events", "attendee_user_ids", rollups.event_rollup)
    posts = merged("week_posts", "views", rollups.post_rollup)
    return (figures("students", students, "user_id", attended="attend_count", likes="like_count")
            .unionByName(figures("events", events, "target_id", attended="actual_attended", views="views"))
            .unionByName(figures("posts", posts, "target_id", views="views", likes="likes")))


# ------------------------------------------------------------ active weeks

def week_retention(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Status of every logged week: active, stale or incomplete."""
    return week_status(read_table(spark, root, "summary_writes"), keep)


def aligned_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks with the students, events and posts summaries all written."""
    from engagekit.operators.weeks import complete_weeks
    return complete_weeks(read_table(spark, root, "summary_writes"))


def active_week_students(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Stored student rows of the active weeks, unchanged."""
    return _active(spark, root, "week_students", keep)


def monthly_students(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Monthly student leaderboard: merge of the active weeks."""
    return finalize_students(rollups.merge_students(_active(spark, root, "week_students", keep)))


def monthly_events(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Monthly event turnout: merge of the active weeks."""
    return finalize_events(rollups.merge_events(_active(spark, root, "week_events", keep)))


def monthly_turnout(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Monthly event turnout without the lists of attendees."""
    return with_turnout(rollups.event_attendance_counts(_active(spark, root, "week_events", keep)))


def monthly_posts(spark: SparkSession, root: str, keep: int = KEEP_WEEKS) -> DataFrame:
    """Monthly post engagement: merge of the active weeks."""
    return finalize_posts(rollups.merge_posts(_active(spark, root, "week_posts", keep)))


def monthly_students_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly student, ranked by score."""
    ranked = rank_rows(monthly_students(spark, root).select(
        "user_id", "college_year", "attend_count", "total_score"), student_order())
    return ranked.select("rank", "user_id", "college_year", "attend_count", "total_score")


def monthly_posts_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly post, ranked by rounded engagement rate, then views."""
    ranked = rank_rows(monthly_posts(spark, root), post_order())
    return ranked.select("rank", "target_id", "views", "likes", "comment_views", "engagement_rate_pct")


def top_students(spark: SparkSession, root: str, n: int = TOP_STUDENTS) -> DataFrame:
    """The monthly top students."""
    top = top_n(monthly_students(spark, root), student_order(), n)
    return top.select("rank", "user_id", "college_year", "attend_count", "total_score")


def top_events(spark: SparkSession, root: str, n: int = TOP_EVENTS) -> DataFrame:
    """The monthly top events by distinct attendees."""
    top = top_n(monthly_turnout(spark, root), event_order(), n)
    return top.select("rank", "target_id", "views", "total_rsvps", "actual_attended", "turnout_vs_rsvp_pct")


def top_posts(spark: SparkSession, root: str, n: int = TOP_POSTS) -> DataFrame:
    """The monthly top posts by engagement rate, then views."""
    top = top_n(monthly_posts(spark, root), post_order(), n)
    return top.select("rank", "target_id", "views", "likes", "comment_views", "engagement_rate_pct")


def post_of_the_month(spark: SparkSession, root: str) -> DataFrame:
    """The single winning post; no row when the merge is empty."""
    return top_n(monthly_posts(spark, root), post_order(), 1).drop("rank")


def monthly_events_named(spark: SparkSession, root: str) -> DataFrame:
    """Monthly event turnout with event names attached."""
    ev = monthly_turnout(spark, root).select("target_id", "actual_attended", "turnout_vs_rsvp_pct")
    return with_event_name(ev, read_table(spark, root, "campus_events")).select(
        "target_id", "actual_attended", "turnout_vs_rsvp_pct", "matched", "name")


def summary_students_table(spark: SparkSession, root: str) -> DataFrame:
    """Printable cells of the monthly top students."""
    return students_table(top_students(spark, root))


def summary_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Printable cells of the monthly top events."""
    return events_table(top_events(spark, root))


def summary_posts_table(spark: SparkSession, root: str) -> DataFrame:
    """Printable cells of the monthly top posts."""
    return posts_table(top_posts(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB, over the tables as views.

COMPLETE_WEEKS_SQL = """
select week_key from summary_writes where summary in ('students', 'events', 'posts')
group by week_key having count(distinct summary) = 3
"""

ACTIVE_WEEKS_SQL = "select week_key from (" + COMPLETE_WEEKS_SQL + ") order by week_key desc limit {keep}"

WEEK_RETENTION_SQL = """
with w as (select week_key,
    count(distinct summary) filter (where summary in ('students', 'events', 'posts')) as summaries,
    max(written_at) as last_written from summary_writes group by week_key),
c as (select week_key, row_number() over (order by week_key desc) as pos from w where summaries = 3)
select w.week_key, case when c.pos is null then 'incomplete' when c.pos <= {keep} then 'active'
  else 'stale' end as status, w.summaries::bigint as summaries, w.last_written
from w left join c using (week_key)
"""

ACTIVE_WEEK_STUDENTS_SQL = ("select * from week_students where week_key in (" + ACTIVE_WEEKS_SQL + ")")


def _student_merge_sql(source: str) -> str:
    return """
with src as (""" + source + """),
agg as (select user_id,
    arg_max(college_year, week_key) filter (where college_year is not null) as college_year,
    coalesce(list_sort(list_distinct(list_filter(flatten(list(attended_event_ids)), lambda x: x is not null))),
             []::varchar[]) as ids,
    sum(post_count)::bigint as post_count, sum(like_count)::bigint as like_count
  from src group by user_id)
select user_id, coalesce(college_year, 'Alumni') as college_year, len(ids)::bigint as attend_count,
  ids as attended_event_ids, post_count, like_count, (15 * len(ids))::bigint as attend_pts,
  (5 * post_count)::bigint as post_pts, like_count as like_pts,
  (15 * len(ids) + 5 * post_count + like_count)::bigint as total_score
from agg
"""


def _event_merge_sql(source: str) -> str:
    return """
with src as (""" + source + """),
agg as (select target_id, sum(views)::bigint as views, sum(total_rsvps)::bigint as total_rsvps,
    coalesce(list_sort(list_distinct(list_filter(flatten(list(attendee_user_ids)), lambda x: x is not null))),
             []::varchar[]) as ids
  from src group by target_id)
select target_id, views, total_rsvps, len(ids)::bigint as actual_attended, ids as attendee_user_ids,
  len(ids)::bigint as attended,
  case when len(ids) > 0 then round_even(total_rsvps::double / len(ids) * 100, 0) / 100 else 0.0 end
    as rsvp_to_attendance_ratio,
  case when total_rsvps > 0 then round_even(len(ids)::double / total_rsvps * 100 * 10, 0) / 10 else 0.0 end
    as turnout_vs_rsvp_pct,
  case when total_rsvps > 0 then round_even(len(ids)::double / total_rsvps * 100 * 10, 0) / 10 else 0.0 end
    as conversion_rate_pct
from agg
"""


def _post_merge_sql(source: str) -> str:
    return """
with src as (""" + source + """),
agg as (select target_id, sum(views)::bigint as views, sum(likes)::bigint as likes,
    sum(comment_views)::bigint as comment_views from src group by target_id)
select target_id, views, likes, comment_views,
  case when views > 0 then round_even((likes + comment_views)::double / views * 100 * 10, 0) / 10
       else 0.0 end as engagement_rate_pct
from agg
"""


STUDENT_ROLLUP_SQL = _student_merge_sql("select * from week_students")
EVENT_ROLLUP_SQL = _event_merge_sql("select * from week_events")
POST_ROLLUP_SQL = _post_merge_sql("select * from week_posts")
MERGED_SUMMARIES_SQL = f"""
select 'students' as summary, user_id as id, attend_count as attended, null::bigint as views, like_count as likes
  from ({STUDENT_ROLLUP_SQL})
union all select 'events', target_id, actual_attended, views, null from ({EVENT_ROLLUP_SQL})
union all select 'posts', target_id, null, views, likes from ({POST_ROLLUP_SQL})
"""
MONTHLY_STUDENTS_SQL = _student_merge_sql(
    "select * from week_students where week_key in (" + ACTIVE_WEEKS_SQL.format(keep=4) + ")")
MONTHLY_EVENTS_SQL = _event_merge_sql(
    "select * from week_events where week_key in (" + ACTIVE_WEEKS_SQL.format(keep=4) + ")")
MONTHLY_POSTS_SQL = _post_merge_sql(
    "select * from week_posts where week_key in (" + ACTIVE_WEEKS_SQL.format(keep=4) + ")")

STUDENT_ROLLUP_YEAR_FILLED_SQL = """
with src as (select *, coalesce(college_year, 'Alumni') as yr from week_students),
agg as (select user_id, arg_max(yr, week_key) as college_year,
    coalesce(list_sort(list_distinct(list_filter(flatten(list(attended_event_ids)), lambda x: x is not null))),
             []::varchar[]) as ids,
    sum(post_count)::bigint as post_count, sum(like_count)::bigint as like_count
  from src group by user_id)
select user_id, college_year, len(ids)::bigint as attend_count, ids as attended_event_ids, post_count,
  like_count, (15 * len(ids) + 5 * post_count + like_count)::bigint as total_score
from agg
"""

EVENT_ATTENDANCE_COUNTS_SQL = """
with c as (select target_id, count(*)::bigint as weeks, sum(views)::bigint as views,
    sum(total_rsvps)::bigint as total_rsvps from week_events group by target_id),
p as (select target_id, count(distinct u)::bigint as n
  from (select target_id, unnest(attendee_user_ids) as u from week_events) where u is not null
  group by target_id)
select c.target_id, weeks, views, total_rsvps, coalesce(p.n, 0)::bigint as actual_attended
from c left join p using (target_id)
"""

MONTHLY_STUDENTS_RANKED_SQL = """
select row_number() over (order by total_score desc, user_id)::bigint as rank, user_id, college_year,
  attend_count, total_score from (""" + MONTHLY_STUDENTS_SQL + ")"

MONTHLY_POSTS_RANKED_SQL = """
select row_number() over (order by engagement_rate_pct desc, views desc, target_id)::bigint as rank,
  target_id, views, likes, comment_views, engagement_rate_pct from (""" + MONTHLY_POSTS_SQL + ")"

TOP_STUDENTS_SQL = "select * from (" + MONTHLY_STUDENTS_RANKED_SQL + ") where rank <= 25"

TOP_EVENTS_SQL = """
select * from (select row_number() over (order by actual_attended desc, target_id)::bigint as rank,
  target_id, views, total_rsvps, actual_attended, turnout_vs_rsvp_pct from (""" + MONTHLY_EVENTS_SQL + """))
where rank <= 12
"""

TOP_POSTS_SQL = "select * from (" + MONTHLY_POSTS_RANKED_SQL + ") where rank <= 15"

POST_OF_THE_MONTH_SQL = """
select target_id, views, likes, comment_views, engagement_rate_pct
from (""" + MONTHLY_POSTS_RANKED_SQL + ") where rank = 1"

MONTHLY_EVENTS_NAMED_SQL = """
with m as (""" + MONTHLY_EVENTS_SQL + """),
d as (select id, max(name) as name from campus_events group by id)
select m.target_id, m.actual_attended, m.turnout_vs_rsvp_pct, d.id is not null as matched,
  case when d.id is not null then coalesce(d.name, 'Unknown Event')
       else 'Event (' || left(m.target_id, 8) || ')' end as name
from m left join d on m.target_id = d.id
"""


def _cell(expr: str) -> str:
    latin = "regexp_replace(" + expr + ", '[^\\x{00}-\\x{FF}]', '?', 'g')"
    return ("case when length(" + latin + ") > 26 then left(" + latin + ", 23) || '...' else "
            + latin + " end")


def _count_cell(c: str) -> str:
    return "case when " + c + " is null then 'N/A' else format('{:,}', " + c + ") end"


def _pct_cell(c: str) -> str:
    return "case when " + c + " is null then 'N/A' else printf('%.1f', " + c + ") || '%' end"


SUMMARY_STUDENTS_TABLE_SQL = (
    "select rank as position, " + _cell("rank::varchar") + " as rank_cell, "
    + _cell("coalesce(user_id, 'N/A')") + " as user_cell, "
    + _cell("coalesce(college_year, 'N/A')") + " as year_cell, "
    + _cell(_count_cell("attend_count")) + " as attended_cell, "
    + _cell(_count_cell("total_score")) + " as score_cell from (" + TOP_STUDENTS_SQL + ")")

SUMMARY_EVENTS_TABLE_SQL = (
    "select rank as position, " + _cell("coalesce(target_id, 'N/A')") + " as event_cell, "
    + _cell(_count_cell("views")) + " as views_cell, "
    + _cell(_count_cell("total_rsvps")) + " as rsvps_cell, "
    + _cell(_count_cell("actual_attended")) + " as attended_cell, "
    + _cell(_pct_cell("turnout_vs_rsvp_pct")) + " as turnout_cell from (" + TOP_EVENTS_SQL + ")")

SUMMARY_POSTS_TABLE_SQL = (
    "select rank as position, " + _cell("coalesce(target_id, 'N/A')") + " as post_cell, "
    + _cell(_count_cell("views")) + " as views_cell, "
    + _cell(_count_cell("likes")) + " as likes_cell, "
    + _cell(_count_cell("comment_views")) + " as comments_cell, "
    + _cell(_pct_cell("engagement_rate_pct")) + " as engagement_cell from (" + TOP_POSTS_SQL + ")")
