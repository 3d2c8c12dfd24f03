"""Usage reports: visits of each student, the reach of their posts and headline figures of each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import ATTEND_TYPE, POST_VIEW_TYPE, SESSION_END_TYPE, VISIT_GAP
from engagekit.functions.text import number_cell
from engagekit.functions.timecols import epoch_seconds, iso_week_key
from engagekit.operators import reach
from engagekit.operators.sessions import user_visits
from engagekit.session import read_table


def user_sessions(spark: SparkSession, root: str, gap: int = VISIT_GAP) -> DataFrame:
    """Each student's visits: start, end, length and number of actions."""
    return user_visits(read_table(spark, root, "activity"), gap)


def author_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many views, likes and comment views each student's posts drew, and from how many others."""
    return reach.author_reach(read_table(spark, root, "activity"))


def weekly_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per ISO week as printable text cells."""
    rows = read_table(spark, root, "activity").where("server_timestamp is not null")
    kind, target, user = F.col("event_type"), F.col("target_id"), F.col("user_id")
    viewed = F.when(kind == POST_VIEW_TYPE, target)
    checked_in = F.when((kind == ATTEND_TYPE) & target.isNotNull() & user.isNotNull(), F.struct(target, user))
    weeks = rows.groupBy(iso_week_key(epoch_seconds("server_timestamp")).alias("week_key")).agg(
        F.count_distinct(user).alias("students"), F.count_distinct(checked_in).alias("checkins"),
        F.try_divide(F.count(viewed), F.count_distinct(viewed)).alias("views_per_post"),
        F.avg(F.when(kind == SESSION_END_TYPE, F.col("metric_value"))).alias("session_seconds"))
    return weeks.select("week_key", *(number_cell(F.col(c)).alias(f"{c}_cell") for c in weeks.columns[1:]))


# ------------------------------------------------------------ reference SQL (DuckDB)

_TIMED_SQL = """
  select *, case when server_timestamp > 100000000000 then server_timestamp // 1000 else server_timestamp end as sec
  from activity where server_timestamp is not null
"""

USER_SESSIONS_SQL = """
with r as (select user_id, sec, sec - lag(sec) over w as silence from (""" + _TIMED_SQL + """) where user_id is not null
  window w as (partition by user_id order by sec)),
v as (select *, count(*) filter (where silence is null or silence > 1800)
        over (partition by user_id order by sec range unbounded preceding) as visit from r)
select user_id, to_timestamp(min(sec)) as started_at, to_timestamp(max(sec)) as ended_at, max(sec) - min(sec) as duration_seconds,
  count(*) as actions
from v group by user_id, visit
"""

WEEKLY_HEADLINES_SQL = """
with w as (select strftime(to_timestamp(sec) at time zone 'UTC', '%G_w%V') as week_key, count(distinct user_id)::double as a,
    count(distinct (target_id, user_id)) filter (where event_type = 'qr_scan_success' and target_id is not null
                                                 and user_id is not null)::double as b,
    count(target_id) filter (where event_type = 'view_post')
      / nullif(count(distinct target_id) filter (where event_type = 'view_post'), 0) as c,
    avg(metric_value) filter (where event_type = 'session_end') as d
  from (""" + _TIMED_SQL + """) group by 1)
select week_key, columns(['a', 'b', 'c', 'd']) from (
  select week_key, """ + ", ".join(
    f"case when {c} is null then 'N/A' when {c} = floor({c}) then format('{{:,}}', {c}::bigint) else format('{{:,.2f}}', {c}) end as {c}"
    for c in "abcd") + """ from w)
"""

AUTHOR_REACH_SQL = """
with r as (""" + _TIMED_SQL + """ and target_id is not null),
p as (select target_id, first(user_id order by sec, source_file, seq, user_id) as author from r
  where event_type = 'create_post_start' and user_id is not null group by target_id),
d as (select author, count(*) filter (where event_type = 'view_post') as views, count(*) filter (where event_type = 'like') as likes,
    count(*) filter (where event_type = 'view_comments') as comment_views, count(distinct user_id) as people
  from r join p using (target_id) where event_type in ('view_post', 'like', 'view_comments') and user_id is distinct from author
  group by author)
select author as user_id, posts, coalesce(views, 0), coalesce(likes, 0), coalesce(comment_views, 0), coalesce(people, 0)
from (select author, count(*) as posts from p group by author) left join d using (author)
"""
