"""Jobs that attach names from the user, event and post directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import DEFAULT_AS_OF, METRIC_DAYS
from engagekit.operators.enrich import (dedup_users, referenced, with_display_name, with_event_name,
                                        with_snippet)
from engagekit.plans.trailing_week import window_activity
from engagekit.session import read_table


def enrich_users(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                 days: int = METRIC_DAYS) -> DataFrame:
    """Display names of the students of the trailing week."""
    students = (window_activity(spark, root, as_of, days).where(F.col("user_id").isNotNull())
                .select("user_id").distinct())
    out = with_display_name(students, read_table(spark, root, "app_users"))
    return out.select("user_id", "matched", "display_name")


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Names of the events of the stored weekly summaries."""
    events = read_table(spark, root, "week_events").select("target_id").distinct()
    return with_event_name(events, read_table(spark, root, "campus_events")).select(
        "target_id", "matched", "name")


def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    """Content snippets of the posts of the stored weekly summaries."""
    posts = read_table(spark, root, "week_posts").select("target_id").distinct()
    return with_snippet(posts, read_table(spark, root, "feed_posts")).select(
        "target_id", "matched", "content_snippet")


def referenced_users(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows of the users in the stored student summaries."""
    return referenced(read_table(spark, root, "app_users"),
                      read_table(spark, root, "week_students"), "user_id")


def dimension_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The user directory reduced to one row per id."""
    return dedup_users(read_table(spark, root, "app_users"))


# Reference SQL (DuckDB).  Where several directory rows share an id any one
# may supply the name; these pick the same row as the jobs.

ENRICH_USERS_SQL = """
with s as (select distinct user_id from activity
  where user_id is not null and (case when server_timestamp > 100000000000 then server_timestamp // 1000
        else server_timestamp end) >= {cutoff}),
d as (select id, max(struct_pack(a := coalesce(first_name, ''), b := coalesce(last_name, ''))) as p
  from app_users group by id)
select s.user_id, d.id is not null as matched,
  case when d.id is not null then
    regexp_replace(d.p.a || ' ' || d.p.b, '^[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+|[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+$', '', 'g')
      || ' (' || left(s.user_id, 8) || ')'
  else 'User (' || left(s.user_id, 8) || ')' end as display_name
from s left join d on s.user_id = d.id
"""

ENRICH_EVENTS_SQL = """
with e as (select distinct target_id from week_events),
d as (select id, max(name) as name from campus_events group by id)
select e.target_id, d.id is not null as matched,
  case when d.id is not null then coalesce(d.name, 'Unknown Event')
       else 'Event (' || left(e.target_id, 8) || ')' end as name
from e left join d on e.target_id = d.id
"""

ENRICH_POSTS_SQL = """
with p as (select distinct target_id from week_posts),
d as (select id, max(content) as content from feed_posts group by id)
select p.target_id, d.id is not null as matched,
  case when d.id is null then 'Post (' || left(p.target_id, 8) || ')'
       when d.content is null then 'Post'
       when length(d.content) > 40 then left(d.content, 40) || '...'
       else d.content end as content_snippet
from p left join d on p.target_id = d.id
"""

REFERENCED_USERS_SQL = """
select * from app_users where id in (select user_id from week_students where user_id is not null)
"""

DIMENSION_DEDUP_SQL = """
select id, count(*)::bigint as copies,
  max(struct_pack(a := coalesce(first_name, ''), b := coalesce(last_name, ''), f := first_name,
                  l := last_name)).f as first_name,
  max(struct_pack(a := coalesce(first_name, ''), b := coalesce(last_name, ''), f := first_name,
                  l := last_name)).l as last_name
from app_users group by id
"""
