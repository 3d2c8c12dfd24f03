"""Jobs over the activity table: time normalization, windows, routing and
daily traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.config import DEFAULT_AS_OF, METRIC_DAYS
from engagekit.operators import traffic
from engagekit.operators.activity import normalized_times, trailing, trailing_table_unit
from engagekit.session import read_table


def epoch_unit_row(spark: SparkSession, root: str) -> DataFrame:
    """Every activity row's time normalized to seconds, row by row."""
    return normalized_times(read_table(spark, root, "activity"))


def trailing_window(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                    days: int = METRIC_DAYS) -> DataFrame:
    """Activity rows of the trailing window, each time read in its own unit."""
    return trailing(read_table(spark, root, "activity"), as_of, days)


def epoch_unit_table(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                     days: int = METRIC_DAYS) -> DataFrame:
    """Activity rows of the trailing window with one unit for the whole table."""
    return trailing_table_unit(read_table(spark, root, "activity"), as_of, days)


def route_categories(spark: SparkSession, root: str) -> DataFrame:
    """Rows per activity type with its category."""
    return traffic.route_counts(read_table(spark, root, "activity"))


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users per UTC day and category."""
    return traffic.category_daily_counts(read_table(spark, root, "activity"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct users per UTC day."""
    return traffic.approx_daily_active_users(read_table(spark, root, "activity"))


# Reference SQL (DuckDB) for the jobs above.

_SECONDS = ("case when server_timestamp > 100000000000 then server_timestamp // 1000 "
            "else server_timestamp end")

_CATEGORY = """case
  when event_type in ('view_post', 'view_comments', 'like', 'unlike', 'delete_post',
                      'create_post_start', 'create_post_cancel') then 'posts'
  when event_type in ('view_event', 'rsvp_click', 'rsvp_success', 'rsvp_cancel', 'share_event',
                      'qr_scan_success') then 'events'
  when event_type in ('pull_to_refresh', 'scroll_depth', 'check_rank', 'profile_press') then 'feed_ui'
  when event_type in ('session_start', 'session_end') then 'sessions'
  else 'other' end"""

EPOCH_UNIT_ROW_SQL = ("select source_file, seq, server_timestamp, " + _SECONDS + " as ts_seconds, "
                      "to_timestamp(" + _SECONDS + ") as ts from activity")

TRAILING_WINDOW_SQL = ("select * exclude (sec) from (select *, " + _SECONDS + " as sec from activity) "
                       "where sec >= {cutoff}")

EPOCH_UNIT_TABLE_SQL = """
select a.* from activity a, (select max(server_timestamp) as m from activity) t
where a.server_timestamp >= case when t.m > 100000000000 then {cutoff}::bigint * 1000 else {cutoff} end
"""

ROUTE_CATEGORIES_SQL = ("select event_type, " + _CATEGORY + " as category, count(*)::bigint as rows "
                        "from activity group by event_type")

CATEGORY_DAILY_COUNTS_SQL = """
select cast(to_timestamp(sec) as date) as day, category, count(*)::bigint as rows,
  count(distinct user_id)::bigint as users
from (select *, """ + _SECONDS + " as sec, " + _CATEGORY + """ as category from activity
      where server_timestamp is not null)
group by all
"""

DAILY_ACTIVE_USERS_SQL = """
select cast(to_timestamp(sec) as date) as day, count(*)::bigint as rows,
  count(distinct user_id)::double as approx_users
from (select *, """ + _SECONDS + """ as sec from activity where server_timestamp is not null)
group by all
"""
