"""The three engagement metrics over activity rows.

Each metric is split into *accumulate* (activity rows to mergeable counters and
id sets) and *finalize* (derived scores and rates).  Weekly summaries, rollups
and streaming windows reuse the same finalize step.  ``by`` adds grouping
columns (a week key, a window) so many periods come out of one pass.

Scale notes.  Counters are conditional counts, which Spark aggregates partially
on the map side, so a hot key (a campus-wide event, a very active account)
sends one partial row per task.  Attendee sets are built in two aggregation
levels, first by ``(event, user)``: that shuffle hashes on both columns, so a
hot event is spread over all reducers, and the final set of each event
receives every user exactly once instead of one partial set per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.config import (ATTEND_TYPE, COMMENT_VIEW_TYPE, EVENT_METRIC_TYPES,
                              EVENT_VIEW_TYPE, LIKE_TYPE, POST_METRIC_TYPES, POST_TYPE,
                              POST_VIEW_TYPE, RSVP_TYPE, UNKNOWN_YEAR, WEIGHT_ATTEND,
                              WEIGHT_LIKE, WEIGHT_POST)
from engagekit.functions.numeric import guarded_ratio
from engagekit.functions.timecols import epoch_seconds

STUDENT_COLUMNS = ["user_id", "college_year", "attend_count", "attended_event_ids",
                   "post_count", "like_count", "attend_pts", "post_pts", "like_pts",
                   "total_score"]
EVENT_COLUMNS = ["target_id", "views", "total_rsvps", "actual_attended",
                 "attendee_user_ids", "attended", "rsvp_to_attendance_ratio",
                 "turnout_vs_rsvp_pct", "conversion_rate_pct"]
POST_COLUMNS = ["target_id", "views", "likes", "comment_views", "engagement_rate_pct"]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def latest_year_key(seconds: Column | None = None) -> Column:
    """Orders rows by time, source file, line and value; null for rows without a year.

    The greatest key of a group holds its latest known year as ``y``.
    """
    sec = epoch_seconds("server_timestamp") if seconds is None else seconds
    yr = F.col("college_year")
    return F.when(yr.isNotNull(), F.struct(sec.alias("s"), F.col("source_file").alias("f"),
                                           F.col("seq").alias("q"), yr.alias("y")))


def latest_year(seconds: Column | None = None) -> Column:
    """Aggregate: the non-null year on the latest row, whatever the partitioning."""
    return F.max(latest_year_key(seconds)).getField("y")


# ---------------------------------------------------------------- students

def accumulate_students(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable student summary: year, attended event ids, posts and likes.

    One row per ``by`` + non-null ``user_id`` with any row of any type.
    ``college_year`` is the latest non-null value, or null.  The attended set
    of one student is bounded by the number of events, so it is collected in
    the same aggregate as the counters.
    """
    keys = list(by) + ["user_id"]
    t = F.col("event_type")
    attended = F.when((t == ATTEND_TYPE) & F.col("target_id").isNotNull(), F.col("target_id"))
    return (df.where(F.col("user_id").isNotNull())
              .groupBy(*keys)
              .agg(latest_year().alias("college_year"),
                   F.array_sort(F.collect_set(attended)).alias("attended_event_ids"),
                   _count_if(t == POST_TYPE).alias("post_count"),
                   _count_if(t == LIKE_TYPE).alias("like_count")))


def finalize_students(summary: DataFrame, by: Sequence[str] = (),
                      weights: tuple[int, int, int] = (WEIGHT_ATTEND, WEIGHT_POST, WEIGHT_LIKE),
                      unknown_year: str | None = UNKNOWN_YEAR) -> DataFrame:
    """Scores from a student summary: counts, weighted points and total."""
    wa, wp, wl = weights
    year = F.col("college_year")
    if unknown_year is not None:
        year = F.coalesce(year, F.lit(unknown_year))
    attend = F.size("attended_event_ids").cast("long")
    out = (summary
           .withColumn("college_year", year)
           .withColumn("attend_count", attend)
           .withColumn("attend_pts", F.col("attend_count") * F.lit(wa))
           .withColumn("post_pts", F.col("post_count") * F.lit(wp))
           .withColumn("like_pts", F.col("like_count") * F.lit(wl)))
    out = out.withColumn("total_score", F.col("attend_pts") + F.col("post_pts") + F.col("like_pts"))
    return out.select(*by, *STUDENT_COLUMNS)


def student_scores(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Student leaderboard rows for the given activity (already windowed)."""
    return finalize_students(accumulate_students(activity, by), by)


# ---------------------------------------------------------------- events

def accumulate_events(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable event summary: views, RSVPs and the set of checked-in users.

    One row per ``by`` + non-null ``target_id`` with a view, RSVP or check-in.
    """
    return _per_event(df, by, F.array_sort(F.collect_list("_user")).alias("attendee_user_ids"))


def event_turnout(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Event turnout with the number of checked-in users, without their list."""
    return with_turnout(_per_event(df, by, F.count("_user").alias("actual_attended")))


def _per_event(df: DataFrame, by: Sequence[str], attendees: Column) -> DataFrame:
    """Views, RSVPs and ``attendees``, an aggregate over the distinct checked-in users.

    One scan, two aggregation levels: first by ``(event, checked-in user)``,
    where the user is null for rows that are not check-ins, which deduplicates
    attendees and spreads a hot event over the shuffle by user; then by event,
    summing the partial counters and aggregating the now unique users.
    """
    keys = list(by) + ["target_id"]
    t = F.col("event_type")
    rows = df.where(F.col("target_id").isNotNull() & t.isin(list(EVENT_METRIC_TYPES)))
    attendee = F.when((t == ATTEND_TYPE) & F.col("user_id").isNotNull(), F.col("user_id"))
    pairs = rows.groupBy(*keys, attendee.alias("_user")).agg(
        _count_if(t == EVENT_VIEW_TYPE).alias("_views"), _count_if(t == RSVP_TYPE).alias("_rsvps"))
    return pairs.groupBy(*keys).agg(
        F.sum("_views").cast("long").alias("views"),
        F.sum("_rsvps").cast("long").alias("total_rsvps"), attendees)


def with_turnout(counts: DataFrame) -> DataFrame:
    """Add the turnout figures to views, RSVPs and the number of checked-in users."""
    attended, rsvps = F.col("actual_attended"), F.col("total_rsvps")
    turnout = guarded_ratio(attended, rsvps, 1, percent=True)
    return counts.withColumns({"attended": attended, "rsvp_to_attendance_ratio": guarded_ratio(rsvps, attended, 2),
                               "turnout_vs_rsvp_pct": turnout, "conversion_rate_pct": turnout})


def finalize_events(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turnout figures from an event summary with its list of attendees."""
    counted = summary.withColumn("actual_attended", F.size("attendee_user_ids").cast("long"))
    return with_turnout(counted).select(*by, *EVENT_COLUMNS)


def event_performance(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Event turnout rows for the given activity (already windowed)."""
    return finalize_events(accumulate_events(activity, by), by)


# ---------------------------------------------------------------- posts

def accumulate_posts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable post summary: views, likes and comment views."""
    keys = list(by) + ["target_id"]
    t = F.col("event_type")
    rows = df.where(F.col("target_id").isNotNull() & t.isin(list(POST_METRIC_TYPES)))
    return rows.groupBy(*keys).agg(_count_if(t == POST_VIEW_TYPE).alias("views"),
                                   _count_if(t == LIKE_TYPE).alias("likes"),
                                   _count_if(t == COMMENT_VIEW_TYPE).alias("comment_views"))


def finalize_posts(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Engagement rate from a post summary: (likes + comment views) / views."""
    rate = guarded_ratio(F.col("likes") + F.col("comment_views"), F.col("views"), 1, percent=True)
    return summary.withColumn("engagement_rate_pct", rate).select(*by, *POST_COLUMNS)


def post_performance(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Post engagement rows for the given activity (already windowed)."""
    return finalize_posts(accumulate_posts(activity, by), by)
