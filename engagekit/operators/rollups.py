"""Merging weekly summaries into multi-week tables.

Counters are summed, id sets are unioned and every derived figure is computed
again from the merged values, so distinct counts are never summed and rates
never averaged.  A merge of merges gives the same rows: the student merge
keeps the week its year came from in ``week_key``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import UNKNOWN_YEAR
from engagekit.operators.metrics import (finalize_events,
                                         finalize_posts, finalize_students)

log = logging.getLogger(__name__)

STUDENT_INPUT = ("user_id", "college_year", "attended_event_ids", "post_count", "like_count")
EVENT_INPUT = ("target_id", "views", "total_rsvps", "attendee_user_ids")
POST_INPUT = ("target_id", "views", "likes", "comment_views")


def usable_summaries(summaries: Iterable[DataFrame | None], required: Sequence[str]) -> list[DataFrame]:
    """Drop inputs that are missing or lack a required column.

    The check reads only the schema, so it starts no job.  Empty inputs need
    no special case: they add no rows to the union.
    """
    keep = []
    for df in summaries:
        if df is None:
            continue
        missing = [c for c in required if c not in df.columns]
        if missing:
            log.warning("skipping a summary without columns %s", missing)
            continue
        keep.append(df)
    return keep


def union_summaries(summaries: Iterable[DataFrame | None], required: Sequence[str],
                    extra: Sequence[str] = ("week_key",)) -> DataFrame | None:
    """Union the usable summaries on the required columns (and ``week_key``)."""
    dfs = usable_summaries(summaries, required)
    if not dfs:
        return None
    cols = list(required)
    out = None
    for df in dfs:
        sel = [F.col(c) for c in cols] + [
            (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in extra]
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out


def merge_students(weeks: DataFrame) -> DataFrame:
    """Merge student summaries into one mergeable row per user.

    ``college_year`` is the non-null value of the greatest ``week_key`` that
    has one; ``week_key`` becomes that week (null when no week has a year).
    Each student's attended set is bounded by the number of events, so the
    lists are unioned inside one aggregate.
    """
    yr = F.col("college_year")
    latest = F.max(F.when(yr.isNotNull(), F.struct(F.col("week_key").alias("w"), yr.alias("y"))))
    merged = weeks.groupBy("user_id").agg(
        latest.alias("_latest"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("attended_event_ids"))))
                     ).alias("attended_event_ids"),
        F.sum("post_count").cast("long").alias("post_count"),
        F.sum("like_count").cast("long").alias("like_count"))
    return merged.select(F.col("_latest.w").alias("week_key"), "user_id",
                         F.col("_latest.y").alias("college_year"),
                         "attended_event_ids", "post_count", "like_count")


def student_rollup(*summaries: DataFrame | None) -> DataFrame | None:
    """Multi-week student leaderboard from weekly student summaries."""
    weeks = union_summaries(summaries, STUDENT_INPUT)
    if weeks is None:
        return None
    return finalize_students(merge_students(weeks))


def student_rollup_year_filled(weeks: DataFrame) -> DataFrame:
    """Year-filled merge: a missing year is read as the unknown year first,
    so the newest week's value wins even when it is unknown."""
    filled = weeks.withColumn("college_year", F.coalesce("college_year", F.lit(UNKNOWN_YEAR)))
    latest = F.max(F.struct(F.col("week_key").alias("w"), F.col("college_year").alias("y")))
    merged = filled.groupBy("user_id").agg(
        latest.getField("y").alias("college_year"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("attended_event_ids"))))
                     ).alias("attended_event_ids"),
        F.sum("post_count").cast("long").alias("post_count"),
        F.sum("like_count").cast("long").alias("like_count"))
    out = finalize_students(merged)
    return out.select("user_id", "college_year", "attend_count", "attended_event_ids",
                      "post_count", "like_count", "total_score")


def merge_events(weeks: DataFrame) -> DataFrame:
    """Merge event summaries: summed counters and the union of attendees.

    One scan, two aggregation levels.  Each weekly list is exploded; the
    week's counters ride on its first element (or on the single null row of
    an empty list), so they are counted once.  The first level groups by
    ``(event, user)``, which deduplicates attendees and spreads a
    campus-wide event over the shuffle; the second sums the counters and
    gathers the now unique users of each event.
    """
    exploded = weeks.select("target_id", "views", "total_rsvps",
                            F.posexplode_outer("attendee_user_ids").alias("_pos", "_user"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    pairs = exploded.groupBy("target_id", "_user").agg(
        F.sum(F.when(first, F.col("views")).otherwise(F.lit(0))).alias("_views"),
        F.sum(F.when(first, F.col("total_rsvps")).otherwise(F.lit(0))).alias("_rsvps"))
    return pairs.groupBy("target_id").agg(
        F.sum("_views").cast("long").alias("views"),
        F.sum("_rsvps").cast("long").alias("total_rsvps"),
        F.array_sort(F.collect_list("_user")).alias("attendee_user_ids"))


def event_rollup(*summaries: DataFrame | None) -> DataFrame | None:
    """Multi-week event turnout from weekly event summaries."""
    weeks = union_summaries(summaries, EVENT_INPUT)
    if weeks is None:
        return None
    return finalize_events(merge_events(weeks))


def merge_posts(weeks: DataFrame) -> DataFrame:
    """Merge post summaries by summing their counters."""
    return weeks.groupBy("target_id").agg(F.sum("views").cast("long").alias("views"),
                                          F.sum("likes").cast("long").alias("likes"),
                                          F.sum("comment_views").cast("long").alias("comment_views"))


def post_rollup(*summaries: DataFrame | None) -> DataFrame | None:
    """Multi-week post engagement from weekly post summaries."""
    weeks = union_summaries(summaries, POST_INPUT)
    if weeks is None:
        return None
    return finalize_posts(merge_posts(weeks))


def _exploded_weeks(weeks: DataFrame) -> DataFrame:
    """One row per attendee of each weekly row (one null row for an empty
    list), with ``_first`` marking the row that carries the week's counters."""
    exploded = weeks.select("target_id", "views", "total_rsvps",
                            F.posexplode_outer("attendee_user_ids").alias("_pos", "_user"))
    return exploded.withColumn("_first", F.col("_pos").isNull() | (F.col("_pos") == 0))


def event_attendance_counts(weeks: DataFrame) -> DataFrame:
    """Exact multi-week attendance per event without building attendee lists.

    One scan, two aggregation levels: by ``(event, user)``, then per event a
    count of the distinct users.  No list of users is ever held for one
    event, so the largest event costs no more memory than any other.
    """
    first = F.col("_first")
    pairs = _exploded_weeks(weeks).groupBy("target_id", "_user").agg(
        F.count_if(first).alias("_weeks"),
        F.sum(F.when(first, F.col("views")).otherwise(F.lit(0))).alias("_views"),
        F.sum(F.when(first, F.col("total_rsvps")).otherwise(F.lit(0))).alias("_rsvps"))
    return pairs.groupBy("target_id").agg(
        F.sum("_weeks").cast("long").alias("weeks"),
        F.sum("_views").cast("long").alias("views"),
        F.sum("_rsvps").cast("long").alias("total_rsvps"),
        F.count("_user").cast("long").alias("actual_attended"))


def approx_event_attendance(weeks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate multi-week distinct attendees per event with HyperLogLog++.

    One scan and one aggregate: the sketch has a fixed size per event
    whatever the event's size, merges partially on the map side, and its
    result does not depend on row or week order.
    """
    return _exploded_weeks(weeks).groupBy("target_id").agg(
        F.count_if(F.col("_first")).cast("long").alias("exact_weeks"),
        F.approx_count_distinct("_user", rsd).cast("double").alias("approx_attended"))
