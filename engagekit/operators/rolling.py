"""Leaderboards over windows that slide by one UTC day, and replayed snapshots.

A row lies in seven seven-day windows.  Rather than copying every activity
row seven times, rows are first reduced to one mergeable partial per user and
UTC day; only those partials are fanned out to the windows that contain their
day and merged again.  The partial keeps the latest-year key (seconds, file,
line, value), so the merged year is the same as over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import ATTEND_TYPE, LIKE_TYPE, POST_TYPE, SECONDS_PER_DAY
from engagekit.functions.timecols import day_start, epoch_seconds, utc_timestamp
from engagekit.operators.metrics import finalize_students, latest_year_key


def daily_student_partials(activity: DataFrame) -> DataFrame:
    """One mergeable row per (UTC day start, user): latest-year key, attended
    ids, started posts and likes."""
    sec = epoch_seconds("server_timestamp")
    t = F.col("event_type")
    rows = activity.where(F.col("user_id").isNotNull() & F.col("server_timestamp").isNotNull())
    attended = F.when((t == ATTEND_TYPE) & F.col("target_id").isNotNull(), F.col("target_id"))
    return rows.groupBy(day_start(sec).alias("day"), "user_id").agg(
        F.max(latest_year_key(sec)).alias("_year"),
        F.collect_set(attended).alias("_ids"),
        F.count_if(t == POST_TYPE).cast("long").alias("post_count"),
        F.count_if(t == LIKE_TYPE).cast("long").alias("like_count"))


def rolling_student_scores(activity: DataFrame, days: int = 7) -> DataFrame:
    """Student scores for every window ``[e - days, e)`` ending at a UTC midnight.

    One row per window end and user with any row in the window.
    """
    partials = daily_student_partials(activity)
    fanned = partials.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(int(days)))))
    fanned = fanned.withColumn("_end", F.col("day") + F.col("_k") * F.lit(SECONDS_PER_DAY))
    merged = fanned.groupBy("_end", "user_id").agg(
        F.max("_year").getField("y").alias("college_year"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("attended_event_ids"),
        F.sum("post_count").cast("long").alias("post_count"),
        F.sum("like_count").cast("long").alias("like_count"))
    merged = merged.withColumn("window_end", utc_timestamp(F.col("_end")))
    out = finalize_students(merged, by=["window_end"])
    return out.select("window_end", "user_id", "college_year", "attend_count", "post_count",
                      "like_count", "total_score")
