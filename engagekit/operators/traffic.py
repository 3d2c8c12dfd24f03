"""Traffic counts: rows per type and category, daily users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.categories import category_of
from engagekit.functions.timecols import epoch_seconds, utc_day


def route_counts(activity: DataFrame) -> DataFrame:
    """Rows per exact activity type and its category (the categories
    partition the input: the counts add up to the table's row count)."""
    counts = activity.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("event_type", category_of("event_type").alias("category"), "rows")


def with_category(activity: DataFrame) -> DataFrame:
    """Add the routing category of each row."""
    return activity.withColumn("category", category_of("event_type"))


def category_view(activity: DataFrame, category: str) -> DataFrame:
    """The rows of one category, as a filtered view of the activity."""
    return activity.where(category_of("event_type") == F.lit(category))


def _daily(activity: DataFrame) -> DataFrame:
    sec = epoch_seconds("server_timestamp")
    return activity.where(F.col("server_timestamp").isNotNull()).select(
        utc_day(sec).alias("day"), "event_type", "user_id")


def category_daily_counts(activity: DataFrame) -> DataFrame:
    """Rows and exact distinct users per UTC day and category."""
    daily = _daily(activity).withColumn("category", category_of("event_type"))
    return daily.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").cast("long").alias("users"))


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct users per UTC day."""
    return _daily(activity).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
