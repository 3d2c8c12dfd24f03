"""Visits: runs of a user's activity without a long silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.config import SECONDS_PER_DAY, VISIT_GAP
from engagekit.functions.timecols import epoch_seconds, utc_timestamp


def _joined_up(runs: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join runs (first, last, actions) of the same keys that are at most ``gap`` seconds apart."""
    in_time = Window.partitionBy(*keys).orderBy("first")
    starts = F.col("first") - F.lag("last").over(in_time) > gap
    numbered = runs.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "visit", F.sum("starts").over(in_time))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")).drop("visit")


def user_visits(activity: DataFrame, gap: int = VISIT_GAP, slice_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Split each user's activity into visits; a new one begins after more than ``gap`` seconds of silence.

    Rows of one second count together.  Visits are first found within slices of time, which spread a
    very active account over tasks, and then joined across slices.  That second step sorts only
    visits, of which a slice has at most its length divided by the gap.
    """
    rows = activity.where(F.col("user_id").isNotNull() & F.col("server_timestamp").isNotNull())
    second = epoch_seconds("server_timestamp")
    seconds = rows.groupBy("user_id", second.alias("first")).agg(F.count("*").alias("actions")).withColumns(
        {"last": F.col("first"), "slice": F.floor(F.col("first") / slice_seconds)})
    visits = _joined_up(_joined_up(seconds, ["user_id", "slice"], gap), ["user_id"], gap)
    return visits.select("user_id", utc_timestamp(F.col("first")).alias("started_at"), utc_timestamp(F.col("last")).alias("ended_at"),
                         (F.col("last") - F.col("first")).alias("duration_seconds"), "actions")
