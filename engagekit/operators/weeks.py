"""Complete weeks and retention of weekly summaries.

A week is complete when the write log shows all three summaries written for
it; a write of zero rows counts.  The newest ``keep`` complete weeks are
active, older complete weeks are stale, and weeks missing a summary are
incomplete: kept, but never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import KEEP_WEEKS, SUMMARY_NAMES
from engagekit.operators.ranking import rank_rows


def week_status(writes: DataFrame, keep: int = KEEP_WEEKS,
                names: tuple[str, ...] = SUMMARY_NAMES) -> DataFrame:
    """One row per week of the write log: status, summaries written, last write."""
    per_week = writes.groupBy("week_key").agg(
        F.count_distinct(F.when(F.col("summary").isin(list(names)), F.col("summary"))).alias("summaries"),
        F.max("written_at").alias("last_written"))
    complete = per_week.where(F.col("summaries") == len(names)).select("week_key")
    ranked = rank_rows(complete, [F.col("week_key").desc()], "_pos")
    status = F.when(F.col("_pos").isNull(), F.lit("incomplete")).when(
        F.col("_pos") <= keep, F.lit("active")).otherwise(F.lit("stale"))
    out = per_week.join(ranked, "week_key", "left")
    return out.select("week_key", status.alias("status"),
                      F.col("summaries").cast("long").alias("summaries"), "last_written")


def complete_weeks(writes: DataFrame, names: tuple[str, ...] = SUMMARY_NAMES) -> DataFrame:
    """Week keys with every summary written at least once."""
    return (writes.where(F.col("summary").isin(list(names)))
                  .groupBy("week_key")
                  .agg(F.count_distinct("summary").alias("_n"))
                  .where(F.col("_n") == len(names))
                  .select("week_key"))


def active_weeks(writes: DataFrame, keep: int = KEEP_WEEKS) -> DataFrame:
    """The ``keep`` complete weeks with the greatest key (text order is time
    order for ``YYYY_wWW``).  At most ``keep`` rows."""
    return complete_weeks(writes).orderBy(F.col("week_key").desc()).limit(keep)


def stale_weeks(writes: DataFrame, keep: int = KEEP_WEEKS) -> DataFrame:
    """Complete weeks older than the active ones."""
    return complete_weeks(writes).join(active_weeks(writes, keep), "week_key", "left_anti")


def in_weeks(summary: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows of a summary whose week is in ``weeks`` (a semi-join on a handful
    of keys, which Spark broadcasts by size)."""
    return summary.join(weeks, "week_key", "left_semi")


def not_in_weeks(summary: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows of a summary whose week is not in ``weeks``."""
    return summary.join(weeks, "week_key", "left_anti")
