"""Ranking and top-N without funnelling rows into one task.

A rank over a whole table needs a global order.  ``rank_rows`` sorts with a
range-partitioned shuffle, numbers rows inside each sorted partition, adds the
row count of all earlier partitions, and never gathers the table in one
place.  Only the per-partition counts (one row per partition) are brought
together, and they are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition in bits 33+


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order``, which must be total
    (end with a unique key) for the ranks to be reproducible.

    The sorted, numbered rows are checkpointed to the session's checkpoint
    folder, so the partition counts and the rows they offset come from the
    same materialized sort even if executors are lost.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = numbered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid"), _PART_BITS)
    ranked = numbered.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    ranked = ranked.withColumn(rank_col, (F.col("_off") + pos + 1).cast("long"))
    return ranked.drop("_mid", "_pid", "_off")


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a top-k (each task keeps ``n`` rows), and
    numbering the at most ``n`` survivors needs no further shuffle of data.
    """
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
