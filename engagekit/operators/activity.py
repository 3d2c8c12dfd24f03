"""Time selection over activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import DEFAULT_AS_OF, METRIC_DAYS, MILLIS_THRESHOLD, SECONDS_PER_DAY
from engagekit.functions.timecols import epoch_seconds, seconds_in, utc_timestamp


def with_seconds(df: DataFrame, name: str = "seconds") -> DataFrame:
    """Add normalized epoch seconds (seconds or milliseconds read row by row)."""
    return df.withColumn(name, epoch_seconds("server_timestamp"))


def normalized_times(df: DataFrame) -> DataFrame:
    """Each row's identity and time, with seconds and the UTC instant."""
    sec = epoch_seconds("server_timestamp")
    return df.select("source_file", "seq", "server_timestamp",
                     sec.alias("ts_seconds"), utc_timestamp(sec).alias("ts"))


def trailing(df: DataFrame, as_of: int = DEFAULT_AS_OF, days: int = METRIC_DAYS,
             until: int | None = None) -> DataFrame:
    """Rows whose normalized seconds are at least ``as_of - days*86400``.

    There is no upper bound unless ``until`` (exclusive) is given, so rows
    after the run instant count.  Null times never pass.  The predicate is on
    the stored column, so it reaches the Parquet scan.
    """
    cutoff = int(as_of) - int(days) * SECONDS_PER_DAY
    return df.where(seconds_in(cutoff, until))


def trailing_table_unit(df: DataFrame, as_of: int = DEFAULT_AS_OF,
                        days: int = METRIC_DAYS) -> DataFrame:
    """Trailing window with one time unit for the whole table.

    If the largest timestamp of the table exceeds the milliseconds threshold,
    every row is compared with the cutoff in milliseconds, so rows stored in
    seconds all fail.  The maximum is a one-row aggregate joined back to every
    row; it is a single value, so the join is a broadcast of one row.
    """
    cutoff = int(as_of) - int(days) * SECONDS_PER_DAY
    top = df.agg(F.max("server_timestamp").alias("_max_ts"))
    joined = df.crossJoin(F.broadcast(top))
    threshold = F.when(F.col("_max_ts") > MILLIS_THRESHOLD, F.lit(cutoff * 1000)).otherwise(F.lit(cutoff))
    return joined.where(F.col("server_timestamp") >= threshold).drop("_max_ts")
