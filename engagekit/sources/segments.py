"""Segment object names and the look-back pruning of a run.

Segments are named ``segment_<epoch>_<writer>.log.gz``; the epoch is the text
after the first ``_`` up to the next ``_`` or ``.``.  A run reads segment
objects whose epoch is inside the look-back, and also those whose epoch does
not parse.  Pruning works on names alone, so a pruned object is never opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import DEFAULT_AS_OF, LOOKBACK_DAYS, SECONDS_PER_DAY

SEGMENT_PREFIX = "segment_"
SEGMENT_SUFFIX = ".gz"


def name_epoch(name: str | Column = "file_name") -> Column:
    """The epoch in a segment name, or null when it is not all digits."""
    n = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(n, r"^[^_]*_([^_.]*)", 1)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def is_segment_name(name: str | Column = "file_name") -> Column:
    """Segment objects start with 'segment_' and end with '.gz' (case-sensitive)."""
    n = F.col(name) if isinstance(name, str) else name
    return n.startswith(SEGMENT_PREFIX) & n.endswith(SEGMENT_SUFFIX)


def lookback_cutoff(as_of: int = DEFAULT_AS_OF, lookback_days: int = LOOKBACK_DAYS) -> int:
    return int(as_of) - int(lookback_days) * SECONDS_PER_DAY


def in_lookback(as_of: int = DEFAULT_AS_OF, lookback_days: int = LOOKBACK_DAYS,
                name: str | Column = "file_name") -> Column:
    """Name epoch at least the cutoff, or unparsable (such objects are read)."""
    epoch = name_epoch(name)
    return epoch.isNull() | (epoch >= lookback_cutoff(as_of, lookback_days))


def objects_to_read(listing: DataFrame, as_of: int = DEFAULT_AS_OF,
                    lookback_days: int | None = LOOKBACK_DAYS) -> DataFrame:
    """Listed objects a run reads: segment names inside the look-back.

    ``lookback_days=None`` reads every segment (incremental ingest checks no
    age: each object is read once when it arrives).
    """
    cond = is_segment_name("file_name")
    if lookback_days is not None:
        cond = cond & in_lookback(as_of, lookback_days)
    return listing.where(cond).select("file_name", name_epoch("file_name").alias("name_epoch"))


def object_status(name: str | Column, as_of: int, lookback_days: int) -> Column:
    """'ignored' for non-segment names, 'pruned' outside the look-back, else null."""
    return (F.when(~is_segment_name(name), F.lit("ignored"))
             .when(~in_lookback(as_of, lookback_days, name), F.lit("pruned")))


def list_objects(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the objects under ``path``: name, size and modification time.

    Uses the binary-file source with only metadata columns selected, so no
    object content is read.  Spark's file sources skip zero-byte files, so
    empty objects are not listed; they hold no lines.  Where an inventory of
    the bucket is kept as a table, pass that table as the listing instead.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("created_at"))
