"""Display names, event names and post snippets from dimension tables.

Dimensions are first reduced to one row per id, so a join can never multiply
report rows.  The joins are plain left joins: Spark broadcasts a dimension
when its size estimate allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import SNIPPET_CHARS, UNKNOWN_EVENT_NAME, UNKNOWN_POST_SNIPPET
from engagekit.functions.text import short_id, snippet, strip_edges


def dedup_users(users: DataFrame) -> DataFrame:
    """One row per user id with its row count and one row's name pair.

    The pair is the greatest ``(first, last)`` (nulls read as empty first), so
    a named row is preferred over an unnamed copy, and both names come from
    the same row.
    """
    pick = F.max(F.struct(F.coalesce("first_name", F.lit("")).alias("a"),
                          F.coalesce("last_name", F.lit("")).alias("b"),
                          F.col("first_name").alias("f"), F.col("last_name").alias("l")))
    out = users.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), pick.alias("_p"))
    return out.select("id", "copies", F.col("_p.f").alias("first_name"), F.col("_p.l").alias("last_name"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id; a non-null name is preferred."""
    return events.groupBy("id").agg(F.max("name").alias("name"), F.count(F.lit(1)).alias("_rows"))


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One row per post id; a non-null content is preferred."""
    return posts.groupBy("id").agg(F.max("content").alias("content"), F.count(F.lit(1)).alias("_rows"))


def with_display_name(df: DataFrame, users: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Add ``matched`` and ``display_name`` for the user id in ``id_col``.

    Matched: ``first + ' ' + last`` (null read as empty) stripped at both
    ends, then `` (<first 8 id chars>)``.  Unmatched: ``User (<8 chars>)``.
    """
    dim = dedup_users(users).select(F.col("id").alias("_uid"), F.col("first_name").alias("_first"),
                                    F.col("last_name").alias("_last"))
    joined = df.join(dim, F.col(id_col) == F.col("_uid"), "left")
    sid = short_id(F.col(id_col))
    name = strip_edges(F.concat(F.coalesce("_first", F.lit("")), F.lit(" "), F.coalesce("_last", F.lit(""))))
    matched = F.col("_uid").isNotNull()
    label = F.when(matched, F.concat(name, F.lit(" ("), sid, F.lit(")"))).otherwise(
        F.concat(F.lit("User ("), sid, F.lit(")")))
    return joined.withColumn("matched", matched).withColumn("display_name", label).drop("_uid", "_first", "_last")


def with_event_name(df: DataFrame, events: DataFrame, id_col: str = "target_id") -> DataFrame:
    """Add ``matched`` and ``name``: the event's name, 'Unknown Event' when
    null, ``Event (<8 chars>)`` when the id is unknown."""
    dim = dedup_events(events).select(F.col("id").alias("_eid"), F.col("name").alias("_name"))
    joined = df.join(dim, F.col(id_col) == F.col("_eid"), "left")
    matched = F.col("_eid").isNotNull()
    label = F.when(matched, F.coalesce("_name", F.lit(UNKNOWN_EVENT_NAME))).otherwise(
        F.concat(F.lit("Event ("), short_id(F.col(id_col)), F.lit(")")))
    return joined.withColumn("matched", matched).withColumn("name", label).drop("_eid", "_name")


def with_snippet(df: DataFrame, posts: DataFrame, id_col: str = "target_id",
                 limit: int = SNIPPET_CHARS) -> DataFrame:
    """Add ``matched`` and ``content_snippet``: content cut at ``limit``
    characters plus '...', 'Post' when null, ``Post (<8 chars>)`` when the id
    is unknown."""
    # One character more than is shown tells whether a text goes on.
    short = posts.select("id", F.left("content", F.lit(limit + 1)).alias("content"))
    dim = dedup_posts(short).select(F.col("id").alias("_pid"), F.col("content").alias("_content"))
    joined = df.join(dim, F.col(id_col) == F.col("_pid"), "left")
    matched = F.col("_pid").isNotNull()
    text = F.when(F.col("_content").isNull(), F.lit(UNKNOWN_POST_SNIPPET)).otherwise(
        snippet(F.col("_content"), limit))
    label = F.when(matched, text).otherwise(F.concat(F.lit("Post ("), short_id(F.col(id_col)), F.lit(")")))
    return joined.withColumn("matched", matched).withColumn("content_snippet", label).drop("_pid", "_content")


def referenced(dim: DataFrame, keys: DataFrame, key_col: str, dim_key: str = "id") -> DataFrame:
    """Dimension rows whose id occurs in ``keys[key_col]``, repeats kept.

    A left semi-join: only the ids the report needs are read from the
    dimension, and no dimension row is duplicated.
    """
    wanted = keys.select(F.col(key_col).alias(dim_key)).where(F.col(dim_key).isNotNull())
    return dim.join(wanted, dim_key, "left_semi")
