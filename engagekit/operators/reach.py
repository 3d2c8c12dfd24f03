"""How far the posts of each student reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.config import COMMENT_VIEW_TYPE, LIKE_TYPE, POST_METRIC_TYPES, POST_TYPE, POST_VIEW_TYPE
from engagekit.functions.timecols import epoch_seconds

COUNTERS = {"views": POST_VIEW_TYPE, "likes": LIKE_TYPE, "comment_views": COMMENT_VIEW_TYPE}


def post_authors(activity: DataFrame) -> DataFrame:
    """The user who first started each post: target_id, author."""
    started = activity.where((F.col("event_type") == POST_TYPE) & F.col("server_timestamp").isNotNull()
                             & F.col("target_id").isNotNull() & F.col("user_id").isNotNull())
    first = F.min(F.struct(epoch_seconds("server_timestamp"), "source_file", "seq", "user_id"))
    return started.groupBy("target_id").agg(first["user_id"].alias("author"))


def author_reach(activity: DataFrame) -> DataFrame:
    """Per author the number of posts, what others did on them, and how many people that was.

    Reactions are first added up by post and user, which spreads a viral post over the
    shuffle and leaves one row for each of its readers to join.
    """
    kind = F.col("event_type")
    reactions = activity.where(kind.isin(*POST_METRIC_TYPES) & F.col("server_timestamp").isNotNull() & F.col("target_id").isNotNull())
    by_reader = reactions.groupBy("target_id", "user_id").agg(*(F.count_if(kind == t).alias(c) for c, t in COUNTERS.items()))
    authors = post_authors(activity)
    others = by_reader.join(authors, "target_id").where(~F.col("user_id").eqNullSafe(F.col("author")))
    people = others.groupBy("author", "user_id").agg(*(F.sum(c).alias(c) for c in COUNTERS))
    drawn = people.groupBy("author").agg(*(F.sum(c).alias(c) for c in COUNTERS), F.count("user_id").alias("people"))
    posts = authors.groupBy("author").agg(F.count("*").alias("posts"))
    return posts.join(drawn, "author", "left").fillna(0).select(F.col("author").alias("user_id"), "posts", *COUNTERS, "people")
