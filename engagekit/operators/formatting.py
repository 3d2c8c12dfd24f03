"""Executive summary tables: ranked rows as printable text cells.

Numbers are formatted first (commas for counts, one decimal and '%' for a
rate that is already rounded half to even), then every cell is restricted to
Latin-1 and shortened to fit its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.text import percent_cell, printable_cell, whole_number_cell


def _text(c):
    return F.coalesce(c.cast("string"), F.lit("N/A"))


def students_table(top: DataFrame) -> DataFrame:
    """Rank, user id, year, events attended and score of the top students."""
    return top.select(
        F.col("rank").alias("position"),
        printable_cell(F.col("rank").cast("string")).alias("rank_cell"),
        printable_cell(_text(F.col("user_id"))).alias("user_cell"),
        printable_cell(_text(F.col("college_year"))).alias("year_cell"),
        printable_cell(whole_number_cell(F.col("attend_count"))).alias("attended_cell"),
        printable_cell(whole_number_cell(F.col("total_score"))).alias("score_cell"))


def events_table(top: DataFrame) -> DataFrame:
    """Event id, views, RSVPs, attendees and turnout of the top events."""
    return top.select(
        F.col("rank").alias("position"),
        printable_cell(_text(F.col("target_id"))).alias("event_cell"),
        printable_cell(whole_number_cell(F.col("views"))).alias("views_cell"),
        printable_cell(whole_number_cell(F.col("total_rsvps"))).alias("rsvps_cell"),
        printable_cell(whole_number_cell(F.col("actual_attended"))).alias("attended_cell"),
        printable_cell(percent_cell(F.col("turnout_vs_rsvp_pct"))).alias("turnout_cell"))


def posts_table(top: DataFrame) -> DataFrame:
    """Post id, views, likes, comment views and engagement of the top posts."""
    return top.select(
        F.col("rank").alias("position"),
        printable_cell(_text(F.col("target_id"))).alias("post_cell"),
        printable_cell(whole_number_cell(F.col("views"))).alias("views_cell"),
        printable_cell(whole_number_cell(F.col("likes"))).alias("likes_cell"),
        printable_cell(whole_number_cell(F.col("comment_views"))).alias("comments_cell"),
        printable_cell(percent_cell(F.col("engagement_rate_pct"))).alias("engagement_cell"))
