"""Aggregates kept current by streams, without stream state.

Each micro-batch is reduced to *daily partials*: one row for each UTC day, activity
type, target and user, with the number of rows and the latest college year.  Partials
of all batches add up, whenever their rows happened and however late they came, so no
row is ever too late to count.  The functions below turn them into results on reading;
they add up partials of several batches themselves.
Distinct users stay rows, so no task holds all users of a busy event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.config import (ATTEND_TYPE, COMMENT_VIEW_TYPE, EVENT_METRIC_TYPES, EVENT_VIEW_TYPE, LIKE_TYPE,
                              POST_METRIC_TYPES, POST_TYPE, POST_VIEW_TYPE, RSVP_TYPE, SECONDS_PER_DAY)
from engagekit.functions.categories import category_of
from engagekit.functions.timecols import day_start, epoch_seconds, iso_week_key_of_date, utc_day, utc_timestamp
from engagekit.operators.metrics import finalize_posts, finalize_students, latest_year_key, with_turnout

PARTIAL_KEYS = ["day", "event_type", "target_id", "user_id"]
WINDOW_DAYS = 7


def daily_partials(activity: DataFrame) -> DataFrame:
    """Reduce activity rows to mergeable daily partials; rows without a time are left out."""
    sec = epoch_seconds("server_timestamp")
    rows = activity.where(F.col("server_timestamp").isNotNull()).withColumn("day", day_start(sec))
    return rows.groupBy(*PARTIAL_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max(latest_year_key(sec)).alias("year"))


def merged(partials: DataFrame) -> DataFrame:
    """Add up partials with the same keys, those of different batches for example."""
    return partials.groupBy(*PARTIAL_KEYS).agg(F.sum("n").alias("n"), F.max("year").alias("year"))


def _sum_of(event_type: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("event_type") == event_type, F.col("n"))), F.lit(0)).cast("long")


def _students(partials: DataFrame, period: str) -> DataFrame:
    attended = F.when(F.col("event_type") == ATTEND_TYPE, F.col("target_id"))
    return partials.where(F.col("user_id").isNotNull()).groupBy(period, "user_id").agg(
        F.max("year").alias("year"), F.collect_set(attended).alias("ids"),
        _sum_of(POST_TYPE).alias("post_count"), _sum_of(LIKE_TYPE).alias("like_count"))


def _in_windows(daily: DataFrame, first: int | Column = 0) -> DataFrame:
    """Copy rows of a day to the seven-day windows that contain it, from the one that starts ``first`` days before it."""
    back = F.explode(F.sequence(F.lit(first) if isinstance(first, int) else first, F.lit(WINDOW_DAYS - 1)))
    return daily.withColumn("back", back).withColumn("start", F.col("day") - F.col("back") * SECONDS_PER_DAY).drop("day")


def _first_as_last(*by: str) -> Column:
    """The first window, in days before a row's day, in which that is the last day of its ``by``.

    It is so in all earlier windows with this day too, so each window counts a ``by`` once.
    """
    gap = (F.lead("day").over(Window.partitionBy(*by).orderBy("day")) - F.col("day")) / SECONDS_PER_DAY
    return F.greatest(F.lit(0), (WINDOW_DAYS - gap).cast("int"))


def _window_times(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"window_start": utc_timestamp(F.col("start")),
                             "window_end": utc_timestamp(F.col("start") + WINDOW_DAYS * SECONDS_PER_DAY)})


def rolling_student_scores(partials: DataFrame) -> DataFrame:
    """Student scores per seven-day window sliding by one UTC day.

    A student's days are brought together once; each window is then made from the last of its days,
    which knows the six days before it.
    """
    days = _students(partials, "day").withColumn("year", F.col("year").getField("y"))
    week = Window.partitionBy("user_id").orderBy("day").rangeBetween(-(WINDOW_DAYS - 1) * SECONDS_PER_DAY, 0)
    recent = F.collect_list(F.struct("day", "year", "ids", "post_count", "like_count")).over(week)
    rows = days.select("user_id", "day", recent.alias("recent"), _first_as_last("user_id").alias("first"))
    windows = _in_windows(rows, F.col("first")).withColumn("held", F.filter("recent", lambda d: d["day"] >= F.col("start")))

    def total(field: str) -> Column:
        return F.aggregate(F.col("held")[field], F.lit(0).cast("long"), lambda a, b: a + b).alias(field)

    years = F.filter("held", lambda d: d["year"].isNotNull())
    latest = F.array_max(F.transform(years, lambda d: F.struct(d["day"], d["year"].alias("year"))))["year"]
    summary = windows.select("start", "user_id", latest.alias("college_year"),
                             F.array_distinct(F.flatten(F.col("held")["ids"])).alias("attended_event_ids"), total("post_count"), total("like_count"))
    out = finalize_students(_window_times(summary), by=["window_start", "window_end"])
    return out.select("window_start", "window_end", "user_id", "college_year", "attend_count",
                      "post_count", "like_count", "total_score")


def rolling_event_performance(partials: DataFrame) -> DataFrame:
    """Event turnout per seven-day window sliding by one UTC day."""
    rows = partials.where(F.col("target_id").isNotNull() & F.col("event_type").isin(list(EVENT_METRIC_TYPES)))
    attendee = F.when(F.col("event_type") == ATTEND_TYPE, F.col("user_id"))
    daily = rows.groupBy("day", "target_id", attendee.alias("attendee")).agg(
        _sum_of(EVENT_VIEW_TYPE).alias("views"), _sum_of(RSVP_TYPE).alias("total_rsvps"))
    people = _in_windows(daily.withColumn("first", _first_as_last("target_id", "attendee")))
    windows = people.groupBy("start", "target_id").agg(
        F.sum("views").alias("views"), F.sum("total_rsvps").alias("total_rsvps"),
        F.count(F.when(F.col("back") >= F.col("first"), F.col("attendee"))).alias("actual_attended"))
    return with_turnout(_window_times(windows)).select(
        "window_start", "window_end", "target_id", "views", "total_rsvps", "actual_attended",
        "rsvp_to_attendance_ratio", "turnout_vs_rsvp_pct")


def rolling_post_performance(partials: DataFrame) -> DataFrame:
    """Post engagement per seven-day window sliding by one UTC day."""
    rows = partials.where(F.col("target_id").isNotNull() & F.col("event_type").isin(list(POST_METRIC_TYPES)))
    daily = rows.groupBy("day", "target_id").agg(_sum_of(POST_VIEW_TYPE).alias("views"), _sum_of(LIKE_TYPE).alias("likes"),
                                                 _sum_of(COMMENT_VIEW_TYPE).alias("comment_views"))
    windows = _in_windows(daily).groupBy("start", "target_id").agg(
        *(F.sum(c).alias(c) for c in ("views", "likes", "comment_views")))
    return finalize_posts(_window_times(windows), by=["window_start", "window_end"])


def weekly_student_summary(partials: DataFrame) -> DataFrame:
    """The mergeable student summary per ISO week (Monday to Monday)."""
    weeks = partials.withColumn("week_key", iso_week_key_of_date(utc_day(F.col("day"))))
    return _students(weeks, "week_key").select(
        "week_key", "user_id", F.col("year").getField("y").alias("college_year"),
        F.array_sort("ids").alias("attended_event_ids"), "post_count", "like_count")


def daily_category_counts(partials: DataFrame) -> DataFrame:
    """Rows and exact distinct users per UTC day and category."""
    people = partials.groupBy("day", category_of("event_type").alias("category"), "user_id").agg(F.sum("n").alias("n"))
    return people.groupBy(utc_day(F.col("day")).alias("day"), "category").agg(
        F.sum("n").alias("rows"), F.count("user_id").alias("users"))
