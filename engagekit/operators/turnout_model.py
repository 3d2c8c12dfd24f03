"""Forecast of event turnout from views, RSVPs and earlier turnouts.

A linear model of logarithms with a small penalty, fitted by least squares.  All it needs from the
data are sums of products, which add up over rows and weeks, so the data is read once and the
model of every week follows from the sums of the weeks before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["one", "log_views", "log_rsvps", "known", "log_before"]
PENALTY = 1.0


def with_features(events: DataFrame) -> DataFrame:
    """Weekly event summaries with their turnout and what a forecast may use.

    ``known`` says whether the event had earlier weeks and ``log_before`` is the mean of its turnouts then.
    """
    attended = F.size(F.array_distinct(F.filter("attendee_user_ids", lambda u: u.isNotNull()))).cast("long")
    numbered = events.select("week_key", "target_id", "views", "total_rsvps", attended.alias("actual_attended"))
    weeks = numbered.select("week_key").distinct()  # one row for each week
    position = weeks.withColumn("week", F.row_number().over(Window.orderBy("week_key")))
    before = Window.partitionBy("target_id").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    mean = F.avg(F.log1p("actual_attended")).over(before)
    return numbered.join(F.broadcast(position), "week_key").withColumns({
        "one": F.lit(1.0), "log_views": F.log1p("views"), "log_rsvps": F.log1p("total_rsvps"),
        "known": F.when(mean.isNotNull(), 1.0).otherwise(0.0), "log_before": F.coalesce(mean, F.lit(0.0)),
        "outcome": F.log1p("actual_attended")})


def fit_by_week(rows: DataFrame) -> list[tuple[int, list[float]]]:
    """For every week but the first, the coefficients fitted on all weeks before it."""
    terms = [*FEATURES, "outcome"]
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(terms) for b in terms[i:]]
    sums = sorted(rows.groupBy("week").agg(*products).collect())  # one row for each week
    upper = np.triu_indices(len(terms))
    total, models = np.zeros((len(terms), len(terms))), []
    for week, following in zip(sums, sums[1:]):
        total[upper] += week[1:]
        whole = total + np.triu(total, 1).T
        penalty = PENALTY * np.diag([0.0] + [1.0] * (len(FEATURES) - 1))
        models.append((following[0], np.linalg.solve(whole[:-1, :-1] + penalty, whole[:-1, -1]).tolist()))
    return models


def forecast_turnout(events: DataFrame) -> DataFrame:
    """Turnout and forecast of every event and week but those of the first week."""
    rows = with_features(events)
    models = rows.sparkSession.createDataFrame(fit_by_week(rows), "week int, weights array<double>")
    guess = sum((F.col(name) * F.col("weights")[i] for i, name in enumerate(FEATURES)), F.lit(0.0))
    most = F.lit(30.0)  # keeps the exponential finite
    return rows.join(F.broadcast(models), "week").select(
        "week_key", "target_id", "total_rsvps", "actual_attended",
        F.expm1(F.greatest(F.lit(0.0), F.least(guess, most))).alias("predicted_attended"))
