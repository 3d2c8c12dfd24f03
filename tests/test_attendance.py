"""Overlaps, visits and forecasts on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.functions.text import number_cell
from engagekit.operators.overlap import recommend_events, related_events
from engagekit.operators.sessions import user_visits
from engagekit.operators.turnout_model import forecast_turnout
from tests.compare import data_root, spark_rows
from tests.rows import activity, most_rows


def test_long_lists_are_paired_in_parts(spark):
    rng = random.Random(2)
    rows = [("w1", f"u{i}", rng.sample([f"e{j:02}" for j in range(40)], rng.choice([1, 2, 30])) + [None]) for i in range(60)]
    table = spark.createDataFrame(rows, "week_key string, user_id string, attended_event_ids array<string>")
    whole = spark_rows(related_events(table))
    assert spark_rows(related_events(table, part=3)) == whole and len(whole) > 300


def _plain_recommendations(rows, current, most):
    past = {}
    for _, user, events in rows:
        past.setdefault(user, set()).update(e for e in events if e)
    who = {e: {u for u in past if e in past[u]} for e in set().union(*past.values())}
    found = []
    for user, events in past.items():
        scores = {c: sum(len(who[c] & who[e]) * 1000000 // len(who[c] | who[e]) for e in events) for c in current if c in who and c not in events}
        best = sorted((-s, c) for c, s in scores.items() if s)[:most]
        found += [(user, i + 1, c, -s) for i, (s, c) in enumerate(best)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("busy", [8, 1000])
def test_recommendations_with_busy_events_equal_plain_sums(spark, busy):
    rng = random.Random(4)
    names = [f"e{i:02}" for i in range(40)]
    rows = [(w, f"u{i}", rng.sample(names, rng.choice([0, 1, 2])) + [e for e, p in (("big", .6), ("fair", .3)) if rng.random() < p] + [None])
            for i in range(150) for w in ("w1", "w2")]
    current = names[::2] + ["big", "unseen"]
    table = spark.createDataFrame(rows, "week_key string, user_id string, attended_event_ids array<string>")
    events = spark.createDataFrame([(e,) for e in current * 2], "target_id string")
    assert spark_rows(recommend_events(table, events, most=3, busy=busy)) == _plain_recommendations(rows, current, 3)


def test_a_busy_event_is_not_scored_for_each_of_its_students(spark):
    rows = [("w1", f"u{i}", ["big", f"e{i:03}"]) for i in range(450)]
    table = spark.createDataFrame(rows, "week_key string, user_id string, attended_event_ids array<string>")
    found = recommend_events(table, table.select(F.get("attended_event_ids", 1).alias("target_id")))
    assert len(found.collect()) == 4500
    assert most_rows(found) < 450 * 30


def test_visits_do_not_depend_on_slices_or_row_order(spark):
    rng = random.Random(3)
    times = [1704067200 + t for t in (0, 1800, 3601, 86399, 86400, 86400 + 1800)] + [1704067200 + rng.randrange(400000) for _ in range(500)]
    rows = [(t * (1000 if i % 7 == 0 else 1), "like", "p", "u1", None) for i, t in enumerate(times)] + [(times[0], "like", "p", "u2", None)] * 3
    table = activity(spark, rows)
    whole = spark_rows(user_visits(table))
    assert sum(r[-1] for r in whole) == len(rows)
    for size in (1, 777, 10 ** 9):
        assert spark_rows(user_visits(table.orderBy(F.rand(size)), slice_seconds=size)) == whole
    starts = sorted(times)
    expected = 1 + sum(b - a > 1800 for a, b in zip(starts, starts[1:]))
    assert sum(r[0] == "u1" for r in whole) == expected


def test_forecast_ignores_later_weeks_and_beats_the_median(spark):
    events = spark.read.parquet(f"{data_root('sf0.1')}/week_events.parquet")
    found = forecast_turnout(events).toPandas()
    changed = events.withColumn("attendee_user_ids", F.when(F.col("week_key") < "2024_w03", F.col("attendee_user_ids")).otherwise(F.array()))
    again = forecast_turnout(changed).where("week_key <= '2024_w03'").toPandas()
    early = found[found.week_key <= "2024_w03"]
    keys = ["week_key", "target_id"]
    assert np.allclose(early.sort_values(keys).predicted_attended, again.sort_values(keys).predicted_attended)
    people = F.size(F.array_distinct(F.filter("attendee_user_ids", lambda u: u.isNotNull())))
    real = events.select("week_key", people.alias("n")).toPandas()
    guess = found.week_key.map(lambda w: real[real.week_key < w].n.median())
    error = [np.abs(np.log1p(g) - np.log1p(found.actual_attended)).mean() for g in (found.predicted_attended, guess)]
    assert error[0] <= 0.8 * error[1]


@pytest.mark.parametrize("number, text", [(None, "N/A"), (3.0, "3"), (2.999, "3.00"), (1234.5, "1,234.50"), (1234567.0, "1,234,567"),
                                          (0.125, "0.12"), (0.375, "0.38"), (2.675, "2.67")])
def test_number_cells(spark, number, text):
    assert spark.createDataFrame([(number,)], "x double").select(number_cell(F.col("x"))).first()[0] == text
