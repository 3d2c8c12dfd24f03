"""Properties: rounding, exact merges of disjoint weeks, partition
independence and category partitioning."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from engagekit.functions.numeric import guarded_ratio
from engagekit.operators import rollups
from engagekit.operators.metrics import accumulate_events, finalize_events, finalize_posts, accumulate_posts
from engagekit.operators.traffic import route_counts
from engagekit.plans.summaries import calendar_events, calendar_posts
from tests.rows import activity

TYPES = ["view_event", "rsvp_success", "qr_scan_success", "view_post", "like", "view_comments", "Like", "unlike"]
row = st.tuples(st.integers(1704067200, 1706659200), st.sampled_from(TYPES),
                st.sampled_from(["E1", "E2", "P1", None]), st.sampled_from(["A", "B", "C", None]),
                st.sampled_from(["Junior", None]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=60))
@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
def test_rounding_is_half_even_on_the_double(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(guarded_ratio(F.col("n"), F.col("d"), 1, percent=True)).collect()]
    want = []
    for n, d in pairs:
        x = n / d * 100 * 10
        want.append(float(decimal.Decimal(x).to_integral_value(decimal.ROUND_HALF_EVEN)) / 10)
    assert got == want


@given(st.lists(row, min_size=1, max_size=40))
@SETTINGS
def test_merging_disjoint_weeks_equals_aggregating_rows(spark, rows):
    df = activity(spark, rows)
    direct_e = sorted(finalize_events(accumulate_events(df)).collect())
    merged_e = sorted(finalize_events(rollups.merge_events(calendar_events(df))).collect())
    assert direct_e == merged_e
    direct_p = sorted(finalize_posts(accumulate_posts(df)).collect())
    merged_p = sorted(finalize_posts(rollups.merge_posts(calendar_posts(df))).collect())
    assert direct_p == merged_p


@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 7))
@SETTINGS
def test_results_ignore_partitioning(spark, rows, parts):
    df = activity(spark, rows)
    assert sorted(finalize_events(accumulate_events(df)).collect()) == sorted(
        finalize_events(accumulate_events(df.repartition(parts))).collect())


@given(st.lists(row, min_size=1, max_size=40))
@SETTINGS
def test_categories_partition_the_rows(spark, rows):
    df = activity(spark, rows)
    assert sum(r.rows for r in route_counts(df).collect()) == len(rows)
