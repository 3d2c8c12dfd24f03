"""The daily job: ingest, weekly summaries, retention, monthly tables and the
published report, as one Spark application.

Every stage reads what the previous one wrote, so a failed run is repeated
from its inputs and writes the same output again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.config import DEFAULT_AS_OF, KEEP_WEEKS, LOOKBACK_DAYS, METRIC_DAYS
from engagekit.operators.activity import trailing
from engagekit.plans.ingest import IngestStore, run_ingest
from engagekit.plans.report import SECTIONS, ranked, refresh_monthly, report_sections, run_date
from engagekit.plans.summaries import purge_stale_weeks, upsert_recent_weeks
from engagekit.schemas import ACTIVITY_COLUMNS
from engagekit.sources import report_store
from engagekit.sources.summary_store import SummaryStore


def run_daily(spark: SparkSession, *, lines: DataFrame, listing: DataFrame, activity: DataFrame,
              users: DataFrame, events_dim: DataFrame, posts_dim: DataFrame,
              ingest_root: str, summary_root: str, reports_root: str, work_root: str,
              as_of: int = DEFAULT_AS_OF, lookback_days: int = LOOKBACK_DAYS,
              days: int = METRIC_DAYS, keep: int = KEEP_WEEKS) -> DataFrame:
    """Run the daily job at ``as_of``; returns the publication index (empty
    when no run has ingested rows of the look-back, in which case nothing is published).

    1. Ingest the segments of the look-back into the ingest store.
    2. Add the segments that this and earlier runs ingested to the activity history
       (segments the history already holds are not added twice).
    3. Rewrite the current and previous ISO week of the summaries.
    4. Purge complete weeks older than the newest ``keep``.
    5. Refresh the monthly tables on the 1st (or when none were published),
       otherwise carry the published ones.
    6. Publish the enriched report under the run date.
    """
    run_ingest(spark, lines, listing, ingest_root, as_of, lookback_days)
    ingested = IngestStore(spark, ingest_root).activity()
    if trailing(ingested, as_of, lookback_days).isEmpty():
        return spark.createDataFrame([], "run_date string, section string, rows long, published_at timestamp")
    # Segments inside the look-back hold rows at most a few days older than
    # their name; only that slice of the history is checked for them.
    slack = lookback_days + 5
    known = trailing(activity, as_of, slack).select("source_file").distinct()
    history = activity.select(*ACTIVITY_COLUMNS).unionByName(ingested.join(known, "source_file", "left_anti"))

    # The trailing window feeds three metrics and the summaries; write it once.
    window_path = f"{work_root.rstrip('/')}/window"
    cutoff_days = max(days, 14)
    trailing(history, as_of, cutoff_days).write.mode("overwrite").parquet(window_path)
    recent = spark.read.parquet(window_path)

    upsert_recent_weeks(spark, recent, summary_root, as_of)
    purge_stale_weeks(spark, summary_root, keep)

    summaries = SummaryStore(spark, summary_root)
    previous = report_store.read_sections(spark, reports_root, SECTIONS, before=run_date(as_of))
    monthly, _ = refresh_monthly(summaries.read("students"), summaries.read("events"),
                                 summaries.read("posts"), summaries.writes(), previous, as_of)
    sections = report_sections(trailing(recent, as_of, days), monthly, users, events_dim, posts_dim)
    return report_store.publish(spark, ranked(sections), reports_root, run_date(as_of))
