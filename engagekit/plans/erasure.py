"""Erasure of closed accounts: students who left the user directory.

Their ids go from activity, stored summaries and published reports.  Rows of activity stay,
because views, likes and RSVPs count without a student.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import PROFILE_TYPE
from engagekit.plans.ingest import IngestStore, without_accounts
from engagekit.session import stored
from engagekit.sources import report_store
from engagekit.sources.summary_store import SummaryStore


def account_ids(activity: DataFrame, students: DataFrame, events: DataFrame) -> DataFrame:
    """Ids of all accounts that activity or stored summaries mention."""
    ids = [activity.select("user_id"), activity.where(F.col("event_type") == PROFILE_TYPE).select("target_id"),
           students.select("user_id"), events.select(F.explode("attendee_user_ids"))]
    return reduce(DataFrame.union, (df.toDF("id").distinct() for df in ids)).where("id is not null").distinct()


def closed_accounts(ids: DataFrame, users: DataFrame) -> DataFrame:
    """Those ids that no row of the user directory has, stored.

    They are few next to the activity, and the size of the stored table tells Spark whether to broadcast it.
    """
    return stored(ids.join(users, "id", "left_anti"), "closed-accounts")


def erase_from_students(summary: DataFrame, closed: DataFrame) -> DataFrame:
    """Student rows without those of closed accounts."""
    return summary.join(closed.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(summary.columns)


def erase_from_events(summary: DataFrame, closed: DataFrame) -> DataFrame:
    """Event rows with closed accounts taken out of the attendee lists; views and RSVPs stay."""
    keys = ["week_key", "target_id"]
    members = summary.select(*keys, F.explode("attendee_user_ids").alias("id")).join(closed, "id", "left_semi")
    gone = members.groupBy(*keys).agg(F.collect_set("id").alias("_gone"))
    left = F.when(F.col("_gone").isNull(), F.col("attendee_user_ids")).otherwise(F.array_except("attendee_user_ids", "_gone"))
    return summary.join(gone, keys, "left").withColumn("attendee_user_ids", left).select(summary.columns)


def erase_from_summaries(spark: SparkSession, closed: DataFrame, summary_root: str) -> None:
    """Rewrite the weeks of the stored student and event summaries that mention closed accounts."""
    store = SummaryStore(spark, summary_root)
    members = {"students": F.col("user_id"), "events": F.explode("attendee_user_ids")}
    for name, erase in (("students", erase_from_students), ("events", erase_from_events)):
        rows = store.read(name)
        touched = rows.select("week_key", members[name].alias("id")).join(closed, "id", "left_semi")
        weeks = [r[0] for r in touched.select("week_key").distinct().collect()]  # one row for each week
        if weeks:
            kept = stored(erase(rows.where(F.col("week_key").isin(weeks)), closed), f"{name}-kept")
            store.replace_weeks(name, kept, weeks, log=False)


def erase_from_reports(spark: SparkSession, closed: DataFrame, reports_root: str) -> None:
    """Publish each run date that names closed accounts again without them.

    Readers take the latest publication of a date.  The folders of earlier ones hold the old rows
    until the storage's own retention removes them.
    """
    dates: dict[str, list[str]] = {}
    for row in report_store.published(spark, reports_root).collect():  # one row for each date and section
        dates.setdefault(row["run_date"], []).append(row["section"])
    for date, names in sorted(dates.items()):
        sections = report_store.read_sections(spark, reports_root, names, run_date=date) or {}
        of_users = {n: df for n, df in sections.items() if "user_id" in df.columns}
        if any(not df.join(closed.select(F.col("id").alias("user_id")), "user_id", "left_semi").isEmpty() for df in of_users.values()):
            kept = {n: erase_from_students(df, closed) for n, df in of_users.items()}
            report_store.publish(spark, {**sections, **kept}, reports_root, date)


def erase_accounts(spark: SparkSession, activity: DataFrame, users: DataFrame, summary_root: str,
                   reports_root: str, ingest_root: str) -> DataFrame:
    """Erase closed accounts everywhere; returns the activity without them.

    The ingest store remembers them, so that segments read again later do not bring them back.
    """
    store = SummaryStore(spark, summary_root)
    closed = closed_accounts(account_ids(activity, store.read("students"), store.read("events")), users)
    IngestStore(spark, ingest_root).remember_closed(closed)
    erase_from_summaries(spark, closed, summary_root)
    erase_from_reports(spark, closed, reports_root)
    return without_accounts(activity, closed)


# ------------------------------------------------------------ reference SQL (DuckDB)

ERASE_ACCOUNTS_SQL = """
with a as (select *, user_id not in (select id from app_users) as closed,
    event_type = 'profile_press' and target_id not in (select id from app_users) as closed_target from activity)
select server_timestamp, event_type, case when closed_target then null else target_id end as target_id, metric_value,
  case when closed then null else user_id end as user_id, case when closed then null else college_year end as college_year,
  source_file, seq
from a
"""
