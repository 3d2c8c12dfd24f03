"""The engagement report: sections, publication, the nested document and the
monthly refresh.

Sections are full tables (every student, event and post), so publishing
never gathers them.  Events carry the number of their attendees, not the list,
which the weekly summaries keep.  The single nested document is built from the
top-N rows of each section only, which bounds it whatever the data size.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from engagekit.config import (DEFAULT_AS_OF, METRIC_DAYS, SECONDS_PER_DAY, TOP_EVENTS, TOP_POSTS, TOP_STUDENTS)
from engagekit.operators import rollups
from engagekit.operators.activity import trailing
from engagekit.operators.enrich import referenced, with_display_name, with_event_name, with_snippet
from engagekit.operators.metrics import (event_turnout, finalize_posts, finalize_students, post_performance,
                                         student_scores, with_turnout)
from engagekit.operators.ranking import rank_rows, top_n
from engagekit.operators.weeks import active_weeks, in_weeks
from engagekit.plans.monthly import MONTHLY_EVENTS_SQL, MONTHLY_POSTS_SQL, event_order, post_order, student_order
from engagekit.plans.trailing_week import WINDOW_ROWS_SQL
from engagekit.schemas import EVENTS_DIM, POSTS_DIM, USERS
from engagekit.session import fresh_work_dir, read_table, stored
from engagekit.sources import report_store

log = logging.getLogger(__name__)


def weekly_post_order():
    """Views descending, then post id."""
    return [F.col("views").desc(), F.col("target_id").asc()]


MONTHLY_SECTIONS = ["monthly_students", "monthly_events", "monthly_posts", "post_of_the_month"]
SECTIONS = ["student_leaderboard", "weekly_events", "weekly_posts"] + MONTHLY_SECTIONS


def run_date(as_of: int) -> str:
    return _dt.datetime.fromtimestamp(int(as_of), tz=_dt.timezone.utc).date().isoformat()


def is_monthly_refresh_day(as_of: int) -> bool:
    """Monthly tables are recomputed on the first day of a UTC month."""
    return _dt.datetime.fromtimestamp(int(as_of), tz=_dt.timezone.utc).day == 1


def monthly_tables(students: DataFrame, events: DataFrame, posts: DataFrame,
                   writes: DataFrame) -> dict[str, DataFrame]:
    """Merge the active weeks of the three summaries (empty without a
    complete week), plus the post of the month."""
    return monthly_of_weeks(students, events, posts, active_weeks(writes))


def monthly_of_weeks(students: DataFrame, events: DataFrame, posts: DataFrame, active: DataFrame) -> dict[str, DataFrame]:
    """Merge the given weeks of the three summaries, and pick the post of the month."""
    m_students = finalize_students(rollups.merge_students(in_weeks(students, active)))
    m_events = with_turnout(rollups.event_attendance_counts(in_weeks(events, active))).drop("weeks")
    m_posts = finalize_posts(rollups.merge_posts(in_weeks(posts, active)))
    winner = top_n(m_posts, post_order(), 1).drop("rank")
    return {"monthly_students": m_students, "monthly_events": m_events,
            "monthly_posts": m_posts, "post_of_the_month": winner}


def refresh_monthly(students: DataFrame, events: DataFrame, posts: DataFrame, writes: DataFrame,
                    previous: dict[str, DataFrame] | None, as_of: int) -> tuple[dict[str, DataFrame], bool]:
    """Recompute the monthly tables on the 1st, or when no monthly students
    were published before; otherwise carry the previous ones forward."""
    students_before = previous.get("monthly_students") if previous else None
    due = is_monthly_refresh_day(as_of) or students_before is None or students_before.isEmpty()
    if due:
        return monthly_tables(students, events, posts, writes), True
    return {k: previous[k] for k in MONTHLY_SECTIONS}, False


def metric_sections(window: DataFrame, monthly: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All report sections without names: the weekly leaderboard, weekly events
    and posts, and the monthly tables and winner."""
    return {"student_leaderboard": student_scores(window), "weekly_events": event_turnout(window),
            "weekly_posts": post_performance(window), **monthly}


def known_rows(directory: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of a directory that ``ids`` refer to; none if the directory cannot be read.

    Names only label a report, so where a directory is missing or damaged, that is logged and the
    labels fall back to ids.
    """
    try:
        return stored(referenced(directory, ids, key), "names")
    except Exception as exc:
        if not report_store.is_damage(exc):
            raise
        log.warning("directory (%s) is unreadable, ids are used as labels: %s", ", ".join(directory.columns), exc)
        return directory.sparkSession.createDataFrame([], directory.schema)


def with_names(sections: dict[str, DataFrame], users: DataFrame, events_dim: DataFrame,
               posts_dim: DataFrame) -> dict[str, DataFrame]:
    """Attach names to all sections, looking up each referenced id once."""
    out = {name: stored(df, name) for name, df in sections.items()}
    lookups = [
        (["student_leaderboard", "monthly_students"], "user_id", users.select("id", "first_name", "last_name"), with_display_name),
        (["weekly_events", "monthly_events"], "target_id", events_dim.select("id", "name"), with_event_name),
        (["weekly_posts", "monthly_posts", "post_of_the_month"], "target_id", posts_dim.select("id", "content"), with_snippet)]
    for names, key, directory, attach in lookups:
        ids = reduce(DataFrame.union, [out[name].select(key) for name in names])
        known = known_rows(directory, ids, key)
        out |= {name: attach(out[name], known).drop("matched") for name in names}
    return out


def report_sections(window: DataFrame, monthly: dict[str, DataFrame], users: DataFrame,
                    events_dim: DataFrame, posts_dim: DataFrame) -> dict[str, DataFrame]:
    """All report sections with names."""
    return with_names(metric_sections(window, monthly), users, events_dim, posts_dim)


def section_orders() -> dict[str, list]:
    """How the rows of each section are ranked."""
    return {"student_leaderboard": student_order(), "weekly_events": event_order(), "weekly_posts": weekly_post_order(),
            "monthly_students": student_order(), "monthly_events": event_order(), "monthly_posts": post_order(),
            "post_of_the_month": post_order()}


def ranked(sections: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sections with the rank of every row, as they are published."""
    orders = section_orders()
    return {name: rank_rows(df, orders[name]) for name, df in sections.items()}


def table_metrics(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, days: int = METRIC_DAYS) -> dict[str, DataFrame]:
    """Report sections without names, from the stored tables of a data folder."""
    window = trailing(read_table(spark, root, "activity"), as_of, days)
    return metric_sections(window, monthly_tables(*(read_table(spark, root, t) for t in (
        "week_students", "week_events", "week_posts", "summary_writes"))))


def directories(spark: SparkSession, root: str) -> list[DataFrame]:
    """The users, events and posts of a data folder; one that is missing or damaged counts as empty."""
    def read(name: str, schema: StructType) -> DataFrame:
        try:
            return read_table(spark, root, name)
        except Exception as exc:
            if not report_store.is_damage(exc):
                raise
            log.warning("%s is unreadable, ids are used as labels: %s", name, exc)
            return spark.createDataFrame([], schema)

    return [read("app_users", USERS), read("campus_events", EVENTS_DIM), read("feed_posts", POSTS_DIM)]


# The sections that label each kind of id, by whether they are weekly or monthly.
LABELLED = [("user", "user_id", "student_leaderboard", True), ("event", "target_id", "weekly_events", True),
            ("event", "target_id", "monthly_events", False), ("post", "target_id", "weekly_posts", True),
            ("post", "target_id", "monthly_posts", False)]


def labels(sections: dict[str, DataFrame], users: DataFrame, events_dim: DataFrame, posts_dim: DataFrame) -> DataFrame:
    """Every id that the sections label, once for each kind, with its label.

    Only directory rows of these ids are fetched.
    """
    ids = reduce(DataFrame.union, (sections[name].select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), F.lit(weekly).alias("weekly"), F.lit(not weekly).alias("monthly"))
        for kind, key, name, weekly in LABELLED))
    ids = stored(ids.groupBy("kind", "id").agg(F.max("weekly").alias("weekly"), F.max("monthly").alias("monthly")), "labelled")

    def labelled(kind: str, directory: DataFrame, attach, label: str) -> DataFrame:
        wanted = ids.where(F.col("kind") == kind)
        return attach(wanted, known_rows(directory, wanted, "id"), "id").withColumnRenamed(label, "label")

    found = [labelled("user", users, with_display_name, "display_name"), labelled("event", events_dim, with_event_name, "name"),
             labelled("post", posts_dim, with_snippet, "content_snippet")]
    return reduce(DataFrame.unionByName, found).select("kind", "id", "weekly", "monthly", "matched", "label")


def report_labels(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every user, event and post that the report names, with its label."""
    return labels(table_metrics(spark, root, as_of), *directories(spark, root))


def sections_from_tables(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                         days: int = METRIC_DAYS) -> dict[str, DataFrame]:
    """Report sections with names, from the stored tables of a data folder."""
    return with_names(table_metrics(spark, root, as_of, days), *directories(spark, root))


def document(top: dict[str, DataFrame], as_of: int) -> DataFrame:
    """One row holding the given top rows of every section, the winner and the
    update time, plus the whole document as JSON text.

    ``top`` has few rows for each section; they are gathered in rank order.
    """
    def part(name: str) -> DataFrame:
        rows = top[name]
        row = F.struct("rank", *(c for c in rows.columns if c != "rank"))
        return rows.agg(F.transform(F.array_sort(F.collect_list(row)), lambda s: s.dropFields("rank")).alias(name))

    one = reduce(DataFrame.crossJoin, map(part, SECTIONS))  # one row each
    stamp = F.lit(_dt.datetime.fromtimestamp(int(as_of), tz=_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00"))
    doc = one.select(
        stamp.alias("last_updated"), "student_leaderboard",
        F.struct(F.col("weekly_events").alias("events"), F.col("weekly_posts").alias("posts")).alias("weekly"),
        F.struct(F.col("monthly_students").alias("students"), F.col("monthly_events").alias("events"),
                 F.col("monthly_posts").alias("posts"),
                 F.get("post_of_the_month", 0).alias("post_of_the_month")).alias("monthly"))
    return doc.withColumn("document", F.to_json(
        F.struct("last_updated", "student_leaderboard", "weekly", "monthly"), {"ignoreNullFields": "false"}))


def report_document(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The nested report document built from the stored tables; only its own rows are given names."""
    sizes = {"student_leaderboard": TOP_STUDENTS, "weekly_events": TOP_EVENTS, "weekly_posts": TOP_POSTS,
             "monthly_students": TOP_STUDENTS, "monthly_events": TOP_EVENTS, "monthly_posts": TOP_POSTS, "post_of_the_month": 1}
    orders = section_orders()
    top = {name: top_n(df, orders[name], sizes[name]) for name, df in table_metrics(spark, root, as_of).items()}
    return document(with_names(top, *directories(spark, root)), as_of)


def report_publish(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                   reports_root: str | None = None) -> DataFrame:
    """Publish every report section under the run date; returns the index."""
    reports_root = reports_root or fresh_work_dir(spark, "reports")
    return report_store.publish(spark, ranked(sections_from_tables(spark, root, as_of)), reports_root, run_date(as_of))


def report_roundtrip(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                     reports_root: str | None = None) -> DataFrame:
    """Publish the sections, read back the latest complete publication and
    compare row counts section by section."""
    reports_root = reports_root or fresh_work_dir(spark, "reports")
    index = report_store.publish(spark, ranked(sections_from_tables(spark, root, as_of)), reports_root,
                                 run_date(as_of))
    back = report_store.read_sections(spark, reports_root, SECTIONS)
    counts = spark.createDataFrame([(k, int(v.count())) for k, v in back.items()],
                                   "section string, rows_read long")
    return index.select("run_date", "section", F.col("rows").alias("rows_written")).join(counts, "section")


def monthly_refresh(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                    reports_root: str | None = None) -> DataFrame:
    """Publish the monthly tables on two days in a row, the second one at ``as_of``.

    Each day recomputes them if it is the 1st or none were published before, and
    otherwise publishes the latest ones again.  Returns for each day and section the
    rows published and ``refreshed``, whether they were recomputed.
    """
    reports_root = reports_root or fresh_work_dir(spark, "reports")
    tables = [read_table(spark, root, t) for t in ("week_students", "week_events", "week_posts", "summary_writes")]

    def publish(day: int) -> DataFrame:
        previous = report_store.read_sections(spark, reports_root, MONTHLY_SECTIONS, before=run_date(day))
        monthly, refreshed = refresh_monthly(*tables, previous, day)
        index = report_store.publish(spark, monthly, reports_root, run_date(day))
        return index.select("run_date", "section", "rows", F.lit(refreshed).alias("refreshed"))

    return publish(as_of - SECONDS_PER_DAY).unionByName(publish(as_of))


# ------------------------------------------------------------ reference SQL (DuckDB)

REPORT_LABELS_SQL = """
with w as (""" + WINDOW_ROWS_SQL + """), win as (select * from w where sec >= {cutoff}),
ids as (select 'user' as kind, user_id as id, true as weekly, false as monthly from win where user_id is not null
  union all select 'event', target_id, true, false from win where target_id is not null
    and event_type in ('view_event', 'rsvp_success', 'qr_scan_success')
  union all select 'post', target_id, true, false from win where target_id is not null
    and event_type in ('view_post', 'like', 'view_comments')
  union all select 'event', target_id, false, true from (""" + MONTHLY_EVENTS_SQL + """)
  union all select 'post', target_id, false, true from (""" + MONTHLY_POSTS_SQL + """)),
u as (select id, max(struct_pack(a := coalesce(first_name, ''), b := coalesce(last_name, ''))) as p from app_users group by id),
labels as (select 'user' as kind, id, regexp_replace(p.a || ' ' || p.b,
      '^[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+|[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+$', '', 'g') || ' (' || left(id, 8) || ')' as label from u
  union all select 'event', id, coalesce(max(name), 'Unknown Event') from campus_events group by id
  union all select 'post', id, case when length(max(content)) > 40 then left(max(content), 40) || '...'
                                    else coalesce(max(content), 'Post') end from feed_posts group by id)
select kind, id, bool_or(weekly), bool_or(monthly), any_value(label) is not null,
  coalesce(any_value(label), upper(left(kind, 1)) || kind[2:] || ' (' || left(id, 8) || ')')
from ids left join labels using (kind, id) group by kind, id
"""
