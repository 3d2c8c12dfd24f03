"""Replays of past runs: the leaderboards of the daily job and the report's monthly section."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import (ATTEND_TYPE, KEEP_WEEKS, LIKE_TYPE, LOOKBACK_DAYS, METRIC_DAYS, POST_TYPE, SECONDS_PER_DAY,
                              SUMMARY_NAMES)
from engagekit.functions.timecols import epoch_seconds
from engagekit.operators.metrics import finalize_students, latest_year_key
from engagekit.operators.ranking import rank_rows
from engagekit.plans import report
from engagekit.plans.ingest import CLASSIFIED_LINES_SQL, SEGMENT_NAMES_SQL
from engagekit.session import fresh_work_dir, read_table, stored
from engagekit.sources import report_store
from engagekit.sources.ndjson import activity_rows, parse_lines
from engagekit.sources.segments import is_segment_name, name_epoch

FIRST_RUN, LAST_RUN = _dt.date(2024, 1, 12), _dt.date(2024, 1, 31)
FIRST_REPORT, LAST_REPORT = _dt.date(2023, 12, 18), _dt.date(2024, 2, 1)
EPOCH = _dt.date(1970, 1, 1)


def _days_from(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(i) for i in range((last - first).days + 1)]


# ------------------------------------------------------------ the daily leaderboard

def runs_of_objects(listing: DataFrame, first: int, last: int, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The daily runs that read each listed object, as days since 1970 from ``opens`` to ``closes``.

    A run at midnight reads the segments that arrived before it, unless the time in their name lies
    more than ``lookback_days`` back.
    """
    day = 1_000_000 * SECONDS_PER_DAY
    arrived = F.floor(F.unix_micros("created_at") / day) + 1
    too_old = F.floor(name_epoch() / SECONDS_PER_DAY) + lookback_days
    return listing.where(is_segment_name()).select(
        F.col("file_name").alias("source_file"), F.greatest(arrived, F.lit(first)).alias("opens"),
        F.least(too_old, F.lit(last)).alias("closes")).where("opens <= closes")


def leaderboards_of_runs(activity: DataFrame, runs: DataFrame, days: int = METRIC_DAYS) -> DataFrame:
    """Student scores of every run from one pass over the activity.

    A row counts in the runs that read its object, as long as its time is within ``days`` of the
    run.  Rows of a student with the same range of runs are added up before they are copied to runs.
    """
    seconds = epoch_seconds("server_timestamp")
    rows = activity.where("user_id is not null").join(runs, "source_file").withColumn(
        "closes", F.least("closes", F.floor(seconds / SECONDS_PER_DAY) + days)).where("opens <= closes")
    kind = F.col("event_type")
    attended = F.when(kind == ATTEND_TYPE, F.col("target_id"))
    partial = rows.groupBy("user_id", "opens", "closes").agg(
        F.max(latest_year_key(seconds)).alias("year"), F.collect_set(attended).alias("ids"),
        F.count_if(kind == POST_TYPE).alias("posts"), F.count_if(kind == LIKE_TYPE).alias("likes"))
    daily = partial.withColumn("day", F.explode(F.sequence("opens", "closes"))).groupBy("day", "user_id").agg(
        F.max("year").getField("y").alias("college_year"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("attended_event_ids"),
        F.sum("posts").alias("post_count"), F.sum("likes").alias("like_count"))
    return finalize_students(daily.withColumn("run_date", F.date_from_unix_date(F.col("day").cast("int"))), by=["run_date"])


def ranked_by_run(scores: DataFrame) -> DataFrame:
    """Add each student's rank in its run and in the run a day earlier (null if absent there).

    All runs are ranked in one sort; the number of rows in earlier runs is then taken off.
    """
    overall = rank_rows(scores, [F.col("run_date"), F.desc("total_score"), F.col("user_id")], "place")
    sizes = overall.groupBy("run_date").agg((F.min("place") - 1).alias("before"))  # one row for each run
    ranked = stored(overall.join(F.broadcast(sizes), "run_date").withColumn("rank", F.col("place") - F.col("before")).drop("place", "before"),
                    "leaderboards")
    earlier = ranked.select(F.date_add("run_date", 1).alias("run_date"), "user_id", F.col("rank").alias("previous_rank"))
    return ranked.join(earlier, ["run_date", "user_id"], "left")


def publish_leaderboards(boards: DataFrame, days: list[_dt.date], root: str) -> DataFrame:
    """Write every run's leaderboard under its run date and return all that is published.

    A date that is published again replaces the earlier publication, even with an empty one: each date
    also gets a row without a rank, which readers skip.
    """
    spark = boards.sparkSession
    marks = spark.createDataFrame([(d,) for d in days], "run_date date")
    (boards.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("run_date").parquet(root))
    return spark.read.schema(boards.schema).parquet(root).where("rank is not null").select(*boards.columns)


def daily_run_replay(spark: SparkSession, root: str, first: _dt.date = FIRST_RUN, last: _dt.date = LAST_RUN,
                     lookback_days: int = LOOKBACK_DAYS, days: int = METRIC_DAYS, boards_root: str | None = None) -> DataFrame:
    """The ranked leaderboard that each daily run published, from the segments that had arrived by then."""
    runs = runs_of_objects(read_table(spark, root, "segment_files"), (first - EPOCH).days, (last - EPOCH).days, lookback_days)
    lines = read_table(spark, root, "log_lines").join(runs, "source_file", "left_semi")
    boards = ranked_by_run(leaderboards_of_runs(activity_rows(parse_lines(lines)), runs, days)).select(
        "run_date", "rank", "user_id", "college_year", "attend_count", "post_count", "like_count", "total_score", "previous_rank")
    return publish_leaderboards(boards, _days_from(first, last), boards_root or fresh_work_dir(spark, "leaderboards"))


# ------------------------------------------------------------ the monthly section

def weeks_complete_on(writes: DataFrame) -> list[tuple[str, _dt.date]]:
    """Each complete week with the UTC date on which the last of its three summaries was first written."""
    first = writes.where(F.col("summary").isin(list(SUMMARY_NAMES))).groupBy("week_key", "summary").agg(F.min("written_at").alias("at"))
    whole = first.groupBy("week_key").agg(F.count("*").alias("n"), F.max("at").alias("at")).where(F.col("n") == len(SUMMARY_NAMES))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / SECONDS_PER_DAY).cast("int"))
    return [(r[0], r[1]) for r in whole.select("week_key", day).collect()]  # one row for each week


def replay_monthly(spark: SparkSession, tables: list[DataFrame], complete: list[tuple[str, _dt.date]], days: list[_dt.date],
                   reports_root: str, keep: int = KEEP_WEEKS) -> dict[_dt.date, list[str]]:
    """Publish the monthly section for every day in turn; returns the weeks merged by each refresh.

    The section is refreshed on the 1st of a month and after a day without monthly students, and
    otherwise carried: its stored tables are published again under the later dates.
    """
    refreshed, i = {}, 0
    while i < len(days):
        weeks = sorted(w for w, done in complete if done <= days[i])[-keep:]
        day = days[i].isoformat()
        merged = report.monthly_of_weeks(*tables, spark.createDataFrame([(w,) for w in weeks], "week_key string"))
        index = report_store.publish(spark, merged, reports_root, day)
        refreshed[days[i]] = weeks
        i += 1
        if index.where("section = 'monthly_students' and rows > 0").isEmpty():
            continue
        until = next((j for j in range(i, len(days)) if days[j].day == 1), len(days))
        if until > i:
            report_store.carry(spark, reports_root, report.MONTHLY_SECTIONS, day, [d.isoformat() for d in days[i:until]])
        i = until
    return refreshed


def monthly_section_history(spark: SparkSession, root: str, first: _dt.date = FIRST_REPORT, last: _dt.date = LAST_REPORT,
                            reports_root: str | None = None) -> DataFrame:
    """What the report's monthly section showed on each day, and when it was refreshed.

    The figures are read from the stored publications.
    """
    reports_root = reports_root or fresh_work_dir(spark, "reports")
    tables = [read_table(spark, root, f"week_{name}") for name in SUMMARY_NAMES]
    complete = weeks_complete_on(read_table(spark, root, "summary_writes"))
    refreshed = replay_monthly(spark, tables, complete, _days_from(first, last), reports_root)
    shown = []
    for day, weeks in refreshed.items():
        winner = report_store.read_sections(spark, reports_root, ["post_of_the_month"], day.isoformat())["post_of_the_month"].first()
        shown.append((day.isoformat(), weeks, winner and winner["target_id"]))
    shown = spark.createDataFrame(shown, "stored_on string, weeks array<string>, winner_id string")
    rows = report_store.published(spark, reports_root).groupBy("run_date", "stored_on").pivot(
        "section", report.MONTHLY_SECTIONS[:3]).agg(F.first("rows"))
    day = F.col("run_date").cast("date")
    return rows.join(shown, "stored_on").select(
        day.alias("run_date"), F.when(F.col("run_date") == F.col("stored_on"), "refresh").otherwise("carry").alias("action"),
        F.col("stored_on").cast("date").alias("refreshed_on"), "weeks",
        *(F.col(f"monthly_{name}").alias(name) for name in SUMMARY_NAMES), "winner_id")


# ------------------------------------------------------------ reference SQL (DuckDB)

DAILY_RUN_REPLAY_SQL = """
with runs as (select unnest(range(epoch(date '2024-01-12')::bigint, epoch(date '2024-02-01')::bigint, 86400)) as d),
r as (select d, l.*, case when ts > 100000000000 then ts // 1000 else ts end as sec
  from (""" + CLASSIFIED_LINES_SQL + """) l join (""" + SEGMENT_NAMES_SQL + """) n on n.file_name = l.source_file
    join segment_files f on f.file_name = l.source_file join runs on epoch_us(f.created_at) < d * 1000000
      and (name_epoch is null or name_epoch >= d - 14 * 86400)
  where status = 'accepted' and is_segment and u is not null),
a as (select d, u as user_id,
    coalesce(arg_max(yr, struct_pack(s := sec, f := source_file, q := line_no, y := yr)) filter (where yr is not null), 'Alumni') as college_year,
    count(distinct id) filter (where e = 'qr_scan_success') as attend_count,
    count(*) filter (where e = 'create_post_start') as post_count, count(*) filter (where e = 'like') as like_count
  from r where sec >= d - 7 * 86400 group by all),
k as (select *, 15 * attend_count + 5 * post_count + like_count as total_score,
    row_number() over (partition by d order by 15 * attend_count + 5 * post_count + like_count desc, user_id) as rank from a)
select (date '1970-01-01' + (k.d // 86400)::int) as run_date, k.rank, k.user_id, k.college_year, k.attend_count, k.post_count,
  k.like_count, k.total_score, p.rank as previous_rank
from k left join k p on p.user_id = k.user_id and p.d = k.d - 86400
"""
