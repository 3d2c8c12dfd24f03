"""Running the streams: sources, checkpoints, sinks and read-back.

Each job starts a stream over files, runs it until every available file is
processed (``availableNow``), and stops; the next run resumes from the
checkpoint.  The sinks are ``BatchTable`` tables, so results are read back as
ordinary DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.timecols import iso_week_key_of_date, utc_day
from engagekit.schemas import ACTIVITY
from engagekit.session import fresh_work_dir
from engagekit.sources.ndjson import lines_from_objects, parse_lines
from engagekit.sources.segments import is_segment_name
from engagekit.sources.summary_store import SummaryStore
from engagekit.streaming import aggregates
from engagekit.streaming.sink import COMPACT_BATCHES, BatchTable, read_if_any


def activity_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Activity rows of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(ACTIVITY).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


# Schema of the binary-file source.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"

STREAMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rolling_scores": aggregates.rolling_student_scores,
    "rolling_events": aggregates.rolling_event_performance,
    "rolling_posts": aggregates.rolling_post_performance,
    "weekly_students": aggregates.weekly_student_summary,
    "category_counts": aggregates.daily_category_counts,
}


def _partials(spark: SparkSession, work_root: str) -> BatchTable:
    return BatchTable(f"{work_root}/partials", aggregates.daily_partials(spark.createDataFrame([], ACTIVITY)).schema)


def take_in(spark: SparkSession, folder: str, work_root: str, file_glob: str = "*.parquet",
            files_per_batch: int | None = None, compact_after: int = COMPACT_BATCHES) -> BatchTable:
    """Reduce the activity files that arrived in ``folder`` to daily partials, batch by batch.

    ``work_root`` holds the checkpoint and the partials; run again with the same ``work_root`` to resume.
    After ``compact_after`` batches their partials are merged.
    """
    table = _partials(spark, work_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(aggregates.daily_partials(batch), batch_id)

    query = (activity_stream(spark, folder, file_glob, files_per_batch).writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{work_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    table.compact(spark, aggregates.merged, compact_after)
    return table


def run_activity_stream(spark: SparkSession, kind: str, folder: str, work_root: str, file_glob: str = "*.parquet",
                        files_per_batch: int | None = None, compact_after: int = COMPACT_BATCHES) -> DataFrame:
    """Take in the activity files that arrived in ``folder`` and return the current result.

    All kinds read the same partials.
    """
    table = take_in(spark, folder, work_root, file_glob, files_per_batch, compact_after)
    return STREAMS[kind](table.read_all(spark))


def upsert_weekly_students(spark: SparkSession, folder: str, work_root: str, summary_root: str, file_glob: str = "*.parquet",
                           files_per_batch: int | None = None) -> DataFrame:
    """Take in arrived activity and bring the stored weekly student summary up to date; returns it.

    Only weeks with new activity are computed and replaced.  Which batches the store includes is noted
    after it is written, so a run that stopped half-way is made up for by the next one.
    """
    table, store, progress = take_in(spark, folder, work_root, file_glob, files_per_batch), SummaryStore(spark, summary_root), f"{work_root}/upserted"
    done = read_if_any(spark, progress, "last int").agg(F.max("last")).first()[0]
    week = iso_week_key_of_date(utc_day(F.col("day"))).alias("week_key")
    new = table.since(spark, -1 if done is None else done)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        touched = [r[0] for r in new.select(week).distinct().collect()]  # one row for each week
        rows = table.read_all(spark).where(week.isin(touched))
        store.replace_weeks("students", aggregates.weekly_student_summary(rows), touched)
        spark.createDataFrame([(last,)], "last int").coalesce(1).write.mode("append").parquet(progress)
    return store.read("students")


def _source_of(spark: SparkSession, root: str) -> dict[str, str]:
    """Where to stream the activity table of a data folder from: it is one file or a folder of part files."""
    name = "activity.parquet"
    files = spark.read.schema(ACTIVITY).parquet(f"{root}/{name}").inputFiles()
    if [f.rpartition("/")[2] for f in files] == [name]:
        return {"folder": root, "file_glob": name}
    return {"folder": f"{root}/{name}"}


def _stream_over_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return run_activity_stream(spark, kind, work_root=fresh_work_dir(spark, f"stream-{kind}"), **_source_of(spark, root))


def stream_rolling_scores(spark: SparkSession, root: str) -> DataFrame:
    """Student scores per sliding seven-day window, computed as a stream."""
    return _stream_over_table(spark, root, "rolling_scores").select(
        "window_start", "window_end", "user_id", "college_year", "attend_count", "post_count",
        "like_count", "total_score")


def stream_rolling_events(spark: SparkSession, root: str) -> DataFrame:
    """Event turnout per sliding seven-day window, computed as a stream."""
    return _stream_over_table(spark, root, "rolling_events").select(
        "window_start", "window_end", "target_id", "views", "total_rsvps", "actual_attended",
        "rsvp_to_attendance_ratio", "turnout_vs_rsvp_pct")


def stream_rolling_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post engagement per sliding seven-day window, computed as a stream."""
    return _stream_over_table(spark, root, "rolling_posts").select(
        "window_start", "window_end", "target_id", "views", "likes", "comment_views", "engagement_rate_pct")


def stream_weekly_students(spark: SparkSession, root: str) -> DataFrame:
    """The weekly student summary per ISO week, upserted in a summary store by a stream."""
    work_root = fresh_work_dir(spark, "stream-weekly-students")
    return upsert_weekly_students(spark, work_root=work_root, summary_root=f"{work_root}/summaries", **_source_of(spark, root)).select(
        "week_key", "user_id", "college_year", "attended_event_ids", "post_count", "like_count")


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows and distinct users per category, computed as a stream."""
    return _stream_over_table(spark, root, "category_counts").select("day", "category", "rows", "users")


# ------------------------------------------------------------ incremental ingest

def segment_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of segment objects arriving in ``folder``, one row per line.

    Objects are read whole by the binary-file source and split into numbered
    lines; only names that look like segments are picked up, and objects
    that are empty or not gzip give no lines.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
                   .option("pathGlobFilter", "segment_*.gz"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return lines_from_objects(reader.load(folder).select("path", "content"))


def run_ingest_stream(spark: SparkSession, folder: str, work_root: str, listing: DataFrame | None = None,
                      files_per_batch: int | None = None) -> None:
    """Decode every newly arrived segment once.

    Each micro-batch writes its accepted rows (the activity table) and its
    rejected lines (the rejects table) in one pass to ``lines`` under
    ``batch_id=<n>/status=<s>``; both outputs therefore share one checkpoint
    and a replayed batch rewrites exactly its own partitions.  Read them back
    with ``ingested``.
    """
    names = None if listing is None else listing.select(F.col("file_name").alias("source_file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(is_segment_name("source_file"))
        if names is not None:
            lines = lines.join(names, "source_file", "left_semi")
        parsed = parse_lines(lines).where(F.col("status").isin("accepted", "rejected"))
        out = parsed.select("status", F.col("timestamp").alias("server_timestamp"), "event_type",
                            "target_id", "metric_value", "user_id", "college_year", "source_file",
                            F.col("line_no").alias("seq"),
                            F.when(F.col("status") == "rejected", F.col("line")).alias("line"))
        staged = out.withColumn("batch_id", F.lit(int(batch_id)))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id", "status").parquet(f"{work_root}/lines"))

    query = (segment_line_stream(spark, folder, files_per_batch).writeStream
             .foreachBatch(handle).option("checkpointLocation", f"{work_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested(spark: SparkSession, work_root: str, status: str) -> DataFrame:
    """Accepted activity rows or rejected lines written by the ingest stream."""
    try:
        df = spark.read.parquet(f"{work_root}/lines")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        if status == "accepted":
            return spark.createDataFrame([], ACTIVITY)
        return spark.createDataFrame([], "source_file string, line_no bigint, line string")
    df = df.where(F.col("status") == status)
    if status == "accepted":
        return df.select(*ACTIVITY.fieldNames())
    return df.select("source_file", F.col("seq").alias("line_no"), "line")


def stream_ingest_folder(spark: SparkSession, folder: str, listing: DataFrame | None = None,
                         work_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the incremental ingest over a folder of segments; returns every
    activity row ingested so far under ``work_root``."""
    work_root = work_root or fresh_work_dir(spark, "stream-ingest")
    run_ingest_stream(spark, folder, work_root, listing, files_per_batch)
    return ingested(spark, work_root, "accepted")


# ------------------------------------------------------------ reference SQL (DuckDB)
# The streams equal these batch results over the whole activity table.

_SLIDING_ROWS_SQL = """
  select r.*, (sec - sec % 86400) - k * 86400 as ws
  from (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                       else server_timestamp end as sec from activity where server_timestamp is not null) r,
       range(0, 7) t(k)
"""

STREAM_ROLLING_SCORES_SQL = """
with f as (""" + _SLIDING_ROWS_SQL + """),
a as (select ws, user_id,
    arg_max(college_year, struct_pack(s := sec, f := source_file, q := seq, y := college_year))
      filter (where college_year is not null) as yr,
    count(distinct target_id) filter (where event_type = 'qr_scan_success') as attend_count,
    count(*) filter (where event_type = 'create_post_start') as post_count,
    count(*) filter (where event_type = 'like') as like_count
  from f where user_id is not null group by ws, user_id)
select to_timestamp(ws) as window_start, to_timestamp(ws + 604800) as window_end, user_id,
  coalesce(yr, 'Alumni') as college_year, attend_count::bigint as attend_count,
  post_count::bigint as post_count, like_count::bigint as like_count,
  (15 * attend_count + 5 * post_count + like_count)::bigint as total_score
from a
"""

STREAM_ROLLING_EVENTS_SQL = """
with f as (""" + _SLIDING_ROWS_SQL + """),
a as (select ws, target_id, count(*) filter (where event_type = 'view_event') as views,
    count(*) filter (where event_type = 'rsvp_success') as total_rsvps,
    count(distinct user_id) filter (where event_type = 'qr_scan_success') as n
  from f where target_id is not null and event_type in ('view_event', 'rsvp_success', 'qr_scan_success')
  group by ws, target_id)
select to_timestamp(ws) as window_start, to_timestamp(ws + 604800) as window_end, target_id,
  views::bigint as views, total_rsvps::bigint as total_rsvps, n::bigint as actual_attended,
  case when n > 0 then round_even(total_rsvps::double / n * 100, 0) / 100 else 0.0 end
    as rsvp_to_attendance_ratio,
  case when total_rsvps > 0 then round_even(n::double / total_rsvps * 100 * 10, 0) / 10 else 0.0 end
    as turnout_vs_rsvp_pct
from a
"""

STREAM_ROLLING_POSTS_SQL = """
with f as (""" + _SLIDING_ROWS_SQL + """),
a as (select ws, target_id, count(*) filter (where event_type = 'view_post') as views,
    count(*) filter (where event_type = 'like') as likes,
    count(*) filter (where event_type = 'view_comments') as comment_views
  from f where target_id is not null and event_type in ('view_post', 'like', 'view_comments')
  group by ws, target_id)
select to_timestamp(ws) as window_start, to_timestamp(ws + 604800) as window_end, target_id,
  views::bigint as views, likes::bigint as likes, comment_views::bigint as comment_views,
  case when views > 0 then round_even((likes + comment_views)::double / views * 100 * 10, 0) / 10
       else 0.0 end as engagement_rate_pct
from a
"""
