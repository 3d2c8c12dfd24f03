"""Funnel and data-quality jobs over the activity table.

* ``event_funnel`` - per event over the trailing week, distinct viewers,
  RSVPs and check-ins, and how many who RSVPed also checked in.
* ``late_arrivals`` - per UTC day, rows that reached the store in a segment
  closed more than a day after their time, and the longest delay; this sizes
  the streaming watermark and the ingest look-back.
* ``duplicate_lines`` - segments whose lines appear more than once (a
  re-uploaded segment), with the number of repeated rows.
* ``year_changes`` - students whose college year changed from one stored
  week to a later one, with every value and the number of changes.
* ``writer_health`` - per log writer and UTC day of the segment name, the
  objects listed, empty ones, lines, accepted and rejected lines and the
  reject rate, for watching the writers that feed the ingest.

All three aggregate in two levels, first by ``(key, user)`` or
``(segment, line)``, so a hot event or a huge segment is spread over the
shuffle before the per-key totals are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.config import (ATTEND_TYPE, DEFAULT_AS_OF, EVENT_METRIC_TYPES, EVENT_VIEW_TYPE,
                              METRIC_DAYS, RSVP_TYPE, SECONDS_PER_DAY)
from engagekit.functions.numeric import guarded_ratio
from engagekit.functions.timecols import epoch_seconds, utc_day
from engagekit.operators.activity import trailing
from engagekit.session import read_table
from engagekit.sources.ndjson import parse_lines
from engagekit.sources.segments import is_segment_name, name_epoch


def funnel(activity: DataFrame) -> DataFrame:
    """Distinct viewers, RSVPs and check-ins per event, and the RSVPs that
    were followed by a check-in in the same rows."""
    t = F.col("event_type")
    rows = activity.where(F.col("target_id").isNotNull() & F.col("user_id").isNotNull()
                          & t.isin(list(EVENT_METRIC_TYPES)))
    per_user = rows.groupBy("target_id", "user_id").agg(
        F.max((t == EVENT_VIEW_TYPE).cast("int")).alias("viewed"),
        F.max((t == RSVP_TYPE).cast("int")).alias("rsvped"),
        F.max((t == ATTEND_TYPE).cast("int")).alias("attended"))
    out = per_user.groupBy("target_id").agg(
        F.count_if(F.col("viewed") == 1).cast("long").alias("viewers"),
        F.count_if(F.col("rsvped") == 1).cast("long").alias("rsvpers"),
        F.count_if(F.col("attended") == 1).cast("long").alias("attendees"),
        F.count_if((F.col("rsvped") == 1) & (F.col("attended") == 1)).cast("long").alias("rsvpers_attended"))
    return out.withColumn("follow_through_pct",
                          guarded_ratio(F.col("rsvpers_attended"), F.col("rsvpers"), 1, percent=True))


def event_funnel(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                 days: int = METRIC_DAYS) -> DataFrame:
    """Event funnel of the trailing week."""
    return funnel(trailing(read_table(spark, root, "activity"), as_of, days))


def arrival_delays(activity: DataFrame, late_after: int = SECONDS_PER_DAY) -> DataFrame:
    """Per UTC day of activity time: rows, rows later than ``late_after``
    seconds behind their segment's close, and the longest delay in hours."""
    sec = epoch_seconds("server_timestamp")
    rows = activity.where(F.col("server_timestamp").isNotNull()).select(
        utc_day(sec).alias("day"), (name_epoch("source_file") - sec).alias("_delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after).cast("long").alias("late_rows"),
        (F.max("_delay") / 3600.0).alias("max_delay_hours"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late rows and the longest delay per UTC day."""
    return arrival_delays(read_table(spark, root, "activity"))


def repeated_lines(activity: DataFrame) -> DataFrame:
    """Segments with a line stored more than once: rows, distinct lines and
    repeated rows."""
    per_line = activity.groupBy("source_file", "seq").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"))
    return per_file.where(F.col("repeated_rows") > 0)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Segments whose lines were stored more than once."""
    return repeated_lines(read_table(spark, root, "activity"))


def changed_years(weeks: DataFrame) -> DataFrame:
    """Students whose non-null year differs between consecutive weeks that
    carry one: the changes, the sorted distinct years, and the latest year.

    The window is partitioned by user, so each task orders one student's
    weeks (a handful of rows), never the whole table.
    """
    known = weeks.where(F.col("college_year").isNotNull() & F.col("user_id").isNotNull())
    by_user = Window.partitionBy("user_id").orderBy("week_key")
    marked = known.withColumn("_prev", F.lag("college_year").over(by_user))
    out = marked.groupBy("user_id").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("college_year"))).cast("long")
        .alias("changes"),
        F.array_sort(F.collect_set("college_year")).alias("years"),
        F.max(F.struct("week_key", "college_year")).getField("college_year").alias("latest_year"))
    return out.where(F.col("changes") > 0)


def year_changes(spark: SparkSession, root: str) -> DataFrame:
    """Students whose college year changed between stored weeks."""
    return changed_years(read_table(spark, root, "week_students"))


def writer_of(name: str = "file_name") -> F.Column:
    """The writer in a segment name: the text after the epoch up to the next
    '.', e.g. ``n000-1`` in ``segment_1706576400_n000-1.log.gz``."""
    return F.regexp_extract(F.col(name), r"^segment_[^_.]*_([^.]*)", 1)


def writer_status(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per writer and UTC day of the segment epoch: objects, empty objects,
    lines, accepted and rejected lines and the reject rate (percent of
    non-blank lines), over every listed segment object."""
    segs = listing.where(is_segment_name("file_name")).select(
        "file_name", writer_of().alias("writer"),
        utc_day(name_epoch("file_name")).alias("day"), "size_bytes")
    parsed = parse_lines(lines.join(segs.select(F.col("file_name").alias("source_file")),
                                    "source_file", "left_semi"))
    per_file = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("status") == "blank").alias("_blank"),
        F.count_if(F.col("status") == "accepted").alias("_acc"),
        F.count_if(F.col("status") == "rejected").alias("_rej"))
    joined = segs.join(per_file.withColumnRenamed("source_file", "file_name"), "file_name", "left")
    out = joined.groupBy("writer", "day").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("size_bytes") == 0).cast("long").alias("empty_objects"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_acc"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.sum("_rej"), F.lit(0)).cast("long").alias("rejected"),
        F.coalesce(F.sum("_blank"), F.lit(0)).cast("long").alias("_blank"))
    rate = guarded_ratio(F.col("rejected"), F.col("lines") - F.col("_blank"), 1, percent=True)
    return out.withColumn("reject_rate_pct", rate).drop("_blank")


def writer_health(spark: SparkSession, root: str) -> DataFrame:
    """Ingest health per log writer and day."""
    return writer_status(read_table(spark, root, "segment_files"), read_table(spark, root, "log_lines"))


# Reference SQL (DuckDB).

EVENT_FUNNEL_SQL = """
with r as (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000
                          else server_timestamp end as sec from activity where server_timestamp is not null),
u as (select target_id, user_id, bool_or(event_type = 'view_event') as v, bool_or(event_type = 'rsvp_success') as s,
         bool_or(event_type = 'qr_scan_success') as a
      from r where sec >= {cutoff} and target_id is not null and user_id is not null
        and event_type in ('view_event', 'rsvp_success', 'qr_scan_success')
      group by target_id, user_id),
e as (select target_id, count(*) filter (where v) as viewers, count(*) filter (where s) as rsvpers,
         count(*) filter (where a) as attendees, count(*) filter (where s and a) as both_
      from u group by target_id)
select target_id, viewers::bigint as viewers, rsvpers::bigint as rsvpers, attendees::bigint as attendees,
  both_::bigint as rsvpers_attended,
  case when rsvpers > 0 then round_even(both_::double / rsvpers * 100 * 10, 0) / 10 else 0.0 end
    as follow_through_pct
from e
"""

YEAR_CHANGES_SQL = """
with k as (select user_id, week_key, college_year,
    lag(college_year) over (partition by user_id order by week_key) as prev
  from week_students where college_year is not null and user_id is not null),
u as (select user_id, count(*) filter (where prev is not null and prev <> college_year) as changes,
    list_sort(list(distinct college_year)) as years, arg_max(college_year, week_key) as latest_year
  from k group by user_id)
select user_id, changes::bigint as changes, years, latest_year from u where changes > 0
"""

LATE_ARRIVALS_SQL = """
with r as (select case when server_timestamp > 100000000000 then server_timestamp // 1000
                       else server_timestamp end as sec,
    case when regexp_matches(regexp_extract(source_file, '^[^_]*_([^_.]*)', 1), '^[0-9]+$')
         then try_cast(regexp_extract(source_file, '^[^_]*_([^_.]*)', 1) as bigint) end as ep
  from activity where server_timestamp is not null)
select cast(to_timestamp(sec) as date) as day, count(*)::bigint as rows,
  (count(*) filter (where ep - sec > 86400))::bigint as late_rows, max(ep - sec) / 3600.0 as max_delay_hours
from r group by all
"""

DUPLICATE_LINES_SQL = """
with l as (select source_file, seq, count(*) as n from activity group by source_file, seq)
select source_file, sum(n)::bigint as rows, count(*)::bigint as lines, sum(n - 1)::bigint as repeated_rows
from l group by source_file having sum(n - 1) > 0
"""


def writer_health_sql(classified_lines_sql: str) -> str:
    """Reference SQL of ``writer_health`` over the line classification SQL."""
    return """
with segs as (select file_name, regexp_extract(file_name, '^segment_[^_.]*_([^.]*)', 1) as writer,
    case when regexp_matches(regexp_extract(file_name, '^[^_]*_([^_.]*)', 1), '^[0-9]+$')
         then cast(to_timestamp(try_cast(regexp_extract(file_name, '^[^_]*_([^_.]*)', 1) as bigint)) as date)
    end as day, size_bytes
  from segment_files where starts_with(file_name, 'segment_') and ends_with(file_name, '.gz')),
c as (select source_file, count(*) as n, count(*) filter (where status = 'blank') as b,
    count(*) filter (where status = 'accepted') as a, count(*) filter (where status = 'rejected') as r
  from (""" + classified_lines_sql + """) group by source_file),
w as (select writer, day, count(*) as objects, count(*) filter (where size_bytes = 0) as empty_objects,
    coalesce(sum(n), 0) as lines, coalesce(sum(a), 0) as accepted, coalesce(sum(r), 0) as rejected,
    coalesce(sum(b), 0) as blank
  from segs left join c on c.source_file = segs.file_name group by writer, day)
select writer, day, objects::bigint as objects, empty_objects::bigint as empty_objects, lines::bigint as lines,
  accepted::bigint as accepted, rejected::bigint as rejected,
  case when lines - blank > 0 then round_even(rejected::double / (lines - blank) * 100 * 10, 0) / 10
       else 0.0 end as reject_rate_pct
from w
"""
