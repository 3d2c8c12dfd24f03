"""Jobs on who comes back and who goes where: related events, turnout forecasts and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.numeric import guarded_ratio
from engagekit.operators import guests, overlap, turnout_model
from engagekit.operators.enrich import with_display_name
from engagekit.session import read_table


def related_events(spark: SparkSession, root: str) -> DataFrame:
    """For each campus event, the ten others whose attendees overlap most with its own."""
    return overlap.related_events(read_table(spark, root, "week_students"))


def turnout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast check-ins of each event and week, learned from earlier weeks, beside the real turnout."""
    return turnout_model.forecast_turnout(read_table(spark, root, "week_events"))


def event_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten events of the newest stored week for each student, by where students with the same past events went."""
    events = read_table(spark, root, "week_events")
    newest = F.broadcast(events.agg(F.max("week_key").alias("week_key")))  # one row
    return overlap.recommend_events(read_table(spark, root, "week_students"), events.join(newest, "week_key", "left_semi"))


def event_guest_list(spark: SparkSession, root: str) -> DataFrame:
    """Who stands as coming to each event, who withdrew and who checked in, with names."""
    found = with_display_name(guests.guest_list(read_table(spark, root, "activity")), read_table(spark, root, "app_users"))
    return found.select("target_id", "user_id", "display_name", "rsvp", "checked_in_at")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first activity, the share of those students who are active in each later week.

    Every later week has a row, also one in which nobody returned.
    """
    active = read_table(spark, root, "week_students").select("user_id", "week_key").distinct()
    first = active.groupBy("user_id").agg(F.min("week_key").alias("cohort_week"))
    counts = active.join(first, "user_id").groupBy("cohort_week", F.col("week_key").alias("active_week")).agg(F.count("*").alias("n"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_students"))
    weeks = active.select(F.col("week_key").alias("active_week")).distinct()
    grid = sizes.join(F.broadcast(weeks), F.col("active_week") > F.col("cohort_week"))  # at most a row for every two weeks
    found = grid.join(counts, ["cohort_week", "active_week"], "left").withColumn("active_students", F.coalesce("n", F.lit(0).cast("long")))
    return found.select("cohort_week", "active_week", "cohort_students", "active_students",
                        guarded_ratio(F.col("active_students"), F.col("cohort_students"), 1, percent=True).alias("retention_pct"))


# ------------------------------------------------------------ reference SQL (DuckDB)

RELATED_EVENTS_SQL = """
with a as (select distinct user_id, e from (select user_id, unnest(attended_event_ids) as e from week_students) where e is not null),
n as (select e, count(*) as n from a group by e),
p as (select x.e as target_id, y.e as related_id, count(*) as shared from a x join a y using (user_id) where x.e <> y.e group by all),
s as (select p.*, shared / (t.n + r.n - shared) as similarity from p join n t on t.e = target_id join n r on r.e = related_id)
select target_id, row_number() over w as rank, related_id, shared as shared_attendees, similarity
from s window w as (partition by target_id order by similarity desc, related_id) qualify rank <= 10
"""

COHORT_RETENTION_SQL = """
with a as (select distinct user_id, week_key from week_students),
f as (select user_id, min(week_key) as c from a group by user_id),
s as (select c, count(*) as n from f group by c),
g as (select s.*, w.week_key as w from s join (select distinct week_key from a) w on w.week_key > c),
k as (select c, week_key as w, count(*) as m from a join f using (user_id) group by all)
select c as cohort_week, w as active_week, n as cohort_students, coalesce(m, 0) as active_students,
  round_even(coalesce(m, 0)::double / n * 100 * 10, 0) / 10 as retention_pct
from g left join k using (c, w)
"""

EVENT_RECOMMENDATIONS_SQL = """
with a as (select distinct user_id, e from (select user_id, unnest(attended_event_ids) as e from week_students) where e is not null),
n as (select e, count(*) as n from a group by e),
c as (select distinct target_id as e from week_events where week_key = (select max(week_key) from week_events)),
p as (select x.e as past, y.e as e, count(*) as shared from a x join a y using (user_id) where x.e <> y.e and y.e in (from c) group by all),
s as (select past, p.e, shared * 1000000 // (t.n + r.n - shared) as similarity from p join n t on t.e = past join n r on r.e = p.e),
k as (select user_id, s.e, sum(similarity)::bigint as score from a join s on a.e = past group by all)
select user_id, row_number() over w as rank, e as event_id, score from k where score > 0 and (user_id, e) not in (select (user_id, e) from a)
window w as (partition by user_id order by score desc, e) qualify rank <= 10
"""

EVENT_GUEST_LIST_SQL = """
with r as (select *, case when server_timestamp > 100000000000 then server_timestamp // 1000 else server_timestamp end as sec
  from activity where server_timestamp is not null and target_id is not null and user_id is not null
    and event_type in ('rsvp_success', 'rsvp_cancel', 'qr_scan_success')),
g as (select target_id, user_id, min(sec) filter (where event_type = 'qr_scan_success') as first,
    last(event_type order by sec, source_file, seq, event_type) filter (where event_type <> 'qr_scan_success') as latest
  from r group by all),
d as (select id, max(struct_pack(a := coalesce(first_name, ''), b := coalesce(last_name, ''))) as p from app_users group by id)
select target_id, user_id, case when d.id is null then 'User' else
    regexp_replace(d.p.a || ' ' || d.p.b, '^[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+|[\\s\\x{a0}\\x{2000}-\\x{200a}\\x{3000}]+$', '', 'g')
    end || ' (' || left(user_id, 8) || ')' as display_name,
  case latest when 'rsvp_success' then 'going' when 'rsvp_cancel' then 'cancelled' else 'none' end as rsvp,
  to_timestamp(first) as checked_in_at
from g left join d on d.id = user_id
"""
