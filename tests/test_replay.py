"""Replays of past runs against plain versions."""

from __future__ import annotations

import datetime as dt

from engagekit.plans import replay
from tests.compare import data_root, duck, spark_rows


def _plain_history(con, first, last):
    """The monthly section day by day, from queries over the stored tables."""
    done = con.execute("""select week_key, max(d) from (select week_key, summary, min(written_at)::date as d from summary_writes
                          group by all) group by week_key having count(*) = 3""").fetchall()
    rows, shown, day = [], None, first
    while day <= last:
        refresh = shown is None or day.day == 1 or not shown[2]
        if refresh:
            weeks = sorted(w for w, d in done if d <= day)[-4:]
            counts = [con.execute(f"select count(distinct {k}) from week_{t} where week_key in (select unnest(?))", [weeks]).fetchone()[0]
                      for t, k in (("students", "user_id"), ("events", "target_id"), ("posts", "target_id"))]
            best = con.execute("""select target_id from (select target_id, sum(views) as v, sum(likes) + sum(comment_views) as n from week_posts
                where week_key in (select unnest(?)) group by all)
                order by case when v > 0 then round_even(n::double / v * 100 * 10, 0) / 10 else 0 end desc, v desc, target_id limit 1""", [weeks]).fetchone()
            shown = (day, weeks, *counts, best and best[0])
        rows.append((day, "refresh" if refresh else "carry", shown[0], tuple(shown[1]), *shown[2:]))
        day += dt.timedelta(1)
    return rows


def test_monthly_history_equals_plain_version(spark):
    root = data_root("sf0.01")
    first, last = dt.date(2023, 12, 15), dt.date(2024, 2, 1)  # begins before the first week is complete
    found = spark_rows(replay.monthly_section_history(spark, root, first, last))
    assert found == sorted(_plain_history(duck(root), first, last), key=repr)


def test_a_repeated_run_date_leaves_one_publication(spark, tmp_path):
    root, boards = data_root("sf0.001"), str(tmp_path / "boards")
    whole = spark_rows(replay.daily_run_replay(spark, root, boards_root=boards))
    again = replay.daily_run_replay(spark, root, dt.date(2024, 1, 20), dt.date(2024, 1, 21), boards_root=boards)
    assert [r[:-1] for r in spark_rows(again)] == [r[:-1] for r in whole]
    nothing = spark.createDataFrame([], again.schema)
    left = replay.publish_leaderboards(nothing, [dt.date(2024, 1, 20)], boards)
    assert {r["run_date"] for r in left.select("run_date").distinct().collect()} == {r[0] for r in whole} - {dt.date(2024, 1, 20)}
