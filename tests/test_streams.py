"""Streams stop and resume from their checkpoint and end equal to batch."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from engagekit.functions.timecols import epoch_seconds
from engagekit.operators.traffic import category_daily_counts
from engagekit.plans.summaries import calendar_students
from engagekit.session import read_table
from engagekit.sources.ndjson import activity_rows, parse_lines, read_segment_lines
from engagekit.sources.summary_store import SummaryStore
from engagekit.streaming import aggregates
from engagekit.streaming.jobs import (STREAMS, _partials, ingested, run_activity_stream, run_ingest_stream,
                                      stream_category_counts, upsert_weekly_students)
from tests.rows import activity as activity_of
from tests.rows import most_rows


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in table order."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    pieces = ordered.repartitionByRange(parts, "_i").sortWithinPartitions("_i").drop("_i")
    pieces.write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_weekly_stream_resumes_and_equals_batch(spark, data_dir):
    activity = read_table(spark, os.path.join(data_dir, "sf0.01"), "activity")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split(spark, activity, staging, 4)
    arrive = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(files):
        os.link(os.path.join(staging, name), os.path.join(arrive, f"{i:03d}-{name}"))
        if i == 1:
            run_activity_stream(spark, "weekly_students", arrive, work, files_per_batch=1)
    streamed = run_activity_stream(spark, "weekly_students", arrive, work, files_per_batch=1)
    batch = calendar_students(activity)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    counts = run_activity_stream(spark, "category_counts", arrive, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                                 files_per_batch=1)
    expect = category_daily_counts(activity)
    assert counts.exceptAll(expect).count() == 0 and expect.exceptAll(counts).count() == 0


def _arrive(spark, rows, folder, name):
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (part,) = _split(spark, rows.coalesce(1), staging, 1)
    os.link(os.path.join(staging, part), os.path.join(folder, f"{name}-{part}"))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merged_batches_are_read_instead_of_the_old_ones(spark, data_dir):
    activity = read_table(spark, os.path.join(data_dir, "sf0.001"), "activity")
    arrive, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for i in range(5):
        _arrive(spark, activity.where(F.col("seq") % 5 == i), arrive, i)
    got = run_activity_stream(spark, "category_counts", arrive, work, files_per_batch=1, compact_after=3)
    assert _rows(got) == _rows(category_daily_counts(activity))
    table = _partials(spark, work)
    read = {f.split("/partials/")[1].split("/")[0] for f in table.read_all(spark).inputFiles() if "batch_id" not in f}
    assert read == {"snapshots"} and table.read_all(spark).count() == aggregates.daily_partials(activity).count()

    # A merge that fails half-way leaves the old snapshot and the new batch in use.
    _arrive(spark, activity.limit(50), arrive, 5)
    run_activity_stream(spark, "category_counts", arrive, work)
    whole = _rows(aggregates.merged(table.read_all(spark)))
    with pytest.raises(Exception, match="made-up failure"):
        table.compact(spark, lambda rows: aggregates.merged(rows).where(F.when(F.col("n") > 1, F.raise_error(F.lit("made-up failure")).cast("boolean")).otherwise(True)), 1)
    assert _rows(aggregates.merged(table.read_all(spark))) == whole
    table.compact(spark, aggregates.merged, 1)
    assert _rows(table.read_all(spark)) == whole


def test_only_weeks_with_new_activity_are_replaced_in_the_store(spark, data_dir):
    activity = read_table(spark, os.path.join(data_dir, "sf0.001"), "activity")
    arrive, work, store = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    early = epoch_seconds("server_timestamp") < 1705276800  # 2024-01-15, a Monday
    _arrive(spark, activity.where(early), arrive, 0)
    upsert_weekly_students(spark, arrive, work, store)
    _arrive(spark, activity.where(~early), arrive, 1)
    result = upsert_weekly_students(spark, arrive, work, store)
    assert _rows(result) == _rows(calendar_students(activity).select(result.columns))
    writes = {r["week_key"]: r["count"] for r in SummaryStore(spark, store).writes().groupBy("week_key").count().collect()}
    assert writes["2024_w01"] == writes["2024_w05"] == 1
    upsert_weekly_students(spark, arrive, work, store)  # nothing new
    assert SummaryStore(spark, store).writes().count() == sum(writes.values())


def test_ingest_stream_restart_loses_and_repeats_nothing(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "log_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.source_file, []).append((r.line_no, r.line))
    arrive = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = sorted(by_file)
    for i, name in enumerate(names):
        body = "\n".join(line for _, line in sorted(by_file[name])) + "\n"
        with open(os.path.join(arrive, name), "wb") as f:
            f.write(gzip.compress(body.encode()) if name.endswith(".gz") else body.encode())
        if i == len(names) // 2:
            run_ingest_stream(spark, arrive, work, files_per_batch=50)
    run_ingest_stream(spark, arrive, work, files_per_batch=50)
    got = ingested(spark, work, "accepted")
    want = activity_rows(parse_lines(read_segment_lines(spark, arrive)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.groupBy("source_file", "seq").count().where("count > 1").count() == 0


def test_rows_a_year_late_or_early_count_in_every_stream(spark, data_dir):
    activity = read_table(spark, os.path.join(data_dir, "sf0.001"), "activity")
    year = 365 * 86400
    shifted = [activity.limit(40).withColumn("server_timestamp", F.col("server_timestamp") + k) for k in (year, -year)]
    arrive = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [shifted[0], activity, shifted[1]]  # the year ahead comes first
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    for i, rows in enumerate(batches):
        staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        (name,) = _split(spark, rows.coalesce(1), staging, 1)
        os.link(os.path.join(staging, name), os.path.join(arrive, f"{i}-{name}"))
        run_activity_stream(spark, "category_counts", arrive, work)
    for kind, build in STREAMS.items():
        got = run_activity_stream(spark, kind, arrive, work)
        want = build(aggregates.daily_partials(whole))
        assert got.count() and sorted(map(str, got.collect())) == sorted(map(str, want.collect())), kind


@pytest.mark.parametrize("kind", ["rolling_scores", "rolling_events"])
def test_windows_are_made_without_shuffling_a_copy_for_each(spark, kind):
    rows = [(1704067200 + d * 7 * 86400, "qr_scan_success", "e1", f"u{i}", None) for d in range(3) for i in range(200)]
    windows = STREAMS[kind](aggregates.daily_partials(activity_of(spark, rows)))
    assert len(windows.collect()) == 21 * (200 if kind == "rolling_scores" else 1)
    assert most_rows(windows, "shuffleRecordsWritten") <= len(rows)


def test_streams_read_a_table_in_one_file_or_in_parts(spark, data_dir):
    one_file = os.path.join(data_dir, "sf0.001")
    in_parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert len(_split(spark, read_table(spark, one_file, "activity"), f"{in_parts}/activity.parquet", 3)) > 1
    want = sorted(map(tuple, stream_category_counts(spark, one_file).collect()), key=str)
    assert want
    assert sorted(map(tuple, stream_category_counts(spark, in_parts).collect()), key=str) == want
