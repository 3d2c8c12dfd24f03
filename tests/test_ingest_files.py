"""Reading segment objects from files, line classification and pruning."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import tracemalloc

import pyarrow as pa
from engagekit.sources.ndjson import _line_reader, activity_rows, parse_lines, read_segment_lines, rejected_lines
from engagekit.sources.ndjson import without_condemned_segments


def _env(e="like", **extra):
    payload = {"e": e, "id": "P1", "u": "U1", "yr": "Junior"}
    return json.dumps({"timestamp": 1706600000, "payload": json.dumps(payload), **extra})


# Made-up log lines, some deliberately broken for the test.
GOOD = [_env(), _env("view_post", client="ios-1"), ""]
BAD = [_env(), "not json", '{"timestamp": 1706600000, "payload": "{bad"}',
       json.dumps({"timestamp": 1706600000, "payload": json.dumps({"e": "like", "t": "abc"})}),
       json.dumps({"payload": json.dumps({"e": "like"})}),
       json.dumps({"timestamp": 1706600000, "payload": {}}),
       json.dumps({"timestamp": 1706600000, "payload": {"e": "like", "t": 3}})]


def _folder():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    def put(name, data):
        with open(os.path.join(d, name), "wb") as f:
            f.write(data)
    put("segment_1706600000_w1.log.gz", gzip.compress(("\n".join(GOOD) + "\n").encode()))
    put("segment_1706600100_w2.log.gz", gzip.compress("\n".join(BAD).encode()))
    put("segment_1705449599_w3.log.gz", gzip.compress(_env().encode()))
    put("segment_x_w4.log.gz", gzip.compress(_env().encode()))
    put("segment_1706600200_w5.log.gz", b"")
    put("segment_1706600300_w6.log.gz", b"not gzip at all")
    put("segment_1706600400_w7.log", _env().encode())
    put("other_1706600000.gz", gzip.compress(_env().encode()))
    half = gzip.compress(("\n".join([_env()] * 2000)).encode())
    put("segment_1706600500_w8.log.gz", half[: len(half) // 2])
    return d


def test_lines_from_files(spark):
    d = _folder()
    lines = read_segment_lines(spark, d)
    counts = {r.source_file: r["count"] for r in lines.groupBy("source_file").count().collect()}
    assert counts["segment_1706600000_w1.log.gz"] == 3
    assert counts["segment_1706600100_w2.log.gz"] == len(BAD)
    assert "segment_1706600200_w5.log.gz" not in counts and "segment_1706600300_w6.log.gz" not in counts
    assert 0 < counts["segment_1706600500_w8.log.gz"] < 2000
    nums = sorted(r.line_no for r in lines.where("source_file = 'segment_1706600100_w2.log.gz'").collect())
    assert nums == list(range(1, len(BAD) + 1))


def test_classification_and_strict_mode(spark):
    d = _folder()
    lines = read_segment_lines(spark, d).where("source_file like 'segment_17066000%' or source_file like 'segment_17066001%'")
    parsed = parse_lines(lines)
    status = {(r.source_file[-9:], r.line_no): r.status for r in parsed.collect()}
    assert [status[("w2.log.gz", i)] for i in range(1, 8)] == [
        "accepted", "rejected", "rejected", "rejected", "rejected", "dropped", "accepted"]
    assert status[("w1.log.gz", 3)] == "blank"
    assert rejected_lines(parsed).count() == 4
    acc = activity_rows(parsed).collect()
    assert {(r.source_file[-9:], r.seq, r.metric_value) for r in acc} == {
        ("w1.log.gz", 1, None), ("w1.log.gz", 2, None), ("w2.log.gz", 1, None), ("w2.log.gz", 7, 3)}
    strict = activity_rows(without_condemned_segments(parsed)).collect()
    assert {r.source_file[-9:] for r in strict} == {"w1.log.gz"}


def test_category_views_partition_the_rows(spark):
    from engagekit.config import CATEGORY_TYPES
    from engagekit.operators.traffic import category_view
    from tests.rows import activity
    df = activity(spark, [("like", "P1", "A", None), ("rsvp_click", "E1", "A", None), ("check_rank", None, "A", None),
                          ("session_end", None, "A", None), ("app_open", None, "A", None), ("Like", "P1", "A", None)])
    sizes = {c: category_view(df, c).count() for c in list(CATEGORY_TYPES) + ["other"]}
    assert sizes == {"posts": 1, "events": 1, "feed_ui": 1, "sessions": 1, "other": 2}


def test_missing_timestamp_does_not_condemn_its_segment(spark):
    # Made-up lines: one good, one without a timestamp.
    rows = [("segment_1706600000_w9.log.gz", 1, _env()),
            ("segment_1706600000_w9.log.gz", 2, json.dumps({"payload": json.dumps({"e": "like"})}))]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    parsed = parse_lines(lines)
    assert [r.status for r in parsed.orderBy("line_no").collect()] == ["accepted", "rejected"]
    kept = activity_rows(without_condemned_segments(parsed)).collect()
    assert [r.seq for r in kept] == [1]


def _read_lines(objects, batch_bytes=4 << 20):
    """Lines of (name, content) as the workers read them, in batches."""
    names, contents = zip(*objects)
    table = pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], names=["source_file", "content"])
    return _line_reader(batch_bytes)(iter([table]))


def test_long_objects_are_read_piece_by_piece():
    text = b"".join(b'{"timestamp": %d, "payload": "made up"}\n' % i for i in range(400_000))
    objects = [("segment_1.gz", gzip.compress(text, 1))]
    assert next(_read_lines(objects)).num_rows  # loads what the reader imports
    tracemalloc.start()
    found = sum(batch.num_rows for batch in _read_lines(objects, 1 << 20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 400_000 and peak < len(text) / 2


def test_lines_of_whole_and_damaged_objects():
    # Made-up objects, some damaged on purpose.
    long = b"x" * 200_000 + b"\r\n\n" + "caf\u00e9 \u2028".encode() + b"\xff\xc3\n" + b"end"
    one, two = gzip.compress(long), gzip.compress(b"second\n")
    lines = ["x" * 200_000, "", "caf\u00e9 \u2028\ufffd\ufffd", "end"]
    wrong_sum = one[:-8] + bytes(4) + one[-4:]
    cases = {"a.gz": (one, lines), "b.gz": (one + two, [*lines[:3], "endsecond"]), "c.gz": (two + wrong_sum, ["second"]), "d.gz": (wrong_sum, []),
             "e.gz": (one + b"\0" * 9, lines), "f.gz": (b"plain", []), "g.gz": (b"", []), "h.gz": (None, []), "i": (long, lines), "j": (b"\n", [""]),
             "k.gz": (gzip.compress(b""), []), "l.gz": (two[:-8], ["second"])}
    found = {name: [] for name in cases}
    for batch in _read_lines([(name, content) for name, (content, _) in cases.items()], 1):
        for row in batch.to_pylist():
            found[row["source_file"]].append(row["line"])
            assert row["line_no"] == len(found[row["source_file"]])
    assert found == {name: want for name, (_, want) in cases.items()}
