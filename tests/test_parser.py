"""Which log lines are accepted, rejected and dropped.  All lines are made up for the test."""

from __future__ import annotations

import json

import pytest

from engagekit.sources.ndjson import parse_lines

GOOD = {"e": "like", "id": "p1", "t": 3, "u": "u1", "yr": "Junior"}


def _line(payload, timestamp=1706000000, **more):
    return json.dumps({"timestamp": timestamp, "payload": payload, **more})


CASES = {
    "text payload": (_line(json.dumps(GOOD)), "accepted"),
    "object payload": (_line(GOOD), "accepted"),
    "nested field with a known name": (_line(json.dumps({**GOOD, "meta": {"id": 5, "t": "x"}})), "accepted"),
    "single quotes": (_line(json.dumps(GOOD)).replace('"timestamp"', "'timestamp'"), "rejected"),
    "garbage after the object": (_line(json.dumps(GOOD)) + " tail", "rejected"),
    "bracket after the object": (_line(json.dumps(GOOD)) + "]", "rejected"),
    "two objects": (_line(json.dumps(GOOD)) + _line(json.dumps(GOOD)), "rejected"),
    "two objects with a comma": (_line(json.dumps(GOOD)) + "," + _line(json.dumps(GOOD)), "rejected"),
    "cut off": (_line(json.dumps(GOOD))[:-4], "rejected"),
    "array": ("[1]", "rejected"),
    "payload text with a tail": (_line(json.dumps(GOOD) + " tail"), "rejected"),
    "payload text is broken": (_line("{bad"), "rejected"),
    "t is text": (_line(json.dumps({**GOOD, "t": "3"})), "rejected"),
    "t is a fraction": (_line(json.dumps({**GOOD, "t": 3.5})), "rejected"),
    "u is a number": (_line(json.dumps({**GOOD, "u": 7})), "rejected"),
    "timestamp is text": (_line(json.dumps(GOOD), "1706000000"), "rejected"),
    "timestamp is null": (_line(json.dumps(GOOD), None), "rejected"),
    "NaN in the envelope": (_line(GOOD, x=float("nan")), "rejected"),
    "Infinity in the payload text": (_line(json.dumps({**GOOD, "x": float("inf")})), "rejected"),
    "no payload and no timestamp": ('{"a": 1}', "dropped"),
    "payload without type, bad timestamp": (_line("{}", "x"), "dropped"),
    "null payload": (_line(None), "dropped"),
    "blank": ("  ", "blank"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, 1, line) for name, (line, _) in CASES.items()]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    return {r.source_file: r for r in parse_lines(lines).collect()}


@pytest.mark.parametrize("name", CASES)
def test_status(parsed, name):
    assert parsed[name].status == CASES[name][1]


@pytest.mark.parametrize("name", ["text payload", "object payload", "nested field with a known name"])
def test_fields(parsed, name):
    r = parsed[name]
    assert (r.timestamp, r.event_type, r.target_id, r.metric_value, r.user_id, r.college_year) == (
        1706000000, "like", "p1", 3, "u1", "Junior")
