"""Labels from the directories and printable summary cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagekit.functions.text import percent_cell, printable_cell, whole_number_cell
from engagekit.operators.enrich import dedup_users, with_display_name, with_event_name, with_snippet

ID = "abcdefgh-1234"


def test_display_names(spark):
    users = spark.createDataFrame([(ID, " Ada", "Park\t"), ("x2345678-9", "Ada", None),
                                   ("x2345678-9", "Ada", None)], "id string, first_name string, last_name string")
    keys = spark.createDataFrame([(ID,), ("x2345678-9",), ("zz999999-0",)], "user_id string")
    out = {r.user_id: (r.matched, r.display_name) for r in with_display_name(keys, users).collect()}
    assert out == {ID: (True, "Ada Park (abcdefgh)"), "x2345678-9": (True, "Ada (x2345678)"),
                   "zz999999-0": (False, "User (zz999999)")}
    assert {r.id: r.copies for r in dedup_users(users).collect()} == {ID: 1, "x2345678-9": 2}


def test_event_names_and_snippets(spark):
    events = spark.createDataFrame([("E1aaaaaaa", "Fair"), ("E2aaaaaaa", None)], "id string, name string")
    keys = spark.createDataFrame([("E1aaaaaaa",), ("E2aaaaaaa",), (ID,)], "target_id string")
    names = {r.target_id: r.name for r in with_event_name(keys, events).collect()}
    assert names == {"E1aaaaaaa": "Fair", "E2aaaaaaa": "Unknown Event", ID: "Event (abcdefgh)"}
    posts = spark.createDataFrame([("P40", "x" * 40), ("P41", "y" * 41), ("Pnull", None), ("Pnl", "a\nb")],
                                  "id string, content string")
    keys = spark.createDataFrame([("P40",), ("P41",), ("Pnull",), ("Pnl",), (ID,)], "target_id string")
    snip = {r.target_id: r.content_snippet for r in with_snippet(keys, posts).collect()}
    assert snip == {"P40": "x" * 40, "P41": "y" * 40 + "...", "Pnull": "Post", "Pnl": "a\nb",
                    ID: "Post (abcdefgh)"}


def test_cells(spark):
    df = spark.createDataFrame([(None, 1234567, 66.7, "a" * 26, "b" * 27, "é中x")],
                               "n long, big long, pct double, c26 string, c27 string, u string")
    r = df.select(whole_number_cell(F.col("n")), whole_number_cell(F.col("big")), percent_cell(F.col("pct")),
                  printable_cell(F.col("c26")), printable_cell(F.col("c27")), printable_cell(F.col("u"))).collect()[0]
    assert list(r) == ["N/A", "1,234,567", "66.7%", "a" * 26, "b" * 23 + "...", "é?x"]
