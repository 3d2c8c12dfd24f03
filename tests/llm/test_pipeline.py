"""The stages of the corpus pipeline on small corpora.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from engagekit.session import read_table

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(8)


def _prose(n):
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", "Which of these made up words is the longest one of all the words here")],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_copy_stays_whatever_its_id(spark, folder):
    text, other = _prose(80), _prose(80)
    docs = _documents(spark, [(None, text), (None, text), (1, text), (1, text), (1, other), (None, None), (7, "")])
    left = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted([text, other, ""])


def test_contaminated_rows_go_without_an_id(spark, folder):
    item = read_table(spark, folder, "benchmark").first()["text"]
    clean = _prose(60)
    docs = _documents(spark, [(None, item.upper()), (3, f"{clean} {item}"), (3, clean), (None, clean), (4, None)])
    left = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == sorted([(3, clean), (0, clean), (4, "")])


def test_repeated_lines_go_and_empty_documents_with_them(spark, folder):
    line, own = _prose(12), _prose(12)
    docs = _documents(spark, [(1, line), (2, f"{own}\n{line}"), (3, line), (None, line)])
    left = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert sorted((r["doc_id"], r["text"], r["n_chars"]) for r in left.collect()) == [(1, line, len(line)), (2, own, len(own))]


def test_whole_pipeline(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, root, "documents")
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "copy"]
    rows = result.select("doc_id", "copy").collect()
    assert 0 < len({r["doc_id"] for r in rows}) <= docs.count() and len(set(rows)) == len(rows)
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
