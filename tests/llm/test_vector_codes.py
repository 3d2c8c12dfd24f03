"""Vector codes against plain Lloyd's rounds over all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from engagekit.llm import vector_codes as vc


def _plain(vectors: np.ndarray):
    parts = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        far = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p, k in np.ndindex(8, 0 if last else books.shape[1]):
            own = parts[codes[:, p] == k, p]
            books[p, k] = own.sum(axis=0) // len(own) if len(own) else books[p, k]
    return ["".join(f"{c:02x}" for c in row) for row in codes], far.min(axis=2).sum(axis=1).tolist(), books


def _vectors():
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(5, 24))
    near = centers[rng.integers(5, size=300)] + rng.normal(scale=0.01, size=(300, 24))
    return np.concatenate([near, np.repeat(centers[:1], 80, axis=0), rng.normal(size=(100, 24)), np.zeros((5, 24))]).astype(np.float32)


@pytest.mark.parametrize("block", [37, 4096])
def test_codes_equal_plain_rounds(spark, monkeypatch, block):
    monkeypatch.setattr(vc, "BLOCK_VECTORS", block)
    vectors = _vectors()
    codes, error, books = _plain(vectors)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(0, None, ""), (-1, [float("nan")] * 24, ""), (-2, [1.0, None], ""), (-3, [float("inf")], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(3)
    found, learned = vc.compress(table)
    found = found.orderBy("vec_id").collect()
    assert [r["code"] for r in found] == codes and [r["error"] for r in found] == error
    assert (learned == books).all()


def test_whole_subtrees_are_assigned_at_once():
    points = np.floor(_vectors()[:380, :3] * 4096).astype(np.int64)
    tree, book = vc.plant(points), points[:16]
    begin, end, entry = vc.assign(tree, book)
    found = np.empty(len(points), np.int64)
    for b, e, k in zip(begin, end, entry):
        found[tree.order[b:e]] = k
    assert (found == vc.nearest_entries(points, book)).all()
    assert sorted(np.concatenate([np.arange(b, e) for b, e in zip(begin, end)])) == list(range(len(points)))
    spread = vc.plant(np.repeat(np.array([[0, 0], [9000, 0]]), 500, axis=0))
    assert len(vc.assign(spread, np.array([[10, 0], [8000, 5]]))[0]) == 2


def test_few_short_and_large_vectors(spark):
    table = spark.createDataFrame([(None, [1e30]), (1, [0.5, -0.5]), (1, [0.5, -0.5]), (2, [])], "vec_id long, embedding array<double>")
    found, books = vc.compress(table)
    assert {r["error"] for r in found.collect()} == {0} and books.shape == (8, 4, 1)
    assert vc.compress(table.limit(0))[0].count() == 0
