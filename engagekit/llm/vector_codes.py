"""Compression of vectors to short codes with learned codebooks.

Vectors are cut into equal parts, and every part is replaced by the number of the nearest
entry in the codebook of its position.  Codebooks are learned by Lloyd's rounds: assign
all parts to their nearest entries, then move each entry to the mean of its parts.

Assigning is the work, and cover trees save most of it.  Each block of vectors keeps one tree
for each part position: nodes at nested levels with halving radii, parts sorted so
that every subtree is a range, and running sums over them.  If one entry is nearest to a node
by more than twice the node's radius, it is nearest to the whole subtree, whose sum is
one subtraction.  Only the other nodes are opened, down to comparing single parts.

All arithmetic that decides a result is on whole numbers, so results do not depend on how
the table is partitioned.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
STEPS = 4096             # steps that a component of 1 has
MOST_STEPS = 1 << 24     # larger components count as this, so that squared distances fit 64 bits
BLOCK_VECTORS = 4096
LEAF = 16                # parts that a leaf holds on average


@dataclass
class Tree:
    """A cover tree over the parts of a block at one position.

    ``order`` sorts the parts so that each node is a range of them; nodes are listed level by level.
    """

    order: np.ndarray    # number of each part in its block
    points: np.ndarray   # the parts in that order
    begin: np.ndarray    # range of each node
    end: np.ndarray
    center: np.ndarray   # place of each node's own part
    radius: np.ndarray   # the farthest of its parts from it
    parent: np.ndarray   # node above, -1 at the top
    level: np.ndarray    # first node of each level, then the number of nodes


def _far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a.astype(np.float64) - b) ** 2).sum(axis=-1))


def plant(points: np.ndarray) -> Tree:
    """Build the tree of some parts, given as rows of whole numbers.

    Centers are chosen one by one, each the farthest from those before it.  Those chosen at more
    than a given distance are therefore a prefix, and each level takes the prefix of half the
    radius of the level above.
    """
    n = len(points)
    near, own = _far(points, points[0]), np.zeros(n, np.int64)
    chosen, gaps, nearest = [0], [np.inf], [own]
    while len(chosen) < math.ceil(n / LEAF) and near.max() > 0:
        gaps.append(near.max())
        chosen.append(int(near.argmax()))
        far = _far(points, points[chosen[-1]])
        own = np.where(far < near, len(chosen) - 1, own)
        near = np.minimum(near, far)
        nearest.append(own)
    gaps, sizes = np.array(gaps), [1]
    while sizes[-1] < len(chosen):
        sizes.append(max(sizes[-1] + 1, int((gaps > gaps[sizes[-1]] / 2).sum())))
    # Nodes of a level belong to the nearest center of the level above, and so do their parts.
    of_level = [nearest[-1]]
    for size in sizes[-2::-1]:
        of_level.append(nearest[size - 1][np.array(chosen)][of_level[-1]])
    of_level.reverse()
    order = np.lexsort(of_level[::-1])
    begin, end, center, radius, parent, level, place = [], [], [], [], [], [0], np.argsort(order)
    above = np.full(n, -1)
    for own in of_level:
        own = own[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        last = np.append(first[1:], n)
        middle = place[np.array(chosen)[own[first]]]
        node = np.repeat(np.arange(len(first)), last - first)
        begin.append(first)
        end.append(last)
        center.append(middle)
        radius.append(np.maximum.reduceat(_far(points[order], points[order][middle][node]), first))
        parent.append(above[first])
        above = node + level[-1]
        level.append(level[-1] + len(first))
    return Tree(order.astype(np.int32), points[order].astype(np.int32), *map(np.concatenate, (begin, end, center, radius, parent)), np.array(level))


def nearest_entries(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest codebook entry of each part, the first of equally near ones, compared exactly."""
    return ((points[:, None, :].astype(np.int64) - book[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)


def assign(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the tree's parts with one nearest entry each: begin, end and entry."""
    # An entry equal to an earlier one never wins, so it does not make a node ambiguous.
    rival = (book[:, None, :] != book[None, :, :]).any(axis=2)
    found, opened = [], np.ones(1, bool)
    for first, last in zip(tree.level, tree.level[1:]):
        nodes = np.arange(first, last)
        if first:
            nodes = nodes[opened[tree.parent[nodes]]]
        far = _far(tree.points[tree.center[nodes]][:, None, :], book[None, :, :])
        best = far.argmin(axis=1)
        others = np.where(rival[best], far, np.inf).min(axis=1)
        sure = far[np.arange(len(nodes)), best] + 2 * tree.radius[nodes] < others * (1 - 1e-9)
        found.append((tree.begin[nodes[sure]], tree.end[nodes[sure]], best[sure]))
        left = nodes[~sure]
        opened = np.zeros(last, bool)
        opened[left] = True
    size = tree.end[left] - tree.begin[left]
    single = np.repeat(tree.begin[left] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    found.append((single, single + 1, nearest_entries(tree.points[single], book)))
    return tuple(map(np.concatenate, zip(*found)))


def in_steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole steps, filled up with zeros and cut into parts: vector, part, component."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    steps = np.zeros((len(vectors), PARTS * width), np.int64)
    inside = np.arange(PARTS * width)[None, :] < lengths[:, None]
    steps[inside] = np.clip(np.floor(vectors.flatten().to_numpy() * STEPS), -MOST_STEPS, MOST_STEPS)
    return steps.reshape(len(vectors), PARTS, width)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Tree]]]:
    for batch in batches:
        for kept, trees in zip(batch["kept"], batch["trees"]):
            yield kept.values, pickle.loads(trees.as_py())


def _next_books(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry to the mean of its parts, rounded down; one without parts stays."""
    def add_up(batches):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # of each component, then the number of parts
        for _, trees in _trees(batches):
            for tree, book, sums in zip(trees, books, total):
                begin, end, entry = assign(tree, book)
                running = np.zeros((len(tree.points) + 1, book.shape[1] + 1), np.int64)
                np.cumsum(np.pad(tree.points, ((0, 0), (0, 1)), constant_values=1), axis=0, dtype=np.int64, out=running[1:])
                np.add.at(sums, entry, running[end] - running[begin])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    found = planted.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(books[..., 0].size * (books.shape[2] + 1), np.int64)  # as many numbers as all codebooks hold
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(*books.shape[:2], -1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
             keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Replace vectors by codes; returns the rows with code and error, and the codebooks.

    The codebooks hold whole steps of 1/4096 by part, entry and component.  They start as the
    vectors with the smallest ids (equal ids by vector, null ids last; fewer entries if there are
    fewer vectors) and take six rounds.  ``code`` has two hexadecimal digits for each part and
    ``error`` the squared distance to the entries in steps.  ``keep`` names the other columns to
    return (default: all but the vector); one that has the name of a new column is replaced.

    Rows whose vector is null or has a component that is null or not finite are left out.  A shorter
    vector is taken to end in zeros, and components beyond 4096 count as 4096.
    """
    keep = [c for c in (vectors.columns if keep is None else keep) if c not in ("code", "error", *([vector] if keep is None else []))]
    rows = vectors.select(F.struct(*(vectors[c] for c in keep)).alias("kept"), vectors[vec_id].alias("id"),
                          vectors[vector].cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))))
    width = math.ceil((rows.agg(F.max(F.size("vector"))).first()[0] or 1) / PARTS)

    def grow(batches):
        for batch in batches:
            for i in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(i, BLOCK_VECTORS)
                parts = in_steps(block["vector"], width)
                trees = [plant(parts[:, p]) for p in range(PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(block)], block["kept"]), pa.array([pickle.dumps(trees)], pa.binary())],
                    names=["kept", "trees"])

    kept = rows.schema["kept"].dataType.simpleString()
    planted = stored(rows.select("kept", "vector").mapInArrow(grow, f"kept array<{kept}>, trees binary"), "vector-trees")
    start = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    books = in_steps(start, width).transpose(1, 0, 2)
    for _ in range(ROUNDS if len(start) else 0):
        books = _next_books(planted, books)

    def encode(batches):
        for own, trees in _trees(batches):
            codes, error = np.empty((len(own), PARTS), np.uint8), np.zeros(len(own), np.int64)
            for p, (tree, book) in enumerate(zip(trees, books)):
                begin, end, entry = assign(tree, book)
                order = np.argsort(begin)
                entry = np.repeat(entry[order], (end - begin)[order])
                codes[tree.order, p] = entry
                error[tree.order] += ((tree.points - book[entry]) ** 2).sum(axis=1)
            digits = codes.tobytes().hex()
            texts = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([own, pa.array(texts, pa.string()), pa.array(error)], names=["kept", "code", "error"])

    coded = planted.mapInArrow(encode, f"kept {kept}, code string, error long")
    return coded.select(*(F.col("kept")[c].alias(c) for c in keep), "code", "error"), books
