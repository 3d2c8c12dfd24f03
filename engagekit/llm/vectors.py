"""Near-duplicate embeddings: all pairs above a cosine, found with a cover tree.

A bounded set of pivots forms nested levels whose radii halve.  Every vector belongs
to its nearest pivot, so each node of the tree has an exact covering radius over all
data.  Two nodes are compared, level by level from the top, only if the distance of
their pivots less both radii leaves room for a pair; the vectors of the leaf pairs
that remain are compared directly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.llm.storage import stored

COSINE = 0.95
LEAF_VECTORS = 8192    # vectors of one leaf that a task compares; larger leaves are split
MOST_PIVOTS = 2048
PIVOT_SAMPLE = 8192    # vectors from which pivots are chosen; results do not depend on it
STRIP = 1024
ROUNDING = 1e-5        # single-precision cosines this near to the limit are computed again in double


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def choose_pivots(sample: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots, each the sample's farthest vector from those before it, and those distances.

    The pivots at more than any radius from all earlier ones are a prefix, so the
    levels of the tree are nested prefixes of this list.
    """
    chosen, gaps = [0], [2.0]
    near = _distance(sample @ sample[0])
    while len(chosen) < min(most, len(sample)) and near.max() > 0:
        gaps.append(float(near.max()))
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distance(sample @ sample[chosen[-1]]))
    return sample[chosen], np.array(gaps)


def leaf_pairs(pivots: np.ndarray, gaps: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
    """Pairs of leaves (first <= second) that can hold two vectors at most ``reach`` apart."""
    sizes, radius = [], 2.0
    while not sizes or sizes[-1] < len(pivots):
        sizes.append(max(1, int((gaps > radius).sum())))
        radius = radius / 2 if sizes[-1] < (gaps > 0).sum() else 0.0
    apart = _distance(pivots @ pivots.T)
    above, cover = [], [radii]
    for upper, lower in zip(sizes[-2::-1], sizes[:0:-1]):
        parent = np.where(np.arange(lower) < upper, np.arange(lower), apart[:lower, :upper].argmin(axis=1))
        wide = np.zeros(upper)
        np.maximum.at(wide, parent, apart[np.arange(lower), parent] + cover[-1])
        above.append(parent)
        cover.append(wide)
    near = np.ones((sizes[0], sizes[0]), bool)
    for parent, radius in zip(above[::-1], cover[-2::-1]):
        n = len(parent)
        room = radius[:, None] + radius[None, :] + reach + 1e-9
        near = near[np.ix_(parent, parent)] & (apart[:n, :n] <= room)
    return np.argwhere(np.triu(near))


def _merged(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row and column reaches through the links of this block."""
    most = np.iinfo(np.int64).max
    while True:
        low = np.minimum(columns, np.where(linked, rows[:, None], most).min(axis=0))
        new = np.minimum(rows, np.where(linked, low[None, :], most).min(axis=1))
        if (new == rows).all() and (low == columns).all():
            return rows, columns
        rows, columns = new, low


def compare(group: pa.Table, cosine: float) -> pa.Table:
    """Compare two sets of vectors, or one with itself, and count the links of each.

    Returns node, the smallest node that it reaches here, and how many vectors it is
    linked to.  No list of pairs is made, so a dense group costs no extra memory.
    """
    sides = [group.filter(pc.equal(group["side"], s)).sort_by("node").combine_chunks() for s in (0, 1)]
    own = len(sides[1]) == 0
    sides = [sides[0], sides[0]] if own else sides
    nodes, copies = ([s[c].to_numpy() for s in sides] for c in ("node", "copies"))
    exact = [unit_rows(s["vector"].chunk(0)) if len(s) else np.empty((0, 1)) for s in sides]
    out = []
    if all(map(len, sides)):
        rough = [x.astype(np.float32) for x in exact]
        for i in range(0, len(nodes[0]), STRIP):
            product = rough[0][i:i + STRIP] @ rough[1].T
            linked = product >= cosine + ROUNDING
            r, c = np.nonzero(np.abs(product - cosine) < ROUNDING)
            linked[r, c] = np.einsum("ij,ij->i", exact[0][i + r], exact[1][c]) >= cosine
            if own:
                linked &= np.arange(len(nodes[1]))[None, :] > np.arange(i, i + len(linked))[:, None]
            r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if len(r):
                linked = linked[np.ix_(r, c)]
                low = _merged(linked, nodes[0][i + r], nodes[1][c])
                out += [(nodes[0][i + r], low[0], linked @ copies[1][c]), (nodes[1][c], low[1], copies[0][i + r] @ linked)]
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=["node", "least", "links"])


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors at or above a cosine, whatever their other columns say.

    Returns one row for each row: its id, n_links (other vectors linked directly),
    component_id (the smallest id reachable by links) and kept (whether it is that id).
    Equal vectors are compared once.  A vector that is null, empty or zero or has a
    component that is null or not finite has no links, nor has one without an id, whose
    component_id is null.  A shorter vector is taken to end in zeros.  Rows with the same id
    count as different vectors but share a component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    dims = rows.where(usable).agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector")))
    rows = rows.select("id", F.when(usable, padded).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").cast("long").alias("node"), F.count("*").alias("copies")), "vectors")
    total = distinct.count()
    sample = distinct.select("node", "vector").orderBy(F.xxhash64("node")).limit(PIVOT_SAMPLE).toArrow()
    if total:
        pivots, gaps = choose_pivots(unit_rows(sample["vector"].combine_chunks()),
                                     min(MOST_PIVOTS, math.ceil(total / LEAF_VECTORS)))
    else:
        pivots, gaps = np.zeros((1, dims)), np.array([2.0])

    def assign(batches):
        for batch in batches:
            near = unit_rows(batch["vector"]) @ pivots.T
            leaf = near.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf), pa.array(_distance(near[np.arange(len(leaf)), leaf]))],
                names=["node", "copies", "vector", "leaf", "far"])

    leaves = stored(distinct.select("node", "copies", "vector").mapInArrow(
        assign, "node long, copies long, vector array<double>, leaf long, far double"), "leaves")
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for leaf, size, far in leaves.groupBy("leaf").agg(F.count("*"), F.max("far")).collect():  # one row for each pivot
        sizes[leaf], radii[leaf] = size, far
    pairs = leaf_pairs(pivots, gaps, radii, math.sqrt(2 - 2 * cosine))
    parts = [math.ceil(s / LEAF_VECTORS) for s in sizes.tolist()]
    plan = spark.createDataFrame([(int(a), int(b), parts[a], parts[b]) for a, b in pairs], "a long, b long, m int, n int")
    meet = (plan.where("m > 0 and n > 0").withColumn("i", F.explode(F.expr("sequence(0, m - 1)")))
            .withColumn("j", F.explode(F.expr("sequence(0, n - 1)"))).where("a < b or i <= j"))
    pair = F.struct("a", "i", "b", "j").alias("pair")
    first = meet.select(F.col("a").alias("leaf"), F.col("i").alias("part"), pair, F.lit(0).alias("side"))
    second = meet.where("a < b or i < j").select(F.col("b").alias("leaf"), F.col("j").alias("part"), pair, F.lit(1).alias("side"))
    counts = F.element_at(F.lit([max(1, p) for p in parts]), (F.col("leaf") + 1).cast("int"))
    spread = leaves.drop("far").withColumn("part", F.pmod(F.xxhash64("node"), counts).cast("int"))
    met = spread.join(first.unionByName(second), ["leaf", "part"]).select("pair", "side", "node", "copies", "vector")
    links = stored(met.groupBy("pair").applyInArrow(lambda group: compare(group, cosine), "node long, least long, links long"),
                   "vector-links")
    joined = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(direct, "node", "left").join(joined, "node", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    found = rows.join(classes, "vector", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return found.withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
