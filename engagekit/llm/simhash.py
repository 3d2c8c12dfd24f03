"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at a small Hamming distance are found with the generalised
pigeonhole principle: the 64 bits are dealt to a few partitions, each partition
has its own distance threshold, and two fingerprints within the distance must
agree in at least one partition up to that partition's threshold.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from engagekit.llm.components import components
from engagekit.llm.storage import stored
from engagekit.llm.words import with_text_columns

SEED = 42
BITS = 64
PARTITIONS = 3
COST_SAMPLE = 2048    # fingerprints from which candidate counts are estimated; results do not depend on it
CROWDED = 64          # fingerprints in a bucket beyond which it is linked through one-bit neighbours
CHUNK = 1 << 18       # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its shingles of lower-cased words.

    A bit is set if it is set in over half of the shingles' XXH64 values.  A
    text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    total = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, total, CHUNK):
        ones += _bits(hashes[i:i + CHUNK]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each 64-bit value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8), bitorder="little").reshape(-1, BITS)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                      keep: list[str] | None = None) -> DataFrame:
    """Add the column ``fingerprint`` (long, the 64 bits as a signed number)."""
    def run(texts):
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                 for t in texts.cast(pa.large_binary())]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return with_text_columns(docs, text, [StructField("fingerprint", LongType())], run, keep)


def bit_partitions(prints: DataFrame, parts: int = PARTITIONS) -> list[list[int]]:
    """Deal the bits to equal partitions, bits that go together into the same one.

    How often two bits are set together is counted over all fingerprints.  Bits
    that depend on each other tell little more than one of them, so keeping them
    together leaves the other partitions selective.
    """
    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "n"])

    pairs = prints.select("fingerprint").mapInArrow(count, "i long, j long, n long")
    both = np.zeros((BITS, BITS))
    for i, j, n in pairs.groupBy("i", "j").agg(F.sum("n")).collect():  # 4,096 rows at any size
        both[i, j] = n
    total = max(prints.count(), 1)
    p = np.diag(both) / total
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / total - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = -(-len(left) // (parts - k))
        group = [min(left, key=lambda b: (spread[b], b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].mean(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """The cheapest thresholds, one for each partition, that miss no pair.

    ``costs[i][t]`` is the cost of threshold t in partition i; a partition may
    also be left out (-1, free).  Two values that exceed every threshold differ
    in at least sum(t + 1) bits, so the thresholds must sum to
    distance - partitions + 1.
    """
    best = {0: (0.0, [])}  # by the sum of t + 1 so far
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance + 1 - spent):
                option = (cost + (own[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t + 1 not in step or option < step[spent + t + 1]:
                    step[spent + t + 1] = option
        best = step
    return best[distance + 1][1]


def _costs(prints: DataFrame, groups: list[list[int]], distance: int) -> list[list[float]]:
    """Estimated candidates and probes for each partition and threshold."""
    total = prints.count()
    rows = prints.orderBy(F.xxhash64("fingerprint")).limit(COST_SAMPLE).collect()
    bits = _bits(np.array([r[0] for r in rows], np.int64)).astype(np.float32)
    costs = []
    for group in groups:
        own = bits[:, group]
        apart = own @ (1 - own).T
        apart += apart.T
        probes = np.cumsum([len(list(combinations(group, d))) for d in range(distance + 1)])
        costs.append([float(total * probes[t] + total ** 2 * ((apart <= t).mean() if len(rows) else 0))
                      for t in range(distance + 1)])
    return costs


def _long(bits: Iterable[int]) -> int:
    """The signed 64-bit number in which exactly these bits are set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(column: F.Column, bits: list[int], distance: int) -> F.Column:
    """The value and all values that differ from it in up to ``distance`` of ``bits``."""
    masks = [_long(chosen) for d in range(distance + 1) for chosen in combinations(bits, d)]
    return F.explode(F.transform(F.lit(masks).cast("array<long>"), lambda mask: column.bitwiseXOR(mask)))


def hamming_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one row for each distinct fingerprint.  In most buckets every
    pair is compared and kept if it is close enough.  Fingerprints of a crowded
    bucket (many versions of one text) are not paired: each names the values that
    differ from it in up to half the distance, and fingerprints that name the
    same value are linked to the smallest of them.  That connects the same
    fingerprints with a number of rows in proportion to their number.
    """
    if distance % 2:
        raise ValueError("the distance must be even, so that a value lies half-way between two fingerprints")
    groups = bit_partitions(prints)
    thresholds = allocate_thresholds(_costs(prints, groups, distance), distance)
    index = probe = None
    for part, (bits, t) in enumerate(zip(groups, thresholds)):
        if t < 0:
            continue
        value = F.col("fingerprint").bitwiseAND(F.lit(_long(bits)).cast("long"))
        own = prints.select(F.lit(part).alias("part"), value.alias("value"), F.col("fingerprint").alias("b"))
        near = prints.select(F.lit(part).alias("part"), _flips(value, bits, t).alias("value"),
                             F.col("fingerprint").alias("a"))
        index, probe = (own, near) if index is None else (index.unionByName(own), probe.unionByName(near))
    crowded = stored(index.groupBy("part", "value").count().where(F.col("count") > CROWDED)
                     .select("part", "value"), "buckets")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (probe.join(index.join(crowded, ["part", "value"], "left_anti"), ["part", "value"])
             .where((F.col("a") < F.col("b")) & close).select("a", "b"))
    many = probe.join(crowded, ["part", "value"], "left_semi").select("a").distinct()
    named = many.select("a", _flips(F.col("a"), list(range(BITS)), distance // 2).alias("between"))
    least = named.groupBy("between").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = named.join(least, "between").where("a <> b").select("a", "b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Rows without an id get the
    group's id, which is null if no member has one.
    """
    prints = stored(with_fingerprints(docs, text, shingle_words, keep=[doc_id]), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("least")), "fingerprints")
    joined = components(hamming_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id")
