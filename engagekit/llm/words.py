"""Words of many texts at once, as arrays of byte positions and hashes.

The operators on words read whole texts in Arrow batches.  Here a batch is cut
into blocks of bounded size, one lookup table decides which bytes belong to a
word, and prefix sums of a polynomial hash give the hash of any word, or of any
run of words, without a loop over the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 1 << 20
SPACE = 0x20
COUNT_BITS = 16


def _table(lower: bool, only_letters_and_digits: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if only_letters_and_digits:
        table[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
    table[9:14] = SPACE
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    return table


# What each byte of a text becomes; a space separates words.
AS_WRITTEN = _table(lower=False, only_letters_and_digits=False)
LOWER_CASE = _table(lower=True, only_letters_and_digits=False)
LOWER_ALPHANUMERIC = _table(lower=True, only_letters_and_digits=True)


class _Polynomial:
    """Hashes of slices of a sequence from its prefix sums, modulo 2^64."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def slices(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * self.down[start])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTES, _WORDS = _Polynomial(0x9E3779B97F4A7C15), _Polynomial(0xC2B2AE3D27D4EB4F)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x165667B19E3779F9))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of the first n of 8 bytes
LONG_WORD = 64


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray   # bytes of all texts, end to end, separators as spaces
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # index of the first word of each text, then the number of words

    def hashes(self) -> np.ndarray:
        """Hashes of the words: eight bytes at a time, or by prefix sums if a word is long."""
        size = self.end - self.start
        eights = np.ndarray(len(self.data) + 1, "<u8", self.data.tobytes() + bytes(8), strides=(1,))
        hashes, left, done = size.astype(np.uint64), np.flatnonzero(size <= LONG_WORD), 0
        while len(left):
            part = eights[self.start[left] + done] & _FIRST_BYTES[np.minimum(size[left] - done, 8)]
            hashes[left] = mixed(hashes[left] + part * np.uint64(0x9E3779B97F4A7C15))
            done += 8
            left = left[size[left] > done]
        long = np.flatnonzero(size > LONG_WORD)
        if len(long):
            hashes[long] = _BYTES.slices(_BYTE_VALUES[self.data], self.start[long], self.end[long])
        return hashes

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())

    def room(self) -> np.ndarray:
        """For each word how many words of its text begin at it or later."""
        return np.repeat(self.first[1:], self.per_text()) - np.arange(len(self.start))


def runs(word_hashes: np.ndarray, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hash of the run of ``length`` words that begins at each ``start``."""
    return _WORDS.slices(word_hashes, start, start + length)


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Find the words of ``texts``; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    at = at - at[0]
    data = table[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != SPACE
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(start, at))


def blocks(batches: Iterable[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a block's texts take at most ``most`` bytes; a longer text is alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        begin = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if len(sizes) > begin:
            yield batch.slice(begin)


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str, table: np.ndarray) -> np.ndarray:
    """How often words occur in all documents, counted by hash bucket.

    The result has 2^16 numbers at any size.  A word occurs at most as often as its
    bucket says, which is enough to put rare words first.
    """
    def count(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for block in blocks(batches, "text"):
            total += np.bincount(word_buckets(split_words(block["text"], table).hashes()), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = docs.select(docs[text].alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(1 << COUNT_BITS, np.int64)
    buckets, sums = counted.toArrow().columns  # at most 2^16 rows
    total[buckets.to_numpy()] = sums.to_numpy()
    return total


def fine_counts(docs: DataFrame, text: str, table: np.ndarray, bits: int, slices: int = 16) -> np.ndarray:
    """How often words occur in all documents, counted by the first ``bits`` of their hashes.

    Every task packs its 2^bits counts, and each slice of them is added up by itself.
    """
    def count(batches):
        total = np.zeros(1 << bits, np.int64)
        for block in blocks(batches, "text"):
            np.add.at(total, (split_words(block["text"], table).hashes() >> np.uint64(64 - bits)).astype(np.int64), 1)
        if total.any():
            yield packed(enumerate(np.split(total, slices)))

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(zstandard.decompress(counts.as_buffer()), np.int64)
        if sums:
            yield packed(sums.items())

    def packed(numbered) -> pa.RecordBatch:
        numbers, counts = zip(*numbered)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([zstandard.compress(c.tobytes(), 1) for c in counts], pa.binary())],
                                          names=["slice", "counts"])

    schema = "slice int, counts binary"
    added = docs.select(docs[text].alias("text")).mapInArrow(count, schema).repartition(slices, "slice").mapInArrow(add_up, schema)
    total = np.zeros((slices, (1 << bits) // slices), np.int64)
    for row in added.collect():  # one row for each slice
        total[row["slice"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return total.ravel()


def with_text_columns(docs: DataFrame, text: str, fields: list[StructField],
                      function: Callable[[pa.Array], list[pa.Array]],
                      keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``function`` computes from blocks of whole texts.

    ``keep`` names the columns to return beside the new ones (default: all).  A
    column that has the name of a new one is replaced, as withColumn does.
    """
    new = {f.name for f in fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    read = keep if text in keep else [*keep, text]
    source = docs.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(read)))
    schema = StructType([docs.schema[c] for c in keep] + fields)
    whole = f"_{read.index(text)}"

    def run(batches):
        for block in blocks(batches, whole):
            arrays = block.columns[:len(keep)] + function(block[whole])
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)
