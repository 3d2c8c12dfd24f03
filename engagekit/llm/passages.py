"""Removal of passages that occur more than once in a corpus.

A passage repeats if the same run of words (a window) begins at two places.  As
in k-mer counting, every window is assigned to the smallest hash among the short
word groups inside it, its minimiser.  Consecutive windows mostly share their
minimiser, so they travel together: one packed string of words goes to the
minimiser's bucket, where the windows of all strings are sorted and counted.
Equal windows always have equal minimisers, so no repeat is missed.

Windows are compared by a 64-bit hash of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from engagekit.llm.words import AS_WRITTEN, SPACE, Words, blocks, runs, split_words

WINDOW_WORDS = 35
MINIMISER_WORDS = 3
SEND_BYTES = 2 << 20     # text that is packed at once
COUNT_BYTES = 2 << 20    # packed strings whose windows are sorted at once


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def super_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: first word, windows, minimiser."""
    short = min(MINIMISER_WORDS, window)
    if len(words.start) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    hashes = words.hashes()
    groups = runs(hashes, np.arange(len(hashes) - short + 1), short)
    least = _sliding_minimum(groups, window - short + 1)
    fits = np.flatnonzero(words.room()[:len(least)] >= window)
    if not len(fits):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    new = np.ones(len(fits), bool)
    new[1:] = (least[fits[1:]] != least[fits[:-1]]) | (np.diff(fits) != 1)
    begin = np.flatnonzero(new)
    return fits[begin], np.diff(np.append(begin, len(fits))), least[fits[begin]]


def _spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words, each followed by one space, and where each begins."""
    lengths = words.end - words.start + 1
    sums = np.concatenate(([0], np.cumsum(lengths)))
    packed = np.full(sums[-1], SPACE, np.uint8)
    shift = np.repeat(sums[:-1] - words.start, lengths - 1)
    to = np.arange(len(shift)) + np.repeat(np.arange(len(lengths)), lengths - 1)
    packed[to] = words.data[to - shift]
    return packed, sums


def _packets(keys: np.ndarray, words: Words, window: int, buckets: int):
    """One compressed packet for each bucket: packed strings and where they come from."""
    first, count, least = super_windows(words, window)
    if not len(first):
        return
    bucket = (least % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    text = words.text_of()[first]
    packed, sums = _spaced(words)
    begin, end = sums[first], sums[first + count + window - 1]
    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        strings = b"".join(packed[a:b].tobytes() for a, b in zip(begin[own].tolist(), end[own].tolist()))
        numbers = np.concatenate(([len(own)], keys[text[own]], first[own] - words.first[text[own]], count[own],
                                  end[own] - begin[own]))
        yield int(bucket[own[0]]), zstandard.compress(numbers.astype(np.int64).tobytes() + strings, 3)


def _windows(packets: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the packets' strings: hash, text key and first word."""
    parts, strings = [], []
    for packet in packets:
        n = int(np.frombuffer(packet, np.int64, 1)[0])
        parts.append(np.frombuffer(packet, np.int64, 4 * n, 8).reshape(4, n))
        strings.append(packet[8 + 32 * n:])
    keys, at, count, size = np.concatenate(parts, axis=1)
    offsets = np.concatenate(([0], np.cumsum(size)))
    words = split_words(pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(strings))]), AS_WRITTEN)
    inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(words.first[:-1], count) + inside
    return runs(words.hashes(), first, window), np.repeat(keys, count), np.repeat(at, count) + inside


def _spans(keys: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """Word spans that windows cover, those of one text joined where they touch."""
    order = np.lexsort((start, keys))
    keys, start = keys[order], start[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (start[1:] > start[:-1] + window)
    begin = np.flatnonzero(new)
    stop = start[np.append(begin[1:], len(keys)) - 1] + window
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[begin], start[begin], stop)],
                                      names=["text_key", "start", "stop"])


class _Counter:
    """Sorts the windows of one partition as they arrive and finds those that begin twice.

    Only one place of each distinct window is kept, so a passage that a third of
    all texts share takes no more memory than one that occurs once.
    """

    def __init__(self, window: int):
        self.window = window
        self.known = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))

    def add(self, packets: list[bytes]) -> pa.RecordBatch:
        new = (*_windows(packets, self.window),)
        hashes, keys, start, told = (np.concatenate(x) for x in zip(self.known, (*new, np.zeros(len(new[0]), bool))))
        order = np.argsort(hashes, kind="stable")
        hashes, keys, start, told = hashes[order], keys[order], start[order], told[order]
        begin = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        size = np.diff(np.append(begin, len(hashes)))
        repeats = np.repeat(size > 1, size) & ~told
        self.known = hashes[begin], keys[begin], start[begin], told[begin] | (size > 1)
        return _spans(keys[repeats], start[repeats], self.window)


def repeated_spans(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word spans covered by windows that begin at two or more places.

    ``texts`` has the columns text_key (long) and text.  Returns text_key, start
    and stop (words, stop exclusive); the spans of a text may overlap.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        for block in blocks(batches, "text", SEND_BYTES):
            words = split_words(block["text"], AS_WRITTEN)
            for bucket, packet in _packets(block["text_key"].to_numpy(), words, window, partitions):
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([packet], pa.binary())],
                                                 names=["bucket", "packet"])

    def count(batches):
        counter, waiting, size = _Counter(window), [], 0
        for batch in batches:
            for packet in batch["packet"]:
                waiting.append(zstandard.decompress(packet.as_buffer()))
                size += len(waiting[-1])
                if size > COUNT_BYTES:
                    yield counter.add(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counter.add(waiting)

    packets = texts.select("text_key", "text").mapInArrow(send, "bucket int, packet binary")
    return packets.repartition(partitions, "bucket").mapInArrow(count, "text_key long, start long, stop long")


def without_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                    keep: list[str] | None = None) -> DataFrame:
    """Remove every word covered by a window that also begins anywhere else.

    All copies go, the first one too; windows are judged on the input.  Adds
    n_words, n_removed and kept_text (the words left, joined by one space) to the
    columns ``keep`` (default: all).  A null text has no words.  A text shorter
    than a window keeps all its words.  Rows need no unique id: a row is known by
    a hash of all kept columns and its text, so equal rows are judged alike.
    """
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
              StructField("kept_text", StringType())]
    new = {f.name for f in fields}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    keyed = docs.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(keep)), docs[text].alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64(*keyed.columns))
    spans = repeated_spans(keyed, window).groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = keyed.join(spans, "text_key", "left")

    def clean(batches):
        for block in blocks(batches, "text"):
            words = split_words(block["text"], AS_WRITTEN)
            edges = np.zeros(len(words.start) + 1, np.int64)
            spans = block["spans"]
            begin = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
            for name, step in (("start", 1), ("stop", -1)):
                np.add.at(edges, begin + spans.flatten().field(name).to_numpy(), step)
            stays = np.cumsum(edges[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(stays)))[words.first]
            kept, sums = _spaced(Words(words.data, words.start[stays], words.end[stays], left))
            texts = [kept[a:max(a, b - 1)].tobytes().decode() for a, b in zip(sums[left[:-1]], sums[left[1:]])]
            yield pa.RecordBatch.from_arrays(
                [block[f"_{i}"] for i in range(len(keep))]
                + [pa.array(words.per_text()), pa.array(words.per_text() - np.diff(left)), pa.array(texts, pa.string())],
                names=schema.names)

    schema = StructType([docs.schema[c] for c in keep] + fields)
    return joined.drop("text_key").mapInArrow(clean, schema)
