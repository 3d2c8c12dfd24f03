"""Benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words.  A document can hold a
window only if it holds the window's rarest shingle, so only that one is looked up;
its place fixes where the window would begin, and the words there are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from engagekit.llm.storage import stored
from engagekit.llm.words import LOWER_ALPHANUMERIC, blocks, bucket_counts, runs, split_words, word_buckets

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
FILTER_BITS = 20     # documents are first tested against a fixed table of 2^20 marks
WINDOW = "item string, size int, shingle long, at int, length int, words string"
CANDIDATE = StructType([StructField("shingle", LongType()), StructField("place", LongType()),
                        StructField("ahead", LongType()), StructField("around", StringType())])


def _text(words, first: int, stop: int) -> str:
    return " ".join(words.data[a:b].tobytes().decode() for a, b in zip(words.start[first:stop], words.end[first:stop]))


def item_windows(items: DataFrame, counts: np.ndarray, item_id: str, text: str, window: int) -> DataFrame:
    """The windows of every item with their rarest shingle and its place in the window.

    ``counts`` says how often the words of each hash bucket occur in the documents; a
    shingle is as rare as its rarest word.  An item shorter than a window is one
    window, and one shorter than a shingle is its own shingle.
    """
    def cut(batches):
        for batch in batches:
            for name, own in zip(batch["item"].to_pylist(), range(len(batch))):
                words = split_words(batch["text"].slice(own, 1), LOWER_ALPHANUMERIC)
                total = len(words.start)
                if not total:
                    continue
                length, size = min(window, total), min(SHINGLE_WORDS, total)
                hashes = words.hashes()
                rarity = np.lib.stride_tricks.sliding_window_view(counts[word_buckets(hashes)], size).min(axis=1)
                shingles = runs(hashes, np.arange(total - size + 1), size).view(np.int64)
                rows = []
                for first in range(total - length + 1):
                    place = min(range(first, first + length - size + 1), key=lambda i: (rarity[i], shingles[i]))
                    rows.append((name, size, int(shingles[place]), place - first, length, _text(words, first, first + length)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()))],
                    names=["item", "size", "shingle", "at", "length", "words"])

    return items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).mapInArrow(cut, WINDOW)


def _mark(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = WINDOW_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Find every place where a window of an item occurs in a document.

    Adds to the columns ``keep`` (default: all): n_words, n_hit (words inside an occurrence)
    and items (ids of the items found, as sorted distinct strings).  Words are runs of
    letters and digits with A-Z in lower case.  A null text has no words.  Items without
    words are never found, and an item without an id marks words but is not listed.  Equal
    rows get equal results; existing columns of these names are replaced.
    """
    fields = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in {f.name for f in fields}]
    windows = stored(item_windows(items, bucket_counts(docs, text, LOWER_ALPHANUMERIC), item_id, item_text, window), "windows")
    marks = np.zeros(1 << FILTER_BITS, bool)
    bucket = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    marks[windows.select(bucket.alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True  # at most 2^20 rows
    sizes = [r[0] for r in windows.select("size").distinct().collect()]        # at most three
    margin = window - min(SHINGLE_WORDS, window)

    def propose(batches):
        for block in blocks(batches, "text"):
            words = split_words(block["text"], LOWER_ALPHANUMERIC)
            hashes, room, owner = words.hashes(), words.room(), words.text_of()
            found = [[] for _ in range(len(block))]
            for size in sizes:
                first = np.flatnonzero(room >= size)
                shingles = runs(hashes, first, size)
                hit = marks[_mark(shingles)]
                for place, shingle in zip(first[hit].tolist(), shingles[hit].view(np.int64).tolist()):
                    own = owner[place]
                    begin = max(words.first[own], place - margin)
                    stop = min(words.first[own + 1], place + size + margin)
                    found[own].append({"shingle": shingle, "place": place - words.first[own], "ahead": place - begin,
                                       "around": _text(words, begin, stop)})
            yield pa.RecordBatch.from_arrays(
                [block[f"_{i}"] for i in range(len(keep))] + [block["row_key"], pa.array(words.per_text()),
                                                             pa.array(found, pa.list_(arrow_candidate))],
                names=[*(f"_{i}" for i in range(len(keep))), "row_key", "n_words", "candidates"])

    arrow_candidate = pa.struct([("shingle", pa.int64()), ("place", pa.int64()), ("ahead", pa.int64()), ("around", pa.string())])
    keyed = docs.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(keep)), docs[text].alias("text"))
    keyed = keyed.withColumn("row_key", F.xxhash64(*keyed.columns))
    schema = StructType([StructField(f"_{i}", docs.schema[c].dataType) for i, c in enumerate(keep)]
                        + [StructField("row_key", LongType()), StructField("n_words", LongType()),
                           StructField("candidates", ArrayType(CANDIDATE))])
    proposed = stored(keyed.mapInArrow(propose, schema), "candidates")
    begin = F.col("place") - F.col("at")
    fits = (begin >= 0) & (begin + F.col("length") <= F.col("n_words"))
    there = F.array_join(F.slice(F.split("around", " "), (F.col("ahead") - F.col("at") + 1).cast("int"), F.col("length")), " ")
    hits = (proposed.where(F.size("candidates") > 0).dropDuplicates(["row_key"])
            .select("row_key", "n_words", F.inline("candidates")).join(windows, "shingle").where(fits)
            .where(there == F.col("words"))
            .groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct(begin.alias("start"), (begin + F.col("length")).alias("stop")))).alias("spans"),
                                    F.sort_array(F.collect_set("item")).alias("items")))
    zero = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", zero, lambda s, x: F.struct(
        F.greatest(s["upto"], x["stop"]).alias("upto"),
        (s["n"] + F.greatest(x["stop"] - F.greatest(s["upto"], x["start"]), F.lit(0).cast("long"))).alias("n")), lambda s: s["n"])
    hits = hits.select("row_key", covered.alias("n_hit"), "items")
    return proposed.drop("candidates").join(hits, "row_key", "left").select(
        *(F.col(f"_{i}").alias(c) for i, c in enumerate(keep)), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated(least_share: float = 0.05) -> F.Column:
    """Whether items cover at least this share of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words"))
