"""Removal of lines that an earlier line of the corpus already says.

Lines are compared as sets of words.  Two sets can only reach the similarity if they
share a word among the few rarest of each (the prefix), so lines meet by those words.
Their lengths, the places of the shared word and a small sketch of both sets rule out
most pairs; the words of the rest are compared exactly.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.storage import stored
from engagekit.llm.words import LOWER_CASE, blocks, fine_counts, mixed, split_words

SIMILARITY = 0.8
SEND_BYTES = 1 << 20
COUNT_BITS = 20        # words are counted by this many bits of their hashes
WORD_BITS = 44         # a word is known by so many bits, so that it sorts together with the number of its line
RANGES = 8             # a task compares the lines of its words in so many turns
FIRST_TRY = 2          # earlier lines with a shared word that are checked first; all others only if these differ
AT_ONCE = 1 << 16      # about so many pairs of lines are compared at once
SKETCH_WORDS = 4       # a line's sketch has 256 bits; short lines use the first 64 in the first pass
LONG_LINE = 80
MARK_BITS = 22         # lines and words are first tested against tables of 2^22 marks
PLACE = ["position", "text_key", "line"]
# Rows of the table of lines that share a word: three for the place, then these.
KEY, SIZE, SKETCH, WORD, AT = 3, 4, slice(5, 9), 9, 10
PAIR = "position long, text_key long, line long, position_b long, text_key_b long, line_b long, same boolean, mark long"


def text_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, for each line its text, and the number of lines of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    breaks = np.flatnonzero(data == ord("\n")) + 1
    count = np.diff(np.searchsorted(breaks, at, side="right")) + 1
    offsets = np.append(np.sort(np.concatenate((at[:-1], breaks))), at[-1])
    lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1,
                                             [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])
    return lines, np.repeat(np.arange(len(count)), count), count


def word_sets(lines: pa.Array, rarity: np.ndarray, asked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of the lines that have any, rarest first.

    Returns these lines, where the words of each begin, and the words of all.
    ``rarity`` numbers the hash buckets of words from the rarest.  A bucket is the first bits of
    a hash, so with its number there instead, hashes sort by rarity.  With ``asked``, only lines that
    have a word whose hash is marked there count.
    """
    words = split_words(lines, LOWER_CASE)
    hashes, line = words.hashes(), words.text_of()
    if asked is not None:
        counts = np.zeros(len(lines), bool)
        counts[line[asked[hashes >> np.uint64(64 - MARK_BITS)]]] = True
        hashes, line = hashes[counts[line]], line[counts[line]]
    rest = np.uint64(WORD_BITS - COUNT_BITS)
    hashes >>= np.uint64(64 - WORD_BITS)
    ranked = rarity[hashes >> rest] << rest | hashes & (np.uint64(1) << rest) - np.uint64(1)
    if len(lines) <= 1 << 64 - WORD_BITS:
        both = np.sort(line.view(np.uint64) << np.uint64(WORD_BITS) | ranked)
        both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
        line, ranked = both >> np.uint64(WORD_BITS), both & np.uint64((1 << WORD_BITS) - 1)
    else:
        order = np.lexsort((ranked, line))
        line, ranked = line[order], ranked[order]
        new = np.append(True, (ranked[1:] != ranked[:-1]) | (line[1:] != line[:-1]))
        line, ranked = line[new], ranked[new]
    begin = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
    return line[begin].astype(np.int64), begin, ranked


def _unranked(wanted: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The marks of words by their hashes, from those by rarity."""
    return wanted.reshape(len(rarity), -1)[rarity].ravel()


def _sketches(word: np.ndarray, begin: np.ndarray, size: np.ndarray, long_line: int) -> np.ndarray:
    """Which of 256 bits an odd number of a line's words fall on.

    The sketches of two lines differ in at most as many bits as their sets differ in words.
    The first 64 bits count all words; the others are only for long lines.
    """
    bit = np.uint64(1) << (word & np.uint64(63))
    sketch = np.zeros((SKETCH_WORDS, len(begin)), np.uint64)
    sketch[0] = np.bitwise_xor.reduceat(bit, begin)
    long = size >= long_line
    if long.any():
        within = np.repeat(long, size)
        bit, part = bit[within], (word[within] >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        begin = np.cumsum(size[long]) - size[long]
        for i in range(1, SKETCH_WORDS):
            sketch[i, long] = np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), begin)
    return sketch


def _differ(rows: np.ndarray, one: np.ndarray, other: np.ndarray, long_line: int) -> np.ndarray:
    """The least number of words in which the sets of two lines differ, by their sketches."""
    apart = rows[SKETCH, one] ^ rows[SKETCH, other]
    whole = apart[0] ^ apart[1] ^ apart[2] ^ apart[3]  # the first part again
    long = (rows[SIZE, one] >= long_line) & (rows[SIZE, other] >= long_line)
    split = np.bitwise_count(np.stack([whole, apart[1], apart[2], apart[3]]).view(np.uint64)).sum(axis=0)
    return np.where(long, split, np.bitwise_count(apart[0].view(np.uint64)))


def _mark(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) >> np.uint64(WORD_BITS - MARK_BITS)


def _packets(block: pa.RecordBatch, rarity: np.ndarray, buckets: int, similarity: float,
             wanted: np.ndarray | None = None, asked: np.ndarray | None = None):
    """For each bucket of words, the lines that have such a word in their prefix.

    With ``wanted``, only words marked there count; ``asked`` has their marks by hash.
    """
    lines, text, per_text = text_lines(block["text"])
    own, begin, word = word_sets(lines, rarity, asked)
    if not len(own):
        return
    size = np.diff(np.append(begin, len(word)))
    key = np.add.reduceat(mixed(word), begin)
    sketch = _sketches(word, begin, size, LONG_LINE if wanted is None else 0)
    number = own - (np.cumsum(per_text) - per_text)[text[own]]
    table = np.stack([block["position"].to_numpy()[text[own]], block["text_key"].to_numpy()[text[own]], number,
                      key.view(np.int64), size, *sketch.view(np.int64)], axis=1)
    prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    index = np.repeat(np.arange(len(own)), prefix)
    place = np.arange(len(index)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
    word = word[begin[index] + place]
    if wanted is not None:
        sent = wanted[_mark(word)]
        index, place, word = index[sent], place[sent], word[sent]
    bucket = (word % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    rows = np.column_stack((table[index[order]], word[order].view(np.int64), place[order]))
    packer, at = zstandard.ZstdCompressor(level=1), 0
    for end in np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True)[:len(bucket)]) + 1:
        yield int(bucket[at]), packer.compress(rows[at:end].T.tobytes())
        at = end


def _in_order(values: np.ndarray) -> np.ndarray:
    """The stable order of numbers of ``WORD_BITS`` bits."""
    bits = np.uint64(64 - WORD_BITS)
    if len(values) > 1 << 64 - WORD_BITS:
        return np.argsort(values, kind="stable")
    return (np.sort(values << bits | np.arange(len(values), dtype=np.uint64)) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)


def _by_place(rows: np.ndarray) -> np.ndarray:
    """The order of entries by the places of their lines."""
    order = np.argsort(rows[0], kind="stable")
    position, text, line = rows[:3, order]
    if ((position[1:] == position[:-1]) & ((text[1:] != text[:-1]) | (line[1:] < line[:-1]))).any():  # ids are null or repeated
        return np.lexsort((rows[2], rows[1], rows[0]))
    return order


def _earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by word and place; of lines with equal words only the first stays.

    Returns the sorted entries that stay, and pairs of each other line with the first.  Rows
    with the same id and text have the same places, so a line can be paired with itself.
    """
    order = _by_place(rows)
    words = order[_in_order((mixed(rows[WORD].view(np.uint64)) + rows[KEY].view(np.uint64))[order] >> np.uint64(64 - WORD_BITS))]
    word, key = rows[WORD, words], rows[KEY, words]
    first = np.append(True, (word[1:] != word[:-1]) | (key[1:] != key[:-1]))
    leader = words[np.flatnonzero(first)[np.cumsum(first) - 1]]
    again = np.flatnonzero(~first & (rows[AT, words] == 0))  # told once, at the rarest word
    pairs = np.concatenate((rows[:3, words[again]], rows[:3, leader[again]], np.full((2, len(again)), [[1], [0]])))
    stays = np.zeros(len(order), bool)
    stays[words[first]] = True
    order = order[stays[order]]
    return rows[:, order[_in_order(rows[WORD, order].view(np.uint64))]], pairs


def _similar(rows: np.ndarray, similarity: float, most: int, asking: np.ndarray | None) -> np.ndarray:
    """Pairs (later line, earlier line) that share a prefix word and pass the filters.

    Each line meets the earliest lines first and is done after ``most`` pairs for a word.
    With ``asking``, only the lines marked there look for pairs, and they get all.
    """
    word, size, at, whole = rows[WORD], rows[SIZE], rows[AT], rows[SKETCH][0].view(np.uint64)
    long_line = LONG_LINE if asking is None else 0
    group = np.searchsorted(word, word)
    active = np.arange(len(word))
    if asking is not None:
        active = active[asking[(rows[1] >> (64 - MARK_BITS) ^ rows[2]) & (1 << MARK_BITS) - 1]]
    found, told, step = [np.empty((2, 0), np.int64)], np.zeros(len(word), np.int64), 0
    while len(active := active[group[active] + step < active]):
        turns = max(1, AT_ONCE // len(active))
        reach = np.minimum(active - group[active] - step, turns)
        later = np.repeat(active, reach)
        earlier = np.arange(len(later)) + np.repeat(group[active] + step - (np.cumsum(reach) - reach), reach)
        one, two = size[later], size[earlier]
        need = np.ceil((one + two) * (similarity / (1 + similarity)) - 1e-9).astype(np.int64)
        good = np.flatnonzero(np.minimum(one, two) >= need)
        later, earlier, one, two, need = later[good], earlier[good], one[good], two[good], need[good]
        shared = np.minimum(at[later], at[earlier]) + np.minimum(one - at[later], two - at[earlier])
        apart = one + two - 2 * need
        good = np.flatnonzero((shared >= need) & (np.bitwise_count(whole[later] ^ whole[earlier]) <= apart))
        later, earlier, apart = later[good], earlier[good], apart[good]
        good = _differ(rows, later, earlier, long_line) <= apart
        later, earlier = later[good], earlier[good]
        if asking is None:
            good = told[later] + np.arange(len(later)) - np.searchsorted(later, later) < most
            later, earlier = later[good], earlier[good]
            np.add.at(told, later, 1)
            active = active[told[active] < most]
        found.append(np.stack([later, earlier]))
        step += turns
    later, earlier = np.concatenate(found, axis=1)
    pairs = np.concatenate((rows[:3, later], rows[:3, earlier], np.zeros((1, len(later)), np.int64),
                            _mark(word[later])[None].view(np.int64)))
    return np.unique(pairs, axis=1) if pairs.shape[1] else pairs


def _candidates(keyed: DataFrame, rarity: np.ndarray, similarity: float, asking: np.ndarray | None = None,
                wanted: np.ndarray | None = None) -> DataFrame:
    """Pairs of a line and an earlier one that may be similar; ``same`` if their words are equal.

    ``mark`` belongs to the word that they share.
    """
    partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * RANGES

    def send(batches):
        asked = None if wanted is None else _unranked(wanted, rarity)
        for block in blocks(batches, "text", SEND_BYTES):
            packets = list(_packets(block, rarity, buckets, similarity, wanted, asked))
            if packets:  # one batch for all: each costs more than what a packet holds
                bucket, packet = zip(*packets)
                yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(packet, pa.binary())],
                                                 names=["bucket", "packet"])

    def meet(batches):
        packets = defaultdict(list)
        for batch in batches:
            for bucket, packet in zip(batch["bucket"].to_pylist(), batch["packet"].to_pylist()):
                packets[bucket].append(packet)
        while packets:
            parts = [np.frombuffer(zstandard.decompress(p), np.int64).reshape(AT + 1, -1) for p in packets.popitem()[1]]
            rows, same = _earliest(np.concatenate(parts, axis=1))
            pairs = np.concatenate((same, _similar(rows, similarity, FIRST_TRY, asking)), axis=1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs[:6]), pa.array(pairs[6] == 1), pa.array(pairs[7])],
                                             names=[*PLACE, *(f"{c}_b" for c in PLACE), "same", "mark"])

    return (keyed.select("position", "text_key", "text").mapInArrow(send, "bucket int, packet binary")
            .repartition(partitions, "bucket").mapInArrow(meet, PAIR))


def _marks(column: F.Column, rows: DataFrame) -> np.ndarray:
    """A table of marks in which the values of ``column`` are set."""
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[rows.select(column.alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True  # at most 2^22 numbers
    return marks


def _line_mark() -> F.Column:
    """The mark of a line, from its place."""
    return F.shiftright("text_key", 64 - MARK_BITS).bitwiseXOR(F.col("line")).bitwiseAND(F.lit((1 << MARK_BITS) - 1))


def _verified(pairs: DataFrame, keyed: DataFrame, similarity: float) -> DataFrame:
    """The later lines of pairs whose sets of words are similar enough."""
    pairs = pairs.drop("mark").distinct()
    wanted = _marks(_line_mark(), pairs.select(*PLACE).unionByName(pairs.select(*(F.col(f"{c}_b").alias(c) for c in PLACE))))

    def look_up(batches):
        for block in blocks(batches, "text"):
            lines, text, per_text = text_lines(block["text"])
            number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            key = block["text_key"].to_numpy()[text]
            own = np.flatnonzero(wanted[(key >> (64 - MARK_BITS) ^ number) & (1 << MARK_BITS) - 1])
            words = split_words(lines.take(pa.array(own)), LOWER_CASE)
            sets = pa.LargeListArray.from_arrays(pa.array(words.first), pa.array(words.hashes().view(np.int64)))
            yield pa.RecordBatch.from_arrays([block["position"].take(pa.array(text[own])), pa.array(key[own]), pa.array(number[own]),
                                              sets.cast(pa.list_(pa.int64()))], names=[*PLACE, "words"])

    sets = keyed.select("position", "text_key", "text").mapInArrow(look_up, "position long, text_key long, line long, words array<long>")
    sets = stored(sets.dropDuplicates(PLACE).withColumn("words", F.array_distinct("words")), "lines")
    other = sets.select(*(F.col(c).alias(f"{c}_b") for c in PLACE), F.col("words").alias("words_b"))
    shared = F.size(F.array_intersect("words", "words_b"))
    alike = shared >= F.lit(similarity) * (F.size("words") + F.size("words_b") - shared) - 1e-9
    return pairs.join(sets, PLACE).join(other, [f"{c}_b" for c in PLACE]).where(alike).select(*PLACE).distinct()


def _place(doc_id: str, text: str) -> tuple[F.Column, F.Column]:
    """Position and key of a row in the corpus; rows without an id come last."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)), F.xxhash64(text)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.withColumns(dict(zip(("position", "text_key"), _place(doc_id, text))))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Lines that resemble an earlier line: position, text_key, line (from 0) and in_first.

    A line goes if any line before it, in the order of ids and then of lines, has a
    Jaccard similarity of at least ``similarity`` in words with A-Z in lower case, whether that
    line stays or not.  Only lines without words always stay.
    Where rows share their id and text, ``in_first`` is false for lines that the first of these
    rows has too: they go from the others, and from the first only if also listed as true.
    """
    keyed = _keyed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id", "text")
    rarity = np.argsort(np.argsort(fine_counts(keyed, "text", LOWER_CASE, COUNT_BITS), kind="stable")).astype(np.uint64)
    pairs = stored(_candidates(keyed, rarity, similarity), "line-pairs")
    itself = F.lit(True)
    for c in PLACE:
        itself = itself & (F.col(c) == F.col(f"{c}_b"))
    again = pairs.where(F.col("same") & itself).select(*PLACE).distinct()
    gone = stored(pairs.where(F.col("same") & ~itself).select(*PLACE).distinct(), "lines")
    near = stored(pairs.where("not same").join(gone, PLACE, "left_anti"), "line-pairs")
    gone = stored(gone.unionByName(_verified(near, keyed, similarity)), "lines")
    tried = near.groupBy(*PLACE, "mark").count().where(F.col("count") >= FIRST_TRY).join(gone, PLACE, "left_anti")
    tried = stored(tried.select(*PLACE, "mark"), "lines")
    if not tried.isEmpty():
        rest = _candidates(keyed, rarity, similarity, _marks(_line_mark(), tried), _marks(F.col("mark"), tried))
        rest = rest.where("not same").join(tried, PLACE, "left_semi")
        gone = gone.unionByName(_verified(stored(rest, "line-pairs"), keyed, similarity))
    return gone.withColumn("in_first", F.lit(True)).unionByName(again.withColumn("in_first", F.lit(False)))


def _with_gone(docs: DataFrame, doc_id: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``_gone``, the numbers of the lines to remove from each row (sorted, null if there are none).

    Of rows with the same id and text, one counts as the first and the others repeat it.
    """
    lines = repeated_lines(docs, doc_id, text, similarity).groupBy("position", "text_key").agg(
        F.sort_array(F.collect_set(F.when(F.col("in_first"), F.col("line")))).alias("_first"),
        F.sort_array(F.collect_set("line")).alias("_later"))
    place = ["_position", "_text_key"]
    lines = lines.withColumnsRenamed({"position": "_position", "text_key": "_text_key"})
    rows = docs.withColumns(dict(zip(place, _place(doc_id, text))))
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*place).orderBy(*place)))
    gone = F.when(F.col("_copy") == 1, F.col("_first")).otherwise(F.col("_later"))
    return rows.join(lines, place, "left").select(*docs.columns, F.when(F.size(gone) > 0, gone).alias("_gone"))


def line_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its number of lines and the numbers of those to remove.

    Columns: the id, n_lines, n_removed and removed_lines (sorted, from 0).  A null text has no lines.
    """
    lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    counted = docs.select(doc_id, text, lines.cast("long").alias("n_lines"))
    removed = F.coalesce("_gone", F.array().cast("array<long>"))
    return _with_gone(counted, doc_id, text).select(
        doc_id, "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that resemble earlier ones; all columns stay.

    A document all of whose lines go keeps its row, with an empty text.
    """
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("_gone", i.cast("long")))
    clean = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return _with_gone(docs, doc_id, text).select(*(clean.alias(c) if c == text else F.col(c) for c in docs.columns))
