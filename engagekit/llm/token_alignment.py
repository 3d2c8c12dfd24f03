"""Alignment of the tokens of two tokenizers over the same texts.

A byte-level tokenizer and a piece tokenizer both split every text, preceded by a space,
into tokens.  Wherever a token of each ends at the same byte, the text is cut; the tokens
between two cuts form a group and are linked with each other.

Neither tokenizer has a token that runs on from other characters into a white-space
character, so a single space or line break between other characters always is a cut.  The
text between two such places, a unit, has the same tokens in every document, and frequent
units are aligned once for each Python worker.

Long texts are shared among tasks.  Any part of a text gives a fragment: an open head up to
its first unit break, the closed groups, and an open tail.  Joining two neighbours closes what
lies between them and is associative, so fragments are joined as a tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from engagekit.llm.storage import stored
from engagekit.llm.words import with_text_columns

PART_CHARS = 1 << 16   # longer texts are aligned in parts
FAN = 8                # fragments that one step of the tree joins
KNOWN_UNITS = 1 << 17  # aligned units that a worker remembers; results do not depend on it
FREQUENT = 1 << 20     # linked id pairs whose counts every task receives; the others are joined
# How a byte-level tokenizer splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAK = re.compile(r"(?<=\S)(?=[ \n]\S)")
FEW_LINKS = 4096       # larger groups are linked by distinct ids, not token by token
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
FIELDS = [*(StructField(c, LongType()) for c in COUNTS), StructField("groups", StringType()),
          StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(LongType()))]
FRAGMENT = ("row long, part long, head string, tail string, fits boolean, n_a long, n_b long, n_groups long, "
            "n_links long, groups string, pairs array<long>, times array<long>")


def units_of(text: str) -> list[str]:
    """Cut a text at its unit breaks; the character of a break begins the unit after it."""
    return _BREAK.split(text)


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers and the units aligned so far.

    The ids of the byte-level vocabulary follow the order of its merges.
    """

    def __init__(self, byte_file: str, piece_file: str):
        vocabulary = tokenizers.Tokenizer.from_file(byte_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        characters = _byte_characters()
        names = map(vocabulary.id_to_token, range(vocabulary.get_vocab_size(with_added_tokens=False)))
        self.a = [bytes(map(characters.__getitem__, n)) if n and set(n) <= characters.keys() else b"" for n in names]
        self.bytes = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(self.a) if t}, special_tokens={})
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(pieces)]
        if any(re.search(r"\S[ \n]|\n.", p.decode(errors="replace")) for p in self.b):
            raise ValueError("a piece runs on into a white-space character")
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a, self.b))
        names = [str(i) for i in range(max(len(self.a), len(self.b)))]
        self.names = [n + after for after in ",|;\n" for n in names]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.fits, self.counts = np.empty(0, bool), np.empty((0, 4), np.int64)
        self.begin = self.size = self.pairs = self.times = np.empty(0, np.int64)

    def _tokens(self, units: list[str]) -> tuple[list, list, np.ndarray]:
        """The ids of both tokenizers for each unit, and whether both spell it out."""
        first = list(map(self.bytes.encode_ordinary, units))
        # The piece tokenizer puts a space before a text; before a line break it is a token to leave out.
        second = self.pieces.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        second = [ids if u[0] == " " else ids[1:] for u, ids in zip(units, second)]
        fits = np.array([b"".join([self.a[i] for i in a]) == u.encode() == b"".join([self.b[i] for i in b])
                         for u, a, b in zip(units, first, second)], bool)
        return first, second, fits

    def learn(self, units: list[str]) -> None:
        """Align new units, each of which begins with its space or line break."""
        *sides, fits = self._tokens(units)
        own = np.flatnonzero(fits)
        ids, count, unit, end = [], [], [], []
        for side, table in zip(sides, (self.a_size, self.b_size)):
            side = [side[i] for i in own]
            count.append(np.fromiter(map(len, side), np.int64, len(side)))
            ids.append(np.fromiter(chain.from_iterable(side), np.int64, count[-1].sum()))
            unit.append(np.repeat(np.arange(len(side)), count[-1]))
            end.append(np.cumsum(table[ids[-1]]))  # the units lie end to end
        last = [np.isin(end[0], end[1], assume_unique=True), np.isin(end[1], end[0], assume_unique=True)]
        group = [np.cumsum(x) - x for x in last]
        unit_of = unit[0][last[0]]
        length = [np.bincount(g, minlength=len(unit_of)) for g in group]
        before = [np.cumsum(n) - n for n in length]
        links = length[0] * length[1]

        # Groups as text: their tokens in order, each with what follows it.
        place = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + (before[0] + length[0])[group[1]]]
        name = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        final = np.zeros(len(ids[1]), bool)
        final[np.cumsum(count[1]) - 1] = True
        name[place[0]] = ids[0] + last[0] * (len(self.names) // 4)
        name[place[1]] = ids[1] + (last[1] * 2 + final) * (len(self.names) // 4)
        texts = iter("".join(map(self.names.__getitem__, name.tolist())).split("\n"))

        n = np.where(links <= FEW_LINKS, length[1], 0)[group[0]]
        other = np.repeat(before[1][group[0]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found = [(np.repeat(unit[0], n), np.repeat(ids[0], n) << 32 | ids[1][other], np.ones(len(other), np.int64))]
        for g in np.flatnonzero(links > FEW_LINKS):
            (p, m), (q, k) = (np.unique(ids[s][group[s] == g], return_counts=True) for s in (0, 1))
            found.append((np.full(len(p) * len(q), unit_of[g]), (p[:, None] << 32 | q).ravel(), (m[:, None] * k).ravel()))
        linked, pairs, times = map(np.concatenate, zip(*found))
        order = np.argsort(linked, kind="stable")

        counts, size = np.zeros((len(units), 4), np.int64), np.zeros(len(units), np.int64)
        counts[own, 0], counts[own, 1], counts[own, 2] = count[0], count[1], np.bincount(unit_of, minlength=len(own))
        np.add.at(counts[:, 3], own[unit_of], links)
        size[own] = np.bincount(linked, minlength=len(own))
        self.known.update(zip(units, range(len(self.groups), len(self.groups) + len(units))))
        self.groups += [next(texts) if f else "" for f in fits]
        self.begin = np.append(self.begin, len(self.pairs) + np.cumsum(size) - size)
        self.fits, self.size = np.append(self.fits, fits), np.append(self.size, size)
        self.counts = np.concatenate((self.counts, counts))
        self.pairs, self.times = np.append(self.pairs, pairs[order]), np.append(self.times, times[order])

    def summaries(self, texts: list[list[str]]) -> list[tuple | None]:
        """For lists of units that follow each other: n_a, n_b, n_groups and n_links, the groups as text, linked pairs
        of ids and how often each is linked.  None where the tokens do not spell out the text."""
        if len(self.known) > KNOWN_UNITS:
            self.forget()
        new = dict.fromkeys(u for units in texts for u in units if u not in self.known)
        if new:
            self.learn(list(new))
        out = []
        for units in texts:
            index = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
            if not self.fits[index].all():
                out.append(None)
                continue
            own, often = np.unique(index, return_counts=True)
            size = self.size[own]
            at = np.repeat(self.begin[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            out.append((*self.counts[index].sum(axis=0).tolist(), ";".join(map(self.groups.__getitem__, index.tolist())),
                        *_added(self.pairs[at], self.times[at] * np.repeat(often, size))))
        return out


def _added(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of the times of each."""
    if not len(pairs):
        return pairs, times
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    begin = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    return pairs[begin], np.add.reduceat(times, begin)


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The tokenizers of this Python worker."""
    return Aligner(byte_file, piece_file)


_NOTHING = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def _closed(units: list[str], tokens: Aligner) -> dict:
    found = tokens.summaries([units])[0] if units else _NOTHING
    return {"fits": found is not None, **dict(zip([*COUNTS, "groups", "pairs", "times"], found or _NOTHING))}


def fragment(text: str, tokens: Aligner) -> dict:
    """The fragment of any part of a text; without a unit break it is all head, and the tail is None."""
    head, *units = units_of(text)
    tail = units.pop() if units else None
    return {"head": head, "tail": tail, **_closed(units, tokens)}


# Stands for the beginning or the end of a text, where all that is open closes.
EDGE = {"head": "", "tail": "", "fits": True, **dict(zip([*COUNTS, "groups", "pairs", "times"], _NOTHING))}


def join_fragments(fragments: list[dict], tokens: Aligner) -> dict:
    """Join neighbouring fragments of a text, in order."""
    head, tail, inside = fragments[0]["head"], fragments[0]["tail"], [fragments[0]]
    for right in fragments[1:]:
        units = units_of((head if tail is None else tail) + right["head"])
        if tail is None:
            head, *units = units
        if right["tail"] is not None:
            tail = right["tail"]
        elif units:
            *units, tail = units
        inside += [_closed([u for u in units if u], tokens), right]
    pairs, times = _added(*(np.concatenate([f[c] for f in inside]) for c in ("pairs", "times")))
    return {"head": head, "tail": tail, "fits": all(f["fits"] for f in inside),
            **{c: sum(f[c] for f in inside) for c in COUNTS},
            "groups": ";".join(f["groups"] for f in inside if f["n_groups"]), "pairs": pairs, "times": times}


def _long_texts(rows: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Align texts in parts, spread over all tasks, and join the fragments of each text in a tree."""
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "long-texts")

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                text = " " + text.as_py()
                for i in range(0, len(text), PART_CHARS):
                    yield pa.RecordBatch.from_pydict({"row": [row.as_py()], "part": [i // PART_CHARS],
                                                      "text": [text[i:i + PART_CHARS]]})

    def align_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, part, text in frame.itertuples(index=False):
                yield pd.DataFrame([{"row": row, "part": part, **fragment(text, aligner(*files))}])

    def join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = join_fragments(frame.sort_values("part").to_dict("records"), aligner(*files))
        return pd.DataFrame([{"row": key[0], "part": key[1], **found}])

    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own in frame.to_dict("records"):
                whole = join_fragments([EDGE, own, EDGE], aligner(*files))
                whole = whole if whole["fits"] else EDGE
                yield pd.DataFrame([{"row": own["row"], **{f.name: whole[f.name] for f in FIELDS}}])

    parts = rows.select("row", "text").mapInArrow(cut, "row long, part long, text string").repartition("row", "part")
    fragments = stored(parts.mapInPandas(align_parts, FRAGMENT), "fragments")
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        last //= FAN
        step = fragments.groupBy("row", F.floor(F.col("part") / FAN).alias("part"))
        fragments = stored(step.applyInPandas(join, FRAGMENT), "fragments")
    whole = fragments.mapInPandas(close, FRAGMENT.replace("part long, head string, tail string, fits boolean, ", ""))
    return rows.join(whole, "row").select("kept", *(f.name for f in FIELDS))


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Align the tokens that two tokenizers make of each text, preceded by a space.

    Adds n_a and n_b (tokens), n_groups, n_links (linked pairs of tokens), groups (ids of
    each group, as ``a1,a2|b1;a3|b2,b3``), pairs (each linked pair of ids once, the first in the
    upper 32 bits) and times (how often each is linked).  ``keep`` names the other columns to return
    (default: all); one that has the name of a new column is replaced.  Texts that are null or
    empty, or that the tokens of one tokenizer do not spell out, have no tokens.
    """
    names, files = [f.name for f in FIELDS], (byte_file, piece_file)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    rows = docs.select(F.struct(*(docs[c] for c in keep)).alias("kept"), docs[text].alias("text"))
    long = F.coalesce(F.char_length("text") >= PART_CHARS, F.lit(False))

    def align_texts(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        found = iter(aligner(*files).summaries([units_of(" " + t) for t in texts if t]))
        rows = [t and next(found) or _NOTHING for t in texts]
        types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
        return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]

    short = with_text_columns(rows.where(~long), "text", FIELDS, align_texts, keep=["kept"])
    found = short.unionByName(_long_texts(rows.where(long), files))
    return found.select(*(F.col("kept")[c].alias(c) for c in keep), *names)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Say how common the links of each aligned text are in the whole corpus.

    The count of a pair of ids is the number of texts that link them.  Adds n_best (links whose
    count is the highest of their first id, ties included) and count_sum (over all links) and
    leaves out pairs and times.  Counts of frequent pairs go to every task; all others are
    joined to the texts that have them.
    """
    def tally(batches):
        for batch in batches:
            pairs, n = np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    counts = stored(aligned.select("pairs").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))  # at most one row for each id
    counts = counts.join(F.broadcast(most), first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    least, room = 1 << 62, FREQUENT
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()  # at most 64 rows
    for power, size in sizes:
        room -= size
        if room < 0:
            break
        least = 1 << power
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")  # at most FREQUENT rows
    known, common, top = (table[c].to_numpy() for c in ("pair", "n", "best"))
    others = [c for c in aligned.columns if c not in ("pairs", "times")]

    def look_up(batches):
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.append(0, np.cumsum(batch["pairs"].value_lengths().to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n, best = (np.where(hit, x[at], 0) if len(known) else np.zeros(len(pairs), np.int64) for x in (common, top))

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.append(0, np.cumsum(values, dtype=np.int64))[ends]

            rest = pa.array(by_text(~hit), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(np.diff(by_text(times * best))), pa.array(np.diff(by_text(times * n))),
                 *(pa.ListArray.from_arrays(rest, pa.array(x[~hit])) for x in (pairs, times))],
                names=["kept", "n_best", "count_sum", "pairs", "times"])

    kept = aligned.select(F.struct(*others).alias("kept"), "pairs", "times")
    schema = f"kept {kept.schema['kept'].dataType.simpleString()}, n_best long, count_sum long, pairs array<long>, times array<long>"
    found = stored(kept.mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()), "links")
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = rare.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    return found.join(rare, "row", "left").select(
        "kept.*", *((F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more"))))
