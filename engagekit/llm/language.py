"""Language identification from word frequencies, with letter groups for unseen words.

The model holds the logarithm of each known word's frequency in each language.  A
word that it does not know is scored by its longest known letter groups: groups of
five letters, or else of four, and so on down to single letters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from engagekit.llm.storage import stored
from engagekit.llm.words import AS_WRITTEN, SPACE, split_words, with_text_columns

SAMPLE_DOCS = 2000      # labelled documents of each language from which the model is learned
LONGEST_GROUP = 5
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# Bytes that belong to words: ASCII letters and all bytes of other characters.
LETTERS = np.where([b >= 128 or chr(b).isalpha() for b in range(256)], AS_WRITTEN, SPACE).astype(np.uint8)


@dataclass
class Model:
    languages: list[str]
    words: np.ndarray         # sorted hashes of the known words
    word_scores: np.ndarray   # a row of log frequencies for each
    groups: np.ndarray        # sorted known letter groups
    group_scores: np.ndarray

    def score_unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest letter groups that are known; zeros if none is."""
        marked = f" {word} "
        for size in range(min(LONGEST_GROUP, len(marked)), 0, -1):
            wanted = np.array([marked[i:i + size] for i in range(len(marked) - size + 1)])
            at = np.minimum(np.searchsorted(self.groups, wanted), len(self.groups) - 1)
            known = at[self.groups[at] == wanted]
            if len(known):
                return self.group_scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def _groups(word: str, size: int) -> F.Column:
    """All groups of ``size`` letters in a word that has a space at both ends."""
    marked = F.concat(F.lit(" "), word, F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.substring(marked, i, F.lit(size)))


def _log_frequencies(counts: DataFrame, key: str, languages: list[str]) -> tuple[list, np.ndarray]:
    """All keys and, for each language, the log of their smoothed frequency."""
    rows = counts.groupBy(key).pivot("lang", languages).agg(F.sum("n")).fillna(0).toArrow()
    n = np.stack([c.to_numpy() for c in rows.columns[1:]], axis=1) + 0.5
    return rows[key].to_pylist(), np.log(n / n.sum(axis=0)).astype(np.float32)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn the languages of ``labelled``; rows without a text or a language are left out.

    Learns from a sample of about ``sample_docs`` documents of each language, chosen by
    a hash of the text, so that a rerun learns the same.  The model holds all words and
    letter groups of this sample, whose size bounds it.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = dict(rows.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return Model([], np.empty(0, np.uint64), np.empty((0, 0), np.float32), np.empty(0, "U1"), np.empty((0, 0), np.float32))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)

    def count(batches):
        for batch in batches:
            for i, language in enumerate(batch["lang"].to_pylist()):
                words = split_words(_lower(batch["text"].slice(i, 1)), LETTERS)
                found = pa.array([words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)], pa.string())
                counts = pc.value_counts(found)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(counts), pa.string()),
                                                  counts.field("values"), counts.field("counts")],
                                                 names=["lang", "word", "n"])

    counts = chosen.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    words, word_scores = _log_frequencies(counts, "word", languages)
    groups = F.explode(F.flatten(F.array(*(_groups("word", size) for size in range(1, LONGEST_GROUP + 1)))))
    counts = counts.select("lang", groups.alias("letters"), "n").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    letters, group_scores = _log_frequencies(counts, "letters", languages)
    hashes = split_words(pa.array(words, pa.string()), LETTERS).hashes()
    order, groups = np.argsort(hashes), np.array(letters, f"U{LONGEST_GROUP}")
    by_letters = np.argsort(groups)
    return Model(languages, hashes[order], word_scores[order], groups[by_letters], group_scores[by_letters])


def _predict(model: Model, texts: pa.Array) -> list[pa.Array]:
    spoken = np.array([bool(t and LETTER.search(t)) for t in texts.to_pylist()], bool)
    words = split_words(_lower(texts), LETTERS)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    scores = model.word_scores[at]
    unseen = np.flatnonzero(model.words[at] != hashes)
    _, example, same = np.unique(hashes[unseen], return_index=True, return_inverse=True)
    if len(unseen):
        own = [model.score_unseen(words.data[words.start[i]:words.end[i]].tobytes().decode()) for i in unseen[example]]
        scores[unseen] = np.array(own)[same]
    sums = np.concatenate((np.zeros((1, len(model.languages))), np.cumsum(scores, axis=0, dtype=np.float64)))
    total = np.diff(sums[words.first], axis=0)
    weight = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    score = np.where(spoken, 1 / weight.sum(axis=1), 0.0)
    return [pa.array([model.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)], pa.string()), pa.array(score)]


def with_language(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language under the model.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the
    model has learned nothing.  Equal scores go to the first language by name.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        if not len(sent.value.words):
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        return _predict(sent.value, texts)

    return with_text_columns(docs, text, fields, run, keep)
