"""Token alignment against a plain version over whole texts.  All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import accumulate

import pytest
import tokenizers

from engagekit.llm import token_alignment as ta

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def _texts():
    rng = random.Random(5)
    parts = ["plain words", "Grüße aus Köln", "  two  spaces ", "\n", "\n\n", "x\ny", "\t", "3.14159,", "你好世界", "<|endoftext|>", "<s>",
             "🙂🙂", "don't", "a" * 60, " ", " ", " ", "é", "'s", "\r\n", "=== ==="]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n", "one", "one", "joined▁words here", "x" * 900, *texts]


@lru_cache
def _byte_level():
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _plain(tokens: ta.Aligner, text: str | None):
    """Groups of the tokens of a whole text, or None if it has no tokens."""
    a = _byte_level().encode(" " + text, add_special_tokens=False).ids if text else []
    b = tokens.pieces.encode(text) if text else []
    data = (" " + (text or "")).encode()
    if b"".join(tokens.a[i] for i in a) != data or b"".join(tokens.b[i] for i in b) != data:
        return None
    ends = [list(accumulate(len(table[i]) for i in ids)) for ids, table in ((a, tokens.a), (b, tokens.b))]
    groups = defaultdict(lambda: ([], []))
    cuts = sorted(set(ends[0]) & set(ends[1]))
    for side, (ids, at) in enumerate(zip((a, b), ends)):
        for i, end in zip(ids, at):
            groups[min(c for c in cuts if c >= end)][side].append(i)
    return [groups[c] for c in cuts]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(files):
    tokens = ta.Aligner(*files)
    found = [_plain(tokens, t) for t in _texts()]
    links = [Counter((p, q) for a, b in groups or [] for p in a for q in b) for groups in found]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (p, _), n in count.items():
        most[p] = max(most[p], n)
    return [(sum(len(a) for a, _ in g or []), sum(len(b) for _, b in g or []), len(g or []), sum(own.values()),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g or []),
             sum(n for k, n in own.items() if count[k] == most[k[0]]), sum(n * count[k] for k, n in own.items()))
            for g, own in zip(found, links)]


@pytest.mark.parametrize("part_chars, fan, frequent", [(1 << 16, 8, 1 << 20), (9, 6, 40), (64, 3, 0)])
def test_alignment_equals_plain_version(spark, files, expected, monkeypatch, part_chars, fan, frequent):
    for name, value in (("PART_CHARS", part_chars), ("FAN", fan), ("FREQUENT", frequent)):
        monkeypatch.setattr(ta, name, value)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(_texts())], "doc_id long, text string, n_a string")
    found = ta.with_link_counts(ta.align(docs.repartition(3), *files)).orderBy("doc_id").select(*COLUMNS).collect()
    assert [tuple(r) for r in found] == expected
    assert expected[2][0] and not expected[6][0]


def test_joining_fragments_is_associative(files):
    tokens, rng = ta.Aligner(*files), random.Random(1)
    text = " " + "\n".join(t for t in _texts() if t and "▁" not in t)
    cuts = sorted(rng.sample(range(1, len(text)), 30))
    parts = [ta.fragment(text[i:j], tokens) for i, j in zip([0, *cuts], [*cuts, len(text)])]
    whole = ta.join_fragments([ta.EDGE, *parts, ta.EDGE], tokens)
    while len(parts) > 1:
        i = rng.randrange(len(parts) - 1)
        parts[i:i + 2] = [ta.join_fragments(parts[i:i + 2], tokens)]
    again = ta.join_fragments([ta.EDGE, parts[0], ta.EDGE], tokens)
    assert again["groups"] == whole["groups"] == ";".join(
        f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in _plain(tokens, text[1:]))
    assert again["pairs"].tolist() == whole["pairs"].tolist() and again["times"].tolist() == whole["times"].tolist()


def test_no_texts(spark, files):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert ta.with_link_counts(ta.align(nothing, *files)).count() == 0
