"""Corpus operators against plain versions on small tables.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from engagekit.llm import benchmarks, dialogues, language, lines, mixing, passages, pii, simhash, vectors, webpages
from engagekit.llm.words import AS_WRITTEN, mixed, split_words

DOC = "doc_id long, text string, source string, n_words string, fingerprint string"
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "r", "st", "")]


def _texts():
    """Random prose with copies, near copies, shared lines, and odd rows: null, empty, long, repeated."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n))
    shared, long_line = prose(50), prose(120)
    texts = [None, "", " \n\t", "one", "one", "!!! 123", prose(4000) + "\n" + shared]
    for i in range(25):
        own = [prose(rng.randrange(3, 60)) for _ in range(3)]
        if i % 3 == 0:
            own.insert(1, shared)
        if i % 4 == 0:
            words = long_line.split()
            words[rng.randrange(len(words))] = "changed"
            own.append(" ".join(words))
        texts += ["\n".join(own)] * (2 if i % 6 == 0 else 1)
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOC).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def _roots(nodes, linked):
    """Smallest reachable node, by repeated passes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_simhash_groups(docs, texts, nothing):
    def one(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: one(t) for i, t in texts.items()}
    want = _roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in texts}
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_fingerprints_are_linked_without_all_pairs(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)} | {rng.getrandbits(64) for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.hamming_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert _roots(signed, [(r.a, r.b) for r in links]) == _roots(signed, close)


def test_thresholds_are_the_cheapest_that_miss_no_pair():
    assert simhash.allocate_thresholds([[5, 9, 20], [1, 2, 3], [50, 60, 70]], 2) == [-1, 2, -1]
    assert simhash.allocate_thresholds([[1, 99, 999]] * 3, 2) == [0, 0, 0]


def test_repeated_passages(docs, texts, nothing):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    found = passages.without_repeats(docs)
    assert sorted(found.columns) == sorted([*docs.columns, "n_removed", "kept_text"])
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == want
    assert passages.without_repeats(nothing).count() == 0


def test_repeated_lines(docs, texts, nothing):
    want, before = {}, []
    for i, t in texts.items():
        want[i] = []
        for k, line in enumerate((t or "").lower().split("\n")):
            own = set(line.split())
            if own:
                if any(len(own & x) >= 0.8 * len(own | x) - 1e-9 for x in before):
                    want[i].append(k)
                before.append(own)
    assert {r.doc_id: r.removed_lines for r in lines.line_report(docs).collect()} == want
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert kept == {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want[i]) for i, t in texts.items()}
    assert lines.line_report(nothing).count() == 0


def test_short_lines_go_too(spark):
    texts = ["All rights reserved.\n版权所有不得转载\n\none two three four", "all rights reserved.\n版权所有不得转载\n\n \none two three four five", "all rights\nreserved."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in lines.line_report(table).collect()} == {0: [], 1: [0, 1, 4], 2: []}


def test_first_of_repeated_rows_keeps_its_lines(spark):
    text, other = "the first line has many words\n\nthe second line has words too", "a text of rows without any id"
    rows = [(1, text), (1, text), (1, text), (2, "the second line has words too\nnew"), (None, other), (None, other), (None, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, r.text) for r in lines.without_repeated_lines(table).collect())
    assert kept == Counter([(1, text), (1, ""), (1, ""), (2, "new"), (None, other), (None, ""), (None, None), (None, None)])
    found = Counter((r.doc_id, r.n_lines, *r.removed_lines) for r in lines.line_report(table).collect())
    assert found == Counter([(1, 3), (1, 3, 0, 2), (1, 3, 0, 2), (2, 2, 0), (None, 1), (None, 1, 0), (None, 0), (None, 0)])


def test_lines_of_one_word_meet_once():
    word = np.tile(np.arange(1, 6, dtype=np.int64) << 30, 4)
    rows = np.zeros((lines.AT + 1, len(word)), np.int64)
    rows[0], rows[lines.KEY], rows[lines.SIZE], rows[lines.WORD] = np.arange(len(word)), mixed(word.view(np.uint64)).view(np.int64), 1, word
    stay, again = lines._earliest(rows)
    assert stay[0].tolist() == [0, 1, 2, 3, 4]
    assert sorted(zip(again[0].tolist(), again[3].tolist())) == [(i, i % 5) for i in range(5, 20)]


def test_word_sets_of_very_many_lines(monkeypatch):
    table = pa.array(["b a b", "", "c", "a b", "c c d e", "é a", "x"], pa.large_string())
    rarity = np.arange(1 << lines.COUNT_BITS, dtype=np.uint64)
    want = [x.tolist() for x in lines.word_sets(table, rarity)[:2]]
    assert want == [[0, 2, 3, 4, 5, 6], [0, 2, 3, 5, 8, 10]]
    monkeypatch.setattr(lines, "WORD_BITS", 62)  # leaves room for the numbers of four lines
    assert [x.tolist() for x in lines.word_sets(table, rarity)[:2]] == want


def test_equal_words_have_equal_hashes():
    own = ["x" * n for n in range(1, 140)] + ["x" * n + "y" for n in range(140)]
    hashes = split_words(pa.array([" ".join(own), " ".join(reversed(own))]), AS_WRITTEN).hashes()
    assert len(set(hashes.tolist())) == len(own)
    assert hashes[:len(own)].tolist() == hashes[len(own):][::-1].tolist()


def test_benchmark_items(spark, docs, texts, nothing):
    source = texts[6].split()
    items = {"a": " ".join(source[10:40]), "b": " ".join(source[60:64]).upper(), "c": "one", "d": "never said before " * 5, "e": None, "f": "?"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = {}
    for i, t in texts.items():
        own, hit, names = split(t), set(), set()
        for name, item in items.items():
            words = split(item)
            size = min(13, len(words))
            for window in {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else ():
                for k in range(len(own) - size + 1):
                    if tuple(own[k:k + size]) == window:
                        hit |= set(range(k, k + size))
                        names.add(name)
        want[i] = (len(own), len(hit), sorted(names))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmarks.find_items(docs, table).collect()} == want
    assert want[6][1] >= 34
    assert benchmarks.find_items(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert benchmarks.find_items(nothing, table).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    rows = [base[i % 40] + rng.normal(size=16) * (0.02 if i % 3 else 0.3) for i in range(150)] + [base[0]] * 3
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = _roots(range(len(rows)), [(a, b) for a, b in np.argwhere(near).tolist() if a < b])
    want = {i: (int(near[i].sum()) - 1, root[i], root[i] == i) for i in range(len(rows))}
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    table = [(i, list(map(float, v)), "x") for i, v in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(table, "vec_id long, embedding array<double>, n_links string")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()} == want
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_cover_tree_keeps_every_near_pair_of_leaves():
    rng = np.random.default_rng(6)
    points = np.concatenate([c + 0.05 * rng.normal(size=(60, 3)) for c in rng.normal(size=(12, 3))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    pivots, gaps = vectors.choose_pivots(points, 40)
    cosine = points @ pivots.T
    leaf = cosine.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, leaf, np.sqrt(np.maximum(0, 2 - 2 * cosine[np.arange(len(leaf)), leaf])))
    pairs = {tuple(p) for p in vectors.leaf_pairs(pivots, gaps, radii, 0.1).tolist()}
    assert {tuple(sorted((leaf[a], leaf[b]))) for a, b in np.argwhere(apart <= 0.1)} <= pairs
    assert len(pairs) < len(pivots) * (len(pivots) + 1) / 4


def test_personal_data(spark):
    # Made-up data: the card numbers and the account are public test numbers.
    text = ("é mail a.b@c.org, d@e.f.g@h.i; ip 10.0.0.255 1.2.3.256 1.2.3.4.5; card 4111 1111 1111 1111 4111111111111112; "
            "call +1 (389) 555-5010. bank GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32")
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "1 " * 30000 + "9" * 30000, "x")],
                                  "doc_id long, text string, personal_data string")
    found = {r.doc_id: r.personal_data for r in pii.with_personal_data(table).collect()}
    assert [(s.kind, s.value) for s in found[1]] == [
        ("email", "a.b@c.org"), ("email", "d@e.f.g"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"),
        ("phone", "+1 (389) 555-5010"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(text[s.start:s.end] == s.value for s in found[1])
    assert [s.score for s in found[1][:3]] == [1.0, 0.7, 1.0]
    assert found[2] == found[3] == found[4] == []
    card = table.limit(1).select(F.lit("4111 1111 1111 1111, 4111-1111-1111-1112").alias("text"))
    assert [s.value for s in pii.with_personal_data(card).first().personal_data] == ["4111 1111 1111 1111"]


def test_personal_data_of_many_matches(spark):
    # Made-up addresses: more than are placed together, with characters that take several bytes between them.
    rng = random.Random(11)
    parts = [f"{'é' * rng.randrange(1, 4)} u{i}@mail{i}.org" for i in range(1500)]
    for n in (1, 255, 256, 257, 512, 1500):
        text = "".join(parts[:n])
        spans = pii.with_personal_data(spark.createDataFrame([(text,)], "text string"), kinds=("email",)).first().personal_data
        want = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s.start, s.end) for s in spans] == want and len(want) == n


def test_base_kinds_equal_a_plain_search(spark):
    # Random text made of the characters that such data consist of.
    rng = random.Random(12)
    pieces = ["a", "b.c", "@", ".", "1", "23", "4111", "1111", " ", "-", "+", "(", "256", "255", "10.0.0.1", "x@y.org", "+1 234 567 89"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(800)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    only_digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda s: 16 <= len(only_digits(s)) <= 19 and luhn(only_digits(s))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(only_digits(s)) <= 15)}
    got = pii.with_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), kinds=tuple(plain)).collect()
    for row in got:
        want = [(k, *m.span()) for k, (pattern, good) in plain.items() for m in re.finditer(pattern, row.text) if good(m.group())]
        assert [(s.kind, s.start, s.end) for s in row.personal_data] == want, row.text


@pytest.mark.parametrize("text, values", [
    ('token = "5d190bd7c06284de91015a36974748794293dd8a" end', ["5d190bd7c06284de91015a36974748794293dd8a"]),
    ("API_KEY=abcd1234efgh5678, password: 'correct1horse2battery'", ["abcd1234efgh5678", "correct1horse2battery"]),
    ("the token = longwordwithoutdigits and a key 1234567890123456", []),
    ("id = 5d190bd7c06284de91015a36974748794293dd8a", [])])
def test_secrets_are_values_assigned_to_a_name(spark, text, values):  # made-up credentials
    found = pii.with_personal_data(spark.createDataFrame([(text,)], "text string"), kinds=("secret",)).first().personal_data
    assert [s.value for s in found] == values


def test_context_counts_whole_words_only(spark):
    # Made-up sentences around public test values.
    rows = [("trip 10.0.0.1",), ("ip 10.0.0.1",), ("hotel +1 389 555 5010",), ("discard 4111 1111 1111 1111",)]
    found = pii.with_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert [r.personal_data[0].score for r in found] == [0.7, 1.0, 0.7, 0.7]


def test_account_before_capitals_or_numbers(spark):
    # Public example accounts in made-up sentences.
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    rows = [(f"Pay {a} {after}",) for a in accounts for after in ("BIC CAIXESBB", "EUR", "2024 or later", "EUR 100 TO AT61 1904 3002 3457 3202")]
    found = pii.with_personal_data(spark.createDataFrame(rows, "text string"), kinds=("iban",)).collect()
    assert [[s.value for s in r.personal_data] for r in found] == [[a] for a in accounts for _ in range(4)]


def test_mix_comes_near_its_targets(spark, nothing):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(0, 200)) for i in range(3000)] + [(5000, "tiny", 10)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.apply_mix(sizes, mixing.plan_mix(sizes)).collect()
    total = sum(r[2] for r in rows)
    taken, target, own = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r.copies * r["size"]
        own[r.source] += r["size"]
        target[r.source] = r.target
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert target["tiny"] == 30 and all(abs(taken[s] - target[s]) <= 200 for s in target)
    assert target["b"] == pytest.approx(2 * target["a"]) or target["b"] == 3 * own["b"]
    empty = mixing.with_sizes(nothing)
    assert mixing.apply_mix(empty, mixing.plan_mix(empty)).count() == 0


def test_language_of_unseen_texts(spark, nothing):
    # Made-up languages with their own syllables.
    rng = random.Random(9)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "ya", "tch"], "cc": ["ñu", "öl", "ée"]}
    say = lambda k: " ".join("".join(rng.choice(parts[k]) for _ in range(rng.randrange(1, 5))) for _ in range(12))
    rows = [(i, say(k), k) for i, k in enumerate(sorted(parts) * 40)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None), (902, "", "bb")], "doc_id long, text string, lang string")
    model = language.fit(table.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language.with_language(table, model).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows if i % 4 == 2)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    untaught = language.fit(table.limit(0))
    assert {r.lang_pred for r in language.with_language(table, untaught).collect()} == {"und"}


def test_main_text_of_pages(spark):
    # Made-up pages.
    page = ("<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>"
            "<div class='post p{i}'><h1>Title &amp; more</h1><p>First, long  sentence\n of <b>story</b> {i}.<p>Second &lt;one&gt;, too.<br></div>"
            "<div class='sidebar'><p>Buy, buy, buy, now. Really.</p></div><div id=comments><p>Nice, very nice.</p></div><footer>(c)</footer></body></html>")
    rows = [(i, f"https://www.a.example/{i}", page.replace("{i}", str(i))) for i in range(5)]
    rows += [(10, None, "<p>Alone</p>"), (11, "x", None), (12, "http://b.example", ""), (13, "http://b.example", "<!-- open")]
    got = {r.page_id: r.main_text for r in webpages.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title & more\nFirst, long sentence of story {i}.\nSecond <one>, too." for i in range(5))
    assert [got[i] for i in (10, 11, 12, 13)] == ["Alone", "", "", ""]


def test_main_text_of_a_page_with_another_layout(spark):
    # Made-up pages.
    story = "A long story, told in many words. " * 40
    bodies = [f"<article><p>Story {i}, as usual. With a second sentence.</p></article><div class=more><p>Else, and more.</p></div>" for i in range(5)]
    bodies += [f"<article><p>Teaser only.</p></article><div class=story><p>{story}</p></div>", f"<article><p>{story * 300}</p></article>"]
    rows = [(i, "http://one.example/", f"<html><body>{b}</body></html>", "clash") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")
    got = [r.main_text for r in webpages.with_main_text(pages).orderBy("page_id").collect()]
    assert got[:5] == [f"Story {i}, as usual. With a second sentence." for i in range(5)]
    assert got[5] == story.strip() and got[6] == (story * 300).strip()
    assert webpages.with_main_text(pages.limit(0)).count() == 0


def _main_texts(spark, *bodies):
    rows = [(i, f"http://host{i}.example/", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    found = webpages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.main_text.split("\n") for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_of_nested_and_split_articles(spark):
    # Made-up pages.
    short, long = "A few words, then more. " * 3, "Many words, then more. " * 9
    split = f"<div class=first><p>{short}</p></div><div class=second><p>{long}</p></div>"
    got = _main_texts(spark, f"<article><h1>Title</h1><div class=entry-content><p>{long}</p></div></article><div>Else</div>",
                      f"<article>{split}</article><div>Else</div>", f"<div class=post>{split}</div><div>Else</div>")
    assert got == [["Title", long.strip()], [short.strip(), long.strip()], [short.strip(), long.strip()]]


def test_main_text_keeps_anchors_and_enclosing_forms(spark):
    # Made-up pages.
    text = "Many words, then more."
    parts = (f"<h2 id=side-effects>Effects</h2><p>{text}</p><section id=related-work><p>{text}</p></section>"
             f"<div id='search-algorithms'><p>{text}</p></div>")
    want = ["Effects", text, text, text]
    got = _main_texts(
        spark, f"<article>{parts}<div class='x related-posts'><p>Else, else.</p></div></article>",
        f"<div class=post>{parts}</div><div id=site-footer><p>Else, else.</p></div>",
        f"<form id=form1><input name=q><label>Find</label><button>Go</button><div>{parts}</div></form>",
        f"<div>{parts}<form><label>Name</label><p>Write to us.</p></form></div>")
    assert got == [want] * 4


def test_dialogue_from_every_side(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 3, None, None), (2, 0, "system", "x")]
    got = dialogues.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(r.speaker for r in got) == {"ann": 4, "bob": 4}
    view = {r.turn: r for r in got if r.speaker == "bob"}
    assert [view[i].chat_role for i in range(4)] == ["system", "user", "assistant", "user"]
    assert view[1].rendered == "<|im_start|>user name=ann\nHi<|im_end|>\n" and view[1].train_start is None
    assert view[2].rendered[view[2].train_start:view[2].train_end] == "Hello <| im_end|><|im_end|>"
