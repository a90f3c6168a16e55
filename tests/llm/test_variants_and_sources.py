"""Fingerprint groups, spelling variants and source comparison against plain Python versions."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from candlewise.llm.fingerprints import BkForest, fingerprint, similar_fingerprints
from candlewise.llm.source_audit import audit_sources
from candlewise.llm.spellings import group_spellings
from sample_tables import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made up for these tests.
ODD_TEXTS = [None, "", " \n", "one", "ONE two", "a b c", "A  b\tc", "É é É", "word " * 3000, "same text of some copies", "same text of some copies",
             "controllers controller controllar controllerz kontroller", "ÀÉÎÕÜýÿþ \u0085 x y z", "x" * 3000 + " " + "x" * 2999]


def documents(spark, scale):
    if scale != "made":
        return spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    rows = [(i, t, "en" if i % 3 else None, None if i == 5 else f"s{i % 4}", 1, "a", 2) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n bigint, word string, point int")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "made"])
def test_fingerprint_groups(spark, scale):
    docs = documents(spark, scale)
    rows = docs.select("doc_id", "text").collect()
    signs = {r.doc_id: fingerprint(r.text) for r in rows}
    for r in rows[::7]:
        assert signs[r.doc_id] == plain_fingerprint(r.text)
    ids, values = sorted(signs), np.array([signs[i] for i in sorted(signs)], np.uint64)
    top = np.arange(len(ids))
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    while True:
        lower = np.where(near, top, len(ids)).min(axis=1)
        if (lower == top).all():
            break
        top = lower
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs).collect()}
    assert got == {d: (f"{signs[d]:016x}", ids[top[i]]) for i, d in enumerate(ids)}


def test_long_texts_are_read_in_segments(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(500))
    monkeypatch.setattr("candlewise.llm.fingerprints.SEGMENT", 40)
    assert fingerprint(text) == plain_fingerprint(text)
    assert fingerprint("one" + " " * 100 + "two") == plain_fingerprint("one two")


def test_trees_find_all_within_the_radius():
    draw = np.random.default_rng(5)
    points = np.unique(draw.integers(0, 1 << 10, 400).astype(np.uint64))
    group = np.sort(draw.integers(0, 3, len(points)))
    a, b = BkForest(points, group).near(np.arange(len(points)), 2)
    close = (np.bitwise_count(points[:, None] ^ points) <= 2) & (group[:, None] == group) & np.tri(len(points), k=-1, dtype=bool)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(close)))) and len(a) == close.sum()


def test_rows_without_an_id_link_others(spark):
    rows = [(None, "a b c"), (4, "a b c"), (3, "A b c"), (None, "other words stand here")]
    got = {tuple(r)[::2] for r in similar_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {(None, 3), (4, 3), (3, 3), (None, None)}


def plain_spellings(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    # Two different words are near if they are equal with a letter left out of both or of one.
    holders, near = defaultdict(set), defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            holders[i, w[:i] + w[i + 1:]].add(w)
            holders[None, w[:i] + w[i + 1:]].add(w)
    for w in counts:
        near[w] |= holders[None, w]
        for i in range(len(w)):
            cut = w[:i] + w[i + 1:]
            near[w] |= holders[i, cut] | ({cut} & counts.keys())
        near[w].discard(w)
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("scale, trie_words", [("sf0.01", 1 << 16), ("odd", 5), ("made", 1)])
def test_spellings(spark, scale, trie_words):
    docs = documents(spark, scale)
    got = {r.word: tuple(r)[1:] for r in group_spellings(docs, trie_words).collect()}
    assert got == plain_spellings([r.text for r in docs.select("text").collect()]) and got


def test_forms_lead_to_a_root(spark):
    text = " ".join(["abcdefgh"] * 400 + ["abcdefg"] * 40 + ["abcdefx"] * 4 + ["abcdexx"] * 2 + ["bcdefgh"] * 39)
    got = {r.word: tuple(r)[1:] for r in group_spellings(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == plain_spellings([text]) and got["abcdefx"][:2] == ("abcdefg", "abcdefgh")


def plain_audit(rows):
    term, langs = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), defaultdict(list)
    for text, lang, source in rows:
        langs[lang or ""].append((source or "", Counter(t.translate(LOWER) for t in term.findall(text or ""))))
    out = set()
    for lang, docs in langs.items():
        df = Counter(t for _, c in docs for t in c)
        kept = {t for t, n in df.items() if n >= 3}
        counts = defaultdict(Counter)
        for source, c in docs:
            for t in [*c] or [None]:
                counts[source][t] += c[t]
                counts[None][t] += c[t]
        share = {}
        for s, c in counts.items():
            total = sum(c[t] for t in kept) + len(kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        f = lambda p, q: (p - q) * (p - q) // q
        for s in counts.keys() - {None}:
            pairs = [(-sum(f(share[s][t], share[o][t]) for t in kept), o.encode()) for o in counts.keys() - {None, s}]
            terms = [(-f(share[s][t], share[None][t]), t.encode()) for t in kept if counts[s][t] and share[s][t] > share[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "made"])
def test_source_audit(spark, scale):
    docs = documents(spark, scale)
    rows = [tuple(r) for r in audit_sources(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit([tuple(r) for r in docs.select("text", "lang", "source").collect()])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    for found in (similar_fingerprints(docs), group_spellings(docs), audit_sources(docs)):
        assert found.collect() == []
