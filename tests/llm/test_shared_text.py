"""Near-duplicate sets, phrases and shared openings, against brute force on small invented rows.

The texts and chat turns are made up. They hold nulls, empty and blank texts,
copies, a long text and columns named like the operators' own results.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import collocations as phrases
from shoplake.llm.collocations import Ranks, TiledCounts, collocations
from shoplake.llm.minhash import estimated_overlap, near_duplicate_sets, registers
from shoplake.llm.prefixes import RangeMinimum, prefix_report, prefix_trie

SCHEMA = "doc_id long, text string, lang string, a long, row string, n long, kept string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [a + b for a in "bdgklmnprst" for b in ("an", "er", "io", "ou", "us")]
    texts = [None, "", " \t\n", "One", "one", "One two", "one\x0btwo", "one two three four five six", "one two three four five seven",
             "É é É é", "é é É é", " ".join(rng.choice(vocabulary) for _ in range(40_000))]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((5, 9, 30, 200)))]
        for share in (0, 0.03, 0.06, 0.09, 0.12, 0.3):
            words = [rng.choice(vocabulary) if rng.random() < share else w for w in base]
            texts += [" ".join(words)] * rng.choice((1, 1, 3))
    texts += ["New York, new york. new York city new york city hall"] * 30 + ["by the way; by the way"] * 16
    return [(900 - i, text, (None, "en", "de")[i % 3 if i % 7 else 0], 1, "x", 2, "y") for i, text in enumerate(texts)]


def groups_by_brute_force(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def test_near_duplicate_sets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = near_duplicate_sets(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == groups_by_brute_force(rows) and len(got) == len(rows)
    keyless = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (None, None), (None, "z")], "doc_id long, text string")
    found = near_duplicate_sets(keyless).select("doc_id", "component_id", "kept").collect()
    assert Counter(map(tuple, found)) == {(None, 4, False): 2, (4, 4, True): 1, (None, None, True): 2}
    assert near_duplicate_sets(docs.limit(0)).count() == 0


def test_members_of_a_large_band_all_meet(spark):
    """Texts in a chain, each like its neighbours only: no single member is like all others."""
    words = [f"w{i}" for i in range(160)]
    chain = [(i, " ".join(words[i * 4:i * 4 + 60])) for i in range(25)]
    got = near_duplicate_sets(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: v[1] for k, v in groups_by_brute_force(chain).items()}


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    for shared, own in ((0, 300), (100, 100), (900, 100)):
        truth, found = shared / (shared + 2 * own), []
        for _ in range(20):
            hashes = rng.integers(0, 1 << 64, shared + 2 * own, dtype=np.uint64)
            same = (registers(hashes[:shared + own]) == registers(np.r_[hashes[:shared], hashes[shared + own:]])).mean()
            found += estimated_overlap(np.array([same]), np.array([shared + own]), np.array([shared + own])).tolist()
        assert np.mean(found) == pytest.approx(truth, abs=0.02)


def collocations_by_brute_force(rows, least=30, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    want = {}
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        kept = []
        for p, a in found.items():
            if not any(inside(p, q) and 100 * b >= 80 * a for q, b in found.items()):
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            want[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return want


@pytest.mark.parametrize("least", [30, 8])
def test_collocations(spark, rows, monkeypatch, least):
    monkeypatch.setattr(phrases, "MIN_COUNT", least)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = {(r["lang"], r["rank"]): tuple(r)[2:] for r in collocations(docs).collect()}
    assert got == collocations_by_brute_force(rows, least) and len(got) > 3
    assert collocations(docs.limit(0)).count() == 0


def test_tiles_and_coordinates_add_up(monkeypatch):
    monkeypatch.setattr(phrases, "SIDE", 8)
    rng = np.random.default_rng(2)
    ids = rng.integers(1, 1 << 64, 300, dtype=np.uint64)
    counts = TiledCounts(Ranks(ids[:200], np.zeros(1, np.uint64)), Ranks(ids[:100], np.zeros(1, np.uint64)))
    want, got = Counter(), Counter()
    parts = []
    for _ in range(5):
        left, right = (ids[np.minimum(rng.geometric(0.05, 3000), 299)] for _ in range(2))
        want.update(zip(left.view(np.int64).tolist(), right.view(np.int64).tolist()))
        parts.append(counts.add(left, right))
    assert counts.tiles
    for part in [*parts, *counts.rest()]:
        for left, right, n in part.itertuples(index=False):
            got[left, right] += n
    assert got == want


def test_range_minimum():
    rng = np.random.default_rng(4)
    for size in (1, 2, 7, 64, 100):
        values = rng.integers(0, 6, size)
        table = RangeMinimum(values)
        for start in range(size):
            for last in range(start, size):
                assert table.least(np.array([start]), np.array([last]))[0] == values[start:last + 1].min()
            for bound in range(7):
                after = next((i for i in range(start + 1, size) if values[i] < bound), size) - 1
                before = next((i for i in range(start, 0, -1) if values[i] < bound), 0)
                assert table.last_reaching(np.array([start]), np.array([bound]))[0] == after
                assert table.first_reaching(np.array([start]), np.array([bound]))[0] == before


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_prefix_trie(spark, partitions):
    rng = random.Random(7)
    said = [("user", "hi"), ("user", None), (None, "é"), ("assistant", "hi"), ("user", "h"), ("", "")]
    chats = {c: [rng.choice(said[:2 + c % 5]) for _ in range(rng.randint(1, 5))] for c in range(-5, 90)}
    chats |= {c: chats[3] for c in range(100, 160)} | {200: [said[0]] * 300}
    turns = [(c, None if i == 0 else i, *turn, 1) for c, chat in chats.items() for i, turn in enumerate(chat)] + [(None, 1, "user", "x", 1)]
    rng.shuffle(turns)
    chats |= {300: [], 301: []}
    members = defaultdict(list)
    for c in sorted(chats):
        chat = [(role or "", text or "") for role, text in chats[c]]
        for depth in range(len(chat) + 1):
            members[tuple(chat[:depth])].append(c)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    want = {}
    for p, convs in members.items():
        children = sum(len(q) == len(p) + 1 for q in below[p])
        leaves = sum(len(below[q]) == 1 for q in below[p])
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q)
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(p))
        want[convs[0], len(p)] = (members[p[:-1]][0] if p else None, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats], "id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert {(r[0], r[1]): tuple(r)[2:] for r in prefix_report(table, ids).collect()} == want
        assert prefix_trie(table.limit(0)).nodes.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
