"""Operators on documents, against brute force on small invented rows.

The rows hold nulls, empty and blank texts, copies, a long text, control
strings and columns named like the operators' own results.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.language import fit_trigrams, identify_languages
from shoplake.llm.mixing import copies, mix_sources, mixing_rates, nearest_seeds, repeated
from shoplake.llm.packing import WordTokens, pack_documents, piece_lengths
from shoplake.llm.quality import COMMON_WORDS, jensen_shannon_distance, judge_quality
from shoplake.llm.simhash import fingerprint, near_duplicates
from shoplake.llm.winnowing import GRAM, WINDOW, hashes, likeness, positions, winnow

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fp string, rate string"


def prose(rng: random.Random, lang: str, n: int) -> str:
    rare = [f"{a}{b}{c}" for a in "bdgklm" for b in ("an", "er", "io", "ou") for c in ("t", "sk", "le", "ra")]
    return " ".join(rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(prose(rng, lang, rng.randint(60, 400)), lang) for lang in COMMON_WORDS for _ in range(12)]
    base = texts[0][0]
    texts += [(base, "en"), (base, "en"), (base.replace(" ", "\n", 1), "en"), (None, None), ("", "en"), (" \t\n", None),
              ("Étude d'été: 1,5 \x1c œuvre’s <|endoftext|> \U0001F600", "fr"), ("the", "en"), ("the the the the", "en"),
              (prose(rng, "en", 30_000), "en"), ("$$ ### | " * 80, "en"), ("same line\nsame line\n\nsame line", "de")]
    return [(i, text, lang, None if i % 7 == 0 else f"s{i % 3}", None, "x", "y", "z") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_languages_follow_text_then_other_evidence(spark, docs, rows):
    table = fit_trigrams(docs.select("text", F.col("lang").alias("language")))
    found = identify_languages(docs, table, F.col("text"), F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("source"))
    got = {r[0]: r[1] for r in found.select("doc.doc_id", "language").collect()}
    assert len(got) == len(rows)
    assert all(got[r[0]] == r[2] for r in rows[:48])
    hinted = identify_languages(docs.where("text is null"), table, F.col("text"), F.lit("fr-CA"), F.lit("fr"), F.lit("h"))
    assert [r["language"] for r in hinted.collect()] == ["fr"]
    assert identify_languages(docs.limit(0), table, F.col("text"), F.col("lang"), F.col("lang"), F.col("lang")).count() == 0


def test_the_sample_holds_the_lowest_hashes_of_each_language(spark):
    texts = {lang: [f"{lang} sentence number {n * n}" for n in range(3000)] for lang in ("en", "fr")}
    labelled = [(text, lang) for lang in texts for text in texts[lang] + texts[lang][:1] * 1500]
    signed = lambda text: (xxhash.xxh64_intdigest(text, seed=42) + (1 << 63)) % (1 << 64)
    lowest = [(text, lang) for lang in texts for text in sorted(texts[lang], key=signed)[:7]]
    fitted = [fit_trigrams(spark.createDataFrame(rows, "text string, language string"), per_language=7)
              for rows in (labelled, lowest)]
    assert np.array_equal(*fitted)


def test_mixing_reaches_targets_and_keeps_columns(spark, docs, rows):
    mixed = mix_sources(docs)
    got = mixed.select("doc.doc_id", "size", "rate", "copies", "source", "source_size", "target").collect()
    assert {r["doc_id"]: r["size"] for r in got} == {r[0]: len((r[1] or "").replace("\x1c", "_").split()) for r in rows}
    assert all(r["copies"] in (int(r["rate"]), int(r["rate"]) + 1) and r["copies"] <= 3 for r in got)
    by_source = {r["source"]: r["target"] for r in got}
    assert sum(by_source.values()) == pytest.approx(sum(r["size"] for r in got))
    out = repeated(mixed)
    assert out.columns == docs.columns
    assert Counter(r["doc_id"] for r in out.collect()) == Counter({r["doc_id"]: r["copies"] for r in got if r["copies"]})


def test_targets_stop_at_three_times_the_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("c", 1.0), (None, 1.0)], "source string, weight double")
    got = {r["source"]: r["target"] for r in mixing_rates(totals, weights).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(960.0), "c": 30.0, None: 0.0}


def test_seed_takes_nearest_to_the_target(spark):
    rng = random.Random(2)
    sized = spark.createDataFrame([("a" if i % 2 else None, i, int(rng.paretovariate(1) * 50)) for i in range(80)],
                                  "source string, key long, size long")
    rates = sized.groupBy("source").agg(F.sum("size").alias("n")).select(
        "source", (F.col("n") * 0.4).alias("target"), F.lit(0.4).alias("rate"))
    for r in nearest_seeds(sized, rates, 20).collect():
        own = sized.where(F.col("source").eqNullSafe(r["source"]))
        taken = own.agg(*[F.sum(copies(F.lit(0.4), F.col("key"), F.lit(s)) * F.col("size")) for s in range(1, 21)]).first()
        misses = [abs(t - r["target"]) for t in taken]
        assert misses[r["seed"] - 1] == min(misses)


def test_packing_places_every_token_once(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    want = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, file).collect():
        assert len(r["tokens"]) == 4 * r["length"] and r["doc_tokens"] * 4 == len(want[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {k: b"".join(t for _, t in sorted(v)) for k, v in pieces.items()} == want
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    for n in (0, 1, 128, 129, 2047, 2048, 5000):
        assert sum(length for length, _ in piece_lengths(n)) == n
        assert all(length * count <= 2048 for length, count in piece_lengths(n))


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_every_vocabulary_gives_its_own_ids(rows, name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        spec = file.read()
    tokens, tokenizer = WordTokens(spec), Tokenizer.from_str(spec)
    assert tokens._by_word == by_word
    for text in ["", " ", "A\x1cb", *[r[1] for r in rows[:50] if r[1]]]:
        assert tokens.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_quality_counts_match_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in judge_quality(docs).select("doc.doc_id", "*").drop("doc").collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").replace("\x1c", "_").split()
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert all(got[i]["kept"] for i in range(48) if not got[i]["base_failed"])


def test_copies_of_junk_do_not_shift_what_is_normal(spark):
    # Junk made up for the test: shouted words and symbols, copied until it is a third of the rows.
    rng = random.Random(8)
    good = [prose(rng, "en", rng.randint(120, 400)) for _ in range(40)]
    junk = " ".join(f"{w.upper()} $$#{i}" for i, w in enumerate(prose(rng, "en", 150).split()))
    table = spark.createDataFrame([(i, text, "en") for i, text in enumerate([*good, *[junk] * 20])], "doc_id long, text string, lang string")
    got = judge_quality(table).where("kept").select("doc.doc_id").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(40))


def test_jensen_shannon_distance_bounds(spark):
    cases = [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], None)]
    df = spark.createDataFrame(cases, "p array<double>, q array<double>")
    assert [r[0] for r in df.select(jensen_shannon_distance(F.col("p"), F.col("q"))).collect()] == [1.0, 0.0, None]


def test_winnowing_selects_rightmost_minimum(spark, docs, rows):
    texts = docs.select("doc_id", winnow(F.col("text")).alias("w")).select(
        "doc_id", hashes(F.col("w")).alias("h"), positions(F.col("w")).alias("p"), likeness(F.col("w"), F.col("w")).alias("same"))
    # Spark's hash of several columns chains the seed from one to the next.
    def gram(ws):
        seed = 42
        for w in ws:
            seed = xxhash.xxh64_intdigest(w.encode(), seed)
        return seed >> 32
    got = {r["doc_id"]: r for r in texts.collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").replace("\x1c", "_").split() if "\x1c" not in (text or "") else None
        if words is None:
            continue
        all_hashes = [gram(words[i:i + GRAM]) for i in range(max(len(words) - GRAM + 1, min(len(words), 1)))]
        want = []
        for i in range(max(len(all_hashes) - WINDOW + 1, min(len(all_hashes), 1))):
            window = all_hashes[i:i + WINDOW]
            at = i + max(k for k, h in enumerate(window) if h == min(window))
            if at not in want:
                want.append(at)
        assert got[doc_id]["p"] == want and got[doc_id]["h"] == [all_hashes[i] for i in want]
        assert got[doc_id]["same"] == 1.0


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    got = near_duplicates(docs).select("doc.doc_id", "*").drop("doc").collect()
    prints = {r[0]: fingerprint(r[1] or "") for r in rows}
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {k: f"{v & (1 << 64) - 1:016x}" for k, v in prints.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert {r["doc_id"] for r in got if r["kept"]} == set(group.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_chain_through_bit_flips(spark):
    from shoplake.llm.simhash import link_fingerprints
    from shoplake.operators.components import connected_components
    rng, start = random.Random(3), 0x0123456789ABCDEF
    chain = [start]
    for _ in range(20):
        chain.append(chain[-1] ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    alone = [rng.getrandbits(63) for _ in range(30)]
    fps = spark.createDataFrame([(x,) for x in {*chain, *alone}], "fp long")
    links = link_fingerprints(fps)
    assert all((a ^ b).bit_count() <= 2 for a, b in links.collect())
    assert {r["node"] for r in connected_components(links).collect()} == set(chain)
    assert {r["component"] for r in connected_components(links).collect()} == {min(chain)}


def test_checksum_of_tokens_is_little_endian(spark):
    df = spark.createDataFrame([(bytearray(np.array([1, 258], "<u4").tobytes()),)], "tokens binary")
    assert df.select(F.crc32("tokens")).first()[0] == zlib.crc32(b"\1\0\0\0\2\1\0\0")
