"""Every stage of the corpus pipeline on odd rows, empty tables and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from shoplake.llm.quality import COMMON_WORDS
from tests.llm.test_documents import prose

# Names that the stages use for columns of their own.
CLASHING = ("doc", "h1", "h2", "key", "fp", "id", "words", "size", "seed", "copies", "rated", "language", "kept", "tokens", "Text_")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    good = [(prose(rng, lang, rng.randint(120, 300)), lang) for lang in COMMON_WORDS for _ in range(10)]
    odd = [good[0], good[0], good[11], (None, None), ("", "en"), (" \n\t", "de"), ("one", "en"), ("$ # | " * 90, "en"),
           (prose(rng, "fr", 40_000), "fr"), (good[3][0], None)]
    rows = [(None if i == 45 else i, text, lang, None if i % 5 == 0 else f"s{i % 2}", None, *["x" if i % 2 else None] * len(CLASHING))
            for i, (text, lang) in enumerate(good + odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stages_keep_clean_documents_and_columns(spark, docs):
    kept = docs
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
        left[name] = Counter(r["doc_id"] for r in kept.collect())
    assert set(range(40)) <= set(left["languages"]) and set(range(40)) <= set(left["quality"])
    assert not {43, 44} & set(left["languages"]) and not {45, 46, 47} & set(left["quality"])
    assert left["near duplicates"] == Counter([*range(40), 48])
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "")
    assert mixed.columns == docs.columns
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert set(times) <= set(left["near duplicates"]) and max(times.values()) <= 3
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    ends = Counter(r["doc_id"] for r in pieces if r["start"] + r["length"] == r["doc_tokens"])
    assert ends == times


def test_documents_are_judged_in_the_language_they_are_in(spark, docs):
    rng = random.Random(12)
    said = {100: ("de", "en"), 101: ("fr", None), 102: ("es", "es-MX"), 103: ("en", "xx"), 104: ("en", "fr")}
    rows = [(i, prose(rng, lang, 300), declared, "s0") for i, (lang, declared) in said.items()]
    more = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), allowMissingColumns=True)
    found = corpus_pipeline.keep_known_languages(spark, more, "")
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in found.where("doc_id >= 100").collect()} == {i: lang for i, (lang, _) in said.items()}
    kept = corpus_pipeline.keep_good_quality(spark, found, "")
    assert {r["doc_id"] for r in kept.where("doc_id >= 100").collect()} == set(said)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_and_empty_tables(spark, docs, name, stage):
    assert stage(spark, docs, "").count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    blank = docs.selectExpr(*[f"cast(null as {t}) as `{c}`" for c, t in docs.dtypes]).limit(2)
    assert stage(spark, blank, "").count() <= 2
