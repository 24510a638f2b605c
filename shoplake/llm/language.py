"""Language identification by Bayesian fusion of several kinds of evidence.

Each document brings a text and, where known, the language its markup
declares, the suffix of its address and its host. The posterior of a language
is the product of

* the likelihood of the text under a byte-trigram model of the language,
* the likelihood of the declared language, which is right most of the time,
* the host's prior. A host's language counts are smoothed towards those of
  its address suffix, and these towards the whole collection's, so a host
  with few documents leans on its suffix. The counts are sums of the other
  documents' probabilities, from one grouped aggregation.

Texts that fit no language better than evenly spread trigrams are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.expressions import bind
from shoplake.operators.staging import staged

LANGUAGES = ("en", "de", "fr", "es")
UNDETERMINED = "und"
BUCKETS = 1 << 15
# Most labelled documents per language that the trigram model is fitted on.
SAMPLE_PER_LANGUAGE = 400
# How often a declared language is the text's own.
DECLARED_RIGHT = 0.85
# Prior share of texts in no known language, and documents a prior level weighs.
UNDETERMINED_SHARE = 0.01
SMOOTHING = 20.0
_CHUNK = 1 << 20


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's byte trigrams, a bounded chunk at a time."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, max(len(data) - 2, 0), _CHUNK):
        part = data[start:start + _CHUNK + 2].astype(np.uint32)
        gram = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        yield ((gram * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int32)


def _drawn_below(limits: dict[str, int]) -> Column:
    """Whether a text's draw is at most the limit of its language."""
    drawn = F.lit(False)
    for language, limit in limits.items():
        drawn = drawn | ((F.col("language") == language) & (F.col("draw") <= limit))
    return drawn


def fit_trigrams(labelled: DataFrame, languages: tuple[str, ...] = LANGUAGES,
                 per_language: int = SAMPLE_PER_LANGUAGE) -> np.ndarray:
    """Log probabilities per trigram bucket (rows) and language (columns).

    ``labelled`` has columns ``text`` and ``language``. The sample takes up to
    ``per_language`` texts of each language by hash order, so it is the same on
    every run. The last column is the even spread that stands for no language.
    A language without labelled text gets the even spread as well.
    """
    counts = np.full((BUCKETS, len(languages)), 0.05)
    texts = labelled.where((F.length("text") > 0) & F.col("language").isin(*languages)).select(
        "text", "language", F.xxhash64("text").alias("draw"))
    # Draws are spread evenly. So a share of their range that holds about twice the sample follows from the number
    # of texts, and only the draws in it are ranked, however many texts there are.
    sizes = texts.groupBy("language").agg(F.approx_count_distinct("draw")).collect()
    ranges = {language: min(-(1 << 63) + (1 << 64) * (2 * per_language + 50) // max(n, 1), (1 << 63) - 1)
              for language, n in sizes}
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    limits = dict(texts.where(_drawn_below(ranges)).select("language", "draw").distinct().withColumn("place", place)
                  .where(F.col("place") <= per_language).groupBy("language").agg(F.max("draw")).collect())

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {name: np.zeros(BUCKETS) for name in languages}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                for grams in _trigrams(text):
                    total[language] += np.bincount(grams, minlength=BUCKETS)
        for column, name in enumerate(languages):
            seen = np.flatnonzero(total[name])
            yield pd.DataFrame({"column": column, "bucket": seen, "n": total[name][seen]})

    # The sample is small, so two tasks count it however many hold a part of it.
    sample = texts.where(_drawn_below(limits)).dropDuplicates(["language", "draw"]).select("language", "text").repartition(2)
    for column, bucket, n in sample.mapInPandas(tally, "column long, bucket long, n double").collect():
        counts[bucket, column] += n
    table = np.log(counts / counts.sum(axis=0))
    return np.column_stack([table, np.full(BUCKETS, -np.log(BUCKETS))]).astype(np.float32)


def _text_evidence(text: Column, table: np.ndarray, spark) -> Column:
    """Per language, the log likelihood of a text; all zero for a null or empty one."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for batch in texts:
            out = []
            for value in batch:
                total = np.zeros(table.shape[1])
                for grams in _trigrams(value):
                    total += np.bincount(grams, minlength=BUCKETS) @ table if len(grams) > BUCKETS \
                        else table[grams].sum(axis=0, dtype=np.float64)
                out.append(total / 3)  # every byte is in three trigrams
            yield pd.Series(out)

    return score(F.coalesce(text, F.lit("")))


def _normalised(logs: Column) -> Column:
    """Probabilities from unnormalised log probabilities."""
    return bind(bind(logs, lambda x: bind(F.array_max(x), lambda top: F.transform(x, lambda v: F.exp(v - top)))),
                lambda e: bind(F.aggregate(e, F.lit(0.0), lambda a, v: a + v),
                               lambda total: F.transform(e, lambda v: v / total)))


def _smoothed(counts: Column, total: Column, prior: Column) -> Column:
    return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify_languages(docs: DataFrame, table: np.ndarray, text: Column, declared: Column,
                       suffix: Column, host: Column, keep: Column | None = None,
                       languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """The language of every row of ``docs`` and its probability.

    ``text``, ``declared``, ``suffix`` and ``host`` are expressions over
    ``docs``; each may be null, which is no evidence. Returns the input row, or
    what ``keep`` makes of it, as ``doc``, ``language`` (``und`` if no language fits) and
    ``confidence``. A row without text gets the language its other evidence
    favours, with the confidence this evidence earns. Repeated rows get equal
    results; an empty table gives an empty result. A declared tag counts by its
    primary part (``en`` of ``en-GB``); one outside ``languages`` is ignored.
    """
    names = [*languages, UNDETERMINED]
    miss = (1 - DECLARED_RIGHT) / len(languages)
    tag = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1))
    said = F.when(tag.isin(*languages), F.array(
        *[F.when(tag == name, float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(miss))) for name in names])
    ).otherwise(F.array(*[F.lit(0.0)] * len(names)))
    evidence = docs.select((F.struct("*") if keep is None else keep).alias("doc"), _text_evidence(text, table, docs.sparkSession).alias("read"),
                           said.alias("said"), F.coalesce(suffix, F.lit("")).alias("suffix"),
                           F.coalesce(host, F.lit("")).alias("host"))
    evidence = evidence.select("doc", "suffix", "host",
                               F.zip_with("read", "said", lambda a, b: a + b).alias("logs"))
    evidence = staged(evidence.withColumn("vote", _normalised(F.col("logs"))), "language-evidence")

    def summed(*keys: str) -> list[Column]:
        return [F.sum(F.col("vote")[i]).alias(f"n{i}") for i in range(len(names))]

    counts = F.array(*[F.col(f"n{i}") for i in range(len(names))])
    hosts = evidence.groupBy("suffix", "host").agg(*summed()).select(
        "suffix", "host", counts.alias("host_votes"))
    suffixes = (hosts.groupBy("suffix")
                .agg(*[F.sum(F.col("host_votes")[i]).alias(f"n{i}") for i in range(len(names))])
                .select("suffix", counts.alias("suffix_votes")))
    known = (1 - UNDETERMINED_SHARE) / len(languages)
    start = F.array(*[F.lit(known)] * len(languages), F.lit(UNDETERMINED_SHARE))
    whole = suffixes.agg(*[F.sum(F.col("suffix_votes")[i]).alias(f"n{i}") for i in range(len(names))]).select(
        counts.alias("all_votes"))

    def total(votes: Column) -> Column:
        return F.aggregate(votes, F.lit(0.0), lambda a, v: a + v)

    # The collection's prior is one row, so every suffix can carry it.
    suffixes = suffixes.crossJoin(F.broadcast(whole)).select("suffix", _smoothed(
        F.col("suffix_votes"), total(F.col("suffix_votes")),
        _smoothed(F.col("all_votes"), total(F.col("all_votes")), start)).alias("suffix_prior"))
    priors = staged(hosts.join(suffixes, "suffix"), "host-priors")
    # A document's own vote does not count towards the prior it is judged by.
    others = F.zip_with("host_votes", "vote", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    prior = bind(others, lambda n: _smoothed(n, total(n), F.col("suffix_prior")))
    judged = evidence.join(priors, ["suffix", "host"]).select(
        "doc", _normalised(F.zip_with("logs", prior, lambda a, p: a + F.log(p))).alias("posterior"))
    best = F.array_max("posterior")
    return judged.select("doc", F.element_at(F.array(*map(F.lit, names)), F.array_position("posterior", best).cast("int"))
                         .alias("language"), best.alias("confidence"))
