"""Text quality by distance from how a language is normally written.

Two histograms describe a text: what kinds of characters it consists of, and
how often each of its language's commonest words occurs. The reference of a
language holds the median of every share over its distinct texts, so neither
copies nor a minority of junk shift it. A text whose Jensen-Shannon distance from its reference is large is a table, a list, shouting, markup or
filler rather than prose. Short texts vary by chance, so a histogram counts
only from a minimum length on, and the limit allows for the noise that the
text's own length brings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.expressions import bind, words
from shoplake.operators.staging import staged

# The commonest words of each language, most frequent first.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# From these lengths on a histogram is judged. Beyond these distances, noise
# aside, documents labelled as good prose do not lie.
MIN_CHARS, MAX_CHAR_DISTANCE = 200, 0.20
MIN_COUNTED_WORDS, MAX_WORD_DISTANCE = 100, 0.10
# Shares of short texts are rough, so a text weighs in a median by its words, up to this many.
MAX_WEIGHT = 250
# Medians are taken over shares in steps of one part in so many, which bounds what is counted.
SHARE_STEPS = 10_000


def _times(text: Column, pattern: str) -> Column:
    """Characters of ``text`` in the runs that ``pattern`` matches."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_window_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions of
    those with an equal neighbour, sorted again, tell how many words they cover.
    """
    def windows(ws: Column) -> Column:
        hashed = F.transform(ws, lambda w, i: F.struct(
            F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(ws) - 2, F.lit(0))))

    def repeats(found: Column) -> Column:
        twice = F.filter(found, lambda x, j: (x["h"] == F.get(found, j + 1)["h"])
                         | ((j > 0) & (x["h"] == F.get(found, j - 1)["h"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda p, j: F.when(j == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get(starts, j - 1)))), F.lit(0), lambda a, n: a + n)

    return bind(tokens, lambda ws: bind(windows(ws), lambda found: bind(repeats(found), covered)))


def _common_word_counts(tokens: Column, language: Column) -> Column:
    """How often each common word of the language occurs, then all other words."""
    lists = F.create_map(*[x for name, ws in COMMON_WORDS.items()
                           for x in (F.lit(name), F.array(*map(F.lit, ws)))])
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    # Marked words joined to one string are counted by removing them from it.
    joined = F.concat(F.lit("|"), F.array_join(F.filter(tokens, lambda w: w.isin(*every)), "||"), F.lit("|"))
    counts = bind(joined, lambda text: F.transform(F.try_element_at(lists, language), lambda w: (
        (F.length(text) - F.length(F.replace(text, F.concat(F.lit("|"), w, F.lit("|")), F.lit(""))))
        / (F.length(w) + 2))))
    return bind(counts, lambda found: F.concat(found, F.array(
        F.size(tokens) - F.aggregate(found, F.lit(0.0), lambda a, n: a + n))))


def _shares(counts: Column) -> Column:
    return bind(counts, lambda c: bind(F.aggregate(c, F.lit(0.0), lambda a, n: a + n),
                                       lambda total: F.transform(c, lambda n: F.try_divide(n, total))))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance from 0 to 1 of two arrays of shares; null if either is null or has a null."""
    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(F.when(x == 0, 0.0))

    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    total = F.aggregate(terms, F.lit(0.0), lambda a, v: a + v)
    return F.sqrt(F.when(total < 0, 0.0).otherwise(total))  # rounding may leave it just below 0


def describe_texts(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Input row as struct ``doc``, its language, text hash, word and line counts, and both histograms."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(language).alias("language"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words(F.col("text")))
    body, tokens = F.col("text"), F.col("words")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc", "language", F.xxhash64("text").alias("text_hash"), F.size(tokens).cast("long").alias("n_words"),
        F.length(body).cast("long").alias("n_chars"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        _times(body, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _times(body, r"\p{Lu}+").alias("upper"), _times(body, r"\p{Ll}+").alias("lower"),
        _times(body, r"\p{Nd}+").alias("digits"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(tokens).cast("long").alias("n_repeat_words"),
        _shares(_common_word_counts(tokens, F.col("language"))).alias("word_shares"))
    kinds = F.array(*[F.col(c).cast("double") for c in ("upper", "lower", "digits", "n_symbols")],
                    (F.col("word_chars") - F.col("upper") - F.col("lower") - F.col("digits")
                     - F.col("n_symbols")).cast("double"),
                    (F.col("n_chars") - F.col("word_chars")).cast("double"))
    return rows.withColumn("char_shares", _shares(kinds)).drop("upper", "lower", "digits")


def reference_shares(described: DataFrame) -> DataFrame:
    """``char_reference`` and ``word_reference`` of each language, from the rows of ``describe_texts`` given.

    Each distinct text counts once. ``word_reference`` is null for a language
    without a list of common words.
    """
    steps = F.transform(F.concat("char_shares", F.coalesce("word_shares", F.array().cast("array<double>"))),
                        lambda share: F.round(share * SHARE_STEPS).cast("int"))
    texts = described.select("language", "text_hash", F.least("n_words", F.lit(MAX_WEIGHT)).alias("weight"),
                             steps.alias("steps")).distinct()
    # Equal shares are added up first, so a median reads at most SHARE_STEPS + 1 rows however many texts there are.
    counted = (texts.select("language", "weight", F.posexplode("steps").alias("bin", "step"))
               .groupBy("language", "bin", "step").agg(F.sum("weight").alias("weight")))
    medians = counted.groupBy("language", "bin").agg(F.percentile("step", F.lit(0.5), F.col("weight")).alias("median"))
    found = medians.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("bin", "median"))).alias("found"))
    found = found.select("language", F.col("found.median").alias("medians"))
    return found.select("language", _shares(F.slice("medians", 1, 6)).alias("char_reference"),
                        F.when(F.size("medians") > 6, _shares(F.slice("medians", 7, 17))).alias("word_reference"))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns the input row as struct ``doc``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, both
    distances and ``kept``. Null and empty texts have zero counts and fail the
    base rules, as do texts under ``MIN_WORDS`` words or made of repeated
    three-word windows by more than half. Words are judged only in a language
    with a list in ``COMMON_WORDS``; without a language, characters are
    compared with the other documents that have none. Each row is judged by
    itself, so repeated rows get equal verdicts. An empty table gives none.
    """
    rows = staged(describe_texts(docs, text, language).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "quality-counts")
    references = staged(reference_shares(rows.where(~F.col("base_failed"))), "quality-references")
    rows = rows.join(references, rows["language"].eqNullSafe(references["language"]), "left")
    rows = (rows.withColumn("char_distance", jensen_shannon_distance(F.col("char_shares"), F.col("char_reference")))
            .withColumn("word_distance", jensen_shannon_distance(F.col("word_shares"), F.col("word_reference"))))

    def far(distance: str, limit: float, length: str, least: int, bins: int) -> Column:
        # A sample of n counts lies about sqrt(bins / (8 n ln 2)) from its own source.
        noise = F.sqrt(F.lit(bins / (8 * 0.6931)) / F.col(length))
        return F.coalesce((F.col(length) >= least) & (F.col(distance) > limit + noise), F.lit(False))

    strange = (far("char_distance", MAX_CHAR_DISTANCE, "n_chars", MIN_CHARS, 6)
               | far("word_distance", MAX_WORD_DISTANCE, "n_words", MIN_COUNTED_WORDS, 17))
    return rows.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "char_distance", "word_distance", (~F.col("base_failed") & ~strange).alias("kept"))
