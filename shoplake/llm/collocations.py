"""Phrases whose words keep company, found by direct-address tiling.

Phrases grow by one word at a time. Those of each length, and the words, are
ranked by how often they occur. The next length is then a matrix of counts, with phrases
as rows and words as columns, cut into square tiles. A few tiles near the corner of
frequent ranks hold most occurrences; there, each pair of ranks addresses its
counter directly. All other pairs are sorted and counted as coordinates. What turns
out frequent is ranked anew for the next length.

Tasks count the texts they read and Spark adds up their counts. Each task gets the
ranks of the most frequent phrases and a bit table that tells most rare ones apart.
Both have a fixed size; what they do not know is counted all the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.operators.staging import staged

MIN_COUNT, MAX_WORDS, TOP = 30, 4, 2000
# A phrase is dropped if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 80
RANKED, SIDE = 1 << 16, 512
BIT_TABLE = 25
# Words that are counted at once, word ids that are kept, tiles that are held, and how full a tile must be for that.
_CHUNK, _CACHED, _TILES, _FILLED = 1 << 20, 1 << 19, 32, 4
_BREAK = b"\n"
_CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * _BREAK)


def split_words(text: str) -> list[bytes]:
    """Words of a text with A-Z lower-cased, and a line feed after each piece between punctuation marks."""
    words: list[bytes] = []
    for piece in text.encode("utf-8", "replace").translate(_CHARACTERS).split(_BREAK):
        words += piece.split()
        words.append(_BREAK)
    return words


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Words in stretches of about ``_CHUNK``, each of one language."""
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = held.setdefault(lang, [])
            words += split_words(text)
            if sum(map(len, held.values())) >= _CHUNK:
                longest = max(held, key=lambda lang: len(held[lang]))
                yield longest, held.pop(longest)
    yield from held.items()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words in _by_language(batches):
        counts = Counter(words)
        del counts[_BREAK]
        yield pd.DataFrame({"lang": lang, "phrase": [word.decode("utf-8") for word in counts], "n": list(counts.values())})


class _WordIds(dict):
    """The 64-bit hash of each word of one language; 0 for the end of a piece."""

    def __init__(self, lang: str):
        super().__init__({_BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word, self.seed)
        return found


def joined_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of each phrase made of a phrase and a further word."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


@F.pandas_udf(LongType())
def _joined_id(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(joined_ids(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))


class Ranks:
    """Ranks of the most frequent phrases, and a bit for each hash prefix that a frequent phrase has."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        self.ids, self.bits = ids, bits
        self.order = np.argsort(ids)
        self.sorted = ids[self.order]

    @classmethod
    def of(cls, phrases: DataFrame) -> Ranks:
        """Ranks of a table with ``id`` and ``n``; what reaches the driver has a fixed bound."""
        top = phrases.select("id", "n").orderBy(F.desc("n"), "id").limit(RANKED).toArrow()
        bit = F.shiftrightunsigned("id", 64 - BIT_TABLE)
        mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - BIT_TABLE}) % 64 as int))")
        filled = phrases.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(mask).alias("mask")).toArrow()
        bits = np.zeros(1 << (BIT_TABLE - 6), dtype="<i8")
        bits[filled["place"].to_numpy()] = filled["mask"].to_numpy()
        return cls(top["id"].to_numpy().view(np.uint64), bits.view(np.uint64))

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        bit = ids >> np.uint64(64 - BIT_TABLE)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, or ``RANKED`` if it has none."""
        if not len(self.ids):
            return np.full(len(ids), RANKED)
        at = np.minimum(np.searchsorted(self.sorted, ids), len(self.ids) - 1)
        return np.where(self.sorted[at] == ids, self.order[at], RANKED)


class TiledCounts:
    """Counts of pairs: dense tiles are held until the end, all other pairs are given back at once."""

    def __init__(self, left: Ranks, right: Ranks):
        self.left, self.right = left, right
        self.tiles: dict[int, np.ndarray] = {}

    def add(self, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        rows, columns = self.left.rank(left), self.right.rank(right)
        across = RANKED // SIDE + 1
        tile = rows // SIDE * across + columns // SIDE
        sizes = np.bincount(tile, minlength=across * across).reshape(across, across)
        sizes[-1], sizes[:, -1] = 0, 0
        for dense in np.flatnonzero(sizes.ravel() >= SIDE * SIDE // _FILLED).tolist():
            if len(self.tiles) < _TILES:
                self.tiles.setdefault(dense, np.zeros(SIDE * SIDE, dtype=np.int64))
        sparse = np.ones(len(tile), dtype=bool)
        for held, counts in self.tiles.items():
            inside = tile == held
            counts += np.bincount(rows[inside] % SIDE * SIDE + columns[inside] % SIDE, minlength=SIDE * SIDE)
            sparse &= ~inside
        left, right = left[sparse], right[sparse]
        _, first, counts = np.unique(joined_ids(left, right), return_index=True, return_counts=True)
        return self._rows(left[first], right[first], counts)

    def rest(self) -> Iterator[pd.DataFrame]:
        across = RANKED // SIDE + 1
        for tile, counts in self.tiles.items():
            cells = np.flatnonzero(counts)
            yield self._rows(self.left.ids[tile // across * SIDE + cells // SIDE],
                             self.right.ids[tile % across * SIDE + cells % SIDE], counts[cells])

    @staticmethod
    def _rows(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"left": left.view(np.int64), "right": right.view(np.int64), "n": counts})


def _longer_phrases(docs: DataFrame, phrases: Ranks, words: Ranks, size: int) -> DataFrame:
    """``(left, right, n)`` of phrases of ``size`` words whose parts of one word less may both be frequent."""
    known = docs.sparkSession.sparkContext.broadcast((phrases, words))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shorter, single = known.value
        counts, ids = TiledCounts(shorter, single), {}
        for lang, words in _by_language(batches):
            if sum(map(len, ids.values())) > _CACHED:
                ids.clear()
            if lang not in ids:
                ids[lang] = _WordIds(lang)
            word = np.fromiter(map(ids[lang].__getitem__, words), np.uint64, len(words))
            phrase, whole = word, word != 0
            for further in range(1, size - 1):
                phrase, whole = joined_ids(phrase[:-1], word[further:]), whole[:-1] & (word[further:] != 0)
            likely = whole & shorter.may_hold(phrase)
            at = np.flatnonzero(likely[:-1] & likely[1:])
            yield counts.add(phrase[at], word[at + size - 1])
        yield from counts.rest()

    found = docs.mapInPandas(count, "left long, right long, n long")
    return found.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``MAX_WORDS`` words found at least ``MIN_COUNT`` times, and the words of each language.

    ``docs`` has ``lang`` and ``text`` without nulls. The first table has ``lang``,
    ``phrase`` (words joined by spaces), ``size`` (in words) and ``n``; the second ``lang`` and ``n``.
    """
    counts = docs.mapInPandas(_count_words, "lang string, phrase string, n long")
    counts = staged(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = staged(counts.where(F.col("n") >= MIN_COUNT).withColumn("id", F.xxhash64("lang", "phrase")), "phrases-1")
    word_ranks = ranks = Ranks.of(words)
    levels = [words]
    for size in range(2, MAX_WORDS + 1):
        longer = staged(_longer_phrases(docs, ranks, word_ranks, size), f"phrase-pairs-{size}")
        head = levels[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"))
        last = words.select(F.col("id").alias("right"), F.col("phrase").alias("last"))
        levels.append(staged(longer.join(head, "left").join(last, "right").select(
            "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "n", _joined_id("left", "right").alias("id")),
            f"phrases-{size}"))
        ranks = Ranks.of(levels[-1])
    sized = [level.select("lang", "phrase", F.lit(i + 1).alias("size"), "n") for i, level in enumerate(levels)]
    return reduce(DataFrame.unionByName, sized), totals


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of each language whose parts are found together most, given how often they occur at all.

    A phrase found ``a`` times can be cut into two parts, found ``l`` and ``r`` times.
    Its score is 2,000,000 * a / (l + r), rounded down, at the cut where that is
    lowest. Phrases that mostly occur inside a longer one are dropped. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A null language is ``und`` and a null text is empty. Repeated rows count again,
    ties are ordered by ``a`` and then the phrase, and other columns are ignored. An
    empty table, or one without frequent phrases, gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(docs)
    words = F.split("phrase", " ")
    found = phrases.where("size > 1").withColumn("words", words)
    part = lambda first, count: F.array_join(F.slice("words", first, count), " ")

    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumn("million", F.lit(2_000_000).cast("decimal(7,0)") * _exact("a")).withColumn("both", _exact("l") + _exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("million div both").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda count: F.transform(
        F.sequence(F.lit(1), F.col("size") - count + 1), lambda first: F.array_join(F.slice("words", first, count), " "))))
    around = (found.where("size > 2").select("lang", F.col("n").alias("around"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    scored = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * _exact("around") < COVERED_PERCENT * _exact("a")))
    ranked = scored.select("lang", "phrase", "a", "cut.*").selectExpr(
        "*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= TOP)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
