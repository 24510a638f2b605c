"""Near-duplicate groups by HyperMinHash sketches.

A document is the set of its word shingles. Each of ``BUCKETS`` buckets keeps the
smallest hash of that set under its own hash function, stored in 16 bits: how
many leading zeros it has and the ten bits after the first one. Equal sets have
equal sketches, and two buckets agree about as often as the sets overlap.

Six buckets in a row form a band, and documents that agree on a whole band are
candidates. One bit of each bucket rules most of them out. For the others, the overlap
is estimated from all buckets, less the agreement that shortened hashes show by
chance, and pairs that come near the limit are confirmed on their full sets. A
pair at the limit itself is missed about once in a hundred thousand.

A band shared by many documents is not turned into pairs. All members are compared
with the first one, then those in other groups with the first of these. Only
what is still apart after that is compared with every member of another group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.operators.staging import staged

SHINGLE_WORDS = 2
PERCENT = 80
BAND_BUCKETS, BANDS = 6, 42
BUCKETS = BAND_BUCKETS * BANDS
# Pairs estimated below the limit by more than this many standard errors are not confirmed.
ERRORS = 4.5
# Of a pair at the limit, each bit differs with a chance of (100 - PERCENT) / 200: 25 of 252, give or take 5.
MAX_BITS_APART = 50
MANTISSA_BITS = 10
_FACTORS = np.array([xxhash.xxh32_intdigest(i.to_bytes(4, "little")) | 1 for i in range(BUCKETS)], dtype=np.uint32)
_ROWS = 256


def shingle_hashes(text: str, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer
    words is one shingle, and one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined, size = b" ".join(words), min(shingle, len(words))
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b - 1]) for a, b in zip(starts, starts[size:])), np.uint64))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: one 16-bit register for each bucket."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(BUCKETS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for first in range(0, len(short), _ROWS):
        np.minimum(least, (short[first:first + _ROWS] * _FACTORS).min(axis=0), out=least)
    # The exponent of a floating-point number counts leading zeros; its fraction starts after the first one.
    bits = np.maximum(least, 1).astype(np.float32).view(np.uint32) - np.float32(1).view(np.uint32)
    return (bits >> np.uint32(23 - MANTISSA_BITS)).astype("<u2")


def chance_agreement(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How often registers of two disjoint sets of these sizes agree.

    Smallest hashes are spread exponentially. Those with the same leading zeros
    agree if they fall into the same of the equal cells that the mantissa tells apart.
    """
    n, m = sizes[:, None].astype(float), others[:, None].astype(float)
    top = 2.0 ** -np.arange(32)
    cells = top / 2 / (1 << MANTISSA_BITS)
    return (cells * n * m / (n + m) * (np.exp(-(n + m) * top / 2) - np.exp(-(n + m) * top))).sum(axis=1)


def estimated_overlap(agreeing: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, corrected for chance."""
    chance = chance_agreement(sizes, others)
    return (agreeing - chance) / (1 - chance)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_hashes(text) for text in batch["text"]]
        # Different sets of fewer shingles are never alike enough.
        sketches = [registers(s) if len(s) * 100 >= PERCENT * 5 else None for s in sets]
        bits = [None if s is None else np.packbits(np.resize(s & 1, 256)).view("<i8") for s in sketches]
        yield batch.assign(size=[len(s) for s in sets], digest=[xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                           sketch=[None if s is None else s.tobytes() for s in sketches], bits=bits)


def _promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    limit = PERCENT / 100 - ERRORS * (PERCENT / 100 * (1 - PERCENT / 100) / BUCKETS) ** 0.5
    for batch in batches:
        if len(batch):
            one, other = (np.frombuffer(b"".join(batch[c]), "<u2").reshape(-1, BUCKETS) for c in ("sketch", "other_sketch"))
            overlap = estimated_overlap((one == other).mean(axis=1), batch["size"].to_numpy(), batch["other_size"].to_numpy())
            yield batch.loc[overlap >= limit, ["a", "b"]].assign(overlap=overlap[overlap >= limit])


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, known = None, np.empty(0)
    for batch in batches:
        linked = []
        for b, text, other in zip(batch["b"], batch["text"], batch["other_text"]):
            if b != last:
                last, known = b, shingle_hashes(other)
            own = shingle_hashes(text)
            both = len(np.intersect1d(own, known, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(own) + len(known) - both))
        yield batch.loc[linked, ["a", "b"]]


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs with ``columns`` of ``a``'s row and, named ``other_``, of ``b``'s; only rows in a pair are moved."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    rows = staged(table.select("row", *columns).join(staged(ids, "minhash-ids"), "row", "left_semi"), "minhash-members")
    others = rows.select(F.col("row").alias("b"), *[F.col(c).alias(f"other_{c}") for c in columns])
    return pairs.join(rows.withColumnRenamed("row", "a"), "a").join(others, "b")


def _may_link(one: str, other: str) -> Column:
    """Whether sizes and single bits of two sets allow a link."""
    size, other_size = F.col(f"{one}size"), F.col(f"{other}size")
    apart = sum(F.bit_count(F.col(f"{one}bits")[i].bitwiseXOR(F.col(f"{other}bits")[i])) for i in range(4))
    return (100 * F.least(size, other_size) >= PERCENT * F.greatest(size, other_size)) & (apart <= MAX_BITS_APART)


class _Links:
    """Confirmed links between sets, and the groups they form so far."""

    def __init__(self, sets: DataFrame, rows: DataFrame):
        self.sets, self.rows, self.links, self.groups = sets, rows, None, None

    def label(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with the group of the set in column ``key``."""
        if self.groups is None:
            return rows.withColumn(name, F.col(key))
        found = self.groups.select(F.col("node").alias(key), F.col("component").alias("_found"))
        return rows.join(found, key, "left").withColumn(name, F.coalesce("_found", key)).drop("_found")

    def _confirm(self, pairs: DataFrame) -> None:
        texts = _with_both(pairs, self.rows, "text").select("a", "b", "text", "other_text").sortWithinPartitions("b")
        found = staged(texts.mapInPandas(_confirmed, "a long, b long"), "minhash-links")
        if not found.isEmpty():
            self.links = found if self.links is None else self.links.unionByName(found)
            self.groups = staged(connected_components(self.links), "minhash-groups")

    def add(self, pairs: DataFrame) -> None:
        """Compare ``(a, b)`` pairs of sets that may link: first each one's most promising, then those still apart."""
        near = _with_both(staged(pairs, "minhash-pairs"), self.sets, "sketch", "size")
        near = staged(near.mapInPandas(_promising, "a long, b long, overlap double"), "minhash-near")
        if near.isEmpty():
            return
        best = staged(near.groupBy("a").agg(F.max_by("b", F.struct("overlap", "b")).alias("b")), "minhash-best")
        self._confirm(best)
        rest = self.label(self.label(near.join(best, ["a", "b"], "left_anti"), "a", "_a"), "b", "_b")
        rest = staged(rest.where("_a <> _b").select("a", "b"), "minhash-rest")
        if not rest.isEmpty():
            self._confirm(rest)


def _link(sets: DataFrame, rows: DataFrame) -> DataFrame | None:
    """``(node, component)`` of all sets linked to another, or None if there is no link."""
    width = 2 * BAND_BUCKETS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)])
    filed = sets.select(F.col("row").alias("a"), F.explode(keys).alias("band"))
    shared = filed.groupBy("band").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").select("band")
    filed = filed.join(shared, "band")
    filed = staged(filed.join(sets.select(F.col("row").alias("a"), "size", "bits"), "a"), "minhash-bands")

    def compared_with_first(members: DataFrame) -> DataFrame:
        first = members.groupBy("band").agg(F.min(F.struct("a", "size", "bits")).alias("first"))
        pairs = members.join(first.select("band", F.col("first.a").alias("b"), F.col("first.size").alias("other_size"),
                                          F.col("first.bits").alias("other_bits")), "band")
        return pairs.where("a <> b").where(_may_link("", "other_")).select("a", "b").distinct()

    links = _Links(sets, rows)

    def still_apart() -> DataFrame:
        """Members of bands with several groups; ``least`` is the first of these groups."""
        labelled = links.label(filed, "a", "label")
        mixed = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("high")).where("least < high")
        return staged(labelled.join(mixed.drop("high"), "band"), "minhash-apart")

    links.add(compared_with_first(filed))
    links.add(compared_with_first(still_apart().where("label <> least")))
    apart = still_apart()
    others = apart.select("band", F.col("a").alias("b"), F.col("label").alias("other_label"),
                          F.col("size").alias("other_size"), F.col("bits").alias("other_bits"))
    # Of two groups at most one is the least, so each pair is met once.
    pairs = apart.where("label <> least").join(others, "band").where(
        "label <> other_label and (other_label = least or a > b)").where(_may_link("", "other_"))
    links.add(pairs.select("a", "b").distinct())
    return links.groups


def near_duplicate_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate group of every row of ``docs``: documents that share 80% of their joint word pairs, and chains of them.

    Returns ``key``, ``n_shingles`` (distinct shingles), ``component_id`` (the
    smallest key in the group) and ``kept``, true where both keys are the same.
    A document without words or text has no shingles and is in a group of its
    own. Rows without a key are grouped too; they are kept only if their whole
    group has no key. Repeated rows belong to one group. Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, text string, row long, size long, digest binary, sketch binary, bits array<long>"
    rows = staged(rows.mapInPandas(_sketches, schema), "minhash-rows")
    firsts = staged(rows.where("size > 0").groupBy("digest").agg(F.min("row").alias("first"), F.min("key").alias("name")),
                    "minhash-firsts")
    sets = staged(rows.where("sketch is not null").join(firsts.select(F.col("first").alias("row")), "row", "left_semi")
                  .select("row", "size", "sketch", "bits"), "minhash-sets")
    groups = _link(sets, rows)
    names = firsts.select("digest", "name")
    if groups is not None:
        members = firsts.join(groups.withColumnRenamed("node", "first"), "first")
        least = members.groupBy("component").agg(F.min("name").alias("least"))
        members = members.join(least, "component").select("digest", "least")
        names = names.join(members, "digest", "left").select("digest", F.coalesce("least", "name").alias("name"))
    joined = rows.select("key", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest")).join(names, "digest", "left")
    component = F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("key"))
    return joined.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                         F.col("key").eqNullSafe(component).alias("kept"))
