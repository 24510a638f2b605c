"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of one bit over the hashes of
all word shingles. Texts whose fingerprints differ in at most two bits are
linked, and links chain into groups.

Links are found without comparing pairs. Cut into three segments in a ring, two
linked fingerprints have a start from which the differences summed over one, two
and three segments stay within 0, 1 and 2: their proportional share of the two
bits allowed. Fingerprints for which no other meets the first budget, then the
second, are dropped. For those left, differing in at most two bits means that
flipping at most one bit in each makes them equal. So each is filed under itself
and its 64 neighbours, and whatever meets under one key is linked to the smallest
fingerprint there. Work grows with the number of fingerprints, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplake.operators.components import connected_components
from shoplake.operators.staging import staged

SHINGLE_WORDS = 3
SEED = 42
# Start and width of the three segments.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_CHUNK = 1 << 15


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles vote repeatedly. A text of fewer words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle, len(words))
    votes, count = np.zeros(64, dtype=np.int64), len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    for first in range(0, count, _CHUNK):
        last = min(first + _CHUNK, count)
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(
            starts[first:last], starts[first + size:last + size])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(text) for text in batch], dtype="int64")


def _segment(number: int) -> Column:
    start, width = _SEGMENTS[number % 3]
    return F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1))


def _sharing(rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` also occurs with another fingerprint."""
    shared = rows.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return rows.join(shared.select("key"), "key", "left_semi")


def _candidates(fps: DataFrame) -> DataFrame:
    """Fingerprints that share a chain of two segments within its budgets with another."""
    first = F.array(*[F.struct(F.lit(i).alias("start"), F.xxhash64(F.lit(i), _segment(i)).alias("key")) for i in range(3)])
    equal = _sharing(fps.select("fp", F.explode(first).alias("x")).select("fp", "x.start", "x.key"))
    # One differing bit disappears when both sides clear it.
    second = F.when(F.lit(False), F.array(F.lit(0).cast("long")))
    for i in range(3):
        following = _segment(i + 1)
        second = second.when(F.col("start") == i, F.array(*[
            F.xxhash64(F.lit(i), _segment(i), F.lit(bit), following.bitwiseAND(F.lit(~(1 << bit))))
            for bit in range(_SEGMENTS[(i + 1) % 3][1])]))
    return _sharing(equal.select("fp", F.explode(second).alias("key"))).select("fp").distinct()


def link_fingerprints(fps: DataFrame) -> DataFrame:
    """``(fp, hub)`` links that join all fingerprints differing in at most two bits.

    ``fps`` has one column ``fp`` of distinct values. Every link is within two bits.
    """
    left = staged(_candidates(fps), "simhash-candidates")
    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)])
    filed = left.select("fp", F.explode(near).alias("key"))
    hubs = filed.groupBy("key").agg(F.min("fp").alias("hub"), F.max("fp").alias("high")).where("hub < high")
    return filed.join(hubs.select("key", "hub"), "key").where("fp <> hub").select("fp", "hub").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns the input row as struct ``doc``, ``fingerprint`` (16 hexadecimal
    digits), ``component_id`` (the smallest key in the group) and ``kept``, true
    for one row of each group: one with that key. Null texts and texts without
    words have fingerprint 0 and are linked like any other. Rows without a key
    are grouped too, but name a group only if it has no other. An empty table
    gives an empty result.
    """
    rows = staged(docs.select(F.struct("*").alias("doc"), F.struct(
        F.col(key).isNull().alias("missing"), F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row")).alias("id"),
        _fingerprints(F.coalesce(F.col(text), F.lit(""))).alias("fp")), "simhash-rows")
    firsts = staged(rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash-firsts")
    parts = staged(connected_components(link_fingerprints(firsts.select("fp"))), "simhash-groups")
    joined = parts.join(firsts, parts["node"] == firsts["fp"])
    names = joined.groupBy("component").agg(F.min("first").alias("name"))
    linked = parts.join(names, "component").select(F.col("node").alias("fp"), "name")
    groups = firsts.join(linked, "fp", "left").select("fp", F.coalesce("name", "first").alias("name"))
    return rows.join(groups, "fp").select(
        "doc", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("name.key").alias("component_id"), (F.col("id.row") == F.col("name.row")).alias("kept"))
