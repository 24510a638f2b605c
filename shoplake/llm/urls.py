"""URL filtering by rules and by an exact, join-free blocklist.

The blocklist is a cascade of Bloom filters. The first holds the listed keys;
some unlisted keys pass it by chance. Since every key that will be asked for
is known, those are found and put into a second filter, the listed keys that
pass the second into a third, and so on until none is left. The first filter
that a key fails then tells whether it is listed, without any error. Keys too
many for one filter are split by hash, and each part has a cascade of its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.staging import staged

BITS_PER_KEY, HASHES = 8, 3
# A filter travels to every task, so it is kept to about this size.
MAX_FILTER_BYTES = 64 << 20
# More than the share of unlisted keys that pass a filter by chance, 3 %.
_CHANCE = 1 / 16


class Rule(NamedTuple):
    """Allow or block a host, with all its subdomains, below a path."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _bit(key: Column, level: int, number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(number)), F.lit(bits))


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with a Bloom filter of ``keys`` as an array of 64-bit words."""
    places = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, n, bits) for n in range(HASHES)])).alias("bit"))
    words = places.select(F.expr("bit div 64").alias("word"),
                          F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("mask"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    return (words.unionByName(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
            .agg(F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias("words")))


def _passes(key: Column, words: Column, level: int, bits: int) -> Column:
    passed = F.lit(True)
    for n in range(HASHES):
        bit = _bit(key, level, n, bits)
        passed = passed & (F.getbit(F.get(words, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
    return passed


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[DataFrame, int]]:
    """Filters (one-row tables) and their sizes in bits.

    Both tables have one column ``key`` of distinct, non-null keys.
    """
    inside = staged(listed.join(universe, "key", "left_semi"), "cascade-keys")
    outside = staged(universe.join(listed, "key", "left_anti"), "cascade-keys")
    levels: list[tuple[DataFrame, int]] = []
    while count := inside.count():
        bits = 64 * (1 + count * BITS_PER_KEY // 64)
        words = staged(_filter(inside, len(levels), bits), "cascade-filter")
        passing = outside.where(_passes(F.col("key"), words.scalar(), len(levels), bits))
        levels.append((words, bits))
        inside, outside = staged(passing, "cascade-keys"), inside
    return levels


def is_listed(key: Column, levels: list[tuple[DataFrame, int]]) -> Column:
    """Whether a key of the cascade's universe is listed."""
    listed = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        words, bits = levels[level]
        listed = F.when(_passes(key, words.scalar(), level, bits), listed).otherwise(F.lit(level % 2 == 1))
    return listed


def judge_urls(pages: DataFrame, rules: Iterable[Rule], blocked_hosts: DataFrame, url: str = "url",
               max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    ``blocked_hosts`` has one column of host names; nulls and repeats in it do
    not matter. Returns the input row as struct ``doc``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``: the rule's, else ``block`` for
    a listed host and ``allow`` for any other, an empty host included. Lists
    whose filter would pass ``max_filter_bytes`` are split, and ``pages`` is read
    once for each part.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct("*").alias("doc"), host.alias("host"), path.alias("path"))
    listed = blocked_hosts.toDF("key").where("key is not null").distinct()
    hosts = staged(rows.select(F.col("host").alias("key")).distinct(), "cascade-hosts")
    listed = staged(listed.join(hosts, "key", "left_semi"), "cascade-hosts")
    parts = 1 + int((listed.count() + hosts.count() * _CHANCE) * BITS_PER_KEY / (8 * max_filter_bytes))

    def looked_up(part: int) -> DataFrame:
        def within(table: DataFrame, key: str) -> DataFrame:
            return table.where(F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)) == part) if parts > 1 else table

        levels = build_cascade(within(listed, "key"), within(hosts, "key"))
        return within(rows, "host").withColumn("listed", is_listed(F.col("host"), levels))

    # Written part by part, so that only one cascade is in memory at a time.
    rows = looked_up(0) if parts == 1 else reduce(
        DataFrame.unionByName, [staged(looked_up(part), "judged-hosts") for part in range(parts)])
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return rows.withColumn("fits", rule).select(
        "doc", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
