"""The prefix trie of conversations: which openings are shared, and by how many.

Conversations are sorted by the digests of their turns and cut into ranges, so
those with a common opening lie side by side. Next to each conversation stands the
number of turns it shares with the one before. A sparse table over these numbers
gives the least of any stretch at once, and with it every prefix searches for the
first and the last conversation that start with it, independently of all others.
Counts and sums over those members are then differences of running totals.

A prefix whose members lie in several ranges gets one partial row in each. These
rows are few, at most the turns at the ranges' ends, and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.staging import staged

TURNS_PER_RANGE = 500_000
_DIGEST = 16
_PARTS = """node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,
            n_leaves long, saved_bytes long, place int, ended array<long>"""


class PrefixTrie(NamedTuple):
    """``nodes``: one row per prefix; ``ends``: the conversations that end at each, in lists of bounded size."""
    nodes: DataFrame
    ends: DataFrame


class RangeMinimum:
    """The least value of any stretch of an array, from minima of all stretches whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from ``first`` to ``last``, both included."""
        out = np.empty(len(first), dtype=self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for n in np.unique(level):
            at = level == n
            out[at] = np.minimum(self.levels[n][first[at]], self.levels[n][last[at] - (1 << n) + 1])
        return out

    def last_reaching(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place to which all values after ``start`` are at least ``bound``."""
        at = start.copy()
        for n in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at + (1 << n) < len(self.levels[0]))
            inside = inside[self.levels[n][at[inside] + 1] >= bound[inside]]
            at[inside] += 1 << n
        return at

    def first_reaching(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from which all values after it, up to ``start``, are at least ``bound``."""
        at = start.copy()
        for n in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at >= 1 << n)
            inside = inside[self.levels[n][at[inside] - (1 << n) + 1] >= bound[inside]]
            at[inside] -= 1 << n
        return at


def _shared_turns(one: bytes | None, other: bytes | None) -> int:
    """Leading turns that two neighbours have in common; -1 beside the first and the last of all."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other))
    differ = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return (int(differ.argmax()) if differ.any() else size) // _DIGEST


def _prefix_ids(turns: bytes) -> list[bytes]:
    """An id for each prefix of a conversation, the empty one first."""
    state = hashlib.blake2b(digest_size=_DIGEST)
    ids = [state.digest()]
    for at in range(0, len(turns), _DIGEST):
        state.update(turns[at:at + _DIGEST])
        ids.append(state.digest())
    return ids


def _range_nodes(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
    """Every prefix in one range of the sorted conversations, with what the range adds to its counts."""
    rows = rows.sort_values(["turns", "conv_id"], ignore_index=True)
    turns, convs, n = list(rows["turns"]), rows["conv_id"].to_numpy(np.int64), len(rows)
    length = np.array([len(t) // _DIGEST for t in turns])
    shared = np.array([_shared_turns(a, b) for a, b in pairwise([edge["before"][0], *turns, edge["after"][0]])])
    # The first conversation opens all its prefixes here, even if the range before knows them.
    known = np.concatenate(([-1], shared[1:n]))
    search, least_conv = RangeMinimum(known), RangeMinimum(convs)

    opened = length - known
    place = np.cumsum(opened) - opened
    first = np.repeat(np.arange(n), opened)
    depth = np.arange(len(first)) - place[first] + known[first] + 1
    last = search.last_reaching(first, depth)
    above = search.first_reaching(first, depth - 1)
    parent = np.where(depth > 0, place[above] + depth - 1 - known[above] - 1, 0)

    def total(values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each prefix's members."""
        running = np.concatenate(([0], np.cumsum(values)))
        return running[last + 1] - running[first]

    text = np.concatenate(([0], np.cumsum(np.concatenate([np.asarray(s, np.int64) for s in rows["sizes"]]))))
    start = np.cumsum(length) - length
    size = text[start + length] - text[start]
    up_to = lambda row, turn: text[start[row] + np.maximum(turn, 0)] - text[start[row]]
    members = last - first + 1
    said = total(size) - members * up_to(first, depth - 1)
    # Each text counts once where its prefix was first seen.
    new = size - up_to(np.arange(n), shared[:n])
    once = total(new) - new[first] + size[first] - up_to(first, np.maximum(shared[first], depth - 1))

    spans = ((first == 0) & (shared[0] >= depth)) | ((last == n - 1) & (shared[n] >= depth))
    ids = (_prefix_ids(turns[0]), _prefix_ids(turns[-1]))
    name = lambda i: ids[0 if first[i] == 0 else 1][depth[i]] if spans[i] else None
    names = [name(i) for i in range(len(first))]
    conv = least_conv.least(first, last)
    starts = np.append(np.flatnonzero(opened > 0), n)
    run_end = dict(pairwise(starts.tolist()))
    is_new = (depth > 0) & (depth > shared[first])
    return pd.DataFrame({
        "node": names, "parent": [names[p] if d else None for p, d in zip(parent, depth)], "depth": depth, "conv_id": conv,
        "parent_conv_id": pd.array(np.where(depth > 0, conv[parent], 0), dtype="Int64").copy(),
        "n_convs": members, "n_children": np.bincount(parent[is_new], minlength=len(first)),
        "n_leaves": total(shared[1:] < length), "saved_bytes": said - once, "place": edge["part"][0],
        "ended": [convs[i:run_end[i]] if d == length[i] else None for i, d in zip(first.tolist(), depth)]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Every distinct opening of the conversations as a node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null turn comes
    first, a null role or text is empty, and turns with equal numbers follow a
    fixed order of their content. ``conversations`` may add a column of ids, so that
    those without turns are counted. Rows without an id belong to no conversation.
    An empty table has no nodes, not even the root. Other columns are ignored. A
    conversation must fit one row at 24 bytes a turn.

    ``nodes`` has ``conv_id`` (the smallest that starts with the prefix),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes``: what storing each text of the subtree once
    saves. ``ends`` has ``conv_id`` and ``depth`` of a node and ``ended``, the ids
    of conversations with no further turns, ascending by ``place`` and within it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    said = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        ids = conversations.toDF("conv_id").select(F.col("conv_id").cast("long"), F.lit(None).alias("said"))
        said = said.unionByName(ids)
    rows = (said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("turns"), F.col("said.size").alias("sizes")))
    rows = staged(rows, "trie-conversations")

    count = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // TURNS_PER_RANGE)
    rows = staged(rows.repartitionByRange(ranges, "turns", "conv_id").withColumn("part", F.spark_partition_id()), "trie-ranges")
    bounds = rows.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    # One row per range.
    edges = bounds.selectExpr("part", "lag(high) over (order by part) as before", "lead(low) over (order by part) as after")
    parts = staged(rows.groupBy("part").cogroup(edges.groupBy("part")).applyInPandas(_range_nodes, _PARTS), "trie-nodes")

    whole = parts.where("node is null").drop("place", "ended")
    joint = staged(parts.where("node is not null").groupBy("node", "parent", "depth").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]), "trie-joint-nodes")
    least = joint.select(F.col("node").alias("joint"), F.col("conv_id").alias("joint_conv_id"))
    nodes = whole.unionByName(joint).join(least, F.col("parent") == F.col("joint"), "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("joint_conv_id", "parent_conv_id"))
    ends = parts.where("ended is not null").join(least, F.col("node") == F.col("joint"), "left")
    return PrefixTrie(
        nodes.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes"),
        ends.select(F.coalesce("joint_conv_id", "conv_id").alias("conv_id"), "depth", "place", "ended"))


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each node; rows of a node follow each other."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, depth, ended in zip(batch["conv_id"], batch["depth"], batch["ended"]):
            if (conv, depth) != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ended)).encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "digest"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "digest"])


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there; a byte counts as a token."""
    trie = prefix_trie(turns, conversations)
    digests = (trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "place")
               .mapInPandas(_id_digests, "conv_id long, depth long, digest string"))
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
