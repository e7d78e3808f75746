"""Prefix trie of conversations, and what sharing their common beginnings saves.

Conversations are sorted by the keys of their prefixes, so that each shard holds
a stretch of the trie in depth-first order. A shard encodes its stretch as
balanced parentheses: a node opens, holds its children and closes. The excess of
open parentheses, with the least excess of every block and of pairs of blocks
above them, leads from an opening to its closing parenthesis, and so delimits
the node's subtree. Sums over a subtree are then differences of cumulative
arrays. Only nodes on the border of two shards lie in both; these are merged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.llm.words import mixed

KEY = 16  # bytes that name a prefix
ROOT = bytes(KEY)
BLOCK = 64  # parentheses
SHARD = 1 << 20  # turns, on average
BEFORE, AFTER = -1, -2  # stand for the copies of a path that lies next to a shard
WORD = r"[^\x20\x09-\x0D]+"
NODE = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, shared boolean"


class Trie(NamedTuple):
    nodes: DataFrame  # one row per distinct prefix
    conversations: DataFrame  # conv_id and the node it ends at


class Parentheses:
    """A tree in depth-first order; ``opens`` is true where a node opens and false where one closes."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.at = np.flatnonzero(opens)  # where each node opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        padded = np.append(self.excess, np.full(-len(opens) % BLOCK, np.iinfo(np.int64).max))
        levels = [padded.reshape(-1, BLOCK).min(1)]
        while len(levels[-1]) > 1:
            low = levels[-1]
            levels.append(np.append(low, np.full(len(low) % 2, np.iinfo(np.int64).max)).reshape(-1, 2).min(1))
        self.first = np.cumsum([0] + [len(level) for level in levels])  # of each level in ``least``
        self.least = np.concatenate(levels)
        leaf = np.append(opens[:-1] & ~opens[1:], False)
        self.leaves = np.append(0, np.cumsum(leaf))  # leaves that open before each place

    def closes(self) -> np.ndarray:
        """Where each node closes: the first place behind its opening with a lower excess."""
        wanted = self.excess[self.at] - 1
        place = self.at + 1
        self._scan(place, wanted)
        far = np.flatnonzero(self.excess[place] > wanted)
        block, want, level = place[far] // BLOCK + 1, wanted[far], np.zeros(len(far), np.int64)
        going = np.arange(len(far))
        while len(going):  # to the right and upwards, until a stretch of blocks has the wanted excess
            going = going[self.least[self.first[level[going]] + block[going]] > want[going]]
            block[going] += 1
            up = going[block[going] % 2 == 0]
            block[up] //= 2
            level[up] += 1
        while level.any():  # and down to its first such block
            down = np.flatnonzero(level)
            level[down] -= 1
            block[down] *= 2
            block[down] += self.least[self.first[level[down]] + block[down]] > want[down]
        inside = block * BLOCK
        self._scan(inside, want)
        place[far] = inside
        return place

    def _scan(self, place: np.ndarray, wanted: np.ndarray) -> None:
        """Move each place on to the first one with the wanted excess, or to the end of its block."""
        going = np.arange(len(place))
        while len(going):
            going = going[(self.excess[place[going]] > wanted[going]) & (place[going] % BLOCK < BLOCK - 1)]
            place[going] += 1


def _least(values: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first:stop]`` for many such ranges, none of them empty."""
    tables = [values]
    while 2 ** len(tables) <= len(values):
        half = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
    power = np.frexp(stop - first)[1] - 1
    out = np.empty(len(first), values.dtype)
    for k, table in enumerate(tables):
        use = power == k
        out[use] = np.minimum(table[first[use]], table[stop[use] - 2**k])
    return out


def _common(one: bytes, other: bytes) -> int:
    """How many prefixes two paths share."""
    n = min(len(one), len(other)) // KEY
    a, b = (np.frombuffer(x, f"S{KEY}", n) for x in (one, other))
    return int((a == b).sum())


def subtrees(paths: list[bytes], words: np.ndarray, copies: np.ndarray, ids: np.ndarray, before: bytes | None, after: bytes | None) -> dict:
    """The nodes of one shard, with sums that add up where a node lies in several shards.

    ``paths`` are distinct and sorted; ``words`` has a number for each of their
    keys. ``before`` and ``after`` are the paths next to the shard's own.
    """
    depth = np.array([len(p) // KEY for p in paths])
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    start = np.cumsum(depth) - depth
    # A prefix is shared with the path above if its key is the same.
    row = np.repeat(np.arange(len(paths)), depth)
    level = np.arange(len(row)) - start[row]
    above = np.maximum(row - 1, 0)
    same = (row > 0) & (level < depth[above])
    same[same] = (keys[same] == keys[(start[above] + level)[same]]).all(1)
    common = np.bincount(row[same], minlength=len(paths))

    new = ~same  # each node opens at its first path
    runs = np.stack([np.append(0, depth[:-1] - common[1:]), depth - common], 1).ravel()
    opens = np.repeat(np.tile([False, True], len(paths)), runs)
    tree = Parentheses(np.concatenate([[True], opens, np.zeros(depth[-1] + 1, bool)]))
    close = tree.closes()
    n = len(tree.at)
    stop = np.arange(n) + (close - tree.at + 1) // 2  # nodes of a subtree follow each other
    height = np.append(0, level[new] + 1)
    name = np.vstack([np.zeros((1, 2), np.uint64), keys[new]])
    cost = np.append(0, words[new])

    end = np.cumsum(depth - common)  # node at which each path ends
    first, last = np.searchsorted(end, np.arange(n)), np.searchsorted(end, stop)
    total = np.append(0, np.cumsum(copies))
    members = total[last] - total[first]

    # The border with the shard before belongs to that one, so its nodes count there.
    shared_before = -1 if before is None else _common(before, paths[0])
    shared_after = -1 if after is None else _common(paths[-1], after)
    on_first, on_last = first == 0, last == len(paths)
    own = ~(on_first & (height <= shared_before))
    saved = np.append(0, np.cumsum(members * cost - own * cost))
    leaves = tree.leaves[close] - tree.leaves[tree.at]
    if shared_after == depth[-1]:
        leaves[on_last] -= 1  # the last path goes on in the next shard
    ranked = np.sort(height * n + np.arange(n))  # nodes by depth; a parent is the last one above that opened before
    parent = ranked[np.maximum(np.searchsorted(ranked, (height - 1) * n + np.arange(n)) - 1, 0)] % n
    child = own & (height > 0)
    shared = (on_first & (height <= shared_before)) | (on_last & (height <= shared_after))
    conv_id = _least(ids, first, last)
    return {
        "node": name, "parent": name[parent], "depth": height, "conv_id": conv_id, "parent_conv_id": conv_id[parent], "n_convs": members,
        "n_children": np.bincount(parent[child], minlength=n), "n_leaves": leaves, "saved_tokens": saved[stop] - saved[:-1],
        "shared": shared, "open_parent": shared[parent] | (height == 0),
    }


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of every prefix of each conversation; a key sums up which turn stands at which place."""
    for batch in batches:
        turns = batch.column("turns")
        size = pc.fill_null(pc.list_value_length(turns), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat, ends = turns.flatten(), np.append(0, np.cumsum(size))
        place = (np.arange(len(flat)) - np.repeat(ends[:-1], size)).astype(np.uint64)
        keys = np.empty((len(flat), 2), ">u8")
        for k, column in enumerate(("one", "other")):
            turn = flat.field(column).to_numpy().view(np.uint64)
            total = np.append(np.uint64(0), np.cumsum(mixed(turn + mixed(place * np.uint64(2) + np.uint64(k + 1))), dtype=np.uint64))
            keys[:, k] = total[1:] - np.repeat(total[ends[:-1]], size)
        path = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((ends * KEY).astype(np.int32)), pa.py_buffer(keys.tobytes())])
        words = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat.field("words"))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), path, words], ["conv_id", "path", "words"])


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one shard's paths; rows without copies are the paths next to it."""
    copies = rows.column("copies").to_numpy()
    sides = {n: rows.column("path")[int(i)].as_py() for i, n in zip(np.flatnonzero(copies < 0), copies[copies < 0])}
    rows = rows.filter(pa.array(copies > 0))
    rows = rows.take(pc.sort_indices(rows, [("path", "ascending")]))
    words = rows.column("words").combine_chunks().flatten().to_numpy()
    found = subtrees(rows.column("path").to_pylist(), words, rows.column("copies").to_numpy(), rows.column("conv_id").to_numpy(), sides.get(BEFORE), sides.get(AFTER))
    name = lambda keys: pa.Array.from_buffers(pa.binary(KEY), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys).tobytes())]).cast(pa.binary())
    unknown = found.pop("open_parent")
    columns = {c: name(v) if c in ("node", "parent") else pa.array(v) for c, v in found.items()}
    columns["parent_conv_id"] = pa.array(found["parent_conv_id"], mask=unknown)
    return pa.table(columns)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Two conversations share a node if their first turns have the same roles and
    texts. ``members`` may name further conversations, without turns, in
    ``conv_id``; these end at the root. Turns are taken in ascending order of
    ``turn``, null first; those with the same number in an arbitrary but fixed
    order. A null role or text counts as empty, and rows without ``conv_id`` are
    left out. No conversations give no nodes.

    Each node has its ``depth``, the smallest ``conv_id`` below it and that of its
    parent, the numbers of conversations, children and leaves below it, and
    ``saved_tokens``: words that needn't be processed again if each turn in its
    subtree is processed once for all conversations that share it.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Two hashes of 64 bits stand for a turn, so its text isn't shuffled.
    turn = F.struct("turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("other"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    known = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if members is not None:
        known = members.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(known, "conv_id", "full")
    rows = stored(known.mapInArrow(_paths, "conv_id long, path binary, words array<long>"), "conversation-paths")
    ends = rows.select("conv_id", F.when(F.length("path") > 0, F.expr(f"substring(path, -{KEY}, {KEY})")).otherwise(F.lit(ROOT)).alias("node"))

    paths = stored(rows.groupBy("path", "words").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id")), "distinct-paths")
    n = paths.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / SHARD))
    paths = stored(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "sorted-paths")
    # One row per shard, so a single task can order them.
    bounds = paths.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")
    sides = bounds.select("shard", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    beside = lambda c, side: sides.filter(F.col(c).isNotNull()).select(F.col(c).alias("path"), F.array().cast("array<long>"), F.lit(side).cast("long"), F.lit(0).cast("long"), "shard")
    nodes = stored(paths.union(beside("before", BEFORE)).union(beside("after", AFTER)).groupBy("shard").applyInArrow(_shard_nodes, NODE), "shard-nodes")

    total = lambda c: F.sum(c).alias(c)
    spine = nodes.filter("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    spine = stored(spine, "merged-nodes")
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = nodes.filter("not shared")
    below = inner.filter("parent_conv_id is null").drop("parent_conv_id", "shared").unionByName(spine)
    parents = spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = below.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left")
    return Trie(inner.filter("parent_conv_id is not null").select(columns).union(below.select(columns)), ends)


def end_digests(conversations: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each ``node``, in ascending order.

    Ids are sorted and joined in many tasks. Only the joined pieces of a node
    pass through one task, one after another, since a digest can't be split.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = pc.run_end_encode(batch.column("node"))
            stops = node.run_ends.to_numpy()
            ids = batch.column("conv_id")
            starts = np.append(0, stops[:-1])
            joined = [",".join(map(str, ids.slice(a, b - a).to_pylist())) for a, b in zip(starts, stops)]
            yield pa.RecordBatch.from_arrays([node.values, ids.take(pa.array(starts)), pa.array(joined, pa.string())], ["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        done = lambda: pa.RecordBatch.from_pydict({"node": pa.array([last], pa.binary()), "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            found = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    found.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield done()

    rows = conversations.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = rows.mapInArrow(pieces, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")
