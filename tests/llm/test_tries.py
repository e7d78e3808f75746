"""The conversation trie against plain Python dictionaries, and its encoding against a stack."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    below, leaves, saved, children = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, path in conversations.items():
        for d in range(len(path) + 1):
            below[tuple(path[:d])].append(c)
    for path in below:
        if path:
            children[path[:-1]] += 1
    for path, members in below.items():
        cost = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            saved[path[:d]] += cost
            leaves[path[:d]] += not children[path]
    return {(min(m), len(p), min(below[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in below.items()}


def found(trie: tries.Trie) -> set[tuple]:
    rows = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def table(spark, conversations: dict[int, list[tuple[str, str]]]):
    return spark.createDataFrame([(c, t, r, x) for c, path in conversations.items() for t, (r, x) in enumerate(path)], SCHEMA)


def test_hot_beginnings_over_many_shards(spark):
    # Made-up turns of a few letters, so that conversations share long beginnings.
    rng = np.random.default_rng(2)
    conversations = {c: [("user", "a b " * int(x)) for x in rng.integers(0, 3, rng.integers(1, 9))] for c in range(600)}
    conversations |= {c: conversations[0] for c in range(600, 900)}  # a third of all are copies
    conversations[900] = [("user", "a b ")] * 700  # and one is very long
    assert found(tries.prefix_trie(table(spark, conversations))) == brute_force(conversations)


def test_closing_parentheses_match_a_stack():
    rng = np.random.default_rng(4)
    for chain in (0.3, 0.5, 0.9):  # from flat trees to deep ones
        opens, left, height = [True], 3000, 1
        while height:
            go = left > 0 and (height == 1 or rng.random() < chain)
            opens.append(go)
            left, height = left - go, height + (1 if go else -1)
        stack, want = [], {}
        for place, o in enumerate(opens):
            stack.append(place) if o else want.__setitem__(stack.pop(), place)
        tree = tries.Parentheses(np.array(opens))
        assert tree.closes().tolist() == [want[k] for k in sorted(want)]


def test_odd_conversations(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "x y"), (2, 5, "", ""), (2, 6, "user", "x y"), (None, 1, "user", "lost"),
        (3, 1, "user", "x " * 200_000), (4, 1, "user", "x"), (4, 1, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("own")).withColumn("words", F.lit(1))
    trie = tries.prefix_trie(turns, spark.createDataFrame([(9,), (None,), (4,)], "conv_id long"))
    first = ("", "")
    want = {1: [first, ("user", "x y")], 2: [first, ("user", "x y")], 3: [("user", "x " * 200_000)], 4: [("user", "x")] * 2, 9: []}
    assert found(trie) == brute_force(want)
    digests = {r.node: r.ends_sha256 for r in tries.end_digests(trie.conversations).collect()}
    ends = {r.conv_id: digests[bytes(r.node)] for r in trie.conversations.collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert ends == {1: digest("1,2"), 2: digest("1,2"), 3: digest("3"), 4: digest("4"), 9: digest("9")}
    assert found(tries.prefix_trie(turns.limit(0))) == set()


def test_digest_of_many_ids(spark):
    ids = spark.range(30_000).select(F.lit(b"a").alias("node"), F.col("id").alias("conv_id"))
    [row] = tries.end_digests(ids.repartition(5)).collect()
    assert row.ends_sha256 == hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest()
