"""The trie of conversations against one of Python dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cartcycle.llm.prefix_trie import DoubleArray, conversation_paths, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, place int"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for c, path in conversations.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        if p:
            children[p[:-1]].append(p)
        below = children.get(p, [])
        leaves[p] = sum(leaves[q] for q in below) or 1
        saved[p] = sum(saved[q] for q in below) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, [])), leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    )


def by_conversation(rows):
    found = defaultdict(list)
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found[c].append((role or "", text or ""))
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up chats from few different turns, so that many beginnings are shared; every third is the same."""
    rng = random.Random(4)
    found = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["yes", "nö", "", None]), 1) for c in range(300) for t in range(rng.randint(1, 9)) if c % 3]
    found += [(c, t, "user", f"turn {t}", 1) for c in range(0, 300, 3) for t in range(12)]
    return [*found, (901, None, "system", "numbers may be missing", 1), (901, 0, "user", "yes", 1), (1000, 0, None, None, 1), (1007, 0, "user", "alone", 1)]


@pytest.mark.parametrize("shard_turns", [1 << 18, 60, 1])
def test_nodes_are_the_distinct_beginnings(spark, rows, shard_turns):
    nodes = prefix_trie(conversation_paths(spark.createDataFrame(rows, TURNS).repartition(5)), shard_turns).collect()
    assert sorted(map(tuple, nodes)) == plain_trie(by_conversation(rows))


def test_known_conversations_count_without_turns(spark, rows):
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1)], TURNS).repartition(5)
    known = spark.createDataFrame([(1,), (1,), (5000,), (-3,), (None,)], "conv_id long")
    nodes = prefix_trie(conversation_paths(turns, known), 100).collect()
    assert sorted(map(tuple, nodes)) == plain_trie({**by_conversation(rows), 5000: [], -3: []})


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(conversation_paths(spark.createDataFrame([], TURNS))).collect() == []


def test_every_child_has_its_own_place():
    rng = np.random.default_rng(6)
    trie, nodes = DoubleArray(), np.zeros(1, dtype=np.int64)
    for _ in range(4):
        edges = np.unique([(node, turn) for node in nodes for turn in rng.integers(0, 9000, rng.integers(1, 7))], axis=0).T
        trie.add_children(*edges)
        nodes = trie.step(*edges)
        assert len(set(nodes)) == len(nodes) and (trie.check[nodes] == edges[0]).all()
    assert (trie.step(nodes, np.zeros(len(nodes), dtype=np.int64)) == -1).all()
