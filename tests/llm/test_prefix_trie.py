"""The conversation trie against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from panelcast.llm import prefix_trie


def plain_trie(conversations):
    """conversations: {id: [(role, text), ...]}"""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) if below else 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def trie(spark, rows, ids):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS depth", "2 AS name").repartition(3)
    nodes = prefix_trie.build_trie(prefix_trie.turn_items(turns), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(map(tuple, nodes.collect()), key=str)


def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN_IDS", 4)
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["a", "b", "é" * 7, ""]))
    conversations = {i * pick.choice([1, 1, -3]): [turn() for _ in range(pick.randint(0, 5))] for i in range(120)}
    conversations |= {1000 + i: [("user", "hello"), ("assistant", "hi")] for i in range(60)}
    conversations[2000] = [turn() for _ in range(150)]
    conversations[2001] = conversations[2000][:90] + [("user", "another way")]
    rows = [(c, t, *x) for c, turns in conversations.items() for t, x in enumerate(turns)]
    pick.shuffle(rows)
    assert trie(spark, rows, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    # Null roles and texts are empty, a null turn comes first, rows without a conversation are left out.
    rows = [(1, 0, None, "x"), (1, None, "user", None), (2, 5, "", "x"), (2, 5, "", "x"), (None, 0, "user", "x")]
    want = {1: [("user", ""), ("", "x")], 2: [("", "x"), ("", "x")], 3: []}
    assert trie(spark, rows, [1, 2, 3, 3, None]) == plain_trie(want)
    assert trie(spark, [], []) == []
