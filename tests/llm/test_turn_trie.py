import hashlib
from collections import defaultdict

import numpy as np
import pytest

from lakekit.llm import turn_trie
from lakekit.llm.turn_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations):
    """Every node from a dictionary of all openings."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    children = lambda node: [other for other in below(node) if len(other) == len(node) + 1]
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below(node) if other)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children(node)), sum(not children(o) for o in below(node)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def table(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string"), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def check(spark, conversations):
    df = prefix_trie(*table(spark, conversations))
    assert df.columns == COLUMNS
    assert sorted(map(tuple, df.collect()), key=str) == brute(conversations)


@pytest.mark.parametrize("ranges", [1, 7])
def test_random_conversations(spark, monkeypatch, ranges):
    monkeypatch.setattr(turn_trie, "COLUMNS", 2)
    rng = np.random.default_rng(ranges)
    turn = lambda: ("ab"[rng.integers(2)], ["", "one", "one two", "a b c"][rng.integers(4)])
    conversations = {int(c): [turn() for _ in range(rng.integers(6))] for c in rng.permutation(150)}
    monkeypatch.setattr(turn_trie, "RANGE_TURNS", max(1, sum(map(len, conversations.values())) // ranges))
    check(spark, conversations)


def test_one_conversation_repeated_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "RANGE_TURNS", 20)
    same = [("user", "hello there"), ("assistant", "yes"), ("user", "bye")]
    conversations = {i: same for i in range(40)} | {100 + i: same[: i % 4] for i in range(8)} | {200: [*same, ("assistant", "bye")], 201: [("system", "x")] * 70}
    check(spark, conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, "user", None), (1, 0, None, "a b"), (1, 0, None, "a b"), (2, 5, "user", ""), (None, 1, "user", "x")]
    expected = brute({1: [("user", ""), ("", "a b"), ("", "a b")], 2: [("user", "")]})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=str) == expected
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
    only = prefix_trie(spark.createDataFrame([], schema), spark.createDataFrame([(5,), (4,)], "conv_id long"))
    assert sorted(map(tuple, only.collect())) == brute({4: [], 5: []})
