"""The prefix trie against building every prefix in plain Python. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from aislewatch.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        again = (len(convs) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += again
            leaves[node[:depth]] += not children[node]
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    )


def _rows(trie):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


def test_trie_equals_brute_force(spark):
    rng = random.Random(2)
    base = [(rng.choice(["user", "assistant"]), "so " * rng.randint(0, 4) + str(i)) for i in range(70)]
    conversations = {c: base[: rng.choice([0, 1, 3, 7, 8, 9, 16, 17, 33, 70])] for c in range(-3, 60)}
    for conv in range(20, 60, 3):
        conversations[conv] = conversations[conv] + [("user", rng.choice(["", "yes", "no way"]))] * rng.randint(0, 12)
    rows = [(c, t or None, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as block", "'x' as node")
    listed = spark.createDataFrame([(c,) for c in conversations] + [(None,), (5,)], "conv_id long")
    assert _rows(prefix_trie(turns, listed)) == _brute_force(conversations)


def test_nulls_are_empty_and_equal_numbers_keep_one_order(spark):
    rows = [(1, 0, None, "a"), (1, 1, "", None), (2, 0, "", "a"), (2, 1, None, ""), (3, 0, "u", "x"), (3, 0, "u", "y"),
            (4, 0, "u", "y"), (4, 0, "u", "x"), (5, 0, "u", "x"), (5, 0, "u", "x")]
    trie = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    ends = {r["conv_id"]: r["n_convs"] for r in trie if r["n_children"] == 0}
    assert ends == {1: 2, 3: 2, 5: 1}


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
