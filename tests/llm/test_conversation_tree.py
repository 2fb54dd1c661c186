"""The tree of common beginnings against a tree built in plain Python, on conversations made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest

from edustats.llm.conversation_tree import conversation_tree, subtree_sums


def plain_tree(conversations):
    """Rows of the tree for {conv_id: [(role, text), ...]}."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, children = Counter(), Counter(), Counter(path[:-1] for path in nodes if path)
    for path, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(members) - 1) * words
    return Counter((
        min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children[path], leaves[path], saved[path],
        hashlib.sha256(",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path)).encode()).hexdigest(),
    ) for path, members in nodes.items())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    out = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c", "", "d  e\tf"])) for _ in range(rng.randint(0, 5))]
           for i in range(150)}
    out |= {200 + 3 * i: [("user", "hello there"), ("assistant", "hi")] for i in range(300)}  # one conversation, very often
    out[5000] = [("user", f"turn {i}") for i in range(60)]  # a very long one, and one that leaves it halfway
    out[5001] = out[5000][:30] + [("user", "another way")]
    return out


def test_tree_equals_the_plain_one(spark, conversations):
    rows = [(c, 10 * at - 30, *turn, "x") for c, turns in conversations.items() for at, turn in enumerate(turns)]
    # NULL turns come first, NULL roles and texts are empty, and turns without a conversation are left out.
    rows = [(c, None if at == -30 and c % 2 else at, role, text or None, x) for c, at, role, text, x in rows] + [(None, 1, "user", "lost", "x")]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_tree(spark, turns.repartition(4), everyone)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert Counter(map(tuple, got.collect())) == plain_tree(conversations)


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree(spark, none).count() == 0
    got = conversation_tree(spark, none, spark.createDataFrame([(7,), (3,), (7,)], "conv_id long")).collect()
    assert Counter(map(tuple, got)) == plain_tree({3: [], 7: []})


def test_sums_over_a_forest(spark):
    rng = random.Random(6)
    parent = {i: None if i in (0, 50) else i - 1 if i < 80 else rng.randrange(i) for i in range(300)}
    want = Counter()
    for i in parent:
        at = i
        while at is not None:
            want[at] += i
            at = parent[at]
    got = subtree_sums(spark, spark.createDataFrame([(i, p, i) for i, p in parent.items()], "node long, parent long, v long"), ["v"])
    assert {r.node: r.v for r in got.collect()} == want and got.count() == 300
