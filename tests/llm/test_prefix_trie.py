import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spokeyard.llm import prefix_trie as module
from spokeyard.llm.prefix_trie import prefix_trie
from spokeyard.llm.queries import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, depth int"


def brute_force(conversations):
    """One row per distinct beginning of the conversations (id: list of (role, text))."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def chats():
    """Made-up conversations: shared openings, exact copies, one long one, one without turns."""
    rng = random.Random(3)
    openings = [[("user", "hi")], [("user", "hi"), ("assistant", "é yes")], [("system", ""), ("user", "hi")]]
    found = {i: rng.choice(openings) + [("user", rng.choice("abc")) for _ in range(rng.randrange(5))] for i in range(40)}
    found |= {100 + i: found[7] for i in range(15)}
    found[60] = [("user", "hi")] + [("user", str(i % 3)) for i in range(50)]
    found[61] = found[60][:30]
    found[62] = []
    return found


@pytest.mark.parametrize("part_nodes, block", [(20_000, 1_000), (3, 4)])
def test_trie_matches_brute_force(spark, monkeypatch, part_nodes, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefix_trie, "__defaults__", (None, part_nodes))
    conversations = chats()
    rows = [(c, t, *turn, 0) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in conversation_tree(spark.createDataFrame(rows, TURNS), ids).collect()), key=str) == brute_force(conversations)


def test_nulls_and_empty_tables(spark):
    rows = [(1, 0, None, "a", 0), (1, None, "user", None, 0), (None, 0, "user", "a", 0), (2, 1, "user", "", 0), (2, 1, "user", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    found = sorted((tuple(r) for r in conversation_tree(turns, turns.select("conv_id")).collect()), key=str)
    assert found == brute_force({1: [("user", ""), ("", "a")], 2: [("user", ""), ("user", "")]})
    nodes, ends = prefix_trie(turns.limit(0))
    assert nodes.count() == 0 and ends.count() == 0
