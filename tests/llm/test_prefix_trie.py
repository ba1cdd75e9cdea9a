"""The conversation trie against a plain dictionary of sequences, on made-up turns."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from coursecat.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def plain_trie(conversations):
    """conversations: id -> list of (role, text). One tuple per node, in the operator's column order."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = {node: ",".join(str(c) for c in of if len(conversations[c]) == len(node)) for node, of in members.items()}
    return sorted((of[0], len(node), members[node[:-1]][0] if node else -1, len(of), len(children[node]), leaves[node],
                   saved[node], sha256(ends[node].encode()).hexdigest()) for node, of in members.items())


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


@pytest.mark.parametrize("section", [4096, 3, 1])
def test_trie_equals_plain_version(spark, section):
    pick = random.Random(section)
    conversations = {}
    for conv in range(120):
        start = conversations[pick.randrange(conv)] if conv and pick.random() < 0.8 else []
        more = [(pick.choice(["user", "assistant", ""]), " ".join(["w"] * pick.randrange(4))) for _ in range(pick.randrange(1, 6))]
        conversations[conv] = start[:pick.randrange(len(start) + 1)] + more
    conversations[200] = conversations[201] = [("user", f"again {k}") for k in range(60)]
    rows = [(c, t, role or None, text or None, "clash", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", "clash", 1))
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 300, 301]], "conv_id bigint")
    out = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, section)
    assert found(out) == plain_trie(conversations | {300: [], 301: []})


def test_trie_of_one_very_long_conversation_and_of_none(spark):
    turns = spark.range(30_000).selectExpr("5L conv_id", "id turn", "'user' role", "concat('turn ', id) text")
    out = prefix_trie.prefix_trie(turns.repartition(8))
    assert out.selectExpr("count(*)", "max(depth)", "sum(n_leaves)", "sum(saved_tokens)", "sum(n_children)").first() == (30_001, 30_000, 30_001, 0, 30_000)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_turns_without_number_come_first_and_ties_are_stable(spark):
    rows = [(1, 0, "user", "b"), (1, None, "system", "a"), (2, None, "system", "a"), (2, 0, "user", "b"), (1, 1, "user", "x"),
            (1, 1, "user", "y"), (2, 1, "user", "y"), (2, 1, "user", "x")]
    out = prefix_trie.prefix_trie(spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA))
    assert out.where("n_convs = 2").count() == out.count() == 5
