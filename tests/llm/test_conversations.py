"""The trie of conversation beginnings against a plain one; the chat turns are made up for the tests."""

import hashlib
import random

import pytest

from trendline.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(talks):
    """The expected rows of {conversation: list of (role, text)}."""
    members, children = {}, {}
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(5)
    lines = [("user", "hi"), ("assistant", "hello é漢"), ("user", ""), ("", "what next?"), ("user", "bye" * 500)]
    found = {c * 37: [rng.choice(lines[:1 + d]) for d in range(rng.randint(0, 5))] for c in range(1, 200)}
    return found | {c: [("user", "the same")] * 3 for c in range(100_000, 100_300)} | {5: [("user", "long")] * 400}


@pytest.mark.parametrize("most_counters", [conversations.MOST_COUNTERS, 16, 1])
def test_trie_equals_a_plain_one(spark, talks, most_counters):
    rows = [(c, None if i == 0 else i, role or None, text or None, "extra")
            for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(6).shuffle(rows)
    rows += [(None, 1, "user", "no conversation", None)]
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = conversations.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, most_counters)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(talks)


def test_no_conversation_gives_no_rows(spark):
    assert conversations.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
