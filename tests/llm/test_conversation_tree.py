"""The prefix tree against one built turn by turn. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from lotledger.llm import conversation_tree
from lotledger.llm.conversation_tree import prefix_tree, said_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        children = [p for p in members if p and p[:-1] == path]
        subtree = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in subtree if len(members[p]) == sum(len(conversations[c]) == len(p) for c in members[p])]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


def _tree(spark, conversations, partitions=4):
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return [tuple(r) for r in prefix_tree(said_turns(turns), ids).collect()]


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_tree_built_turn_by_turn(spark, seed, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SPAN", 2)
    monkeypatch.setattr(conversation_tree, "LISTED", 3)
    rng = random.Random(seed)
    said = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", ""), ("", "user")]
    conversations = {c: [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 1, 3, 9, 20]))] for c in range(40)}
    conversations |= {100: [said[0]] * 45, 101: [said[0]] * 45, 102: [said[0]] * 44 + [said[1]]}
    got = _tree(spark, conversations)
    assert len(got) == len(set(got))
    assert set(got) == _expected(conversations)


def test_turns_without_a_number_come_first_and_repeats_count(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, "user", "a", ""), (2, 5, "user", "a", ""), (2, 6, "user", "b", ""), (2, 6, "user", "b", "")]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA)
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree(said_turns(turns), turns).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (2, 3): 1}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(said_turns(turns), turns).collect() == []
