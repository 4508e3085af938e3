"""The conversation trie against one built from plain lists.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from judicata.llm import conversations as C


def expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(m) == len(node) + 1 for m in subtree), sum(m not in parents for m in subtree),
                 sum((len(members[m]) - 1) * len(m[-1][1]) for m in subtree if m), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block, chunk", [(20_000, 10_000), (3, 2), (1, 1)])
def test_prefix_trie(spark, block, chunk):
    rng = random.Random(block)
    words = ["hello", "", "yes", "é😀", "no thanks"]
    convs = {c: [(rng.choice(["user", ""]), rng.choice(words)) for _ in range(rng.randint(0, 4))] for c in range(-3, 90)}
    convs |= {c: [("user", "hello")] * 3 for c in range(100, 140)}
    convs |= {200 + i: [("user", "hello"), ("user", str(i))] for i in range(70)}
    rows = [(c, i, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, depth string")
    known = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    turns = C.with_turn_ids(turns).unionByName(known, allowMissingColumns=True).repartition(4)
    found = [tuple(r) for r in C.prefix_trie(turns, block, chunk).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(convs)


def test_tree_finds_every_key():
    rng = random.Random(1)
    keys = {bytes([b]) + rng.randbytes(rng.randint(0, 3)) for b in range(256) for _ in range(5)}
    root = C.Node(b"", 0, 0)
    for k in sorted(keys, key=lambda k: rng.random()):
        C.insert(root, k, [k])
    found, stack = set(), [root]
    while stack:
        node = stack.pop()
        found |= {node.value[0]} if node.value else set()
        assert all(node.child(c.key[c.start]) is c for c in node.below())
        stack += node.below()
    assert found == keys


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, position int, role string, text string")
    assert C.prefix_trie(C.with_turn_ids(turns)).count() == 0
