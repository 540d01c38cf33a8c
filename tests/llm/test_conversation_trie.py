from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rulecraft.llm import conversation_trie

TURNS = "conv_id bigint, turns array<struct<role:string,text:string>>, node string, depth int"


def plain_trie(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    below = defaultdict(list)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in below[path])
        if path:
            below[path[:-1]].append(path)
    return sorted(
        (own[0][0], len(path), members[path[:-1]][0][0] if path else None, len(own), len(below[path]), leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c, n in own if n == len(path)).encode()).hexdigest())
        for path, own in members.items()
    )


@pytest.mark.parametrize("shard", [5, 4096])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard):
    # Invented turns: few different ones, so that many conversations begin alike.
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    draw = random.Random(shard)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["one two", "three", "", "a b c"]))
    conversations = [(k, [turn() for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))]) for k in range(200)]
    conversations += [(k, [("user", "same words here"), ("assistant", "ok")]) for k in range(200, 320)]
    rows = spark.createDataFrame([(k, turns, "x", 1) for k, turns in conversations], TURNS)
    assert sorted(map(tuple, conversation_trie.prefix_trie(rows).collect())) == plain_trie(conversations)


def test_odd_conversations(spark):
    rows = [(1, None), (2, []), (3, [(None, "hi")]), (4, [("", "hi")]), (4, [("", "hi")]), (None, [("user", "lost")]), (5, [("user", None)] * 40)]
    plain = [(1, []), (2, []), (3, [("", "hi")]), (4, [("", "hi")]), (4, [("", "hi")]), (5, [("user", "")] * 40)]
    table = spark.createDataFrame([(k, turns, "x", 1) for k, turns in rows], TURNS)
    assert sorted(map(tuple, conversation_trie.prefix_trie(table).collect())) == plain_trie(plain)
    assert conversation_trie.prefix_trie(table.limit(0)).isEmpty()
