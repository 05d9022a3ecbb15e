"""The trie against a plain grouping of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from parcelworks.llm.conversation_trie import build_trie, conversation_nodes


def plain_nodes(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        n = len(members[prefix])
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + ((n - 1) * len(prefix[-1][1]) if prefix else 0)
        ends = sorted(c for c in members[prefix] if len(conversations[c]) == len(prefix))
        out.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, n, len(children[prefix]),
                    leaves[prefix], saved[prefix], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: a very common first turn, one chat that many repeat, prefixes of others, and a long one."""
    rng = random.Random(5)
    turns = [(role, text) for role in ("user", "bot", "") for text in ("", "hé", "why?", "漢字 and more")]
    chats = {i: tuple(rng.choices(turns, k=rng.randrange(6))) for i in range(0, 300, 3)}
    chats |= {i: (turns[1], *rng.choices(turns, k=3)) for i in range(1, 200, 3)}
    chats |= {i: tuple(turns[:5]) for i in range(2, 200, 3)}
    return chats | {1000: tuple(turns * 30), 1001: (("us", "er:x"),), 1002: (("user", ":x"),)}


@pytest.mark.parametrize("container", [10_000, 10, 1])
def test_trie_matches_all_prefixes(spark, chats, container):
    rows = [(c, i, role or None, text or None, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([(None, 1, "user", "lost", 0), *rows], "conv_id long, turn int, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = sorted(map(tuple, conversation_nodes(turns, ids, container).collect()), key=lambda r: r[:2])
    assert got == plain_nodes(chats)


def test_turns_alone_and_empty_tables(spark):
    turns = spark.createDataFrame([(7, None, "user", "first"), (7, 0, "user", "second"), (9, 5, "user", "first")],
                                  "conv_id long, turn int, role string, text string")
    rows = sorted((r["conv_id"], r["depth"], r["n_convs"], r["end_conv_id"]) for r in build_trie(turns).collect())
    assert rows == [(7, 0, 2, None), (7, 1, 2, 9), (7, 2, 1, 7)]
    assert build_trie(turns.where("false")).count() == 0
