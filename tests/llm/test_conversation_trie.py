"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

from ratehop.llm.conversation_trie import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        rows.add(
            (
                min(ids),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(ids),
                sum(len(p) == len(path) + 1 for p in below),
                sum(p not in parents for p in below),
                sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def test_trie_equals_a_plain_one(spark):
    own = random.Random(6)
    said = ["", "yes", "tell me more", "a b", "a  b c"]  # made up for the test
    conversations = {i * 3 - 40: [(own.choice("ua"), own.choice(said)) for _ in range(own.randrange(6))] for i in range(70)}
    long = [("u", str(i // 2)) for i in range(37)]
    conversations |= {1000 + k: long[: 37 - 4 * k] + [("a", "x y")] * (k % 3) for k in range(8)}
    conversations |= {2000 + k: long for k in range(5)}
    rows = [(i, t, role, text, 1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    own.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "u", None), (1, 0, "a", "z"), (1, 0, "a", "z"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {tuple(r) for r in prefix_trie(turns).collect()}
    assert got == plain_trie({1: [("", "first"), ("a", "z"), ("a", "z"), ("u", "")]})
    assert prefix_trie(turns.limit(0)).count() == 0
