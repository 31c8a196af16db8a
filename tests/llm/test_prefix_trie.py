"""The prefix trie against a direct version on conversations made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

from switchboard.llm import queries


def direct_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p and q != p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        children = sum(len(p) == len(prefix) + 1 for p in below)
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((min(ids), len(prefix), parent, len(ids), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return out


def test_equals_direct_version(spark):
    """Branches, copies, conversations inside others, a long shared start, and more parts than join at once."""
    pick = random.Random(5)
    conversations = {}
    for conv_id in range(400):
        start = conversations[pick.randrange(conv_id)] if conv_id and pick.random() < 0.7 else []
        own = [(pick.choice("ua"), pick.choice(["hi", "né", "", "ok 😀"])) for _ in range(pick.randrange(3))]
        conversations[conv_id] = start[: pick.randrange(len(start) + 1)] + own
    shared = [("u", f"turn {i}") for i in range(40)]
    conversations |= {1000 + i: shared + [("a", str(i % 7))] for i in range(60)}
    rows = [(i, t, *said, "x") for i, turns in conversations.items() for t, said in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    settings = {
        "spark.sql.shuffle.partitions": "90",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = [tuple(r) for r in queries.conversation_prefixes(turns, ids).collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    want = direct_trie(conversations)
    assert len(got) == len(want)
    assert set(got) == want


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, None, "", ""), (None, 0, "u", "a"), (3, 7, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    blank, said = ("", ""), ("u", "a")
    want = direct_trie({1: [blank, said, said], 2: [blank], 3: [said]})
    assert {tuple(r) for r in queries.conversation_prefixes(turns).collect()} == want
    assert queries.conversation_prefixes(turns.limit(0)).collect() == []
