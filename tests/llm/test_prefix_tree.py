"""The trie of conversations against one built from plain tuples; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from taxoprofile.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def expected(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    children = {p: [q for q in below[p] if len(q) == len(p) + 1] for p in members}
    saved = lambda q: (len(members[q]) - 1) * len(q[-1][1].encode()) if q else 0
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(talks[c]) == len(p))
    return {(min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), sum(not children[q] for q in below[p]),
             sum(map(saved, below[p])), hashlib.sha256(ends(p).encode()).hexdigest()) for p in members}


@pytest.mark.parametrize("batch", [3, 10_000])
def test_nodes_equal_brute_force(spark, batch):
    """Small batches make many shards, whose spines are merged."""
    rng = random.Random(batch)
    talks = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(1, 5))] for c in range(150)}
    talks |= {c: [("user", "same")] * 3 for c in range(200, 260)} | {300: [("user", "hi")] * 300}
    rows = [(c, t or None, role or None, text or None, 7) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_tree.prefix_nodes(prefix_tree.dialogues(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(talks)


def test_conversations_without_turns_and_none_at_all(spark):
    talks = spark.createDataFrame([(4, []), (3, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert [tuple(r) for r in prefix_tree.prefix_nodes(talks).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert prefix_tree.prefix_nodes(talks.limit(0)).collect() == []
