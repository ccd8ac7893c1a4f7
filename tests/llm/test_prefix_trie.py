"""The trie against one built from Python tuples, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cartlens.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string"


def plain_trie(told: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conversation, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    children = {node: [other for other in members if other[:-1] == node and other] for node in members}

    def below(node):
        return [node, *(lower for child in children[node] for lower in below(child))]

    out = []
    for node, own in members.items():
        subtree = below(node)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(own) if len(told[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    sum(not children[n] for n in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1, 7, 200_000])
def test_equals_plain_trie(spark, shard):
    pick = random.Random(3)
    # Made-up turns: few different ones, so that many conversations begin alike.
    stock = [("user", "hi there"), ("user", "hi  there"), ("bot", "hi there"), ("user", ""), ("", "user"), ("bot", "a b c\n")]
    told = {i: pick.choices(stock, weights=[9, 2, 2, 1, 1, 3], k=pick.randrange(0, 7)) for i in pick.sample(range(20_000), 150)}
    told[5] = told[6] = [("user", str(i % 3)) for i in range(300)]
    rows = [(i, k, role or None, text or None) for i, turns in told.items() for k, (role, text) in enumerate(turns)]
    rows = [(i, None if k == 0 else k, role, text) for i, k, role, text in rows] + [(None, 1, "user", "nobody's turn")]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in told], "conv_id bigint")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS node", "2 AS depth"), ids, shard)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert sorted(map(tuple, got.collect()), key=str) == plain_trie(told)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_and_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = prefix_trie.prefix_trie(none, spark.createDataFrame([(10,), (9,)], "conv_id bigint")).collect()
    assert [tuple(row) for row in silent] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        table.find(keys + np.uint64(1))
