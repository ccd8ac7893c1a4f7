"""Targets against repeated sharing out, and words taken against targets."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.llm import mixing as M


def share_out(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total >= 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


def sample_rows():
    rng = random.Random(7)
    rows = [(i, " ".join(["w$"] * rng.choice([1, 5, 30, 400])), "en", rng.choice(["a", "a", "a", "a", "b", "c", "d", "é", None])) for i in range(500)]
    return rows + [(900, None, "en", "a"), (901, "", "en", "void"), (902, "x y z", "en", "b"), (902, "x y z", "en", "b"), (None, "x " * 3000, "en", "tiny")]


def test_words_taken_meet_targets(documents):
    rows = sample_rows()
    got = M.mixture(documents(rows).withColumn("key", F.lit(1)).withColumn("size", F.lit(2))).collect()
    sizes, taken = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = share_out(sizes)
    source_of = defaultdict(set)
    for i, _, _, source in rows:
        source_of[i].add(source)
    for r in got:
        (source,) = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source]) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 2 for s in want)
    again = M.mixture(documents(rows[::-1], 7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_the_mix_itself(documents):
    rows = sample_rows()
    docs = documents(rows).withColumn("size", F.lit("extra"))
    taken = Counter()
    for r in M.mixture(docs).collect():
        taken[r.doc_id] += r.taken
    mixed = M.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counted = Counter()
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        counted[r.doc_id] += len(r.text.split())
    assert counted == +taken
    assert M.mixture(docs.where("false")).count() == 0 and M.mixed_documents(docs.where("false")).count() == 0
