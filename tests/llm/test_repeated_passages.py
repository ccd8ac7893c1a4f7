"""Removed passages against a check of every 400-byte string."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cartlens.llm import repeated_passages as R


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\x01" * 400
        spans = [i for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((len(d), sum(gone), len(spans), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def sample_texts():
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [noise(n) for n in (330, 399, 400, 401, 700, 1500)]
    texts = [None, "", "x", "a" * 399, "a" * 450, "ab" * 400, noise(100) + "a" * 900 + noise(50)]
    for _ in range(40):
        texts.append(noise(rng.randrange(300)) + rng.choice(shared) + noise(rng.randrange(3)) + rng.choice(shared) + noise(rng.randrange(500)))
    base = noise(3000)
    for _ in range(12):
        at = sorted(rng.randrange(3000) for _ in range(4))
        texts.append("".join(base[a:b] + "#" for a, b in zip([0, *at], [*at, 3000])))
    return texts + [base, base, noise(2000)]


def check(documents):
    texts = sample_texts()
    got = R.remove_repeated_passages(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    for row, want in zip(got, brute_force(texts), strict=True):
        assert (row.n_bytes, sum(s.end - s.start for s in row.removed), len(row.removed), bytes(row.kept)) == want, row.doc_id


def test_equals_every_string_checked(documents):
    check(documents)


def test_hot_anchors_meet_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 3)
    check(documents)


def test_very_long_text(documents):
    base = "".join(random.Random(1).choices("abcdefghij ", k=1 << 22))
    rows = [(1, base), (2, base[1000:1500] + "!"), (2, None)]
    got = {(r.doc_id, r.n_bytes): r.removed for r in R.remove_repeated_passages(documents(rows)).collect()}
    assert [(s.start, s.end) for s in got[1, 1 << 22]] == [(1000, 1500)]
    assert [(s.start, s.end) for s in got[2, 501]] == [(0, 500)] and got[2, 0] == []


def test_empty_table_and_clashing_columns(documents):
    docs = documents([(1, "x"), (2, "y" * 500)]).withColumn("text_id", F.lit(1)).withColumn("first", F.lit(2))
    assert R.remove_repeated_passages(docs.where("false")).count() == 0
    assert {r.doc_id: len(r.removed) for r in R.remove_repeated_passages(docs).collect()} == {1: 0, 2: 1}
