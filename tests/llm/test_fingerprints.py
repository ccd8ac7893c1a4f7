"""Edited texts, their order, and how well fingerprints tell edits from other texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cartlens.llm import fingerprints as P


def sample_rows():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstué", k=rng.randrange(2, 9))) for _ in range(4000)]
    rows = [(i * 3, " ".join(rng.choices(vocabulary, k=rng.randrange(40, 900)))) for i in range(300)]
    return rows + [(1, None), (2, ""), (4, "ab"), (5, "é" * 7), (7, rows[0][1]), (8, "x " * 200_000)]


def test_edited_texts_and_likeness(documents):
    rows = sample_rows()
    got = {r.doc_id: r for r in P.fingerprint_with_edits(documents(rows, 5)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    better = 0
    for (doc_id, text), (following, after) in zip(ordered, ordered[1:] + ordered[:1]):
        row, n = got[doc_id], len(text)
        edited = text[: n - n // 3] + after[: n // 3]
        assert (row.n_chars, row.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        prints = P.from_text([row.fingerprint, got[following].fingerprint, row.edited_fingerprint])
        assert P.likeness(prints[:1], prints[1:2])[0] == row.near_next
        assert P.likeness(prints[:1], prints[2:])[0] == row.near_edited
        better += row.near_edited > row.near_next
    assert better >= 0.98 * len(rows)
    assert got[0].fingerprint == got[7].fingerprint


def test_repeated_missing_and_single_ids(documents):
    docs = documents([(1, "aaa"), (1, "bbb"), (None, "ccc"), (None, "ccc")]).withColumn("part", F.lit(1)).withColumn("edge", F.lit(None))
    rows = P.fingerprint_with_edits(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None", "None"]
    alone = P.fingerprint_with_edits(documents([(3, "abcdef")])).collect()
    assert alone[0].near_next == 1 and alone[0].edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
    assert P.fingerprint_with_edits(docs.where("false")).count() == 0
