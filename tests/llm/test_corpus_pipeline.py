"""Stages of the corpus pipeline on rows that share a doc_id."""

from __future__ import annotations

import corpus_pipeline


def test_one_text_of_each_group_is_kept(spark, documents):
    words = [f"word{i}" for i in range(100)]
    near, nearer, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(5, near), (5, nearer), (5, other), (5, other), (7, near), (None, near), (None, "q r"), (None, "s t"), (8, None), (9, ""), (5, "")]
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()]
    assert len([r for r in got if r in [(5, near), (5, nearer)]]) == 1
    rest = [r for r in got if r not in [(5, near), (5, nearer)]]
    assert sorted(rest, key=str) == sorted([(5, other), (None, "q r"), (None, "s t"), (8, None), (9, ""), (5, "")], key=str)
