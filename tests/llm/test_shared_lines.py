"""Shared lines against a plain Python version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cartlens.llm import shared_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(texts, least_documents, least_chars):
    split = [(text or "").split("\n") for text in texts]
    keys = [[line.strip(WHITE).translate(LOWER) for line in lines] for lines in split]
    counts = Counter(key for own in keys for key in set(own))
    drop = {key for key, n in counts.items() if n >= least_documents and len(key) >= least_chars}
    return [("\n".join(line for line, key in zip(lines, own) if key not in drop), len(lines), sum(key in drop for key in own))
            for lines, own in zip(split, keys)]


@pytest.mark.parametrize("least_documents, least_chars", [(1, 1), (3, 1), (3, 5)])
def test_equals_plain_version(spark, documents, least_documents, least_chars):
    pick = random.Random(5)
    # Made-up lines: case, white space, letters beyond ASCII and empty lines.
    stock = ["Home", " home\t", "HOME\r", "É tudo", "é tudo", "", "  ", "\xa0Home", "Read more", "own %d", "x" * 5000]
    texts = ["\n".join(line.replace("%d", str(i)) for line in pick.choices(stock, k=pick.randrange(1, 12))) for i in range(60)]
    texts += [None, "", "\n", "\n\n", "Home\n" * 3000, "Home"]
    rows = list(enumerate(texts)) + [(None, "Home\nalone"), (7, texts[7]), (7, "another\nhome")]
    got = shared_lines.drop_shared_lines(documents(rows), least_documents, least_chars).collect()
    want = _plain([text for _, text in rows], least_documents, least_chars)
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    assert sorted(map(tuple, got), key=key) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=key)


def test_no_documents_and_extra_columns(spark, documents):
    assert shared_lines.drop_shared_lines(documents([(1, "a")]).where("false")).count() == 0
    extra = documents([(i, f"same\n{i}") for i in range(10)]).selectExpr("*", "1 AS n_lines", "2 AS keys", "3 AS document", "4 AS dropped")
    assert {row.text for row in shared_lines.drop_shared_lines(extra).collect()} == {str(i) for i in range(10)}


def test_query_reports_digests(spark, documents, tmp_path):
    documents([(i, f"Menu\nbody {i}") for i in range(10)] + [(10, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {row.doc_id: row[1:] for row in shared_lines.cut_shared_lines(spark, str(tmp_path)).collect()}
    assert got == {**{i: (2, 1, hashlib.sha256(f"body {i}".encode()).hexdigest()) for i in range(10)}, 10: (1, 0, hashlib.sha256(b"").hexdigest())}
