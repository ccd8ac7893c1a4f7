"""Phrases against a count over all word sequences, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cartlens.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, max_words, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in chosen.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(a, inside.get(p[i : i + size], 0))
        scored = []
        for p, a in chosen.items():
            if 100 * inside.get(p, 0) < 50 * a:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words, least, top", [(3, 3, 2000), (3, 10, 5), (2, 3, 2000), (4, 2, 2000)])
def test_equals_plain_count(spark, documents, max_words, least, top):
    pick = random.Random(11)
    # Made-up words with capitals, letters beyond ASCII and all kinds of separators.
    stock = ["New", "york", "YORK", "Éire", "éire", "a", "b", "c", "terms of service", "x\xa0y", "𝒳"]
    texts = ["".join(word + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ! "]) for word in pick.choices(stock, k=pick.randrange(1, 80))) for _ in range(60)]
    rows = [(text, pick.choice(["en", "und", None])) for text in texts + [None, "", " ", "...", "b b b b b b b b b b b b b", "one", "one"]]
    got = collocations.mine_collocations(documents([(i, text, lang) for i, (text, lang) in enumerate(rows)]), max_words, least, top)
    assert sorted(tuple(row)[:8] for row in got.collect()) == _plain(rows, max_words, least, top)


def test_filter_size_changes_nothing(spark, documents):
    pick = random.Random(2)
    rows = documents([(i, " ".join(pick.choices("abcdefghijklmnopqrst", k=400))) for i in range(30)])
    large, small = (sorted(map(tuple, collocations.phrase_counts(rows, 3, 5, bits).collect())) for bits in (1 << 27, 1 << 15))
    assert large == small and len(large) > 100


def test_fixed_expressions(spark, documents):
    # Made up: one expression of eight words that is always complete, and a pair that stands in several contexts.
    texts = [f"w{i} one two three four five six seven eight v{i}" for i in range(4)] + [f"x{i} red wine y{i}" for i in range(4)]
    got = {row.phrase: row.path_words for row in collocations.mine_collocations(documents(list(enumerate(texts))), least=4).collect()}
    assert got == {**{f"{a} {b} {c}": 8 for a, b, c in zip(*(("one two three four five six seven eight".split())[k:] for k in range(3)))}, "red wine": 2}


def test_large_counts_stay_exact(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3_000_000_019), ("en", "a", 1, 3_000_000_037), ("en", "b", 1, 9_000_000_000_001)], "lang string, phrase string, n_words int, n bigint")
    assert collocations._scored(counts).first().score == 1000000 * 3_000_000_019**2 // (3_000_000_037 * 9_000_000_000_001)


def test_no_documents(spark, documents):
    assert collocations.mine_collocations(documents([(1, "a b")]).where("false")).count() == 0
    assert collocations.mine_collocations(documents([(1, None), (2, "")])).count() == 0
