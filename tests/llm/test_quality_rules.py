"""Measurements and verdicts against plain text handling."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cartlens.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def sample_texts():
    rng = random.Random(3)
    pick = ["the", "é", "ünd x", "$$$", "a#b", "\n", " \n", "\t", "Big", "x y", "𝒳", "same words here\n"]
    texts = [None, "", "\n\n", "a", "a\na", "a\na ", "b\n\nb", "x y z x y z", "\x1cq\x85 r"]
    texts += [" ".join(rng.choice(pick) for _ in range(rng.randrange(120))) for _ in range(200)]
    return texts + [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(400_000))]


def test_measurements(documents):
    texts = sample_texts()
    rows = Q.rule_ledger(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(texts[r.doc_id]), texts[r.doc_id]


def test_policies_and_ablation(documents):
    prose = " ".join(f"word{i}" for i in range(80))
    texts = [prose, "short text", "again and again " * 40, prose.upper(), " ".join("$$$ ab" + str(i) for i in range(60)), None]
    ledger = Q.rule_ledger(documents(list(enumerate(texts))))
    kept = {v: {r.doc_id for r in Q.apply_policy(ledger, v).where("kept").collect()} for v in Q.POLICIES}
    assert kept == {"base": {0, 3, 4}, "2024-1": {0}}
    effect = {r.rule: (r.failing, r.failing_only_this) for r in Q.ablation(ledger, "2024-1").collect()}
    assert effect["short"] == (2, 2) and effect["shouting"] == (1, 1) and effect["duplicate_lines"] == (0, 0)


def test_empty_table_and_clashing_columns(documents):
    docs = documents([(None, "xyz"), (None, "xyz")]).withColumn("n_words", F.lit("a")).withColumn("failed", F.lit(0))
    assert [r.failed for r in Q.rule_ledger(docs).collect()] == [1, 1]
    assert Q.rule_ledger(docs.where("false")).count() == 0
