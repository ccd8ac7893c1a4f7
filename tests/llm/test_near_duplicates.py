"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from cartlens.llm import near_duplicates
from cartlens.llm.components import connected_components
from cartlens.llm.grouping import ties_within


def shingle_set(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not found:
        return set()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


def brute_force(rows):
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    smallest = {}
    for r, g in zip(rows, group):
        smallest[g] = min(smallest.get(g, r[0]), r[0])
    return {r[0]: (len(s), smallest[g], smallest[g] == r[0]) for r, s, g in zip(rows, sets, group)}


def edited(rng, words, share):
    return [rng.choice(VOCABULARY) if rng.random() < share else w for w in words]


VOCABULARY = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(3000)]


def sample_rows():
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "One two", "one TWO", "a b c d e", "a b c d e f"]
    for size in (8, 60, 150, 400):
        base = [rng.choice(VOCABULARY) for _ in range(size)]
        texts += [" ".join(base), " ".join(base).upper().replace("É", "é"), "  ".join(base)]
        texts += [" ".join(edited(rng, base, share)) for share in (0.005, 0.01, 0.02, 0.03, 0.04, 0.05) for _ in range(6)]
    texts += [" ".join(rng.choice(VOCABULARY) for _ in range(50)) for _ in range(60)]
    texts.append(" ".join(rng.choice(VOCABULARY) for _ in range(60000)))
    rng.shuffle(texts)
    return [(i + 10, t) for i, t in enumerate(texts)]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_all_pairs(documents):
    rows = sample_rows()
    assert result(near_duplicates.near_duplicate_groups(documents(rows))) == brute_force(rows)


def test_large_groups_meet_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rows = sample_rows()
    assert result(near_duplicates.near_duplicate_groups(documents(rows))) == brute_force(rows)


def test_empty_table_repeated_rows_and_extra_columns(documents):
    assert near_duplicates.near_duplicate_groups(documents([(1, "x")]).where("false")).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "q r"), (7, None)]
    docs = documents(rows).withColumn("band", F.lit(1)).withColumn("set_id", F.lit("x"))
    got = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 1, None, True), (7, 0, 7, True)], key=str)


def test_few_links_at_the_threshold_are_lost():
    equal = 1 / 16 + 15 / 16 * near_duplicates.SIMILARITY
    n = near_duplicates.MINIMA
    by_signature = sum(math.comb(n, k) * equal**k * (1 - equal) ** (n - k) for k in range(near_duplicates._LEAST_EQUAL))
    by_bands = (1 - near_duplicates.SIMILARITY**near_duplicates.BAND) ** (n // near_duplicates.BAND)
    assert by_signature + by_bands < 1 / 137_000


def test_main_component_of_a_large_group_is_not_compared_again(spark):
    """Two groups, in each of which one member in ten belongs to a component of its own."""
    members = spark.range(400).selectExpr("id % 2 AS `key`", "id AS member", "1 AS weight")
    seen = []

    def compare(dealt):
        seen.append(dealt.count())
        same = dealt.withColumn("apart", F.expr("member % 20 = member % 2"))
        return same.join(same.groupBy("key", "block", "apart").agg(F.min("member").alias("b")), ["key", "block", "apart"]).selectExpr("member AS a", "b")

    groups = connected_components(ties_within(members, "key", "member", 20, compare)).collect()
    want = {m: min(n for n in range(400) if n % 2 == m % 2 and (n % 20 == n % 2) == (m % 20 == m % 2)) for m in range(400)}
    assert {r.node: r.component for r in groups} == want
    assert sum(seen) < 400 * 10 / 2
