"""Pairs of products, repurchase intervals and recommendations."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from cartlens.operators import baskets as B
from cartlens.operators.splitting import temporal_split
from cartlens.plans import baskets as P
from cartlens.plans.cleaning import clean_log
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_sql(spark, folder):
    base = data_dir(folder)
    assert_same_rows(P.basket_cooccurrence(spark, base), P.BASKET_COOCCURRENCE_SQL, duck(base))
    assert_same_rows(P.repurchase_interval_by_product(spark, base), P.REPURCHASE_INTERVAL_BY_PRODUCT_SQL, duck(base))


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_wide_groups_count_every_pair_once(spark, width):
    pick = random.Random(9)
    groups = [pick.sample(range(60), k) for k in (0, 1, 2, 5, 40, 60, 60)]
    rows = [(g, f"p{i}") for g, items in enumerate(groups) for i in items]
    want = Counter(pair for items in groups for pair in itertools.combinations(sorted(f"p{i}" for i in items), 2))
    got = B.pair_counts(spark.createDataFrame(rows, "g int, item string"), ["g"], "item", width).collect()
    assert {(r.item_a, r.item_b): r.groups for r in got} == want and len(got) == len(want)


def test_recommendations_by_hand(spark):
    # Made up: tea buyers buy honey, screw buyers buy nails, and soap is what most people buy.
    rows = [(f"t{i}", p) for i in range(4) for p in ("tea", "honey")] + [(f"s{i}", p) for i in range(4) for p in ("screws", "nails")]
    rows += [(f"o{i}", "soap") for i in range(6)] + [("x", "tea"), ("all", "tea"), ("all", "honey"), ("all", "screws"), ("all", "nails"), ("all", "soap")]
    bought = spark.createDataFrame(rows, "user_id string, product_id string")
    got = {}
    for r in sorted(B.recommend_new(bought, spark.createDataFrame([("new",), ("x",)], "user_id string"), 3).collect()):
        got.setdefault(r.user_id, []).append(r.product_id)
    assert got["x"][0] == "honey" and len(got["x"]) == 3 and "tea" not in got["x"]
    assert got["new"] == ["soap", "tea", "honey"] and "all" not in got
    assert all(len(got[f"o{i}"]) == 3 for i in range(6))


@pytest.mark.parametrize("limits", [{}, {"CELLS": 200}, {"SENT_WHOLE": 0}])
def test_recommendations_equal_the_sums_of_shares(spark, monkeypatch, limits):
    """Whatever the blocks of products, and with a user who bought nearly everything."""
    for name, value in limits.items():
        monkeypatch.setattr(B, name, value)
    pick = random.Random(5)
    products = [f"p{i:02}" for i in range(60)]
    own = {f"u{i}": set(pick.sample(products, pick.choice([1, 2, 5, 12]))) for i in range(80)} | {"all": set(products[:55])}
    buyers, both = Counter(p for mine in own.values() for p in mine), Counter(pair for mine in own.values() for pair in itertools.permutations(mine, 2))
    near = {a: sorted((b for b in buyers if both[a, b]), key=lambda b: (-both[a, b], b))[:8] for a in buyers}
    want = {}
    for user, mine in own.items():
        scores = Counter()
        for a in mine:
            scores.update({b: both[a, b] * 1_000_000 // buyers[a] for b in near[a]})
        liked = sorted(set(scores) - mine, key=lambda p: (-scores[p], p))[:3]
        rest = sorted(set(buyers) - mine - set(liked), key=lambda p: (-buyers[p], p))
        want |= {(user, rank): p for rank, p in enumerate([*liked, *rest][:3], 1)}
    bought = spark.createDataFrame([(user, p) for user, mine in own.items() for p in mine], "user_id string, product_id string")
    got = B.recommend_new(bought, bought.select("user_id").distinct(), 3, neighbours=8).collect()
    assert {(r.user_id, r["rank"]): r.product_id for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recommendation_laws(spark, folder):
    base = data_dir(folder)
    lists = {}
    for r in sorted(P.recommend_new_products(spark, base).collect()):
        lists.setdefault(r.user_id, []).append((r["rank"], r.product_id))
    split = temporal_split(clean_log(spark, base))
    own, later = {}, {(r.user_id, r.product_id) for r in split.test.select("user_id", "product_id").distinct().collect()}
    for r in split.train.select("user_id", "product_id").distinct().collect():
        own.setdefault(r.user_id, set()).add(r.product_id)
    buyers = Counter(p for products in own.values() for p in products)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    asked = {r.user_id for r in spark.read.parquet(f"{base}/basket_requests.parquet").select("user_id").collect()}
    hits = best = 0
    for user in own.keys() | asked:
        unseen = [p for p in popular if p not in own.get(user, ())][:5]
        ranks, products = zip(*lists.get(user, [])) if unseen else ((), ())
        assert list(ranks) == list(range(1, len(unseen) + 1)) and len(set(products)) == len(products) and not own.get(user, set()) & set(products)
        if user in own:
            hits, best = hits + sum((user, p) in later for p in products), best + sum((user, p) in later for p in unseen)
        else:
            assert list(products) == unseen
    assert hits >= 0.7 * best, (hits, best)
