"""Main text against hand-written pages and marked layouts; all pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import main_text
from cartlens.llm.main_text import Page

LINE = "The committee met on Tuesday to discuss the new harbour plan, which would bring jobs to the town over ten years."


def seed_page(k: int) -> str:
    rng = np.random.default_rng(k)
    words = LINE.lower().split()
    text = lambda n: " ".join(rng.choice(words, n)) + "."
    return f"<article><h1>{text(5)}</h1>" + "".join(f"<p>{text(int(n))}</p>" for n in rng.integers(3, 90, 8)) + "</article>"


@pytest.fixture(scope="module")
def trees(spark):
    pages = spark.createDataFrame([(k, seed_page(k)) for k in range(250)], "page_id bigint, html string")
    return main_text.fit_on_pages(pages)


def texts(spark, trees, pages):
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").withColumn("text", F.lit("old"))
    return [r.text for r in main_text.extract_main_text(rows, trees).orderBy("page_id").collect()]


def test_blocks_are_read_as_a_browser_shows_them():
    page = Page("<body><p>a &amp; b<b>c</b><br>d<p>e<ul><li>x<li>y\n <a href=1>z</a></ul>tail<script>var t='</p>';</script>"
                "<!-- no <p>comment</p> --><table><tr><td>1<td>2</table><button>Go</button> &copy;&nbsp;end <div cla")
    assert [text for _, text in page.texts] == ["a & bc d", "e", "x", "y z", "tail", "1", "2", "© end"]


def test_hand_written_pages(spark, trees):
    article = f"<h1>Harbour &amp; town</h1><p>{LINE}\n  {LINE}</p><p>Short.</p>"
    text = f"Harbour & town {LINE} {LINE} Short."
    around = ('<body><header><h1>My site</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
              f'<div class="cookie-notice"><p>We use cookies. {LINE}</p></div>%s<aside><h3>Popular</h3><p>{LINE}</p></aside>'
              f'<section id="comments"><h3>Comments</h3><article class="comment"><p>{LINE}</p></article></section>'
              f'<form><label>Mail</label><p>Sign up for our letter.</p></form><footer><p>&copy; {LINE}</p></footer></body>')
    got = texts(spark, trees, [
        around % f"<article>{article}</article>", around % f'<div id="content">{article}<div class="ad">Buy now. {LINE}</div></div>',
        around % f"<main>{article}</main>" * 2, None, "", "   ", '<nav><a href="/">Home</a></nav><footer>end</footer>', "<" * 2000, "<div>" * 3000])
    assert got[:3] == [text, text, f"{text} {text}"]
    assert got[3:7] == [""] * 4 and got[8] == ""


def test_held_out_layouts(trees):
    right = wrong = missed = 0
    for k in range(1000, 1060):
        for html in main_text.arranged_pages(seed_page(k)):
            page = Page(html)
            chosen = main_text.choose(page, trees.chance(main_text.describe(page)))
            for at, text in page.texts:
                right += len(text) * (chosen[at] and page.mark[at])
                wrong += len(text) * (chosen[at] and not page.mark[at])
                missed += len(text) * (not chosen[at] and page.mark[at])
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


def test_choice_is_the_best_consistent_one():
    """Against all choices in which main text, once dropped, does not come back."""
    from itertools import product

    page = Page("<div><p>a<div><p>b<p>c</div></div><div><p>d</div>")
    n = len(page.tag)
    for seed in range(20):
        chance = np.random.default_rng(seed).uniform(0.05, 0.95, n)
        best = {}
        for states in product("oid", repeat=n):  # outside, inside, dropped
            pairs = [("o" if k == 0 else states[page.parent[k]], states[k]) for k in range(n)]
            if all(pair in {("o", "o"), ("o", "i"), ("i", "i"), ("i", "d"), ("d", "d")} for pair in pairs):
                cost = sum(-np.log(c if s == "i" else 1 - c) for c, s in zip(chance, states)) + main_text.NEW_PLACE * pairs.count(("o", "i"))
                best[cost] = [s == "i" for s in states]
        assert main_text.choose(page, chance) == best[min(best)]


def test_trees_agree_with_the_fitted_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 3))
    frame = spark.createDataFrame([(r.tolist(), float(r[0] * r[1] > 0.1)) for r in rows], "x array<double>, label double")
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(frame.select(array_to_vector("x").alias("features"), "label"))
    want = [r.probability[1] for r in model.transform(frame.select(array_to_vector("x").alias("features"))).collect()]
    assert np.allclose(main_text.tables_of(model).chance(rows), want)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, html string")
    assert main_text.extract_main_text(none, main_text.fit_on_pages(none)).count() == 0
