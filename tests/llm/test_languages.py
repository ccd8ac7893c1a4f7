"""Held-out accuracy, and texts without a language."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartlens.llm import languages as L

SYLLABLES = {"aa": "ka lo mi ter än", "bb": "sto vra ne ži ka", "cc": "qu eau oi lle ré", "dd": "ing the sh wo ka"}


def text_in(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy(documents):
    rng = random.Random(5)
    rows = [(i, text_in(lang, rng, rng.randrange(5, 200)).upper() if i % 9 == 0 else text_in(lang, rng, rng.randrange(5, 200)), lang)
            for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = documents(rows)
    fitted = L.fit_languages(docs.where(~L.held_out()))
    assert fitted.languages == sorted(SYLLABLES)
    got = L.predict_languages(docs.withColumn("score", F.lit("x")), fitted).where(L.held_out()).collect()
    assert len(got) > 100 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got) >= 0.99 * len(got)


def test_texts_without_language(documents):
    rng = random.Random(6)
    known = documents([(i, text_in("aa", rng, 50), "aa") for i in range(20)] + [(None, None, "aa"), (3, "x", None)])
    odd = documents([(1, None), (2, ""), (3, "123 !? \U0001f600"), (4, "k"), (None, "kalo"), (6, text_in("aa", rng, 300_000))])
    got = {r.doc_id: (r.lang_pred, r.score) for r in L.predict_languages(odd, L.fit_languages(known)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == got[None][0] == got[6][0] == "aa" and got[6][1] > 0.9
    nothing = L.fit_languages(known.where("false"))
    assert {r.lang_pred for r in L.predict_languages(odd, nothing).collect()} == {"und"}


def test_a_hundred_languages(documents):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyzäöüéèñçßøåžšđ"
    # Made-up languages: each has its own forty words.
    words = {f"l{k:03}": ["".join(rng.choices(letters, k=rng.randrange(4, 9))) for _ in range(40)] for k in range(100)}
    docs = documents([(i, " ".join(rng.choices(words[lang], k=60)), lang) for i in range(1500) for lang in [f"l{i % 100:03}"]])
    fitted = L.fit_languages(docs.where(~L.held_out()))
    got = L.predict_languages(docs, fitted).where(L.held_out()).collect()
    assert len(fitted.languages) == 100 and {r.lang for r in got} > {"l001", "l099"}
    assert sum(r.lang == r.lang_pred for r in got) >= 0.99 * len(got)
