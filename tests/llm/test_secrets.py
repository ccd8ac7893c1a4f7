"""Secret spans against the plain patterns. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from cartlens.llm import secrets as S


def plain(text):
    spans = []
    for order, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]):
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def sample_texts():
    rng = random.Random(8)
    made = lambda letters, n: "".join(rng.choices(letters, k=n))
    parts = ["token = ", 'PassWord:"', "secret==", "apikey='", "api_key ", "é ", "\n", "AKIA" + made("ABC123", 16), "AKIAAKIA" + made("XYZ9", 11),
             made("0123456789abcdef", 24), made("abcdef", 23) + " ", "token=token:abcdefgh ", "x" * 30 + " ", "toKen = abcdefgh ", "= ", "secret: abcde "]
    return [None, "", *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)), "word " * 200_000 + "passwd=hunter22"]


def test_fixed_patterns(documents):
    texts = sample_texts()
    for r in S.scan_secrets(documents(list(enumerate(texts))).withColumn("secrets", F.lit(1))).collect():
        assert [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "novel"] == plain(texts[r.doc_id]), texts[r.doc_id]
        assert (r.redacted is None) == (not r.secrets)


def test_novel_strings(documents):
    key = "Zk3vQ9xL2mN8pR5tW7yB4cF6"
    texts = [f"the private key {key} was leaked", f"{key} and again the key {key}", "private key access_token_refresh_token1", "a key 0000000000000000000000000000a"]
    got = {r.doc_id: r for r in S.scan_secrets(documents(list(enumerate(texts)))).collect()}
    assert [(s.kind, s.start, s.end) for s in got[0].secrets] == [("novel", 16, 40)]
    assert got[0].redacted == "the private key [novel] was leaked"
    assert [(s.kind, s.start, s.end) for s in got[1].secrets] == [("novel", 43, 67)]
    assert not got[2].secrets and not [s for s in got[3].secrets if s.kind == "novel"]


def test_repeated_keys_are_found_at_every_place(documents):
    key = "Zk3vQ9xL2mN8pR5tW7yB4cF6"
    texts = [f"[a]\nprivate_key = {key}\n[b]\nprivate_key = {key}\n", f"The private key {key}. Again, private key {key} " + "and more words " * 200,
             f"private_key = {key}\n" + "x" * 1975 + f" private_key = {key}"]
    for r in S.scan_secrets(documents(list(enumerate(texts)))).collect():
        assert [s.kind for s in r.secrets] == ["novel"] * 2 and key not in r.redacted, r.doc_id


def test_keys_of_small_alphabets(documents):
    rng = random.Random(3)
    made = lambda letters, n: "".join(rng.choices(letters, k=n))
    base64 = string.ascii_letters + string.digits + "+/"
    keys = [made("0123456789ABCDEF", n) for n in (32, 64, 64, 128, 512)] + ["MII" + made(base64, n) for n in (800, 1600, 3200)]
    texts = [f"Some words before.\nprivate_key = {key}\nSome words after." for key in keys] + ["private_key = " + "0123456789ABCDEF" * 8]
    got = {r.doc_id: r.redacted for r in S.scan_secrets(documents(list(enumerate(texts)))).collect()}
    assert got == {**{i: "Some words before.\nprivate_key = [novel]\nSome words after." for i in range(len(keys))}, len(keys): None}


def test_redaction_keeps_the_rest(documents):
    text = 'a token = "0123456789abcdef01234567" b'
    row = S.scan_secrets(documents([(1, text)])).first()
    assert row.redacted == 'a token = "[assign]" b' and [s.kind for s in row.secrets] == ["assign", "hex"]
    assert S.scan_secrets(documents([(1, text)]).where("false")).count() == 0


def test_recall_and_false_alarms_on_code(documents):
    """Made-up configuration files: every kind of real secret is hidden, and what only looks like one stays."""
    rng = random.Random(12)
    made = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choices(letters, k=n))
    base64 = string.ascii_letters + string.digits + "+/"
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(3, 10)))
    secrets = [
        lambda: ("-----BEGIN RSA PRIVATE KEY-----\n%s\n-----END RSA PRIVATE KEY-----", "\n".join(made(64, base64) for _ in range(12)) + "\n" + made(22, base64) + "=="),
        lambda: ("-----BEGIN PRIVATE KEY-----\n%s\nand the rest is lost", "\n".join(made(64, base64) for _ in range(5))),
        lambda: ("git clone with %s today", "ghp_" + made(36)),
        lambda: ("DATABASE = postgres://admin:%s@db.example.com/shop", made(14)),
        lambda: ("curl -H 'X-Session %s'", ".".join(["eyJ" + made(33), "eyJ" + made(80), made(43)])),
        lambda: ("signing_key = '%s'", made(40)),
    ]
    harmless = [
        lambda: f"key = /usr/share/{word()}/python3.12/site-packages/{word()}", lambda: f"session: {made(8, 'abcdef0123')}-{made(4, 'abcdef0123')}-4{made(3, 'abcdef0123')}-a{made(3, 'abcdef0123')}-{made(12, 'abcdef0123')}",
        lambda: f"key: {word()}-{word()}-{word()}-2024-{word()}", lambda: f"see https://www.example.com:8080/{word()}/{word()}@2", lambda: f"the key {word()}_{word()}_{word()}_1",
    ]
    planted = [make() for make in secrets for _ in range(40)]
    frame = lambda body: f"import {word()}\n{word()} = {word()}({word()})\n{body}\nreturn {word()}\n"
    rows = [frame(text % value) for text, value in planted] + [frame(make()) for make in harmless for _ in range(40)]
    got = {r.doc_id: r for r in S.scan_secrets(documents(list(enumerate(rows)))).collect()}
    missed = [value for i, (_, value) in enumerate(planted) if not got[i].redacted or value in got[i].redacted]
    false = [rows[i] for i in range(len(planted), len(rows)) if got[i].secrets]
    assert len(missed) <= 0.02 * len(planted), missed
    assert len(false) <= 0.02 * (len(rows) - len(planted)), false
