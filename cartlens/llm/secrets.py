"""Secrets in texts: fixed patterns, and strings that nothing around them explains.

Patterns find assignments to names such as ``password``, access key ids and long
hexadecimal strings. Beyond those, each string in a sensitive place (after a word
such as ``key``, in a private key block, as the password of a URL, or in the form of
a well-known token) is compressed with zstandard, primed with the surrounding text and a list of common
identifiers. Names, paths and words seen nearby shrink to a few bytes; a random key
needs as much as any random string of its length and alphabet. Strings that need most
of that are reported as ``novel``.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

_NAMES = r"(?:password|passwd|secret|token|api_?key)"
#: Kind: pattern, group whose length counts (it is also what redaction replaces), least length. Overlaps are sorted in this order.
PATTERNS = {
    "assign": (re.compile(rf"""(?ia:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "novel"]
_SENSITIVE = r"(?:auth|bearer|cookie|credential|key|login|passphrase|private|pwd|session|signature|token|secret)"
#: Places where a secret may stand: after a sensitive name, in a private key block, after the user in a URL, and in the form of well-known tokens.
_CANDIDATES = {
    "named": re.compile(rf"""(?ia:{_SENSITIVE})[A-Za-z_-]{{0,16}}["']?[\x20:=]{{1,4}}["']?([A-Za-z0-9+/_=.~-]{{16,}})"""),
    "block": re.compile(r"""(?x) PRIVATE\ KEY----- (?:\s+[A-Za-z-]+:[^\n]*)* (?:\s|\\n)+
        ([A-Za-z0-9+/]{16,}=* (?:(?:\s|\\n)+[A-Za-z0-9+/]{16,}=*)* (?:(?:\s|\\n)+[A-Za-z0-9+/]+=*(?=(?:\s|\\n)*-----END))?)"""),
    "url": re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]*:([^\s/@]{6,})@"),
    "token": re.compile(r"\b((?:gh[a-z]|github_pat|glpat|sk|pk|rk|xox[a-z])[_-][A-Za-z0-9_-]{20,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})"),
}
#: Texts without a match hold no secret; one fast search for each kind of match spares most texts the exact patterns.
_WORTH = {
    "assign": rf"""(?i){_NAMES}["']?\x20*[:=]""",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "novel": rf"""(?i){_SENSITIVE}[a-z_-]{{0,16}}["']?[\x20:=]{{1,4}}["']?[a-z0-9+/_=.~-]{{16}}|PRIVATE KEY-----|://[^\s/:@]*:[^\s/@]{{6,}}@|\b(gh[a-z]|github_pat|glpat|sk|pk|rk|xox[a-z])[_-][a-z0-9_-]{{20}}|eyJ[a-z0-9_-]{{10}}""",
}
#: Characters on either side of a candidate that prime the compressor.
SURROUNDINGS = 2000
#: Least size of a novel string, as a share of what a random one of its length and alphabet needs.
NOVELTY = 0.8
#: A key after a sensitive name has more letters and digits than this in a row; paths, slugs and UUIDs don't.
LONGEST_PART = 12
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret authorization_code session_id private_key public_key "
    "credentials.json application/json application/x-www-form-urlencoded authentication_required "
    "getElementById createElement addEventListener toString valueOf prototype constructor undefined "
    "com.example.application org.apache.commons /usr/local/bin/ /home/user/.ssh/id_rsa https://www.example.com/index.html "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000 xxxxxxxxxxxxxxxxxxxx"
)


def marginal_bytes(candidate: str, before: str, after: str) -> int:
    """Bytes that the candidate adds to its surroundings when compressed."""
    known = zstandard.ZstdCompressionDict(" ".join([IDENTIFIERS, after, before]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


def alphabet(value: str) -> str:
    """The characters that a key like this one is drawn from: hexadecimal digits of one case, or all
    digits, small and capital letters if it has any of them, and its own punctuation."""
    plain = re.sub("[+/_=.~-]", "", value)
    for digits in ("0123456789abcdef", "0123456789ABCDEF"):
        if set(plain) <= set(digits):
            break
    else:
        digits = "".join(kind for kind in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if set(kind) & set(plain))
    return digits + "".join(sorted(set(value) - set(plain)))


@lru_cache(maxsize=10_000)
def random_bytes(length: int, letters: str) -> int:
    """Bytes that a random string adds when compressed."""
    return marginal_bytes("".join(random.Random(length).choices(letters, k=length)), "", "")


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """What stands before and after a candidate, with its other copies blanked: a key that is repeated is still a key."""
    copy = text[start:end].strip("+/_=.~-")
    reach = SURROUNDINGS + end - start
    before, after = (part.replace(copy, " " * len(copy)) for part in (text[max(0, start - reach) : start], text[end : end + reach]))
    return before[-SURROUNDINGS:], after[:SURROUNDINGS]


def _is_novel(text: str, start: int, end: int, place: str) -> bool:
    """Whether a candidate needs about as many bytes as a random string."""
    value = text[start:end]
    if place == "named":
        parts = re.split("[^A-Za-z0-9]+", value)
        if max(map(len, parts)) <= LONGEST_PART or not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
            return False
    return marginal_bytes(value, *surroundings(text, start, end)) >= NOVELTY * random_bytes(len(value), alphabet(value))


def find_spans(text: str, kinds: set[str]) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the part to hide) of all secrets, in order of start and kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind in kinds:
            found += [(m.start(), kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if "novel" in kinds:
        for place, pattern in _CANDIDATES.items():
            for m in pattern.finditer(text):
                start, end = m.span(1)
                if not any(a < end and start < b for a, _, b, _ in found) and _is_novel(text, start, end, place):
                    found.append((start, "novel", end, start))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def redact(text: str, spans: list[tuple[int, str, int, int]]) -> str:
    """The text with every secret replaced by its kind in brackets."""
    out, at = [], 0
    for _, kind, end, hide in spans:
        if hide >= at:
            out += [text[at:hide], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch["text"]
        worth = {kind: pc.fill_null(pc.match_substring_regex(text, pattern), False).to_pylist() for kind, pattern in _WORTH.items()}
        spans, cleaned = [], []
        for i in range(len(text)):
            kinds = {kind for kind in KINDS if worth[kind][i]}
            found = find_spans(text[i].as_py(), kinds) if kinds else []
            spans.append([{"kind": k, "start": a, "end": b} for a, k, b, _ in found])
            cleaned.append(redact(text[i].as_py(), found) if found else None)
        columns = {name: batch[name] for name in batch.schema.names}
        columns["secrets"], columns["redacted"] = pa.array(spans, _SPANS), pa.array(cleaned, pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The input rows with secrets (kind, start and end in characters, end
    exclusive, ordered by start) and redacted, the text with secrets hidden or
    null where there are none; both replace columns of those names.

    A null text has no secrets. Spans of different kinds may overlap."""
    docs = docs.drop("secrets", "redacted")
    schema = docs.withColumns({"secrets": F.lit(None).cast("array<struct<kind: string, start: bigint, end: bigint>>"),
                               "redacted": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(_scan, schema)


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = scan_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
