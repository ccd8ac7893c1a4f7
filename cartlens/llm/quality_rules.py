"""Quality rules kept in a ledger of failure bits.

Every document is measured once and every rule judged once. The ledger keeps the
measurements and one bit per failed rule; a policy is a set of rules, so
changing or comparing policies costs bitwise operations on the ledger and never
reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import mix, owners, ranges_hash, slabs, sums, windows, words
from cartlens.sources.tables import read_table

#: Each rule's failure as a condition on the measurements. A rule's bit is its place here: append new rules, never reorder.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "few_words": "10 * n_lettered_words < 7 * n_words",
    "shouting": "2 * n_capitals > n_letters",
}
#: Rules by version of the policy.
POLICIES = {
    "base": ("short", "repetitive"),
    "2024-1": tuple(RULES),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_lettered_words", "n_letters", "n_capitals"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_ASCII_LETTER = _CAPITAL | np.roll(_CAPITAL, 32)
_LETTER = _ASCII_LETTER.copy()
_LETTER[128:] = True


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    found = words(data, offsets)
    text = owners(found.bounds)
    inner = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=inner[1:])
    lettered = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LETTER[data], out=lettered[1:])

    runs = windows(found.hashes, 3)
    whole = text[: len(runs)] == text[2:] if len(runs) else np.zeros(0, bool)
    keys = _within(runs, text[: len(runs)])
    ranked = np.sort(keys[whole])
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    again = np.flatnonzero(whole & np.isin(keys, twice)) if len(twice) else np.zeros(0, np.int64)
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[again + k] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    line_of = np.searchsorted(offsets, starts, "right") - 1
    filled = np.diff(np.append(np.searchsorted(found.starts, starts), len(found.starts))) > 0
    lines = ranges_hash(data, starts, data != 10)[filled]
    line_of = line_of[filled]
    keys = _within(lines, line_of)
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True

    at = np.searchsorted(line_of, np.arange(len(offsets)))
    return [np.diff(found.bounds), sums(inner[found.ends] - inner[found.starts], found.bounds), sums(_SYMBOL[data], offsets), np.diff(at),
            sums(~first, at), sums(covered, found.bounds), sums(lettered[found.ends] > lettered[found.starts], found.bounds),
            sums(_ASCII_LETTER[data], offsets), sums(_CAPITAL[data], offsets)]


def _measurements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slabs(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *map(pa.array, _measure(data, offsets))], ["doc_id", *MEASURES])


def bits(rules: tuple[str, ...]) -> int:
    """The mask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, the measurements, and failed, the bits of
    the rules it fails.

    A null or blank text has no words and fails only the rule on short texts.
    Columns other than doc_id and text are ignored."""
    measured = docs.select("doc_id", "text").mapInArrow(
        _measurements, ", ".join([docs.select("doc_id").schema.simpleString()[7:-1], *(f"{m} bigint" for m in MEASURES)]))
    failed = " | ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(failed))


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """The ledger with kept: whether a document passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(bits(POLICIES[version])).cast("bigint")) == 0)


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: how many documents fail it, and how many
    would come back without it because they fail no other."""
    mask = bits(POLICIES[version])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(bits((rule,))).cast("bigint").alias("bit")) for rule in POLICIES[version])))
    return (counts.select("*", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this")))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    judged = apply_policy(rule_ledger(read_table(spark, tables, "documents")), "2024-1")
    base_failed = F.col("failed").bitwiseAND(F.lit(bits(POLICIES["base"])).cast("bigint")) != 0
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), "kept", "failed")
