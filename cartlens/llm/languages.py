"""Language identification with one bit-sliced Bloom filter for all languages.

The filter has a row of bits for each slot, one bit per language. Looking up an
n-gram reads three slots and combines them with AND, which returns all languages
that contain it at once. A document is given to the language with the most of its
n-grams, after correcting each count for the filter's false positives.

N-grams are five bytes of lower-case letters, with a space for anything between
words, so a short word and its ends are one n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import mix, owners, slabs
from cartlens.sources.tables import read_table

GRAM = 5
SLOTS = 1 << 20
UNKNOWN = "und"
#: Labelled documents per language that a filter is fitted on, about.
FIT_DOCUMENTS = 3000
#: Share of a language's n-grams that one must make up to enter its filter.
LEAST_SHARE = 1e-5

_LETTER = np.zeros(256, bool)
_LETTER[128:] = _LETTER[ord("a") : ord("z") + 1] = True


@dataclass
class LanguageFilter:
    """languages: in order of their bits; slots: the filter, one row of masks for
    every 64 languages; chance: for each language the probability that an unknown
    n-gram seems to be in it."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams and the bounds of each text's."""
    letter = _LETTER[data]
    first = np.zeros(len(data), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    used = letter.copy()
    used[1:] |= letter[:-1] & ~first[1:]
    size = np.add.reduceat(np.append(used, False).astype(np.int64), np.minimum(offsets[:-1], len(data))) * (np.diff(offsets) > 0)
    bounds = np.concatenate([[0], np.cumsum(size + GRAM)])
    spread = np.full(bounds[-1] + GRAM, 32, np.uint8)
    text = np.repeat(np.arange(len(size)), size)
    spread[np.arange(len(text)) + 1 + GRAM * text] = np.where(letter, data, 32)[used]
    packed = np.zeros(bounds[-1], np.uint64)
    for k in range(GRAM):
        packed |= spread[k : k + len(packed)].astype(np.uint64) << np.uint64(8 * k)
    inside = np.arange(len(packed)) - np.repeat(bounds[:-1], size + GRAM) < np.repeat(size, size + GRAM)
    return mix(packed[inside]), np.concatenate([[0], np.cumsum(size)])


def _places(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(3)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, codes = np.unique(batch["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for first, end, data, offsets in slabs(pc.utf8_lower(batch["text"])):
            grams, bounds = _grams(data, offsets)
            of = codes[first:end][owners(bounds)]
            for k, name in enumerate(names):
                values, counts = np.unique(grams[of == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)],
                                                 ["lang", "gram", "n"])


def fit_languages(labelled: DataFrame) -> LanguageFilter:
    """A filter for the languages in ``lang``, from at most about
    ``FIT_DOCUMENTS`` documents of each, chosen by a hash of their text; copies count once.

    Rows without text or lang are ignored. What reaches the
    driver is bounded: 1 / ``LEAST_SHARE`` n-grams per language."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    kind = np.min_scalar_type((1 << min(64, max(1, len(languages)))) - 1)
    slots = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), kind)
    if languages:
        share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, FIT_DOCUMENTS / sizes[lang]))))
        chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).dropDuplicates()
        counts = chosen.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        for row in counts.join(total, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total")).groupBy("lang").agg(
                F.collect_list("gram").alias("grams")).collect():
            for place in _places(np.array(row.grams, np.int64).view(np.uint64)):
                row_of, bit = divmod(languages.index(row.lang), 64)
                np.bitwise_or.at(slots[row_of], place, kind.type(1 << bit))
    chance = np.array([np.mean(slots[k // 64] >> kind.type(k % 64) & kind.type(1)) ** 3 for k in range(len(languages))])
    return LanguageFilter(languages, slots, chance)


def predict_languages(docs: DataFrame, fitted: LanguageFilter) -> DataFrame:
    """The input rows with lang_pred and score added, replacing columns of those names.

    score is the corrected share of a document's n-grams that its language
    contains. A text that is null or has no letter is ``und`` with score 0; so is
    every text if the filter knows no language. Equal scores go to the language
    that comes first by code point."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, chance = shared.value.languages, shared.value.slots, shared.value.chance
        one = table.dtype.type(1)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            scores = np.zeros((len(lettered), max(1, len(languages))))
            for first, end, data, offsets in slabs(pc.utf8_lower(batch["text"])):
                grams, bounds = _grams(data, offsets)
                a, b, c = _places(grams)
                n = np.diff(bounds)
                for k in range(len(languages)):
                    if k % 64 == 0:
                        masks = np.append(table[k // 64][a] & table[k // 64][b] & table[k // 64][c], table.dtype.type(0))
                    hits = np.add.reduceat((masks >> table.dtype.type(k % 64) & one).astype(np.int64), bounds[:-1]) * (n > 0)
                    scores[first:end, k] = np.clip((hits - n * chance[k]) / np.maximum(n, 1) / max(1 - chance[k], 1e-9), 0, 1)
            best = scores.argmax(1)
            known = lettered & bool(languages)
            columns = {name: batch[name] for name in batch.schema.names}
            columns["lang_pred"] = pa.array([languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string())
            columns["score"] = pa.array(np.where(known, scores.max(1), 0.0))
            yield pa.RecordBatch.from_pydict(columns)

    schema = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.drop("lang_pred", "score").mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no filter is fitted on; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, tables, "documents")
    fitted = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), fitted).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
