"""Short fingerprints of documents that stay similar under editing.

Every byte is combined with the ones 4 and 8 places on, and this triplet is
hashed into one of 256 buckets. Bytes that far apart follow a document's wording
more than its language's spelling. The fingerprint holds, for each bucket, the
quartile that its count falls in among all buckets, as two bits, and the length on
a logarithmic scale. Two fingerprints are compared by summing quartile and length
differences, bounded by the largest sum they could have, so likeness is 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import mix, owners, slabs
from cartlens.sources.tables import read_table
from cartlens.storage import keep

BUCKETS = 256
STEPS = (4, 8)
#: Length differences count up to this many steps of a factor 2 ** 0.25.
LENGTH_STEPS = 24


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row per text: the length step, then the quartile (0-3) of each bucket."""
    out = np.zeros((len(texts), 1 + BUCKETS), np.uint8)
    for first, end, data, offsets in slabs(texts):
        size = np.diff(offsets)
        out[first:end, 0] = np.ceil(4 * np.log2(1 + size))
        of, at = owners(offsets), np.arange(len(data))
        triplet = data.astype(np.uint64)
        for k, step in enumerate(STEPS):
            inside = at + step < offsets[of + 1]
            triplet |= np.where(inside, data[np.minimum(at + step, len(data) - 1)], 0).astype(np.uint64) << np.uint64(8 * (k + 1))
        bucket = (mix(triplet + np.uint64(1)) >> np.uint64(56)).astype(np.int64)
        counts = np.bincount(of * BUCKETS + bucket, minlength=len(size) * BUCKETS).reshape(-1, BUCKETS)
        ranked = np.sort(counts, axis=1)
        for quarter in (1, 2, 3):
            out[first:end, 1:] += counts > ranked[:, [quarter * BUCKETS // 4 - 1]]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, 0 for ones with nothing in common; row by row."""
    a, b = a.astype(np.int32), b.astype(np.int32)
    apart = np.minimum(np.abs(a[:, 0] - b[:, 0]), LENGTH_STEPS)
    most = np.maximum(a[:, 1:], b[:, 1:]).sum(1) + apart
    return 1 - (np.abs(a[:, 1:] - b[:, 1:]).sum(1) + apart) / np.maximum(most, 1)


def as_text(prints: np.ndarray) -> list[str]:
    """Hexadecimal: one byte for the length, then four buckets a byte."""
    codes = prints[:, 1:].reshape(len(prints), -1, 4)
    packed = np.concatenate([prints[:, :1], codes @ np.array([64, 16, 4, 1], np.uint8)], axis=1).astype(np.uint8)
    return [row.tobytes().hex() for row in packed]


def from_text(prints: list[str]) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), -1)
    codes = packed[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return np.concatenate([packed[:, :1], codes.reshape(len(prints), -1)], axis=1)


RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compare(texts: list[str], following: list[str], prints: np.ndarray, next_prints: np.ndarray) -> list[pa.Array]:
    edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, following)]
    edited_prints = fingerprints(pa.array(edited, pa.large_string()))
    return [pa.array([len(a) for a in texts], pa.int64()), pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
            pa.array(as_text(prints)), pa.array(as_text(edited_prints)),
            pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, next_prints))]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results for all rows of a sorted partition but the last, whose next row
    lies in another partition; the first and last row are passed on with texts."""
    part, held = TaskContext.get().partitionId(), None

    def edge(kind, doc_id, text, prints):
        empty = [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        empty[2] = pa.array(as_text(prints))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([kind]), doc_id, pa.array([text]), *empty],
                                          ["part", "edge", "doc_id", "text", *RESULT])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch["doc_id"], batch["text"].fill_null("")
        prints, texts = fingerprints(texts), texts.to_pylist()
        if held is None:
            yield edge("first", ids.slice(0, 1), texts[0], prints[:1])
        else:
            ids = pa.concat_arrays([held[0], ids])
            texts, prints = [held[1], *texts], np.concatenate([held[2], prints])
        n = len(texts) - 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.nulls(n, pa.string()), ids.slice(0, n), pa.nulls(n, pa.string()),
                                              *_compare(texts[:-1], texts[1:], prints[:-1], prints[1:])], ["part", "edge", "doc_id", "text", *RESULT])
        held = ids.slice(n), texts[-1], prints[-1:]
    if held is not None:
        yield edge("last", *held)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            own, after = (from_text(batch[c].to_pylist()) for c in ("fingerprint", "next_fingerprint"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_compare(batch["text"].to_pylist(), batch["next_text"].to_pylist(), own, after)],
                                             ["doc_id", *RESULT])


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.

    The edited text has its last third replaced by the beginning of the next
    document's text, in descending order of doc_id; the first document follows
    the last. Rows with equal doc_ids are ordered by a hash of their text, and
    rows without one come last. A null text is empty. The texts are shuffled once,
    into ranges; only the first and last row of each range meet in a second step.
    Columns other than doc_id and text are ignored."""
    kind = docs.select("doc_id").schema.simpleString()[7:-1]
    result = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    rows = keep(docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
                .select("doc_id", "text").mapInArrow(_in_order, f"part int, edge string, {kind}, text string, {result}"), "fingerprints")
    first, last = rows.where("edge = 'first'"), rows.where("edge = 'last'")
    links = first.selectExpr("part as next_part", "coalesce(lag(part) over (order by part), max(part) over ()) as part")
    across = (last.select("part", "doc_id", "text", "fingerprint").join(links, "part")
              .join(first.selectExpr("part as next_part", "text as next_text", "fingerprint as next_fingerprint"), "next_part")
              .mapInArrow(_across, f"{kind}, {result}"))
    return rows.where("edge is null").select("doc_id", *RESULT).union(across)


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_with_edits(read_table(spark, tables, "documents"))
