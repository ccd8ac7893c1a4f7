"""Removing passages that repeat anywhere in a collection.

Every byte covered by a 400-byte string that also starts at another place, in
the same or another document, is removed.

1. Each 400-byte window names one anchor: of its 64-byte strings, the one with
   the smallest hash, the leftmost among equals. Equal windows name equal
   anchors, so only places with an anchor in common need comparing. Consecutive
   windows with the same anchor form a stretch, about 170 of them on average.
2. Stretches that are equal as a whole are counted with an ordinary
   aggregation; all their windows are repeats.
3. Different stretches around an equal anchor are lined up at it and sorted
   column by column: each round inserts one symbol of every stretch, and updates
   the order (the positional Burrows-Wheeler transform of the collection) and the
   length of the common part of neighbours. A window is a repeat when a
   neighbour shares 400 symbols. The stretches of an anchor arrive from Spark's
   sorted shuffle files in sequence, and only a bounded number is held at once.

Hot anchors are dealt to tasks as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import arrays
from cartlens.llm.arrays import mix, slabs
from cartlens.llm.grouping import in_blocks, whole_groups
from cartlens.sources.tables import read_table
from cartlens.storage import keep

LENGTH = 400
ANCHOR = 64
#: Anchor places in a window; also the most symbols a stretch has before its anchor, plus one.
PLACES = LENGTH - ANCHOR + 1
#: Stretches of one anchor that a task compares at a time.
BLOCK = 2000
#: Bits for a position within a slab; the others hold the hash that anchors are chosen by.
_POSITION = np.uint64(30)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in slabs(batch["text"]):
            if len(data) < LENGTH:
                continue
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(arrays._CODES[data] * arrays.powers(arrays._BASE, len(data)), out=total[1:])
            shift = arrays.powers(arrays._INVERSE, len(data))
            grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * shift[: len(data) - ANCHOR + 1])
            places = np.arange(len(grams), dtype=np.uint64)
            chosen = _smallest(grams >> _POSITION << _POSITION | places, PLACES) & ((np.uint64(1) << _POSITION) - np.uint64(1))
            size = np.diff(offsets)
            windows = np.maximum(size - LENGTH + 1, 0)
            text = np.repeat(np.arange(len(size)), windows)
            if not len(text):
                continue
            at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[text]
            chosen = chosen[at].astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(new)
            start, last, text, chosen = at[begin], at[np.append(begin[1:], len(at)) - 1], text[begin], chosen[begin]
            whole = mix((total[last + LENGTH] - total[start]) * shift[start])
            yield pa.RecordBatch.from_arrays([
                batch["text_id"].take(pa.array(text + first)), pa.array(grams[chosen].view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array((chosen - offsets[text]).astype(np.int32)), pa.array((start - offsets[text]).astype(np.int32)),
                pa.array((last - offsets[text]).astype(np.int32))], ["text_id", "anchor", "stretch", "anchor_at", "first", "last"])


def _bytes_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, text, wanted in zip(batch["text_id"].to_pylist(), batch["text"], batch["wanted"].to_pylist()):
            data = text.as_buffer().to_pybytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(wanted), pa.binary()), pa.array([w["anchor"] for w in wanted], pa.int64()),
                pa.array([w["block"] for w in wanted], pa.int32()), pa.array([w["anchor_at"] for w in wanted], pa.int32()),
                pa.array([w["first"] for w in wanted], pa.int32()),
                pa.array([data[w["first"] : w["last"] + LENGTH] for w in wanted], pa.binary())],
                ["text_id", "anchor", "block", "anchor_at", "first", "bytes"])


def repeated_windows(group: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """For rows of lined-up symbols, which windows of ``LENGTH`` columns equal
    the same columns of another row of the group. Rows of a group are
    adjacent; a negative symbol is missing and equals nothing."""
    n, width = symbols.shape
    found = np.zeros((n, width - LENGTH + 1), bool)
    order = np.arange(n)
    since = np.zeros(n, np.int32)  # the column from which a row in the order agrees with the one before it
    since[np.flatnonzero(np.diff(group, prepend=group[0] - 1))] = width + 1
    columns = np.ascontiguousarray(symbols.T)
    for k in range(width):
        symbol = columns[k][order]
        place = np.argsort(group * 512 + symbol, kind="stable")
        before, after = place[:-1], place[1:]
        same = (group[before] == group[after]) & (symbol[before] == symbol[after]) & (symbol[after] >= 0)
        new = np.full(n, k + 1, np.int32)
        if same.any():
            between = np.stack([before[same] + 1, after[same] + 1], 1).ravel()
            new[1:][same] = np.maximum.reduceat(np.append(since, 0), between)[::2]
        order, since = order[place], new
        if k + 1 >= LENGTH:
            agree = np.append(k + 1 - since >= LENGTH, False)
            agree[0] = False
            found[order[agree[:-1] | agree[1:]], k + 1 - LENGTH] = True
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["anchor", "block"]):
        anchor, block = table["anchor"].to_numpy(), table["block"].to_numpy()
        before = table["anchor_at"].to_numpy() - table["first"].to_numpy()
        texts = table["bytes"].to_pylist()
        size = np.array([len(x) for x in texts])
        new = np.ones(len(size), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])
        group = np.cumsum(new) - 1
        symbols = np.full((len(size), PLACES - 1 + LENGTH), -1, np.int16)
        row = np.repeat(np.arange(len(size)), size)
        column = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(PLACES - 1 - before, size)
        symbols[row, column] = np.frombuffer(b"".join(texts), np.uint8)
        found = np.pad(repeated_windows(group, symbols), ((0, 0), (1, 1)))
        row, start = np.nonzero(found[:, 1:] & ~found[:, :-1])
        end = np.nonzero(found[:, :-1] & ~found[:, 1:])[1]
        shift = (table["anchor_at"].to_numpy() - PLACES + 1)[row]
        yield pa.RecordBatch.from_arrays([table["text_id"].combine_chunks().take(pa.array(row)), pa.array((start + shift).astype(np.int32)),
                                          pa.array((end - 1 + shift).astype(np.int32))], ["text_id", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, removed = [], []
            for span in sorted((s["first"], s["last"] + LENGTH) for s in spans or []):
                if removed and span[0] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], span[1])
                else:
                    removed.append(list(span))
            at = 0
            for start, end in removed:
                kept.append(data[at:start])
                at = end
            kept.append(data[at:])
            rows.append((len(data), removed, b"".join(kept)))
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([r[2] for r in rows], pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_bytes, removed (the byte ranges taken
    out, in order) and kept (the remaining UTF-8 bytes; a cut may fall within
    a character).

    A null text is empty. Texts under 400 bytes keep everything. Rows with
    equal texts, repeated doc_ids included, are repeats of each other. Columns
    other than doc_id and text are ignored."""
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_id"))
    long = texts.where(F.octet_length("text") >= LENGTH)
    stretches = keep(long.select("text_id", "text").mapInArrow(
        _stretches, "text_id binary, anchor bigint, stretch bigint, anchor_at int, first int, last int"), "stretches")
    kinds = stretches.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_id", "anchor_at", "first", "last")).alias("one"))
    shared = keep(kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").where("copies > 1 or kinds > 1"), "shared-anchors")
    copied = shared.where("copies > 1").select("anchor", "stretch")
    equal = keep(stretches.join(copied, ["anchor", "stretch"]).select("text_id", "first", "last").distinct(), "equal-stretches")
    contested = (in_blocks(shared.where("kinds > 1").select("anchor", "stretch", "one"), "anchor", "stretch", BLOCK)
                 .groupBy("one.text_id").agg(F.collect_list(F.struct("anchor", "block", "one.anchor_at", "one.first", "one.last")).alias("wanted")))
    around = (long.select("text_id", "text").join(contested, "text_id").dropDuplicates(["text_id"])
              .select("text_id", "text", "wanted").mapInArrow(
                  _bytes_around, "text_id binary, anchor bigint, block int, anchor_at int, first int, bytes binary"))
    partly = keep(around.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInArrow(
        _compare, "text_id binary, first int, last int"), "partly-equal-stretches")
    spans = equal.union(partly).groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, docs.select("doc_id").schema.simpleString()[7:-1] + ", n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def cut_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    cut = remove_repeated_passages(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
