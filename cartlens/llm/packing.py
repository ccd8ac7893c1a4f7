"""Packing tokenized documents into sequences of a fixed length.

Each task keeps a fixed number of open windows. A document fills whole windows of
its own first; what is left of it goes to the open window that it fills best. When it
fits none, the fullest is written out and a new one opened. The windows still open at
the end of each task are few; groups of tasks' leftovers are packed together once
more, largest piece first, and the last gaps are filled by cutting pieces.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from operator import add
from string import punctuation as SIGNS
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import return_memory, slabs, words
from cartlens.sources.tables import read_table
from cartlens.storage import keep

LENGTH = 4096
END = 2
OPEN_WINDOWS = 64
#: Tasks whose leftovers are packed together.
MERGED_TASKS = 8
#: Texts encoded at a time.
TEXTS = 1000
#: Words whose ids a task remembers.
REMEMBERED = 750_000

PIECE = "start bigint, length bigint, input_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids from a tokenizer that drops white space and never joins words
    across it, nor letters with other signs. Each word is encoded once and then looked
    up by its hash, which is several times faster on running text."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_file(file), Tokenizer.from_file(file)
        # Lower-case letters between spaces need neither normalising nor a pattern to split them.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.between = np.frombuffer(self._ids(self.plain, "|"), np.uint32)[0]
        self._forget()

    def _forget(self) -> None:
        self.parts = {"": b""}
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def _ids(tokenizer, text: str) -> bytes:
        return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Capitals, and signs after a word's last letter, don't change the ids of its letters. Letters that
        normalising takes apart are an exception: their marks may join the signs."""
        letters = [word.rstrip(SIGNS) for word in words]
        split = [x.isalpha() and "Σ" not in x and is_normalized("NFC", x) for x in letters]
        stems = [x.lower() if ok else word for word, x, ok in zip(words, letters, split)]
        signs = [word[len(x) :] if ok else "" for word, x, ok in zip(words, letters, split)]
        if len(self.parts) > REMEMBERED // 4:
            self.parts = {"": b""}
        new = set(stems).union(signs).difference(self.parts)
        plain = [x for x in new if x.isalpha() and x.islower() and is_normalized("NFC", x)]
        for first in range(0, len(plain), 10_000):
            some = plain[first : first + 10_000]
            packed = self._ids(self.plain, " | ".join(some))
            ends = np.append(np.flatnonzero(np.frombuffer(packed, np.uint32) == self.between) * 4, len(packed))
            starts = np.append(0, ends[:-1] + 4)
            self.parts.update(zip(some, map(packed.__getitem__, map(slice, starts.tolist(), ends.tolist()))))
        for word in new.difference(plain):
            self.parts[word] = self._ids(self.tokenizer, word)
        ids = self.parts.__getitem__
        return list(map(add, map(ids, stems), map(ids, signs)))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self._encode_words(words)
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.size = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.first, first), (self.size, size)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit bytes."""
        for _, _, data, offsets in slabs(texts):
            if len(self.hashes) > REMEMBERED:
                self._forget()
            found = words(data, offsets)
            hashes, where, word = np.unique(found.hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.hashes, hashes)
            new = at == len(self.hashes)
            new[~new] = self.hashes[at[~new]] != hashes[~new]
            if new.any():
                raw = data.tobytes()
                self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(found.starts[where[new]].tolist(), found.ends[where[new]].tolist())])
            at = np.searchsorted(self.hashes, hashes)[word]
            size = self.size[at]
            ends = np.cumsum(size)
            ids = self.ids[np.repeat(self.first[at] - ends + size, size) + np.arange(size.sum())].tobytes()
            bounds = 4 * np.append(0, ends)[found.bounds]
            yield from map(ids.__getitem__, map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))


class Packer:
    """Windows being filled; ``place`` returns one that was written out to make room."""

    def __init__(self, length: int, most_open: int | None):
        self.length, self.most_open, self.windows = length, most_open, []  # (free, number, pieces), by free space
        self.opened = 0

    def place(self, size: int, piece) -> list | None:
        at, full = bisect_left(self.windows, (size,)), None
        if at < len(self.windows):
            free, number, pieces = self.windows.pop(at)
        else:
            if self.most_open and len(self.windows) >= self.most_open:
                full = self.windows.pop(0)[2]
            self.opened += 1
            free, number, pieces = self.length, self.opened, []
        pieces.append((self.length - free, piece))
        if free == size and full is None:
            return pieces
        insort(self.windows, (free - size, number, pieces), key=lambda w: w[:2])
        return full


def _batch(rows: list[tuple], kind: pa.DataType, extra: list[str]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "input_ids", "doc_tokens", "sequence_id", "offset", *extra]
    types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], names)


def _pack(batches: Iterator[pa.RecordBatch], file: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(file), Packer(length, OPEN_WINDOWS)
    part = TaskContext.get().partitionId()
    rows, sequence, kind = [], part << 32, None

    def write(window, left=None):
        nonlocal sequence
        sequence += 1
        for offset, (doc_id, start, ids, total) in window:
            rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset, left))

    end = array("I", [END]).tobytes()
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for first in range(0, batch.num_rows, TEXTS):
            few = batch.slice(first, TEXTS)
            for doc_id, ids in zip(few["doc_id"].to_pylist(), tokenizer.encode(few["text"])):
                ids += end
                total, rest = len(ids) // 4, len(ids) // 4 % length
                for start in range(0, total - rest, length):
                    write([(0, (doc_id, start, ids[4 * start : 4 * (start + length)], total))])
                if rest and (full := packer.place(rest, (doc_id, total - rest, ids[4 * (total - rest) :], total))):
                    write(full)
            if rows:
                yield _batch(rows, kind, ["left"])
                rows.clear()
    for _, _, window in packer.windows:
        write(window, part)
    if rows:
        yield _batch(rows, kind, ["left"])


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(file: str) -> WordTokenizer:
    """One tokenizer per Python process, whose words later tasks find again."""
    if file not in _loaded:
        _loaded[file] = WordTokenizer(file)
    return _loaded[file]


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    kind, pieces = batches[0].schema.field("doc_id").type, pa.Table.from_batches(batches).to_pylist()
    del batches
    packer, windows = Packer(length, None), []
    for piece in sorted(pieces, key=lambda p: -p["length"]):
        if full := packer.place(piece["length"], piece):
            windows.append([p for _, p in full])
    windows += _filled([[p for _, p in w[2]] for w in packer.windows], length)
    sequence = (1 << 62) + (TaskContext.get().partitionId() << 32)
    for number, window in enumerate(windows):
        rows, offset = [], 0
        for p in window:
            rows.append((p["doc_id"], p["start"], p["length"], p["input_ids"], p["doc_tokens"], sequence + number, offset))
            offset += p["length"]
        yield _batch(rows, kind, [])
    del pieces, packer, windows
    return_memory()


def _filled(windows: list[list[dict]], length: int) -> list[list[dict]]:
    """Windows, fullest first, whose gaps of over a hundredth are filled with
    pieces cut from the emptiest ones."""
    windows = sorted(windows, key=lambda w: -sum(p["length"] for p in w))
    at = 0
    while at < len(windows) - 1:
        gap = length - sum(p["length"] for p in windows[at])
        if gap <= length // 100:
            at += 1
            continue
        piece = windows[-1].pop()
        size = min(gap, piece["length"])
        windows[at].append(piece | {"length": size, "input_ids": piece["input_ids"][: 4 * size]})
        if size < piece["length"]:
            windows[-1].append(piece | {"start": piece["start"] + size, "length": piece["length"] - size, "input_ids": piece["input_ids"][4 * size :]})
        elif not windows[-1]:
            windows.pop()
    return windows


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: doc_id, start and length in the
    document's tokens, input_ids (little-endian unsigned 32-bit), doc_tokens, and the
    sequence_id and offset where it lies. Sequences have no gaps and are to be padded
    at their end.

    Every document ends with the id 2, so a null or empty text is that id alone.
    The tokenizer must drop white space. Rows that repeat a doc_id are documents of
    their own. Columns other than doc_id and text are ignored."""
    kind = docs.select("doc_id").schema.simpleString()[7:-1]
    packed = keep(docs.select("doc_id", "text").mapInArrow(lambda b: _pack(b, tokenizer_file, length), f"{kind}, {PIECE}, left int"), "packed")
    last = packed.agg(F.max("left")).first()[0] or 0
    merged = (packed.where("left is not null").repartition(1 + last // MERGED_TASKS, "left").drop("left")
              .mapInArrow(lambda b: _merge(b, length), f"{kind}, {PIECE}"))
    return packed.where("left is null").drop("left").union(merged)


def pack_table(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies, with a checksum of each piece.
    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
