"""Whole columns of texts as flat arrays.

A batch of texts arrives from Spark as one Arrow buffer of UTF-8 bytes with
offsets. Working on that buffer with NumPy finds and hashes all words of
thousands of documents in a few passes, without a Python object per word.

Words are maximal runs of bytes other than space and 0x09-0x0D. Those bytes
never occur inside a multi-byte UTF-8 character, so byte runs and character
runs are the same.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Lower case for A-Z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Texts are handled in slabs of about this many bytes, so temporary arrays stay small whatever the batch size.
SLAB_BYTES = 1 << 19
#: Polynomial hashes modulo 2**64 are equal for some regular sequences of 1,024 bytes or more; longer words than this get another hash.
LONG_WORD = 512

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        size = max(n, SLAB_BYTES + 1)
        row = np.full(size, base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def return_memory() -> None:
    """Gives freed memory back to the system, where the C library can. Python
    workers outlive their tasks and would keep it from those that follow."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slabs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows holding about
    ``SLAB_BYTES`` bytes; a longer text has a slab of its own. A null is an
    empty text. Row i of a slab is ``bytes[offsets[i]:offsets[i + 1]]``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) and texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLAB_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end
    return_memory()


@dataclass
class Words:
    """All words of a slab: byte ranges, 64-bit hashes, and for each text the
    range of its words (``bounds[i]:bounds[i + 1]``)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """The words of a slab; ``between`` says for each byte value whether it separates words."""
    solid = ~between[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start, end = solid.copy(), solid.copy()
    if n:
        start[1:] &= ~solid[:-1] | edge[1:n]
        end[:-1] &= ~solid[1:] | edge[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = ranges_hash(data, starts, solid)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def ranges_hash(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A hash of the counted bytes from each start up to the next one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _CODES[data] * powers(_BASE, len(data))
    if counted is not None:
        values *= counted
    return mix(np.add.reduceat(values, starts) * powers(_INVERSE, len(data))[starts])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item the number of the text whose range holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each range, zero for an empty one."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted within it, and
    their bounds. A text with fewer words has its whole sequence as one."""
    count = np.diff(found.bounds)
    runs = windows(found.hashes, size)
    text = owners(found.bounds)
    whole = text[: len(runs)] == text[size - 1 :] if len(runs) else np.zeros(0, bool)
    values, of = runs[whole], text[: len(runs)][whole]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        own = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            own[more] = own[more] * np.uint64(_BASE) + found.hashes[found.bounds[short[more]] + k]
        values = np.concatenate([values, mix(own + count[short].astype(np.uint64))])
        of = np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        values, of = values[order], of[order]
    bounds = np.searchsorted(of, np.arange(len(count) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[first], np.searchsorted(of[first], np.arange(len(count) + 1))
