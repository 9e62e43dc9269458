"""Words and n-grams of Arrow text columns as NumPy arrays, without one Python object per word.

Null texts count as empty. Hashes are 64 bits wide and depend on the bytes alone, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that separate words: white space, or everything but ASCII digits, lower-case letters and non-ASCII.
SPACED = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C13 | 3
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def process_cache(name: str) -> dict:
    """A dictionary that lives as long as this Python process, and so through many tasks."""
    return vars(sys.modules.setdefault(f"_tripwise_cache_{name}", ModuleType(name)))


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    cache = process_cache("powers")
    if "tables" not in cache:
        cache["tables"] = _powers(_BASE, _SEGMENT * 2), _powers(pow(_BASE, -1, 2**64), _SEGMENT * 2)
    return cache["tables"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts: byte range and hash of each, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each text in them."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range; ranges are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    power, inverse = _power_tables()
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _SEGMENT)))
        low, high = int(start[at]), int(end[stop - 1])
        up = power if high - low < len(power) else _powers(_BASE, high - low + 1)  # one very long word
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = start[at:stop] - low, end[at:stop] - low
        out[at:stop] = (sums[e] - sums[s]) * inverse[s]
        at = stop
    return mix(out)


def read_words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Split every text into maximal runs of the bytes marked in ``inside``."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    within = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins, ends = within.copy(), within.copy()
    begins[1:] &= ~within[:-1] | first[1:-1]
    ends[:-1] &= ~within[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, those across two texts included."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k : k + size]
    return mix(out)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words that lies in one text."""
    hashes = ngrams(words.hash, n)
    left = np.repeat(words.bounds[1:], words.counts)[: len(hashes)] - np.arange(len(hashes))
    at = np.flatnonzero(left >= n)
    return at, hashes[at]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds one text or at most ``limit`` bytes of them."""
    for batch in batches:
        texts = batch.column(column)
        ends = text_bytes(texts)[1][1:]
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
