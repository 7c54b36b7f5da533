"""Texts as numpy arrays: the words of a whole Arrow batch are found and hashed at once.

Arrow hands a string column over as one run of UTF-8 bytes with row offsets. All
separators used here are ASCII, and ASCII bytes never occur inside a multi-byte
character, so words can be cut on bytes. No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; longer single texts are handled alone
SMALL_CHUNK = 1 << 18  # for steps that make many arrays of a text: a Python process keeps the memory of the largest
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NON_WORD = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def alphabet(separators: bytes, lower: bool, seed: int = 1) -> np.ndarray:
    """A random 64-bit value per byte, 0 for separators; with ``lower``, A-Z count as a-z."""
    values = np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=4)
def _power_table(size: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 2**64) if inverse else _BASE
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    return _power_table(1 << max(18, int(n).bit_length()), inverse)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text.

    Yields the rows, the bytes of their texts and the n + 1 offsets; null texts are empty.
    """
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        if batch.num_rows == 0:
            continue
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, at, data = texts.buffers()
        at = np.frombuffer(at, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            last = min(last, len(texts))
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


@dataclass
class Words:
    """Words of some rows: hash and first byte of each, and where each row's words begin (n + 1)."""

    key: np.ndarray
    start: np.ndarray
    row_first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_first) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Maximal runs of non-separator bytes within each row."""
    terms = values[data]
    inside = terms != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if len(start):
        key = np.add.reduceat(terms * powers(len(data)), start) * powers(len(data), True)[start]
    else:
        key = np.zeros(0, np.uint64)
    return Words(mix(key), start, np.searchsorted(start, offsets))


def stems(words: Words, data: np.ndarray, offsets: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word."""
    end = np.repeat(offsets[1:], words.counts)
    out, inside = np.zeros(len(words.start), np.uint64), np.ones(len(words.start), bool)
    for i in range(size):
        at = words.start + i
        value = values[data[np.minimum(at, len(data) - 1)]]
        inside &= (at < end) & (value != 0)
        out = (out + np.where(inside, value, np.uint64(0))) * np.uint64(_BASE)
    return mix(out)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one row."""
    n = len(words.key)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.key * powers(n), out=total[1:])
    left = np.repeat(words.row_first[1:], words.counts) - np.arange(n)  # words up to the row's end
    first = np.flatnonzero(left >= size)
    return first, mix((total[first + size] - total[first]) * powers(n, True)[first])


def covered(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``first``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + size, -1)
    return np.cumsum(edges[:-1]) > 0
