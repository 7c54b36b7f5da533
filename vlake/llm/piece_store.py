"""Encoding texts piece by piece, each distinct piece once.

Texts are cut on bytes where tokens cannot cross. Pieces are found by a 64-bit hash, and a
text's ids are put together from those of its pieces with array operations, so no Python
code runs for pieces met before.
"""

from __future__ import annotations

from itertools import chain

import numpy as np

from vlake.llm.text_arrays import alphabet, mix, powers

KEPT_PIECES = 500_000  # encoded pieces that a Python process remembers
VALUES = alphabet(b"", lower=False)
FIRST = np.uint64(0x5851F42D4C957F2D)


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[first:first + size]``, one after the other."""
    end = np.cumsum(size)
    return flat[np.repeat(first - (end - size), size) + np.arange(end[-1] if len(end) else 0)]


class Store:
    """Runs of values by 64-bit key, kept as flat arrays that are searched by halves."""

    def __init__(self):
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, size: np.ndarray, flat: np.ndarray) -> None:
        first = np.cumsum(size) - size + len(self.flat)
        keys, first, size = (np.concatenate(x) for x in ((self.keys, keys), (self.first, first), (self.size, size)))
        order = np.argsort(keys)
        self.keys, self.first, self.size, self.flat = keys[order], first[order], size[order], np.concatenate([self.flat, flat])


class PieceEncoder:
    """Remembers the ids of pieces; subclasses encode new ones."""

    def __init__(self):
        self.known, self.recent = Store(), Store()

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece."""
        raise NotImplementedError

    def encode_firsts(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces that begin a text, where these differ."""
        return self.encode_pieces(pieces)

    def tidy(self) -> None:
        """New pieces gather in a small store that joins the large one now and then; a full one starts anew."""
        recent = self.recent
        if len(recent.keys) * 8 > len(self.known.keys):
            if len(self.known.keys) > KEPT_PIECES:
                self.known = Store()
            self.known.add(recent.keys, recent.size, gather(recent.flat, recent.first, recent.size))
            self.recent = Store()

    def encode_at(self, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, firsts_differ: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and the number of ids of each row.

        ``begins`` marks the bytes where pieces begin; rows always begin one.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        self.tidy()
        opens = offsets[:-1][np.diff(offsets) > 0]
        begins[opens] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        keys = np.add.reduceat(VALUES[data] * powers(len(data)), start) * powers(len(data), True)[start]
        first = np.zeros(len(start), bool)
        if firsts_differ:
            first[np.searchsorted(start, opens)] = True
            keys[first] += FIRST
        distinct, where, which = np.unique(mix(keys), return_index=True, return_inverse=True)
        new = np.flatnonzero(~(self.known.find(distinct)[1] | self.recent.find(distinct)[1]))
        raw = data.tobytes()
        for encode, some in ((self.encode_firsts, new[first[where[new]]]), (self.encode_pieces, new[~first[where[new]]])):
            if len(some):
                found = encode([raw[a:b].decode() for a, b in zip(start[where[some]], end[where[some]])])
                size = np.fromiter(map(len, found), np.int64, len(found))
                self.recent.add(distinct[some], size, np.fromiter(chain.from_iterable(found), np.int32, int(size.sum())))
        return self.joined(distinct, which, start, offsets)

    def joined(self, distinct: np.ndarray, which: np.ndarray, start: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces put together row by row."""
        first, size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        flats, base = [], 0
        for store in (self.known, self.recent):
            at, there = store.find(distinct)
            at = at[there]
            size[there] = store.size[at]
            first[there] = np.cumsum(store.size[at]) - store.size[at] + base
            flats.append(gather(store.flat, store.first[at], store.size[at]))
            base += len(flats[-1])
        total = np.append(0, np.cumsum(size[which]))
        return gather(np.concatenate(flats), first[which], size[which]), np.diff(total[np.searchsorted(start, offsets)])
