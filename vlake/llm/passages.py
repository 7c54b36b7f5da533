"""Remove passages that already occur earlier in a collection.

A window is ``size`` consecutive words. Each word is removed that lies in a window
whose words also occur at an earlier place: in a document with a smaller id, or
earlier in the same one. Three passes over the texts:

1. A count-min sketch of one anchor per window: the run of ``ANCHOR`` words with the
   smallest hash in it. Equal windows have equal anchors, so a window whose anchor
   occurs once is unique. The sketch overestimates and therefore misses no repeat.
2. Windows that may repeat are grouped by a 128-bit hash to find the first place of
   each. A few thousand documents at a time report a window once, so a passage that
   a third of all documents share stays small.
3. Every text gets its own first places back, and the other windows that may repeat
   are removed.

Defined results: null and empty texts have no words; a null id comes before all
others; rows that repeat an id and its text are kept alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.llm.sketch import repeated_keys
from vlake.llm.text_arrays import WHITESPACE, alphabet, chunks, covered, find_words, mix, windows

ANCHOR = 8
LETTERS = alphabet(WHITESPACE, lower=False)
GROUP_BYTES = 16 << 20  # text whose windows are grouped by one task
NO_ID = -(1 << 63)


def _anchors(words, size):
    """For every window: its first word and the number of its anchor run; the runs' hashes."""
    run = min(ANCHOR, size)
    at, keys = windows(words, run)
    first, _ = windows(words, size)
    if not len(first):
        return first, first, keys
    order = np.full(len(words.key) + size, np.iinfo(np.uint64).max, np.uint64)
    order[at] = keys
    low, width, span = order.copy(), 1, size - run + 1
    while width * 2 <= span:  # minimum over 1, 2, 4, ... runs
        low[:-width] = np.minimum(low[:-width], low[width:])
        width *= 2
    smallest = np.minimum(low[first], low[first + span - width])
    return first, smallest, order


def _anchor_keys(size):
    """Hashes of the anchor runs, one for each place where a window chooses it."""
    def keys(batches):
        for _, data, offsets in chunks(batches, "text"):
            first, smallest, order = _anchors(find_words(data, offsets, LETTERS), size)
            if not len(first):
                continue
            chosen = np.unique(smallest)
            at = np.searchsorted(chosen, order)
            at[at == len(chosen)] = 0
            yield order[chosen[at] == order]
    return keys


def _candidates(data, offsets, size, repeated):
    """Words of the rows, and first word, hash and row of each window that may repeat."""
    words = find_words(data, offsets, LETTERS)
    first, smallest, _ = _anchors(words, size)
    maybe = repeated.may_repeat(smallest) if len(first) else np.zeros(0, bool)
    return words, first[maybe], windows(words, size)[1][maybe], words.row[first[maybe]]


def _second_hash(words, first, size):
    """A hash of the same windows that is independent of the first."""
    again = type(words)(mix(words.key ^ np.uint64(0xA5A5A5A5A5A5A5A5)), words.start, words.row_first)
    at, keys = windows(again, size)
    return keys[np.searchsorted(at, first)]


def first_places(docs: DataFrame, size: int, repeated, groups: int) -> DataFrame:
    """``doc``, ``text_hash`` and ``places``: where windows that may repeat occur first."""
    def report(batches):
        for rows, data, offsets in chunks(batches, "text", 3 << 20):
            words, first, key, row = _candidates(data, offsets, size, repeated)
            if not len(first):
                continue
            doc, text_hash = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "text_hash"))
            place = first - words.row_first[row]
            found = pd.DataFrame({"key": key, "key2": _second_hash(words, first, size), "doc": doc[row],
                                  "place": place, "text_hash": text_hash[row]})
            found = found.sort_values(["doc", "place", "text_hash"]).drop_duplicates(["key", "key2"])
            found["part"] = (found["key"] % np.uint64(groups)).astype(np.int32)
            for part, own in found.groupby("part"):
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part], pa.int32())}
                    | {c: pa.array([own[c].to_numpy().astype(t).tobytes()], pa.binary()) for c, t in COLUMNS.items()})

    def first(table: pa.Table) -> pa.Table:
        own = pd.DataFrame({c: np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in COLUMNS.items()})
        own = own.sort_values(["doc", "place", "text_hash"]).drop_duplicates(["key", "key2"])
        return pa.Table.from_pandas(own[["doc", "text_hash", "place"]], preserve_index=False)

    columns = ", ".join(f"{c} binary" for c in COLUMNS)
    found = docs.mapInArrow(report, f"part int, {columns}").groupBy("part").applyInArrow(
        first, "doc long, text_hash long, place int")
    return found.groupBy("doc", "text_hash").agg(F.collect_list("place").alias("places"))


COLUMNS = {"key": np.uint64, "key2": np.uint64, "doc": np.int64, "place": np.int32, "text_hash": np.int64}


def remove_repeated_passages(docs: DataFrame, size: int = 20, cells: int = 1 << 27) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the kept words, joined by one space) to ``doc_id``, ``text``.

    ``cells`` is the width of each of the sketch's two rows, a power of two; a narrow
    sketch sends more windows to the second pass but changes no result.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"),
                       F.xxhash64("text").alias("text_hash"))
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(rows.select("text"), _anchor_keys(size), cells))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = first_places(rows, size, _Shared(repeated), 8 + total // GROUP_BYTES)
    joined = rows.join(places, ["doc", "text_hash"], "left").select(
        "doc_id", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))

    def keep(batches):
        shared = _Shared(repeated)
        for part, data, offsets in chunks(batches, "text"):
            words, first, _, row = _candidates(data, offsets, size, shared)
            if len(first):
                places = part.column("places")
                own = places.flatten().to_numpy() + np.repeat(words.row_first[:-1], places.value_lengths().to_numpy())
                first = first[~np.isin(first, own)]
            gone = covered(first, size, len(words.key))
            removed = np.bincount(words.row[gone], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(_texts(data, offsets, words, ~gone), pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, kept string")


class _Shared:
    """The broadcast sketch, opened where it is used."""

    def __init__(self, broadcast):
        self.broadcast = broadcast

    def may_repeat(self, keys):
        return self.broadcast.value.may_repeat(keys)


def _texts(data, offsets, words, keep):
    """Per row, its kept words joined by one space."""
    inside = LETTERS[data] != 0
    word = np.cumsum(np.bincount(words.start, minlength=len(data))) - 1 if len(words.start) else np.zeros(len(data), np.int64)
    after = np.zeros(len(data), bool)  # the separator right behind a word
    after[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    after[edges[edges < len(data)]] = False
    kept = (inside | after) & (keep[word] if len(keep) else False)
    out = np.where(inside, data, np.uint8(32))[kept].tobytes()
    at = np.r_[0, np.cumsum(kept)][offsets]
    return [out[a:b].rstrip(b" ").decode() for a, b in zip(at, at[1:])]
