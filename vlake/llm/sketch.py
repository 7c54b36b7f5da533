"""Count-min sketch of hashed keys, built per partition and merged by Spark.

Each partition reports which cells its keys fall into, once for a cell with one key
and twice for one with more; merging adds the reports up to 2. A cell below 2 proves
that its keys occur once in the whole input; the estimate never falls short. The
merged sketch holds one bit per cell and row, so its size is fixed by ``cells`` and
``depth`` however many keys there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vlake.llm.text_arrays import mix

SLICE_BITS = 20  # cells merged by one step


def cells_of(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(keys + np.uint64(row * 0x51_7C_C1_B7)) & np.uint64(cells - 1)


class Repeated:
    """Tells which keys may occur more than once."""

    def __init__(self, rows: list[np.ndarray], cells: int):
        self.rows, self.cells = rows, cells

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for row, bits in enumerate(self.rows):
            at = cells_of(keys[out], row, self.cells)
            out[out] = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return out


def repeated_keys(texts: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                  cells: int = 1 << 27, depth: int = 2) -> Repeated:
    """Sketch the keys that ``keys`` yields for the batches of each partition of ``texts``."""
    per_row = max(1, cells >> SLICE_BITS)

    def report(batches):
        gathered = [k for k in keys(batches) if len(k)]
        if not gathered:
            return
        gathered = np.concatenate(gathered)
        for row in range(depth):
            at = np.sort(cells_of(gathered, row, cells))
            keep = np.ones(len(at), bool)
            keep[2:] = at[2:] != at[:-2]  # at most two reports of a cell
            at = at[keep]
            edges = np.searchsorted(at >> np.uint64(SLICE_BITS), np.arange(per_row + 1))
            low = (at & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32)
            parts = [(row * per_row + i, low[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()),
                                              pa.array([p[1] for p in parts], pa.binary())], ["slice", "cells"])

    def merge(batches):
        now, once, twice = None, None, None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()),
                                               pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())],
                                              ["slice", "cells"])

        for batch in batches:
            for part, found in zip(batch.column("slice").to_pylist(), batch.column("cells")):
                if part != now:
                    if now is not None:
                        yield done()
                    now, once, twice = part, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
                at = np.frombuffer(found.as_buffer(), np.uint32)
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        if now is not None:
            yield done()

    schema = "slice int, cells binary"
    merged = (texts.mapInArrow(report, schema).repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(merge, schema))
    rows = [np.zeros(max(1 << SLICE_BITS, cells) // 8, np.uint8) for _ in range(depth)]
    size = (1 << SLICE_BITS) // 8
    for r in merged.toLocalIterator():  # cells * depth / 8 bytes in all
        row, i = divmod(r["slice"], per_row)
        rows[row][i * size:(i + 1) * size] = np.frombuffer(r["cells"], np.uint8)
    return Repeated(rows, cells)
