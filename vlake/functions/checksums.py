"""Checksums: CRC-32C (Castagnoli) and ordered per-group digests.

A directory's checksum is the MD5 or CRC-32C of its children's checksums
concatenated in ascending order. Neither digest can be split and merged in
any order, so each directory is hashed by one task, but streaming: rows are
shuffled by directory, sorted within partitions, and folded batch by batch
in ``mapInPandas``. No group is ever collected into a list.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reflected CRC-32C (Castagnoli) polynomial.
CRC32C_POLY = 0x82F63B78


def _crc_table() -> list[int]:
    table = []
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ CRC32C_POLY if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc_table()


def crc32c_update(crc: int, data: bytes) -> int:
    """Continue a CRC-32C over ``data`` (``crc`` is the running, non-finalised value)."""
    t = _TABLE
    for b in data:
        crc = t[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc


def crc32c_hex_udf():
    """Vectorised UDF: CRC-32C of a string (UTF-8) or binary column as hex."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def crc32c_hex(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            data = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            return format(crc32c(data), "08x")
        return values.map(one)
    return crc32c_hex


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data``."""
    return crc32c_update(0xFFFFFFFF, data) ^ 0xFFFFFFFF


def _fold_children(keys: list[str]):
    """Fold rows sorted by (*keys, kind, value) into one row per key group:
    total size and the MD5 / CRC-32C of the sorted md5 / crc32c values."""
    def emit(k, acc):
        return (*k, acc["size"], acc["md5"].hexdigest() if acc["n_md5"] else None,
                format(acc["crc"] ^ 0xFFFFFFFF, "x") if acc["n_crc"] else None)

    def fresh():
        return {"size": 0, "md5": hashlib.md5(), "crc": 0xFFFFFFFF, "n_md5": 0, "n_crc": 0}

    def run(batches):
        cur, acc, out = None, None, []
        for pdf in batches:
            if pdf.empty:
                continue
            frame = pdf[keys + ["kind"]]
            run_id = (frame != frame.shift()).any(axis=1).cumsum()
            for _, part in pdf.groupby(run_id, sort=False):
                first = part.iloc[0]
                k = tuple(first[c] for c in keys)
                if k != cur:
                    if cur is not None:
                        out.append(emit(cur, acc))
                    cur, acc = k, fresh()
                kind = first["kind"]
                if kind == "size":
                    acc["size"] += int(part["size"].sum())
                elif kind == "md5":
                    acc["md5"].update("".join(part["value"].tolist()).encode("utf-8"))
                    acc["n_md5"] += len(part)
                else:
                    acc["crc"] = crc32c_update(acc["crc"], "".join(part["value"].tolist()).encode("utf-8"))
                    acc["n_crc"] += len(part)
            if len(out) >= 10000:
                yield pd.DataFrame(out, columns=[*keys, "size", "md5", "crc32c"])
                out = []
        if cur is not None:
            out.append(emit(cur, acc))
        if out:
            yield pd.DataFrame(out, columns=[*keys, "size", "md5", "crc32c"])
    return run


def fold_children(children: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: ``size`` (sum), ``md5`` and ``crc32c`` of the sorted child
    checksums (null when the group has none of that kind).

    ``children`` has ``group_cols``, ``size``, ``md5`` and ``crc32c``; null or
    empty checksums are skipped. Rows are shuffled by group and sorted within
    partitions; each group is folded as a stream, never collected.
    """
    sizes = children.select(*group_cols, F.lit("size").alias("kind"), F.lit("").alias("value"),
                            F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"))
    parts = [sizes]
    for kind in ("md5", "crc32c"):
        parts.append(children.where(F.col(kind).isNotNull() & (F.col(kind) != "")).select(
            *group_cols, F.lit(kind).alias("kind"), F.col(kind).alias("value"), F.lit(0).cast("long").alias("size")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    schema = ", ".join(f"`{c}` string" for c in group_cols) + ", size long, md5 string, crc32c string"
    return (rows.repartition(*group_cols).sortWithinPartitions(*group_cols, "kind", "value")
            .mapInPandas(_fold_children(list(group_cols)), schema))


EMPTY_MD5 = hashlib.md5(b"").hexdigest()
EMPTY_CRC32C = format(crc32c(b""), "x")
