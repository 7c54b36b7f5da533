"""Relationship walks that decide which rows a snapshot holds.

An asset names a root table and a list of relationships (``from.column ->
to.column``; either side may be an array column, flattened before the join).
Starting from root rows the walk follows each relationship touching the
current table once, depth first in list order, adding the related rows not yet
present, then continues from the table it reached. A self relationship thus
advances one hop; ``strict`` walks only from -> to.

Each edge is two equi-joins (distinct keys of the current members, semi-join
into the live target table) and an anti-join against rows already present;
row ids stay distributed throughout.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.sources.state import Relationship


def _is_array(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() == "array"


def _keys(df: DataFrame, col: str) -> DataFrame:
    k = F.explode(col) if _is_array(df, col) else F.col(col)
    return df.select(k.alias("_k")).where(F.col("_k").isNotNull()).distinct()


def related_rows(members: DataFrame, from_col: str, target: DataFrame, to_col: str) -> DataFrame:
    """Target rows whose ``to_col`` (or an element of it) equals a member's
    ``from_col`` (or an element of it)."""
    keys = _keys(members, from_col)
    if _is_array(target, to_col):
        hit = (target.select("row_id", F.explode(to_col).alias("_k"))
               .join(keys, "_k", "left_semi").select("row_id").distinct())
        return target.join(hit, "row_id", "left_semi")
    return target.join(keys.withColumnRenamed("_k", to_col), to_col, "left_semi")


def walk(live: Callable[[str], DataFrame], root_table: str, roots: DataFrame,
         relationships: list[Relationship], strict: bool = False,
         materialize: bool = False) -> dict[str, DataFrame]:
    """Rows of every table reached from ``roots`` (rows of ``root_table``).

    ``live`` returns the live rows of a table. With ``materialize`` each
    table's members are checkpointed after every edge, as a snapshot build
    does, so later edges read stored ids instead of re-deriving the chain.
    """
    members: dict[str, DataFrame] = {root_table: roots}
    used: set[str] = set()
    cache: dict[str, DataFrame] = {}

    def live_of(t):
        if t not in cache:
            cache[t] = live(t)
        return cache[t]

    def add(table: str, rows: DataFrame) -> None:
        if table in members:
            rows = members[table].unionByName(rows.join(members[table].select("row_id"), "row_id", "left_anti"))
        if materialize:
            rows = rows.checkpoint()
        members[table] = rows

    def visit(table: str) -> None:
        for rel in relationships:
            if rel.name in used:
                continue
            if rel.from_table == table:
                used.add(rel.name)
                add(rel.to_table, related_rows(members[table], rel.from_column,
                                               live_of(rel.to_table), rel.to_column))
                visit(rel.to_table)
            elif rel.to_table == table and not strict:
                used.add(rel.name)
                add(rel.from_table, related_rows(members[table], rel.to_column,
                                                 live_of(rel.from_table), rel.from_column))
                visit(rel.from_table)

    visit(root_table)
    return members


def membership(members: dict[str, DataFrame], tables=None) -> DataFrame:
    """``(table_name, row_id)`` of all members, one union."""
    out = None
    for t, df in members.items():
        if tables is not None and t not in tables:
            continue
        part = df.select(F.lit(t).alias("table_name"), "row_id")
        out = part if out is None else out.unionByName(part)
    return out
