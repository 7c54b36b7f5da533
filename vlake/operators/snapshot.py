"""Snapshot creation: root rows, validation, walk and stored membership.

A snapshot is a set of ``(table_name, row_id)``; its table views join the
**raw** tables with that set, so soft deletes after creation never change
what a snapshot shows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.operators.walk import membership, walk
from vlake.sources.state import Relationship


class SnapshotError(Exception):
    """The snapshot request cannot be satisfied (nothing is stored)."""


@dataclass
class Asset:
    name: str
    root_table: str
    root_column: str
    relationships: list = field(default_factory=list)
    strict: bool = False


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise SnapshotError(f"{what}: no rows")


def match_values(values: DataFrame, live_root: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split requested ``value`` strings into matched root rows and unmatched values.

    A value matches a row when it equals the root column as text.
    """
    keyed = live_root.withColumn("_v", F.col(column).cast("string"))
    vals = values.select(F.col("value").alias("_v")).distinct()
    matched = keyed.join(vals, "_v", "left_semi").drop("_v")
    unmatched = vals.join(keyed.select("_v"), "_v", "left_anti").withColumnRenamed("_v", "value")
    return matched, unmatched


def check_ids(ids: DataFrame, live_rows: DataFrame) -> tuple[int, int]:
    """(requested ids, ids without a live row) in one job."""
    req = ids.select("row_id").distinct()
    hit = live_rows.select("row_id").distinct().withColumn("_hit", F.lit(True))
    r = req.join(hit, "row_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNull()).alias("missing")).first()
    return int(r["n"]), int(r["missing"])


def count_values(values: DataFrame, live_root: DataFrame, column: str) -> tuple[int, int]:
    """(requested values, values matching no live root row) in one job."""
    vals = values.select(F.col("value").alias("_v")).distinct()
    keys = live_root.select(F.col(column).cast("string").alias("_v")).distinct().withColumn("_hit", F.lit(True))
    r = vals.join(keys, "_v", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNull()).alias("missing")).first()
    return int(r["n"]), int(r["missing"])


def build(live, asset: Asset, roots: DataFrame, materialize: bool = False) -> DataFrame:
    """Walk the asset from ``roots`` and return the ``(table_name, row_id)`` membership."""
    members = walk(live, asset.root_table, roots, asset.relationships, strict=asset.strict,
                   materialize=materialize)
    return membership(members)


def row_counts(members: DataFrame, tables) -> DataFrame:
    """Rows per table of a membership set, tables without rows included as 0."""
    spark = members.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    counts = members.groupBy("table_name").agg(F.count_distinct("row_id").alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def table_view(raw: DataFrame, members: DataFrame, table: str, columns=None) -> DataFrame:
    """A snapshot's view of one table: raw rows whose id is a member."""
    ids = members.where(F.col("table_name") == table).select("row_id")
    out = raw.join(ids, "row_id", "left_semi")
    return out if columns is None else out.select("row_id", *columns)


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def tables_with_duplicate_keys(views: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Names of exported tables holding a primary key more than once (an
    export refuses them)."""
    out = None
    for t, df in views.items():
        dup = (df.groupBy(keys[t]).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1)
               .select(F.lit(t).alias("table_name")))
        out = dup if out is None else out.unionByName(dup)
    return out


def asset_for_request(root_table: str, root_column: str, requested: list[str], dictionary: str,
                      relationships: list[Relationship]) -> Asset:
    """The asset of an access request: the requested tables and the dictionary rows that they name.

    Follows, in this order and only away from the root, the shortest chain of relationships
    from the root table to each requested one, then every relationship of a requested table
    with the dictionary. The root's own dictionary columns are not followed.
    """
    def turned(r: Relationship, start: str) -> Relationship:
        return r if r.from_table == start else Relationship(r.name, r.to_table, r.to_column, r.from_table, r.from_column)

    chains, queue = {root_table: []}, [root_table]
    for table in queue:
        for r in relationships:
            if table in (r.from_table, r.to_table) and dictionary not in (r.from_table, r.to_table):
                step = turned(r, table)
                if step.to_table not in chains:
                    chains[step.to_table] = [*chains[table], step]
                    queue.append(step.to_table)
    lost = [t for t in requested if t not in chains]
    if lost:
        raise SnapshotError(f"no relationship leads from {root_table} to {lost}")
    steps = [s for t in requested for s in chains[t]]
    steps += [turned(r, t) for t in requested for r in relationships if {r.from_table, r.to_table} == {t, dictionary}]
    return Asset("request", root_table, root_column, list(dict.fromkeys(steps)), strict=True)
