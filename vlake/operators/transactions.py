"""Transaction log operators: current state, conflicts, rollback and compaction.

The log is append-only: a transaction has an ``active`` row when it starts and
one ``committed`` or ``rolled_back`` row when it ends. Its current state is an
aggregate over its rows; repeated rows change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vlake.operators.live import hidden_ids, rolled_back_ids, visible


def transaction_status(txlog: DataFrame) -> DataFrame:
    """One row per transaction: status, creation, termination and description."""
    ended = F.col("status").isin("committed", "rolled_back")
    w = Window.partitionBy("transaction_id")
    with_desc = (txlog.withColumn(
        "_dmax", F.max(F.when(F.col("description").isNotNull(), F.col("created_at"))).over(w))
        .withColumn("_tmax", F.max(F.when(ended, F.col("terminated_at"))).over(w)))
    agg = with_desc.groupBy("transaction_id").agg(
        F.max((F.col("status") == "committed").cast("int")).alias("_c"),
        F.max((F.col("status") == "rolled_back").cast("int")).alias("_r"),
        F.min(F.struct("created_at", "created_by")).alias("_cr"),
        F.max("_tmax").alias("terminated_at"),
        F.min(F.when(ended & (F.col("terminated_at") == F.col("_tmax")), F.col("terminated_by")))
        .alias("terminated_by"),
        F.min(F.when(F.col("description").isNotNull() & (F.col("created_at") == F.col("_dmax")),
                     F.col("description"))).alias("description"))
    status = F.when(F.col("_c") == 1, "committed").when(F.col("_r") == 1, "rolled_back").otherwise("active")
    return agg.select(
        "transaction_id", status.alias("status"),
        F.col("_cr.created_at").alias("created_at"), F.col("_cr.created_by").alias("created_by"),
        "terminated_at", "terminated_by",
        "description")


def commit_conflicts(txlog: DataFrame, raw_keyed: DataFrame, live_keyed: DataFrame) -> DataFrame:
    """Per open transaction: how many of its rows share a key with a live row
    written by a transaction that committed after it began.

    ``raw_keyed`` / ``live_keyed``: ``(table_name, key, row_id, transaction_id)``.
    """
    state = transaction_status(txlog)
    open_tx = state.where(F.col("status") == "active").select(
        "transaction_id", F.col("created_at").alias("start"))
    committed = (txlog.where(F.col("status") == "committed").groupBy("transaction_id")
                 .agg(F.max("terminated_at").alias("done")))
    later = live_keyed.join(committed, "transaction_id").select("table_name", "key", "done")
    mine = raw_keyed.join(open_tx, "transaction_id")
    hits = mine.join(later, (mine["table_name"] == later["table_name"]) & (mine["key"] == later["key"])
                     & (later["done"] > mine["start"]), "left_semi")
    counts = hits.groupBy("transaction_id").agg(F.count_distinct("table_name", "row_id").alias("conflicts"))
    return (open_tx.join(counts, "transaction_id", "left")
            .select("transaction_id", F.coalesce("conflicts", F.lit(0)).cast("bigint").alias("conflicts"))
            .withColumn("can_commit", F.col("conflicts") == 0))


def rollback_items(txlog: DataFrame, raws: dict[str, DataFrame], tombstone: DataFrame) -> DataFrame:
    """Raw rows and distinct tombstones written by rolled-back transactions."""
    rb = rolled_back_ids(txlog)
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit("row").alias("kind"), F.lit(t).alias("table_name"), "row_id", "transaction_id")
        for t, df in raws.items()])
    tombs = tombstone.select(F.lit("tombstone").alias("kind"), "table_name", "row_id",
                             "transaction_id").distinct()
    return rows.unionByName(tombs).join(rb, "transaction_id", "left_semi").select(
        "kind", "table_name", "row_id", "transaction_id")


def compaction_items(txlog: DataFrame, raws: dict[str, DataFrame], tombstone: DataFrame,
                     snapshot_rows: DataFrame | None = None) -> DataFrame:
    """What stays after compaction: raw rows any reader can still see (or a
    snapshot references) and tombstones that may still take effect later.

    Dropped: raw rows hidden by an effective tombstone or written by a
    rolled-back transaction; tombstones that are already effective, rolled
    back, or point at a dropped row.
    """
    hidden = hidden_ids(txlog)
    rb = rolled_back_ids(txlog)
    tomb = tombstone.select("table_name", "row_id", "transaction_id")
    effective = visible(tomb, hidden).select("table_name", "row_id").distinct()
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), "row_id", "transaction_id") for t, df in raws.items()])
    dropped = (rows.join(effective, ["table_name", "row_id"], "left_semi")
               .unionByName(rows.join(rb, "transaction_id", "left_semi")))
    if snapshot_rows is not None:
        dropped = dropped.join(snapshot_rows.select("table_name", "row_id"), ["table_name", "row_id"],
                               "left_anti")
    kept_rows = rows.join(dropped.select("table_name", "row_id"), ["table_name", "row_id"], "left_anti")
    kept_tombs = (tomb.distinct().join(hidden, "transaction_id", "left_semi")
                  .join(rb, "transaction_id", "left_anti")
                  .join(kept_rows.select("table_name", "row_id"), ["table_name", "row_id"], "left_semi"))
    return (kept_rows.select(F.lit("row").alias("kind"), "table_name", "row_id", "transaction_id")
            .unionByName(kept_tombs.select(F.lit("tombstone").alias("kind"), "table_name", "row_id",
                                           "transaction_id")))


def transaction_by_id(txlog: DataFrame, transaction_id: str) -> DataFrame:
    """The current state of one transaction; raises when it is unknown."""
    one = transaction_status(txlog.where(F.col("transaction_id") == transaction_id))
    if one.isEmpty():
        raise KeyError(f"transaction {transaction_id} not found")
    return one
