"""Transaction jobs: status, listing, commit check, rollback, compaction, journal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vlake.operators import transactions as tx
from vlake.operators.live import Repository, rolled_back_ids
from vlake.operators.preview import page_with_position
from vlake.session import scratch_path, stored
from vlake.sources.state import append_tables, branch, has_table, replace_tables
from vlake.sources.tables import DATASET_TABLES, PRIMARY_KEYS, read_table


def transaction_status(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every transaction in the log."""
    return tx.transaction_status(read_table(spark, root, "txlog"))


TX_OFFSET, TX_LIMIT = 20, 10


def transactions_page(spark: SparkSession, root: str) -> DataFrame:
    """Transactions 21-30, newest first."""
    st = tx.transaction_status(read_table(spark, root, "txlog"))
    page = page_with_position(st, [F.col("created_at").desc(), F.col("transaction_id").asc()],
                              TX_OFFSET, TX_LIMIT)
    return page.select("position", "transaction_id", "status", "created_at", "created_by")


def _keyed(frames: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col(PRIMARY_KEYS[t]).cast("string").alias("key"),
                  "row_id", "transaction_id") for t, df in frames.items()])


def transaction_commit_check(spark: SparkSession, root: str) -> DataFrame:
    """Per open transaction: rows conflicting with later commits, and whether it may commit."""
    repo = Repository(spark, root)
    raw = _keyed({t: repo.table(t) for t in DATASET_TABLES})
    live = _keyed({t: repo.live(t) for t in DATASET_TABLES})
    return tx.commit_conflicts(repo.txlog, raw, live)


def transaction_rollback(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and tombstones to remove for rolled-back transactions."""
    repo = Repository(spark, root)
    return tx.rollback_items(repo.txlog, {t: repo.table(t) for t in DATASET_TABLES}, repo.tombstone)


def compact_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and tombstones kept by compaction."""
    repo = Repository(spark, root)
    return tx.compaction_items(repo.txlog, {t: repo.table(t) for t in DATASET_TABLES}, repo.tombstone)


def compact(spark: SparkSession, root: str, snapshot_rows: DataFrame | None = None) -> None:
    """Rewrite the dataset tables, their row metadata and the tombstones without what no reader can see.

    Readers switch to all rewritten tables at once; other tables stay as they are. Rows of
    snapshots (``table_name, row_id``) are kept.
    """
    repo = Repository(spark, root)
    raws = {t: repo.table(t) for t in DATASET_TABLES}
    items = stored(tx.compaction_items(repo.txlog, raws, repo.tombstone, snapshot_rows), "compaction-items")
    rewrite_tables(spark, root, items.where("kind = 'row'"), items.where("kind = 'tombstone'"))


def remove_rolled_back(spark: SparkSession, root: str) -> None:
    """Physically remove the rows, row metadata and tombstones of rolled-back transactions."""
    repo = Repository(spark, root)
    gone = stored(tx.rollback_items(repo.txlog, {t: repo.table(t) for t in DATASET_TABLES}, repo.tombstone), "rollback-items")
    keys = ["table_name", "row_id"]
    rows = _union({t: repo.table(t).select("row_id") for t in DATASET_TABLES}).join(gone.where("kind = 'row'"), keys, "left_anti")
    left = repo.tombstone.select(*keys, "transaction_id").distinct()
    rewrite_tables(spark, root, rows, left.join(rolled_back_ids(repo.txlog), "transaction_id", "left_anti"))


def _union(frames: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("table_name"), "*") for t, df in frames.items()])


def rewrite_tables(spark: SparkSession, root: str, rows: DataFrame, tombstones: DataFrame) -> None:
    """Keep only the given rows (``table_name, row_id``) and tombstones (also ``transaction_id``, which may be null)."""
    repo, new = Repository(spark, root), {}
    for t in DATASET_TABLES:
        keep = rows.where(F.col("table_name") == t).select("row_id")
        for name in (t, f"{t}_row_meta"):
            if has_table(spark, root, name):
                new[name] = repo.table(name).join(keep, "row_id", "left_semi")
    kept, keys = tombstones.alias("kept"), ["table_name", "row_id", "transaction_id"]
    same = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"kept.{k}")) for k in keys])
    new["tombstone"] = repo.tombstone.dropDuplicates(keys).alias("t").join(kept, same, "left_semi")
    replace_tables(spark, root, new)


def journal_entries(txlog: DataFrame) -> DataFrame:
    """Journal entries derived from the transaction log, one per state change.

    The mutation is a JSON object of the change's non-null attributes, its
    flight id included, so entries of failed jobs can be found by flight id.
    """
    mutation = F.to_json(F.map_filter(F.create_map(
        F.lit("STATUS"), F.col("status"), F.lit("FLIGHT_ID"), F.col("lock"),
        F.lit("DESCRIPTION"), F.col("description")), lambda k, v: v.isNotNull()))
    return txlog.dropDuplicates().select(
        F.lit("transaction").alias("resource_type"),
        F.col("transaction_id").alias("resource_key"),
        F.when(F.col("status") == "active", "CREATE").otherwise("UPDATE").alias("entry_type"),
        F.coalesce("terminated_by", "created_by").alias("user_email"),
        mutation.alias("mutation"),
        F.col("description").alias("note"),
        F.coalesce("terminated_at", "created_at").alias("entry_timestamp"))


def remove_failed_jobs(journal: DataFrame, failed_flights: DataFrame, failed_transactions: DataFrame) -> DataFrame:
    """Drop entries whose mutation names a flight of a failed job, and those of its
    transaction (the entry of the rollback itself names no flight)."""
    journal = journal.join(failed_transactions.select(F.col("transaction_id").alias("resource_key")), "resource_key",
                           "left_anti").select(journal.columns)
    fid = F.get_json_object("mutation", "$.FLIGHT_ID")
    return journal.withColumn("_fid", fid).join(
        failed_flights.select(F.col("flight_id").alias("_fid")), "_fid", "left_anti").drop("_fid")


def journal_history(spark: SparkSession, root: str) -> DataFrame:
    """Journal of transaction changes without failed jobs, numbered newest
    first within each resource (the position a paged listing uses)."""
    txlog = read_table(spark, root, "txlog")
    failed = (txlog.join(rolled_back_ids(txlog), "transaction_id", "left_semi")
              .where(F.col("lock").isNotNull()).select(F.col("lock").alias("flight_id")).distinct())
    j = remove_failed_jobs(journal_entries(txlog), failed, rolled_back_ids(txlog))
    w = Window.partitionBy("resource_type", "resource_key").orderBy(
        F.col("entry_timestamp").desc(), F.col("entry_type").asc())
    return j.withColumn("position", F.row_number().over(w).cast("bigint"))


def deletion_entries(tombstone: DataFrame) -> DataFrame:
    """Journal entries of deletion jobs: one for each table that a transaction deleted rows of."""
    jobs = tombstone.where("transaction_id is not null").groupBy("table_name", "transaction_id").agg(
        F.max("deleted_at").alias("at"), F.max_by("deleted_by", "deleted_at").alias("by"), F.count_distinct("row_id").alias("n"))
    mutation = F.to_json(F.struct(F.col("transaction_id").alias("TRANSACTION"), F.col("n").alias("ROWS_DELETED")))
    return jobs.select(F.lit("table").alias("resource_type"), F.col("table_name").alias("resource_key"), F.lit("DELETE").alias("entry_type"),
                       F.col("by").alias("user_email"), mutation.alias("mutation"), F.lit(None).cast("string").alias("note"), F.col("at").alias("entry_timestamp"))


def read_journal(spark: SparkSession, root: str, resource_type: str, resource_key: str, offset: int, limit: int) -> DataFrame:
    """One page of a resource's stored journal, newest first, without entries of rolled-back transactions."""
    own = read_table(spark, root, "journal").where((F.col("resource_type") == resource_type) & (F.col("resource_key") == resource_key))
    own = own.withColumn("transaction_id", F.get_json_object("mutation", "$.TRANSACTION"))
    kept = own.join(rolled_back_ids(read_table(spark, root, "txlog")), "transaction_id", "left_anti")
    return kept.orderBy(F.col("entry_timestamp").desc(), "transaction_id", "mutation").offset(offset).limit(limit)


JOURNAL_OFFSET, JOURNAL_LIMIT = 5, 10


def journal_page(spark: SparkSession, root: str) -> DataFrame:
    """Deletion jobs 6 to 15 of the condition table, newest first, from a journal that is stored first."""
    target = scratch_path(spark, "journal")
    branch(spark, root, target, ["txlog"])
    append_tables(spark, target, {"journal": deletion_entries(read_table(spark, root, "tombstone"))})
    page = read_journal(spark, target, "table", "condition_occurrence", JOURNAL_OFFSET, JOURNAL_LIMIT)
    return page.select("transaction_id", "entry_timestamp", F.get_json_object("mutation", "$.ROWS_DELETED").cast("bigint").alias("rows_deleted"))


def commit_if_clean(spark: SparkSession, root: str, tx_id: str, user: str = "vlake") -> bool:
    """Explicit commit: refuse when rows of the transaction conflict with a
    later commit, otherwise append the committed log row."""
    from vlake.operators.dml import Writer
    check = transaction_commit_check(spark, root).where(F.col("transaction_id") == tx_id).first()
    if check is None or not check["can_commit"]:
        return False
    Writer(spark, root, user).commit(tx_id)
    return True
