"""Stored snapshots: which rows each one holds, how many, and which files it uses.

Rows and files lie in one folder per snapshot, so adding or leaving out a snapshot touches
no other. An append-only log tells which snapshots exist: one row makes a snapshot visible
once all of it is written, one row takes it out of every later read. A deleted snapshot's
name cannot be used again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.operators.dml import now
from vlake.session import stored
from vlake.sources.state import read_or_empty

KEYS = ["snapshot_id", "creation"]
ROWS = "snapshot_id string, creation string, table_name string, row_id string"
FILES = "snapshot_id string, creation string, file_id string"
LOG = "snapshot_id string, creation string, state string, changed_at timestamp"


class SnapshotStore:
    """The snapshots kept under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/{name}", schema)

    def _log(self, ids: DataFrame, state: str) -> None:
        ids.select(*KEYS, F.lit(state).alias("state"), F.lit(now()).alias("changed_at")).write.mode("append").parquet(f"{self.folder}/log")

    def snapshots(self) -> DataFrame:
        """Snapshots that exist, with the creation whose rows count."""
        return self._read("log", LOG).groupBy(*KEYS).agg(F.bool_or(F.col("state") == "deleted").alias("gone")).where("not gone").select(*KEYS)

    def create(self, members: DataFrame, files: DataFrame) -> None:
        """Store snapshots: ``members`` (snapshot_id, table_name, row_id) and ``files`` (snapshot_id, file_id).

        A snapshot without rows is not stored. What a creation that stopped half way left behind never counts.
        """
        creation = F.lit(str(uuid.uuid4())).alias("creation")
        members = stored(members.select("snapshot_id", "table_name", "row_id").distinct(), "snapshot-rows")
        new = members.select("snapshot_id").distinct()
        taken = new.join(self._read("log", LOG), "snapshot_id", "left_semi").limit(20).collect()
        if taken:
            raise ValueError(f"snapshot names in use: {sorted(r[0] for r in taken)}")
        members.select("*", creation).write.mode("append").partitionBy("snapshot_id", "table_name").parquet(f"{self.folder}/rows")
        (files.select("snapshot_id", "file_id", creation).where("file_id is not null").distinct()
         .write.mode("append").partitionBy("snapshot_id").parquet(f"{self.folder}/files"))
        self._log(new.select("snapshot_id", creation), "created")

    def rows(self) -> DataFrame:
        """Rows of existing snapshots; a filter on the snapshot or table reads only its folder."""
        return self._read("rows", ROWS).join(self.snapshots(), KEYS, "left_semi").drop("creation")

    def files(self) -> DataFrame:
        """Pairs of an existing snapshot and a file that it uses."""
        return self._read("files", FILES).join(self.snapshots(), KEYS, "left_semi").drop("creation")

    def row_counts(self) -> DataFrame:
        return self.rows().groupBy("snapshot_id", "table_name").agg(F.count(F.lit(1)).alias("row_count"))

    def delete(self, snapshot_id: str) -> DataFrame:
        """Take out a snapshot. Returns the files it used, with the other snapshots that hold them (``held_by``)."""
        own = self.snapshots().where(F.col("snapshot_id") == snapshot_id).first()
        if own is None:
            raise KeyError(f"snapshot {snapshot_id} not found")
        own = self.spark.createDataFrame([tuple(own)], "snapshot_id string, creation string")
        self._log(own, "deleted")
        held = self._read("files", FILES).where(F.col("snapshot_id") == snapshot_id).join(own, KEYS, "left_semi").select("file_id")
        others = self.files().groupBy("file_id").agg(F.array_sort(F.collect_set("snapshot_id")).alias("held_by"))
        return held.join(others, "file_id", "left").select("file_id", F.coalesce("held_by", F.array().cast("array<string>")).alias("held_by"))
