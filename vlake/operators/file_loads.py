"""Placing loaded files in a dataset's file tree, where the first load of a path owns it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.functions.ids import uuid3_from_md5
from vlake.functions.paths import ancestors, full_path, name_of, parent


def place_files(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``outcome`` to distinct load results of one dataset: placed, existing or refused.

    A path that holds no file takes the earliest result (by load time, load tag, file id and
    checksum). Others are ``existing`` if their load placed the file there, else ``refused``.
    Each path is one group of an aggregate, so a path loaded very often is combined before it moves.
    """
    first = ["load_time", "load_tag", "file_id"]
    order = F.struct(*first, F.col("checksum_md5").isNull().alias("no_md5"), "checksum_md5",
                     *(c for c in results.columns if c not in (*first, "checksum_md5", "target_path")))
    held = entries.where("is_file_ref").groupBy(full_path().alias("target_path")).agg(F.min("load_tag").alias("held_by"), F.lit(True).alias("held"))
    owners = results.groupBy("target_path").agg(F.min(order).alias("first")).join(held, "target_path", "left")
    owner = F.when(F.col("held"), F.col("held_by")).otherwise(F.col("first.load_tag"))
    outcome = (F.when(F.col("held").isNull() & order.eqNullSafe(F.col("first")), "placed")
               .when(F.col("load_tag") == owner, "existing").otherwise("refused"))
    return results.join(owners, "target_path").withColumn("outcome", outcome).select(*results.columns, "outcome")


def new_entries(placed: DataFrame, entries: DataFrame, dataset_id: str) -> DataFrame:
    """Directory entries of placed files and of all missing directories above them.

    A directory's id follows from its dataset and path.
    """
    at = lambda path: [parent(path).alias("path"), name_of(path).alias("name")]
    files = placed.select("file_id", F.lit(True).alias("is_file_ref"), *at("target_path"), "load_tag", "checksum_crc32c", "checksum_md5")
    above = placed.select(F.explode(ancestors("target_path")).alias("dir")).where("dir <> '/'").distinct()
    missing = above.join(entries.where("not is_file_ref").select(full_path().alias("dir")), "dir", "left_anti")
    dir_id = uuid3_from_md5(F.md5(F.concat(F.lit(f"{dataset_id}:"), "dir")))
    dirs = missing.select(dir_id.alias("file_id"), F.lit(False).alias("is_file_ref"), *at("dir"))
    return files.unionByName(dirs, allowMissingColumns=True).select("*", F.lit(dataset_id).alias("dataset_id"), F.lit(None).cast("bigint").alias("size"))


def new_metadata(placed: DataFrame) -> DataFrame:
    """Metadata of placed files, as far as a load knows it."""
    return placed.select("file_id", "load_tag", "checksum_crc32c", "checksum_md5", F.col("load_time").alias("file_created_date"),
                         F.col("source_name").alias("gspath"), F.lit(False).alias("user_specified_md5"))
