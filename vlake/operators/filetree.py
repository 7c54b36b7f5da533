"""Operators of the virtual file tree (directory entries and file metadata).

Entries carry ``dataset_id``, ``path`` (parent directory) and ``name``; paths
compare within a dataset. Files are ``is_file_ref = true`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.functions.checksums import EMPTY_CRC32C, EMPTY_MD5, fold_children
from vlake.functions.paths import ancestors, depth, full_path
from vlake.session import checkpoint_dir


def with_full_path(entries: DataFrame) -> DataFrame:
    return entries.withColumn("full_path", full_path("path", "name"))


def ancestor_dirs(paths: DataFrame, path_col: str = "target_path", keep=()) -> DataFrame:
    """Distinct ancestor directories (``dir_path``) of the given paths."""
    return paths.select(*keep, F.explode(ancestors(F.col(path_col))).alias("dir_path")).distinct()


def directory_rollup(entries: DataFrame, materialize: bool = True) -> DataFrame:
    """Size, MD5 and CRC-32C of every directory, bottom-up from its children.

    Works level by level from the deepest directories up (the loop is bounded
    by the tree depth, read with one small aggregate). A level's children are
    the files one level below plus the directories computed in the previous
    step; ``fold_children`` sums their sizes and folds their sorted checksums
    in one shuffle. Each level's result is checkpointed, so the next level
    reads it instead of recomputing the chain.
    """
    e = with_full_path(entries).select(
        "dataset_id", "file_id", "is_file_ref", "path", "full_path", "size",
        "checksum_md5", "checksum_crc32c").withColumn("level", depth("full_path"))
    dirs = e.where(~F.col("is_file_ref"))
    files = e.where(F.col("is_file_ref")).select(
        "dataset_id", "path", "level", "size", F.lower("checksum_md5").alias("md5"),
        F.lower("checksum_crc32c").alias("crc32c"))
    max_level = dirs.agg(F.max("level")).first()[0]
    if max_level is None:
        return e.sparkSession.createDataFrame(
            [], "dataset_id string, file_id string, full_path string, size bigint, "
                "checksum_md5 string, checksum_crc32c string")
    if materialize:
        checkpoint_dir(entries.sparkSession)
    done, below = [], None
    for level in range(max_level, 0, -1):
        kids = files.where(F.col("level") == level + 1).drop("level")
        if below is not None:
            kids = kids.unionByName(below)
        folded = fold_children(kids, ["dataset_id", "path"]).withColumnRenamed("path", "full_path")
        res = (dirs.where(F.col("level") == level).join(folded, ["dataset_id", "full_path"], "left")
               .select("dataset_id", "file_id", "full_path", "path",
                       F.coalesce(folded["size"], F.lit(0)).cast("bigint").alias("size"),
                       F.coalesce("md5", F.lit(EMPTY_MD5)).alias("checksum_md5"),
                       F.coalesce("crc32c", F.lit(EMPTY_CRC32C)).alias("checksum_crc32c")))
        if materialize:
            res = res.checkpoint()
        done.append(res)
        below = res.select("dataset_id", "path", "size", F.col("checksum_md5").alias("md5"),
                           F.col("checksum_crc32c").alias("crc32c"))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("dataset_id", "file_id", "full_path", "size", "checksum_md5", "checksum_crc32c")


def list_directory(entries: DataFrame, directory: str, max_depth: int) -> DataFrame:
    """Entries below ``directory`` down to ``max_depth`` levels (-1: whole subtree, 0: none)."""
    e = with_full_path(entries)
    prefix = directory.rstrip("/") + "/"
    rest = F.substring(F.col("full_path"), len(prefix) + 1, 1 << 30)
    d = (F.length(rest) - F.length(F.regexp_replace(rest, "/", "")) + 1).cast("int")
    out = e.where(F.col("full_path").startswith(prefix) & (F.length(rest) > 0)).withColumn("depth", d)
    if max_depth >= 0:
        out = out.where(F.col("depth") <= max_depth)
    return out


def delete_files(entries: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Entries removed when the given files go: the files themselves, then
    every ancestor directory left with no child, upwards.

    A directory survives exactly when it is an ancestor of some surviving
    entry, so instead of walking upwards one level at a time the survivors'
    ancestor set is computed once and anti-joined.
    """
    e = with_full_path(entries)
    gone = e.join(deleted_ids.select("file_id"), "file_id", "left_semi").where(F.col("is_file_ref"))
    rest = e.join(gone.select("file_id"), "file_id", "left_anti")
    # Ancestors of deleted files are candidates for removal.
    cand = gone.select("dataset_id", F.explode(ancestors("full_path")).alias("full_path")).distinct()
    # Entries that are neither deleted files nor candidate directories surely
    # stay; a candidate stays exactly when one of them lies somewhere below it.
    sure = rest.join(cand, ["dataset_id", "full_path"], "left_anti")
    kept = sure.select("dataset_id", F.explode(ancestors("full_path")).alias("full_path")).distinct()
    empty_dirs = (e.where(~F.col("is_file_ref"))
                  .join(cand, ["dataset_id", "full_path"], "left_semi")
                  .join(kept, ["dataset_id", "full_path"], "left_anti"))
    return gone.unionByName(empty_dirs).select("file_id", "full_path", "is_file_ref")


def lookup(entries: DataFrame, full_path_value: str | None = None, file_id: str | None = None) -> DataFrame:
    """Entries by full path or by id."""
    e = with_full_path(entries)
    if file_id is not None:
        return e.where(F.col("file_id") == file_id)
    return e.where(F.col("full_path") == full_path_value)


def resolve_aliases(ids: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map external object ids (``ids.object_id``) through an alias table
    (``alias_id -> file_id``, one target per alias); unknown ids map to themselves."""
    a = aliases.select(F.col("alias_id").alias("object_id"), F.col("file_id").alias("_target"))
    return ids.join(a, "object_id", "left").withColumn(
        "file_id", F.coalesce("_target", "object_id")).drop("_target")


def file_paths(files: DataFrame) -> DataFrame:
    """``(file_id, gspath)`` of file metadata, the mapping an export resolves through."""
    return files.select("file_id", "gspath")
