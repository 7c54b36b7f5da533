"""File-tree jobs: roll-ups, listings, deletes, ids and snapshot file trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.functions.ids import parse_drs, predictable_file_id
from vlake.functions.paths import ancestors, full_path
from vlake.operators import filetree as ft
from vlake.operators.checks import invalid_refs, refs_exploded
from vlake.operators.live import Repository
from vlake.operators.preview import page_with_position
from vlake.operators.snapshot_store import SnapshotStore
from vlake.plans.snapshots import DRS_HOST, blood_samples
from vlake.session import stored
from vlake.sources.landing import file_requests
from vlake.sources.state import replace_tables
from vlake.sources.tables import read_table


def _entries(spark, root):
    return read_table(spark, root, "dir_entry")


def largest(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame: the value of ``col`` with the most rows (ties: smallest)."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).select(col))


def directory_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every directory's size and combined MD5 / CRC-32C from its children."""
    return ft.directory_rollup(_entries(spark, root))


def ancestor_directories(spark: SparkSession, root: str) -> DataFrame:
    """Every directory that must exist before requested files are placed."""
    reqs = file_requests(read_table(spark, root, "landing"))
    return ft.ancestor_dirs(reqs, "target_path")


LIST_DIR, LIST_DEPTH = "/sequencing", 2


def list_directory(spark: SparkSession, root: str) -> DataFrame:
    """Children and grandchildren of a folder in the largest dataset."""
    e = _entries(spark, root)
    e = e.join(largest(e, "dataset_id"), "dataset_id", "left_semi")
    return ft.list_directory(e, LIST_DIR, LIST_DEPTH).select("file_id", "full_path", "is_file_ref", "depth")


def delete_files(spark: SparkSession, root: str) -> DataFrame:
    """Entries removed when the files of the largest load are deleted."""
    e = _entries(spark, root)
    files = e.where(F.col("is_file_ref"))
    tag = largest(files, "load_tag")
    ids = files.join(tag, "load_tag", "left_semi").select("file_id")
    return ft.delete_files(e, ids)


def file_entry_join(spark: SparkSession, root: str) -> DataFrame:
    """File entries joined with their metadata; ``meta_found`` flags a match."""
    e = _entries(spark, root).where(F.col("is_file_ref"))
    meta = read_table(spark, root, "file_meta").select(
        "file_id", "mime_type", "gspath", "size", "checksum_md5").withColumn("meta_found", F.lit(True))
    return (e.select("file_id", "dataset_id", full_path().alias("full_path"))
            .join(meta, "file_id", "left")
            .withColumn("meta_found", F.coalesce("meta_found", F.lit(False))))


def check_file_metadata(joined: DataFrame) -> None:
    """Every file entry must have exactly one metadata row."""
    bad = joined.where(~F.col("meta_found")).select("file_id").limit(20).collect()
    if bad:
        raise ValueError(f"file entries without metadata: {[r[0] for r in bad]}")


PAGE_OFFSET, PAGE_LIMIT = 100, 50


def file_listing_page(spark: SparkSession, root: str) -> DataFrame:
    """Files 101-150 of the largest dataset, ordered by full path."""
    e = _entries(spark, root)
    files = (e.join(largest(e, "dataset_id"), "dataset_id", "left_semi").where(F.col("is_file_ref"))
             .select("file_id", full_path().alias("full_path"), "size", "checksum_md5"))
    page = page_with_position(files, [F.col("full_path").asc(), F.col("file_id").asc()],
                              PAGE_OFFSET, PAGE_LIMIT)
    return page.select("position", "file_id", "full_path", "size", "checksum_md5")


def files_missing_md5(spark: SparkSession, root: str) -> DataFrame:
    """Files whose stored md5 is null or empty (to back-fill)."""
    meta = read_table(spark, root, "file_meta")
    return meta.where(F.col("checksum_md5").isNull() | (F.col("checksum_md5") == "")).select(
        "file_id", "gspath", "size")


def predictable_ids(entries: DataFrame, meta: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` for every file with an md5: new = name-based id."""
    files = entries.where(F.col("is_file_ref")).select("file_id", full_path().alias("full_path"))
    m = meta.where(F.col("checksum_md5").isNotNull() & (F.col("checksum_md5") != "")).select(
        "file_id", "checksum_md5", "size")
    return m.join(files, "file_id").select(
        F.col("file_id").alias("old_id"),
        predictable_file_id(F.col("full_path"), F.col("checksum_md5"), F.col("size")).alias("new_id"))


def predictable_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """Files whose name-based id differs from their current id."""
    ids = predictable_ids(_entries(spark, root), read_table(spark, root, "file_meta"))
    return ids.where(F.col("old_id") != F.col("new_id"))


def id_map(spark: SparkSession, root: str) -> DataFrame:
    """Old -> new file id for every file with metadata and an entry (unchanged when no md5)."""
    e = _entries(spark, root).where(F.col("is_file_ref")).select("file_id")
    meta = read_table(spark, root, "file_meta").join(e, "file_id", "left_semi")
    new = predictable_ids(_entries(spark, root), meta)
    return (meta.select(F.col("file_id").alias("old_id")).join(new, "old_id", "left")
            .select("old_id", F.coalesce("new_id", "old_id").alias("new_id")))


def remap_refs(rows: DataFrame, mapping: DataFrame, scalar_col: str, array_col: str) -> DataFrame:
    """Rewrite file references through ``old_id -> new_id``.

    Scalar: unmapped -> null. Array: order kept, unmapped elements dropped.
    The array side is exploded with positions, joined and re-collected per
    row (a group is one row's array), then joined back so rows with empty
    results keep an empty array.
    """
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    scalar = (rows.join(m, rows[scalar_col] == m["_old"], "left")
              .drop(scalar_col, "_old").withColumnRenamed("_new", scalar_col))
    elems = (rows.select("row_id", F.posexplode(array_col).alias("_pos", "_old"))
             .join(m, "_old").groupBy("row_id")
             .agg(F.array_sort(F.collect_list(F.struct("_pos", "_new"))).alias("_s")))
    return (scalar.drop(array_col).join(elems, "row_id", "left")
            .withColumn(array_col, F.coalesce(F.transform("_s", lambda s: s["_new"]),
                                              F.array().cast("array<string>")))
            .drop("_s"))


def remap_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """Biosample rows with file references rewritten to name-based ids."""
    live = Repository(spark, root).live("biosample")
    rows = live.where(F.col("vcf_file_ref").isNotNull() | (F.size("index_file_refs") > 0)).select(
        "row_id", "sample_id", "vcf_file_ref", "index_file_refs")
    out = remap_refs(rows, id_map(spark, root), "vcf_file_ref", "index_file_refs")
    return out.select("row_id", "sample_id", "vcf_file_ref", "index_file_refs")


def parse_drs_ids(spark: SparkSession, root: str) -> DataFrame:
    """Parse object URIs of every accepted and rejected form built from file entries."""
    e = _entries(spark, root).where(F.col("is_file_ref"))
    f, s = F.col("file_id"), F.col("dataset_id")
    forms = F.array(
        F.concat(F.lit(f"drs://{DRS_HOST}/v1_"), s, F.lit("_"), f),
        F.concat(F.lit(f"drs://{DRS_HOST}/v2_"), f),
        F.concat(F.lit(f"drs://{DRS_HOST}:v2_"), f),
        F.concat(F.lit(f"drs://{DRS_HOST}/v3_"), f),
        F.concat(F.lit(f"http://{DRS_HOST}/v2_"), f))
    uris = e.select(F.explode(forms).alias("uri")).distinct()
    return parse_drs(uris, "uri").select("uri", "host", "version", "snapshot_id", "file_id", "valid")


def snapshot_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Referenced files of the blood-tissue snapshot plus their ancestor
    folders, re-rooted under ``/<dataset_id>``."""
    rows = blood_samples(Repository(spark, root))
    ids = refs_exploded(rows, ["vcf_file_ref"], ["index_file_refs"]).select(
        F.col("ref_id").alias("file_id")).distinct()
    files = (_entries(spark, root).where(F.col("is_file_ref")).join(ids, "file_id", "left_semi")
             .select("file_id", "dataset_id", full_path().alias("full_path")))
    file_rows = files.select(F.concat(F.lit("/"), "dataset_id", "full_path").alias("tree_path"),
                             F.lit(True).alias("is_file_ref"), "file_id")
    dirs = (files.select("dataset_id", F.explode(ancestors("full_path")).alias("d"))
            .where(F.col("d") != "/").distinct()
            .select(F.concat(F.lit("/"), "dataset_id", "d").alias("tree_path"),
                    F.lit(False).alias("is_file_ref"), F.lit(None).cast("string").alias("file_id")))
    return file_rows.unionByName(dirs)


def invalid_file_refs(spark: SparkSession, root: str) -> DataFrame:
    """References of live biosample rows not naming exactly one file entry."""
    live = Repository(spark, root).live("biosample")
    refs = refs_exploded(live, ["vcf_file_ref"], ["index_file_refs"])
    files = _entries(spark, root).where(F.col("is_file_ref")).select("file_id")
    return invalid_refs(refs, files).select("ref_id", "column_name").distinct()


def rewrite_file_ids(entries: DataFrame, meta: DataFrame, mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Directory entries and file metadata under new ids (``old_id -> new_id``);
    rows not in the mapping keep their id."""
    m = mapping.select(F.col("old_id").alias("file_id"), "new_id")

    def remap(df):
        cols = [F.coalesce("new_id", "file_id").alias("file_id")] + [c for c in df.columns if c != "file_id"]
        return df.join(m, "file_id", "left").select(*cols)
    return remap(entries), remap(meta)


def remove_files(spark: SparkSession, root: str, ids: DataFrame) -> None:
    """Take files out of the file tree, with directories left empty and the files' metadata, all at once."""
    ids = stored(ids.select("file_id").distinct(), "removed-files")
    entries, meta = _entries(spark, root), read_table(spark, root, "file_meta")
    gone = ft.delete_files(entries, ids).select("file_id")
    replace_tables(spark, root, {"dir_entry": entries.join(gone, "file_id", "left_anti"),
                                 "file_meta": meta.join(ids, "file_id", "left_anti")})


def delete_unused_files(spark: SparkSession, root: str, ids: DataFrame, store: SnapshotStore) -> DataFrame:
    """Delete those of the requested files that no snapshot uses.

    Returns each requested file that exists, the number of snapshots that use it, and
    whether it was deleted. Take no snapshots meanwhile.
    """
    files = _entries(spark, root).where("is_file_ref").join(ids, "file_id", "left_semi").select("file_id").distinct()
    uses = store.files().groupBy("file_id").agg(F.count_distinct("snapshot_id").alias("n"))
    report = stored(files.join(uses, "file_id", "left").select(
        "file_id", F.coalesce("n", F.lit(0)).alias("snapshot_count"), F.col("n").isNull().alias("deleted")), "file-deletions")
    remove_files(spark, root, report.where("deleted"))
    return report


def store_rollup(spark: SparkSession, root: str) -> None:
    """Write every directory's computed size and checksums on its entry."""
    entries = _entries(spark, root)
    names = ["size", "checksum_md5", "checksum_crc32c"]
    found = ft.directory_rollup(entries).select("file_id", *(F.col(c).alias(f"new_{c}") for c in names), F.lit(True).alias("found"))
    replace_tables(spark, root, {"dir_entry": entries.join(found, "file_id", "left").select(
        *(F.when(F.col("found"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in names else c for c in entries.columns))})


def store_predictable_ids(spark: SparkSession, root: str) -> None:
    """Give files their name-based ids, in directory entries and metadata at once."""
    mapping = stored(predictable_file_ids(spark, root), "file-ids")
    entries, meta = rewrite_file_ids(_entries(spark, root), read_table(spark, root, "file_meta"), mapping)
    replace_tables(spark, root, {"dir_entry": entries, "file_meta": meta})


def delete_file_results(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Per requested id: whether a file entry existed to delete (unknown ids
    report false instead of failing)."""
    files = entries.where(F.col("is_file_ref")).select("file_id").withColumn("deleted", F.lit(True))
    return ids.select("file_id").distinct().join(files, "file_id", "left").withColumn(
        "deleted", F.coalesce("deleted", F.lit(False)))
