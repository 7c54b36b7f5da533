"""File loads and object descriptors: bulk file load, combined ingest and
descriptor merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.functions.ids import uuid3_from_md5
from vlake.functions.paths import full_path
from vlake.operators import ingest as ig
from vlake.plans.ingest import BIOSAMPLE_COLUMNS, with_empty_arrays, file_ids
from vlake.plans.loads import LINE, resolved_rows, validate_file_requests
from vlake.sources.landing import BIOSAMPLE, file_requests, parse_lines
from vlake.sources.tables import read_table

# Failed files a bulk load tolerates (-1: no limit).
MAX_FAILED_FILES = 0


def planned_file_loads(spark: SparkSession, root: str, max_failed: int = MAX_FAILED_FILES) -> DataFrame:
    """What a bulk load of the landed file requests does, one row per
    ``(request_id, target_path)``: the file id it ends with, its state and
    error, and whether the request stays within its failure budget.

    Requests failing validation load nothing (every file 'not_tried'). A
    path already holding a file of the same load keeps that file's id; a
    path held by another load fails. New files get a name-based id from
    the target path and load tag, so a retried load assigns the same ids.
    """
    reqs = file_requests(read_table(spark, root, "landing"))
    valid = validate_file_requests(spark, root).select("request_id", "valid")
    per = reqs.groupBy("request_id", "target_path").agg(
        F.min_by(F.struct("load_tag", "source_path", "md5", "mime_type", "description"),
                 F.struct("file_name", "line_no")).alias("r"))
    entries = (read_table(spark, root, "dir_entry").where(F.col("is_file_ref"))
               .select(full_path().alias("target_path"), F.col("load_tag").alias("e_tag"),
                       F.col("file_id").alias("e_id")))
    j = per.join(valid, "request_id").join(entries, "target_path", "left")
    same = F.col("e_id").isNotNull() & (F.col("r.load_tag").isNull() | (F.col("e_tag") == F.col("r.load_tag")))
    new_id = uuid3_from_md5(F.md5(F.concat_ws("#", F.col("target_path"), F.coalesce("r.load_tag", F.lit("")))))
    state = (F.when(~F.col("valid"), "not_tried").when(F.col("e_id").isNull() | same, "succeeded")
             .otherwise("failed"))
    out = j.select(
        "request_id", F.col("r.load_tag").alias("load_tag"), F.col("r.source_path").alias("source_name"),
        "target_path", state.alias("state"),
        F.when(state == "succeeded", F.coalesce(F.when(same, F.col("e_id")), new_id)).alias("file_id"),
        F.when(state == "succeeded", F.col("r.md5")).alias("checksum_md5"),
        F.when(state == "failed", F.lit("target path is held by another load"))
        .when(state == "not_tried", F.lit("request failed validation")).alias("error"),
        F.col("r.mime_type").alias("mime_type"), F.col("r.description").alias("description"))
    budget = out.groupBy("request_id").agg(F.count_if(F.col("state") == "failed").alias("_failed"))
    ok = F.lit(True) if max_failed < 0 else F.col("_failed") <= max_failed
    return out.join(budget, "request_id").withColumn("within_budget", ok).drop("_failed")


def bulk_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Load results of the landed bulk file requests (load-history rows plus
    the request id and budget flag)."""
    return planned_file_loads(spark, root)


def ingest_combined_files(spark: SparkSession, root: str) -> DataFrame:
    """Biosample rows appended by requests that hold file requests, with the ids of the loaded files.

    A row with a file that did not load is left out; its request still counts. A malformed
    line, a value that does not fit, a missing required value or an unknown file id rejects
    the whole request.
    """
    rows = resolved_rows(spark, root)
    lines = read_table(spark, root, "landing").where("strategy = 'append' and target_table = 'biosample' and format = 'json'").dropDuplicates(LINE)
    parsed = parse_lines(lines.join(rows.where("has_requests"), "request_id", "left_semi"), BIOSAMPLE)
    bad = ~F.col("_object") | F.col("_misfit") | F.col("sample_id").isNull() | F.col("date_collected").isNull()
    failing = ig.failing_requests(parsed, bad)
    filled = parsed.drop("vcf_file_ref", "index_file_refs").join(rows.where("loaded").select(*LINE, "vcf_file_ref", "index_file_refs"), LINE)
    known = file_ids(spark, root).unionByName(
        read_table(spark, root, "load_history").where("state = 'succeeded' and file_id is not null").select("file_id")).distinct()
    unknown = ig.unknown_refs(filled, known, ["vcf_file_ref"], ["index_file_refs"])
    return with_empty_arrays(ig.drop_requests(filled, failing, unknown)).select("request_id", *BIOSAMPLE_COLUMNS)


def object_descriptor_merge(spark: SparkSession, root: str) -> DataFrame:
    """One descriptor per object id from the descriptors found for it (its
    directory entries and its metadata record).

    Scalars must agree across descriptors (name, size, mime type, and one
    value per checksum type), created time is the earliest, and a file may
    not also appear as a directory. Objects whose descriptors disagree are
    kept with ``conflict`` set and the reasons listed.
    """
    e = read_table(spark, root, "dir_entry").select(
        "file_id", F.col("name"), "size", "checksum_md5", "checksum_crc32c",
        F.when(F.col("is_file_ref"), "file").otherwise("directory").alias("kind"),
        F.lit(None).cast("string").alias("mime_type"), F.lit(None).cast("timestamp").alias("created"),
        F.lit("directory entry").alias("source"))
    m = read_table(spark, root, "file_meta").select(
        "file_id", F.regexp_extract("gspath", r"([^/]*)$", 1).alias("name"), "size", "checksum_md5",
        "checksum_crc32c", F.lit("file").alias("kind"), "mime_type",
        F.col("file_created_date").alias("created"), F.lit("file metadata").alias("source"))
    d = e.unionByName(m).withColumn("checksum_md5", F.when(F.col("checksum_md5") != "", F.lower("checksum_md5")))
    d = d.withColumn("checksum_crc32c", F.when(F.col("checksum_crc32c") != "", F.lower("checksum_crc32c")))
    g = d.groupBy(F.col("file_id").alias("object_id")).agg(
        F.count(F.lit(1)).alias("descriptors"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        *(f(c).alias(f"_{name}_{c}") for c in ("name", "size", "mime_type", "kind", "checksum_md5", "checksum_crc32c")
          for name, f in (("least", F.min), ("most", F.max))),
        F.min("created").alias("created"))
    differs = lambda c, reason: F.when(F.col(f"_least_{c}") != F.col(f"_most_{c}"), F.lit(reason))
    reasons = F.filter(F.array(
        differs("name", "name"), differs("size", "size"), differs("mime_type", "mime_type"),
        differs("kind", "file and directory"), differs("checksum_md5", "md5"), differs("checksum_crc32c", "crc32c")),
        lambda x: x.isNotNull())
    return g.select("object_id", "descriptors", "sources", F.col("_least_name").alias("name"),
                    *(F.col(f"_most_{c}").alias(c) for c in ("size", "mime_type", "kind", "checksum_md5", "checksum_crc32c")),
                    "created",
                    (F.size(reasons) > 0).alias("conflict"), reasons.alias("conflicts"))
