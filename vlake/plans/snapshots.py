"""Snapshot jobs: the five creation modes, row counts, file ids and export.

The dataset's sample-centric asset is rooted at ``biosample.sample_id`` and
follows: sample -> the sample it was derived from (one hop), sample ->
its persons (array column), person -> condition rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.functions.ids import drs_uri, drs_uris
from vlake.operators import cohort as ch
from vlake.operators import snapshot as sn
from vlake.operators.checks import refs_exploded
from vlake.operators.live import Repository, committed_ids
from vlake.operators.snapshot_store import SnapshotStore
from vlake.session import scratch_path, stored
from vlake.sources.state import Relationship
from vlake.sources.tables import DATASET_TABLES

SAMPLE_CENTRIC = sn.Asset(
    name="sample_centric", root_table="biosample", root_column="sample_id",
    relationships=[
        Relationship("derived_from", "biosample", "derived_from", "biosample", "sample_id"),
        Relationship("sample_persons", "biosample", "person_ids", "person", "person_id"),
        Relationship("person_conditions", "person", "person_id", "condition_occurrence", "person_id"),
    ])

MEMBERSHIP = "table_name string, row_id string"

# Root query of the query-mode snapshot: samples of blood tissue.
BLOOD_QUERY = "select row_id from biosample where lower(trim(tissue)) = 'blood'"


def register_live_views(repo: Repository, tables=DATASET_TABLES) -> None:
    """Expose each table's live view under its own name for user SQL."""
    for t in tables:
        repo.live(t).createOrReplaceTempView(t)


def roots_from_query(repo: Repository, asset: sn.Asset, sql: str, args=None) -> DataFrame:
    """Root rows selected by a user query; every id must be a live root row."""
    register_live_views(repo)
    selected = repo.spark.sql(sql, args=args)
    if "row_id" not in selected.columns:
        raise sn.SnapshotError("the query must select row_id of the root table")
    live_root = repo.live(asset.root_table)
    ids = selected.select("row_id")
    n, missing = sn.check_ids(ids, live_root)
    if missing:
        raise sn.SnapshotError(f"{missing} selected row ids missing from the live root table")
    if n == 0:
        raise sn.SnapshotError("query selected no rows")
    return live_root.join(ids, "row_id", "left_semi")


def _or_empty(spark, fn, schema=MEMBERSHIP):
    try:
        return fn()
    except sn.SnapshotError:
        return sn.empty_like(spark, schema)


def snapshot_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Membership of a snapshot rooted at the rows a user query selects."""
    def run():
        repo = Repository(spark, root)
        roots = roots_from_query(repo, SAMPLE_CENTRIC, BLOOD_QUERY)
        return sn.build(repo.live, SAMPLE_CENTRIC, roots)
    return _or_empty(spark, run)


def blood_samples(repo: Repository) -> DataFrame:
    """Biosample members of the blood-tissue snapshot (roots plus one derived hop)."""
    live = repo.live("biosample")
    roots = live.where(F.lower(F.trim("tissue")) == "blood")
    rel = SAMPLE_CENTRIC.relationships[0]
    from vlake.operators.walk import related_rows
    hop = related_rows(roots, rel.from_column, live, rel.to_column)
    return roots.unionByName(hop.join(roots.select("row_id"), "row_id", "left_anti"))


# Minimum quality score of the samples whose ids are requested by value.
VALUE_MIN_QUALITY = 42


def snapshot_by_asset_values(spark: SparkSession, root: str) -> DataFrame:
    """Membership of a snapshot from root-column values (all must match)."""
    def run():
        repo = Repository(spark, root)
        live_root = repo.live("biosample")
        values = (live_root.where(F.col("quality_score") >= VALUE_MIN_QUALITY)
                  .select(F.col("sample_id").cast("string").alias("value")).distinct())
        matched, unmatched = sn.match_values(values, live_root, SAMPLE_CENTRIC.root_column)
        n, missing = sn.count_values(values, live_root, SAMPLE_CENTRIC.root_column)
        if n == 0 or missing:
            raise sn.SnapshotError("no values, or values without a live root row")
        return sn.build(repo.live, SAMPLE_CENTRIC, matched)
    return _or_empty(spark, run)


def snapshot_by_full_view(spark: SparkSession, root: str) -> DataFrame:
    """Membership of a snapshot of every live row; empty datasets fail."""
    def run():
        members = Repository(spark, root).live_row_ids()
        sn.require_rows(members, "dataset has no live rows")
        return members
    return _or_empty(spark, run)


ROW_ID_COLUMNS = ["condition_occurrence_id", "person_id", "condition_start_date"]


def snapshot_by_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """View of a snapshot from explicit condition row ids and a column subset."""
    schema = ("row_id string, condition_occurrence_id bigint, person_id bigint, "
              "condition_start_date date")

    def run():
        repo = Repository(spark, root)
        live = repo.live("condition_occurrence")
        ids = live.where((F.col("condition_concept_id") == 4100057)
                         & (F.year("condition_start_date") == 2020)).select("row_id")
        if sn.check_ids(ids, live)[1]:
            raise sn.SnapshotError("row ids without a live row")
        members = ids.select(F.lit("condition_occurrence").alias("table_name"), "row_id")
        return sn.table_view(repo.table("condition_occurrence"), members, "condition_occurrence",
                             ROW_ID_COLUMNS)
    return _or_empty(spark, run, schema)


# Cohort of the request-mode snapshot.
REQUEST_COHORT = [ch.Cohort([ch.Group([ch.ListCriterion("gender_concept_id", (7001,)),
                                       ch.RangeCriterion("year_of_birth", 1950, 1970),
                                       ch.DomainCriterion(4100003)])])]

PERSON_CENTRIC = sn.Asset(
    name="person_conditions", root_table="person", root_column="person_id",
    relationships=[Relationship("person_conditions", "person", "person_id",
                                "condition_occurrence", "person_id")],
    strict=True)


def snapshot_by_request(spark: SparkSession, root: str) -> DataFrame:
    """Membership of a snapshot of a cohort's persons and their condition rows."""
    def run():
        repo = Repository(spark, root)
        roots = ch.cohort_members(repo.live("person"), repo.live("condition_occurrence"),
                                  repo.table("concept_ancestor"), REQUEST_COHORT)
        sn.require_rows(roots, "empty cohort")
        return sn.build(repo.live, PERSON_CENTRIC, roots)
    return _or_empty(spark, run)


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-table row counts of the query-mode snapshot."""
    return sn.row_counts(snapshot_by_query(spark, root), DATASET_TABLES)


def relationship_walk(spark: SparkSession, root: str) -> DataFrame:
    """Rows reached by the sample-centric asset from samples collected in 2016."""
    repo = Repository(spark, root)
    roots = repo.live("biosample").where(F.year("date_collected") == 2016)
    return sn.build(repo.live, SAMPLE_CENTRIC, roots)


def snapshot_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct file ids referenced by the blood-tissue snapshot's samples."""
    rows = blood_samples(Repository(spark, root))
    return refs_exploded(rows, ["vcf_file_ref"], ["index_file_refs"]).select(
        F.col("ref_id").alias("file_id")).distinct()


# Host of object-access URIs.
DRS_HOST = "drs.example.org"


def drs_uri_columns(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sample rows with file references exposed as object URIs."""
    rows = blood_samples(Repository(spark, root))
    return rows.select("row_id", drs_uri(DRS_HOST, F.col("vcf_file_ref")).alias("vcf_uri"),
                       drs_uris(DRS_HOST, F.col("index_file_refs")).alias("index_uris"))


def resolve_paths(rows: DataFrame, paths: DataFrame, scalar_col: str, array_col: str,
                  scalar_out: str, array_out: str) -> DataFrame:
    """Replace file ids by storage paths (``paths``: ``file_id, gspath``).

    Scalar: unmatched -> null. Array: elements keep their order, unmatched
    ones are dropped (posexplode, join, re-collect sorted by position).
    """
    p = paths.select(F.col("file_id").alias("_id"), F.col("gspath").alias("_path"))
    scalar = rows.join(p, rows[scalar_col] == p["_id"], "left").select(
        *[rows[c] for c in rows.columns], F.col("_path").alias(scalar_out))
    elems = (rows.select("row_id", F.posexplode(array_col).alias("_pos", "_id"))
             .join(p, "_id").groupBy("row_id")
             .agg(F.array_sort(F.collect_list(F.struct("_pos", "_path"))).alias("_s")))
    return (scalar.join(elems, "row_id", "left")
            .withColumn(array_out, F.coalesce(F.transform("_s", lambda s: s["_path"]),
                                              F.array().cast("array<string>")))
            .drop("_s"))


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Exported biosample table of the blood-tissue snapshot with storage paths."""
    schema = "row_id string, sample_id string, vcf_path string, index_paths array<string>"
    repo = Repository(spark, root)
    rows = blood_samples(repo)
    dup = rows.groupBy("sample_id").count().where(F.col("count") > 1)
    if not dup.isEmpty():
        return sn.empty_like(spark, schema)
    out = resolve_paths(rows.select("row_id", "sample_id", "vcf_file_ref", "index_file_refs"),
                        repo.table("file_meta"), "vcf_file_ref", "index_file_refs",
                        "vcf_path", "index_paths")
    return out.select("row_id", "sample_id", "vcf_path", "index_paths")


def export_tables(tables: dict[str, DataFrame], path: str) -> dict[str, list[str]]:
    """Write one Parquet folder per table plus a JSON manifest of their files."""
    spark = None
    manifest = {}
    for name, df in tables.items():
        spark = df.sparkSession
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(target)
        manifest[name] = sorted(spark.read.parquet(target).inputFiles())
    if spark is not None:
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode(
            "errorifexists").text(f"{path.rstrip('/')}/_manifest")
    return manifest


# Preview of a snapshot's table: filter, sort and page size.
SNAPSHOT_PREVIEW_FILTER = "where read_count > 100000000"


def snapshot_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First 20 rows of the blood-tissue snapshot's biosample view by sample id,
    with the snapshot's row count of the table and the filtered count.

    The view reads raw rows of the snapshot's members, so later deletes in the
    dataset do not change it; its total is the snapshot's own row count.
    """
    from vlake.operators.preview import preview
    repo = Repository(spark, root)
    members = snapshot_by_query(spark, root)
    view = sn.table_view(repo.table("biosample"), members, "biosample")
    page = preview(view, ["row_id", "sample_id", "tissue", "read_count"], SNAPSHOT_PREVIEW_FILTER,
                   sort="sample_id", limit=20)
    return page.rows


def create_snapshots(spark: SparkSession, root: str, members: DataFrame, store: SnapshotStore) -> None:
    """Store snapshots (``snapshot_id, table_name, row_id``) with the files that their sample rows use."""
    members = stored(members, "snapshot-members")
    samples = members.where("table_name = 'biosample'").select("snapshot_id", "row_id")
    rows = Repository(spark, root).table("biosample").join(samples, "row_id")
    files = refs_exploded(rows, ["vcf_file_ref"], ["index_file_refs"], keep=["snapshot_id"]).withColumnRenamed("ref_id", "file_id")
    store.create(members, files)


def snapshot_view(spark: SparkSession, root: str, store: SnapshotStore, snapshot_id: str, table: str, columns=None) -> DataFrame:
    """A stored snapshot's view of one table: raw rows of its members, whatever was deleted since."""
    members = store.rows().where(F.col("snapshot_id") == snapshot_id)
    return sn.table_view(Repository(spark, root).table(table), members, table, columns)


# What an access request may name, and the dictionary that its rows refer to.
REQUESTABLE = {"Condition": "condition_occurrence"}
DICTIONARY = "concept"
CLINICAL = [
    Relationship("person_conditions", "person", "person_id", "condition_occurrence", "person_id"),
    Relationship("condition_concept", "condition_occurrence", "condition_concept_id", "concept", "concept_id"),
    Relationship("condition_type", "condition_occurrence", "condition_type_concept_id", "concept", "concept_id"),
    Relationship("person_gender", "person", "gender_concept_id", "concept", "concept_id"),
    Relationship("person_race", "person", "race_concept_id", "concept", "concept_id"),
    Relationship("person_ethnicity", "person", "ethnicity_concept_id", "concept", "concept_id"),
]


def members_of_request(repo: Repository, cohort: list, names: list[str]) -> DataFrame:
    """Rows that a request for the named tables gives for a cohort, dictionary rows by concept id."""
    unknown = sorted(set(names) - set(REQUESTABLE))
    if unknown:
        raise sn.SnapshotError(f"unknown tables requested: {unknown}")
    asset = sn.asset_for_request("person", "person_id", [REQUESTABLE[n] for n in names], DICTIONARY, CLINICAL)
    roots = ch.cohort_members(repo.live("person"), repo.live("condition_occurrence"), repo.table("concept_ancestor"), cohort)
    sn.require_rows(roots, "empty cohort")

    def rows(table: str) -> DataFrame:
        if table == DICTIONARY:
            return repo.table(table).withColumn("row_id", F.col("concept_id").cast("string"))
        return repo.live(table)
    return sn.build(rows, asset, roots)


# Cohort of the request whose tables follow from what is requested.
RACE_COHORT = [ch.Cohort([ch.Group([ch.ListCriterion("race_concept_id", (7104,))])])]


def snapshot_from_request_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of a snapshot that gives a cohort's conditions and the dictionary rows they name."""
    def run():
        members = members_of_request(Repository(spark, root), RACE_COHORT, ["Condition"]).withColumn("snapshot_id", F.lit("request"))
        store = SnapshotStore(spark, scratch_path(spark, "snapshots"))
        store.create(members, sn.empty_like(spark, "snapshot_id string, file_id string"))
        return store.rows().select("table_name", F.col("row_id").alias("row_key"))
    return _or_empty(spark, run, "table_name string, row_key string")


# The instant of the snapshot that is read after later deletes.
TAKEN_AT = "2022-01-01 00:00:00"


def snapshot_view_after_delete(spark: SparkSession, root: str) -> DataFrame:
    """A past snapshot's condition rows as they were taken, and which of them were deleted since."""
    taken = Repository(spark, root, as_of=TAKEN_AT)
    store = SnapshotStore(spark, scratch_path(spark, "snapshots"))
    create_snapshots(spark, root, taken.live_row_ids(["condition_occurrence"]).withColumn("snapshot_id", F.lit("taken")), store)
    view = snapshot_view(spark, root, store, "taken", "condition_occurrence")
    deleted = (taken.tombstone.where("table_name = 'condition_occurrence'").join(committed_ids(taken.txlog), "transaction_id", "left_semi")
               .select("row_id", F.lit(True).alias("deleted_since")).distinct())
    return view.drop("transaction_id").join(deleted, "row_id", "left").withColumn("deleted_since", F.coalesce("deleted_since", F.lit(False)))
