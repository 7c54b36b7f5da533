"""Jobs over the live view: visibility, counts, keys, previews and statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.operators import live as lv
from vlake.operators.checks import duplicate_key_rows
from vlake.operators.preview import preview
from vlake.operators.schema import record_schema, schema_rows, update_schema
from vlake.operators.stats import numeric_stats, text_stats, array_stats
from vlake.session import scratch_path
from vlake.sources.state import Relationship, branch
from vlake.sources.tables import DATASET_TABLES, PRIMARY_KEYS, read_table


def live_view(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_id)`` of every live row of every dataset table."""
    return lv.Repository(spark, root).live_row_ids()


# Instant used by the point-in-time view job.
AS_OF = "2022-01-01 00:00:00"


def live_view_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Live rows as they stood at ``as_of``: later commits count as not yet made."""
    return lv.Repository(spark, root, as_of=as_of).live_row_ids()


def live_view_own_tx(spark: SparkSession, root: str) -> DataFrame:
    """Per open transaction, rows its own writes add to or remove from its view."""
    repo = lv.Repository(spark, root)
    txlog = repo.txlog
    hidden = lv.hidden_ids(txlog)
    open_tx = lv.open_ids(txlog)
    raw = reduce(DataFrame.unionByName, [
        repo.table(t).select(F.lit(t).alias("table_name"), "row_id", "transaction_id")
        for t in DATASET_TABLES])
    tomb = repo.tombstone.select("table_name", "row_id", "transaction_id")
    effective = lv.visible(tomb, hidden).select("table_name", "row_id")
    own_tombs = tomb.join(open_tx, "transaction_id", "left_semi").distinct()
    committed_view = lv.visible(raw, hidden).select("table_name", "row_id").join(
        effective, ["table_name", "row_id"], "left_anti")
    added = (raw.join(open_tx, "transaction_id", "left_semi")
             .join(effective, ["table_name", "row_id"], "left_anti")
             .join(own_tombs, ["transaction_id", "table_name", "row_id"], "left_anti")
             .select("transaction_id", "table_name", "row_id", F.lit("added").alias("change")))
    removed = (committed_view.join(own_tombs, ["table_name", "row_id"])
               .select("transaction_id", "table_name", "row_id", F.lit("removed").alias("change")))
    return added.unionByName(removed).dropDuplicates(["transaction_id", "table_name", "row_id"])


def live_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of live rows per dataset table, zero included."""
    counts = lv.Repository(spark, root).live_row_ids().groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(t,) for t in DATASET_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by more than one live row, per table."""
    repo = lv.Repository(spark, root)
    keyed = reduce(DataFrame.unionByName, [
        repo.live(t).select(F.lit(t).alias("table_name"),
                            F.col(PRIMARY_KEYS[t]).cast("string").alias("key_value"))
        for t in DATASET_TABLES])
    return duplicate_key_rows(keyed, ["table_name", "key_value"])


# Parameters of the condition preview job.
PREVIEW_FILTER = "where condition_concept_id = 4100057 and condition_status is not null"
PREVIEW_COLUMNS = ["row_id", "condition_occurrence_id", "person_id", "condition_start_date",
                   "condition_status"]


def preview_table(spark: SparkSession, root: str, offset: int = 60, limit: int = 30) -> DataFrame:
    """Page 3 (rows 61-90) of filtered live conditions, newest first, with counts."""
    live = lv.Repository(spark, root).live("condition_occurrence")
    page = preview(live, PREVIEW_COLUMNS, PREVIEW_FILTER, sort="condition_start_date",
                   direction="desc", limit=limit, offset=offset)
    return page.rows


def column_stats_text(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of biosample tissue over live rows collected since 2020."""
    live = lv.Repository(spark, root).live("biosample")
    return text_stats(live, "tissue", "date_collected >= date'2020-01-01'")


def column_stats_array(spark: SparkSession, root: str) -> DataFrame:
    """Value counts over the elements of biosample index_file_refs."""
    live = lv.Repository(spark, root).live("biosample")
    return array_stats(live, "index_file_refs")


def column_stats_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of numeric columns: biosample (filtered) and person."""
    repo = lv.Repository(spark, root)
    bio = numeric_stats(repo.live("biosample"), ["read_count", "quality_score"],
                        "date_collected >= date'2020-01-01'")
    per = numeric_stats(repo.live("person"), ["year_of_birth"])
    return (bio.select(F.lit("biosample").alias("table_name"), "*")
            .unionByName(per.select(F.lit("person").alias("table_name"), "*")))


def random_rows(spark: SparkSession, root: str, n: int = 100, seed: int | None = None) -> DataFrame:
    """``n`` random live person rows in random order (top-n on a random key)."""
    live = lv.Repository(spark, root).live("person")
    return live.select("row_id", "person_id").orderBy(F.rand(seed)).limit(n)


# Integer partition layout of person by year of birth.
YEAR_MIN, YEAR_MAX, YEAR_INTERVAL = 1900, 2020, 10


def partition_assign(spark: SparkSession, root: str) -> DataFrame:
    """Integer-range partition bucket of every raw person row."""
    from vlake.functions.partitions import int_bucket
    person = read_table(spark, root, "person")
    return person.select("row_id", "year_of_birth",
                         int_bucket("year_of_birth", YEAR_MIN, YEAR_MAX, YEAR_INTERVAL).alias("bucket"))


# Columns added by the schema-change job; the last one exists already.
ADDED_COLUMNS = {"consent_code": "string", "aliquot_ids": "array<string>", "sample_id": "string"}


def schema_add_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw biosample rows of a branch whose recorded schema got new columns."""
    target = scratch_path(spark, "schema-columns")
    branch(spark, root, target, ["biosample"])
    record_schema(spark, target, ["biosample"])
    update_schema(spark, target, columns={"biosample": ADDED_COLUMNS})
    return read_table(spark, target, "biosample").select("row_id", "sample_id", "consent_code", "aliquot_ids")


# How the dataset tables are related, and an update that adds visits.
RELATIONSHIPS = [Relationship("sample_parent", "biosample", "derived_from", "biosample", "sample_id"),
                 Relationship("sample_persons", "biosample", "person_ids", "person", "person_id"),
                 Relationship("person_conditions", "person", "person_id", "condition_occurrence", "person_id")]
VISIT = {"visit_id": "bigint", "person_id": "bigint", "visit_date": "date", "visit_notes": "array<string>"}
VISIT_RELATIONSHIPS = [Relationship("person_visits", "person", "person_id", "visit", "person_id"),
                       Relationship("condition_visit", "condition_occurrence", "visit_id", "visit", "visit_id")]


def schema_update(spark: SparkSession, root: str) -> DataFrame:
    """The recorded schema of a branch after visits were added: a table, a column and two relationships."""
    target = scratch_path(spark, "schema-update")
    branch(spark, root, target, DATASET_TABLES)
    record_schema(spark, target, DATASET_TABLES, RELATIONSHIPS)
    update_schema(spark, target, {"visit": VISIT}, {"condition_occurrence": {"visit_id": "bigint"}}, VISIT_RELATIONSHIPS)
    return schema_rows(spark, target)


def relationship_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Live rows whose relationship value names no live target row, per
    relationship of the sample-centric asset: a condition's person, each
    element of a sample's persons, and a sample's parent sample.

    One row per (relationship, row_id, value); walks from such rows stop there.
    """
    repo = lv.Repository(spark, root)
    rels = [Relationship("condition_person", "condition_occurrence", "person_id", "person", "person_id"),
            Relationship("sample_persons", "biosample", "person_ids", "person", "person_id"),
            Relationship("sample_parent", "biosample", "derived_from", "biosample", "sample_id")]
    out = None
    for rel in rels:
        src = repo.live(rel.from_table)
        is_array = src.schema[rel.from_column].dataType.typeName() == "array"
        val = F.explode(rel.from_column) if is_array else F.col(rel.from_column)
        vals = (src.select("row_id", val.alias("value")).withColumn("value", F.col("value").cast("string"))
                .where(F.col("value").isNotNull()))
        targets = repo.live(rel.to_table).select(F.col(rel.to_column).cast("string").alias("value")).distinct()
        part = vals.join(targets, "value", "left_anti").select(
            F.lit(rel.name).alias("relationship"), "row_id", "value").distinct()
        out = part if out is None else out.unionByName(part)
    return out


def tombstone_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: tombstone rows, rows that take effect, rows waiting on an open
    or rolled-back transaction, repeats of an already deleted row, and
    tombstones naming no raw row (what compaction will clean up)."""
    repo = lv.Repository(spark, root)
    hidden = repo.hidden()
    t = repo.tombstone.withColumn("_tx_key", F.coalesce("transaction_id", F.concat(F.lit("\u0000"), "row_id")))
    flagged = t.join(hidden.select(F.col("transaction_id").alias("_tx_key"), F.lit(True).alias("_hidden")),
                     "_tx_key", "left")
    raw = None
    for name in DATASET_TABLES:
        part = repo.table(name).select(F.lit(name).alias("table_name"), "row_id", F.lit(True).alias("_raw"))
        raw = part if raw is None else raw.unionByName(part)
    flagged = flagged.join(raw, ["table_name", "row_id"], "left")
    effective = F.col("_hidden").isNull()
    per_row = flagged.groupBy("table_name", "row_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(effective).alias("n_eff"),
        F.count_if(~effective).alias("n_wait"), F.max(F.col("_raw").isNull()).alias("dangling"))
    return per_row.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("tombstones"),
        F.sum("n_eff").cast("bigint").alias("effective"),
        F.sum("n_wait").cast("bigint").alias("waiting"),
        F.sum(F.greatest(F.col("n_eff") - 1, F.lit(0))).cast("bigint").alias("repeated"),
        F.sum(F.when(F.col("dangling"), F.col("n")).otherwise(0)).cast("bigint").alias("dangling"))
