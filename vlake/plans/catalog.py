"""Catalog jobs over a catalog of entries built from the part table.

Each part row is a catalog entry: id = p_partkey, name = p_name,
description = p_type and tags = the distinct words of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.operators import catalog as cg
from vlake.sources.tables import read_table


def catalog_entries(spark: SparkSession, root: str) -> DataFrame:
    part = read_table(spark, root, "part")
    return part.select(F.col("p_partkey").alias("id"), F.col("p_name").alias("name"),
                       F.col("p_type").alias("description"),
                       cg.tags_from_words(F.col("p_name")).alias("tags"))


SEARCH_TEXT, REQUIRED_TAGS, SEARCH_LIMIT = "WIDG", ["small"], 10


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """First 10 entries matching a text and required tags, with both totals."""
    e = catalog_entries(spark, root)
    cond = ((cg.contains_ci(F.col("id").cast("string"), SEARCH_TEXT)
             | cg.contains_ci(F.col("name"), SEARCH_TEXT)
             | cg.contains_ci(F.col("description"), SEARCH_TEXT))
            & cg.has_all_tags(F.col("tags"), REQUIRED_TAGS))
    counts = e.agg(F.count(F.lit(1)).alias("total"), F.count_if(cond).alias("filtered_total"))
    page = e.where(cond).orderBy(F.col("name").asc_nulls_last(), F.col("id").asc()).limit(SEARCH_LIMIT)
    return page.select("id", "name", counts.select("total").scalar().alias("total"),
                       counts.select("filtered_total").scalar().alias("filtered_total"))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per tag, most used first."""
    return cg.tag_counts(catalog_entries(spark, root))


TAGS_ADD = ["  reviewed ", "archived", ""]
TAGS_REMOVE = ["archived", "bolt"]


def tag_update(spark: SparkSession, root: str) -> DataFrame:
    """Every entry's tag list after one add/remove update."""
    e = catalog_entries(spark, root)
    return e.select("id", cg.update_tags(F.col("tags"), TAGS_ADD, TAGS_REMOVE).alias("tags"))
