"""Access to the stored tables of a repository folder.

A repository folder holds one Parquet table per name: the raw dataset tables
(``person``, ``condition_occurrence``, ``biosample``), ``tombstone``,
``txlog``, the landing zone, the file tables and the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vlake.sources.state import read_current

# Dataset tables kept append-only with row ids, and their primary keys.
DATASET_TABLES = ("person", "condition_occurrence", "biosample")
PRIMARY_KEYS = {
    "person": "person_id",
    "condition_occurrence": "condition_occurrence_id",
    "biosample": "sample_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; column pruning and filters reach the Parquet scan."""
    return read_current(spark, root, name)
