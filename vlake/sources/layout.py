"""Partitioned storage layouts: integer ranges, dates and ingest dates.

A table laid out by an integer column is written partitioned by its bucket
(``floor((v - min) / interval)``; values outside ``[min, max)`` go to the null
bucket). Readers filtering on a value range add the matching bucket
predicate, so only those partition folders (and the null bucket) are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.functions.partitions import bucket_range, int_bucket

BUCKET = "_bucket"


def write_int_partitioned(df: DataFrame, column: str, lo: int, hi: int, interval: int, path: str) -> None:
    """Write ``df`` partitioned by the integer bucket of ``column``."""
    (df.withColumn(BUCKET, int_bucket(column, lo, hi, interval)).repartition(BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))


def read_int_range(spark: SparkSession, path: str, column: str, lo_value: int, hi_value: int,
                   lo: int, hi: int, interval: int) -> DataFrame:
    """Rows with ``lo_value <= column <= hi_value``, reading only the buckets
    that can hold them plus the null bucket."""
    buckets = bucket_range(lo_value, hi_value, lo, hi, interval)
    df = spark.read.parquet(path)
    prune = F.col(BUCKET).isNull()
    if buckets:
        prune = prune | F.col(BUCKET).isin(*buckets)
    return df.where(prune & F.col(column).between(lo_value, hi_value)).drop(BUCKET)


def write_date_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Write partitioned by a date column (ingest-date layouts pass the ingest date)."""
    df.withColumn("_day", F.to_date(column)).write.mode("errorifexists").partitionBy("_day").parquet(path)
