"""Column statistics of live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.operators.live import user_filter


def text_stats(df: DataFrame, column: str, filter_text: str | None = None) -> DataFrame:
    """Value -> count; null is its own group; ordered by value."""
    return (df.where(user_filter(filter_text)).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("value"))


def array_stats(df: DataFrame, column: str, filter_text: str | None = None) -> DataFrame:
    """Element value -> count over an array column; empty arrays give nothing."""
    return (df.where(user_filter(filter_text)).select(F.explode(column).alias("value"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("count")).orderBy("value"))


def numeric_stats(df: DataFrame, columns: list[str], filter_text: str | None = None) -> DataFrame:
    """One row per column: ``column_name, min_value, max_value`` as double; an array
    column counts with all its elements.

    One aggregate pass over all columns, then unpivoted.
    """
    aggs = []
    for c in columns:
        array = df.schema[c].dataType.typeName() == "array"
        least, most = (F.array_min(c), F.array_max(c)) if array else (F.col(c), F.col(c))
        aggs += [F.min(least).cast("double").alias(f"min_{c}"), F.max(most).cast("double").alias(f"max_{c}")]
    one = df.where(user_filter(filter_text)).agg(*aggs)
    stacked = ", ".join(f"'{c}', min_{c}, max_{c}" for c in columns)
    return one.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, min_value, max_value)")
