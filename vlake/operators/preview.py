"""Filtered, sorted, paged previews with total and filtered counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.operators.live import user_filter

DEFAULT_LIMIT = 30
MAX_LIMIT = 1000


@dataclass
class Page:
    """One page of rows (with ``total_row_count`` and ``filtered_row_count``
    columns) and a one-row DataFrame of the two counts, which stays meaningful
    when the page is empty."""

    rows: DataFrame
    counts: DataFrame

    def totals(self) -> tuple[int, int]:
        r = self.counts.first()
        return int(r["total_row_count"]), int(r["filtered_row_count"])


def preview(df: DataFrame, columns: list[str], filter_text: str | None = None,
            sort: str = "row_id", direction: str = "asc", limit: int = DEFAULT_LIMIT,
            offset: int = 0) -> Page:
    """Filter, sort by one column (ties by ``row_id``), skip ``offset``, keep ``limit``.

    The counts come from one aggregate (``count`` and ``count_if``) attached
    as scalar subqueries, not from an unpartitioned window, and the page is a
    top-k (``TakeOrderedAndProject``), not a full sort.
    """
    if sort not in df.columns:
        raise ValueError(f"unknown sort column: {sort}")
    if not 1 <= limit <= MAX_LIMIT or offset < 0:
        raise ValueError("limit must be 1..1000 and offset >= 0")
    cond = user_filter(filter_text)
    key = F.col(sort).desc() if direction.lower() == "desc" else F.col(sort).asc()
    counts = df.agg(F.count(F.lit(1)).alias("total_row_count"),
                    F.count_if(cond).alias("filtered_row_count"))
    page = (df.where(cond).orderBy(key, F.col("row_id").asc()).offset(offset).limit(limit)
            .select(*columns))
    rows = page.select("*", counts.select("total_row_count").scalar().alias("total_row_count"),
                       counts.select("filtered_row_count").scalar().alias("filtered_row_count"))
    return Page(rows, counts)


def page_with_position(df: DataFrame, order, offset: int, limit: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of an ordering with their 1-based position.

    Only the first ``offset+limit`` rows are kept by a top-k, then numbered.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("bigint")).where(
        F.col("position") > offset)
