"""Partition layouts of stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Most buckets an integer layout may have.
MAX_INT_BUCKETS = 4000


def int_bucket(column: str, lo: int, hi: int, interval: int) -> Column:
    """``floor((v - lo) / interval)`` for ``lo <= v < hi``; null (unpartitioned) otherwise."""
    if interval <= 0 or hi <= lo:
        raise ValueError("interval must be positive and max above min")
    if (hi - lo + interval - 1) // interval > MAX_INT_BUCKETS:
        raise ValueError("too many partitions")
    v = F.col(column)
    return F.when((v >= lo) & (v < hi), F.floor((v - lo) / interval).cast("int"))


def bucket_range(lo_value: int, hi_value: int, lo: int, hi: int, interval: int) -> list[int]:
    """Buckets a filter ``lo_value <= v <= hi_value`` can touch (plus the null bucket)."""
    a = max(lo_value, lo)
    b = min(hi_value, hi - 1)
    if a > b:
        return []
    return list(range((a - lo) // interval, (b - lo) // interval + 1))
