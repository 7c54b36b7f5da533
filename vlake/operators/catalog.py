"""Catalog entries, tags and text search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tags_from_words(text: Column) -> Column:
    """Distinct non-empty words of a text split on single spaces (none when null)."""
    words = F.filter(F.split(text, " "), lambda w: w != "")
    return F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))


def clean_tags(tags: list[str]) -> list[str]:
    """Strip, drop empty, deduplicate (first occurrence kept)."""
    out = []
    for t in tags:
        s = t.strip()
        if s and s not in out:
            out.append(s)
    return out


def update_tags(tags: Column, add: list[str], remove: list[str]) -> Column:
    """(existing + added) - removed, distinct, sorted; a tag both added and removed goes."""
    a, r = clean_tags(add), clean_tags(remove)
    added = F.array(*[F.lit(x) for x in a]) if a else F.array().cast("array<string>")
    removed = F.array(*[F.lit(x) for x in r]) if r else F.array().cast("array<string>")
    return F.array_sort(F.array_except(F.array_union(F.coalesce(tags, F.array().cast("array<string>")),
                                                     added), removed))


def contains_ci(col: Column, text: str) -> Column:
    """Case-insensitive literal containment; nulls never match."""
    return F.coalesce(F.contains(F.lower(col), F.lower(F.lit(text))), F.lit(False))


def has_all_tags(tags: Column, required: list[str]) -> Column:
    """The entry carries every required tag (exact comparison)."""
    if not required:
        return F.lit(True)
    req = F.array(*[F.lit(x) for x in required])
    return F.size(F.array_except(req, tags)) == 0


def tag_counts(entries: DataFrame, pattern: str | None = None, limit: int | None = None) -> DataFrame:
    """How many entries carry each tag, most used first (then tag)."""
    t = entries.select(F.explode("tags").alias("tag"))
    if pattern:
        t = t.where(contains_ci(F.col("tag"), pattern))
    out = t.groupBy("tag").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("tag").asc())
    return out.limit(limit) if limit else out
