"""Concept-hierarchy operators over an OMOP-style vocabulary.

``concept_ancestor`` holds the transitive closure (self pairs included), so
"descendant-or-self of X" is one equi-join. Person roll-ups are computed from
pre-aggregated ``(concept, person)`` pairs, never from person x descendant
products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.functions.masking import mask_count


def standard(concept: DataFrame, domain: str | None = None) -> DataFrame:
    """Standard concepts (``standard_concept = 'S'``), optionally of one domain."""
    cond = F.col("standard_concept") == "S"
    if domain is not None:
        cond = cond & (F.col("domain_id") == domain)
    return concept.where(cond)


def person_rollup(occurrences: DataFrame, ancestor: DataFrame, concept_col: str,
                  ancestors: DataFrame | None = None) -> DataFrame:
    """``(concept_id, n)``: distinct persons with an occurrence of each ancestor
    concept or any of its descendants.

    ``ancestors`` (a ``concept_id`` column) restricts the ancestors computed.
    Occurrences are reduced to distinct ``(concept, person)`` pairs before the
    closure join; the distinct ``(ancestor, person)`` step is hash-partitioned
    on both columns, so a concept holding many rows does not land in one task.
    """
    pairs = occurrences.select(F.col(concept_col).alias("descendant_concept_id"), "person_id").distinct()
    closure = ancestor.select("ancestor_concept_id", "descendant_concept_id")
    if ancestors is not None:
        closure = closure.join(ancestors.select(F.col("concept_id").alias("ancestor_concept_id")),
                               "ancestor_concept_id", "left_semi")
    return (pairs.join(closure, "descendant_concept_id")
            .select(F.col("ancestor_concept_id").alias("concept_id"), "person_id").distinct()
            .groupBy("concept_id").agg(F.count(F.lit(1)).alias("n")))


def with_person_counts(concepts: DataFrame, occurrences: DataFrame, ancestor: DataFrame,
                       concept_col: str = "condition_concept_id", masked: bool = True,
                       name: str = "count") -> DataFrame:
    """Concepts with their (masked) person roll-up count; no occurrences -> 0."""
    rolled = person_rollup(occurrences, ancestor, concept_col, concepts.select("concept_id"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return concepts.join(rolled, "concept_id", "left").withColumn(
        name, mask_count(n) if masked else n).drop("n")


def has_children(concepts: DataFrame, concept: DataFrame, ancestor: DataFrame,
                 id_col: str = "concept_id") -> DataFrame:
    """Adds ``has_children``: some other standard concept sits at most one
    level below in the closure."""
    std_ids = standard(concept).select(F.col("concept_id").alias("descendant_concept_id"))
    below = (ancestor.where((F.col("min_levels_of_separation") <= 1)
                            & (F.col("ancestor_concept_id") != F.col("descendant_concept_id")))
             .join(std_ids, "descendant_concept_id", "left_semi")
             .select(F.col("ancestor_concept_id").alias(id_col)).distinct()
             .withColumn("has_children", F.lit(True)))
    return concepts.join(below, id_col, "left").withColumn(
        "has_children", F.coalesce(F.col("has_children"), F.lit(False)))


def subsumes(concept_relationship: DataFrame, concept: DataFrame, parents_standard: bool = True) -> DataFrame:
    """Distinct ``(parent_id, child_id)`` edges of 'Subsumes' relationships
    between standard concepts (the parent check can be switched off)."""
    std = standard(concept).select("concept_id")
    edges = (concept_relationship.where(F.col("relationship_id") == "Subsumes")
             .select(F.col("concept_id_1").alias("parent_id"), F.col("concept_id_2").alias("child_id")))
    edges = edges.join(std.withColumnRenamed("concept_id", "child_id"), "child_id", "left_semi")
    if parents_standard:
        edges = edges.join(std.withColumnRenamed("concept_id", "parent_id"), "parent_id", "left_semi")
    return edges.distinct()


def text_match(text: str, *cols: str):
    """Case-insensitive substring test over several columns (numbers as text).

    ``%`` and ``_`` are literal: this is ``contains``, not ``LIKE``.
    """
    needle = F.lower(F.lit(text))
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.contains(F.lower(F.col(c).cast("string")), needle), F.lit(False))
    return out


def fuzzy_match(concept: DataFrame, phrase: str, max_distance: int = 5) -> DataFrame:
    """Concepts whose upper-cased name is within ``max_distance`` edits of the phrase.

    The three-argument ``levenshtein`` stops early past the threshold (-1).
    """
    d = F.levenshtein(F.upper(F.col("concept_name")), F.upper(F.lit(phrase)), max_distance)
    return concept.withColumn("distance", d.cast("int")).where(F.col("distance") >= 0)
