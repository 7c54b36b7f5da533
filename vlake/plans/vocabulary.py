"""Concept search, hierarchy browsing and cohort counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.functions.masking import mask_count
from vlake.operators import cohort as ch
from vlake.operators import concepts as cc
from vlake.operators.live import Repository


def _vocab(spark, root):
    repo = Repository(spark, root)
    return repo, repo.table("concept"), repo.table("concept_ancestor"), repo.table("concept_relationship")


def concept_person_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons under every standard condition concept (no masking)."""
    repo, concept, ancestor, _ = _vocab(spark, root)
    concepts = cc.standard(concept, "Condition").select("concept_id")
    return cc.with_person_counts(concepts, repo.live("condition_occurrence"), ancestor,
                                 masked=False, name="person_count")


# Parameters of the concept search job.
SEARCH_DOMAIN, SEARCH_TEXT, SEARCH_TOP = "Condition", "LUNG", 100


def search_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 standard concepts of a domain matching a text, by masked person count."""
    repo, concept, ancestor, _ = _vocab(spark, root)
    cands = cc.standard(concept, SEARCH_DOMAIN).where(
        cc.text_match(SEARCH_TEXT, "concept_name", "concept_code", "concept_id")
    ).select("concept_id", "concept_name", "concept_code")
    counted = cc.with_person_counts(cands, repo.live("condition_occurrence"), ancestor)
    return (counted.withColumn("has_children", F.lit(True))
            .orderBy(F.col("count").desc(), F.col("concept_id").asc()).limit(SEARCH_TOP))


# Parent concept of the children job.
CHILDREN_OF = 4100000


def concept_children(spark: SparkSession, root: str, parent: int = CHILDREN_OF) -> DataFrame:
    """Direct standard children of a concept, masked counts and child flags."""
    repo, concept, ancestor, rel = _vocab(spark, root)
    edges = cc.subsumes(rel, concept, parents_standard=False).where(F.col("parent_id") == parent)
    kids = (edges.select(F.col("child_id").alias("concept_id")).distinct()
            .join(concept.select("concept_id", "concept_name", "concept_code"), "concept_id"))
    counted = cc.with_person_counts(kids, repo.live("condition_occurrence"), ancestor)
    return cc.has_children(counted, concept, ancestor).select(
        "concept_id", "concept_name", "concept_code", "count", "has_children").orderBy("concept_name")


# Concept whose surrounding hierarchy is browsed.
HIERARCHY_OF = 4100500


def concept_hierarchy(spark: SparkSession, root: str, concept_id: int = HIERARCHY_OF) -> DataFrame:
    """For every ancestor of a concept, that ancestor's direct standard children."""
    _, concept, ancestor, rel = _vocab(spark, root)
    parents = (ancestor.where((F.col("descendant_concept_id") == concept_id)
                              & (F.col("ancestor_concept_id") != concept_id))
               .select(F.col("ancestor_concept_id").alias("parent_id")).distinct())
    pairs = cc.subsumes(rel, concept).join(parents, "parent_id", "left_semi")
    named = pairs.join(concept.select(F.col("concept_id").alias("child_id"),
                                      F.col("concept_name").alias("child_name"),
                                      F.col("concept_code").alias("child_code")), "child_id")
    return cc.has_children(named, concept, ancestor, id_col="child_id").select(
        "parent_id", "child_id", "child_name", "child_code", "has_children")


def subsumes_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parent-child edges between standard concepts from 'Subsumes' relationships."""
    _, concept, _, rel = _vocab(spark, root)
    return cc.subsumes(rel, concept)


# The cohort request of the cohort jobs: (women born 1950-1970 with a
# condition under 4100003) or (race 7105 without a condition under 4100007).
COHORT_REQUEST = [
    ch.Cohort([ch.Group([ch.ListCriterion("gender_concept_id", (7001,)),
                         ch.RangeCriterion("year_of_birth", 1950, 1970),
                         ch.DomainCriterion(4100003)])]),
    ch.Cohort([ch.Group([ch.ListCriterion("race_concept_id", (7105,))]),
               ch.Group([ch.DomainCriterion(4100007)], must_meet=False)]),
]


def cohort_members(spark: SparkSession, root: str, cohorts=None) -> DataFrame:
    """Live person rows meeting a cohort request."""
    repo, _, ancestor, _ = _vocab(spark, root)
    return ch.cohort_members(repo.live("person"), repo.live("condition_occurrence"), ancestor,
                             cohorts if cohorts is not None else COHORT_REQUEST)


def cohort_person_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct person ids of the cohort request."""
    return cohort_members(spark, root).select("person_id").distinct()


def cohort_count(spark: SparkSession, root: str) -> DataFrame:
    """Masked number of distinct persons of the cohort request."""
    n = cohort_members(spark, root).agg(F.count_distinct("person_id").alias("n"))
    return n.select(mask_count("n").alias("count"))


def concept_domain(spark: SparkSession, root: str) -> DataFrame:
    """Domain and name of every concept used by live condition rows."""
    repo, concept, _, _ = _vocab(spark, root)
    ids = repo.live("condition_occurrence").select(
        F.col("condition_concept_id").alias("concept_id")).distinct()
    found = concept.select("concept_id", "domain_id", "concept_name").withColumn("found", F.lit(True))
    return ids.join(found, "concept_id", "left").withColumn(
        "found", F.coalesce("found", F.lit(False)))


def check_single_domain(domains: DataFrame) -> None:
    """Each requested concept must have exactly one concept row."""
    missing = domains.where(~F.col("found")).limit(20).collect()
    if missing:
        raise ValueError(f"concepts without a domain: {[r['concept_id'] for r in missing]}")


# Typed phrase of the fuzzy search job.
FUZZY_PHRASE, FUZZY_MAX = "CHRONIC DISORDR OF LUNGS", 5


def fuzzy_concept_search(spark: SparkSession, root: str) -> DataFrame:
    """Standard condition concepts within 5 edits of a typed phrase."""
    _, concept, _, _ = _vocab(spark, root)
    return cc.fuzzy_match(cc.standard(concept, "Condition"), FUZZY_PHRASE, FUZZY_MAX).select(
        "concept_id", "concept_name", "distance")


def concept_hierarchy_tree(spark: SparkSession, root: str, concept_id: int = HIERARCHY_OF) -> DataFrame:
    """The hierarchy around a concept nested per parent, as a tree browser
    shows it: one row per ancestor with its children sorted by name, then id.

    Each list holds one concept's direct children (a vocabulary-sized group).
    """
    pairs = concept_hierarchy(spark, root, concept_id)
    child = F.struct(F.col("child_name").alias("name"), F.col("child_id").alias("concept_id"),
                     F.col("child_code").alias("code"), "has_children")
    return pairs.groupBy("parent_id").agg(F.array_sort(F.collect_list(child)).alias("children"))
