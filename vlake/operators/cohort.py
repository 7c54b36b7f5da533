"""Cohort criteria trees evaluated as boolean columns over person rows.

A cohort request is an OR of cohorts; a cohort is an AND of groups; a group
is an AND (``meet_all``) or OR of criteria and may be negated
(``must_meet=False``). Empty lists are true. Domain criteria ("has an
occurrence of concept X or a descendant") become per-person flag columns
computed by one join for all concepts of the tree, then one left join to the
persons, so the whole tree is a single filter expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ListCriterion:
    column: str
    values: tuple


@dataclass(frozen=True)
class RangeCriterion:
    column: str
    low: float
    high: float


@dataclass(frozen=True)
class DomainCriterion:
    concept_id: int


@dataclass
class Group:
    criteria: list = field(default_factory=list)
    meet_all: bool = True
    must_meet: bool = True


@dataclass
class Cohort:
    groups: list = field(default_factory=list)


def _flag(concept_id: int) -> str:
    return f"has_{concept_id}"


def domain_concepts(cohorts: list[Cohort]) -> list[int]:
    """Distinct concept ids of the domain criteria of a request."""
    out = []
    for c in cohorts:
        for g in c.groups:
            for k in g.criteria:
                if isinstance(k, DomainCriterion) and k.concept_id not in out:
                    out.append(k.concept_id)
    return out


def _criterion(k) -> Column:
    # A null criterion column fails the criterion.
    if isinstance(k, ListCriterion):
        c = F.col(k.column).isin(*k.values) if k.values else F.lit(True)
    elif isinstance(k, RangeCriterion):
        c = F.col(k.column).between(k.low, k.high)
    elif isinstance(k, DomainCriterion):
        c = F.col(_flag(k.concept_id))
    else:
        raise TypeError(f"unknown criterion {k!r}")
    return F.coalesce(c, F.lit(False))


def _group(g: Group) -> Column:
    parts = [_criterion(k) for k in g.criteria]
    if not parts:
        expr = F.lit(True)
    else:
        expr = reduce(lambda a, b: a & b, parts) if g.meet_all else reduce(lambda a, b: a | b, parts)
    return expr if g.must_meet else ~expr


def cohort_condition(cohorts: list[Cohort]) -> Column:
    """The request as one boolean column (OR over cohorts, AND over groups); no cohort selects everybody."""
    if not cohorts:
        return F.lit(True)
    per = [reduce(lambda a, b: a & b, [_group(g) for g in c.groups], F.lit(True)) for c in cohorts]
    return reduce(lambda a, b: a | b, per, F.lit(False))


def with_domain_flags(persons: DataFrame, occurrences: DataFrame, ancestor: DataFrame,
                      concept_ids: list[int], concept_col: str = "condition_concept_id") -> DataFrame:
    """Adds ``has_<id>`` for each concept: the person has an occurrence of it
    or of a descendant."""
    if not concept_ids:
        return persons
    closure = (ancestor.where(F.col("ancestor_concept_id").isin(*concept_ids))
               .select("ancestor_concept_id", F.col("descendant_concept_id").alias(concept_col)))
    hits = (occurrences.select("person_id", concept_col).join(closure, concept_col)
            .select("person_id", "ancestor_concept_id").distinct())
    flags = hits.groupBy("person_id").agg(*[
        F.max(F.col("ancestor_concept_id") == cid).alias(_flag(cid)) for cid in concept_ids])
    out = persons.join(flags, "person_id", "left")
    for cid in concept_ids:
        out = out.withColumn(_flag(cid), F.coalesce(F.col(_flag(cid)), F.lit(False)))
    return out


def cohort_members(persons: DataFrame, occurrences: DataFrame, ancestor: DataFrame,
                   cohorts: list[Cohort]) -> DataFrame:
    """Person rows meeting the request, with their original columns."""
    ids = domain_concepts(cohorts)
    flagged = with_domain_flags(persons, occurrences, ancestor, ids)
    return flagged.where(cohort_condition(cohorts)).drop(*[_flag(c) for c in ids])
