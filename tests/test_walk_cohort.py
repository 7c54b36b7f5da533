"""Relationship walks and cohort trees on small made-up repositories."""

import datetime as dt

from vlake.functions.masking import mask_count
from vlake.operators import cohort as ch
from vlake.operators.live import Repository
from vlake.operators.walk import Relationship, walk
from vlake.plans import snapshots
from tests.build import condition, person, repository, sample


def _members(m):
    return {t: sorted(r["row_id"] for r in df.collect()) for t, df in m.items()}


def test_self_relation_one_hop_and_arrays(spark):
    root = repository(spark, {
        "biosample": [sample("b1", None, "s1", persons=[1], derived="s2", collected=dt.date(2016, 5, 1)),
                      sample("b2", None, "s2", persons=[2], derived="s3"),
                      sample("b3", None, "s3", persons=[3])],
        "person": [person("p1", None, 1), person("p2", None, 2), person("p3", None, 3)],
        "condition_occurrence": [condition("c1", None, 10, 1, 5), condition("c2", None, 11, 2, 5),
                                 condition("c3", None, 12, 3, 5)],
    })
    got = sorted((r["table_name"], r["row_id"]) for r in snapshots.relationship_walk(spark, root).collect())
    # s1 -> s2 is one hop; s3 is not reached, nor its person and condition.
    assert got == sorted([("biosample", "b1"), ("biosample", "b2"), ("person", "p1"), ("person", "p2"),
                          ("condition_occurrence", "c1"), ("condition_occurrence", "c2")])


def test_strict_walk_does_not_go_backwards(spark):
    root = repository(spark, {
        "person": [person("p1", None, 1)],
        "condition_occurrence": [condition("c1", None, 10, 1, 5)],
    })
    repo = Repository(spark, root)
    rel = [Relationship("pc", "person", "person_id", "condition_occurrence", "person_id")]
    cond_root = repo.live("condition_occurrence")
    loose = _members(walk(repo.live, "condition_occurrence", cond_root, rel))
    strict = _members(walk(repo.live, "condition_occurrence", cond_root, rel, strict=True))
    assert loose == {"condition_occurrence": ["c1"], "person": ["p1"]}
    assert strict == {"condition_occurrence": ["c1"]}


def test_cohort_tree_rules(spark):
    persons = [person("p1", None, 1, gender=7001), person("p2", None, 2, gender=7002),
               person("p3", None, 3, gender=None)]
    root = repository(spark, {
        "person": persons,
        "condition_occurrence": [condition("c1", None, 10, 1, 20)],
        "concept_ancestor": [(5, 20, 1, 1), (20, 20, 0, 0)],
    })
    repo = Repository(spark, root)

    def ids(cohorts):
        return sorted(r["person_id"] for r in ch.cohort_members(
            repo.live("person"), repo.live("condition_occurrence"), repo.table("concept_ancestor"),
            cohorts).collect())

    assert ids([ch.Cohort([])]) == [1, 2, 3]
    assert ids([ch.Cohort([ch.Group([], must_meet=False)])]) == []
    assert ids([ch.Cohort([ch.Group([ch.DomainCriterion(5)])])]) == [1]
    assert ids([ch.Cohort([ch.Group([ch.DomainCriterion(5)], must_meet=False)])]) == [2, 3]
    # A null criterion column fails the criterion.
    assert ids([ch.Cohort([ch.Group([ch.ListCriterion("gender_concept_id", (7001, 7002))])])]) == [1, 2]
    assert ids([ch.Cohort([ch.Group([ch.ListCriterion("gender_concept_id", (7001,)),
                                     ch.DomainCriterion(20)], meet_all=False)])]) == [1]


def test_masking(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 18, 19, 20)], "n bigint")
    assert [r[0] for r in df.select(mask_count("n")).collect()] == [0, 19, 19, 19, 20]
