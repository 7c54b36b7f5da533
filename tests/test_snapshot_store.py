"""Stored snapshots: their rows outlive deletes, their files are protected, and one can go without the others."""

import pytest

from tests.build import DIR_ENTRY, condition, person, repository, sample, tomb
from vlake.operators.snapshot import SnapshotError, asset_for_request
from vlake.operators.snapshot_store import SnapshotStore
from vlake.operators.live import Repository
from vlake.plans import files, snapshots
from vlake.plans.snapshots import CLINICAL, REQUESTABLE, members_of_request
from vlake.sources.state import Relationship
from vlake.sources.tables import read_table

META = "file_id string, gspath string"


@pytest.fixture
def root(spark):
    samples = [sample("r1", None, "s1", vcf="f1", index=["f2", "f2"]), sample("r2", None, "s2", vcf="f2"), sample("r3", None, "s3", vcf="f3")]
    entries = [(f"f{i}", True, path, f"{i}.vcf", "d", "t", None, None, i) for i, path in enumerate(["/a/b", "/a", "/a", "/c", "/c/d"])]
    entries += [(p, False, q, n, "d", None, None, None, None) for p, q, n in [("a", "/", "a"), ("b", "/a", "b"), ("c", "/", "c"), ("d", "/c", "d")]]
    out = repository(spark, {"biosample": samples, "dir_entry": entries, "tombstone": [tomb("biosample", "r2")]})
    spark.createDataFrame([(f"f{i}", "x") for i in range(5)], META).write.parquet(f"{out}/file_meta.parquet")
    return out


@pytest.fixture
def store(spark, root, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "snapshots"))
    rows = [("one", "biosample", "r1"), ("one", "biosample", "r2"), ("two", "biosample", "r2")]
    snapshots.create_snapshots(spark, root, spark.createDataFrame(rows, "snapshot_id string, table_name string, row_id string"), store)
    return store


def test_views_and_names(spark, root, store):
    view = snapshots.snapshot_view(spark, root, store, "one", "biosample", ["sample_id"])
    assert sorted(map(tuple, view.collect())) == [("r1", "s1"), ("r2", "s2")]  # r2 is deleted in the dataset
    assert sorted(map(tuple, store.files().collect())) == [("one", "f1"), ("one", "f2"), ("two", "f2")]
    assert sorted(map(tuple, store.row_counts().collect())) == [("one", "biosample", 2), ("two", "biosample", 1)]
    with pytest.raises(ValueError):
        store.create(store.rows(), store.files())


def test_deleting_a_snapshot(store):
    held = {r["file_id"]: r["held_by"] for r in store.delete("one").collect()}
    assert held == {"f1": [], "f2": ["two"]}
    assert [tuple(r) for r in store.files().collect()] == [("two", "f2")] and store.rows().count() == 1
    with pytest.raises(KeyError):
        store.delete("one")


def test_used_files_stay(spark, root, store):
    asked = spark.createDataFrame([("f0",), ("f1",), ("f2",), ("f4",), ("b",), ("nothing",)], "file_id string")
    report = {r["file_id"]: (r["snapshot_count"], r["deleted"]) for r in files.delete_unused_files(spark, root, asked, store).collect()}
    assert report == {"f0": (0, True), "f1": (1, False), "f2": (2, False), "f4": (0, True)}
    assert sorted(r[0] for r in read_table(spark, root, "dir_entry").select("file_id").collect()) == ["a", "c", "f1", "f2", "f3"]
    assert sorted(r[0] for r in read_table(spark, root, "file_meta").select("file_id").collect()) == ["f1", "f2", "f3"]


def test_tables_of_a_request():
    asset = asset_for_request("person", "person_id", [REQUESTABLE["Condition"]], "concept", CLINICAL)
    assert [(r.from_table, r.from_column, r.to_table) for r in asset.relationships] == [
        ("person", "person_id", "condition_occurrence"), ("condition_occurrence", "condition_concept_id", "concept"),
        ("condition_occurrence", "condition_type_concept_id", "concept")]
    # stored the other way round, and reached through a table that was not asked for
    chain = [Relationship("x", "visit", "person_id", "person", "person_id"), Relationship("y", "note", "visit_id", "visit", "visit_id")]
    assert [(r.from_table, r.to_table) for r in asset_for_request("person", "person_id", ["note"], "concept", chain).relationships] == [
        ("person", "visit"), ("visit", "note")]
    with pytest.raises(SnapshotError):
        asset_for_request("person", "person_id", ["biosample"], "concept", CLINICAL)


def test_rows_of_a_request(spark):
    root = repository(spark, {"person": [person("p1", None, 1, race=7104), person("p2", None, 2)],
                              "condition_occurrence": [condition("c1", None, 1, 1, 50), condition("c2", None, 2, 2, 51), condition("c3", None, 3, 1, 99)],
                              "concept": [(i, "n", "Condition", "v", "c", "S", "x", None, None, None) for i in (1, 50, 51, 7104)]})
    repo = Repository(spark, root)
    assert sorted(map(tuple, members_of_request(repo, snapshots.RACE_COHORT, ["Condition"]).collect())) == [
        ("concept", "1"), ("concept", "50"), ("condition_occurrence", "c1"), ("condition_occurrence", "c3"), ("person", "p1")]
    with pytest.raises(SnapshotError):
        members_of_request(repo, snapshots.RACE_COHORT, ["Condition", "Drug"])
    with pytest.raises(SnapshotError):
        members_of_request(Repository(spark, repository(spark, {})), snapshots.RACE_COHORT, ["Condition"])
