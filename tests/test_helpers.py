"""Small operators: ingest dates, duplicate-key refusal, aliases, lookups."""

import datetime as dt

import pytest

from vlake.operators.filetree import lookup, resolve_aliases
from vlake.operators.live import with_ingest_date
from vlake.operators.snapshot import tables_with_duplicate_keys
from vlake.operators.transactions import transaction_by_id
from tests.build import tx_rows


def test_ingest_date_and_duplicates(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "row_id string, k int")
    meta = spark.createDataFrame([("a", dt.datetime(2022, 3, 4, 23, 0))], "row_id string, ingest_time timestamp")
    got = {r["row_id"]: r["ingest_date"] for r in with_ingest_date(rows, meta).collect()}
    assert got == {"a": dt.date(2022, 3, 4), "b": None, "c": None}
    dups = tables_with_duplicate_keys({"t1": rows, "t2": rows.where("k = 2")}, {"t1": "k", "t2": "k"})
    assert [r[0] for r in dups.collect()] == ["t1"]


def test_aliases_and_lookup(spark):
    ids = spark.createDataFrame([("x",), ("y",)], "object_id string")
    aliases = spark.createDataFrame([("x", "f1")], "alias_id string, file_id string")
    got = {r["object_id"]: r["file_id"] for r in resolve_aliases(ids, aliases).collect()}
    assert got == {"x": "f1", "y": "y"}
    entries = spark.createDataFrame([("f1", True, "/a", "b.txt")], "file_id string, is_file_ref boolean, path string, name string")
    assert lookup(entries, "/a/b.txt").count() == 1 and lookup(entries, file_id="f1").count() == 1


def test_transaction_lookup(spark):
    log = spark.createDataFrame(tx_rows("t1", "committed"),
                                "transaction_id string, status string, lock string, description string, "
                                "created_at timestamp, created_by string, terminated_at timestamp, terminated_by string")
    assert transaction_by_id(log, "t1").first()["status"] == "committed"
    with pytest.raises(KeyError):
        transaction_by_id(log, "t2")
