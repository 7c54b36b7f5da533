"""Recorded states: atomic replacement, branches, schema changes and compaction."""

import os
from dataclasses import replace

import pytest

from tests.build import person, repository, tomb, tx_rows
from vlake.operators.live import Repository
from vlake.plans import transactions
from vlake.sources import state as st
from vlake.sources.tables import read_table


def ids(df):
    return sorted(r["row_id"] for r in df.collect())


def test_readers_switch_to_all_replaced_tables_at_once(spark):
    root = repository(spark, {"person": [person("a", None, 1), person("b", None, 2)], "tombstone": [tomb("person", "a")]})
    before = read_table(spark, root, "person")
    stale = st.current_state(spark, root)
    st.replace_tables(spark, root, {"person": before.where("row_id = 'b'"), "tombstone": read_table(spark, root, "tombstone").limit(0)})
    assert ids(read_table(spark, root, "person")) == ["b"] and read_table(spark, root, "tombstone").count() == 0
    assert ids(before) == ["a", "b"]  # begun before the switch
    assert read_table(spark, root, "biosample").count() == 0  # still readable
    with pytest.raises(st.StateConflict):
        st.record_state(spark, root, replace(stale, folders={}))
    assert ids(read_table(spark, root, "person")) == ["b"]


def test_rolled_back_rows_are_removed(spark):
    root = repository(spark, {"person": [person("a", None, 1), person("b", "bad", 2), person("c", "open", 3)],
                              "tombstone": [tomb("person", "a", "bad"), tomb("person", "a"), tomb("person", "c", "open")],
                              "txlog": tx_rows("bad", "rolled_back") + tx_rows("open", "active")})
    spark.createDataFrame([("a", 1), ("b", 1)], "row_id string, n int").write.parquet(f"{root}/person_row_meta.parquet")
    transactions.remove_rolled_back(spark, root)
    assert ids(read_table(spark, root, "person")) == ["a", "c"] and ids(read_table(spark, root, "person_row_meta")) == ["a"]
    assert sorted((r["row_id"], r["transaction_id"] or "") for r in read_table(spark, root, "tombstone").collect()) == [("a", ""), ("c", "open")]
