"""Recorded loads, copies through control files and the stored journal."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.build import repository, tomb, tx_rows
from vlake.operators.file_loads import place_files
from vlake.plans import copies, transactions
from vlake.session import scratch_path
from vlake.sources.files import TooManyBadRecords
from vlake.sources.state import append_tables, current_state
from vlake.sources.tables import read_table

HISTORY = ("load_tag string, load_time timestamp, source_name string, target_path string, state string, file_id string, "
           "checksum_crc32c string, checksum_md5 string, error string")
META = ("file_id string, mime_type string, load_tag string, file_created_date timestamp, gspath string, checksum_crc32c string, "
        "checksum_md5 string, user_specified_md5 boolean, size bigint")


def result(tag, day, path, file_id, md5="m", state="succeeded"):
    return tag, dt.datetime(2021, 1, day), f"src/{file_id}", path, state, file_id, "c", md5, None


def test_equal_results_but_for_one_column(spark):
    a, b = result("t", 1, "/x", "f"), (*result("t", 1, "/x", "f")[:6], "other", "m", None)
    entries = spark.createDataFrame([], "is_file_ref boolean, path string, name string, file_id string, load_tag string")
    assert sorted(r["outcome"] for r in place_files(spark.createDataFrame([a, b], HISTORY), entries).collect()) == ["existing", "placed"]


ROW = "row_id string, transaction_id string, n bigint, text string, day date, at timestamp, x double"


def test_copies_keep_every_value(spark):
    texts = ['a"b', '"', '""', " lead", "trail ", "a,b", "x\ny", "x\r\ny", "\n", "é\\", "\\\"", "#c", None, "null", "\t", "'", "a" * 200_000]
    rows = [(None, None, i, t, dt.date(2020, 1, 31) if i % 2 else None, dt.datetime(2020, 1, 1, 2, 3, 4, 56789), i / 3) for i, t in enumerate(texts)]
    rows += [rows[0], (None, None, 99, "", None, None, None), (None,) * 7]
    source = spark.createDataFrame(rows, ROW)
    root = repository(spark, {})
    spark.createDataFrame([], ROW).write.parquet(f"{root}/notes.parquet")
    copies.copy_rows(spark, source.repartition(3), root, "notes", scratch_path(spark, "copy"))
    got = read_table(spark, root, "notes")
    expected = sorted([(r[2], r[3] or None, *r[4:]) for r in rows], key=repr)
    assert sorted([tuple(r)[2:] for r in got.collect()], key=repr) == expected
    assert got.select(F.count_distinct("row_id")).first()[0] == len(rows)


@pytest.mark.parametrize("line, error", [("1,x", TooManyBadRecords), ("one,x,,,", TooManyBadRecords), ("1,x,,,,", TooManyBadRecords), ("1,x,,,", copies.CopyError)])
def test_bad_copies_fail(spark, tmp_path, line, error):
    root = repository(spark, {})
    spark.createDataFrame([], ROW).write.parquet(f"{root}/notes.parquet")
    (tmp_path / "part.csv").write_text(f"n,text,day,at,x\n{line}\n")
    with pytest.raises(error):
        copies.ingest_records(spark, root, "notes", str(tmp_path), 2)
    assert read_table(spark, root, "txlog").where("status = 'committed'").count() == 0


def test_one_page_of_the_journal(spark):
    tombs = [tomb("person", f"r{i}", f"t{i}", when=i) for i in range(5)] + [tomb("person", "s", "t3", when=9), tomb("biosample", "r", "t1"), tomb("person", "q")]
    root = repository(spark, {"tombstone": tombs, "txlog": tx_rows("t2", "rolled_back") + tx_rows("t1", "committed")})
    append_tables(spark, root, {"journal": transactions.deletion_entries(read_table(spark, root, "tombstone"))})
    page = transactions.read_journal(spark, root, "table", "person", 1, 2).collect()
    assert [(r["transaction_id"], r["mutation"], r["entry_type"], r["user_email"]) for r in page] == [
        ("t4", '{"TRANSACTION":"t4","ROWS_DELETED":1}', "DELETE", "someone"), ("t1", '{"TRANSACTION":"t1","ROWS_DELETED":1}', "DELETE", "someone")]
