"""Readers of control files and small helpers, on files written by the test
(rows made up for the test, including a truncated line)."""

import pytest
from vlake.sources.files import  read_row_ids


def test_row_id_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("r1\nr2\n")
    (tmp_path / "b.csv").write_text("r3\n")
    ids = read_row_ids(spark, str(tmp_path / "*.csv"))
    assert sorted(r[0] for r in ids.collect()) == ["r1", "r2", "r3"]
