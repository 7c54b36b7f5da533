"""Integer-range layout: bucket rule and partition pruning on read."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from vlake.functions.partitions import bucket_range, int_bucket
from vlake.sources.layout import read_int_range, write_int_partitioned


def test_bucket_rule(spark):
    df = spark.createDataFrame([(v,) for v in [None, 1899, 1900, 1909, 1910, 2019, 2020, 2500]], "y int")
    got = {r["y"]: r["b"] for r in df.select("y", int_bucket("y", 1900, 2020, 10).alias("b")).collect()}
    assert got == {None: None, 1899: None, 1900: 0, 1909: 0, 1910: 1, 2019: 11, 2020: None, 2500: None}
    assert bucket_range(1955, 1972, 1900, 2020, 10) == [5, 6, 7]
    assert bucket_range(2030, 2040, 1900, 2020, 10) == []


def test_range_read_prunes(spark):
    df = spark.createDataFrame([(i, 1880 + i) for i in range(160)], "id int, y int")
    path = os.path.join(tempfile.mkdtemp(prefix="vlake-layout-"), "t")
    write_int_partitioned(df, "y", 1900, 2020, 10, path)
    got = read_int_range(spark, path, "y", 1955, 1972, 1900, 2020, 10)
    assert sorted(r["y"] for r in got.collect()) == list(range(1955, 1973))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    plan = buf.getvalue()
    assert "PartitionFilters" in plan and "_bucket" in plan
    outside = read_int_range(spark, path, "y", 1880, 1890, 1900, 2020, 10)
    assert outside.count() == 11
    assert df.where(F.col("y").between(1880, 1890)).count() == 11
