"""Small rules on hand-written rows: JSON lines, cohorts, commits, queries, statistics."""

import pytest
from pyspark.sql import functions as F

from vlake.operators.cohort import cohort_condition
from vlake.operators.stats import numeric_stats
from vlake.sources.landing import is_object, is_string
from vlake.sources.tables import read_table


def test_a_line_is_one_object_and_nothing_else(spark):
    # made-up control-file lines, some of them broken on purpose
    lines = {'{"a": 1}': True, ' {"a": "x]"} ': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a":': False, "null": False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(df.select("line", is_object(F.col("line"))).collect()) == lines


def test_only_strings_are_paths(spark):
    lines = {'{"targetPath": "/a"}': True, '{"targetPath": 5}': False, '{"targetPath": null}': False, "{}": False, "x": False}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(df.select("line", is_string("line", "targetPath")).collect()) == lines


def test_no_cohort_selects_everybody(spark):
    assert spark.range(3).where(cohort_condition([])).count() == 3


def test_statistics_of_numeric_arrays(spark):
    df = spark.createDataFrame([([3, 9],), ([],), (None,), ([-1],)], "v array<int>")
    assert [tuple(r) for r in numeric_stats(df, ["v"]).collect()] == [("v", -1.0, 9.0)]
