"""Every job with a SQL statement beside it returns the same rows as DuckDB
running that statement over the same tables."""

import importlib
import os
import pkgutil

import pytest

import vlake.plans as plans
from tests.compare import diff, duck, duck_rows, spark_rows


def _jobs():
    found = {}
    for m in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"vlake.plans.{m.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                found[name] = fn
    names = sorted(f[:-4] for f in os.listdir(plans.SQL_DIR) if f.endswith(".sql"))
    return [(n, found[n]) for n in names if n in found]


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    con = duck(root)
    expected = duck_rows(con, plans.reference_sql(name))
    got = spark_rows(job(spark, root))
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, (len(got), len(expected), only_spark, only_sql)
