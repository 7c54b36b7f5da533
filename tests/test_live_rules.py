"""Visibility rules of the live view on small made-up repositories."""

from vlake.operators.live import Repository
from vlake.plans import live_views
from tests.build import person, repository, tomb, ts, tx_rows


def _ids(df):
    return sorted((r["table_name"], r["row_id"]) for r in df.collect())


def test_visibility_rules(spark):
    txlog = (tx_rows("c1", "committed", 0, 10) + tx_rows("open", "active", 1)
             + tx_rows("rb", "rolled_back", 2, 3) + tx_rows("late", "committed", 0, 400))
    root = repository(spark, {
        "person": [person("r_null", None, 1), person("r_unknown", "nope", 2), person("r_c1", "c1", 3),
                   person("r_open", "open", 4), person("r_rb", "rb", 5), person("r_tomb_open", None, 6),
                   person("r_tomb_twice", None, 7), person("r_late", "late", 8)],
        "tombstone": [tomb("person", "r_tomb_open", "open"), tomb("person", "r_tomb_twice", None),
                      tomb("person", "r_tomb_twice", "c1"), tomb("biosample", "r_null", None)],
        "txlog": txlog + txlog[:1],
    })
    got = _ids(live_views.live_view(spark, root))
    assert got == [("person", r) for r in sorted(["r_null", "r_unknown", "r_c1", "r_tomb_open", "r_late"])]
    # As of day 100 the late commit has not happened yet.
    as_of = _ids(Repository(spark, root, as_of=ts(100)).live_row_ids())
    assert ("person", "r_late") not in as_of and ("person", "r_c1") in as_of
    # Inside the open transaction its row is visible and its tombstone takes effect.
    own = Repository(spark, root, own_tx="open").live("person")
    own_ids = sorted(r["row_id"] for r in own.collect())
    assert "r_open" in own_ids and "r_tomb_open" not in own_ids
    diff = sorted((r["transaction_id"], r["row_id"], r["change"])
                  for r in live_views.live_view_own_tx(spark, root).collect())
    assert diff == [("open", "r_open", "added"), ("open", "r_tomb_open", "removed")]


def test_counts_include_empty_tables(spark):
    root = repository(spark, {"person": [person("a", None, 1)]})
    got = {r["table_name"]: r["row_count"] for r in live_views.live_row_counts(spark, root).collect()}
    assert got == {"person": 1, "condition_occurrence": 0, "biosample": 0}


def test_random_rows_properties(spark, root):
    live = {r["row_id"]: r["person_id"] for r in Repository(spark, root).live("person").collect()}
    got = live_views.random_rows(spark, root).collect()
    assert len(got) == min(100, len(live))
    assert len({r["row_id"] for r in got}) == len(got)
    assert all(live[r["row_id"]] == r["person_id"] for r in got)
    small = repository(spark, {"person": [person(f"r{i}", None, i) for i in range(7)]})
    assert live_views.random_rows(spark, small).count() == 7


def test_preview_empty_page_keeps_counts(spark):
    from vlake.operators.preview import preview
    root = repository(spark, {"person": [person(f"r{i}", None, i, year=1950 + i) for i in range(5)]})
    live = Repository(spark, root).live("person")
    page = preview(live, ["row_id"], "where year_of_birth >= 1952", sort="year_of_birth", offset=10)
    assert page.rows.count() == 0
    assert page.totals() == (5, 3)
    try:
        preview(live, ["row_id"], None, sort="nope")
        raise AssertionError("unknown sort column accepted")
    except ValueError:
        pass
