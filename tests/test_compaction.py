"""Compaction keeps the current live view and every open transaction's view,
and removes rows nobody can see any more."""

import os

from tests.compare import diff, spark_rows
from vlake.plans import live_views, transactions
from vlake.sources.state import branch
from vlake.sources.tables import DATASET_TABLES, read_table


def test_views_unchanged_by_compaction(spark, tmp_path):
    for sf in ("sf0.01", "odd"):
        root, target = os.path.join(os.environ["TEST_DATA_DIR"], sf), str(tmp_path / sf)
        branch(spark, root, target, [*DATASET_TABLES, "tombstone", "txlog"])
        kept = transactions.compact_table(spark, root).where("kind = 'row'").groupBy("table_name").count()
        transactions.compact(spark, target)
        # Views as of an earlier instant are not kept: compaction drops rows
        # whose deletion committed, which such a view could still see.
        for job in (live_views.live_view, live_views.live_view_own_tx):
            before, after = spark_rows(job(spark, root)), spark_rows(job(spark, target))
            assert diff(before, after) == ([], []), (sf, job.__name__)
        counts = dict(kept.collect())
        for t in DATASET_TABLES:
            assert counts[t] == read_table(spark, target, t).count() < read_table(spark, root, t).count()
        assert read_table(spark, target, "tombstone").count() < read_table(spark, root, "tombstone").count()
