"""Transaction visibility and the live view of append-only tables.

A raw row is visible when its transaction is null, unknown to the log, or has
a ``committed`` log row (optionally: committed no later than an instant). A
tombstone hides a row only when the tombstone itself is visible. The live view
of a table is its visible raw rows minus those with a visible tombstone of the
same table.

Plan shape: the hidden-transaction set is derived from the log (one small
aggregate); raw tables are anti-joined with it, which Spark's size-checked
planner turns into a broadcast when the set is small and a shuffle otherwise.
The tombstone anti-join is keyed by ``(table_name, row_id)``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.sources.tables import DATASET_TABLES, read_table


def instant(value) -> dt.datetime:
    """A point in time as an aware UTC datetime (naive values and text are UTC),
    so the result does not depend on the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def committed_ids(txlog: DataFrame, as_of=None) -> DataFrame:
    """Transaction ids that count as committed (before ``as_of`` when given)."""
    cond = F.col("status") == "committed"
    if as_of is not None:
        cond = cond & (F.col("terminated_at") <= F.lit(instant(as_of)))
    return txlog.where(cond).select("transaction_id").distinct()


def hidden_ids(txlog: DataFrame, as_of=None) -> DataFrame:
    """Transaction ids known to the log that do not count as committed."""
    known = txlog.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    return known.join(committed_ids(txlog, as_of), "transaction_id", "left_anti")


def open_ids(txlog: DataFrame) -> DataFrame:
    """Transactions with no committed and no rolled-back row."""
    ended = txlog.where(F.col("status").isin("committed", "rolled_back")).select("transaction_id")
    return (txlog.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
            .join(ended, "transaction_id", "left_anti"))


def rolled_back_ids(txlog: DataFrame) -> DataFrame:
    """Transactions with a rolled-back row and no committed row."""
    committed = txlog.where(F.col("status") == "committed").select("transaction_id")
    return (txlog.where(F.col("status") == "rolled_back").select("transaction_id").distinct()
            .join(committed, "transaction_id", "left_anti"))


def visible(df: DataFrame, hidden: DataFrame) -> DataFrame:
    """Rows whose ``transaction_id`` is not hidden (null ids never match, so stay).

    Old rows carry no transaction id and may be most of a table; joined on the
    bare column they would all hash to one shuffle partition whenever the
    join is not broadcast. Their key is replaced by a value no transaction id
    can take (a NUL byte and the row id), which spreads them evenly and still
    never matches.
    """
    if "row_id" not in df.columns:
        return df.join(hidden, "transaction_id", "left_anti")
    key = F.coalesce(F.col("transaction_id"), F.concat(F.lit("\u0000"), F.col("row_id")))
    return (df.withColumn("_tx_key", key)
            .join(hidden.select(F.col("transaction_id").alias("_tx_key")), "_tx_key", "left_anti")
            .drop("_tx_key"))


def effective_tombstones(tombstone: DataFrame, hidden: DataFrame, table: str | None = None) -> DataFrame:
    """Visible tombstones as ``(table_name, row_id)``."""
    t = tombstone if table is None else tombstone.where(F.col("table_name") == table)
    return visible(t.select("table_name", "row_id", "transaction_id"), hidden).select("table_name", "row_id")


def live(raw: DataFrame, table: str, tombstone: DataFrame, hidden: DataFrame) -> DataFrame:
    """Live rows of one raw table, all of its columns."""
    tombs = effective_tombstones(tombstone, hidden, table).select("row_id")
    return visible(raw, hidden).join(tombs, "row_id", "left_anti")


class Repository:
    """A repository folder: raw tables, tombstones and the transaction log.

    ``as_of`` turns every live view into the view as it stood at that instant;
    ``own_tx`` is the view seen inside an open transaction (its own writes count).
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, own_tx: str | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.own_tx = own_tx
        self._frames: dict[str, DataFrame] = {}

    def _memo(self, key: str, build) -> DataFrame:
        # One DataFrame per derived table, so a plan that uses it twice holds
        # identical sub-plans and Spark reuses their exchanges.
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def table(self, name: str) -> DataFrame:
        return self._memo(f"table:{name}", lambda: read_table(self.spark, self.root, name))

    @property
    def txlog(self) -> DataFrame:
        return self.table("txlog")

    @property
    def tombstone(self) -> DataFrame:
        return self.table("tombstone")

    def hidden(self) -> DataFrame:
        def build():
            h = hidden_ids(self.txlog, self.as_of)
            if self.own_tx is not None:
                h = h.where(F.col("transaction_id") != self.own_tx)
            return h
        return self._memo("hidden", build)

    def live(self, name: str) -> DataFrame:
        return self._memo(f"live:{name}", lambda: live(self.table(name), name, self.tombstone, self.hidden()))

    def live_row_ids(self, tables=DATASET_TABLES) -> DataFrame:
        """``(table_name, row_id)`` of live rows of several tables in one plan.

        The raw tables are unioned first so the tombstone anti-join is a single
        join keyed by table and row id.
        """
        hidden = self.hidden()
        raw = reduce(DataFrame.unionByName, [
            self.table(t).select(F.lit(t).alias("table_name"), "row_id", "transaction_id")
            for t in tables])
        tombs = effective_tombstones(self.tombstone.where(F.col("table_name").isin(*tables)), hidden)
        return visible(raw, hidden).select("table_name", "row_id").join(
            tombs, ["table_name", "row_id"], "left_anti")


def strip_where(text: str | None) -> str | None:
    """Normalise a user filter: drop an optional leading ``where`` and outer spaces."""
    if text is None:
        return None
    t = text.strip()
    if t.lower().startswith("where") and (len(t) == 5 or not (t[5].isalnum() or t[5] == "_")):
        t = t[5:].strip()
    if t.startswith("(") and t.endswith(")"):
        inner = t[1:-1].strip()
        if inner.lower().startswith("where "):
            t = inner[5:].strip()
    return t or None


def user_filter(text: str | None) -> Column:
    """A user filter text as a Column (``TRUE`` when empty)."""
    t = strip_where(text)
    return F.lit(True) if t is None else F.expr(f"({t})")


def with_ingest_date(live_rows: DataFrame, row_meta: DataFrame) -> DataFrame:
    """Adds ``ingest_date`` (day of ingestion from row metadata) for tables laid
    out by ingest date; rows without metadata get null."""
    meta = row_meta.select("row_id", F.to_date("ingest_time").alias("ingest_date"))
    return live_rows.join(meta, "row_id", "left")
