"""Copying a table into another repository through CSV control files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vlake.operators.dml import Writer, now
from vlake.sources.files import read_csv_records, split_bad_records, write_csv_records
from vlake.sources.tables import read_table


class CopyError(RuntimeError):
    """The rows read back are not those written; nothing was committed."""


def copy_rows(spark: SparkSession, rows: DataFrame, root: str, table: str, folder: str) -> None:
    """Write ``rows`` as control files in ``folder`` and ingest them into a table of the repository at ``root``.

    Every value arrives as it was, but an empty text becomes null. Copied rows get new row
    ids. One bad record, or another number of rows, fails the copy.
    """
    columns = [c for c in read_table(spark, root, table).columns if c not in ("row_id", "transaction_id")]
    rows = rows.select(*columns)
    write_csv_records(rows, folder)
    ingest_records(spark, root, table, folder, rows.count())


def ingest_records(spark: SparkSession, root: str, table: str, folder: str, expected: int) -> None:
    """Append CSV control files to a table in one transaction, if all of the ``expected`` records are sound."""
    schema = read_table(spark, root, table).drop("row_id", "transaction_id").schema
    good, _, _ = split_bad_records(read_csv_records(spark, folder, schema))
    writer = Writer(spark, root)
    transaction = writer.begin(f"copy into {table}")
    written = writer.append_rows(table, good.selectExpr(f"'{transaction}' as transaction_id", "*"), schema.names, now())
    n = written.count()
    if n != expected:
        writer.rollback(transaction)
        raise CopyError(f"{n} of {expected} rows arrived in {table}")
    writer.commit(transaction)
