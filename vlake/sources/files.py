"""Readers for control files in storage: JSON lines, inline records and
row-id lists, with a bad-record budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_jsonl(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """JSON-lines files read with a declared schema; unknown keys are ignored
    and unparsable lines keep their text in ``_corrupt_record``."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).option("dateFormat", "yyyy-MM-dd").json(paths))


# How control files in CSV are written and read: values may hold quotes, separators, spaces at
# their ends and line breaks; an empty field is null.
CSV_FORMAT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
RECORDS_PER_FILE = 1_000_000  # one task reads a file, since only a parser that begins at its start knows where records end


def write_csv_records(df: DataFrame, folder: str) -> None:
    """Write rows without nested values as CSV control files of bounded length."""
    df.write.options(**CSV_FORMAT).option("maxRecordsPerFile", RECORDS_PER_FILE).csv(folder)


def read_csv_records(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Records of CSV control files whose header names the columns of ``schema``; quoted values may span lines.

    Records that do not fit keep their text in ``_corrupt_record``; a wrong header fails.
    """
    with_corrupt = T.StructType([T.StructField(f.name, f.dataType) for f in schema] + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt).options(**CSV_FORMAT).option("multiLine", "true").option("enforceSchema", "false")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(paths))


def read_row_ids(spark: SparkSession, glob: str) -> DataFrame:
    """Row ids listed one per line in CSV files (wildcards allowed)."""
    ids = spark.read.schema("row_id string").csv(glob)
    if ids.limit(1).isEmpty():
        raise ValueError(f"no row ids found under {glob}")
    return ids.where(F.col("row_id").isNotNull())


class TooManyBadRecords(ValueError):
    pass


def split_bad_records(df: DataFrame, max_bad: int = 0, bad=None) -> tuple[DataFrame, DataFrame, int]:
    """(good rows, bad rows, bad count); fail when more than ``max_bad`` rows are bad.

    ``bad`` defaults to rows with a corrupt-record text. One count job decides.
    """
    cond = bad if bad is not None else F.col(CORRUPT).isNotNull()
    cond = F.coalesce(cond, F.lit(True))
    # Spark refuses a query reading only the corrupt-record column of a raw
    # file scan, so the count also reads one declared column.
    other = [c for c in df.columns if c != CORRUPT][0]
    n_bad = df.agg(F.count_if(cond).alias("bad"), F.count(other).alias("_")).first()["bad"]
    if max_bad >= 0 and n_bad > max_bad:
        raise TooManyBadRecords(f"{n_bad} bad records, at most {max_bad} allowed")
    good = df.where(~cond)
    if CORRUPT in df.columns:
        good = good.drop(CORRUPT)
    return good, df.where(cond), n_bad
