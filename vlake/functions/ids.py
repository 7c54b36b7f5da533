"""Identifier helpers: name-based file ids and object-access (DRS) URIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uuid3_from_md5(m: Column) -> Column:
    """Format a 32-hex MD5 as a version-3 UUID: version nibble 3, variant 10xx.

    Pure string surgery, so it runs inside codegen with no UDF.
    """
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(m, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(F.substring(m, 1, 8), F.lit("-"), F.substring(m, 9, 4), F.lit("-3"),
                    F.substring(m, 14, 3), F.lit("-"), variant, F.substring(m, 18, 3), F.lit("-"),
                    F.substring(m, 21, 12))


def predictable_file_id(full_path: Column, md5: Column, size: Column) -> Column:
    """Name-based id of a file: UUIDv3 of ``full_path#md5#size`` (UTF-8, no namespace)."""
    content = F.concat_ws("#", full_path, md5, size.cast("string"))
    return uuid3_from_md5(F.md5(F.encode(content, "UTF-8")))


def drs_uri(host: str, file_id: Column, snapshot_id: Column | None = None) -> Column:
    """``drs://host/v2_<file>`` or, with a snapshot, ``drs://host/v1_<snapshot>_<file>``."""
    if snapshot_id is None:
        return F.concat(F.lit(f"drs://{host}/v2_"), file_id)
    return F.concat(F.lit(f"drs://{host}/v1_"), snapshot_id, F.lit("_"), file_id)


def drs_uris(host: str, ids: Column) -> Column:
    """``drs_uri`` over every element of an array, order kept."""
    return F.transform(ids, lambda x: F.concat(F.lit(f"drs://{host}/v2_"), x))


def parse_drs(df: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Adds ``host, version, snapshot_id, file_id, valid`` parsed from an object URI.

    Accepted: ``drs://host/v1_<snapshot>_<file>``, ``drs://host/v2_<file>`` and
    the compact ``drs://host:<id>``. Anything else is invalid, all fields null.
    Computed in steps so each regular expression runs once per row.
    """
    uri = F.col(uri_col)
    step = df.withColumn("_auth", F.when(uri.startswith("drs://"), F.regexp_extract(uri, r"^drs://([^/]*)", 1)))
    compact = F.instr(F.col("_auth"), ":") > 0
    step = step.withColumn("_host", F.when(compact, F.substring_index("_auth", ":", 1)).otherwise(F.col("_auth")))
    step = step.withColumn("_id", F.when(compact, F.substring(F.col("_auth"), F.instr(F.col("_auth"), ":") + 1, 1 << 30))
                           .otherwise(F.regexp_replace(F.regexp_extract(uri, r"^drs://[^/]*/(.*)$", 1), "/", "")))
    step = step.withColumn("_parts", F.split("_id", "_"))
    version = F.element_at("_parts", 1)
    n = F.size("_parts")
    ok = F.coalesce(F.col("_auth").isNotNull() & (((version == "v1") & (n == 3)) | ((version == "v2") & (n == 2))),
                    F.lit(False))
    step = step.withColumn("valid", ok)
    return step.select(
        *[c for c in df.columns],
        F.when(F.col("valid"), F.col("_host")).alias("host"),
        F.when(F.col("valid"), version).alias("version"),
        F.when(F.col("valid") & (version == "v1"), F.element_at("_parts", 2)).alias("snapshot_id"),
        F.when(F.col("valid"), F.element_at("_parts", -1)).alias("file_id"),
        "valid")
