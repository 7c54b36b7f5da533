"""Parsing of landed control-file lines.

The landing table holds one row per line of a control file. These helpers
parse lines as JSON objects against a declared schema and tell apart lines
that are not one object, values that do not fit their declared type, and
missing values, all with built-in JSON functions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a file-load request line.
FILE_REQUEST = T.StructType([
    T.StructField("sourcePath", T.StringType()),
    T.StructField("targetPath", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("mimeType", T.StringType()),
    T.StructField("md5", T.StringType()),
])

# Declared schemas of dataset rows arriving as JSON lines. Dates arrive as
# text and are parsed strictly as yyyy-mm-dd afterwards.
BIOSAMPLE = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("person_ids", T.ArrayType(T.LongType())),
    T.StructField("date_collected", T.DateType()),
    T.StructField("derived_from", T.StringType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("vcf_file_ref", T.StringType()),
    T.StructField("index_file_refs", T.ArrayType(T.StringType())),
    T.StructField("read_count", T.LongType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

PERSON = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("gender_concept_id", T.LongType()),
    T.StructField("year_of_birth", T.IntegerType()),
    T.StructField("month_of_birth", T.IntegerType()),
    T.StructField("day_of_birth", T.IntegerType()),
    T.StructField("birth_datetime", T.TimestampType()),
    T.StructField("race_concept_id", T.LongType()),
    T.StructField("ethnicity_concept_id", T.LongType()),
    T.StructField("person_source_value", T.StringType()),
])

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def distinct_lines(landing: DataFrame) -> DataFrame:
    """Landing rows with exact repeats removed."""
    return landing.dropDuplicates()


def is_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    ``json_object_keys`` alone accepts text behind the object; as the only element of
    an array such a line does not parse or counts as more than one.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(line).isNotNull() & alone, F.lit(False))


def is_string(line: str, key: str) -> Column:
    """True when ``key`` of the JSON object in column ``line`` holds a string."""
    return F.coalesce(F.expr(f"schema_of_variant(variant_get(try_parse_json({line}), '$.{key}'))") == "STRING", F.lit(False))


def _text_schema(schema: T.StructType) -> T.StructType:
    """Same fields, dates and timestamps read as text for strict parsing."""
    fields = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.DateType, T.TimestampType)):
            t = T.StringType()
        fields.append(T.StructField(f.name, t))
    return T.StructType(fields)


def _typed(f: T.StructField, parsed: Column) -> Column:
    v = parsed[f.name]
    if isinstance(f.dataType, T.DateType):
        return F.when(v.rlike(DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))
    if isinstance(f.dataType, T.TimestampType):
        return F.try_to_timestamp(v)
    return v


def parse_lines(df: DataFrame, schema: T.StructType, line_col: str = "line",
                relaxed: dict | None = None) -> DataFrame:
    """Adds the declared columns plus ``_object`` and ``_misfit``.

    ``_object``: the line is one JSON object. ``_misfit``: some key is present
    with a non-null value that does not fit its declared type (the raw text of
    each key comes from ``json_tuple`` and is compared with the typed value).
    Missing keys give null; missing arrays stay null here. ``relaxed`` maps a
    field name to a Column telling when its raw value is acceptable anyway.
    """
    text = _text_schema(schema)
    names = [f.name for f in schema.fields]
    raw_names = [f"_raw_{n}" for n in names]
    parsed = F.from_json(F.col(line_col), text)
    out = df.withColumn("_object", is_object(F.col(line_col)))
    out = out.select("*", F.json_tuple(F.col(line_col), *names).alias(*raw_names))
    out = out.withColumn("_p", F.when(F.col("_object"), parsed))
    misfit = F.lit(False)
    for f, raw in zip(schema.fields, raw_names):
        typed = _typed(f, F.col("_p"))
        bad = F.col(raw).isNotNull() & typed.isNull()
        if isinstance(f.dataType, T.DateType):
            bad = F.col(raw).isNotNull() & (~F.col(raw).rlike(DATE_PATTERN)
                                             | F.try_to_date(F.col(raw), "yyyy-MM-dd").isNull())
        if relaxed and f.name in relaxed:
            bad = bad & ~relaxed[f.name]
        misfit = misfit | F.coalesce(bad, F.lit(False))
        out = out.withColumn(f.name, F.when(F.col("_object"), typed))
    out = out.withColumn("_misfit", F.col("_object") & misfit)
    return out.drop("_p", *raw_names)


def file_requests(landing: DataFrame) -> DataFrame:
    """Distinct file-load requests whose ``targetPath`` is a string.

    Returns ``request_id, load_tag, file_name, line_no, source_path,
    target_path, description, mime_type, md5``.
    """
    lines = distinct_lines(landing.where(F.col("strategy") == "file_load"))
    p = F.from_json(F.col("line"), FILE_REQUEST)
    return (lines.where(is_object(F.col("line"))).withColumn("_p", p)
            .where(F.col("_p.targetPath").isNotNull() & is_string("line", "targetPath"))
            .select("request_id", "load_tag", "file_name", "line_no", "landed_at",
                    F.col("_p.sourcePath").alias("source_path"),
                    F.col("_p.targetPath").alias("target_path"),
                    F.col("_p.description").alias("description"),
                    F.col("_p.mimeType").alias("mime_type"),
                    F.col("_p.md5").alias("md5")))
