"""Prepare a collection of documents for training, stage by stage.

Every stage reads what the one before kept, as a table in the shared folder, so a lost
executor never costs more than the stage at work. All stages but the last return the
columns of ``documents``. Further columns are carried along under any name, also one
that an operator gives to its own results. Stages that use Python limit the size of the
session's Arrow batches, so that long texts do not fill an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.llm import credentials, decontaminate, jaccard, languages, pieces
from vlake.llm.queries import piece_model
from vlake.session import limit_batches, stored
from vlake.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``text`` and, as the struct ``others``, all other columns, whose names then meet none that an operator adds."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others"))


def _together(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, those in ``changed`` with new values."""
    own = lambda c: F.col("text") if c == "text" else F.col(f"others.`{c}`")
    return found.select(*(changed.get(c, own(c)).alias(c) for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and fill in missing languages.

    Where no document has a language to learn from, only those without letters are dropped.
    """
    limit_batches(spark)
    model = languages.train(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(_apart(docs), model).where("lang_pred <> 'und' and score >= 0.5")
    return _together(found, docs, lang=F.coalesce("others.lang", "lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word n-grams.

    Rows are told apart by a number of their own, so ids may be null or repeated; a null id counts as the smallest.
    """
    limit_batches(spark)
    rows = stored(_apart(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard.link_documents(rows.select(F.col("row").alias("doc"), "text"), size=5, percent=80)
    members = stored(groups.select(F.col("doc").alias("row"), "component")
                     .join(rows.select("row", "others.doc_id"), "row"), "grouped-documents")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    copies = stored(members.select("row").join(first, "row", "left_anti"), "copies")  # of known size, so a short list is broadcast
    return _together(rows.join(copies, "row", "left_anti"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _apart(docs).withColumn("doc_id", F.col("others.doc_id"))
    return _together(decontaminate.without_contaminated(rows, read_table(spark, sf_dir, "benchmark")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    samples = credentials.random_samples(spark).unionByName(credentials.identifier_samples(docs))
    found = credentials.find_secrets(_apart(docs), credentials.fit_ratios(samples))
    found = found.withColumn("text", credentials.redacted(F.col("text"), F.col("secret_spans")))
    return _together(found, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``pieces``, in place of a column of that name."""
    limit_batches(spark)
    return pieces.encode_texts(docs, piece_model()).drop("exact")


STAGES = [
    ("language identification", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
