"""The operators applied to whole tables of a folder: functions of ``(spark, root)``."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.llm import byte_tokens, credentials, decontaminate, jaccard, languages, licenses, passages, pieces, search, toxicity, web_archives
from vlake.session import scratch_path, stored
from vlake.sources.tables import read_table


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by rules and by Markov models of random strings."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    samples = credentials.random_samples(spark).unionByName(credentials.identifier_samples(docs))
    found = credentials.find_secrets(docs, credentials.fit_ratios(samples))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in credentials.RULES),
                        F.sha2(credentials.spans_text(F.col("rule_spans")), 256).alias("base_sha256"),
                        credentials.spans_text(F.col("secret_spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages shared with benchmark items."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    found = passages.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word n-grams."""
    docs = read_table(spark, root, "documents").select(F.coalesce("doc_id", F.lit(passages.NO_ID)).alias("doc"), "text")
    return jaccard.link_documents(docs, size=3, percent=90).select(
        F.nullif("doc", F.lit(passages.NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif("component", F.lit(passages.NO_ID)).alias("component_id"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def fold(row_id: str, folds: int) -> Column:
    """A fixed fold for each row id; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(row_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = read_table(spark, root, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = languages.train(docs.where("not held_out").select("text", "lang"))
    return languages.identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def with_labels(docs: DataFrame, labels: DataFrame, block_rows: int = 1 << 21) -> DataFrame:
    """``docs`` joined with their ``labels`` by ``doc_id``. Texts stay where they are: labels are sent to them, about ``block_rows`` at a time."""
    blocks = max(1, -(-labels.count() // block_rows))
    own = lambda i: labels.where(F.col("doc_id").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == i))
    return reduce(DataFrame.union, (docs.join(F.broadcast(own(i)), "doc_id") for i in range(blocks)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a fifth of them is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train(with_labels(docs.where("not held_out"), labels))
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Pages written into packed web archives and read back from them."""
    folder = scratch_path(spark, "web-archive")
    pages = web_archives.with_originals(read_table(spark, root, "pages"))
    packages = stored(web_archives.write_packages(pages, folder), "web-packages")
    return web_archives.read_packages(packages.repartition(max(1, packages.count())), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again to check them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, piece_model()).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "exact")


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary for many languages in ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level tokens, and decoded again; ids and bytes are given as digests."""
    ranks = byte_ranks()
    encoded = byte_tokens.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_tokens.decode_tokens(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth one as query."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("doc"), "text")
    asked = docs.where("doc % 50 = 0").withColumnRenamed("doc", "query")
    return search.search(docs, asked).select(F.col("query").alias("query_id"), "rank", F.col("doc").alias("doc_id"), "score")
