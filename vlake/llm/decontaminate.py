"""Find and remove benchmark passages in documents.

Benchmark items and documents are normalised to lower-case words. Every run of
``size`` consecutive item words (the whole item if it is shorter) is an n-gram; a
document word inside an occurrence of an n-gram is hit. Each n-gram is filed under
its longest word, which is rarely a common one. The n-grams are a broadcast hash
table: every document word is looked up in it, and the words around a hit are
compared with the n-gram. Beyond ``BROADCAST_ROWS`` n-grams Spark chooses the join.

Defined results: null and empty texts have no words and no hits; rows that repeat
an id are judged each by their own text; items without words are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 500_000  # n-grams of at most ``size`` words: about 100 MB


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def lower_words(text: Column) -> Column:
    """The same words with A-Z in lower case; other letters keep theirs."""
    return words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def item_ngrams(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct n-grams, the items that hold them, and their longest word with its place."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), lower_words(F.col("text")).alias("w"))
             .where(F.size("w") > 0).withColumn("len", F.least(F.size("w"), F.lit(size))))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("len") + 1)).alias("i")
    longest = F.array_max(F.transform("g", lambda w, i: F.struct(F.length(w).alias("n"), i.alias("at"), w.alias("w"))))
    return (items.select("item", "len", "w", starts)
            .select("item", "len", F.slice("w", F.col("i"), F.col("len")).alias("g"))
            .groupBy("g", "len").agg(F.array_sort(F.array_compact(F.collect_set("item"))).alias("items"))
            .withColumn("longest", longest)
            .select(F.array_join("g", " ").alias("ngram"), "len", "items", F.col("longest.w").alias("key"),
                    F.col("longest.at").alias("at")))


def find_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document text with hits: ``doc_id``, ``text_hash``, hit places and items."""
    ngrams = item_ngrams(benchmark, size)
    small = ngrams.count() <= BROADCAST_ROWS
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lower_words(F.col("text")).alias("w"))
             .select("doc_id", "text_hash", "w", F.posexplode_outer("w").alias("pos", "key")))
    start = F.col("pos") - F.col("at") + 1
    hits = (found.join(F.broadcast(ngrams) if small else ngrams, "key")
            .where((start > 0) & (F.array_join(F.slice("w", F.greatest(start, F.lit(1)), F.col("len")), " ") == F.col("ngram")))
            .select("doc_id", "text_hash", F.struct(start.alias("start"), (start + F.col("len")).alias("end")).alias("place"), "items"))
    return (hits.groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.collect_set("place")).alias("places"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def hit_words(places: Column) -> Column:
    """Words covered by sorted places that may overlap."""
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], a["end"]))).alias("n"),
                              F.greatest(a["end"], p["end"]).alias("end")), lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` and the ``items`` with occurring n-grams."""
    hits = find_hits(docs, benchmark, size).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"),
                                                   "places", "items")
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (own.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "n_words", F.coalesce(hit_words(F.col("places")), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that share no n-gram with the benchmark, unchanged."""
    hits = find_hits(docs, benchmark, size).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    return docs.join(hits, docs["doc_id"].eqNullSafe(F.col("hit_id")) & (F.xxhash64(docs["text"]) == F.col("hit_hash")),
                     "left_anti")
