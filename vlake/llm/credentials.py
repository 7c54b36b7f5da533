"""Find credentials in texts with rules and with character Markov models.

Rules find assignments to secret-looking names, access key ids and long hex
strings. Two first-order Markov models, one of random strings and one of ordinary
identifiers, add long tokens whose characters follow each other as in random
strings: their log-likelihood ratio per character is above a threshold. All of it
is column expressions: one pass over the texts, no shuffle.

Defined results: a null text has no findings; spans count characters (code
points), the end is exclusive; findings of different kinds may overlap; an empty
sample gives models that find nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind, pattern, and what a match must fulfil (its text is ``m``)
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = {
    "assign": ASSIGN + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _found(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of all matches: what lies between matches gives their positions."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(acc, pair):
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(keep(pair["hit"]), F.concat(acc["out"], F.array(span)))
                        .otherwise(acc["out"]).alias("out"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    none = F.array().cast(SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda acc: acc["out"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def rule_spans(text: Column) -> Column:
    """Matches of the rules, sorted by start and then in the order of ``RULES``."""
    text = F.coalesce(text, F.lit(""))
    value_length = lambda m: F.length(F.regexp_replace(m, "^" + ASSIGN, ""))
    keep = {"assign": lambda m: value_length(m) >= 6}
    return F.array_sort(F.concat(*(_found(text, p, kind, rank, keep.get(kind, lambda m: F.lit(True)))
                                   for rank, (kind, p) in enumerate(RULES.items()))))


def random_samples(spark: SparkSession, rows: int = 2000) -> DataFrame:
    """Labelled random strings, made from hashes: hex, base64 and capitals with digits."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(rows).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 24))))
        .alias("text"), F.lit(1).alias("label"))


def identifier_samples(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """Labelled ordinary identifiers: letter-only words of about ``rows`` documents, chosen by hash."""
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * min(1.0, rows / max(total, 1))))
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{5,30}(?:[_-][A-Za-z][a-z]+)*\b"), F.lit(0))
    return chosen.select(F.explode(words).alias("text")).distinct().withColumn("label", F.lit(0))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs: random strings against ordinary identifiers.

    ``samples`` has ``text`` and ``label`` (1 random, 0 ordinary). Characters outside
    ``ALPHABET`` count as one. The result has one number per pair, whatever the sample.
    """
    n = len(ALPHABET) + 1
    chars = F.transform(F.split("text", ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    pairs = F.zip_with(F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars)), lambda a, b: a * n + b)
    counted = (samples.where(F.length("text") > 1).select("label", F.explode(pairs).alias("pair"))
               .where("pair is not null").groupBy("pair")
               .agg(F.count_if(F.col("label") == 1).alias("random"), F.count_if(F.col("label") == 0).alias("ordinary"))
               .collect())
    seen = {r["pair"]: (r["random"], r["ordinary"]) for r in counted}
    if not any(a for a, _ in seen.values()) or not any(b for _, b in seen.values()):
        return [-1.0] * (n * n)
    count = lambda k, a, b: seen.get(a * n + b, (0, 0))[k]
    row = [[sum(count(k, a, b) for b in range(n)) for a in range(n)] for k in (0, 1)]
    alone = [[(sum(count(k, a, b) for a in range(n)) + 0.5) / (sum(row[k]) + 0.5 * n) for b in range(n)] for k in (0, 1)]
    chance = lambda k, a, b: (count(k, a, b) + 5 * alone[k][b]) / (row[k][a] + 5)  # rare pairs lean on the second character
    return [math.log(chance(0, a, b) / chance(1, a, b)) for a in range(n) for b in range(n)]


def random_spans(text: Column, ratios: list[float], threshold: float = 0.5) -> Column:
    """Long tokens whose mean log-likelihood ratio per character pair exceeds ``threshold``."""
    n = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def is_random(token):
        chars = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        chars = F.filter(chars, lambda c: c > 0)
        pairs = F.zip_with(F.slice(chars, 1, F.size(chars) - 1), F.slice(chars, 2, F.size(chars) - 1),
                           lambda a, b: F.get(table, a * n + b))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) > threshold * (F.length(token) - 1)

    return _found(F.coalesce(text, F.lit("")), TOKEN, "random", len(RULES), is_random)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``rule_spans`` and ``secret_spans`` (rules and models), both sorted by start."""
    return (docs.withColumn("rule_spans", rule_spans(F.col(text)))
            .withColumn("secret_spans", F.array_sort(F.concat("rule_spans", random_spans(F.col(text), ratios)))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every run of overlapping spans replaced by ``mark``; null stays null."""
    def step(acc, s):
        piece = F.when(s["start"] >= acc["at"],
                       F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"])))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["out"], F.coalesce(piece, F.array().cast("array<string>"))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.array(F.substring(text, acc["at"] + 1, F.length(text)))))
    return F.when(F.size(spans) > 0, F.array_join(whole, mark)).otherwise(text)
