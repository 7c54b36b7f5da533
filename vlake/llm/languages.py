"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark and turns them into a matrix of log
probabilities (buckets x languages), which is broadcast. Texts are scored in batches:
the matrix rows of a text's n-grams are summed. Only letters count, in lower case,
with one space between words.

Defined results: texts that are null or have no letter are ``und`` with score 0; with
no labelled text every text is ``und``; ties go to the language first in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.llm.text_arrays import SMALL_CHUNK, chunks, mix

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
NO_LETTER = re.compile(r"[\W\d_]+")
MAX_ROWS = 20_000  # labelled texts used for training, about


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # float32, BUCKETS x languages


def _ngrams(batches):
    """Per chunk: the rows, the hash bucket of each n-gram and the row it is from."""
    for part, data, offsets in chunks(batches, "text", SMALL_CHUNK):
        raw = data.tobytes()
        texts = [NO_LETTER.sub(" ", raw[a:b].decode()).strip().lower() for a, b in zip(offsets, offsets[1:])]
        texts = [t if any(map(str.isalpha, t)) else "" for t in texts]  # signs such as one half are word characters, but no letters
        codes = np.frombuffer("".join(f" {t} " if t else "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        row = np.repeat(np.arange(len(texts)), [len(t) + 2 if t else 0 for t in texts])
        buckets, rows = [], []
        for size in SIZES:
            if len(codes) < size:
                continue
            n = len(codes) - size + 1
            key = np.full(n, size, np.uint64)
            for i in range(size):
                key = key * np.uint64(0x100000001B3) + codes[i:i + n]
            keep = row[:n] == row[size - 1:]
            if size == 1:
                keep &= codes != 32
            buckets.append((mix(key[keep]) % np.uint64(BUCKETS)).astype(np.int32))
            rows.append(row[:n][keep])
        yield part, np.concatenate(buckets or [np.zeros(0, np.int32)]), np.concatenate(rows or [np.zeros(0, np.int64)])


def train(labelled: DataFrame, max_rows: int = MAX_ROWS) -> LanguageModel:
    """Fit on ``text`` and ``lang``; of more than ``max_rows`` texts about that many, chosen by hash."""
    labelled = labelled.where("lang is not null and text is not null")
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * share)) if share < 1 else labelled

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part, bucket, row in _ngrams(batches):
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                own = bucket[(langs == lang)[row]]
                totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, counts in totals.items():
            full = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(full), pa.string()), pa.array(full, pa.int32()),
                                              pa.array(counts[full], pa.int64())], ["lang", "bucket", "n"])

    counted = (chosen.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # languages x buckets
    languages = sorted(counted["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counted["bucket"], [languages.index(x) for x in counted["lang"]]] += counted["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32) if languages else table)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's probability tempered by the text's length."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")

    def run(batches):
        m = shared.value
        if not m.languages:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(["und"] * batch.num_rows), pa.array(np.zeros(batch.num_rows))],
                                                 [*batch.schema.names, "lang_pred", "score"])
            return
        for part, bucket, row in _ngrams(batches):
            n = np.bincount(row, minlength=part.num_rows)
            total = np.stack([np.bincount(row, m.weights[bucket, k], part.num_rows) for k in range(len(m.languages))], axis=1)
            mean = total / np.maximum(n, 1)[:, None] * np.minimum(n, 50)[:, None]  # longer texts are no surer than 50 n-grams
            chance = np.exp(mean - mean.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            best = chance.argmax(axis=1)
            pred = [m.languages[b] if k else "und" for b, k in zip(best, n)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(pred, pa.string()), pa.array(np.where(n > 0, chance.max(axis=1), 0.0))],
                [*part.schema.names, "lang_pred", "score"])

    return docs.select(*rest).mapInArrow(run, schema)
