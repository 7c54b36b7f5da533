"""Exact top-k search with BM25 over sharded inverted indexes.

Document frequencies and the mean length are counted over all documents first, so
scores from different shards compare. Every partition builds an inverted index of its
rows and answers all queries from it, many queries at a time:

* Words that many queries and many documents have make up most of the work. They form a
  matrix of documents, and one product with the matrix of queries adds them all.
* The lists of all other words are added to the documents they name.
* These sums have single precision. Documents that may be among the k best within its
  error, which is bounded, are scored again in double precision.

The k best of each shard are merged into the k best overall. A few documents are searched
first, then ``GROWTH`` times as many, until all have had their turn: a shard only reports
documents that reach the k-th best score so far, so reports grow with the number of
queries and hardly with that of shards. Queries are sent to the shards in blocks of about
``QUERY_WORDS`` words.

Defined results: equal scores are ordered by document id; texts without words match
nothing; a query that shares no word with any document has no rows; a null id sorts first;
queries that repeat an id, or have none, are one query of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vlake.llm.text_arrays import NON_WORD, alphabet, chunks, find_words
from vlake.session import stored

K1, B = 1.2, 0.75
QUERY_WORDS = 1 << 22
ASKED = 256  # queries answered at once
DENSE = 0.002, 4096  # least share of query-document pairs that a word of the matrix is in, and most such words
CELLS = 1 << 24  # most cells of the matrix: 64 MB
GROUP = 16  # documents
FIRST, GROWTH = 8192, 8  # most documents searched before any score is known, and how many times more come next
PLACES = 1 << 30  # hash values that deal out the turns
STEP = 1 << 18  # list entries added at once
NO_ID = -(1 << 63)  # stands for null, below all other ids
SHARD_WORDS, SHARD_DOCS = 1 << 22, 1 << 12  # a shard ends when it has as many
LETTERS = alphabet(NON_WORD, lower=True)


def _terms(data, offsets):
    """Per row and distinct word: row, hash and count, sorted by row and hash; and the words per row."""
    words = find_words(data, offsets, LETTERS)
    row, key = words.row, words.key
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], key[at], np.diff(np.r_[at, len(key)]), words.counts


def _frequencies(docs: DataFrame) -> DataFrame:
    """``term`` and ``df``, the number of documents that hold it."""
    def count(batches):
        for _, data, offsets in chunks(batches, "text", 4 << 20):
            terms, df = np.unique(_terms(data, offsets)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(df)], ["term", "df"])

    return docs.select("text").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def split(batches):
        for part, data, offsets in chunks(batches, "text"):
            row, key, n, _ = _terms(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column("query").take(pa.array(row)), pa.array(key.view(np.int64)), pa.array(n)],
                                             ["query", "term", "n"])

    return queries.select("query", "text").mapInArrow(split, "query long, term long, n long")


class Queries:
    """Words and weights of some queries: ``words`` are all their distinct hashes, ``term`` says which one each is."""

    def __init__(self, names, sizes, keys, weights):
        self.names, self.at, self.weight = names, np.r_[0, np.cumsum(sizes)], weights
        self.words, term = np.unique(keys, return_inverse=True)
        self.term = term.astype(np.int32)


class Shard:
    """Inverted index of some documents, of the words that ``queries`` have."""

    def __init__(self, queries, ids, row, key, tf, lengths, mean):
        self.queries, self.ids, self.n = queries, ids, len(ids)
        term = np.minimum(np.searchsorted(queries.words, key), max(0, len(queries.words) - 1))
        own = queries.words[term] == key
        row, term, tf = row[own], term[own], tf[own]
        value = tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[row] / mean))
        self.row_term, self.row_value = term, value  # by document
        self.row_at = np.searchsorted(row, np.arange(self.n + 1))
        docs = np.bincount(term, minlength=len(queries.words))
        share = docs / self.n * np.bincount(queries.term, minlength=len(docs)) / len(queries.names)
        dense = np.flatnonzero(share >= DENSE[0])
        dense = dense[np.argsort(-share[dense], kind="stable")[:min(DENSE[1], CELLS // self.n)]]
        self.column = np.full(len(docs), -1, np.int32)
        self.column[dense] = np.arange(len(dense))
        column = self.column[term]
        self.matrix = np.zeros((len(dense), self.n), np.float32)
        self.matrix[column[column >= 0], row[column >= 0]] = value[column >= 0]
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.doc, self.value = row[rare], value[rare].astype(np.float32)  # by word
        self.size = np.where(self.column < 0, docs, 0)
        self.at = np.cumsum(self.size) - self.size
        self.weight = np.zeros(len(docs))

    def _sums(self, first, last):
        """Scores of all documents for the queries from ``first`` to ``last``, in single precision."""
        q = self.queries
        own = slice(q.at[first], q.at[last])
        term, weight = q.term[own], q.weight[own].astype(np.float32)
        query = np.repeat(np.arange(last - first), np.diff(q.at[first:last + 1]))
        column = self.column[term]
        asked = np.zeros((last - first, len(self.matrix)), np.float32)
        asked[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        score = asked @ self.matrix
        listed = np.flatnonzero(self.size[term])
        term, weight, query = term[listed], weight[listed], query[listed]
        total, flat = np.r_[0, np.cumsum(self.size[term])], score.reshape(-1)
        a = 0
        while a < len(term):
            b = max(a + 1, int(np.searchsorted(total, total[a] + STEP, side="right")) - 1)
            sizes = self.size[term[a:b]]
            spot = np.repeat(self.at[term[a:b]] - total[a:b] + total[a], sizes) + np.arange(total[b] - total[a])
            np.add.at(flat, np.repeat(query[a:b] * self.n, sizes) + self.doc[spot], np.repeat(weight[a:b], sizes) * self.value[spot])
            a = b
        return score

    def search(self, k, known=None):
        """For each query that finds any document: its name, the rows of the k best and their scores.

        Scores below ``known``, one number for each query, are of no interest.
        """
        q = self.queries
        known = np.zeros(len(q.names)) if known is None else known
        for first in range(0, len(q.names), ASKED):
            last = min(first + ASKED, len(q.names))
            score, least = self._sums(first, last), known[first:last]
            groups = max(self.n // GROUP, min(self.n, k))
            if groups >= k and not least.all():  # the k-th best of their best documents is no better than the k-th best document
                tops = score[:, :self.n // groups * groups].reshape(last - first, -1, groups).max(axis=1)
                least = np.maximum(least, np.partition(tops, groups - k, axis=1)[:, groups - k])
            error = (np.diff(q.at[first:last + 1]) + 8) * 2.0 ** -23  # of two sums of positive numbers, relative
            bound = np.maximum(least * (1 - error), np.finfo(np.float32).tiny).astype(np.float32)
            query, doc = np.divmod(np.flatnonzero(score >= bound[:, None]), self.n)
            edges = np.searchsorted(query, np.arange(last - first + 1))
            for i in np.flatnonzero(np.diff(edges)):
                docs, own = doc[edges[i]:edges[i + 1]], slice(q.at[first + i], q.at[first + i + 1])
                exact = self._exact(docs, q.term[own], q.weight[own])
                best = np.lexsort((self.ids[docs], -np.round(exact, 9)))[:k]
                yield q.names[first + i], docs[best], exact[best]

    def _exact(self, docs, term, weight):
        self.weight[term] = weight
        sizes = self.row_at[docs + 1] - self.row_at[docs]
        spot = np.repeat(self.row_at[docs] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        exact = np.bincount(np.repeat(np.arange(len(docs)), sizes), self.weight[self.row_term[spot]] * self.row_value[spot], len(docs))
        self.weight[term] = 0
        return exact


def _turns(rows: int) -> list[int]:
    """Where the turns of ``rows`` documents end, out of ``PLACES``."""
    ends = [PLACES]
    while ends[0] * rows > FIRST * PLACES:
        ends.insert(0, ends[0] // GROWTH)
    return ends


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query``, ``rank``, ``doc`` and ``score``: the ``k`` best of ``docs`` (``doc``, ``text``) for each of ``queries`` (``query``, ``text``)."""
    spark = docs.sparkSession
    known = lambda c: F.coalesce(c, F.lit(NO_ID)).alias(c)
    docs, queries = docs.select(known("doc"), "text"), queries.select(known("query"), "text")

    def length(batches):
        for part, data, offsets in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([part.num_rows]), pa.array([len(find_words(data, offsets, LETTERS).key)])], ["rows", "words"])

    total = docs.select("text").mapInArrow(length, "rows long, words long").agg(F.sum("rows"), F.sum("words")).first()
    rows, mean = total[0] or 1, max(1.0, (total[1] or 0) / (total[0] or 1))
    idf = F.log(1 + (rows - F.col("df") + 0.5) / (F.col("df") + 0.5))
    terms = stored(_query_terms(queries).join(_frequencies(docs), "term").groupBy("query").agg(
        F.collect_list("term").alias("terms"), F.collect_list(F.col("n") * idf).alias("weights")), "query-terms")
    blocks = max(1, -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_WORDS))
    best, place = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), "doc"), F.pmod(F.xxhash64("doc", "text"), F.lit(PLACES))
    answers, turns = [], _turns(rows)
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow().combine_chunks()
        lists, weights = (pa.concat_arrays(own[c].chunks) if own.num_rows else pa.array([], pa.list_(t))
                          for c, t in (("terms", pa.int64()), ("weights", pa.float64())))
        shared = spark.sparkContext.broadcast(Queries(own["query"].to_numpy(), lists.value_lengths().to_numpy(),
                                                      lists.flatten().to_numpy().view(np.uint64), weights.flatten().to_numpy()))
        names, known, found = own["query"].to_numpy(), np.zeros(own.num_rows), None
        for begin, end in zip([0, *turns], turns):
            part = docs.where((place >= begin) & (place < end)) if len(turns) > 1 else docs
            if begin == 0 and end < PLACES:
                part = part.repartition(1)  # at most about FIRST documents
            more = part.mapInArrow(_answers(shared, known, mean, k), "query long, doc long, score double")
            found = (more if found is None else found.drop("rank").union(more)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            if end < PLACES:
                found = stored(found, "best-matches")
                last = found.where(F.col("rank") == k).select("query", "score").toArrow()
                order = np.argsort(names)
                known = np.zeros(len(names))
                known[order[np.searchsorted(names, last["query"].to_numpy(), sorter=order)]] = last["score"].to_numpy()
        answers.append(found)
    every = answers[0]
    for more in answers[1:]:
        every = every.union(more)
    return every.select(F.nullif("query", F.lit(NO_ID)).alias("query"), "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc"), "score")


def _answers(shared, known, mean, k):
    def run(batches):
        parts, words, first = [], 0, 0

        def answer():
            ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[4] for p in parts])
            shard = Shard(shared.value, ids, *(np.concatenate([p[i] for p in parts]) for i in (1, 2, 3)), lengths, mean)
            parts.clear()
            query, doc, score = [], [], []
            for name, rows, own in shard.search(k, known):
                query.append(np.full(len(rows), name))
                doc.append(ids[rows])
                score.append(own)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or [np.zeros(0)]), t) for x, t in (
                (query, pa.int64()), (doc, pa.int64()), (score, pa.float64()))], ["query", "doc", "score"])

        if not len(shared.value.names):
            return
        for part, data, offsets in chunks(batches, "text"):
            row, key, n, lengths = _terms(data, offsets)
            parts.append((part.column("doc").to_numpy(zero_copy_only=False), row + first, key, n, lengths))
            words, first = words + len(key), first + part.num_rows
            if words >= SHARD_WORDS or first >= SHARD_DOCS:
                yield answer()
                parts, words, first = [], 0, 0
        if parts:
            yield answer()
    return run
