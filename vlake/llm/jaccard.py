"""Group documents whose word n-grams overlap: an exact Jaccard similarity join.

A document's set holds the hashes of its distinct n-grams. Two documents link when
``100 * |A & B| >= percent * |A | B|``. Documents with equal sets are one class, and
only one of each class takes part in the join:

1. N-grams are ordered rare first by counts over all documents. Sets that link share
   ``SHARED`` of the first ``|A| - ceil(percent * |A| / 100) + SHARED`` n-grams of this
   order. A sketch tells which of these only one document has; they are left out.
2. Classes that share such an n-gram are paired with one of them, chosen by hash; each
   class keeps the ``LEADERS`` it shares most n-grams with. Pairs that differ too much in
   size, in where the shared n-gram stands (positional filter) or in how their n-grams
   fall into hash ranges (suffix filters) cannot link; the rest is verified once per pair.
3. Where classes of an n-gram are still in different groups, those outside its largest
   group are paired with all others that share ``SHARED`` n-grams with them, and verified
   too. A group of near copies is therefore linked through a few members and never written out as pairs, and no link
   between different groups is missed. Near copies have most n-grams in common, but a pair only comes up for those that
   can be the first ``SHARED`` of them.

Defined results: null and empty texts have empty sets and link with nothing; a null
id counts as the smallest; rows that repeat an id are one document of several texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vlake.llm.components import connected
from vlake.llm.sketch import repeated_keys
from vlake.llm.text_arrays import SMALL_CHUNK, WHITESPACE, alphabet, chunks, find_words, mix, powers, windows
from vlake.session import stored

LETTERS = alphabet(WHITESPACE, lower=True)
BINS = 64
PARITY_BITS = 128
LEADERS = 8  # classes that each class is compared with first, and ways to choose them
SHARED = 2  # rare n-grams that sets must have in common to be compared
COUNT_CELLS = 1 << 16, 1 << 23  # least and most cells of the table of frequencies: 16 MB
SKETCH_CELLS = 1 << 20, 1 << 28  # least and most cells in each row of the sketch: 32 MB
COUNT_KEYS = 1 << 18  # n-grams counted at once


def _cells(keys: int, bounds: tuple[int, int]) -> int:
    """A power of two of at least ``keys`` cells, within ``bounds``."""
    return min(max(1 << max(0, int(keys) - 1).bit_length(), bounds[0]), bounds[1])


def _sets(batches, size):
    """Per chunk: the rows, the sorted distinct n-gram hashes of all rows, and where each row's begin."""
    for part, data, offsets in chunks(batches, "text", SMALL_CHUNK):
        words = find_words(data, offsets, LETTERS)
        first, keys = windows(words, size)
        row = words.row[first]
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        if len(short):  # fewer words than an n-gram: the whole sequence is the only one
            own = (words.key[words.row_first[r]:words.row_first[r + 1]] for r in short)
            whole = [mix((k * powers(len(k))).sum(keepdims=True))[0] for k in own]
            row, keys = np.r_[row, short], np.r_[keys, np.array(whole, np.uint64)]
        order = np.lexsort((keys, row))
        row, keys = row[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
        row, keys = row[new], keys[new]
        yield part, keys, np.searchsorted(row, np.arange(part.num_rows + 1))


def _sums(values, edges):
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc``, ``n`` (set size), ``a`` and ``b`` (128 bits that name the set) and its ``spread`` over bins."""
    def run(batches):
        for part, keys, edges in _sets(batches, size):
            row = np.repeat(np.arange(part.num_rows), np.diff(edges))
            bins = np.bincount(row * BINS + (keys % np.uint64(BINS)).astype(np.int64), minlength=part.num_rows * BINS)
            bins = np.minimum(bins, 255).astype(np.uint8).reshape(-1, BINS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(np.diff(edges), pa.int64()),
                 pa.array(_sums(mix(keys), edges).view(np.int64)),
                 pa.array(_sums(mix(keys ^ np.uint64(0x5555555555555555)), edges).view(np.int64)),
                 pa.array([x.tobytes() for x in bins], pa.binary())], ["doc", "n", "a", "b", "spread"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, n long, a long, b long, spread binary")


def _cell(keys, cells):
    return (keys >> np.uint64(65 - cells.bit_length())).astype(np.uint32)


def ngram_counts(docs: DataFrame, size: int, cells: int) -> np.ndarray:
    """How many n-grams of all documents fall into each of ``cells`` hash cells.

    A partition reports at most 255 for a cell, and the table stops at 65535.
    """
    width = 1 << 12

    def count(batches):
        counts, waiting = np.zeros(cells, np.uint8), []

        def add():
            own, n = np.unique(np.concatenate(waiting), return_counts=True)
            counts[own] = np.minimum(counts[own] + n, 255)
            waiting.clear()

        for _, keys, _ in _sets(batches, size):
            waiting.append(_cell(keys, cells))
            if sum(map(len, waiting)) >= COUNT_KEYS:
                add()
        if waiting:
            add()
        rows = counts.reshape(-1, width)
        full = np.flatnonzero(rows.any(axis=1))
        for some in np.array_split(full, len(full) // 256 + 1):  # about 1 MB at once
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([rows[i].tobytes() for i in some], pa.binary())],
                                             ["part", "counts"])

    def merge(batches):
        now, total = None, None
        result = lambda: pa.RecordBatch.from_arrays(
            [pa.array([now], pa.int32()), pa.array([np.minimum(total, 65535).astype(np.uint16).tobytes()], pa.binary())], ["part", "counts"])
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                if part != now:
                    if now is not None:
                        yield result()
                    now, total = part, np.zeros(width, np.int64)
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        if now is not None:
            yield result()

    schema = "part int, counts binary"
    out = np.zeros((cells // width, width), np.uint16)
    merged = docs.select("text").mapInArrow(count, schema).repartition("part").sortWithinPartitions("part").mapInArrow(merge, schema)
    for r in merged.toLocalIterator():  # two bytes a cell in all
        out[r["part"]] = np.frombuffer(r["counts"], np.uint16)
    return out.ravel()


def _parity(keys, row, rows):
    """Whether each of ``PARITY_BITS`` hash ranges holds an odd number of a row's n-grams: two 64-bit numbers.

    Every n-gram that only one of two sets has flips one bit, so sets differ in at
    least as many n-grams as their numbers differ in bits.
    """
    bins = row * PARITY_BITS + (keys // np.uint64(BINS) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(bins, minlength=rows * PARITY_BITS) & 1).astype(np.uint8).reshape(rows, PARITY_BITS)
    return np.packbits(odd, axis=1).view(np.int64)


def _rare_ngrams(batches, size, percent, counts):
    """Per chunk: its rows, all n-grams, where each row's begin, and the rare ones with their row, place and ``rest``.

    ``rest`` has a bit for each of 64 hash ranges that holds an odd number of the row's n-grams behind this place.
    """
    for part, keys, edges in _sets(batches, size):
        n = np.diff(edges)
        row = np.repeat(np.arange(len(n)), n)
        ranked = np.lexsort((keys, counts[_cell(keys, len(counts))], row))
        pos = np.arange(len(keys)) - edges[:-1][row]
        take = pos < (n - -(-n * percent // 100) + SHARED)[row]
        odd = np.zeros(len(keys) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.uint64(1) << (keys[ranked] & np.uint64(63)), out=odd[1:])
        yield part, keys, edges, keys[ranked][take], row[take], pos[take], (odd[edges[1:]][row] ^ odd[1:])[take]


def prefixes(docs: DataFrame, size: int, percent: int, counts, keys: int) -> DataFrame:
    """The rare n-grams of each document that others may have: ``ngram``, ``doc``, ``n``, place ``pos`` in the order, parity bits and ``rest``.

    ``keys`` is about how many rare n-grams there are.
    """
    def rare(batches):
        for _, _, _, found, *_ in _rare_ngrams(batches, size, percent, counts.value):
            yield found

    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs.select("text"), rare, _cells(2 * keys, SKETCH_CELLS)))

    def run(batches):
        for part, keys, edges, found, row, pos, rest in _rare_ngrams(batches, size, percent, counts.value):
            n = np.diff(edges)
            odd = _parity(keys, np.repeat(np.arange(len(n)), n), len(n))
            maybe = repeated.value.may_repeat(found)
            found, row, pos, rest = found[maybe], row[maybe], pos[maybe], rest[maybe]
            doc = part.column("doc").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(doc[row]), pa.array(n[row], pa.int32()),
                 pa.array(pos, pa.int32()), pa.array(odd[row, 0]), pa.array(odd[row, 1]), pa.array(rest.view(np.int64))], ["ngram", *ENTRY])

    return docs.select("doc", "text").mapInArrow(run, "ngram long, doc long, n int, pos int, odd1 long, odd2 long, rest long")


ENTRY = ["doc", "n", "pos", "odd1", "odd2", "rest"]  # what the index tells of a class


def _named(index: DataFrame, name: str) -> DataFrame:
    return index.select("ngram", *(F.col(c).alias(f"{name}_{c}") for c in index.columns if c != "ngram"))


def _alike(percent: int) -> Column:
    """Whether ``a`` and ``b`` may link by length, by where the n-gram they share stands and by parity."""
    c = F.col
    after = F.least(c("a_n") - c("a_pos"), c("b_n") - c("b_pos"))  # most they can share from here on
    most = after + F.least("a_pos", "b_pos")
    differ = sum(F.bit_count(c(f"a_{x}").bitwiseXOR(c(f"b_{x}"))) for x in ("odd1", "odd2"))
    return ((100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            & ((100 + percent) * most >= percent * (c("a_n") + c("b_n")))
            & ((100 + percent) * differ <= (100 - percent) * (c("a_n") + c("b_n"))))


def _among_first(percent: int) -> Column:
    """Whether the n-gram that ``a`` and ``b`` share can be one of the first ``SHARED`` of a pair that links.

    Fewer than ``SHARED`` n-grams before it are then shared. All others before it, and at least one
    for each hash range in which the rests differ, are in only one of the sets.
    """
    c = F.col
    alone = c("a_pos") + c("b_pos") - 2 * (SHARED - 1) + F.bit_count(c("a_rest").bitwiseXOR(c("b_rest")))
    return (100 + percent) * alone <= (100 - percent) * (c("a_n") + c("b_n"))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("a_doc", "b_doc").alias("a"), F.greatest("a_doc", "b_doc").alias("b")).distinct()


def _sharing(found: DataFrame, percent: int) -> DataFrame:
    """The pairs that share ``SHARED`` rare n-grams, or as many as a link of small sets needs."""
    pair = F.least("a_doc", "b_doc").alias("a"), F.greatest("a_doc", "b_doc").alias("b")
    counted = found.groupBy(*pair).agg(F.count("*").alias("shared"), F.min(F.greatest("a_n", "b_n")).alias("n"))
    return counted.where((F.col("shared") >= SHARED) | (100 * F.col("shared") >= percent * F.col("n"))).select("a", "b")


def _closest(found: DataFrame) -> DataFrame:
    """For each ``b_doc`` the ``LEADERS`` of its ``a_doc`` that come up most often."""
    order = F.struct(-F.col("count"), F.xxhash64("a_doc"), "a_doc")
    return (found.groupBy("b_doc", "a_doc").count().groupBy("b_doc")
            .agg(F.slice(F.array_sort(F.collect_list(order)), 1, LEADERS).alias("best"))
            .select("b_doc", F.explode("best.a_doc").alias("a_doc")))


def _spread_alike(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: pairs whose n-grams differ in too many hash ranges cannot link."""
    def run(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
                           for c in ("left", "right"))
            total = batch.column("n").to_numpy()
            keep = (100 + percent) * np.abs(left - right).sum(axis=1) <= (100 - percent) * total
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    side = lambda c, name: sizes.select(F.col("doc").alias(c), F.col("n").alias(f"n_{c}"), F.col("spread").alias(name))
    both = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
    return both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "left", "right").mapInArrow(run, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets link. Each document's set is built once and sent to its pairs."""
    def build(batches):
        for part, keys, edges in _sets(batches, size):
            grams = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc"), grams], ["doc", "grams"])

    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "paired-documents")  # of known size, so a short list is broadcast
    sets = stored(docs.select("doc", "text").join(needed, "doc", "left_semi").mapInArrow(build, "doc long, grams array<long>"), "ngram-sets")
    both = (pairs.join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("right")), "b")
            .join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("left")), "a"))
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc``, ``n`` (set size) and ``component`` (smallest ``doc`` that links reach) per row of ``docs``.

    ``docs`` has ``doc`` (long) and ``text``.
    """
    spark = docs.sparkSession
    sizes = stored(describe(docs, size), "ngram-classes")
    firsts = stored(sizes.where("n > 0").groupBy("a", "b").agg(F.min("doc").alias("first")), "ngram-firsts")
    every, rare = sizes.agg(F.sum("n"), F.sum(F.col("n") - F.ceil(F.col("n") * percent / 100) + SHARED)).first()
    counts = spark.sparkContext.broadcast(ngram_counts(docs, size, _cells(every or 0, COUNT_CELLS)))
    index = stored(prefixes(docs, size, percent, counts, rare or 0)
                   .join(firsts.select(F.col("first").alias("doc")), "doc", "left_semi"), "ngram-index")

    chosen = F.xxhash64("doc", F.pmod("ngram", F.lit(LEADERS)))
    leaders = (index.groupBy("ngram").agg(F.min_by(F.struct(*ENTRY), chosen).alias("a"), F.count("*").alias("docs"))
               .where("docs > 1").select("ngram", *(F.col(f"a.{c}").alias(f"a_{c}") for c in ENTRY)))
    shared = stored(_named(index, "b").join(leaders, "ngram"), "ngram-shared")
    near = _pairs(_closest(shared.where("a_doc <> b_doc").where(_alike(percent))))
    near = stored(_spread_alike(near, sizes, percent), "near-pairs")
    links = stored(verified(near, docs, size, percent), "near-links")

    groups = connected(links, rounds=2).select(F.col("node").alias("doc"), "component")
    grouped = (shared.select("ngram", *(F.col(f"b_{c}").alias(c) for c in ENTRY)).join(groups, "doc", "left")
               .withColumn("group", F.coalesce("component", "doc")).drop("component"))
    largest = (grouped.groupBy("ngram", "group").count().groupBy("ngram")
               .agg(F.max(F.struct("count", "group")).alias("m"), F.count("*").alias("groups"))
               .where("groups > 1").select("ngram", F.col("m.group").alias("largest")))
    mixed = stored(grouped.join(largest, "ngram"), "ngram-mixed")
    far = _named(mixed.where("group <> largest").drop("largest"), "a").join(_named(mixed, "b"), "ngram")
    far = far.where("a_group <> b_group and (b_group = b_largest or a_doc < b_doc)")
    far = _spread_alike(_sharing(far.where(_alike(percent) & _among_first(percent)), percent).join(near, ["a", "b"], "left_anti"), sizes, percent)
    links = links.union(stored(verified(stored(far, "far-pairs"), docs, size, percent), "far-links"))

    same_set = sizes.join(firsts, ["a", "b"]).where("doc <> first").select(F.col("first").alias("a"), F.col("doc").alias("b"))
    groups = connected(links.union(same_set)).withColumnRenamed("node", "doc")
    return sizes.select("doc", "n").join(groups, "doc", "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))
