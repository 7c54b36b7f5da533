"""Groups spelling variants: each word points to a much more frequent one that differs by one letter.

Words are compared with whole blocks of the vocabulary at once. A bit-sliced index holds,
for each position and letter, one bit per word of the block. Reading a word letter by
letter, bitsets follow which words agree so far without an error, and which with one:
a replaced letter (same position), one letter more (a position ahead) or one less (behind).

Two words one letter apart agree in the first or the last half of their letters. Blocks are
therefore made of words of like length that share such a half, so the work grows with
groups of similar words, not with the square of the vocabulary.

Defined results: null texts have no words; a word that is near none has no form and is its own
root; of equally frequent near words the first in code-point order is the form. An empty table gives no rows.
Very long words are compared like others. Only ``word`` is read, so other columns may have any name.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vlake.session import stored

BLOCK_WORDS = 4096  # words compared at once; small groups share a block, large ones fill several
MIN_LETTERS = 5


def words_of(text: Column, min_letters: int = 1) -> Column:
    """Whole runs of at least so many Latin letters, A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"([a-zÀ-ÿ]{{{min_letters},}})"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 3) -> DataFrame:
    """Distinct words with how often they occur (``n``)."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def halves(vocabulary: DataFrame) -> DataFrame:
    """Every word under the keys where it can meet its near words.

    ``size`` is the length of the words that ask there; those one letter shorter or longer only answer.
    ``tail`` tells whether the shared half is the last one.
    """
    size = F.explode(F.array(F.length("word") - 1, F.length("word"), F.length("word") + 1)).alias("size")
    keyed = vocabulary.select("word", "n", size).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    half = F.floor((F.col("size") - 1) / 2).cast("int")
    return keyed.select("size", "tail", F.when(F.col("tail"), F.right("word", half)).otherwise(F.left("word", half)).alias("half"), "word", "n")


class Index:
    """The bit-sliced position index of a block of words."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        count, width = letters.shape
        self.alphabet = np.unique(letters)
        self.words = -(-count // 64)
        code = np.searchsorted(self.alphabet, letters)
        self.at = np.zeros((width + 2, len(self.alphabet) + 1, self.words), np.uint64)  # the last letter is one that no word has
        for letter in range(len(self.alphabet)):
            self.at[:width, letter] = self.bits((code == letter).T)
        self.sizes = {int(s): self.bits(sizes == s) for s in np.unique(sizes)}
        self.group, which = np.unique(groups, return_inverse=True)
        self.in_group = self.bits(which == np.arange(len(self.group))[:, None])

    def bits(self, mask: np.ndarray) -> np.ndarray:
        packed = np.packbits(mask, axis=-1, bitorder="little")
        pad = [(0, 0)] * (packed.ndim - 1) + [(0, self.words * 8 - packed.shape[-1])]
        return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)

    def near(self, letters: np.ndarray, size: int, groups: np.ndarray, tail: bool) -> np.ndarray:
        """A bitset of near words for each asked word of ``size`` letters.

        Words that share both halves meet twice; they count only under the first half.
        """
        code = np.searchsorted(self.alphabet, letters)
        code[code == len(self.alphabet)] = 0
        code[self.alphabet[code] != letters] = len(self.alphabet)
        same = np.full((len(letters), self.words), ~np.uint64(0))
        replaced, ahead, behind = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
        seen = None
        for i in range(size):
            if i == (size - 1) // 2:
                seen = same
            here, letter = self.at[i], code[:, i]
            match = here[letter]
            behind = (behind & self.at[i - 1][letter] if i else behind) | same
            ahead = (ahead | same) & self.at[i + 1][letter]
            replaced = (replaced & match) | (same & ~match)
            same = same & match
        none = np.zeros(self.words, np.uint64)
        found = ((replaced & self.sizes.get(size, none)) | ((ahead | same) & self.sizes.get(size + 1, none))
                 | (behind & self.sizes.get(size - 1, none)))
        row = np.searchsorted(self.group, groups)
        row[row == len(self.group)] = 0
        found &= self.in_group[row]
        found[self.group[row] != groups] = 0
        return found & ~seen if tail else found


def lowest(found: np.ndarray) -> np.ndarray:
    """The place of the first bit of each row that has one."""
    word = (found != 0).argmax(axis=1)
    first = found[np.arange(len(found)), word]
    return word * 64 + np.bitwise_count((first & -first) - np.uint64(1)).astype(np.int64)


def compare(block: pa.Table, limit: int) -> Iterator[pa.RecordBatch]:
    """Near words within the groups of a block whose rows have one size and side, ``limit`` words at a time."""
    size, tail = block["size"][0].as_py(), block["tail"][0].as_py()
    # The most frequent first, so that the first bit of a set is the best form.
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    words, counts = block["word"].combine_chunks(), block["n"].to_numpy()
    letters = np.array(words.to_pylist(), dtype=f"U{size + 1}").view(np.uint32).reshape(len(block), size + 1)
    sizes, groups = (letters != 0).sum(axis=1), block["group"].to_numpy()
    asking = np.flatnonzero(sizes == size)
    for first in range(0, len(block), limit):
        own = slice(first, first + limit)
        index = Index(letters[own], sizes[own], groups[own])
        some = asking[np.isin(groups[asking], index.group)]
        for part in np.split(some, range(limit // 4, len(some), limit // 4)):
            found = index.near(letters[part], size, groups[part], tail)
            n_near = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            hit = n_near > 0
            if hit.any():
                best = first + lowest(found[hit])
                yield pa.RecordBatch.from_arrays([words.take(part[hit]), pa.array(n_near[hit]), words.take(best), pa.array(counts[best])],
                                                 ["word", "n_near", "form", "form_n"])


def blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Cut sorted rows into blocks of whole groups with one size and side; each group gets a number."""
    kept, last = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        table = pa.Table.from_batches(kept).combine_chunks()
        keys = [table[c].combine_chunks() for c in ("size", "tail", "half")]
        changed = [np.asarray(k.slice(1).to_numpy(zero_copy_only=False) != k.slice(0, len(k) - 1).to_numpy(zero_copy_only=False)) for k in keys]
        kind, new = changed[0] | changed[1], changed[0] | changed[1] | changed[2]
        table = table.append_column("group", pa.array(np.append(0, np.cumsum(new))))
        starts, begin = np.flatnonzero(new) + 1, 0
        for at, other in zip(starts, kind[starts - 1]):
            if other or at - begin >= limit:
                yield table.slice(begin, at - begin)
                begin = at
        kept = table.slice(begin).drop_columns("group").to_batches()
    if kept:
        table = pa.Table.from_batches(kept).combine_chunks()
        half = table["half"].combine_chunks().dictionary_encode().indices
        yield table.append_column("group", half.cast(pa.int64()))


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For words with near ones: how many (``n_near``), and the most frequent of them with its count."""
    def run(batches):
        for block in blocks(batches, block_words):
            yield from compare(block, block_words)

    keyed = halves(vocabulary).repartition("size", "tail", "half").sortWithinPartitions("size", "tail", "half")
    found = keyed.mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow(forms: DataFrame, steps: int) -> DataFrame:
    """Replace each word's form by the last one that forms lead to, at most ``2**steps`` away."""
    at = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = stored(at.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return at


def group_variants(vocabulary: DataFrame, ratio: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each word (``word, n``) its form, a near word at least ``ratio`` times as frequent, and the root that forms lead to."""
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    near = near_words(vocabulary, block_words).withColumnRenamed("form", "best").withColumnRenamed("form_n", "best_n")
    fits = F.col("best_n") >= ratio * F.col("n")
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best")).alias("form"),
        F.when(fits, F.col("best_n")).alias("form_n")), "near-words")
    top = vocabulary.agg(F.max("n")).first()[0] or 1
    # Counts grow by the ratio from form to form, which bounds the length of a chain by the logarithm of the largest.
    longest = 1
    while ratio ** longest <= top:
        longest += 1
    roots = follow(found.where("form is not null"), max(1, longest.bit_length()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
