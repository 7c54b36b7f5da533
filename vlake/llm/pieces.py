"""SentencePiece encoding and decoding with a given BPE model.

The distinct words of a batch, each marked with the spaces before it, are sorted, which
lays them out as a depth-first walk of their trie. A forward step stores, for every
prefix, the piece that its encoding ends on; words reuse the steps of the prefix they
share with the word before. For a BPE model the piece a prefix ends on is the one that
byte-pair merging would not join differently with the piece before it, so the result
equals merging pair by pair.

Defined results: null and empty texts have no pieces; characters outside the
vocabulary become bytes; decoding returns the text exactly, but the mark for spaces itself,
where a text contains it, comes back as a space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from vlake.llm.piece_store import PieceEncoder, gather
from vlake.llm.text_arrays import SMALL_CHUNK, chunks

SPACE = "▁"
MARK = SPACE.encode()


class Pieces(PieceEncoder):
    """The vocabulary of a model and the encoding of marked words."""

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.piece = [sp.id_to_piece(i) for i in range(n)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.piece) if sp.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.piece) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.reach: dict[str, int] = {}  # last two letters to the longest piece that ends on them
        for p in self.ids:
            self.reach[p[-2:]] = max(len(p), self.reach.get(p[-2:], 1))
        self.raw = [p.replace(SPACE, " ").encode() for p in self.piece]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.raw_size = np.array([len(r) for r in self.raw])
        self.raw_first = np.cumsum(self.raw_size) - self.raw_size
        self.raw_bytes = np.frombuffer(b"".join(self.raw), np.uint8)
        self.fits = lru_cache(maxsize=1 << 18)(self._fits)  # about 70 MB

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging step by step: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side; without ``left``, whether it makes ``right``."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode marked words in sorted order; ``ends[i]`` is where the last piece of the first ``i`` letters begins."""
        out, before, ends, score, fits = {}, "", [0], self.score, self.fits
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del ends[shared + 1:]
            for i in range(shared + 1, len(word) + 1):
                for start in range(max(0, i - self.reach.get(word[i - 2:i], 1)), i):
                    piece = word[start:i]
                    if (piece in score or start == i - 1) and fits(word[ends[start]:start], piece):
                        ends.append(start)
                        break
            before, found, i = word, [], len(word)
            while i:
                found.append(word[ends[i]:i])
                i = ends[i]
            out[word] = [x for p in reversed(found) for x in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]
        return [out[w] for w in words]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return self.encode_words([p.replace(" ", SPACE) for p in pieces])

    def encode_firsts(self, pieces: list[str]) -> list[list[int]]:
        """A text begins with one more space than it has."""
        return self.encode_words([SPACE + p.replace(" ", SPACE) for p in pieces])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and the number of ids of each row. Words begin with the spaces before them."""
        space = data == 0x20
        if len(data) > 2:  # the mark itself counts as a space
            mark = (data[:-2] == MARK[0]) & (data[1:-1] == MARK[1]) & (data[2:] == MARK[2])
            for i in range(3):
                space[i:len(data) - 2 + i] |= mark
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        return self.encode_at(data, offsets, begins, firsts_differ=True)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for, with the space that begins each text."""
        return gather(self.raw_bytes, self.raw_first[ids], self.raw_size[ids])


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """One vocabulary per Python process, so that tasks profit from words seen earlier."""
    return Pieces(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``pieces`` (ids) and ``exact`` (decoding them gives the text back)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in ("pieces", "exact")]
    schema = docs.select(*rest).schema.add("pieces", ArrayType(IntegerType())).add("exact", "boolean")

    def run(batches):
        own = pieces_of(shared.value)
        for part, data, offsets in chunks(batches, text, SMALL_CHUNK):
            ids, counts = own.encode(data, offsets)
            ends = np.append(0, np.cumsum(counts))
            decoded, at = own.decode(ids), np.append(0, np.cumsum(own.raw_size[ids]))[ends]
            exact = [np.array_equal(decoded[a + 1:b], data[c:d]) for a, b, c, d in zip(at, at[1:], offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                                              pa.array(exact)], [*part.schema.names, "pieces", "exact"])

    return docs.select(*rest).mapInArrow(run, schema)
