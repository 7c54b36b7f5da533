"""Byte-level BPE encoding and decoding with a given vocabulary.

A vocabulary file lists each token's bytes (base64) with its id. Byte-level models write
every byte as one printable character, so any text can be split and merged by the
``tokenizers`` library; decoding reverses that table.

A token never runs from a visible character into the space behind it. Texts are therefore
cut there into pieces, the library encodes each distinct piece once, and a text's ids are
put together from those of its pieces.

Defined results: null and empty texts have no tokens and decode to no bytes; special tokens
do not exist, their names are ordinary text; a repeated row is encoded like the first; texts
of any length are encoded whole, in parts of bounded size; columns of the input that have the name of
a result are replaced.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType
from tokenizers import Tokenizer, models, pre_tokenizers

from vlake.llm.piece_store import PieceEncoder, gather
from vlake.llm.text_arrays import CHUNK_BYTES, chunks

AT_ONCE = 1 << 18  # tokens decoded at once
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that joins the neighbours whose union has the lowest id first.

    The ids are all there is: every way to cut a token into two others counts as a merge of its rank.
    """
    letters = byte_letters()
    written = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [(written[token[:i]], written[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    model = models.BPE(vocab={written[t]: i for t, i in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Decoder:
    """The bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {i: token for token, i in ranks.items()}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.size = np.array([len(p) for p in pieces])
        self.first = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for; a character may be split over several of them."""
        parts = [gather(self.bytes, self.first[some], self.size[some]) for some in np.split(ids, range(AT_ONCE, len(ids), AT_ONCE))]
        return np.concatenate(parts)


class Encoder(PieceEncoder):
    """Encodes runs of UTF-8 bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.tokenizer = build_tokenizer(ranks)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for some in batched(pieces, 10_000) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and the number of ids of each row."""
        begins = np.zeros(len(data), bool)
        begins[1:] = SPACES[data[1:]] & VISIBLE[data[:-1]]
        return self.encode_at(data, offsets, begins)


@lru_cache(maxsize=2)
def remembered(kind: type, ranks: tuple[tuple[bytes, int], ...]):
    """One encoder and decoder per Python process, so that tasks profit from pieces met earlier."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return kind(dict(ranks))


def parts(data: np.ndarray, offsets: np.ndarray, limit: int = 4 * CHUNK_BYTES):
    """Cut the bytes of one very long text before spaces that follow visible characters."""
    if len(data) <= limit:
        yield data, offsets
        return
    first = 0
    while first < len(data):
        last = first + limit
        while last < len(data):
            window = data[last - 1:last + limit]
            cuts = np.flatnonzero(SPACES[window[1:]] & VISIBLE[window[:-1]])
            if len(cuts):
                last += cuts[0]
                break
            last += limit
        yield data[first:last], np.array([0, min(last, len(data)) - first])
        first = last


def character_spans(data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last that each token of one text touches, from the tokens' sizes in bytes."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    end = np.cumsum(size)
    return character[end - size].astype(np.int32), (character[end - 1] + 1).astype(np.int32)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", spans: bool = False) -> DataFrame:
    """Add ``tokens`` (ids) and, with ``spans``, the characters that each covers: ``token_start`` and ``token_end``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    added = ["tokens", *(["token_start", "token_end"] if spans else [])]
    rest = [c for c in docs.columns if c.lower() not in added or c == text]
    schema = docs.select(*rest).schema
    for name in added:
        schema = schema.add(name, ArrayType(IntegerType()))

    def run(batches):
        own = remembered(Encoder, shared.value)
        sizes = remembered(Decoder, shared.value).size if spans else None
        for part, data, offsets in chunks(batches, text):
            found = [own.encode(*x) for x in parts(data, offsets)]
            ids = np.concatenate([x[0] for x in found])
            counts = found[0][1] if len(found) == 1 else np.array([len(ids)])
            at = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            columns = [ids]
            if spans:
                size, ends = sizes[ids], np.append(0, np.cumsum(counts))
                rows = [character_spans(data[a:b], size[c:d]) for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:])]
                columns += [np.concatenate(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.ListArray.from_arrays(at, pa.array(c, pa.int32())) for c in columns)],
                                             names=[*part.schema.names, *added])

    return docs.select(*rest).mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for.

    Bytes, not text: a row may hold only some of the tokens that a character was split into.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))
    rest = [c for c in encoded.columns if c.lower() != "decoded" or c == tokens]
    schema = encoded.select(*rest).schema.add("decoded", BinaryType())

    def run(batches):
        own = remembered(Decoder, shared.value)
        for batch in batches:
            ids = batch.column(tokens)
            counts = np.diff(ids.offsets.to_numpy())
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(own.size[flat]))[np.append(0, np.cumsum(counts))]
            raw = own.decode(flat)
            column = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.select(*rest).mapInArrow(run, schema)
