"""Byte-level encoding against the library that the vocabulary file is made for."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from vlake.llm import byte_tokens
from vlake.llm.queries import byte_encoding, byte_ranks
from tests.llm.plain import sha256

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=byte_ranks(), special_tokens={})


def odd_texts():
    rng = random.Random(5)
    signs = [" ", "  ", "\n", "\t", " ", "　", " ", "'s", "'ll", "a", "the", "É", "ß", "12", "½", "!", "...", "🙂", "👩‍👩‍👧", "中文", "<|endoftext|>", "\x00", "\x0b", "'"]
    return [None, "", " ", "\n\n ", "x" * 3000, " " * 500, "a" + " b" * 2000,
            *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300))]


def test_ids_spans_and_bytes(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, Tokens int").repartition(3)
    encoded = byte_tokens.encode_texts(docs, byte_ranks(), spans=True)
    assert encoded.columns == ["doc_id", "text", "tokens", "token_start", "token_end"]
    rows = byte_tokens.decode_tokens(encoded, byte_ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        spans = list(zip(row["token_start"], row["token_end"]))
        for token, (a, b) in zip(row["tokens"], spans):
            assert library.decode_single_token_bytes(token) in text[a:b].encode()
        assert not spans or (spans[0][0], spans[-1][1]) == (0, len(text))


def test_part_of_a_split_character(spark):
    encoded = byte_tokens.encode_texts(spark.createDataFrame([("ab🙂",)], "text string"), byte_ranks())
    part = encoded.select(F.slice("tokens", 1, F.size("tokens") - 1).alias("tokens"))
    decoded = bytes(byte_tokens.decode_tokens(part, byte_ranks()).first()["decoded"])
    assert "ab🙂".encode().startswith(decoded) and decoded.decode(errors="replace") == "ab�"


def test_long_text_is_cut_where_tokens_end(library):
    import numpy as np
    text = " ".join(odd_texts()[7:]) * 3
    data = np.frombuffer(text.encode(), np.uint8)
    own = byte_tokens.Encoder(byte_ranks())
    found = [own.encode(*part)[0] for part in byte_tokens.parts(data, np.array([0, len(data)]), limit=500)]
    assert len(found) > 10 and np.concatenate(found).tolist() == library.encode_ordinary(text)


def test_whole_table_as_digests(spark, small_root, library):
    texts = dict(spark.read.parquet(os.path.join(small_root, "documents.parquet")).select("doc_id", "text").collect())
    rows = byte_encoding(spark, small_root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids, text = library.encode_ordinary(texts[row["doc_id"]] or ""), texts[row["doc_id"]] or ""
        assert tuple(row)[1:] == (len(ids), sha256(",".join(map(str, ids))), sha256(text))


def test_no_rows(spark):
    none = byte_tokens.encode_texts(spark.createDataFrame([], "text string"), byte_ranks())
    assert byte_tokens.decode_tokens(none, byte_ranks()).count() == 0
