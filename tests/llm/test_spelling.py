"""Spelling groups against comparing every pair of words."""

import random

import pytest

from vlake.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_letter_apart(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if best and counts[best] >= 2 * n else None, len(near))
    rows = set()
    for w, (form, near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.add((w, form, root, counts[w], near, counts[form] if form else None))
    return rows


@pytest.mark.parametrize("block", [4096, 20])
def test_groups(spark, block):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(500)}
    words |= {"colour", "color", "colours", "x" * 400, "x" * 401, "x" * 399 + "y", "ÀÿÀÿÀ", "ÀÿÀÿ÷"}
    counts = {w: rng.choice([3, 3, 4, 7, 20, 90, 1000]) for w in sorted(words)}
    vocabulary = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, size int")
    assert {tuple(r) for r in spelling.group_variants(vocabulary, block_words=block).collect()} == plain_groups(counts)


def test_words_and_counts(spark):
    rows = [("Color, COLOR colors;color's 12colorÀ",), (None,), ("",), ("color a-b " * 3,), ("Été ÉTÉÉÉ",)]
    texts = spark.createDataFrame(rows, "text string")
    found = texts.select(spelling.words_of(texts["text"]).alias("w")).collect()
    assert [r[0] for r in found] == [["color", "color", "colors", "color", "s", "colorÀ"], None, [], ["color", "a", "b"] * 3, ["Été", "ÉtÉÉÉ"]]
    words = texts.selectExpr("explode(split(text, '[^a-z]+')) as word")
    assert {tuple(r) for r in spelling.count_words(words).collect()} == {("color", 5)}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
