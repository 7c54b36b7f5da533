"""Each operator against a plain version, on small rows that include odd ones."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain
from vlake.llm import (components, credentials, decontaminate, jaccard, languages, licenses, passages, pieces,
                       search, toxicity, web_archives)
from vlake.llm.queries import piece_model, with_labels

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi Omikron pi rho sigma tau été über".split()


def make_texts(n=60, seed=3):
    """Texts of random words; some are copies, near copies or share a passage."""
    rng = random.Random(seed)
    shared = " ".join(rng.choices(WORDS, k=30))
    texts = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.choice([0, 1, 2, 15, 60, 200]))
        text = " ".join(words)
        if i % 5 == 1 and texts:
            text = rng.choice(texts) or ""
        if i % 7 == 2 and texts:
            text = (rng.choice(texts) or "") + "\n omega"
        if i % 6 == 3:
            text = f"{text}\t{shared}  {rng.choice(WORDS)}"
        texts.append(text)
    return [*texts, None, "", " \n", "x" * 5000, "é", "A" + " a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(make_texts()))
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_credentials(spark):
    # made-up credentials
    texts = ['password = "abc12345"', "token=token:abcdef", "API_KEY: 'x'", "AKIA" + "A1" * 8, "AKIAAKIA", "ab12" * 8,
             "ü secret:abcdef, secret:ghijklm", "", None, "Ünder apikey=0123456789abcdef0123456789abcdef"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = credentials.random_samples(spark, 300).unionByName(
        spark.createDataFrame([(a + b, 0) for a in WORDS for b in WORDS], "text string, label int"))
    ratios = credentials.fit_ratios(samples)
    for row in credentials.find_secrets(df, ratios).collect():
        assert [tuple(s) for s in row["rule_spans"]] == plain.secrets(texts[row["doc_id"]])
    mixed = spark.createDataFrame([("see q7Zk9XvT2mLr8WpB4nYd now", ), ("internationalizationofthings here",)], "text string")
    found = credentials.find_secrets(mixed, ratios)
    assert [r[0] for r in found.select(F.size("secret_spans")).collect()] == [1, 0]
    assert found.select(credentials.redacted(F.col("text"), F.col("secret_spans"))).first()[0] == "see [SECRET] now"
    assert set(credentials.fit_ratios(samples.limit(0))) == {-1.0}


def test_contamination(spark, docs):
    rows, df = docs
    items = [(1, rows[3][1]), (2, "Alpha  beta"), (3, ""), (4, None), (10, rows[9][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.contamination([t for _, t in rows], items)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.contamination(df, bench).collect()}
    assert found == {i: e for (i, _), e in zip(rows, expected)}
    kept = {r["doc_id"] for r in decontaminate.without_contaminated(df, bench).collect()}
    assert kept == {i for (i, _), e in zip(rows, expected) if not e[1]}


def test_repeated_passages(docs):
    rows, df = docs
    expected = {i: (n, " ".join(k)) for (i, _), (n, k) in zip(rows, plain.repeated_passages(rows))}
    for cells in (1 << 20, 1 << 21):
        found = {r["doc_id"]: (r["n_words"], r["kept"]) for r in passages.remove_repeated_passages(df, cells=cells).collect()}
        assert found == expected


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_jaccard_groups(docs, size, percent):
    rows, df = docs
    found = {r["doc"]: r["component"] for r in jaccard.link_documents(df.withColumnRenamed("doc_id", "doc"), size, percent).collect()}
    assert found == plain.components(rows, size, percent)


def test_jaccard_short_texts_keep_word_order(spark):
    rows = list(enumerate(["dog bites", "bites dog", "Dog  bites", "a b c d", "d c b a", "dog"]))
    df = spark.createDataFrame(rows, "doc long, text string")
    for size in (3, 5):
        found = {r["doc"]: r["component"] for r in jaccard.link_documents(df, size, 80).collect()}
        assert found == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5}


def test_texts_are_handled_in_little_memory():
    """A Python process keeps what its largest step took, so the steps on a long batch stay small."""
    text = " ".join(f"word{i * 7919 % 5003}" for i in range(400))  # made up for the test
    batch = pa.RecordBatch.from_pydict({"doc": list(range(1000)), "text": [f"{i} {text}" for i in range(1000)]})
    for step in (lambda: jaccard._sets([batch], 5), lambda: languages._ngrams([batch])):
        for _ in step():  # tables that are kept for later
            pass
        tracemalloc.start()
        try:
            assert sum(found[0].num_rows for found in step()) == 1000
            assert tracemalloc.get_traced_memory()[1] < 30e6
        finally:
            tracemalloc.stop()


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_languages, corpus_pipeline.drop_near_copies, corpus_pipeline.encode_pieces])
def test_pipeline_hands_long_texts_over_in_small_batches(spark, stage):
    own = spark.newSession()
    long = own.range(300).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                 F.repeat(F.concat("id", F.lit(" word ")), 10000).alias("text")).coalesce(1)
    measure = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    stage(own, long.limit(2), "")
    sizes = [r["size"] for r in long.mapInArrow(measure, "size long").collect()]
    assert sum(sizes) > 20e6 and max(sizes) < 5e6


def test_jaccard_links_beside_a_large_group(spark):
    """Near copies of one text, some of which link only with each other, and sets of very few n-grams."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(60)] = f"x{rng.randrange(40)}"
        texts.append(" ".join(words))
    rows = list(enumerate([*texts, "a b c", "a b c d", "a b c d e", "b c d", "a b c d"]))
    df = spark.createDataFrame(rows, "doc long, text string").repartition(4)
    for size, percent in [(3, 90), (5, 80), (1, 60), (2, 50)]:
        found = {r["doc"]: r["component"] for r in jaccard.link_documents(df, size, percent).collect()}
        assert found == plain.components(rows, size, percent), (size, percent)


def test_near_copies_are_dropped_by_row(spark):
    first, second, third, fourth = (" ".join(WORDS[i:i + 8]) for i in (0, 4, 8, 12))
    rows = [(None, first), (None, first), (None, second), (5, third), (5, third), (7, third), (7, fourth), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, first), (None, second), (5, third), (7, fourth), (9, None)], key=str)


def test_pipeline_stages_keep_columns_of_any_name(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    names = ["score", "row", "hit_id", "others", "secret_spans", "lang_pred", "component"]
    more = docs.select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        plain_rows, rows = stage(spark, docs, small_root), stage(spark, more, small_root)
        assert rows.columns == more.columns and rows.schema["n_chars"].dataType == docs.schema["n_chars"].dataType, name
        assert sorted(rows.select(docs.columns).collect()) == sorted(plain_rows.collect()), name
        assert rows.where(" and ".join(f"{n} = '{n} ' || doc_id" for n in names)).count() == rows.count() > 0, name
        assert stage(spark, more.limit(0), small_root).count() == 0, name


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 60), (7, 7), (50, 40)]
    found = dict(components.connected(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 31)} | {50: 40, 60: 40}


def test_jaccard_near_copies_come_up_for_few_ngrams(spark):
    rng = random.Random(7)
    base, texts = [f"w{i}" for i in range(300)], []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(300), 2 + i % 6):
            words[at] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(298)} for w in map(str.split, texts)]
    linked = {(a, b) for a in range(60) for b in range(a + 1, 60) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])}
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    index = jaccard.prefixes(df, 3, 90, spark.sparkContext.broadcast(jaccard.ngram_counts(df, 3, 1 << 16)), 2000)
    both = jaccard._named(index, "a").join(jaccard._named(index, "b"), "ngram").where("a_doc < b_doc").where(jaccard._alike(90))
    few = both.where(jaccard._among_first(90))
    assert linked <= {tuple(r) for r in jaccard._sharing(few, 90).collect()}
    assert 0 < len(linked) < 60 * 59 // 2 and few.count() < both.count() / 3


def test_search_shards_are_bounded():
    words = pa.table({"doc": pa.array(range(20000)), "text": ["one two"] * 20000}).to_batches(max_chunksize=1000)
    counted = search.find_words(np.frombuffer(b"one two", np.uint8), np.array([0, 7]), search.LETTERS).key

    class Shared:
        value = search.Queries(np.array([5]), np.array([2]), np.sort(counted), np.ones(2))

    found = list(search._answers(Shared, np.zeros(1), 2.0, 3)(iter(words)))
    assert len(found) == 4 and [b.column("doc").to_pylist() for b in found][:2] == [[0, 1, 2], [5000, 5001, 5002]]


def test_search(spark, docs):
    rows, df = docs
    df = df.withColumnRenamed("doc_id", "doc")
    found = search.search(df, df.where("doc % 5 = 0").withColumnRenamed("doc", "query"), k=4).collect()
    words = [plain.words(t) for _, t in rows]
    mean, n = sum(map(len, words)) / len(rows), len(rows)
    df_of = {w: sum(w in x for x in map(set, words)) for w in {w for x in words for w in x}}

    def score(query, text):
        return sum(np.log(1 + (n - df_of[w] + 0.5) / (df_of[w] + 0.5)) * text.count(w) * 2.2
                   / (text.count(w) + 1.2 * (0.25 + 0.75 * len(text) / mean)) for w in query if w in text)

    for q in range(0, len(rows), 5):
        best = sorted((-round(s, 6), i) for i, t in enumerate(words) if (s := score(words[q], t)) > 0)[:4]
        own = sorted((r["rank"], r["doc"], r["score"]) for r in found if r["query"] == q)
        assert [-x for x, _ in best] == pytest.approx([s for _, _, s in own], abs=1e-5)


def test_search_in_turns(spark, docs, monkeypatch):
    df = docs[1].withColumnRenamed("doc_id", "doc")
    asked = df.withColumnRenamed("doc", "query")
    at_once = sorted(search.search(df, asked, k=3).collect())
    monkeypatch.setattr(search, "FIRST", 10)
    monkeypatch.setattr(search, "GROWTH", 2)
    monkeypatch.setattr(search, "QUERY_WORDS", 400)
    assert len(search._turns(60)) == 4
    assert sorted(search.search(df, asked, k=3).collect()) == at_once


def test_search_orders_equal_scores_by_id(spark):
    rows = [(4, "red fox"), (None, "red fox"), (2, "red fox"), (3, "blue"), (5, None)]
    df = spark.createDataFrame(rows, "doc long, text string")
    asked = spark.createDataFrame([(None, "fox"), (7, "blue"), (8, "green"), (9, None)], "query long, text string")
    found = {(r["query"], r["rank"]): r["doc"] for r in search.search(df, asked, k=2).collect()}
    assert found == {(None, 1): None, (None, 2): 2, (7, 1): 3}


def test_shard_answers_many_queries_at_once():
    rng = np.random.default_rng(3)
    tf = rng.integers(1, 5, (700, 300)) * (rng.random((700, 300)) < np.linspace(0.9, 0.001, 300))  # frequent and rare words
    tf[50:90] = tf[50]
    ids, keys, lengths = np.arange(700)[::-1].copy(), np.arange(300).astype(np.uint64) * np.uint64(7), tf.sum(axis=1)
    asked, words = np.nonzero(tf[:520:2])
    weight = rng.random(300)[words]
    queries = search.Queries(np.arange(260), np.bincount(asked, minlength=260), keys[words], weight)
    row, term = np.nonzero(tf)
    shard = search.Shard(queries, ids, row, keys[term], tf[row, term], lengths, lengths.mean())
    assert 0 < len(shard.matrix) < 300
    value = tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths[:, None] / lengths.mean()))
    plain_weight = np.zeros((260, 300))
    plain_weight[asked, words] = weight
    scores = plain_weight @ value.T
    found = {name: (rows, own) for name, rows, own in shard.search(10)}
    assert len(found) == 260
    tenth = np.array([found[i][1][9] for i in range(260)])
    again = {name: rows for name, rows, _ in shard.search(10, tenth)}
    assert all(again[i].tolist() == found[i][0].tolist() for i in range(260)) and not list(shard.search(10, scores.max(axis=1) * 1.01))
    for name, (rows, own) in found.items():
        assert rows.tolist() == np.lexsort((ids, -np.round(scores[name], 9)))[:10].tolist()
        assert own == pytest.approx(scores[name][rows])


def test_pieces_equal_the_library(docs):
    _, df = docs
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_texts(df, model).collect():
        assert row["pieces"] == library.encode(row["text"] or "")
        assert row["exact"] == (row["text"] is not None) or not row["pieces"]


def test_pieces_of_odd_spacing(spark):
    texts = [" a", "a ", "  a  b   c ", "   ", " ", "▁a b▁ c", "a▁▁", "▁", "\n a\t b", "é 🙂 x", "a" * 3000 + " a"]
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    for row in pieces.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), piece_model()).collect():
        assert row["pieces"] == library.encode(row["text"]), row["text"]
        assert row["exact"] == ("▁" not in row["text"])


def test_licenses(spark):
    texts = ["Released under the MIT\n * License.", "GNU Lesser General Public License v2.1", None, "", "mit license mit license",
             "SPDX-License-Identifier: Apache-2.0", "Released under MIT.", "Available under BSD 3-Clause"]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["labels"]) == (1, 3, "mit")
    assert (found[1]["base_labels"], found[1]["labels"]) == ("gpl", "gpl,lgpl")
    assert (found[2]["n_words"], found[2]["labels"], found[2]["score"]) == (0, "", 0.0)
    assert (found[4]["n_base"], found[4]["last_word"]) == (2, 2)
    assert (found[5]["n_base"], found[5]["labels"], found[5]["score"]) == (0, "apache", 1.0)
    assert [found[i]["labels"] for i in (6, 7)] == ["mit", "bsd-3-clause"]


def test_every_license_by_identifier():
    for label, _, _, ident in licenses.LICENSES:
        for notice in (f"licensed under {ident}", f"released under the {ident} license", f"{ident} license", f"distributed under {ident} 4 0"):
            assert [x[2] for x in licenses.detect(f" {notice} ")] == [label], notice
    for notice, label in [("licensed under cc by nc 4 0", "cc-by-nc"), ("released under the gnu gpl v3", "gpl"), ("gplv3 license", "gpl"),
                          ("apache 2 0 license", "apache"), ("spdx license identifier mit 0", "mit-0")]:
        assert [x[2] for x in licenses.detect(f" {notice} ")] == [label], notice


def test_license_keywords_skip_no_rule():
    for name, label in [("expat", "mit"), ("x11", "mit"), ("internet systems consortium", "isc"), ("creative commons zero", "cc0"),
                        ("png reference library", "libpng"), ("do what the fuck you want to public", "wtfpl"), ("zero clause bsd", "0bsd")]:
        for notice in (f"{name} license", f"{name} licence", *(f"{x} under the {name}" for x in "licensed licenced released distributed available provided".split())):
            assert [x[2] for x in licenses.detect(f" {notice} ")] == [label], notice


def test_web_archive_round_trip(spark, tmp_path):
    long = "<p>ü</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", None), (4, "http://d", "short"), (5, "http://e", "short"), (None, "http://f", long)]
    pages = web_archives.with_originals(spark.createDataFrame(rows, "page_id long, url string, html string")).repartition(2)
    packages = spark.createDataFrame(web_archives.write_packages(pages, str(tmp_path)).collect())
    found = {r["page_id"]: r for r in web_archives.read_packages(packages, str(tmp_path)).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert found[1]["payload_bytes"] == len(long.encode()) and found[1]["payload_digest"] == found[2]["payload_digest"]


def test_classifiers_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = languages.train(docs.where("doc_id % 3 <> 1").select("text", "lang"))
    found = languages.identify(docs.where("doc_id % 3 = 1"), model)
    assert found.where("lang = lang_pred").count() > 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("123 !? ½²ⅷ",)], "text string")
    assert {r["lang_pred"] for r in languages.identify(odd, model).collect()} == {"und"}
    labelled = docs.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("lang = 'en'")
    model = toxicity.train(labelled.where("doc_id % 4 <> 0").select("text", "toxic"))
    held = toxicity.score(labelled.where("doc_id % 4 = 0").select("text", "toxic"), model).toPandas()
    assert ((held["score"] >= 0.5) == (held["toxic"] == 1)).mean() > 0.9
    assert toxicity.score(odd, model).where("score between 0 and 1").count() == 3


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words: each toxic one is in three of 24000 texts, the fewest that count.
    rare = spark.range(24_000).select(F.expr("int(id < 600)").alias("toxic"), F.expr(
        "concat_ws(' ', 'c' || id % 7, hex(crc32(if(id < 600, 'bad' || id % 200, 'fine' || id))), 'c' || id % 11)").alias("text"))
    model = toxicity.train(rare.repartition(4))
    found = toxicity.score(rare, model).groupBy("toxic").agg(F.avg(F.expr("int(score >= 0.5)"))).collect()
    assert dict(map(tuple, found))[1] > 0.95 and dict(map(tuple, found))[0] < 0.05


def test_labels_come_in_blocks(spark):
    docs = spark.createDataFrame([(i % 9 or None, f"text {i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 0), (5, 1), (None, 1), (70, 1)], "doc_id long, toxic int")
    assert sorted(with_labels(docs, labels, 2).collect()) == sorted(docs.join(labels, "doc_id").collect())


def test_documents_without_any_language_are_kept(spark):
    df = spark.createDataFrame([(1, "été", None), (2, "12 !", None), (3, None, None), (4, "words", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, df, "").collect()} == {1, 4}


def test_empty_tables(spark, docs):
    none = docs[1].limit(0)
    assert passages.remove_repeated_passages(none, cells=1 << 20).count() == 0
    assert jaccard.link_documents(none.withColumnRenamed("doc_id", "doc")).count() == 0
    assert search.search(none.withColumnRenamed("doc_id", "doc"), none.withColumnRenamed("doc_id", "query")).count() == 0
    model = languages.train(none.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in languages.identify(docs[1], model).collect()} == {"und"}
