"""Toxicity scores from a convolutional text classifier trained in numpy.

Words and their first letters are hashed into a table of embeddings; filters over one, two and three
consecutive words are applied at every place of the whole text and each keeps its
largest answer; a linear layer turns those into a score. The table starts from how
much more often a word occurs in toxic texts. The decision threshold is calibrated
for each language, which is told from function words of the text itself, and scores
are shifted so that 0.5 is the threshold everywhere.

All labelled texts take part in training. Spark counts their words, deals them out in
parts of about ``PART_ROWS`` and averages what the parts have learnt after every pass;
thresholds come from counts of the scores of all of them. Only tables of fixed size reach
the driver.

Defined results: null and empty texts get the score of a text without any word; with
labels of one class only, every text gets that class's share, short of 0.5 if none is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlake.llm.text_arrays import NON_WORD, alphabet, chunks, find_words, stems
from vlake.session import stored

BUCKETS, DIM, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
PAD = max(WIDTHS)  # empty places behind each text
PART_ROWS = 16_384  # labelled texts that one task learns from, about
SLICE = 1 << 15  # numbers averaged at once
STEPS = 1000  # scores counted apart, for each unit
PRIOR = 10  # texts' worth of doubt about each word
LEAST_TEXTS = 3  # labelled texts that must hold a word
STEM = 5  # bytes
LETTERS = alphabet(NON_WORD, lower=True)
FUNCTION_WORDS = {
    "en": "the of and to in is that it for with",
    "de": "der die und das nicht ist ein eine den zu",
    "es": "el los las que y por para una del con",
    "fr": "le les des et est une pour dans qui du",
}


def _buckets(data, offsets):
    """For every word, its bucket and that of its stem."""
    words = find_words(data, offsets, LETTERS)
    both = np.stack([words.key, stems(words, data, offsets, LETTERS, STEM)], axis=1)
    return (both % np.uint64(BUCKETS - 1)).astype(np.int32) + 1, words.row_first  # 0 is the empty place


def _languages() -> np.ndarray:
    """Which language a word's bucket speaks for; 0 for none."""
    out = np.zeros(BUCKETS, np.int8)
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        raw = words.encode()
        out[_buckets(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0][:, 0]] = k
    return out


def _padded(ids, edges):
    """Texts with empty places between them, the first place of each, and places where no window starts."""
    n = len(edges) - 1
    out = np.zeros((len(ids) + n * PAD, 2), np.int32)
    shift = np.repeat(np.arange(n), np.diff(edges)) * PAD
    out[np.arange(len(ids)) + shift] = ids
    start = edges[:-1] + np.arange(n) * PAD
    ends = edges[1:] + np.arange(n) * PAD
    return out, start, (ends[:, None] + np.arange(1, PAD)).ravel()


def _speaks(ids, edges, of_word):
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    counts = np.bincount(row * 8 + of_word[ids[:, 0]], minlength=8 * (len(edges) - 1)).reshape(-1, 8)
    counts[:, 0] = 0
    return counts.argmax(axis=1)


@dataclass
class ToxicityModel:
    words: np.ndarray  # BUCKETS x DIM
    filters: list[np.ndarray]  # per width: width x DIM x FILTERS
    out: np.ndarray  # weights of the largest answers, then the bias
    thresholds: np.ndarray  # by language

    def logits(self, ids, edges, tables=None) -> np.ndarray:
        tables = tables or self.tables()
        padded, start, closed = _padded(ids, edges)
        best = []
        for width in tables:
            answer = width[0][padded[:, 0]] + width[0][padded[:, 1]]
            for j in range(1, len(width)):
                answer[:-j] += width[j][padded[j:, 0]] + width[j][padded[j:, 1]]
            answer[closed] = -np.inf
            best.append(np.maximum.reduceat(answer, start, axis=0))
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.out[:-1] + self.out[-1]

    def tables(self) -> list[list[np.ndarray]]:
        """Each filter's answer to each word at each place of its window."""
        return [[self.words @ w for w in f] for f in self.filters]


def _start(seen: np.ndarray, texts: np.ndarray, seed: int = 7) -> tuple[ToxicityModel, np.ndarray]:
    """A model before training, and which words it learns: ``seen`` counts clean and toxic ``texts`` by word."""
    rng = np.random.default_rng(seed)
    usual, total = texts[1] / texts.sum(), seen.sum(axis=0)
    share = (seen[1] + PRIOR * usual) / (total + PRIOR)
    words = rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32)
    words[:, 0] = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
    known = total >= LEAST_TEXTS  # rarer words would only be learnt by heart
    words[~known] = 0
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0, :2] = 1
    out = np.r_[np.full(len(WIDTHS) * FILTERS, 0.1), -1.0].astype(np.float32)
    return ToxicityModel(words, filters, out, np.zeros(8)), known


def _learn(params: list[np.ndarray], speed: list[np.ndarray], known, texts: list[np.ndarray], toxic, weights, rng) -> None:
    """One pass over some texts; changes ``params`` (words, filters, output) and ``speed``, their sums of squared steps."""
    words, *filters, out = params
    for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
        edges = np.r_[0, np.cumsum([len(texts[i]) for i in batch])]
        padded, start, closed = _padded(np.concatenate([texts[i] for i in batch]), edges)
        stop = np.r_[start[1:], len(padded)]
        places, best, x = [], [], words[padded].sum(axis=1)
        for f in filters:
            answer = x @ f[0]
            for j in range(1, len(f)):
                answer[:-j] += x[j:] @ f[j]
            answer[closed] = -np.inf
            places.append(np.stack([answer[a:b].argmax(axis=0) + a for a, b in zip(start, stop)]))
            best.append(np.take_along_axis(answer, places[-1], axis=0))
        pooled = np.maximum(np.concatenate(best, axis=1), 0)
        chance = 1 / (1 + np.exp(-(pooled @ out[:-1] + out[-1])))
        error = ((chance - toxic[batch]) * weights[toxic[batch]] / len(batch)).astype(np.float32)
        back, steps, met, moves = error[:, None] * out[:-1] * (pooled > 0), [], [], []
        for k, f in enumerate(filters):
            own, step = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(f)
            for j in range(len(f)):
                at = padded[np.minimum(places[k] + j, len(padded) - 1)]
                step[j] = np.einsum("bfd,bf->df", words[at].sum(axis=2), own)
                met += [at[:, :, 0].ravel(), at[:, :, 1].ravel()]
                moves += [(own[:, :, None] * f[j].T).reshape(-1, DIM)] * 2
            steps.append(step)
        steps.append(np.r_[error @ pooled, error.sum()].astype(np.float32))
        met, place = np.unique(np.concatenate(met), return_inverse=True)
        step = np.zeros((len(met), DIM), np.float32)
        np.add.at(step, place, np.concatenate(moves))
        step[~known[met]] = 0
        speed[0][met] += step * step
        words[met] -= 0.05 * step / np.sqrt(speed[0][met])
        for p, s, g in zip(params[1:], speed[1:], steps):
            s += g * g
            p -= 0.05 * g / np.sqrt(s)


def _threshold(logits, clean, toxic) -> float:
    """The middle of the widest best cut between clean and toxic texts, which are counted for each of the rising ``logits``."""
    right = np.r_[0, np.cumsum(clean)] / max(1, clean.sum()) + np.r_[np.cumsum(toxic[::-1])[::-1], 0] / max(1, toxic.sum())
    cuts = np.r_[logits[0] - 1, (logits[1:] + logits[:-1]) / 2, logits[-1] + 1]
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return float(cuts[best[len(best) // 2]])


def _rows(batch) -> tuple[list[np.ndarray], np.ndarray]:
    """The words' buckets of each text, and the labels."""
    return ([np.frombuffer(x.as_buffer(), np.uint16).reshape(-1, 2).astype(np.int32) for x in batch.column("ids")],
            batch.column("toxic").to_numpy(zero_copy_only=False))


def _word_counts(labelled: DataFrame) -> np.ndarray:
    """How many clean and toxic texts hold each word; at 0, how many there are."""
    def count(batches):
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for ids, label in zip(*_rows(batch)):
                seen[label, np.unique(ids)] += 1
                seen[label, 0] += 1
        label, word = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(word), pa.array(seen[label, word])], ["toxic", "word", "n"])

    out = np.zeros((2, BUCKETS))
    found = labelled.mapInArrow(count, "toxic long, word long, n long").groupBy("toxic", "word").agg(F.sum("n").alias("n")).toArrow()
    out[found["toxic"].to_numpy(), found["word"].to_numpy()] = found["n"].to_numpy()
    return out


def _pass(labelled: DataFrame, state: list[np.ndarray], known, weights, epoch: int) -> list[np.ndarray]:
    """Every part learns from its texts, starting at ``state``; the mean of the results by number of texts."""
    shared = labelled.sparkSession.sparkContext.broadcast((state, known))

    def learn(batches):
        own, part, rows = [x.copy() for x in shared.value[0]], TaskContext.get().partitionId(), 0
        rng = np.random.default_rng((epoch, part))
        for batch in batches:
            if batch.num_rows:
                _learn(own[:len(own) // 2], own[len(own) // 2:], shared.value[1], *_rows(batch), weights, rng)
                rows += batch.num_rows
        if rows:
            flat = np.concatenate([x.ravel() for x in own])
            cut = [flat[a:a + SLICE].tobytes() for a in range(0, len(flat), SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cut))), pa.array([part] * len(cut)), pa.array([rows] * len(cut)),
                                              pa.array(cut, pa.binary())], ["slice", "part", "n", "numbers"])

    def mean(batches):
        now, total, rows = None, None, 0
        result = lambda: pa.RecordBatch.from_arrays([pa.array([now]), pa.array([(total / rows).astype(np.float32).tobytes()], pa.binary())],
                                                    ["slice", "numbers"])
        for batch in batches:
            for at, n, numbers in zip(batch.column("slice").to_pylist(), batch.column("n").to_pylist(), batch.column("numbers")):
                if at != now:
                    if now is not None:
                        yield result()
                    now, total, rows = at, 0.0, 0
                total, rows = total + n * np.frombuffer(numbers.as_buffer(), np.float32).astype(float), rows + n
        if now is not None:
            yield result()

    found = (labelled.mapInArrow(learn, "slice long, part long, n long, numbers binary").repartition("slice")
             .sortWithinPartitions("slice", "part").mapInArrow(mean, "slice long, numbers binary").collect())
    flat = np.concatenate([np.frombuffer(r["numbers"], np.float32) for r in sorted(found, key=lambda r: r["slice"])])
    ends = np.cumsum([x.size for x in state])
    return [part.reshape(x.shape) for part, x in zip(np.split(flat, ends[:-1]), state)]


def _calibrate(labelled: DataFrame, model: ToxicityModel) -> None:
    """Set the thresholds by the scores of all labelled texts."""
    shared = labelled.sparkSession.sparkContext.broadcast((model, _languages()))

    def run(batches):
        m, of_word = shared.value
        tables = m.tables()
        for batch in batches:
            texts, toxic = _rows(batch)
            for a in range(0, len(texts), 256):
                own = texts[a:a + 256]
                ids, edges = np.concatenate(own), np.r_[0, np.cumsum([len(x) for x in own])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_speaks(ids, edges, of_word)), pa.array(np.round(m.logits(ids, edges, tables).astype(float) * STEPS).astype(np.int64)),
                     pa.array(toxic[a:a + 256].astype(np.int64))], ["language", "logit", "toxic"])

    counts = (labelled.mapInArrow(run, "language long, logit long, toxic long").groupBy("language", "logit")
              .agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).orderBy("logit").toArrow())
    language, logit, clean, toxic = (counts[c].to_numpy() for c in ("language", "logit", "clean", "toxic"))
    model.thresholds[:] = _threshold(logit / STEPS, clean, toxic)
    for k in set(language.tolist()):
        own = language == k
        if min(toxic[own].sum(), clean[own].sum()) >= 10:
            model.thresholds[k] = _threshold(logit[own] / STEPS, clean[own], toxic[own])


def train(labelled: DataFrame, epochs: int = 4) -> ToxicityModel:
    """Fit on every ``text`` with ``toxic`` 0 or 1."""
    def hashed(batches):
        for part, data, offsets in chunks(batches, "text"):
            ids, edges = _buckets(data, offsets)
            ids = ids.astype(np.uint16)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(
                [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["toxic", "ids"])

    labelled = labelled.where("toxic in (0, 1) and text is not null").select(F.col("toxic").cast("int"), "text")
    parts = max(1, -(-labelled.count() // PART_ROWS))
    labelled = stored(labelled.mapInArrow(hashed, "toxic int, ids binary").repartition(parts)
                      .sortWithinPartitions(F.xxhash64("ids"), "toxic"), "labelled-words")
    seen = _word_counts(labelled)
    texts = seen[:, 0].copy()
    seen[:, 0] = 0  # the empty place
    if not texts.all():
        out = np.zeros(len(WIDTHS) * FILTERS + 1, np.float32)
        out[-1] = 3.0 if texts[1] else -3.0
        return ToxicityModel(np.zeros((BUCKETS, DIM), np.float32), [np.zeros((w, DIM, FILTERS), np.float32) for w in WIDTHS], out, np.zeros(8))
    model, known = _start(seen, texts)
    params = [model.words, *model.filters, model.out]
    state = [*params, *(np.full_like(p, 1e-3) for p in params)]
    for epoch in range(epochs):
        state = _pass(labelled, state, known, 0.5 * texts.sum() / texts, epoch)
    model.words, *model.filters, model.out = state[:len(params)]
    _calibrate(labelled, model)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score``, 0 to 1; 0.5 is the calibrated threshold."""
    shared = docs.sparkSession.sparkContext.broadcast((model, _languages()))
    rest = [c for c in docs.columns if c not in (text, "score")]

    def run(batches):
        m, of_word = shared.value
        tables = m.tables()
        for part, data, offsets in chunks(batches, "text"):
            ids, edges = _buckets(data, offsets)
            logit = m.logits(ids, edges, tables) - m.thresholds[_speaks(ids, edges, of_word)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30).astype(float))))],
                                             [*rest, "score"])

    return docs.select(*rest, F.col(text).alias("text")).mapInArrow(run, docs.select(*rest).schema.add("score", "double"))
