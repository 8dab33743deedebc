"""Log-probability of texts under a log-bilinear model trained by noise-contrastive estimation.

A word belongs to one of 64 classes by its last two bytes. The model predicts
the next class from the two before it: each context class adds a vector, and
the product of their sum with the vector of every class gives its score. The
word itself follows from its share in its class. What the model learns from
are class triples and word counts of all training texts, so both grow with the
corpus, while the model has a fixed size. Batched matrix products normalise
its scores for all contexts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches
from leadlytics.llm.textarrays import Texts, blocks, find_words, join_hash, mix, rows_of, segment_hashes
from leadlytics.sources.sinks import stored

CLASSES, END, START = 64, 62, 63
#: Words whose counts are sent to every task (16 bytes each); the counts of all others are joined.
FREQUENT_WORDS = 300_000


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word, and for each text the index of its first word (plus a last total)."""
    starts, ends, bounds = find_words(texts)
    data = np.where((texts.data >= 0x41) & (texts.data <= 0x5A), texts.data + 32, texts.data).astype(np.uint64)
    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)] if len(data) else last, 0)
    return segment_hashes(texts.data, starts, ends), (mix(last * np.uint64(256) + before) % np.uint64(END)).astype(np.int64), bounds


def class_triples(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word and every end of a text: its text, and its class with the two before it as one number."""
    counts = np.diff(bounds) + 1
    first = np.append(0, np.cumsum(counts))
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.full(first[-1], END)
    at[np.arange(len(classes)) + rows_of(bounds)] = classes
    place = np.arange(len(at)) - first[:-1][row]
    one = np.where(place > 0, np.append(START, at[:-1]), START)
    two = np.where(place > 1, np.append([START, START], at)[:len(at)], START)
    return row, (two * CLASSES + one) * CLASSES + at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (class 0 to 61) and class triples (class -1) with their counts."""
    triples = np.zeros(CLASSES**3, np.int64)

    def rows(keys: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(classes.astype(np.int32)), pa.array(counts)],
                                          ["key", "class", "count"])

    for batch in batches:
        for texts in blocks(batch.column("text")):
            hashes, classes, bounds = tokens(texts)
            triples += np.bincount(class_triples(classes, bounds)[1], minlength=CLASSES**3)
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield rows(words.view(np.int64), classes[first], counts)
    cells = np.flatnonzero(triples)
    yield rows(cells, np.full(len(cells), -1), triples[cells])


def train(counts: np.ndarray, size: int = 24, steps: int = 3000, batch: int = 1024, noise: int = 10, rate: float = 0.05,
          seed: int = 9) -> np.ndarray:
    """Fit the log-bilinear model to class-triple counts; return its normalised log10 probabilities.

    Each observed class is told apart from ``noise`` classes drawn by their
    overall frequency, with AdaGrad steps over batches drawn by count.
    """
    random = np.random.default_rng(seed)
    cube = counts.reshape(CLASSES, CLASSES, CLASSES)
    drawn = (cube.sum(axis=(0, 1)) + 1) / (counts.sum() + CLASSES)
    weights = [random.normal(0, 0.1, (CLASSES, size)) for _ in range(3)] + [np.log(drawn)]  # two before, one before, next, bias
    squares = [np.full_like(w, 1e-6) for w in weights]
    cumulated, noise_sum, every = np.cumsum(counts), np.cumsum(drawn)[:-1], np.arange(CLASSES)[:, None]
    for _ in range(steps if cumulated[-1] else 0):
        cell = np.searchsorted(cumulated, random.integers(0, cumulated[-1], batch), "right")
        two, one, seen = cell // CLASSES**2, cell // CLASSES % CLASSES, cell % CLASSES
        options = np.concatenate([seen[:, None], np.searchsorted(noise_sum, random.random((batch, noise)))], axis=1)
        context = weights[0][two] + weights[1][one]
        score = np.take_along_axis(context @ weights[2].T + weights[3], options, axis=1)
        slope = 1 / (1 + np.exp(-(score - np.log(noise * drawn[options]))))
        slope[:, 0] -= 1
        cells = (np.arange(batch)[:, None] * CLASSES + options).ravel()
        picked = np.bincount(cells, slope.ravel() / batch, batch * CLASSES).reshape(batch, CLASSES)
        to_context = picked @ weights[2]
        slopes = [(two == every).astype(float) @ to_context, (one == every).astype(float) @ to_context,
                  picked.T @ context, picked.sum(axis=0)]
        for w, s, g in zip(weights, squares, slopes, strict=True):
            s += g**2
            w -= rate * g / np.sqrt(s)
    scores = (weights[0][:, None, :] + weights[1][None, :, :]).reshape(-1, size) @ weights[2].T + weights[3]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).ravel()


@dataclass
class Model:
    """Normalised class log-probabilities, class sizes, and the counts of frequent words."""

    triples: np.ndarray
    class_size: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _score(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
    """One row per text with what is known here, and one for each of its words whose count must be joined."""
    for texts in blocks(batch.column("text")):
        hashes, classes, bounds = tokens(texts)
        n, rows = len(texts), rows_of(bounds)
        triple_row, triple = class_triples(classes, bounds)
        fixed = np.bincount(triple_row, model.triples[triple], n) - np.bincount(rows, model.class_size[classes], n)
        place = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
        found = model.words[place] == hashes if len(model.words) else np.zeros(len(hashes), bool)
        known = np.bincount(rows[found], minlength=n)
        count_sum = np.bincount(rows[found], np.log10(model.counts[place[found]] + 1.0), n) if len(model.words) else np.zeros(n)
        ids = batch.column("doc_id").slice(texts.first, n).cast(pa.int64())
        whole = np.zeros(n, np.uint64)
        np.add.at(whole, rows, mix(hashes + np.arange(len(hashes)).astype(np.uint64) - bounds[:-1][rows].astype(np.uint64)))
        text_key = join_hash(whole, ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)).view(np.int64)
        rare, times = np.unique(np.stack([rows[~found], hashes[~found].view(np.int64)]), axis=1, return_counts=True) \
            if (~found).any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
        m = rare.shape[1]
        nothing = pa.nulls(m, pa.float64())
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([pa.array(text_key), pa.array(text_key[rare[0]])]),
            pa.concat_arrays([ids, pa.nulls(m, pa.int64())]),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(rare[1])]),
            pa.concat_arrays([pa.array(np.diff(bounds) + 1), pa.array(times)]),
            pa.concat_arrays([pa.array(known), pa.nulls(m, pa.int64())]),
            pa.concat_arrays([pa.array(count_sum.astype(float)), nothing]),
            pa.concat_arrays([pa.array(fixed.astype(float)), nothing]),
        ], ["text_key", "doc_id", "word", "times", "known", "count_sum", "fixed"])


def score_texts(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are words between white space, in lower case for A-Z, and one end
    per text. ``learn_from`` is a condition on ``doc_id`` for the texts to
    learn from; by default all. ``base_score`` is the log10 probability by
    add-one smoothed word counts alone, ``score`` the model's. Null and empty
    texts are one end. Repeated rows give repeated results; only ``doc_id``
    and ``text`` are read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    learned = texts.where(learn_from) if learn_from is not None else texts
    counted = stored(learned.mapInArrow(_count, "key long, class int, count long")
                     .groupBy("key", "class").agg(F.sum("count").alias("count")), "word-counts")
    triples = np.zeros(CLASSES**3, np.int64)
    cells = counted.where("class = -1").select("key", "count").toArrow()
    triples[cells["key"].to_numpy()] = cells["count"].to_numpy()
    ends = int(triples.reshape(-1, CLASSES)[:, END].sum())

    words = counted.where("class >= 0")
    sizes = words.groupBy("class").agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("types")).collect()
    class_size = np.zeros(CLASSES)
    for row in sizes:
        class_size[row["class"]] = np.log10(row["tokens"] + row["types"] + 1)
    train_tokens = sum(row["tokens"] for row in sizes) + ends
    vocabulary = sum(row["types"] for row in sizes) + (ends > 0)

    # The most frequent words, as many powers of two of counts as fit.
    level, room = 63, FREQUENT_WORDS
    by_level = {row[0]: row[1] for row in words.groupBy(F.floor(F.log2("count"))).count().collect()}
    while level > 0 and by_level.get(level - 1, 0) <= room:
        level, room = level - 1, room - by_level.get(level - 1, 0)
    frequent = words.where(F.col("count") >= 2**level).select("key", "count").toArrow()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    model = Model(train(triples), class_size, frequent["key"].to_numpy().view(np.uint64)[order], frequent["count"].to_numpy()[order])

    shared = spark.sparkContext.broadcast(model)
    parts = stored(map_batches(texts, lambda batch: _score(batch, shared.value),
                               "text_key long, doc_id long, word long, times long, known long, count_sum double, fixed double"),
                   "text-scores")
    whole = parts.where("word is null").select("text_key", "doc_id", F.lit(1).alias("copies"), F.col("times").alias("n_tokens"),
                                               "known", "count_sum", "fixed")
    rare = (parts.where("word is not null").select("text_key", "word", "times")
            .join(words.where(F.col("count") < 2**level).select(F.col("key").alias("word"), "count"), "word")
            .select("text_key", F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("copies"),
                    F.lit(0).cast("long").alias("n_tokens"), F.col("times").alias("known"),
                    (F.col("times") * F.log10(F.col("count") + 1.0)).alias("count_sum"), F.lit(0.0).alias("fixed")))
    # Repeated rows have met under one key: average them and give each its row back.
    total = whole.union(rare).groupBy("text_key").agg(
        F.max("doc_id").alias("doc_id"), F.sum("copies").cast("int").alias("copies"),
        *[F.sum(c).alias(c) for c in ("n_tokens", "known", "count_sum", "fixed")])
    each = total.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    n = F.col("n_tokens") / F.col("copies")
    count_sum = F.col("count_sum") / F.col("copies")
    return each.select(
        "doc_id", n.cast("long").alias("n_tokens"), (F.col("known") / F.col("copies") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (count_sum + float(np.log10(ends + 1)) - n * float(np.log10(train_tokens + vocabulary + 1))).alias("base_score"),
        (count_sum + F.col("fixed") / F.col("copies")).alias("score"))
