"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages of 64 words. Each passage is described by the
share of every kind of character in it and by how its words repeat, and
encoded by a learned layer. Gated attention weighs the encoded passages, and
the weighted sum gives the score of the whole text. Only labels of whole texts
are needed to learn which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches
from leadlytics.llm.textarrays import Texts, blocks, find_words, join_hash, rows_of, segment_hashes

PASSAGE_WORDS = 64
#: Labelled texts that the model is fitted on, at most.
TRAINING_TEXTS = 4_000

#: Kinds of characters: each lower-case letter, capitals, digits, line breaks, other white space,
#: full stops and commas, exclamation and question marks, bars, other symbols, first and later bytes beyond ASCII.
_KINDS = np.full(256, 33)
_KINDS[0x61:0x7B] = np.arange(26)
_KINDS[0x41:0x5B] = 26
_KINDS[0x30:0x3A] = 27
_KINDS[0x0A] = 28
_KINDS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 29
_KINDS[[0x2E, 0x2C]] = 30
_KINDS[[0x21, 0x3F]] = 31
_KINDS[0x7C] = 32
_KINDS[0xC0:] = 34
_KINDS[0x80:0xC0] = 35
FEATURES = 36 + 5


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and for each text the index of its first passage (plus a last total).

    A text without words is one passage of zeros.
    """
    starts, ends, bounds = find_words(texts)
    rows, counts = rows_of(bounds), np.diff(bounds)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(passages))
    passage = first[:-1][rows] + (np.arange(len(starts)) - bounds[:-1][rows]) // PASSAGE_WORDS
    out = np.zeros((first[-1], FEATURES), np.float32)
    if len(starts):
        # White space belongs to the passage of the word before it.
        new = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        edges = np.append(starts[new], len(texts.data))
        of_byte = np.repeat(passage[new], np.diff(edges))
        kinds = np.bincount(of_byte * 36 + _KINDS[texts.data[edges[0]:]], minlength=first[-1] * 36).reshape(-1, 36)
        out[:, :36] = np.sqrt(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1))
        words = np.maximum(np.bincount(passage, minlength=first[-1]), 1)
        hashes = segment_hashes(texts.data, starts, ends)
        same = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        distinct = np.unique(join_hash(passage.astype(np.uint64), hashes), return_index=True)[1]
        length = (ends - starts).astype(float)
        mean = np.bincount(passage, length, first[-1]) / words
        out[:, 36] = np.bincount(passage[same], minlength=first[-1]) / words
        out[:, 37] = np.bincount(passage[distinct], minlength=first[-1]) / words
        out[:, 38] = mean / 10
        out[:, 39] = np.sqrt(np.maximum(np.bincount(passage, length**2, first[-1]) / words - mean**2, 0)) / 10
        out[:, 40] = np.log1p(words) / 4
    return out, first


class AttentionModel:
    """Passage encoder, gated attention and document score, with its gradients."""

    def __init__(self, hidden: int = 24, attention: int = 12, seed: int = 3):
        random = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, hidden), "encode_bias": (hidden,), "view": (hidden, attention),
                 "gate": (hidden, attention), "weigh": (attention,), "score": (hidden,), "bias": (1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s) * (k[-4:] != "bias") for k, s in shape.items()}

    def forward(self, passages: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of a good text for every bag, and what the gradients need."""
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        encoded = np.tanh(passages @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(encoded @ w["view"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        energy = (view * gate) @ w["weigh"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        bag = np.add.reduceat(share[:, None] * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))
        return score, (encoded, view, gate, share, bag)

    def gradients(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        score, (encoded, view, gate, share, bag) = self.forward(passages, first)
        error = (score - labels) / len(labels)
        to_bag = np.repeat(error, sizes)[:, None] * w["score"]
        pull = (to_bag * encoded).sum(axis=1)
        energy = share * (pull - np.repeat(np.add.reduceat(share * pull, starts), sizes))
        to_view = energy[:, None] * w["weigh"] * gate * (1 - view**2)
        to_gate = energy[:, None] * w["weigh"] * view * gate * (1 - gate)
        inner = (share[:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - encoded**2)
        return {"encode": passages.T @ inner, "encode_bias": inner.sum(axis=0), "view": encoded.T @ to_view,
                "gate": encoded.T @ to_gate, "weigh": (view * gate).T @ energy, "score": bag.T @ error,
                "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rounds: int = 30, batch: int = 64, rate: float = 0.01,
            seed: int = 4) -> AttentionModel:
        """Adam over shuffled batches of texts."""
        random, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = random.permutation(len(bags))
            for k in range(0, len(order), batch):
                some, step = order[k:k + batch], step + 1
                first = np.append(0, np.cumsum([len(bags[i]) for i in some]))
                for name, slope in self.gradients(np.concatenate([bags[i] for i in some]), first, labels[some]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def _features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for texts in blocks(batch.column("text")):
        found, first = passage_features(texts)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64()),
            pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)])], ["doc_id", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> AttentionModel:
    """Fit the model on at most ``TRAINING_TEXTS`` labelled texts, picked by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown);
    where a document has several, most of them decide, and 1 if they tie.
    ``usable`` is a condition on ``doc_id`` for documents to learn from.
    Without any label every text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null")
    known = known.where(usable) if usable is not None else known
    chosen = (known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    label = {row["doc_id"]: row["label"] for row in chosen.collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in label], "labelled long")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("labelled"), "left_semi")
    bags = {row["doc_id"]: np.frombuffer(row["passages"], np.float32).reshape(-1, FEATURES)
            for row in map_batches(texts, _features, "doc_id long, passages binary").toLocalIterator()}
    model = AttentionModel()
    if not bags:
        model.weights = {k: np.zeros_like(v) for k, v in model.weights.items()}
        return model
    order = sorted(bags)
    return model.fit([bags[i].astype(float) for i in order], np.array([label[i] for i in order]))


def _score(batch: pa.RecordBatch, model: AttentionModel) -> Iterator[pa.RecordBatch]:
    for texts in blocks(batch.column("text")):
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64()),
            pa.array(model.forward(*passage_features(texts))[0])], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id, score`` (0 to 1, higher is better) for every row of ``docs``.

    Whole texts are scored. Null and empty texts get the score of a text
    without words. Nothing but ``text`` influences a score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text"), lambda batch: _score(batch, shared.value), "doc_id long, score double")


def _keep(batch: pa.RecordBatch, model: AttentionModel, least: float) -> Iterator[pa.RecordBatch]:
    for texts in blocks(batch.column("text")):
        good = model.forward(*passage_features(texts))[0] >= least
        yield batch.slice(texts.first, len(texts)).filter(pa.array(good))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose own text scores at least ``least``, whether or not they have an id."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    return map_batches(docs, lambda batch: _keep(batch, shared.value, least), docs.schema)
