"""Toxicity scores from subword embeddings.

Every word is the bag of its character n-grams of three to six bytes, word ends included, so
an unseen misspelling or inflection shares most of its vectors with words seen in training.
The vectors of a text are averaged, and a linear softmax over the average tells toxic from
other texts; vectors and softmax are trained together.  As only the difference of the two
classes counts, the trained vectors are multiplied out to one weight per n-gram, and scoring a
text is a mean of weights.

Null, empty and wordless texts get the score of an average of nothing, which the bias fixes.
With labels of one class only, every text gets that class's share among the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.batches import pieces, utf8
from feedledger.llm.samples import per_class

BUCKETS_LOG2 = 18
LENGTHS = (3, 4, 5, 6)
DIMENSIONS = 4
#: Toxic texts learned from, other texts for each of them, and the longest of either in bytes.
TOXIC_TEXTS = 1500
OTHERS = 2
LONGEST = 6000
EPOCHS = 14
BATCH = 100
#: Factor on the average, so that a few telling words among hundreds move the result.
SHARPNESS = 30.0
PIECE = 1 << 20

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the hashed n-grams inside words, and their text's number."""
    raw, offsets = utf8(texts)
    # a space around each text: words at its ends have ends, too
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 2)
    symbols = np.full(len(row), 32, np.uint64)
    symbols[np.arange(len(raw)) + np.repeat(2 * np.arange(len(texts)) + 1, np.diff(offsets))] = _FOLDED[raw]
    spaces = np.concatenate([[0], np.cumsum(symbols == 32, dtype=np.int32)])
    gram = np.zeros(len(symbols), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        gram = gram[:max(len(symbols) - n + 1, 0)] << np.uint64(8) | symbols[n - 1:]
        if n in LENGTHS:
            inside = np.flatnonzero(spaces[n - 1:-1][:len(gram)] == spaces[1:len(gram) + 1])
            mixed = (gram[inside] + np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int32), row[inside]


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # one per bucket
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, row in subwords(texts):
            total += np.bincount(row, self.weights[buckets], len(texts))
            count += np.bincount(row, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Model:
    """Vectors and softmax by stochastic gradient descent with per-weight steps (Adagrad)."""
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    if share in (1e-3, 1 - 1e-3):
        return Model(np.zeros(1 << BUCKETS_LOG2, np.float32), float(np.log(share / (1 - share))))
    bags = []
    for text in texts:
        found, times = np.unique(np.concatenate([b for b, _ in subwords(pa.array([text]))]), return_counts=True)
        bags.append((found, (times / max(times.sum(), 1) * SHARPNESS).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (DIMENSIONS, 1 << BUCKETS_LOG2)).astype(np.float32)
    softmax, bias = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full_like(vectors, 1e-6), np.full_like(softmax, 1e-6), np.full_like(bias, 1e-6)
    wanted = np.stack([1 - toxic, toxic], axis=1).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = 0.3 * (1 - epoch / EPOCHS)
        order = random.permutation(len(bags))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            sizes = [len(bags[i][0]) for i in chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            buckets, place = np.unique(np.concatenate([bags[i][0] for i in chosen]), return_inverse=True)
            value = np.concatenate([bags[i][1] for i in chosen])
            own = vectors[:, buckets]
            mean = np.stack([np.bincount(row, own[k][place] * value, len(chosen)) for k in range(DIMENSIONS)], axis=1)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - wanted[chosen]) / len(chosen)
            back = error @ softmax.T
            for parameter, past, gradient in ((softmax, seen_softmax, mean.T @ error), (bias, seen_bias, error.sum(axis=0))):
                past += gradient ** 2
                parameter -= rate * gradient / np.sqrt(past)
            for k in range(DIMENSIONS):
                gradient = np.bincount(place, back[row, k] * value, len(buckets))
                seen[k, buckets] += gradient ** 2
                vectors[k, buckets] -= rate * 0.2 * gradient / np.sqrt(seen[k, buckets])
    side = softmax[:, 1] - softmax[:, 0]
    touched = seen[0] > 1e-6
    return Model(np.where(touched, SHARPNESS * (side @ vectors), 0).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS) -> Model:
    """Learns ``labels.toxic`` from a bounded sample of the labelled documents."""
    judged = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    short = docs.where(F.octet_length("text") <= LONGEST).select("doc_id")
    known = judged.join(short, "doc_id")
    chosen = per_class(known.where("toxic > 0"), "toxic", toxic_texts).unionAll(
        per_class(known.where("toxic <= 0"), "toxic", OTHERS * toxic_texts))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], np.array([int(r.toxic > 0) for r in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every document, 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sent.value.scores(piece.column("text")))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
