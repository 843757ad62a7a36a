"""Language identification with string kernels.

A text is the set of its byte n-grams of one to four bytes (lower-cased, digits and ASCII
punctuation as spaces), hashed to a fixed number of bits.  The kernel of two texts is the
share of n-grams they have in common (blended spectrum, presence only, cosine-normalised).  A
Nystroem map over landmark texts and one-versus-rest ridge regression are fitted on a bounded
sample.  The kernel, map and regression are all linear in the normalised bits, so they
are multiplied out once, and a batch of texts is scored by a single matrix product.

Texts that are null or have no letter get ``und`` with score 0.  Without any labelled text
every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.batches import pieces, utf8
from feedledger.llm.samples import per_class

BITS = 1 << 15
LENGTHS = (1, 2, 3, 4)
#: Texts learned from, for each language, and how many of all are landmarks.
PER_LANGUAGE = 300
LANDMARKS = 256
RIDGE = 1e-2
#: Bytes and number of texts that are taken at a time.
PIECE, PIECE_ROWS = 1 << 20, 256

_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def has_letter(text: str | None) -> bool:
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text or ""))


def presence(texts: pa.Array) -> np.ndarray:
    """A row of 0 and 1 per text: which hashed n-grams it has."""
    raw, offsets = utf8(texts)
    found = np.zeros(len(texts) * BITS, np.uint8)
    symbols = _FOLDED[raw]
    row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    gram = np.zeros(len(raw), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        gram = gram[:len(raw) - n + 1] << np.uint64(8) | symbols[n - 1:]
        if n in LENGTHS and len(gram):
            inside = row[:len(gram)] == row[n - 1:]
            bucket = (gram + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)
            found[(row[:len(gram)] * BITS + bucket.astype(np.int64))[inside]] = 1
    return found.reshape(len(texts), BITS)


def _normalised(bits: np.ndarray) -> np.ndarray:
    x = bits.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # BITS x languages
    offsets: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _normalised(presence(texts)) @ self.weights + self.offsets


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """``labelled`` has doc_id, text and lang; of each language ``per_language`` texts are used."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = per_class(usable.select("doc_id", "lang"), "lang", per_language)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE, PIECE_ROWS):
                bits = np.packbits(presence(piece.column("text")), axis=1)
                yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "bits"])

    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "lang", "text")
    rows = sample.mapInArrow(packed, "lang string, bits binary").collect()
    if not rows:
        return Model([], np.zeros((BITS, 0), np.float32), np.zeros(0, np.float32))
    rows.sort(key=lambda r: (r.lang, bytes(r.bits)))
    languages = sorted({r.lang for r in rows})
    x = _normalised(np.unpackbits(np.frombuffer(b"".join(bytes(r.bits) for r in rows), np.uint8)).reshape(len(rows), BITS))
    target = np.array([[r.lang == lang for lang in languages] for r in rows], np.float32)
    landmarks = x[np.random.default_rng(0).permutation(len(rows))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    to_map = vectors[:, solid] / np.sqrt(values[solid])
    mapped = (x @ landmarks.T) @ to_map
    middle, mean = mapped.mean(axis=0), target.mean(axis=0)
    centred = mapped - middle
    ridge = np.linalg.solve(centred.T @ centred + RIDGE * len(rows) / len(landmarks) * np.eye(solid.sum()), centred.T @ (target - mean))
    return Model(languages, (landmarks.T @ (to_map @ ridge)).astype(np.float32), (mean - middle @ ridge).astype(np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score): the language with the highest regression value, held to 0..1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for piece in pieces(batch, "text", PIECE, PIECE_ROWS):
                texts = piece.column("text")
                told = np.array([bool(known.languages) and has_letter(t) for t in texts.to_pylist()], bool)
                languages, score = np.full(len(texts), "und", object), np.zeros(len(texts))
                if told.any():
                    values = known.scores(texts)
                    languages = np.where(told, np.array(known.languages, object)[values.argmax(axis=1)], "und")
                    score = np.where(told, values.max(axis=1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(languages, pa.string()), pa.array(score, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
