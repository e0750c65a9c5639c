"""A text quality classifier on learned word and character n-gram vectors.

Words, repeats of the word before, and runs of four bytes are hashed to a table
of vectors. A document is the mean of its vectors, a softmax over it gives the
probability of each class, and plain stochastic gradient descent learns the
vectors and the output weights together, in numpy.

The classifier learns from at most ``Training.documents`` labelled rows, drawn
by a hash of their id, so that its cost does not grow with the corpus. Scoring
needs one number per feature, the output weights applied to its vector, so the
model that tasks receive has a fixed size and texts are scored in one pass.

A null text is scored like an empty one, by the output's bias alone. Labels
other than 0 and 1 are left out of the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
#: Bytes in a run, and a factor for each of them.
_RUN = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35), np.uint32(0x27D4EB2F))
#: The feature of a word that repeats the one before it, and how many times it counts.
_REPEAT, _REPEAT_WEIGHT = BUCKETS, 8


@dataclass(frozen=True)
class Training:
    """How the classifier learns: the most labelled documents, and the descent."""

    documents: int = 4000
    epochs: int = 3
    dimensions: int = 8
    rate: float = 0.5
    seed: int = 1


@dataclass(frozen=True)
class QualityModel:
    """The pull of each feature towards class 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found = features(text)
        margin = self.bias + (float(self.pull[found].mean()) if len(found) else 0.0)
        return 1 / (1 + float(np.exp(-np.clip(margin, -40, 40))))


def features(text: bytes) -> np.ndarray:
    """Buckets of a text's words, repeated words and byte runs."""
    words = text.split()
    if not words:
        return np.empty(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    repeats = np.full(_REPEAT_WEIGHT * np.count_nonzero(hashed[1:] == hashed[:-1]), _REPEAT)
    codes = np.frombuffer(b" " + text + b"   ", np.uint8).astype(np.uint32)
    runs = sum(codes[i : len(codes) - len(_RUN) + 1 + i] * factor for i, factor in enumerate(_RUN))
    return np.concatenate([hashed % BUCKETS, repeats, (runs >> np.uint32(15)).astype(np.int64)])


def learn(examples: list[tuple[bytes, int]], how: Training) -> QualityModel:
    """Fit vectors and output weights to texts with class 0 or 1."""
    rng = np.random.default_rng(how.seed)
    vectors = rng.uniform(-1, 1, (BUCKETS + 1, how.dimensions)).astype(np.float32) / how.dimensions
    weights, bias = np.zeros((2, how.dimensions), np.float32), np.zeros(2, np.float32)
    for epoch in range(how.epochs):
        rate = how.rate * (1 - epoch / how.epochs)
        for i in rng.permutation(len(examples)):
            text, label = examples[i]
            buckets, counts = np.unique(features(text), return_counts=True)
            share = (counts / max(1, counts.sum())).astype(np.float32)
            mean = share @ vectors[buckets]
            logits = weights @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] -= rate * len(buckets) ** 0.5 * share[:, None] * (error @ weights)
            weights -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
    output = weights[1] - weights[0]
    return QualityModel(vectors @ output, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, how: Training | None = None) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs`` (``doc_id``, ``text``)."""
    how = how or Training()
    drawn = (
        labels.where("label in (0, 1) and doc_id is not null")
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(how.documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most how.documents rows
    rows = sorted(texts.collect(), key=lambda r: (r.doc_id, r.text or "", r.label))
    return learn([((r.text or "").encode(), int(r.label)) for r in rows], how)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text is of class 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], pa.float64())

    return score(text)
