"""Quality classifier: logistic regression over hashed word n-grams.

Words and word pairs are hashed as they are; in addition, runs of up to three words
are hashed by their shapes (kinds of characters, length, equal to the word before), so
that texts of unseen words can be judged.  Weights follow the FTRL-proximal rule, one
example after another; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitpay.llm.words import SPACE, Words, blocks, buffers, find_words, mix, window_hashes

FEATURES = 1 << 18
MAX_EXAMPLES = 10_000
THRESHOLD = 0.7
# A filter drops only texts that are clearly bad.
REJECT_BELOW = 0.3

_KIND = np.full(256, 16, np.uint8)  # other ASCII marks
_KIND[SPACE] = 0
_KIND[0x30:0x3A] = 1
_KIND[0x41:0x5B] = 2
_KIND[0x61:0x7B] = 4
_KIND[0x80:] = 8
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 32


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of every n-gram occurrence, and the text it belongs to."""
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    kinds = np.bitwise_or.reduceat(_KIND[data], words.starts).astype(np.uint64)
    again = np.zeros(len(kinds), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    size = np.minimum((words.ends - words.starts) // 4, 7).astype(np.uint64)
    shapes = words._replace(hashes=mix(kinds + size * np.uint64(64) + again * np.uint64(512)))
    parts = [(words.hashes, texts)]
    for source, length in ((words, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        hashes, first = window_hashes(source, length)
        parts.append((hashes, texts[first]))
    hashes, text = (np.concatenate(x) for x in zip(*parts))
    return (hashes >> np.uint64(64 - 18)).astype(np.int64), text


class Ftrl:
    """FTRL-proximal logistic regression, updated by one example at a time."""

    def __init__(self, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.02, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z)
                        / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, features: np.ndarray, label: int) -> None:
        at, count = np.unique(features, return_counts=True)
        x = np.append(count / np.sqrt(max(1, len(features))), 1.0)
        at = np.append(at, FEATURES)  # the bias
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        grown = np.sqrt(self.n[at] + gradient ** 2)
        self.z[at] += gradient - (grown - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += gradient ** 2


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit a model on up to ``max_examples`` labelled documents, chosen by a hash of the id.

    The examples are learned once each, in the order of that hash, by a single task.
    Null labels and labels of unknown documents are left out; without any example, the
    model scores every text 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("label_id"), F.col(label_col).alias("label"))
              .where("label is not null").withColumn("order", F.xxhash64("label_id"))
              .orderBy("order", "label_id", "label").limit(max_examples))
    examples = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .join(F.broadcast(chosen), F.col("id") == F.col("label_id"))
                .select("order", "id", "label", "text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl()
        for batch in batches:
            for block in blocks(batch, "text"):
                data, at = buffers(block["text"])
                words = find_words(data, at)
                features, text = text_features(data, words)
                cuts = np.argsort(text, kind="stable")
                ends = np.cumsum(np.bincount(text, minlength=block.num_rows))
                for i, label in enumerate(block["label"].to_pylist()):
                    model.update(features[cuts[ends[i - 1] if i else 0:ends[i]]], label)
        weights = model.weights(np.arange(FEATURES + 1))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": used, "weight": weights[used]})

    rows = (examples.repartition(1).sortWithinPartitions("order", "id")
            .mapInArrow(learn, "feature long, weight double").toArrow())
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[rows["feature"].to_numpy()] = rows["weight"].to_numpy()
    return Model(weights[:-1], float(weights[-1]))


def rate(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text."""
    data, at = buffers(texts)
    features, text = text_features(data, find_words(data, at))
    n = np.bincount(text, minlength=len(texts))
    total = np.bincount(text, model.weights[features], minlength=len(texts))
    logit = total / np.sqrt(np.maximum(n, 1)) + model.bias
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text"
          ) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; null and empty texts get the bias's score."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array(rate(block["text"], model))], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score"))


def keep(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = REJECT_BELOW
         ) -> DataFrame:
    """Rows that score at least ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                yield block.filter(pa.array(rate(block[text_col], model) >= threshold))

    return docs.mapInArrow(run, docs.schema)
