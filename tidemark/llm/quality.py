"""Quality score: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import Texts, grams, texts, words

FEATURE_BITS = 18
SCALE = 20.0


def _features(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of a run, each with its document.

    All pairs of one word with itself are the same feature: stuttering is bad with any word.
    """
    found = words(run)
    pairs = np.where(found.hashes[:-1] == found.hashes[1:], np.uint64(0), grams(found.hashes, 2))
    same = found.docs[:-1] == found.docs[1:]
    hashes = np.concatenate([found.hashes, pairs[same[: len(pairs)]]])
    docs = np.concatenate([found.docs, found.docs[:-1][same]])
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), docs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class FollowTheLeader:
    """Follow-the-regularised-leader updates of logistic regression (McMahan et al., 2013).

    The last weight is the bias.
    """

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        step = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / step)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (_sigmoid(w @ values) - label) * values
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def fit_quality(labelled: DataFrame, sample_rows: int = 8000, epochs: int = 3) -> np.ndarray:
    """Learn weights from ``text`` and ``label`` (0 or 1) of at most ``sample_rows`` rows.

    The sample is the rows with the smallest hashes of ``doc_id``, so it doesn't depend on how the
    table is stored. One task learns from it, which the bound allows. Rows without a label are left
    out; without any row all weights are 0 and every score is 0.5.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch["label"].to_pylist()
            for run in texts(batch["text"]):
                at, docs = _features(run)
                order = np.argsort(docs, kind="stable")
                cuts = np.searchsorted(docs[order], np.arange(1, run.last - run.first))
                for doc, own in enumerate(np.split(at[order], cuts)):
                    unique, counts = np.unique(own, return_counts=True)
                    values = np.append(counts * (SCALE / max(1, len(own))), 1.0)
                    examples.append((np.append(unique, 1 << FEATURE_BITS), values, labels[run.first + doc]))
        model = FollowTheLeader(1 << FEATURE_BITS, alpha=0.3, beta=1.0, l1=0.02, l2=1.0)
        for _ in range(epochs):
            for example in examples:
                model.learn(*example)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights(slice(None)).astype(np.float32).tobytes()]})

    sample = (
        labelled.where("label IS NOT NULL")
        .select("text", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place")
        .limit(sample_rows)
    )
    row = sample.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(row.weights, np.float32) if row else np.zeros((1 << FEATURE_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs``; a column of this name is replaced.

    A document's score is the mean weight of its words and word pairs, scaled, plus the bias,
    through the logistic function. Null and empty texts score by the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            out = []
            for run in texts(batch["text"]):
                at, doc = _features(run)
                count = run.last - run.first
                total = np.bincount(doc, weights[at], count) / np.maximum(1, np.bincount(doc, minlength=count))
                out.append(_sigmoid(SCALE * total + weights[-1]))
            kept = [c for c in batch.schema.names if c != "score"]
            scores = pa.array(np.concatenate(out) if out else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "score"])

    return docs.mapInArrow(score, docs.drop("score").withColumn("score", F.lit(0.0)).schema)
