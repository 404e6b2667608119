"""Toxicity score: how much better text compresses with a dictionary of toxic text."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import LOWER, texts

WINDOW = 60
OVERLAP = 14
# A compressible tail: without one, zstandard stores a short window as it is when little is saved.
TAIL = bytes(64)
ORDINARY_BYTES = 12_000
STEM = 4


class ToxicityModel(NamedTuple):
    """Two dictionaries, and the weights that turn saved bytes into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: list[float]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=14, search_log=5, min_match=STEM + 1, target_length=0,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def _savings(text: bytes, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """1, the most bytes that the toxic dictionary saves in a window, and the share of windows with savings.

    The windows cover the whole text and overlap by the length of a word.
    """
    step = WINDOW - OVERLAP
    windows = [text[i : i + WINDOW] + TAIL for i in range(0, max(1, len(text) - OVERLAP), step)]
    saved = [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows]
    return 1.0, min(6, max(saved)), 10 * sum(s >= 2 for s in saved) / (len(saved) + 5)


def _contexts(group: list[bytes]) -> Counter:
    """In how many different places each word is used: copies of a text count once."""
    places = set()
    for text in group:
        words = text.split()
        places.update(zip([b"", *words], words))
    return Counter(word for _, word in places)


def _dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Train both dictionaries.

    They share the common words of ordinary text, at the same distance from the end. Before these,
    the toxic one has the stems that are typical of toxic text and the other one has filler.
    """
    used, common = _contexts(toxic), _contexts(ordinary)
    stems, common_stems = Counter(), Counter()
    for words, into in ((used, stems), (common, common_stems)):
        for word, n in words.items():
            if len(word) >= STEM:
                into[word[:STEM]] += n
    odds = used.total() / max(1, common.total())
    typical = [s for s, n in stems.items() if n >= max(3, len(toxic) / 50) and n > 8 * odds * (common_stems[s] + 1)]
    whole = {s: os.path.commonprefix([w for w in used if w.startswith(s) and not common[w]]) for s in typical}
    content = b" " + b" ".join(whole[s] or s for s in sorted(typical, key=lambda s: (stems[s], s))) + b" "
    shared = b" ".join(w for w, _ in sorted(common.items(), key=lambda x: (x[1], x[0])))[-ORDINARY_BYTES:] + b" "
    filler = np.random.default_rng(1).integers(128, 256, len(content), np.uint8).tobytes()
    return content + shared, filler + shared


def _calibrate(x: np.ndarray, labels: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method with a small ridge."""
    if not 0 < labels.sum() < len(labels):
        return [-10.0, 0.0, 0.0]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * w)
    return w.tolist()


def fit_toxicity(labelled: DataFrame, sample_rows: int = 8000) -> ToxicityModel:
    """Train the dictionaries and calibrate the score on at most ``sample_rows`` labelled rows.

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (1: toxic). The sample is the rows with the
    smallest hashes of ``doc_id``. Half of it trains the dictionaries; the other half calibrates the
    probability. One task does this, which the bound allows. Rows without a label are left out;
    without examples of both classes nothing is toxic.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["label"], (r["text"] or "").encode().translate(bytes(LOWER))) for b in batches for r in b.to_pylist()]
        toxic, ordinary = _dictionaries(*([t for label, t in rows[::2] if label == k] for k in (1, 0)))
        pair = _compressor(toxic), _compressor(ordinary)
        savings = np.array([_savings(t, *pair) for _, t in rows[1::2]]).reshape(-1, 3)
        weights = _calibrate(savings, np.array([label for label, _ in rows[1::2]]))
        yield pa.RecordBatch.from_arrays([pa.array([toxic]), pa.array([ordinary]), pa.array([weights])], ["toxic", "ordinary", "weights"])

    sample = (
        labelled.where("label IS NOT NULL")
        .select("text", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place")
        .limit(sample_rows)
    )
    row = sample.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "toxic binary, ordinary binary, weights array<double>").first()
    if row is None:
        return ToxicityModel(*_dictionaries([], []), _calibrate(np.zeros((0, 3)), np.zeros(0)))
    return ToxicityModel(bytes(row.toxic), bytes(row.ordinary), list(row.weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, to ``docs``.

    Every window of the text is compressed with both dictionaries. The largest saving and the share
    of windows with savings decide. Null and empty texts save nothing. A column named ``score`` is
    replaced.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.toxic), _compressor(model.ordinary)
        for batch in batches:
            savings = []
            for run in texts(batch["text"]):
                lower = LOWER[run.data].tobytes()
                savings += [_savings(lower[a:b], *pair) for a, b in zip(run.offsets[:-1], run.offsets[1:])]
            linear = np.array(savings, float).reshape(-1, 3) @ np.array(model.weights)
            kept = [c for c in batch.schema.names if c != "score"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(1 / (1 + np.exp(-np.clip(linear, -30, 30))))], [*kept, "score"])

    return docs.mapInArrow(score, docs.drop("score").withColumn("score", F.lit(0.0)).schema)
