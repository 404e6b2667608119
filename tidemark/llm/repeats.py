"""Route repeated passages to the task that can compare them.

A window is a fixed number of bytes or words. Its seed is the smallest hash of the short grams inside
it, so equal windows have equal seeds wherever they stand, and neighbouring windows mostly share one.
Only pieces of text whose seed occurs again are shuffled, by seed; the rest of the corpus is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

# One task at a time compares about so many pieces.
PIECES_PER_SHARD = 20_000


def repeated_spans(
    keyed: DataFrame,
    text: str,
    seeds: Callable[[bytes], np.ndarray],
    pieces: Callable[[bytes, np.ndarray], list[tuple[int, int, bytes]]],
    compare: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """``of`` and ``spans`` (sorted structs of ``start`` and ``end``) of documents with repeats.

    ``keyed`` has ``of`` (the documents' key) and the column ``text``. ``seeds`` gives the seeds of a
    text. ``pieces`` cuts a text into (seed, start, piece) at given seeds. ``compare`` gets the
    distinct pieces of some seeds (``id``, ``piece``, and ``n``, how often it occurs) and returns
    ``id``, ``from`` and ``to`` of what is repeated. Equal pieces are merged before they are shuffled,
    so a passage that very many documents share is one row for its task. What is found is joined to
    all occurrences.
    """

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds((t or "").encode()) for t in batch["text"].to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(s) for s in found])
            values = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["of"].take(pa.array(rows)), pa.array(values.view(np.int64))], ["of", "seed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for of, body, known in zip(*(batch[c].to_pylist() for c in ("of", text, "seeds"))):
                rows += [(seed, of, start, piece) for seed, start, piece in pieces(body.encode(), np.sort(np.array(known, np.int64).view(np.uint64)))]
                if len(rows) > 10_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    planted = keyed.select("of", F.col(text).alias("text")).mapInArrow(plant, "of long, seed long")
    common = saved(planted.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"))
    shards = 1 + (common.agg(F.sum("n")).first()[0] or 0) // PIECES_PER_SHARD
    marked = saved(planted.join(common.select("seed"), "seed").groupBy("of").agg(F.collect_set("seed").alias("seeds")))
    # The caller joins ``keyed`` by ``of`` again. As no column is left out here, both joins read one shuffle.
    found = keyed.join(marked, "of").mapInArrow(cut, "seed long, of long, start long, piece binary")
    found = found.select(F.pmod("seed", F.lit(shards)).alias("shard"), "of", "start", "piece", F.xxhash64("piece").alias("id"))
    distinct = found.groupBy("shard", "piece").agg(F.count("*").alias("n")).withColumn("id", F.xxhash64("piece"))
    spans = found.select("id", "of", "start").join(distinct.groupBy("shard").applyInPandas(compare, "id long, from long, to long"), "id")
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    return spans.groupBy("of").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["seed", "of", "start", "piece"])


def runs(minima: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int]]:
    """Seed, first and last window of every run of windows with one seed, for seeds in sorted ``known``."""
    if not len(minima) or not len(known):
        return []
    first = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
    last = np.append(first[1:], len(minima)) - 1
    seeds = minima[first]
    at = np.minimum(np.searchsorted(known, seeds), len(known) - 1)
    wanted = known[at] == seeds
    return list(zip(seeds[wanted].view(np.int64).tolist(), first[wanted].tolist(), last[wanted].tolist()))


def spans_of(flags: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what runs of flagged windows cover."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1 + width
