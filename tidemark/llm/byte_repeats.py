"""Remove long byte strings that occur more than once, with a logarithmic family of suffix arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import repeated_spans, runs, spans_of
from tidemark.llm.tokens import span_hashes, window_minima

LENGTH = 400
GRAM = 32
BATCH = 1 << 18


def _minima(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes of a text, and the smallest one in each window of ``LENGTH`` bytes."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    starts = np.arange(len(text) - GRAM + 1)
    grams = span_hashes(np.frombuffer(text, np.uint8), starts, starts + GRAM)
    return grams, window_minima(grams, LENGTH - GRAM + 1)


def _seeds(text: bytes) -> np.ndarray:
    """The seed at every place where it stands, so that repeats inside one window count too."""
    grams, minima = _minima(text)
    return grams[np.isin(grams, np.unique(minima))]


def _pieces(text: bytes, known: np.ndarray) -> list[tuple[int, int, bytes]]:
    return [(seed, first, text[first : last + LENGTH]) for seed, first, last in runs(_minima(text)[1], known)]


class SuffixArrays:
    """Suffix arrays in levels of growing size, each sorted by the first ``LENGTH`` bytes.

    The bytes are compared by a 64-bit fingerprint: suffixes that agree on all of them are
    neighbours in any order. A new batch gets its own array, which is merged in scans against every
    level. Levels that are no larger than the new one are merged into it, so a suffix moves a
    logarithmic number of times. A level keeps one suffix of those that are equal.
    """

    def __init__(self, size: int):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(size, bool)

    def add(self, prints: np.ndarray, places: np.ndarray) -> None:
        """Index the suffixes at ``places`` and mark all that have a match."""
        new = self._merged((prints, places))
        for level in self.levels:
            self._scan(new, level)
        while self.levels and len(self.levels[-1][0]) <= len(new[0]):
            new = self._merged(new, self.levels.pop())
        self.levels.append(new)

    def _scan(self, new: tuple[np.ndarray, np.ndarray], level: tuple[np.ndarray, np.ndarray]) -> None:
        at = np.minimum(np.searchsorted(level[0], new[0]), len(level[0]) - 1)
        same = level[0][at] == new[0]
        self.repeated[new[1][same]] = self.repeated[level[1][at[same]]] = True

    def _merged(self, *arrays: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        prints, places = (np.concatenate(x) for x in zip(*arrays))
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        same = prints[1:] == prints[:-1]
        self.repeated[places[1:][same]] = self.repeated[places[:-1][same]] = True
        first = np.append(True, ~same)
        return prints[first], places[first]


def _compare(pieces: pd.DataFrame) -> pd.DataFrame:
    """Mark every window of the distinct pieces whose bytes start somewhere else too.

    All windows of a piece that occurs several times do.

    Equal suffixes that one level already dropped were marked when they met, and the one kept stands
    for them in later scans.
    """
    counts = pieces["piece"].str.len().to_numpy() - LENGTH + 1
    begins = np.cumsum(counts) - counts
    index = SuffixArrays(int(counts.sum()))
    prints, places, held = [], [], 0
    for piece, begin, count in zip(pieces["piece"], begins, counts):
        starts = np.arange(count)
        prints.append(span_hashes(np.frombuffer(piece, np.uint8), starts, starts + LENGTH))
        places.append(begin + starts)
        held += count
        if held >= BATCH:
            index.add(np.concatenate(prints), np.concatenate(places))
            prints, places, held = [], [], 0
    if held:
        index.add(np.concatenate(prints), np.concatenate(places))
    out = []
    for piece, n, begin, count in zip(pieces["id"], pieces["n"], begins, counts):
        first, end = spans_of(index.repeated[begin : begin + count] | (n > 1), LENGTH)
        out += [(piece, a, b) for a, b in zip(first.tolist(), end.tolist())]
    return pd.DataFrame(out, columns=["id", "from", "to"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut from ``text`` every byte inside a 400-byte string that starts anywhere else as well.

    Texts are UTF-8 bytes; repeats may be in other documents or in the same one and may overlap, and
    all copies go. Returns all columns of ``docs`` and ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal runs removed) and ``kept`` (the remaining bytes; a cut may split a character); columns
    of these names are replaced.

    A null text is empty. Texts under 400 bytes have no repeats. Repeated rows are copies of each
    other.
    """
    # Numbered names can't clash.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("of"), *[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    rows = keyed.join(repeated_spans(keyed, names["text"], _seeds, _pieces, _compare), "of", "left")
    rows = rows.withColumn("data", F.coalesce(names["text"], F.lit("")).cast("binary"))
    rows = rows.withColumn("cut", F.when(F.col("spans").isNotNull(), _cut(F.col("spans"), F.col("data"))))
    kept = F.coalesce(F.col("cut.kept"), "data")
    new = {
        "n_bytes": F.octet_length("data").cast("long"),
        "n_removed": (F.octet_length("data") - F.octet_length(kept)).cast("long"),
        "n_spans": F.coalesce("cut.n", F.lit(0)).cast("long"),
        "kept": kept,
    }
    return rows.select(*[F.col(n).alias(c) for c, n in names.items() if c not in new], *[v.alias(k) for k, v in new.items()])


def _cut(spans: Column, data: Column) -> Column:
    """What is left between sorted spans, and how many runs they form."""
    piece = lambda start, end: F.substring(data, start.cast("int") + 1, (end - start).cast("int"))
    empty = F.struct(F.lit(0).cast("long").alias("end"), F.lit(b"").alias("kept"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        apart = (so_far["n"] == 0) | (span["start"] > so_far["end"])
        kept = F.when(apart, F.concat(so_far["kept"], piece(so_far["end"], span["start"]))).otherwise(so_far["kept"])
        end = F.greatest(so_far["end"], span["end"])
        return F.struct(end.alias("end"), kept.alias("kept"), (so_far["n"] + apart.cast("int")).alias("n"))

    whole = F.octet_length(data).cast("long")
    return F.aggregate(spans, empty, add, lambda x: F.struct(F.concat(x["kept"], piece(x["end"], whole)).alias("kept"), x["n"].alias("n")))
