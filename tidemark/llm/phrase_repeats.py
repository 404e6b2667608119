"""Remove passages that an earlier document has too, found by Aho-Corasick automata.

A phrase is 13 consecutive words. Its seed is the smallest hash of the 5-word grams inside it, so equal
phrases have equal seeds wherever they stand, and neighbouring phrases mostly share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved
from tidemark.llm.tokens import Words, grams, texts, window_minima, words

WORD = r"[^\x20\x09-\x0D]+"
PHRASE = 13
GRAM = 5
# One automaton covers about so many pieces of text. Its root has a child for nearly every phrase and
# searches them one by one, so the time to build it grows with the square of this.
PIECES_PER_SHARD = 2_000
# The automata's letters are 32-bit hashes, from 1, of ten consecutive words each. So a phrase is four
# letters, which take 128 bits together.
LETTER = 10
LETTERS = PHRASE - LETTER + 1
# Stands between pieces.
GAP = 0
NEVER = np.iinfo(np.int64).max


def _stretches(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, first and last phrase (as word numbers) of every run of phrases with one seed."""
    if len(found.hashes) < PHRASE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero(found.docs[: 1 - PHRASE] == found.docs[PHRASE - 1 :])
    seeds = window_minima(grams(found.hashes, GRAM), PHRASE - GRAM + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    return seeds[first], at[first], at[np.append(first[1:], len(at))[: len(first)] - 1]


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of every document."""
    for batch in batches:
        for run in texts(batch["text"]):
            found = words(run)
            seeds, first, _ = _stretches(found)
            rows = pa.array(found.docs[first] + run.first)
            yield pa.RecordBatch.from_arrays([batch["of"].take(rows), batch["doc_id"].take(rows), pa.array(seeds.view(np.int64))], ["of", "doc_id", "seed"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text whose seed another document has, as letters."""
    for batch in batches:
        known = np.unique(batch["seeds"].flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
        for run in texts(batch["text"]):
            found = words(run)
            seeds, first, last = _stretches(found)
            wanted = np.isin(seeds, known)
            seeds, first, sizes = seeds[wanted], first[wanted], (last - first)[wanted] + LETTERS
            ends = np.cumsum(sizes)
            places = np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)
            letters = np.maximum(grams(found.hashes, LETTER) >> np.uint64(32), np.uint64(GAP + 1)).astype(np.uint32)[places]
            offsets = np.append(0, ends * letters.itemsize).astype(np.int32)
            pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            docs = found.docs[first]
            rows = pa.array(docs + run.first)
            start = first - np.searchsorted(found.docs, docs)
            columns = [pa.array(seeds.view(np.int64)), batch["of"].take(rows), batch["doc_id"].take(rows), pa.array(start), pieces]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "of", "doc_id", "start", "piece"])


def _earliest(pieces: pd.DataFrame) -> pd.DataFrame:
    """Where distinct pieces have phrases of several documents, and the smallest id that has them.

    ``pieces`` has ``id``, ``piece``, and the smallest and largest id of its documents, ``low`` and
    ``high``. Phrases that recur are compiled into an automaton, which then reads all pieces.
    """
    sizes = pieces["piece"].str.len().to_numpy() // 4 + 1
    owner = np.repeat(np.arange(len(pieces)), sizes)
    text = np.full(len(owner), GAP, np.int64)
    ends = np.cumsum(sizes)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(pieces["piece"]), np.uint32)
    sequence = tuple(text.tolist())

    at = np.flatnonzero(owner[:-LETTERS] == owner[LETTERS:])
    hashes = grams(text.view(np.uint64), LETTERS)[at]
    order = np.argsort(hashes, kind="stable")
    at, hashes = at[order], hashes[order]
    groups = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    low = np.minimum.reduceat(pieces["low"].to_numpy()[owner[at]], groups)
    high = np.maximum.reduceat(pieces["high"].to_numpy()[owner[at]], groups)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for begin, doc_id in zip(at[groups[low < high]].tolist(), low[low < high].tolist()):
        automaton.add_word(sequence[begin : begin + LETTERS], doc_id)

    earliest = np.full(len(text), NEVER)
    if len(automaton):
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(sequence)), np.int64).reshape(-1, 2)
        earliest[hits[:, 0] - LETTERS + 1] = hits[:, 1]
    # A gap never starts a phrase, so runs of equal values end with their piece.
    first = np.flatnonzero(np.append(True, earliest[1:] != earliest[:-1]))
    last = np.append(first[1:], len(earliest)) - 1
    first, last = first[earliest[first] < NEVER], last[earliest[first] < NEVER]
    begin = (ends - sizes)[owner[first]]
    return pd.DataFrame({"id": pieces["id"].to_numpy()[owner[first]], "from": first - begin, "to": last - begin + PHRASE, "earliest": earliest[first]})


def _repeats(keyed: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``of`` and ``spans`` (sorted structs of ``start`` and ``end``, in words) of repeated phrases.

    Seeds are counted first, and only stretches of text with a recurring seed go on. Equal
    stretches are merged before they are shuffled, so a passage that very many documents share is
    one row for its automaton. What the automaton finds is joined to all its occurrences.
    """
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NEVER))).alias("doc_id")
    planted = keyed.select("of", order, F.col(text).alias("text")).mapInArrow(_plant, "of long, doc_id long, seed long")
    common = saved(planted.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("seed"))
    marked = saved(planted.join(common, "seed").groupBy("of").agg(F.collect_set("seed").alias("seeds")))
    shards = 1 + (marked.agg(F.sum(F.size("seeds"))).first()[0] or 0) // PIECES_PER_SHARD

    found = keyed.join(marked, "of").select("of", order, F.col(text).alias("text"), "seeds").mapInArrow(_pieces, "seed long, of long, doc_id long, start long, piece binary")
    found = found.select(F.pmod("seed", F.lit(shards)).alias("shard"), "of", "doc_id", "start", "piece", F.xxhash64("piece").alias("id"))
    distinct = found.groupBy("shard", "piece").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).withColumn("id", F.xxhash64("piece"))
    earliest = distinct.groupBy("shard").applyInPandas(_earliest, "id long, from long, to long, earliest long")
    spans = found.select("id", "of", "doc_id", "start").join(earliest, "id").where("earliest < doc_id")
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    return spans.groupBy("of").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Cut from ``text`` every word inside a 13-word phrase that a document with a smaller id has.

    Returns all columns of ``docs`` with ``text`` as the remaining words joined by single spaces,
    and ``n_words`` and ``n_removed``; columns of these names are replaced.

    A null text has no words and becomes empty. Rows with equal ids don't remove each other's
    phrases, and rows with a null id count as the last ones.
    """
    # Numbered names can't clash. If there are no other columns, both joins read one shuffle of the texts.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("of"), *[F.col(c).alias(n) for c, n in names.items()])
    rows = keyed.join(_repeats(keyed, names["doc_id"], names["text"]), "of", "left")
    found = F.regexp_extract_all(F.coalesce(names["text"], F.lit("")), F.lit(WORD), F.lit(0))
    rows = rows.select(*names.values(), "spans", found.alias("found"))
    kept = F.when(F.col("spans").isNotNull(), _cut(F.col("spans"), F.col("found"))).otherwise(F.col("found"))
    rows = rows.select(*names.values(), F.size("found").alias("n"), kept.alias("kept"))
    new = {"n_words": F.col("n").cast("long"), "n_removed": (F.col("n") - F.size("kept")).cast("long")}
    text = F.array_join("kept", " ")
    return rows.select(*[(text if c == "text" else F.col(n)).alias(c) for c, n in names.items() if c not in new], *[v.alias(k) for k, v in new.items()])


def _cut(spans: Column, found: Column) -> Column:
    """The words between sorted spans."""
    piece = lambda start, end: F.slice(found, start.cast("int") + 1, F.greatest(F.lit(0), (end - start).cast("int")))
    empty = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("kept"))
    add = lambda so_far, span: F.struct(
        F.greatest(so_far["end"], span["end"]).alias("end"), F.concat(so_far["kept"], piece(so_far["end"], span["start"])).alias("kept")
    )
    return F.aggregate(spans, empty, add, lambda x: F.concat(x["kept"], piece(x["end"], F.size(found).cast("long"))))
