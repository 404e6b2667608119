"""Find benchmark text in training documents by winnowing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

# Words are runs of digits, a-z and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))


def _over(items: Column, width: int, value: Callable[[list[Column]], Column]) -> Column:
    """``value`` of every ``width`` consecutive items."""
    last = F.size(items) - width
    values = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: value([F.get(items, i + j) for j in range(width)]))
    return F.when(last >= 0, values).otherwise(F.array().cast("array<bigint>"))


def _windows(items: Column, width: int) -> Column:
    return _over(items, width, lambda words: F.xxhash64(*words))


def _fingerprints(texts: DataFrame) -> DataFrame:
    """The smallest word 5-gram hash of every window, with ``of``, the key of its text.

    Equal windows have equal minima, and neighbours mostly share theirs, so a text has about one
    fingerprint for every three words and none of its windows is without one.
    """
    grams = texts.select("of", _windows(F.col("words"), GRAM).alias("grams"))
    minima = _over(F.col("grams"), WINDOW - GRAM + 1, lambda hashes: F.least(*hashes))
    return grams.select("of", F.explode(F.array_distinct(minima)).alias("print"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that stand in a passage of ``benchmark`` (``item_id``, ``text``).

    Texts are compared as words in lower case. A passage is 10 consecutive words of an item, or the
    whole item if it is shorter. Documents that share a fingerprint with an item are candidates, and
    the hit is then extended over all windows of the candidate. Fingerprints miss no shared passage
    of 10 words; shorter items are looked up in all documents by their whole text.

    Returns all columns of ``docs`` and ``n_words``, ``n_hit`` (words inside passages), ``n_items``,
    ``item_ids`` (sorted as strings, comma-joined) and ``contaminated``; columns of these names are
    replaced. Null and empty texts have no words, and items without words occur nowhere. Rows equal
    in ``doc_id`` and ``text`` have equal results.
    """
    key = F.xxhash64("doc_id", "text").alias("of")
    texts = docs.select(key, _words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").alias("of"), _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = saved(items.withColumn("width", F.least(F.size("words"), F.lit(WINDOW))))
    widths = sorted(r.width for r in items.select("width").distinct().collect())

    found = None
    for width in widths:
        passages = items.where(F.col("width") == width).select(
            F.col("of").cast("string").alias("item_id"), F.explode(_windows(F.col("words"), width)).alias("window")
        )
        among = texts
        if width == WINDOW:
            known = saved(_fingerprints(items.where(F.col("width") == width)).select("print").distinct())
            candidates = saved(_fingerprints(texts).join(known, "print").select("of").distinct())
            among = docs.select(key, "text").join(candidates, "of", "left_semi").select("of", _words(F.col("text")).alias("words"))
        windows = among.select("of", F.posexplode(_windows(F.col("words"), width)).alias("start", "window"))
        hits = windows.join(saved(passages.distinct()), "window").select("of", "start", F.lit(width).alias("width"), "item_id")
        found = hits if found is None else found.union(hits)

    total = F.coalesce(F.regexp_count(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), key, total.alias("total"))
    if found is None:
        rows = rows.select("row", "total", F.lit(0).cast("long").alias("hit"), F.array().cast("array<string>").alias("items"))
    else:
        spans = found.groupBy("of").agg(
            F.array_sort(F.collect_set(F.struct("start", "width"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
        )
        rows = rows.join(saved(spans.select("of", _covered(F.col("spans")).alias("hit"), "items")), "of", "left")
    new = {
        "n_words": F.col("total"),
        "n_hit": F.coalesce("hit", F.lit(0)).cast("long"),
        "n_items": F.coalesce(F.size("items"), F.lit(0)).cast("long"),
        "item_ids": F.coalesce(F.array_join("items", ","), F.lit("")),
        "contaminated": F.coalesce(F.col("hit") > 0, F.lit(False)),
    }
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in new]
    return rows.select(*kept, *[value.alias(name) for name, value in new.items()])


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["start"] + span["width"])
        return F.struct(end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], span["start"])).alias("n"))

    return F.aggregate(spans, start, add, lambda so_far: so_far["n"])
