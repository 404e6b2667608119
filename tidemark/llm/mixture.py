"""Mix sources to target weights by hash thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """``source``, its ``source_size`` and its ``target``.

    Together the sources get ``share`` times all words, divided by weight. No source gets more
    than ``repeats`` times its size; what is over goes to the others by weight. That is one common
    level of words per unit of weight, which cuts off the sources that it would exceed: with
    sources ordered by the level at which they are full, it is the highest level that the words
    left for a source and all later ones can pay for.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighed = total.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    full = F.col("source_size") * repeats
    before = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """Say how many words of each document a weighted mixture of sources takes.

    Sources, in the order of their names with null last, weigh ``weights``, repeating. Returns all
    columns of ``docs`` and ``size`` (words), ``source_size``, ``target`` (words of its source in the
    mixture) and ``taken``; columns of these names are replaced.

    Documents are ordered by a hash of ``doc_id``. A source is taken whole as often as its target
    allows, and once more up to a threshold of the hash. The threshold comes from histograms of
    words by hash bucket: each level divides only the bucket in which the budget ends. The document
    at the threshold is taken in part, so that a source meets its target to a few words; rows with
    equal ids there share the rest by size. No sort and no random numbers: reruns agree.

    Null and empty texts have no words and are taken 0 times, null ids hash alike, and an empty
    table gives an empty mixture.
    """
    spread = F.xxhash64("doc_id", F.lit("mixture"))
    place = F.shiftrightunsigned(spread, 64 - BUCKET_BITS * LEVELS)
    sizes = saved(docs.select("source", word_count("text").alias("size"), place.alias("place")))
    targets = source_targets(sizes, weights, share, repeats)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    start = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = saved(reduce(lambda cuts, level: _refine(sizes, cuts, level), range(LEVELS), start.withColumn("cut", F.lit(0).cast("long"))))

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), word_count("text").alias("words"), place.alias("place"))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    part = F.when(F.col("place") < F.col("cut"), F.col("words")).when(
        F.col("place") == F.col("cut"), F.floor(F.col("words") * F.col("rest") / F.col("bucket_size"))
    )
    taken = F.col("words") * F.col("whole") + F.coalesce(part, F.lit(0))
    new = ("size", "source_size", "target", "taken")
    return rows.join(cuts, F.col("of").eqNullSafe(F.col("cut_source"))).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in new],
        F.col("words").alias("size"),
        "source_size",
        "target",
        taken.cast("long").alias("taken"),
    )


def _refine(sizes: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Find the next ``BUCKET_BITS`` of every source's threshold within its bucket so far."""
    below = BUCKET_BITS * (LEVELS - level - 1)
    known = cuts.select(F.col("source").alias("of"), F.col("cut").alias("within"), F.col("rest").alias("budget"))
    inside = sizes.join(known, F.col("source").eqNullSafe(F.col("of")))
    if level:
        inside = inside.where(F.shiftright("place", below + BUCKET_BITS) == F.col("within"))
    buckets = inside.groupBy("of", "budget", F.shiftright("place", below).alias("bucket")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
    ends = (
        buckets.withColumn("upto", running)
        .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        .select("of", "bucket", "words", (F.col("budget") - F.col("upto") + F.col("words")).alias("over"))
    )
    return cuts.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_size",
        "target",
        "whole",
        F.coalesce("over", F.lit(0.0)).alias("rest"),
        F.coalesce("bucket", F.lit(0)).alias("cut"),
        F.coalesce("words", F.lit(1)).alias("bucket_size"),
    )
