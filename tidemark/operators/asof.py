"""What was known at a point in time: values by their own date and the date they were published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_at(moments: DataFrame, facts: DataFrame, by: list[str], at: str, published: str, newest: list[str], values: list[str]) -> DataFrame:
    """For every distinct ``by`` and ``at`` of ``moments``: the newest fact published by then.

    ``facts`` hold ``by``, the time ``published``, and ``newest``, the columns whose greatest values
    mark the fact that counts (such as the date a value is for, then its publication). Facts published
    after ``at`` stay hidden, so a later revision never shows. Returns ``by``, ``at`` and the fact's
    ``newest`` and ``values`` columns, null if nothing was known.

    Both sides are laid out on one timeline per ``by`` and read once in order. Only one row per key
    and publication time goes there, so its length is bounded by the calendar.
    """
    fact = F.struct(*newest, *[c for c in values if c not in newest])
    told = facts.groupBy(*by, F.col(published).alias("_at")).agg(F.max(fact).alias("_fact"))
    asked = moments.select(*by, F.col(at).alias("_at")).distinct().withColumn("_asked", F.lit(True))
    timeline = asked.unionByName(told, allowMissingColumns=True)
    # Facts of the same moment come first: null sorts before true.
    so_far = Window.partitionBy(*by).orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("_fact", F.max("_fact").over(so_far)).where("_asked")
    return found.select(*by, F.col("_at").alias(at), "_fact.*")
