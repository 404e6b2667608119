"""A filter of fixed size that tells which rows may have one of many keys, before they are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB in all, whatever the number of keys.
BITS = 1 << 26
# 64-bit numbers in one row of the filter.
WORDS = 64


def mark_possible(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``possible``: false only if ``key`` is certainly not among those of ``keys``.

    Each key sets one bit. So a few keys let a join pass over most rows of ``df`` without moving them;
    very many keys make every row possible, and the join then works as without the filter. The bits
    are gathered in 64-bit numbers first, so that Spark aggregates the keys by hash instead of sorting them.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    part = F.floor(place / (64 * WORDS)).cast("int")
    word, bit = (F.shiftright(place, 6) % WORDS).cast("int"), (place % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = keys.groupBy(part.alias("_part"), word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    known = words.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_known"))
    every = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda i: F.coalesce(F.try_element_at("_known", i), F.lit(0).cast("long")))
    found = df.withColumn("_part", part).join(F.broadcast(known.select("_part", every.alias("_bits"))), "_part", "left")
    return found.withColumn("possible", F.coalesce(F.getbit(F.col("_bits")[word], bit) == 1, F.lit(False))).drop("_part", "_bits")
