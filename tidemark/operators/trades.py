"""Typed, deduplicated trades from raw exchange ticks.

Exchanges deliver some trades twice (identical copies, or redeliveries hours later) and a few
with unparseable numeric text. Every trade job starts from the same cleaning rule: one trade per
``(symbol, id)``, the numeric text trimmed and read as ``decimal(20,8)``, and a trade kept only
when price, quantity and quote quantity are all plain decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import decimal_text, epoch_ms_to_ts
from tidemark.llm.membership import mark_possible

MINUTE_MS = 60_000

# Sums of decimal(20,8) trade values.
TOTAL_TYPE = "decimal(30,8)"


def typed_ticks(ticks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per landed row: numeric text parsed, ``valid`` flag, trade time as epoch ms, and columns to ``keep``.

    Copies are still present. ``price``, ``qty`` and ``quote_qty`` are null where the text is
    not plain decimal text.
    """
    parsed = ticks.select(
        "symbol",
        "id",
        F.col("time").alias("time_ms"),
        decimal_text("price").alias("price"),
        decimal_text("qty").alias("qty"),
        decimal_text("quote_qty").alias("quote_qty"),
        "received_at",
        *keep,
    )
    return parsed.withColumn(
        "valid",
        F.col("price").isNotNull() & F.col("qty").isNotNull() & F.col("quote_qty").isNotNull(),
    )


def block_start(time_ms: Column | str, block_ms: int) -> Column:
    """Start (epoch ms) of the fixed-width block holding ``time_ms``; correct for negatives."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return t - F.pmod(t, F.lit(block_ms))


def collapse_copies(typed: DataFrame) -> DataFrame:
    """One row per ``(symbol, id)``; the earliest-received copy defines the trade.

    ``first_received_at`` is the earliest ``received_at``. Rows equal in symbol, id and
    received_at are copies, so the earliest copy is well defined even when a later redelivery
    differs (a stream lands the first arrival and ignores the rest, and this keeps batch and
    stream results equal). All aggregation buffers are fixed-width (longs, decimals,
    timestamps), so Spark plans a hash aggregate with a map-side combine. Further columns come from
    the same copy.
    """
    first = F.col("received_at")
    known = {"symbol", "id", "time_ms", "price", "qty", "quote_qty", "valid", "received_at"}
    out = typed.groupBy("symbol", "id").agg(
        F.min_by("time_ms", first).alias("time_ms"),
        F.min_by("price", first).alias("price"),
        F.min_by("qty", first).alias("qty"),
        F.min_by("quote_qty", first).alias("quote_qty"),
        F.min_by(F.col("valid").cast("int"), first).alias("valid"),
        F.min("received_at").alias("first_received_at"),
        *[F.min_by(c, first).alias(c) for c in typed.columns if c not in known],
    )
    return out.withColumn("valid", F.col("valid") == 1)


def first_copies(ticks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed trades of raw ``ticks``, one per ``(symbol, id)``, as ``collapse_copies`` defines them.

    Few trades are delivered more than once. Only their rows, and some that a filter of fixed size
    takes for them, are shuffled and merged; all others are read, typed and passed on. Aggregating
    every row would need memory for a whole input split of trades in each task.
    """
    keyed = ticks.withColumn("_key", F.xxhash64("symbol", "id"))
    repeated = keyed.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    marked = mark_possible(keyed, "_key", repeated)
    alone = ~F.col("possible") & F.col("received_at").isNotNull()
    merged = collapse_copies(typed_ticks(marked.where(~alone), keep))
    single = typed_ticks(marked.where(alone), keep).withColumnRenamed("received_at", "first_received_at")
    return single.select(merged.columns).union(merged)


def with_block(df: DataFrame, block_ms: int, time_ms: str = "time_ms") -> DataFrame:
    """Ensure a ``block`` column of width ``block_ms``; an existing one of that width is kept.

    The width travels in the column's metadata, so an operator can tell whether the clustering
    done by ``clean_trades(..., cluster_block_ms=...)`` fits its own blocks and reuse it.
    """
    if "block" in df.columns and df.schema["block"].metadata.get("block_ms") == block_ms:
        return df
    block = block_start(time_ms, block_ms).alias("block", metadata={"block_ms": block_ms})
    return df.withColumn("block", block)


def clean_trades(ticks: DataFrame, cluster_block_ms: int | None = None) -> DataFrame:
    """Valid, deduplicated trades: symbol, id, time_ms, time, price, qty, quote_qty,
    first_received_at.

    With ``cluster_block_ms`` the trades are also hash-partitioned by ``(symbol, block)``, the
    block being the trade's ``cluster_block_ms``-wide time slice (column ``block``). Per-block
    windows and aggregates downstream then run without another shuffle, and a hot pair is
    spread over as many tasks as it has blocks.
    """
    trades = first_copies(ticks).filter("valid").drop("valid")
    trades = trades.withColumn("time", epoch_ms_to_ts("time_ms"))
    if cluster_block_ms is not None:
        trades = with_block(trades, cluster_block_ms).repartition("symbol", "block")
    return trades
