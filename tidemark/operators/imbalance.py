"""Bars that end when buying and selling have drifted apart by a given value since the bar began.

A bar starts from zero where the one before it ended, so each depends on all before it. A pair's
trades still need not pass through one task. Each minute of trades is first reduced to how it
changes whatever imbalance it starts with. Only these reductions are read in order, and then every
minute numbers its own trades from the imbalance that it really started with.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import order_key
from tidemark.operators.trades import MINUTE_MS, TOTAL_TYPE, with_block
from tidemark.session import cut_lineage

MONEY = pa.decimal128(38, 8)
CROSSINGS = "array<struct<total: decimal(38,8), left: decimal(38,8), ended: bigint>>"


def _end(values: list[Decimal], first: int, size: Decimal) -> tuple[int, Decimal]:
    """Position of the trade that ends a bar begun at ``first``, or the end; and the imbalance there."""
    balance = Decimal(0)
    for at in range(first, len(values)):
        balance += values[at]
        if abs(balance) >= size:
            return at, balance
    return len(values), balance


def crossings(values: list[Decimal], size: Decimal) -> list[tuple[Decimal, Decimal, int]]:
    """Where a bar that is open before ``values`` may end, in order.

    Such a bar can only end at a new greatest or least running total. Each is returned with the
    imbalance left after the last value if the bar ends there, and the number of bars ended by then.
    """
    found, total, low, high = [], Decimal(0), Decimal(0), Decimal(0)
    after: dict[int, tuple[Decimal, int]] = {}
    for at, value in enumerate(values):
        total += value
        if low <= total <= high:
            continue
        low, high = min(low, total), max(high, total)
        # Follow the bars from here until one whose outcome is known.
        path, start = [], at + 1
        while start not in after:
            end, balance = _end(values, start, size)
            if end == len(values):
                after[start] = (balance, 0)
            else:
                path.append(start)
                start = end + 1
        for begun in reversed(path):
            after[begun] = (after[start][0], after[start][1] + 1)
            start = begun
        found.append((total, after[at + 1][0], after[at + 1][1] + 1))
        # No imbalance within the limits gets past a range this wide.
        if high - low >= 2 * size:
            break
    return found


def imbalance_bars(trades: DataFrame, size: int = 50_000, block_ms: int = MINUTE_MS) -> DataFrame:
    """Bars per symbol that end with the trade bringing the imbalance to ``size`` either way.

    ``trades`` are clean trades with ``is_buyer_maker``. A trade adds its ``quote_qty``, or subtracts
    it if the seller initiated it (``is_buyer_maker``); an unknown side counts as a buyer's. Bars are
    numbered from 0, and the unfinished last one is kept.
    """
    limit = Decimal(size)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("total", MONEY), ("left", MONEY), ("ended", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("total", "left", "ended"), c)) for c in crossings(v, limit)] for v in batch["signed"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["symbol"], batch["block"], batch["net"], pa.array(found, kind)], ["symbol", "block", "net", "crossings"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, balance, bar = object(), Decimal(0), 0
        for batch in batches:
            starts = []
            for name, net, found in zip(*(batch[c].to_pylist() for c in ("symbol", "net", "crossings"))):
                if name != symbol:
                    symbol, balance, bar = name, Decimal(0), 0
                starts.append((balance, bar))
                ending = next((c for c in found if abs(balance + c["total"]) >= limit), None)
                balance, bar = (ending["left"], bar + ending["ended"]) if ending else (balance + net, bar)
            columns = [batch["symbol"], batch["block"], pa.array([s[0] for s in starts], MONEY), pa.array([s[1] for s in starts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "block", "balance", "bar"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bars = []
            for values, balance, bar in zip(*(batch[c].to_pylist() for c in ("signed", "balance", "bar"))):
                numbers = []
                for value in values:
                    numbers.append(bar)
                    balance += value
                    if abs(balance) >= limit:
                        balance, bar = Decimal(0), bar + 1
                bars.append(numbers)
            yield pa.RecordBatch.from_arrays([batch["symbol"], batch["trades"], pa.array(bars, pa.list_(pa.int64()))], ["symbol", "trades", "bars"])

    signed = F.when(F.col("is_buyer_maker"), -F.col("quote_qty")).otherwise(F.col("quote_qty")).cast("decimal(38,8)")
    trade = F.struct("time_ms", "id", "price", "qty", signed.alias("signed"))
    blocks = with_block(trades, block_ms).groupBy("symbol", "block").agg(F.sort_array(F.collect_list(trade)).alias("trades"))
    blocks = cut_lineage(blocks.withColumn("signed", F.col("trades.signed")))
    net = F.aggregate("signed", F.lit(0).cast("decimal(38,8)"), lambda a, b: (a + b).cast("decimal(38,8)"))
    reduced = blocks.select("symbol", "block", "signed", net.alias("net")).mapInArrow(
        reduce, f"symbol string, block bigint, net decimal(38,8), crossings {CROSSINGS}"
    )
    ordered = reduced.repartition("symbol").sortWithinPartitions("symbol", "block")
    starts = ordered.mapInArrow(follow, "symbol string, block bigint, balance decimal(38,8), bar bigint")
    numbered = blocks.join(starts, ["symbol", "block"]).mapInArrow(
        number, f"symbol string, trades {blocks.schema['trades'].dataType.simpleString()}, bars array<bigint>"
    )
    rows = numbered.select("symbol", F.inline(F.arrays_zip("trades", "bars"))).select("symbol", F.col("bars").alias("bar"), "trades.*")
    place = order_key("time_ms", "id")
    return rows.groupBy("symbol", "bar").agg(
        F.timestamp_millis(F.max("time_ms")).alias("time"),
        F.min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", place).alias("close"),
        F.sum("qty").cast(TOTAL_TYPE).alias("vol"),
        F.count("*").alias("cnt"),
        F.sum("signed").cast(TOTAL_TYPE).alias("imbalance"),
    )
