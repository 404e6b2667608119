"""Imbalance bars against a plain walk over all trades in order."""

import random
from decimal import Decimal

import pytest

from tests.compare import duck
from tidemark.operators.imbalance import imbalance_bars
from tidemark.plans import trade_jobs
from tidemark.plans.trade_sql import CLEAN_TRADES_SQL

COLUMNS = ["symbol", "id", "time_ms", "price", "qty", "quote_qty", "is_buyer_maker"]


def walk(trades, size):
    """(symbol, bar): time, open, high, low, close, quantity, count and imbalance"""
    bars, bar, balance, symbol = {}, 0, 0, None
    for name, id, time_ms, price, qty, value, sold in sorted(trades, key=lambda t: (t[0], t[2], t[1])):
        if name != symbol:
            symbol, bar, balance = name, 0, 0
        balance += -value if sold else value
        _, first, high, low, _, vol, cnt, _ = bars.get((name, bar), (0, price, price, price, 0, 0, 0, 0))
        bars[name, bar] = (time_ms, first, max(high, price), min(low, price), price, vol + qty, cnt + 1, balance)
        if abs(balance) >= size:
            bar, balance = bar + 1, 0
    return bars


def found(df):
    rows = df.selectExpr("symbol", "bar", "unix_millis(time)", "open", "high", "low", "close", "vol", "cnt", "imbalance").collect()
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


@pytest.mark.parametrize("size", [1, 7, 60, 100_000])
def test_bars_of_random_trades(spark, size):
    pick = random.Random(size)
    trades = [
        (s, i, pick.randrange(-5_000, 60_000) // 100 * 100, Decimal(pick.randrange(1, 99)), Decimal(1), Decimal(pick.randrange(0, 12)), pick.random() < share)
        for s, share in (("A", 0.5), ("B", 0.2), ("C", 1.0))
        for i in range(400)
    ]
    schema = "symbol string, id bigint, time_ms bigint, price decimal(20,8), qty decimal(20,8), quote_qty decimal(20,8), is_buyer_maker boolean"
    assert found(imbalance_bars(spark.createDataFrame(trades, schema), size, block_ms=1_000)) == walk(trades, size)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bars_of_landed_trades(spark, request, which):
    root = request.getfixturevalue(which)
    side = "SELECT symbol, id, arg_min(is_buyer_maker, received_at) AS is_buyer_maker FROM trade_ticks GROUP BY ALL"
    trades = duck(root).execute(f"SELECT {', '.join(COLUMNS)} FROM ({CLEAN_TRADES_SQL}) JOIN ({side}) USING (symbol, id)").fetchall()
    assert found(trade_jobs.imbalance_bars(spark, root)) == walk(trades, 50_000)
