"""Stored trade and bar tables, and statistics over them, on rows made up for these tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidemark.operators.stats import ewma_variance
from tidemark.operators.trades import first_copies
from tidemark.plans.trade_jobs import (
    bar_imbalance,
    land_trades,
    landed_trades,
    publish_bars,
    trade_size_quantiles,
    write_tape,
)
from tidemark.streaming.trades_stream import land_trades_stream

T0 = dt.datetime(2024, 6, 3)
MS0 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
DAY = 86_400
SCHEMA = (
    "symbol string, id bigint, price string, qty string, quote_qty string, time bigint, "
    "is_buyer_maker boolean, is_best_match boolean, batch_id bigint, received_at timestamp"
)


def ticks(spark, rows):
    """(id, trade second, price), each received a second after the trade"""
    data = [("P", i, price, "1", price, MS0 + s * 1000, True, True, 1, T0 + dt.timedelta(seconds=s + 1)) for i, s, price in rows]
    return spark.createDataFrame(data, SCHEMA).coalesce(1)


def test_ewma_reaches_over_several_blocks(spark):
    rows = spark.createDataFrame([("A", k, 1.0 if k == 0 else 0.0) for k in range(140)], "symbol string, k int, r double")
    last = ewma_variance(rows, ["symbol"], ["k"], "r", decay=0.01).where("k = 139").first()
    assert last.ewma_var == pytest.approx(1e-278, rel=1e-6, abs=0)


def test_size_quantiles_return_exact_values(spark, tmp_path):
    ticks(spark, [(1, 1, "987654321012.12345679")]).write.parquet(f"{tmp_path}/trade_ticks.parquet")
    row = trade_size_quantiles(spark, str(tmp_path)).first()
    assert (row.n_trades, row.p50, row.p99) == (1, Decimal("987654321012.12345679"), Decimal("987654321012.12345679"))


def test_stream_refuses_later_copies_of_a_quarantined_trade(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    ticks(spark, [(1, 5, "N/A")]).write.parquet(landing)
    ticks(spark, [(1, 9, "1"), (2, 9, "1")]).write.mode("append").parquet(landing)
    trades = land_trades_stream(spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=1)
    assert [r.id for r in trades.collect()] == [2]


def test_tape_files_do_not_overlap(spark, sf001, tmp_path):
    table = landed_trades(spark, land_trades(spark, sf001, f"{tmp_path}/landed")["trades"])
    write_tape(table.repartition(5), f"{tmp_path}/tape")
    spans = []
    for file in tmp_path.glob("tape/*.parquet"):
        seq = pq.read_table(file, columns=["seq"])["seq"].to_pylist()
        assert seq == list(range(seq[0], seq[0] + len(seq)))
        spans.append((seq[0], seq[-1]))
    assert len(spans) > 1 and sorted(a for a, _ in spans)[1:] == sorted(b + 1 for _, b in spans)[:-1]


def test_bars_of_all_kinds_hold_the_same_trades(spark, tmp_path):
    rows = [(i, 20 * i, "1") for i in range(120)]
    ticks(spark, rows).write.parquet(f"{tmp_path}/trade_ticks.parquet")
    found = Counter()
    for row in publish_bars(spark, str(tmp_path)).collect():
        found[row.kind] += row.cnt
    assert found == {"time": 120, "tick": 120, "volume": 120, "dollar": 120}
    imbalance = bar_imbalance(spark, str(tmp_path)).first()
    assert (imbalance.buy_vol, imbalance.sell_cnt, imbalance.imbalance) == (0, 120, -1.0)


def test_landing_shuffles_only_repeated_trades(spark):
    alone = ticks(spark, [(i, i, "1") for i in range(20)])
    again = ticks(spark, [(3, 3, "2"), (3, 3, "x")]).withColumn("received_at", F.expr("received_at + make_interval(0, 0, 0, 0, 1) * (1 + int(price = 'x'))"))
    trades = first_copies(alone.union(again))
    rows = {r.id: r for r in trades.collect()}
    assert len(rows) == trades.count() == 20 and rows[3].price == 1 and all(r.valid for r in rows.values())
    plan = trades._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union")
