"""Trade jobs against their reference SQL, on the sf0.01 tables and on the odd-rows copy."""

import datetime as dt

import pytest

from tests.compare import compare, duck
from tidemark.plans import trade_jobs as tj
from tidemark.plans import trade_sql as sql

CASES = {
    "ingest_trades": (tj.ingest_trades, sql.INGEST_TRADES_SQL, ["symbol", "id"]),
    "publish_bars": (tj.publish_bars, sql.PUBLISH_BARS_SQL, ["symbol", "kind", "bar"]),
    "compare_bar_kinds": (tj.compare_bar_kinds, sql.COMPARE_BAR_KINDS_SQL, ["symbol", "kind"]),
    "bar_imbalance": (tj.bar_imbalance, sql.BAR_IMBALANCE_SQL, ["symbol", "bar"]),
    "trade_tape": (tj.trade_tape, sql.TRADE_TAPE_SQL, ["symbol", "id"]),
    "time_bars": (tj.time_bars, sql.TIME_BARS_SQL, ["symbol", "minute"]),
    "time_bars_filled": (tj.time_bars_filled, sql.TIME_BARS_FILLED_SQL, ["symbol", "minute"]),
    "tick_bars": (tj.tick_bars, sql.TICK_BARS_SQL, ["symbol", "bar"]),
    "volume_bars": (tj.volume_bars, sql.VOLUME_BARS_SQL, ["symbol", "bar"]),
    "dollar_bars": (tj.dollar_bars, sql.DOLLAR_BARS_SQL, ["symbol", "bar"]),
    "ohlc": (tj.ohlc, sql.OHLC_SQL, ["symbol", "day"]),
    "vwap": (tj.vwap, sql.VWAP_SQL, ["symbol", "day"]),
    "cumulative_totals": (tj.cumulative_totals, sql.CUMULATIVE_TOTALS_SQL, ["symbol", "id"]),
    "recent_trades": (tj.recent_trades, sql.RECENT_TRADES_SQL, ["symbol", "id"]),
    "late_trades": (tj.late_trades, sql.LATE_TRADES_SQL, ["symbol", "id"]),
    "trade_duplicates": (tj.trade_duplicates, sql.TRADE_DUPLICATES_SQL, ["symbol"]),
    "rolling_vwap": (tj.rolling_vwap, sql.ROLLING_VWAP_SQL, ["symbol", "window_start"]),
    "backfill_bars_range": (tj.backfill_bars_range, sql.BACKFILL_BARS_RANGE_SQL, ["symbol", "minute"]),
    "intraday_realized_volatility": (
        tj.intraday_realized_volatility,
        sql.INTRADAY_REALIZED_VOLATILITY_SQL,
        ["symbol", "day"],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, statement, key = CASES[name]
    problems = compare(job(spark, root), duck(root), statement, key)
    assert not problems, problems


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_size_quantiles_within_rank_bound(spark, request, which):
    import math

    root = request.getfixturevalue(which)
    values = duck(root).sql(
        f"SELECT symbol, CAST(time AS DATE), list(quote_qty ORDER BY quote_qty) FROM ({sql.CLEAN_TRADES_SQL}) GROUP BY 1, 2"
    ).fetchall()
    by_day = {(s, d): v for s, d, v in values}
    rows = tj.trade_size_quantiles(spark, root).collect()
    assert {(r.symbol, r.day) for r in rows} == set(by_day)
    for r in rows:
        sorted_values = by_day[(r.symbol, r.day)]
        n = len(sorted_values)
        assert r.n_trades == n
        for p, q in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(sorted_values) if x == q]
            assert ranks and any(lo <= k <= hi for k in ranks), (r.symbol, r.day, p, q)


@pytest.mark.parametrize("name", ["ohlc", "vwap", "intraday_realized_volatility", "backfill_bars_range", "time_bars_filled", "rolling_vwap"])
def test_utc_days_whatever_the_session_time_zone(spark, sf001, tmp_path, name):
    """Jobs run in a New York session bucket trades by UTC day all the same."""
    job, statement, key = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        job(spark, sf001).write.parquet(str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    problems = compare(spark.read.parquet(str(tmp_path / "out")), duck(sf001), statement, key)
    assert not problems, problems


def test_trade_duplicates_counts(spark, tmp_path):
    schema = (
        "symbol string, id bigint, price string, qty string, quote_qty string, time bigint, "
        "is_buyer_maker boolean, is_best_match boolean, batch_id bigint, received_at timestamp"
    )
    t0 = dt.datetime(2024, 6, 3, 12, 0, 0)
    r1, r2 = t0, t0 + dt.timedelta(hours=2)
    rows = [
        ("P", 1, "1", "1", "1", 1, True, True, 1, r1),
        ("P", 1, "1", "1", "1", 1, True, True, 1, r1),      # exact repeat
        ("P", 2, None, "1", "1", 2, True, True, 1, r1),
        ("P", 2, None, "1", "1", 2, True, True, 1, r1),     # exact repeat with a null field
        ("P", 2, None, "1", "1", 2, True, True, 9, r2),     # redelivery
        ("P", 3, "1", "1", "1", 3, False, True, 1, r1),
        ("Q", 1, "1", "1", "1", 1, True, True, 1, r1),
    ]
    root = tmp_path / "landed"
    spark.createDataFrame(rows, schema).write.parquet(str(root / "trade_ticks.parquet"))
    got = {r.symbol: tuple(r)[1:] for r in tj.trade_duplicates(spark, str(root)).collect()}
    assert got == {"P": (6, 3, 2, 1), "Q": (1, 1, 0, 0)}
