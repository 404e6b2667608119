"""Operators on small hand-built rows: ties, gaps, thresholds, empty periods, odd text."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.scalar import decimal_text, is_decimal_text
from tidemark.operators.returns import log_returns, simple_returns
from tidemark.operators.trades import clean_trades

T0 = dt.datetime(2024, 6, 3, 0, 0, 0)
MS0 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _ticks(spark, rows):
    """Raw ticks: (id, seconds after T0, price, qty, quote_qty[, received offset s])."""
    data = []
    for r in rows:
        tid, sec, price, qty, qq = r[:5]
        recv = r[5] if len(r) > 5 else sec + 1
        data.append(("PAIR", tid, price, qty, qq, MS0 + int(sec * 1000), True, True, 1, T0 + dt.timedelta(seconds=recv)))
    schema = (
        "symbol string, id bigint, price string, qty string, quote_qty string, time bigint, "
        "is_buyer_maker boolean, is_best_match boolean, batch_id bigint, received_at timestamp"
    )
    return spark.createDataFrame(data, schema)


# The worked case: a timestamp tie (ids 2 and 3), an empty minute (00:01), an exact volume
# threshold (cum qty reaches 1.00 at id 2) and a skipped volume bar id (2).
WORKED = [
    (1, 5, "100", "0.40", "40.00"),
    (2, 30, "102", "0.60", "61.20"),
    (3, 30, "101", "0.50", "50.50"),
    (4, 120, "99", "2.00", "198.00"),
    (5, 130, "103", "0.25", "25.75"),
]


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_dirty_text_and_copies(spark):
    rows = [
        (1, 1, " 10.5 ", "1", "10.5"),
        (2, 2, "N/A", "1", "1"),
        (3, 3, "10", "1,5", "15"),
        (4, 4, "10", "", "0"),
        (5, 5, None, "1", "1"),
        (6, 6, "10", "1", "NaN"),
        (7, 7, "1.", "2", ".5"),
        (7, 7, "1.", "2", ".5"),
        (8, 8, "5", "1", "5", 100),
        (8, 8, "5", "1", None, 9000),
    ]
    got = {r.id: r for r in clean_trades(_ticks(spark, rows)).collect()}
    assert sorted(got) == [1, 7, 8]
    assert got[1].price == Decimal("10.5") and got[7].quote_qty == Decimal("0.5")
    assert got[8].quote_qty == Decimal("5") and got[8].first_received_at == T0 + dt.timedelta(seconds=100)


@pytest.mark.parametrize(
    "text,ok",
    [("1", True), ("1.5", True), (" 1.5\t", True), (".5", True), ("5.", True), ("", False), (".", False),
     ("1.2.3", False), ("-1", False), ("1e5", False), ("NaN", False), ("1,5", False), (None, False)],
)
def test_decimal_text_rule(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(is_decimal_text("t").alias("ok"), decimal_text("t").alias("d")).first()
    assert row.ok is ok
    assert (row.d is not None) is ok


def test_returns_worked_case(spark):
    df = spark.createDataFrame([("A", 1, 100.0), ("A", 2, 110.0), ("A", 3, None), ("A", 4, 121.0)], "s string, t int, p double")
    out = log_returns(simple_returns(df, ["s"], ["t"], "p", "simple"), ["s"], ["t"], "p", "log")
    got = {r.t: (r.simple, r.log) for r in out.collect()}
    assert got[1] == (None, None)
    assert math.isclose(got[2][0], 0.1) and math.isclose(got[2][1], math.log(1.1))
    assert got[3] == (0.0, None)
    assert math.isclose(got[4][0], 0.1) and got[4][1] is None


def test_asof_rate_carries_last_known(spark):
    from tidemark.operators.fx import asof_rate_by_date

    d = dt.date
    dates = spark.createDataFrame([(d(2020, 1, 1),), (d(2020, 1, 2),), (d(2020, 1, 3),), (d(2020, 1, 6),)], "date date")
    rates = spark.createDataFrame([(d(2020, 1, 2), 0.9), (d(2020, 1, 6), None)], "date date, rate double")
    got = {r.date: (r.rate, r.rate_date) for r in asof_rate_by_date(dates, rates).collect()}
    assert got[d(2020, 1, 1)] == (None, None)
    assert got[d(2020, 1, 2)] == (0.9, d(2020, 1, 2))
    assert got[d(2020, 1, 3)] == (0.9, d(2020, 1, 2))
    assert got[d(2020, 1, 6)] == (0.9, d(2020, 1, 2))


def test_flatten_ticker_columns(spark):
    from tidemark.operators.frames import flatten_ticker_columns

    wide = spark.createDataFrame([(1, 1.0, 2.0, 10.0, None), (2, None, 3.0, None, None)], "d int, `close|A` double, `close|B` double, `open|A` double, `open|B` double")
    got = sorted(tuple(r) for r in flatten_ticker_columns(wide, ["d"]).collect())
    assert got == [(1, "A", 1.0, 10.0), (1, "B", 2.0, None), (2, "B", 3.0, None)]


def test_payload_validity(spark):
    from tidemark.sources.payloads import csv_fields, is_complete_json, is_valid_csv

    # made-up payload bodies for the test
    bodies = ['{"a": 1}', '{"a": 1', "[1, 2] junk", "  [1]  ", "", '"text"']
    got = [r.ok for r in spark.createDataFrame([(b,) for b in bodies], "b string").select(is_complete_json("b").alias("ok")).collect()]
    assert got == [True, False, False, True, False, True]
    csv = 'a,b,c\r\nx,"y, z","q ""w"""\r\n\r\n'
    row = spark.createDataFrame([(csv, 'x,"y, z","q ""w"""')], "b string, l string").select(
        is_valid_csv("b", 3).alias("ok"), is_valid_csv(F.lit('a,"b'), 2).alias("open"), csv_fields(F.col("l")).alias("f")
    ).first()
    assert row.ok and not row.open and row.f == ["x", "y, z", 'q "w"']


def test_convert_prices_same_day_or_carried(spark):
    from tidemark.operators.fx import convert_prices

    d = dt.date
    prices = spark.createDataFrame([(d(2020, 1, 1), 100.0), (d(2020, 1, 2), 100.0), (d(2020, 1, 3), 100.0)], "date date, close double")
    rates = spark.createDataFrame([(d(2020, 1, 2), 0.9)], "date date, rate double")
    exact = {r.date: r.close_eur for r in convert_prices(prices, rates, ["close"], "_eur").collect()}
    carried = {r.date: r.close_eur for r in convert_prices(prices, rates, ["close"], "_eur", carry_forward=True).collect()}
    assert exact == {d(2020, 1, 1): None, d(2020, 1, 2): 90.0, d(2020, 1, 3): None}
    assert carried == {d(2020, 1, 1): None, d(2020, 1, 2): 90.0, d(2020, 1, 3): 90.0}


def test_aggregate_by_period_with_pandas_reducer(spark):
    import pandas as pd

    from tidemark.operators.resample import aggregate_by_period

    @F.pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    d = dt.date
    df = spark.createDataFrame([("A", d(2020, 1, 2), 1.0), ("A", d(2020, 1, 30), 4.0), ("A", d(2020, 2, 3), 2.0)], "s string, t date, v double")
    got = {r.period_end: r.spread for r in aggregate_by_period(df, ["s"], "t", {"spread": spread}, "v").collect()}
    assert got == {d(2020, 1, 31): 3.0, d(2020, 2, 29): 0.0}
    built_in = {r.period_end: r.total for r in aggregate_by_period(df, ["s"], "t", {"total": F.sum}, "v").collect()}
    assert built_in == {d(2020, 1, 31): 5.0, d(2020, 2, 29): 2.0}


def test_split_adjust(spark):
    from tidemark.operators.adjust import split_adjust

    d = dt.date
    prices = spark.createDataFrame(
        [("A", d(2020, 1, k), 60.0 / f, 100) for k, f in [(1, 1), (2, 1), (3, 2), (4, 2), (5, 6), (6, 6)]] + [("B", d(2020, 1, 1), 5.0, 7)],
        "s string, date date, close double, volume bigint",
    )
    splits = spark.createDataFrame([("A", d(2020, 1, 3), 2.0), ("A", d(2020, 1, 5), 3.0), ("A", d(2020, 1, 9), 0.0)], "s string, date date, ratio double")
    got = {(r.s, r.date.day): (r.close, r.volume, r.split_factor) for r in split_adjust(prices, splits, ["s"], "date", ["close"], "volume").collect()}
    for day in (1, 2):
        assert got[("A", day)] == pytest.approx((10.0, 600.0, 6.0))
    for day in (3, 4):
        assert got[("A", day)] == pytest.approx((10.0, 300.0, 3.0))
    for day in (5, 6):
        assert got[("A", day)] == pytest.approx((10.0, 100.0, 1.0))
    assert got[("B", 1)] == pytest.approx((5.0, 7.0, 1.0))


def test_csv_file_readers(spark, tmp_path):
    from tidemark.sources.files import read_ipo_calendar_files, read_price_history_files

    # made-up download files for the test
    ipo = tmp_path / "ipo" / "calendar.csv"
    ipo.parent.mkdir()
    ipo.write_text('symbol,name,ipoDate,priceRangeLow,priceRangeHigh,currency,exchange\r\nNEW,"Acme, Class ""A"" ",2024-07-01,9.5,0,USD,XNYS\r\n', encoding="utf-8")
    rows = read_ipo_calendar_files(spark, str(ipo.parent)).collect()
    assert [tuple(r) for r in rows] == [("NEW", 'Acme, Class "A" ', "2024-07-01", "9.5", "0", "USD", "XNYS")]
    prices = tmp_path / "prices"
    prices.mkdir()
    (prices / "ABC.csv").write_text("Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,1,2,0.5,1.5,1.4,100\n")
    (prices / "XYZ.csv").write_text("Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,3,4,2.5,3.5,3.4,7\n")
    got = sorted((r.symbol, r.close, r.volume) for r in read_price_history_files(spark, str(prices)).collect())
    assert got == [("ABC", 1.5, 100), ("XYZ", 3.5, 7)]
