"""The counting rules of the streaming trade jobs, on rows built by the tests."""

import datetime as dt

from tidemark.streaming.trades_stream import counted_trades, first_arrivals

T0 = dt.datetime(2024, 6, 3, 0, 0, 0)
MS0 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
SCHEMA = (
    "symbol string, id bigint, price string, qty string, quote_qty string, time bigint, "
    "is_buyer_maker boolean, is_best_match boolean, batch_id bigint, received_at timestamp"
)


def _ticks(spark, rows):
    """(id, trade second, received second, price)"""
    data = [("P", i, price, "1", price, MS0 + s * 1000, True, True, 1, T0 + dt.timedelta(seconds=r)) for i, s, r, price in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_minute_allowance(spark):
    rows = [
        (1, 10, 60 + 600, "1"),       # arrives exactly at minute end + 10 minutes: counts
        (2, 10, 60 + 601, "1"),       # one second later: does not count
        (3, 20, 30, "N/A"),           # invalid first copy decides: never counts
        (3, 20, 40, "2"),
        (4, 30, 900, "3"),            # late first arrival; an earlier-looking later copy cannot help
        (4, 30, 5000, "3"),
        (5, 50, 55, "4"),             # redelivered an hour later: counted once
        (5, 50, 3655, "4"),
    ]
    counted = counted_trades(first_arrivals(_ticks(spark, rows), 60_000, 600_000), 600_000)
    got = {r.id: (r.first_received_at, str(r.price)) for r in counted.collect()}
    assert sorted(got) == [1, 5]
    assert got[5][0] == T0 + dt.timedelta(seconds=55)


def test_day_allowance_and_day_key(spark):
    day = 86_400
    rows = [
        (1, day - 1, day + 3600, "1"),    # last second of day 1, one hour after day end: counts
        (2, day - 1, day + 3601, "1"),    # one second later: does not count
        (3, day, day + 5, "1"),           # first second of day 2
    ]
    counted = counted_trades(first_arrivals(_ticks(spark, rows), 86_400_000, 3_600_000), 3_600_000)
    got = {r.id: r.period_end for r in counted.collect()}
    assert got == {1: T0 + dt.timedelta(days=1), 3: T0 + dt.timedelta(days=2)}
