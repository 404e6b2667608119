"""Daily-quote jobs against reference SQL, plus property checks for the inexact ones."""

import math

import pytest

from tests.compare import compare, duck
from tidemark.plans import quote_jobs as qj
from tidemark.plans import quote_sql as sql

KEY = ["symbol", "date"]
CASES = {
    "ingest_daily_quotes": (qj.ingest_daily_quotes, sql.INGEST_DAILY_QUOTES_SQL, KEY),
    "upsert_daily_quotes": (qj.upsert_daily_quotes, sql.UPSERT_DAILY_QUOTES_SQL, KEY),
    "price_history": (qj.price_history, sql.PRICE_HISTORY_SQL, KEY),
    "time_slice": (qj.time_slice, sql.TIME_SLICE_SQL, KEY),
    "first_observations": (qj.first_observations, sql.FIRST_OBSERVATIONS_SQL, KEY),
    "observation_counts": (qj.observation_counts, sql.OBSERVATION_COUNTS_SQL, ["symbol"]),
    "adjusted_prices": (qj.adjusted_prices, sql.ADJUSTED_PRICES_SQL, KEY),
    "price_returns": (qj.price_returns, sql.PRICE_RETURNS_SQL, KEY),
    "realized_volatility": (qj.realized_volatility, sql.REALIZED_VOLATILITY_SQL, ["symbol", "month_end"]),
    "annualized_volatility": (qj.annualized_volatility, sql.ANNUALIZED_VOLATILITY_SQL, ["symbol", "month_end"]),
    "resample_last": (qj.resample_last, sql.RESAMPLE_LAST_SQL, ["symbol", "month_end"]),
    "complete_calendar": (qj.complete_calendar, sql.COMPLETE_CALENDAR_SQL, ["symbol", "month_end"]),
    "forward_fill": (qj.forward_fill, sql.FORWARD_FILL_SQL, KEY),
    "backward_fill": (qj.backward_fill, sql.BACKWARD_FILL_SQL, KEY),
    "interpolate_linear": (qj.interpolate_linear, sql.INTERPOLATE_LINEAR_SQL, KEY),
    "quote_gaps": (qj.quote_gaps, sql.QUOTE_GAPS_SQL, KEY),
    "ohlc_violations": (qj.ohlc_violations, sql.OHLC_VIOLATIONS_SQL, ["symbol", "date", "rule"]),
    "lookup_rows": (qj.lookup_rows, sql.LOOKUP_ROWS_SQL, KEY),
    "aggregate_by_period": (qj.aggregate_by_period, sql.AGGREGATE_BY_PERIOD_SQL, ["symbol", "month_end"]),
    "split_adjusted_prices": (qj.split_adjusted_prices, sql.SPLIT_ADJUSTED_PRICES_SQL, KEY),
    "total_returns": (qj.total_returns, sql.TOTAL_RETURNS_SQL, KEY),
    "ewma_volatility": (qj.ewma_volatility, sql.EWMA_VOLATILITY_SQL, KEY),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, statement, key = CASES[name]
    problems = compare(job(spark, root), duck(root), statement, key)
    assert not problems, problems


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ewma_matches_sequential_recursion(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.symbol, r.date): (r.r, r.sigma) for r in qj.ewma_volatility(spark, root).collect()}
    rets = duck(root).sql(f"SELECT symbol, date, r FROM ({sql.DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL ORDER BY symbol, date").fetchall()
    expected, v, prev = {}, None, None
    for symbol, date, r in rets:
        if symbol != prev:
            v, prev = r * r, symbol
        else:
            v = 0.94 * v + 0.06 * r * r
        expected[(symbol, date)] = (r, math.sqrt(v))
    assert set(got) == set(expected)
    for k, (r, s) in expected.items():
        assert math.isclose(got[k][0], r, rel_tol=1e-9)
        assert math.isclose(got[k][1], s, rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_return_quantiles_ranks_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    rets = duck(root).sql(f"SELECT symbol, list(r ORDER BY r) FROM ({sql.DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL GROUP BY 1").fetchall()
    by_symbol = dict(rets)
    rows = qj.return_quantiles(spark, root).collect()
    assert {r.symbol for r in rows} == set(by_symbol)
    for row in rows:
        values = by_symbol[row.symbol]
        n = len(values)
        assert row.n_returns == n
        for p, q in [(0.01, row.q01), (0.05, row.q05), (0.5, row.q50), (0.95, row.q95), (0.99, row.q99)]:
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == q]
            assert ranks and any(lo <= k <= hi for k in ranks), (row.symbol, p, q)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_rows_exact_size_and_stable(spark, request, which):
    root = request.getfixturevalue(which)
    counts = dict(duck(root).sql(f"SELECT symbol, count(*) FROM ({sql.QUOTES_SQL}) GROUP BY 1").fetchall())
    first = qj.sample_rows(spark, root).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = qj.sample_rows(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(first) == sorted(second)
    per = {}
    for r in first:
        per.setdefault(r.symbol, set()).add(r.date)
    assert {s: len(d) for s, d in per.items()} == {s: min(5, c) for s, c in counts.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_return_correlation_matches_pairwise_sql(spark, request, which):
    root = request.getfixturevalue(which)
    problems = compare(qj.return_correlation(spark, root), duck(root), sql.RETURN_CORRELATION_SQL, ["symbol_a", "symbol_b"], rel=1e-7)
    assert not problems, problems


def test_correlation_independent_of_block_size(spark, sf001):
    from tidemark.operators.correlation import pairwise_correlation

    r = qj._daily_log_returns(spark, sf001).select("symbol", "date", "r")
    one = {(x.symbol_a, x.symbol_b): (x.n, x.corr) for x in pairwise_correlation(r, "symbol", "date", "r", block_size=256).collect()}
    small = {(x.symbol_a, x.symbol_b): (x.n, x.corr) for x in pairwise_correlation(r, "symbol", "date", "r", block_size=3).collect()}
    assert one.keys() == small.keys() and one
    for k, (n, c) in one.items():
        assert small[k][0] == n
        assert (c is None and small[k][1] is None) or math.isclose(c, small[k][1], rel_tol=1e-9)
