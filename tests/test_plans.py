"""Physical plan shape: filters reach the scan, no Python in built-in operators, partial
limits and map-side combines where they matter, no window over all trade rows at once."""

import re

import pytest

from tidemark.plans import fx_jobs, quote_jobs, trade_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas")


def test_date_filters_reach_the_scan(spark, sf001):
    for df in (quote_jobs.price_history(spark, sf001), quote_jobs.time_slice(spark, sf001)):
        text = plan(df)
        scan = [line for line in text.splitlines() if "FileScan parquet" in line and "daily_quotes" in line]
        assert scan and all("PushedFilters: [IsNotNull(date)" in line for line in scan), text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(trade_jobs.late_trades(spark, sf001))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "batch_id" not in scan and "is_buyer_maker" not in scan and "price" not in scan


@pytest.mark.parametrize(
    "job",
    [trade_jobs.time_bars, trade_jobs.ohlc, trade_jobs.vwap, trade_jobs.rolling_vwap, trade_jobs.recent_trades,
     quote_jobs.price_returns, quote_jobs.resample_last, quote_jobs.interpolate_linear, fx_jobs.cross_rates],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(trade_jobs.recent_trades(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_quote_jobs_shuffle_once(spark, sf001):
    """The latest-download dedup and the per-symbol windows share one partitioning."""
    for job in (quote_jobs.first_observations, quote_jobs.sample_rows, quote_jobs.price_returns, quote_jobs.interpolate_linear):
        text = plan(job(spark, sf001))
        assert text.count("Exchange hashpartitioning") == 1, text


def test_bar_aggregates_combine_map_side(spark, sf001):
    for df in (trade_jobs.time_bars(spark, sf001), trade_jobs.ohlc(spark, sf001), trade_jobs.volume_bars(spark, sf001)):
        text = plan(df)
        assert "SortAggregate" not in text and "partial_min_by" in text, text


@pytest.mark.parametrize("job", [trade_jobs.tick_bars, trade_jobs.volume_bars, trade_jobs.dollar_bars, trade_jobs.cumulative_totals])
def test_no_window_over_whole_pairs_of_trades(spark, sf001, job):
    text = plan(job(spark, sf001))
    trade_windows = [line for line in text.splitlines() if "Window [" in line and ("_in_" in line or "row_number" in line)]
    assert trade_windows, text
    for line in trade_windows:
        assert re.search(r"\], \[symbol#\d+, block#\d+L?\], \[", line), line
