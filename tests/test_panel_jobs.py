"""Panel, profile and vendor jobs: against reference SQL, and on small tables built by hand.

All payloads, prices and rates in the hand-built tables are made up for these tests.
"""

import datetime as dt
import json

import pytest

from tests.compare import compare, duck
from tidemark.plans import panel_jobs, panel_sql, payload_jobs, payload_sql, profile_jobs, quote_jobs, quote_sql
from tidemark.sources import tables

CASES = {
    "profile_history": (profile_jobs.profile_history, panel_sql.PROFILE_HISTORY_SQL, ["symbol", "attribute", "valid_from"]),
    "point_in_time_panel": (panel_jobs.point_in_time_panel, panel_sql.POINT_IN_TIME_PANEL_SQL, ["symbol", "month_end"]),
    "reconcile_vendor_prices": (panel_jobs.reconcile_vendor_prices, panel_sql.RECONCILE_VENDOR_PRICES_SQL, ["symbol", "date"]),
    "return_outliers": (panel_jobs.return_outliers, panel_sql.RETURN_OUTLIERS_SQL, ["symbol", "date"]),
    "sector_index": (panel_jobs.sector_index, panel_sql.SECTOR_INDEX_SQL, ["sector", "date"]),
    "payload_metadata": (payload_jobs.payload_metadata, payload_sql.PAYLOAD_METADATA_SQL, ["payload_id"]),
    "quote_currency_counts": (payload_jobs.quote_currency_counts, payload_sql.QUOTE_CURRENCY_COUNTS_SQL, ["base"]),
    "refetch_requests": (payload_jobs.refetch_requests, payload_sql.REFETCH_REQUESTS_SQL, ["source", "endpoint", "params"]),
    "price_earnings": (panel_jobs.price_earnings, panel_sql.PRICE_EARNINGS_SQL, ["symbol", "period_end"]),
    "earnings_reaction": (panel_jobs.earnings_reaction, panel_sql.EARNINGS_REACTION_SQL, ["symbol", "fiscal_date_ending"]),
    "rounded_quotes": (quote_jobs.rounded_quotes, quote_sql.ROUNDED_QUOTES_SQL, ["symbol", "date"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, statement, key = CASES[name]
    problems = compare(job(spark, root), duck(root), statement, key)
    assert not problems, problems


def landed(spark, folder, **rows) -> str:
    """Write tables whose rows list the first columns; the others are null."""
    for name, found in rows.items():
        schema = tables.SCHEMAS[name]
        full = [(*row, *[None] * (len(schema) - len(row))) for row in found]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day)


def profile(payload_id: int, day: int, body: dict, symbol: str = "AAA") -> tuple:
    return (payload_id, "vendor", "company_info", symbol, "{}", at(day), 200, json.dumps(body))


PROFILES = [
    profile(1, 1, {"staff": 1, "name": "x"}),
    profile(2, 2, {"staff": 1.0, "name": None}),
    profile(4, 3, {"name": None}),
    profile(3, 3, {"staff": 9, "name": "lower id of the same moment"}),
    profile(5, 4, {"staff": 1, "name": None}),
    profile(6, 4, {"staff": 7}, "BBB"),
]


def test_profile_values_hold_until_they_change(spark, tmp_path):
    root = landed(spark, tmp_path, payload_log=PROFILES)
    rows = {tuple(r) for r in profile_jobs.profile_history(spark, root).collect()}
    assert rows == {
        ("AAA", "staff", at(1), at(3), "1"),
        ("AAA", "staff", at(4), None, "1"),
        ("AAA", "name", at(1), at(2), "x"),
        ("AAA", "name", at(2), None, None),
        ("BBB", "staff", at(4), None, "7"),
    }


def test_late_profiles_split_spans_and_reruns_change_nothing(spark, tmp_path):
    late = [profile(7, 2, {"staff": 1, "name": "y"}), profile(8, 9, {"staff": 7}, "BBB")]
    before = spark.createDataFrame(PROFILES, tables.PAYLOAD_LOG)
    arrived = spark.createDataFrame(late, tables.PAYLOAD_LOG)
    log, table = before.union(arrived), f"{tmp_path}/history"
    profile_jobs.write_history(profile_jobs.profile_intervals(before), table)

    def files():
        return {(p.relative_to(tmp_path), p.stat().st_mtime_ns) for p in tmp_path.glob("history/slice=*/*.parquet")}

    first = files()
    profile_jobs.update_profile_history(spark, log, arrived, table, f"{tmp_path}/staging-1")
    second = files()
    stored = {tuple(r) for r in profile_jobs.read_history(spark, table).drop("slice").collect()}
    assert stored == {tuple(r) for r in profile_jobs.profile_intervals(log).collect()}
    assert ("AAA", "name", at(2), at(3), "y") in stored and len(first & second) == 1  # nothing new about BBB
    profile_jobs.update_profile_history(spark, log, arrived, table, f"{tmp_path}/staging-2")
    assert files() == second


def test_later_revisions_stay_hidden(spark, tmp_path):
    quote = ("AAA", dt.date(2024, 3, 28), 1.0, 1.0, 1.0, 10.0, 10.0, 1, at(1))
    may = ("AAA", dt.date(2024, 5, 2), 1.0, 1.0, 1.0, 20.0, 20.0, 1, at(1))
    day, nan = dt.date(2024, 3, 27), float("nan")
    rates = [
        ("EUR", "USD", day, 2.0, dt.datetime(2024, 3, 31, 23)),
        ("EUR", "USD", day, 4.0, dt.datetime(2024, 4, 1)),
        ("EUR", "USD", dt.date(2024, 3, 28), nan, dt.datetime(2024, 3, 28)),
    ]
    cpi = [
        ("CPI_US_ALL", 2024, "M01", "monthly", dt.date(2024, 1, 1), 100.0, dt.date(2024, 2, 10)),
        ("CPI_US_ALL", 2024, "M02", "monthly", dt.date(2024, 2, 1), 110.0, dt.date(2024, 3, 31)),
        ("CPI_US_ALL", 2024, "M01", "monthly", dt.date(2024, 1, 1), 88.0, dt.date(2024, 4, 1)),
    ]
    listed = [("AAA", "n", "equity", " usd ", "x", day, None)]
    root = landed(spark, tmp_path, daily_quotes=[quote, may], fx_releases=rates, cpi_releases=cpi, instruments=listed)
    march, later = sorted(panel_jobs.point_in_time_panel(spark, root).collect(), key=lambda r: r.month_end)
    assert tuple(march)[:8] == ("AAA", dt.date(2024, 3, 31), 10.0, "USD", 2.0, 5.0, dt.date(2024, 2, 1), 110.0)
    assert march.inflation_rate == pytest.approx(0.1)
    assert (later.close_eur, later.inflation_rate) == (5.0, pytest.approx(0.25))


def test_only_the_jump_is_an_outlier(spark, tmp_path):
    prices = [100.0 + k % 2 for k in range(22)] + [150.0, None, 151.0, 150.0, 151.0]
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(k), 1.0, 1.0, 1.0, p, p, 1, at(1)) for k, p in enumerate(prices)]
    out = panel_jobs.return_outliers(spark, landed(spark, tmp_path, daily_quotes=rows)).collect()
    assert [r.date for r in out] == [dt.date(2024, 1, 23)]


def test_sector_levels_compound(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    prices = {"AAA": [1.0, 2.0, None], "BBB": [4.0, 4.0, 2.0], "CCC": [1.0, 1.0, 3.0]}
    rows = [(s, d, 1.0, 1.0, 1.0, p, p, 1, at(1)) for s, found in prices.items() for d, p in zip(days, found)]
    listed = [(s, "n", kind, "EUR", "x", days[0], sector) for s, kind, sector in [("AAA", "equity", "S"), ("BBB", "equity", "S"), ("CCC", "equity", None)]]
    out = panel_jobs.sector_index(spark, landed(spark, tmp_path, daily_quotes=rows, instruments=listed)).orderBy("sector", "date").collect()
    assert [tuple(r) for r in out] == [
        ("S", days[1], 2, 0.5, 1.5), ("S", days[2], 2, -0.25, 1.125), ("Unknown", days[1], 1, 0.0, 1.0), ("Unknown", days[2], 1, 2.0, 3.0),
    ]


def test_text_behind_a_closing_bracket_makes_a_body_malformed(spark, tmp_path):
    body = '{"Meta Data": {"2. Symbol": "AAA", "7. Time Zone": "UTC"}}'
    rows = [(i, "v", "TIME_SERIES_DAILY", "AAA", f"{i}", at(1), 200, b) for i, b in enumerate([body, body + "] junk", body + "]", body + ", 1"])]
    root = landed(spark, tmp_path, payload_log=rows)
    assert [(r.payload_id, r.symbol, r.time_zone, r.market) for r in payload_jobs.payload_metadata(spark, root).collect()] == [(0, "AAA", "UTC", None)]
    assert {r.payload_id: r.outcome for r in payload_jobs.triage_payloads(spark, root).collect()} == {0: "data", 1: "malformed", 2: "malformed", 3: "malformed"}


@pytest.mark.parametrize("price,shown", [(12.3445, 12.344), (12.3455, 12.346), (None, None)])
def test_halves_are_rounded_to_the_even_digit(spark, tmp_path, price, shown):
    root = landed(spark, tmp_path, daily_quotes=[("AAA", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, price, 1.0, 1, at(1))])
    assert quote_jobs.rounded_quotes(spark, root).first().close == shown


def test_only_requests_without_any_data_are_sent_again(spark, tmp_path):
    bodies = [("a", 1, 200, "{}"), ("a", 2, 500, ""), ("b", 1, 200, '{"Information": "limit"}'), ("b", 3, 200, "{"), ("b", 2, 500, "")]
    rows = [(i, "v", "coins/list", None, params, at(day), status, body) for i, (params, day, status, body) in enumerate(bodies)]
    out = payload_jobs.refetch_requests(spark, landed(spark, tmp_path, payload_log=rows)).collect()
    assert [tuple(r) for r in out] == [("v", "coins/list", "b", 3, at(3), "malformed")]


def test_price_earnings_need_four_quarters_and_convert_prices(spark, tmp_path):
    ends = [dt.date(2023, 6, 30), dt.date(2023, 9, 30), dt.date(2023, 12, 31), dt.date(2024, 3, 31), dt.date(2024, 6, 30)]
    lines = [("AAA", "quarterly", day, "Diluted EPS", value, "USD") for day, value in zip(ends, [1.0, 2.0, 3.0, 4.0, None])]
    day = dt.date(2024, 3, 28)
    root = landed(
        spark, tmp_path, statement_lines=lines + lines[:1], daily_quotes=[("AAA", day, 1.0, 1.0, 1.0, 50.0, 50.0, 1, at(1))],
        instruments=[("AAA", "n", "equity", "eur", "x", day, None)], fx_releases=[("EUR", "USD", dt.date(2024, 3, 1), 2.0, at(1))],
    )
    out = {r.period_end: tuple(r)[2:] for r in panel_jobs.price_earnings(spark, root).collect()}
    assert out[ends[3]] == (10.0, "USD", day, 50.0, 100.0, 10.0)
    assert out[ends[4]] == (None, "USD", day, 50.0, 100.0, None) and out[ends[0]] == (None, "USD", None, None, None, None)


def test_reaction_skips_the_day_of_the_report(spark, tmp_path):
    prices = {"AAA": [10.0, 99.0, 15.0], "BBB": [4.0, 4.0, 4.0], "CCC": [1.0, 1.0, float("nan")]}
    rows = [(s, dt.date(2024, 5, d), 1.0, 1.0, 1.0, p, p, 1, at(1)) for s, found in prices.items() for d, p in zip((1, 2, 3), found)]
    reports = [{"fiscalDateEnding": "2024-03-31", "reportedDate": "2024-05-02", "surprisePercentage": "7"}, {"fiscalDateEnding": "2024-06-30", "reportedDate": "2024-05-03"}]
    bodies = [json.dumps({"symbol": s, "quarterlyEarnings": reports}) for s in ("AAA", "ZZZ")]
    log = [(i, "v", "EARNINGS", None, f"{i}", at(1), 200, body) for i, body in enumerate(bodies)]
    out = panel_jobs.earnings_reaction(spark, landed(spark, tmp_path, daily_quotes=rows, payload_log=log))
    first, last, unknown, _ = [tuple(r)[3:] for r in out.orderBy("symbol", "fiscal_date_ending").collect()]
    assert first == (7.0, dt.date(2024, 5, 1), dt.date(2024, 5, 3), 0.5, 0.25, 0.25)
    assert last == (None, dt.date(2024, 5, 2), None, None, None, None) and unknown == (7.0, None, None, None, None, None)
