"""Payload jobs on small payload logs built by the tests (bodies are made up for the tests)."""

import datetime as dt

from tidemark.plans import payload_jobs as pj

SCHEMA = "payload_id bigint, source string, endpoint string, symbol string, params string, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2024, 6, 3, 12, 0, 0)


def _landed(spark, tmp_path, rows):
    data = [(pid, "vendor_x", ep, sym, params, T0 + dt.timedelta(minutes=pid), status, body) for pid, ep, sym, params, status, body in rows]
    root = tmp_path / "landed"
    spark.createDataFrame(data, SCHEMA).write.parquet(str(root / "payload_log.parquet"))
    return str(root)


def test_triage_outcomes(spark, tmp_path):
    csv_ok = "symbol,name,ipoDate,priceRangeLow,priceRangeHigh,currency,exchange\r\nA,\"B, C\",2024-07-01,1,2,USD,X\r\n"
    csv_open = "symbol,name,ipoDate,priceRangeLow,priceRangeHigh,currency,exchange\r\nA,\"B,2024-07-01,1,2,USD,X\r\n"
    rows = [
        (1, "EARNINGS", "A", '{"s":"A"}', 500, ""),
        (2, "EARNINGS", "A", '{"s":"A"}', 200, "   "),
        (3, "EARNINGS", "A", '{"s":"A"}', 200, '{"symbol": "A", "quarterlyEarn'),
        (4, "EARNINGS", "B", '{"s":"B"}', 200, '{"Information": "rate limit"}'),
        (5, "EARNINGS", "B", '{"s":"B"}', 200, '{"Information": "rate limit"}'),
        (6, "EARNINGS", "C", '{"s":"C"}', 200, '{"symbol": "C", "quarterlyEarnings": []}'),
        (7, "EARNINGS", "C", '{"s":"C"}', 200, '{"symbol": "C", "quarterlyEarnings": []}'),
        (8, "EARNINGS", "C", '{"s":"D"}', 200, '{"symbol": "C", "quarterlyEarnings": []}'),
        (9, "IPO_CALENDAR", None, "{}", 200, csv_ok),
        (10, "IPO_CALENDAR", None, "{}", 200, csv_open),
        (11, "coins/list", None, "{}", 200, "[1, 2] trailing"),
    ]
    got = {r.payload_id: r.outcome for r in pj.triage_payloads(spark, _landed(spark, tmp_path, rows)).collect()}
    assert got == {
        1: "empty", 2: "empty", 3: "malformed", 4: "refusal", 5: "refusal", 6: "data", 7: "repeat",
        8: "data", 9: "data", 10: "malformed", 11: "malformed",
    }


def test_quarterly_earnings_text_numbers_and_latest_payload(spark, tmp_path):
    old = '{"symbol": "A", "quarterlyEarnings": [{"fiscalDateEnding": "2024-03-31", "reportedDate": "2024-05-01", "reportedEPS": "1.5", "estimatedEPS": "None", "surprise": "n/a", "extra": "x"}]}'
    new = '{"symbol": "A", "quarterlyEarnings": [{"fiscalDateEnding": "2024-03-31", "reportedEPS": "2.5", "estimatedEPS": "2", "surprisePercentage": "-3.25"}, {"fiscalDateEnding": "2023-12-31", "reportedEPS": null}]}'
    root = _landed(spark, tmp_path, [(1, "EARNINGS", "A", "{}", 200, old), (2, "EARNINGS", "A", "{}", 200, new), (3, "EARNINGS", "A", "{}", 200, new[:40])])
    got = {r.fiscal_date_ending: r for r in pj.quarterly_earnings(spark, root).collect()}
    q1 = got[dt.date(2024, 3, 31)]
    assert (q1.reported_eps, q1.estimated_eps, q1.surprise, q1.surprise_percentage, q1.reported_date) == (2.5, 2.0, None, -3.25, None)
    q4 = got[dt.date(2023, 12, 31)]
    assert q4.reported_eps is None and len(got) == 2
    only_old = pj.quarterly_earnings(spark, _landed(spark, tmp_path / "o", [(1, "EARNINGS", "A", "{}", 200, old)])).first()
    assert (only_old.reported_eps, only_old.estimated_eps, only_old.surprise) == (1.5, None, None)


def test_company_profile_values(spark, tmp_path):
    body = '{"symbol": "A", "name": "Acme \\"Co\\"", "employees": 12, "ratio": 1.5e2, "tags": ["x", "y"], "meta": {"b": 1, "a": [true]}, "sector": null, "listed": false}'
    rows = [
        (1, "company_info", "A", "{}", 200, '{"symbol": "A", "name": "Old"}'),
        (2, "company_info", "A", "{}", 200, body),
        (3, "company_info", "A", "{}", 200, '{"Information": "limit"}'),
        (4, "company_info", "B", "{}", 200, '{"symbol": "B", "name": "Be'),
    ]
    got = {(r.symbol, r.attribute): r.value for r in pj.company_profile(spark, _landed(spark, tmp_path, rows)).collect()}
    assert got[("A", "name")] == 'Acme "Co"'
    assert got[("A", "employees")] == "12" and float(got[("A", "ratio")]) == 150.0
    assert got[("A", "tags")] == '["x","y"]' and got[("A", "meta")] == '{"b":1,"a":[true]}'
    assert got[("A", "sector")] is None and got[("A", "listed")] == "false"
    assert {s for s, _ in got} == {"A"}


def test_spot_prices_optional_fields(spark, tmp_path):
    params = '{"vs_currencies": "usd,eur"}'
    body = '{"c1": {"usd": 2.5, "usd_market_cap": 10, "last_updated_at": 1717416000}, "c2": {"eur": 1.0, "eur_24h_change": null}}'
    got = {(r.coin_id, r.vs_currency): r for r in pj.spot_prices(spark, _landed(spark, tmp_path, [(1, "simple/price", None, params, 200, body)])).collect()}
    assert set(got) == {("c1", "usd"), ("c2", "eur")}
    c1 = got[("c1", "usd")]
    assert (c1.price, c1.market_cap, c1.vol_24h, c1.last_updated_at) == (2.5, 10.0, None, dt.datetime(2024, 6, 3, 12, 0, 0))
    assert got[("c2", "eur")].change_24h is None

