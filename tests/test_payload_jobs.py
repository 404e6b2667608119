"""Payload jobs against their reference SQL."""

import pytest

from tests.compare import compare, duck
from tidemark.plans import payload_jobs as pj
from tidemark.plans import payload_sql as sql

CASES = {
    "crypto_daily": ["symbol", "market", "date"],
    "equity_daily": ["symbol", "date"],
    "intraday_prices": ["symbol", "interval", "time"],
    "exchange_rate_quote": ["payload_id"],
    "quote_fields": ["payload_id", "field"],
    "rejected_payloads": ["payload_id"],
    "quarterly_earnings": ["symbol", "fiscal_date_ending"],
    "ipo_calendar": ["payload_id", "line"],
    "trending_coins": ["payload_id", "position"],
    "spot_prices": ["payload_id", "coin_id", "vs_currency"],
    "coin_list": ["id"],
    "coin_symbol_collisions": ["symbol"],
    "coin_markets": ["payload_id", "id"],
    "top_coins_by_market_cap": ["vs_currency", "rank"],
    "exchange_list": ["id"],
    "defi_summary": ["payload_id"],
    "fx_latest_rates": ["base", "quote"],
    "trades_ingest": ["payload_id", "id"],
    "ohlc_arrays": ["coin_id", "vs_currency", "time"],
    "company_profile": ["symbol", "attribute"],
    "triage_payloads": ["payload_id"],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job = getattr(pj, name)
    statement = getattr(sql, f"{name.upper()}_SQL")
    problems = compare(job(spark, root), duck(root), statement, CASES[name])
    assert not problems, problems
