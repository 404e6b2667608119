"""Reference SQL (DuckDB dialect) stating what the exchange-rate jobs return."""

from tidemark.plans.quote_sql import QUOTES_SQL

# One rate per (base, quote, date), latest publication winning.
RATES_SQL = """
SELECT base, quote, date, rate FROM fx_releases
QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY published_at DESC) = 1
"""

INGEST_FX_HISTORY_SQL = RATES_SQL

FX_HISTORY_SQL = f"SELECT * FROM ({RATES_SQL}) WHERE base = 'USD' AND quote = 'EUR'"

SIMPLE_RETURNS_SQL = f"""
WITH r AS (SELECT *, last_value(rate IGNORE NULLS) OVER (PARTITION BY base, quote ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM ({RATES_SQL}))
SELECT base, quote, date, rate,
  f / NULLIF(lag(f) OVER (PARTITION BY base, quote ORDER BY date), 0) - 1 AS simple_rtn FROM r
"""

LOG_RETURNS_SQL = f"""
WITH r AS (SELECT *, rate / NULLIF(lag(rate) OVER (PARTITION BY base, quote ORDER BY date), 0) AS x FROM ({RATES_SQL}))
SELECT base, quote, date, rate, CASE WHEN x > 0 THEN ln(x) END AS log_rtn FROM r
"""

CROSS_RATES_SQL = f"""
WITH e AS (SELECT quote, date, rate FROM ({RATES_SQL}) WHERE base = 'EUR' AND rate IS NOT NULL)
SELECT a.quote AS base, b.quote AS quote, a.date, b.rate / a.rate AS rate
FROM e a JOIN e b ON a.date = b.date AND a.quote <> b.quote
"""

ATTACH_FX_RATE_SQL = f"""
WITH q AS (SELECT symbol, date FROM ({QUOTES_SQL})),
r AS (SELECT date, rate FROM ({RATES_SQL}) WHERE base = 'USD' AND quote = 'EUR' AND rate IS NOT NULL)
SELECT q.symbol, q.date, r.rate, r.date AS rate_date
FROM q ASOF LEFT JOIN r ON q.date >= r.date
"""

CONVERT_CURRENCY_SQL = f"""
WITH q AS (SELECT * FROM ({QUOTES_SQL}) WHERE symbol IN
           (SELECT symbol FROM instruments WHERE upper(trim(currency)) = 'USD')),
r AS (SELECT date, rate AS usd_eur FROM ({RATES_SQL}) WHERE base = 'USD' AND quote = 'EUR')
SELECT symbol, date, open, high, low, usd_eur,
  open * usd_eur AS open_eur, high * usd_eur AS high_eur, low * usd_eur AS low_eur
FROM q LEFT JOIN r USING (date)
"""

CONVERT_BY_LISTING_CURRENCY_SQL = f"""
WITH q AS (SELECT q.symbol, q.date, upper(trim(i.currency)) AS currency, q.close
           FROM ({QUOTES_SQL}) q JOIN instruments i USING (symbol) WHERE i.asset_class = 'equity'),
r AS (SELECT quote AS currency, date, rate FROM ({RATES_SQL}) WHERE base = 'EUR'),
j AS (SELECT q.*, CASE WHEN q.currency = 'EUR' THEN 1.0 ELSE r.rate END AS eur_rate
      FROM q LEFT JOIN r USING (currency, date))
SELECT symbol, date, currency, close, eur_rate, close / NULLIF(eur_rate, 0) AS close_eur FROM j
"""
