"""Reference SQL (DuckDB dialect) stating what the daily-quote jobs return."""

# Latest download per (symbol, date); NaN read as null. NaN is detected from its text form
# because DuckDB may fold isnan() to false from Parquet column statistics.
QUOTES_SQL = """
SELECT symbol, date,
  CASE WHEN CAST(open AS VARCHAR) NOT IN ('nan', '-nan') THEN open END AS open,
  CASE WHEN CAST(high AS VARCHAR) NOT IN ('nan', '-nan') THEN high END AS high,
  CASE WHEN CAST(low AS VARCHAR) NOT IN ('nan', '-nan') THEN low END AS low,
  CASE WHEN CAST(close AS VARCHAR) NOT IN ('nan', '-nan') THEN close END AS close,
  CASE WHEN CAST(adj_close AS VARCHAR) NOT IN ('nan', '-nan') THEN adj_close END AS adj_close,
  volume, fetched_at
FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
"""

INGEST_DAILY_QUOTES_SQL = QUOTES_SQL

UPSERT_DAILY_QUOTES_SQL = QUOTES_SQL

_COLS = "symbol, date, open, high, low, close, adj_close, volume"

PRICE_HISTORY_SQL = f"""
SELECT {_COLS} FROM ({QUOTES_SQL}) WHERE date >= DATE '2010-01-01' AND date < DATE '2023-10-01'
"""

TIME_SLICE_SQL = f"SELECT {_COLS} FROM ({QUOTES_SQL}) WHERE date <= DATE '2017-01-01'"

FIRST_OBSERVATIONS_SQL = f"""
SELECT {_COLS} FROM ({QUOTES_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) <= 5
"""

OBSERVATION_COUNTS_SQL = f"""
SELECT symbol, count(*)::BIGINT AS n_obs, count(close)::BIGINT AS n_close,
       min(date) AS first_date, max(date) AS last_date
FROM ({QUOTES_SQL}) GROUP BY symbol
"""

ADJUSTED_PRICES_SQL = f"""
WITH q AS (SELECT *, adj_close / NULLIF(close, 0) AS factor FROM ({QUOTES_SQL}))
SELECT symbol, date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume, factor FROM q
"""

PRICE_RETURNS_SQL = f"""
WITH q AS (SELECT symbol, date, adj_close,
             last_value(adj_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
             lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS p_prev
           FROM ({QUOTES_SQL}))
SELECT symbol, date, adj_close,
  f / NULLIF(lag(f) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS simple_rtn,
  CASE WHEN adj_close / NULLIF(p_prev, 0) > 0 THEN ln(adj_close / NULLIF(p_prev, 0)) END AS log_rtn
FROM q
"""

DAILY_LOG_RETURNS_SQL = f"""
SELECT symbol, date,
  CASE WHEN adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) > 0
       THEN ln(adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0)) END AS r
FROM ({QUOTES_SQL})
"""

REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, last_day(date) AS month_end, sqrt(sum(r * r)) AS rv, count(*)::BIGINT AS n_returns
FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL GROUP BY 1, 2
"""

ANNUALIZED_VOLATILITY_SQL = f"""
SELECT symbol, last_day(date) AS month_end, sqrt(sum(r * r)) * sqrt(12) AS rv
FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL GROUP BY 1, 2
"""

_MONTHS = f"""
SELECT symbol, last_day(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
       INTERVAL 1 MONTH)))::DATE AS month_end
FROM ({QUOTES_SQL}) GROUP BY symbol
"""

RESAMPLE_LAST_SQL = f"""
WITH m AS (
  SELECT symbol, last_day(date) AS month_end,
    arg_max(open, date) FILTER (WHERE open IS NOT NULL) AS open,
    arg_max(high, date) FILTER (WHERE high IS NOT NULL) AS high,
    arg_max(low, date) FILTER (WHERE low IS NOT NULL) AS low,
    arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    arg_max(volume, date) FILTER (WHERE volume IS NOT NULL) AS volume
  FROM ({QUOTES_SQL}) GROUP BY 1, 2)
SELECT c.symbol, c.month_end, open, high, low, close, adj_close, volume
FROM ({_MONTHS}) c LEFT JOIN m USING (symbol, month_end)
"""

COMPLETE_CALENDAR_SQL = f"""
WITH m AS (SELECT symbol, last_day(date) AS month_end, count(*) AS n FROM ({QUOTES_SQL}) GROUP BY 1, 2)
SELECT c.symbol, c.month_end, coalesce(n, 0)::BIGINT AS n_quotes
FROM ({_MONTHS}) c LEFT JOIN m USING (symbol, month_end)
"""

FORWARD_FILL_SQL = f"""
SELECT symbol, date, close,
  last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ffill
FROM ({QUOTES_SQL})
"""

BACKWARD_FILL_SQL = f"""
SELECT symbol, date, close,
  first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS close_bfill
FROM ({QUOTES_SQL})
"""

INTERPOLATE_LINEAR_SQL = f"""
WITH n AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i
           FROM ({QUOTES_SQL})),
q AS (
  SELECT symbol, date, close, i,
    last_value(CASE WHEN close IS NOT NULL THEN i END IGNORE NULLS) OVER past AS i0,
    last_value(close IGNORE NULLS) OVER past AS v0,
    first_value(CASE WHEN close IS NOT NULL THEN i END IGNORE NULLS) OVER fut AS i1,
    first_value(close IGNORE NULLS) OVER fut AS v1
  FROM n
  WINDOW past AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fut AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT symbol, date, close,
  CASE WHEN close IS NOT NULL THEN close WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (i - i0)::DOUBLE / (i1 - i0)::DOUBLE END AS close_interp
FROM q
"""

QUOTE_GAPS_SQL = """
WITH span AS (SELECT symbol, min(date) AS f, max(date) AS l FROM daily_quotes GROUP BY symbol),
days AS (SELECT DISTINCT date FROM daily_quotes)
SELECT s.symbol, d.date FROM span s JOIN days d ON d.date > s.f AND d.date < s.l
WHERE NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.symbol = s.symbol AND q.date = d.date)
"""

OHLC_VIOLATIONS_SQL = f"""
WITH q AS ({QUOTES_SQL})
SELECT symbol, date, 'high_below_low' AS rule FROM q WHERE high < low
UNION ALL SELECT symbol, date, 'open_outside' FROM q WHERE open < low OR open > high
UNION ALL SELECT symbol, date, 'close_outside' FROM q WHERE close < low OR close > high
UNION ALL SELECT symbol, date, 'non_positive_price' FROM q
  WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
UNION ALL SELECT symbol, date, 'negative_volume' FROM q WHERE volume < 0
UNION ALL SELECT symbol, date, 'missing_close' FROM q WHERE close IS NULL
"""

LOOKUP_ROWS_SQL = f"""
SELECT {_COLS} FROM ({QUOTES_SQL}) q
WHERE (symbol, date) IN (SELECT (symbol, date) FROM corp_actions WHERE dividends > 0)
"""

AGGREGATE_BY_PERIOD_SQL = f"""
SELECT symbol, last_day(date) AS month_end, sqrt(sum(r * r)) AS realized_vol, avg(r) AS mean_return,
       count(r)::BIGINT AS n_returns
FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL GROUP BY 1, 2
"""

RETURN_CORRELATION_SQL = f"""
WITH r AS (SELECT symbol, date, r FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::BIGINT AS n,
  CASE WHEN var_pop(a.r) > 0 AND var_pop(b.r) > 0 THEN corr(a.r, b.r) END AS corr
FROM r a JOIN r b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 20
"""

SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH q AS ({QUOTES_SQL}),
s AS (SELECT DISTINCT symbol, date, stock_splits FROM corp_actions WHERE stock_splits > 0),
f AS (SELECT q.symbol, q.date, any_value(q.open) AS open, any_value(q.high) AS high, any_value(q.low) AS low,
        any_value(q.close) AS close, any_value(q.volume) AS volume, coalesce(exp(sum(ln(s.stock_splits))), 1.0) AS split_factor
      FROM q LEFT JOIN s ON s.symbol = q.symbol AND s.date > q.date GROUP BY q.symbol, q.date)
SELECT symbol, date, open / split_factor AS open, high / split_factor AS high, low / split_factor AS low,
  close / split_factor AS close, volume * split_factor AS volume, split_factor FROM f
"""

TOTAL_RETURNS_SQL = f"""
WITH q AS (SELECT symbol, date, close FROM ({QUOTES_SQL})),
d AS (SELECT symbol, date, any_value(dividends) AS dividend FROM corp_actions WHERE dividends <> 0 GROUP BY 1, 2),
j AS (SELECT q.symbol, q.date, q.close, coalesce(d.dividend, 0.0) AS dividend,
        lag(q.close) OVER (PARTITION BY q.symbol ORDER BY q.date) AS prev
      FROM q LEFT JOIN d USING (symbol, date))
SELECT symbol, date, close, dividend, close / NULLIF(prev, 0) - 1 AS price_rtn,
  (close + dividend) / NULLIF(prev, 0) - 1 AS total_rtn FROM j
"""

EWMA_VOLATILITY_SQL = f"""
WITH RECURSIVE r AS (
  SELECT symbol, date, r, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k
  FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL),
v AS (
  SELECT symbol, date, r, k, r * r AS var FROM r WHERE k = 1
  UNION ALL
  SELECT r.symbol, r.date, r.r, r.k, 0.94 * v.var + 0.06 * r.r * r.r
  FROM v JOIN r ON r.symbol = v.symbol AND r.k = v.k + 1)
SELECT symbol, date, r, sqrt(var) AS sigma FROM v
"""


def _half_even(column: str) -> str:
    # Digits are taken from the shortest decimal text, as a double itself is hardly ever exactly halfway.
    exact = f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(30,12))"
    return f"CAST(round_even({exact}, 3) AS DOUBLE) AS {column}"


ROUNDED_QUOTES_SQL = f"""
SELECT symbol, date, {', '.join(_half_even(c) for c in ['open', 'high', 'low', 'close', 'adj_close'])}, volume FROM ({QUOTES_SQL})
"""
