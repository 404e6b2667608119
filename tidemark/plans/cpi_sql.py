"""Reference SQL (DuckDB dialect) stating what the CPI jobs return."""

from tidemark.plans.quote_sql import QUOTES_SQL

# Monthly CPI per series and month end, latest release winning.
CPI_SQL = """
SELECT series_id, last_day(date) AS month_end, value AS cpi, released_on
FROM cpi_releases WHERE period_type = 'monthly'
QUALIFY row_number() OVER (PARTITION BY series_id, last_day(date) ORDER BY released_on DESC) = 1
"""

INGEST_CPI_SQL = CPI_SQL

CPI_MONTHLY_SQL = """
SELECT last_day(date) AS month_end, value AS cpi
FROM cpi_releases WHERE period_type = 'monthly' AND series_id = 'CPI_US_ALL' AND year > 2009 AND year < 2022
QUALIFY row_number() OVER (PARTITION BY last_day(date) ORDER BY released_on DESC) = 1
"""

INFLATION_RATE_SQL = f"""
WITH c AS (SELECT series_id, month_end, cpi,
  last_value(cpi IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month_end
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM ({CPI_SQL}))
SELECT series_id, month_end, cpi,
  f / NULLIF(lag(f) OVER (PARTITION BY series_id ORDER BY month_end), 0) - 1 AS inflation_rate
FROM c
"""

MASK_VALUES_SQL = f"""
SELECT series_id, month_end, cpi, CASE WHEN month(month_end) <> 1 THEN cpi END AS cpi_missing
FROM ({CPI_SQL})
"""

_FILLS = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month_end) - 1 AS i FROM m),
q AS (
  SELECT *,
    last_value(CASE WHEN cpi_missing IS NOT NULL THEN i END IGNORE NULLS) OVER past AS i0,
    last_value(cpi_missing IGNORE NULLS) OVER past AS v0,
    first_value(CASE WHEN cpi_missing IS NOT NULL THEN i END IGNORE NULLS) OVER fut AS i1,
    first_value(cpi_missing IGNORE NULLS) OVER fut AS v1
  FROM n
  WINDOW past AS (PARTITION BY series_id ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fut AS (PARTITION BY series_id ORDER BY month_end ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (
  SELECT series_id, month_end, cpi, cpi_missing, v1 AS method_bfill, v0 AS method_ffill,
    CASE WHEN cpi_missing IS NOT NULL THEN cpi_missing WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
         ELSE v0 + (v1 - v0) * (i - i0)::DOUBLE / (i1 - i0)::DOUBLE END AS method_interpolate
  FROM q)
"""

IMPUTATION_ERROR_SQL = f"""
WITH m AS ({MASK_VALUES_SQL}), {_FILLS.strip()[5:]}
SELECT series_id, method, count(err)::BIGINT AS n, avg(err) AS mae FROM (
  SELECT series_id, 'bfill' AS method, abs(method_bfill - cpi) AS err FROM f WHERE month(month_end) = 1
  UNION ALL SELECT series_id, 'ffill', abs(method_ffill - cpi) FROM f WHERE month(month_end) = 1
  UNION ALL SELECT series_id, 'interpolate', abs(method_interpolate - cpi) FROM f WHERE month(month_end) = 1)
GROUP BY 1, 2
"""

_MONTHLY_PRICES = f"""
WITH q AS ({QUOTES_SQL}),
months AS (
  SELECT symbol, last_day(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
         INTERVAL 1 MONTH)))::DATE AS month_end FROM q GROUP BY symbol),
m AS (SELECT symbol, last_day(date) AS month_end,
        arg_max(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS adj_close FROM q GROUP BY 1, 2)
SELECT months.symbol, months.month_end, m.adj_close FROM months LEFT JOIN m USING (symbol, month_end)
"""

JOIN_CPI_SQL = f"""
SELECT p.symbol, p.month_end, p.adj_close, c.cpi
FROM ({_MONTHLY_PRICES}) p
LEFT JOIN (SELECT month_end, cpi FROM ({CPI_SQL}) WHERE series_id = 'CPI_US_ALL') c USING (month_end)
"""

REAL_RETURNS_SQL = f"""
WITH j AS ({JOIN_CPI_SQL}),
f AS (SELECT *,
  last_value(adj_close IGNORE NULLS) OVER past AS fp,
  last_value(cpi IGNORE NULLS) OVER past AS fc
  FROM j WINDOW past AS (PARTITION BY symbol ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT symbol, month_end, adj_close, cpi,
  fp / NULLIF(lag(fp) OVER w, 0) - 1 AS simple_rtn,
  fc / NULLIF(lag(fc) OVER w, 0) - 1 AS inflation_rate
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY month_end))
SELECT *, (1 + simple_rtn) / NULLIF(1 + inflation_rate, 0) - 1 AS real_rtn FROM r
"""
