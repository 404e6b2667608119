"""Reference SQL (DuckDB dialect) stating what the panel and profile jobs return."""

from tidemark.plans.payload_sql import EQUITY_DAILY_SQL, QUARTERLY_EARNINGS_SQL
from tidemark.plans.quote_sql import DAILY_LOG_RETURNS_SQL, PRICE_RETURNS_SQL, QUOTES_SQL

# Every profile is compared with the one before it; spans are cut where a value or key changes.
PROFILE_HISTORY_SQL = """
WITH p AS (SELECT symbol, fetched_at, body,
             row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS n,
             lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS next_at
           FROM (SELECT * FROM payload_log
                 WHERE endpoint = 'company_info' AND symbol IS NOT NULL AND http_status = 200 AND json_valid(body)
                   AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'Information')
                 QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY payload_id DESC) = 1)),
f AS (SELECT symbol, fetched_at, n, next_at, e.key AS attribute,
        CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
             ELSE CAST(e.value AS VARCHAR) END AS value,
        CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(CAST(e.value AS DOUBLE) AS VARCHAR)
             WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
             WHEN e.type <> 'NULL' THEN CAST(e.value AS VARCHAR) END AS same
      FROM p, json_each(p.body) e),
starts AS (SELECT *, NOT coalesce(lag(n) OVER w = n - 1 AND lag(same) OVER w IS NOT DISTINCT FROM same, false) AS new
           FROM f WINDOW w AS (PARTITION BY symbol, attribute ORDER BY n)),
runs AS (SELECT *, sum(new::INT) OVER (PARTITION BY symbol, attribute ORDER BY n) AS run FROM starts)
SELECT symbol, attribute, min(fetched_at) AS valid_from,
  CASE WHEN bool_and(next_at IS NOT NULL) THEN max(next_at) END AS valid_to, first(value ORDER BY n) AS value
FROM runs GROUP BY symbol, attribute, run
"""

POINT_IN_TIME_PANEL_SQL = f"""
WITH panel AS (SELECT q.symbol, last_day(q.date) AS month_end, arg_max(q.close, q.date) FILTER (q.close IS NOT NULL) AS close
               FROM ({QUOTES_SQL}) q GROUP BY 1, 2),
listed AS (SELECT symbol, upper(trim(currency)) AS currency FROM instruments),
cpi AS (SELECT date, value, released_on FROM cpi_releases
        WHERE series_id = 'CPI_US_ALL' AND period_type = 'monthly' AND value IS NOT NULL AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')),
fx AS (SELECT quote, date, published_at, rate FROM fx_releases
       WHERE base = 'EUR' AND rate IS NOT NULL AND CAST(rate AS VARCHAR) NOT IN ('nan', '-nan')),
months AS (SELECT DISTINCT month_end FROM panel),
rates AS (SELECT quote, month_end, arg_max(rate, {{'d': date, 'p': published_at}}) AS rate
          FROM months JOIN fx ON CAST(published_at AS DATE) <= month_end GROUP BY 1, 2),
known AS (SELECT month_end, date, arg_max(value, released_on) AS value FROM months JOIN cpi ON released_on <= month_end GROUP BY 1, 2),
latest AS (SELECT month_end, max(date) AS cpi_month FROM known GROUP BY 1),
inflation AS (SELECT l.month_end, l.cpi_month, k.value AS cpi, k.value / NULLIF(b.value, 0) - 1 AS inflation_rate
              FROM latest l JOIN known k ON k.month_end = l.month_end AND k.date = l.cpi_month
              LEFT JOIN known b ON b.month_end = l.month_end AND b.date = l.cpi_month - INTERVAL 1 MONTH)
SELECT p.symbol, p.month_end, p.close, l.currency, CASE WHEN l.currency = 'EUR' THEN 1.0 ELSE r.rate END AS eur_rate,
  p.close / NULLIF(CASE WHEN l.currency = 'EUR' THEN 1.0 ELSE r.rate END, 0) AS close_eur, i.cpi_month, i.cpi, i.inflation_rate
FROM panel p LEFT JOIN listed l USING (symbol) LEFT JOIN rates r ON r.quote = l.currency AND r.month_end = p.month_end
LEFT JOIN inflation i ON i.month_end = p.month_end
"""

RECONCILE_VENDOR_PRICES_SQL = f"""
SELECT coalesce(q.symbol, p.symbol) AS symbol, coalesce(q.date, p.date) AS date,
  CASE WHEN q.symbol IS NULL THEN 'payloads' WHEN p.symbol IS NULL THEN 'quotes' ELSE 'both' END AS found_in,
  q.close AS quote_close, p.close AS payload_close, (p.close - q.close) / NULLIF(q.close, 0) AS rel_diff
FROM ({QUOTES_SQL}) q FULL JOIN ({EQUITY_DAILY_SQL}) p ON p.symbol = q.symbol AND p.date = q.date
"""

RETURN_OUTLIERS_SQL = f"""
WITH r AS (SELECT symbol, date, r, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM ({DAILY_LOG_RETURNS_SQL}) WHERE r IS NOT NULL)
SELECT a.symbol, a.date, a.r, avg(b.r) AS mean_prev, stddev_samp(b.r) AS sd_prev
FROM r a JOIN r b ON b.symbol = a.symbol AND b.n BETWEEN a.n - 21 AND a.n - 1
GROUP BY a.symbol, a.date, a.r HAVING count(*) = 21 AND abs(a.r - avg(b.r)) > 3 * stddev_samp(b.r)
"""

SECTOR_INDEX_SQL = f"""
WITH d AS (SELECT coalesce(i.sector, 'Unknown') AS sector, r.date, count(*) AS n, avg(r.simple_rtn) AS rtn
           FROM ({PRICE_RETURNS_SQL}) r JOIN instruments i ON i.symbol = r.symbol AND i.asset_class = 'equity'
           WHERE r.simple_rtn IS NOT NULL GROUP BY 1, 2)
SELECT sector, date, n, rtn, product(1 + rtn) OVER (PARTITION BY sector ORDER BY date) AS level FROM d
"""

_EUR_RATE = """CASE WHEN {0} = 'EUR' THEN 1.0 ELSE (
  SELECT NULLIF(arg_max(rate, date), 0) FROM fx WHERE fx.quote = {0} AND fx.date <= j.price_date) END"""

PRICE_EARNINGS_SQL = f"""
WITH e AS (SELECT DISTINCT symbol, period_end, upper(trim(currency)) AS eps_currency,
             CASE WHEN CAST(value AS VARCHAR) NOT IN ('nan', '-nan') THEN value END AS value
           FROM statement_lines WHERE freq = 'quarterly' AND item = 'Diluted EPS'),
s AS (SELECT a.symbol, a.period_end, a.eps_currency,
        CASE WHEN count(b.value) = 3 AND bool_and(b.eps_currency = a.eps_currency) THEN a.value + sum(b.value) END AS eps
      FROM e a LEFT JOIN e b ON b.symbol = a.symbol AND b.period_end IN (last_day(a.period_end - INTERVAL 3 MONTH),
        last_day(a.period_end - INTERVAL 6 MONTH), last_day(a.period_end - INTERVAL 9 MONTH))
      GROUP BY a.symbol, a.period_end, a.eps_currency, a.value),
q AS (SELECT symbol, date, close FROM ({QUOTES_SQL}) WHERE close IS NOT NULL),
fx AS (SELECT quote, date, rate FROM (SELECT * FROM fx_releases WHERE base = 'EUR'
         QUALIFY row_number() OVER (PARTITION BY quote, date ORDER BY published_at DESC) = 1)
       WHERE rate IS NOT NULL AND CAST(rate AS VARCHAR) NOT IN ('nan', '-nan')),
j AS (SELECT s.*, max(q.date) AS price_date, arg_max(q.close, q.date) AS close, any_value(upper(trim(i.currency))) AS listed_in
      FROM s LEFT JOIN q ON q.symbol = s.symbol AND q.date <= s.period_end LEFT JOIN instruments i ON i.symbol = s.symbol
      GROUP BY s.symbol, s.period_end, s.eps_currency, s.eps),
p AS (SELECT *, CASE WHEN listed_in = eps_currency THEN close
        ELSE close / {_EUR_RATE.format('j.listed_in')} * {_EUR_RATE.format('j.eps_currency')} END AS price FROM j)
SELECT symbol, period_end, eps, eps_currency, price_date, close, price, CASE WHEN eps > 0 THEN price / eps END AS pe FROM p
"""

EARNINGS_REACTION_SQL = f"""
WITH c AS MATERIALIZED (SELECT symbol, date, adj_close AS p FROM ({QUOTES_SQL})
           WHERE adj_close > 0 AND CAST(adj_close AS VARCHAR) <> 'nan'),
r AS (SELECT e.symbol, fiscal_date_ending, reported_date, surprise_percentage,
        (SELECT max(date) FROM c WHERE c.symbol = e.symbol AND date < reported_date) AS date_before,
        (SELECT min(date) FROM c WHERE c.symbol = e.symbol AND date > reported_date) AS date_after
      FROM ({QUARTERLY_EARNINGS_SQL}) e WHERE reported_date IS NOT NULL),
m AS (SELECT date_before, date_after, avg(b.p / a.p - 1) AS market
      FROM (SELECT DISTINCT date_before, date_after FROM r) JOIN c a ON a.date = date_before
      JOIN c b ON b.date = date_after AND b.symbol = a.symbol GROUP BY ALL)
SELECT r.symbol, fiscal_date_ending, reported_date, surprise_percentage, r.date_before, r.date_after,
  b.p / a.p - 1 AS reaction, market, b.p / a.p - 1 - market AS excess
FROM r LEFT JOIN m ON m.date_before = r.date_before AND m.date_after = r.date_after
LEFT JOIN c a ON a.symbol = r.symbol AND a.date = r.date_before
LEFT JOIN c b ON b.symbol = r.symbol AND b.date = r.date_after
"""
