"""Reference SQL (DuckDB dialect) stating what the trade jobs return.

Each statement reads the landed tables as views named after them. Tests run these beside the
Spark jobs and compare the results.
"""

# Clean trades: one row per (symbol, id), defined by its earliest-received copy; numeric text
# trimmed and read as decimal(20,8); a trade counts only when price, qty and quote_qty are all
# plain decimal text.
CLEAN_TRADES_SQL = r"""
SELECT symbol, id, arg_min(time, received_at) AS time_ms, epoch_ms(arg_min(time, received_at)) AS time,
       arg_min(price, received_at) AS price, arg_min(qty, received_at) AS qty,
       arg_min(quote_qty, received_at) AS quote_qty, min(received_at) AS first_received_at
FROM (
  SELECT symbol, id, time, received_at,
    CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(20,8)) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(qty, '^\s+|\s+$', '', 'g'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(qty, '^\s+|\s+$', '', 'g') AS DECIMAL(20,8)) END AS qty,
    CASE WHEN regexp_full_match(regexp_replace(quote_qty, '^\s+|\s+$', '', 'g'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(quote_qty, '^\s+|\s+$', '', 'g') AS DECIMAL(20,8)) END AS quote_qty
  FROM trade_ticks
) t
GROUP BY symbol, id
HAVING arg_min(price IS NOT NULL AND qty IS NOT NULL AND quote_qty IS NOT NULL, received_at)
"""

INGEST_TRADES_SQL = f"""
SELECT symbol, id, time, price, qty, quote_qty, first_received_at FROM ({CLEAN_TRADES_SQL})
"""

_BAR_AGGS = """
  arg_min(price, {'t': time_ms, 'i': id}) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, {'t': time_ms, 'i': id}) AS close,
  CAST(sum(price * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap,
  CAST(sum(qty) AS DECIMAL(30,8)) AS vol, count(*)::BIGINT AS cnt
"""

TIME_BARS_SQL = f"""
SELECT symbol, date_trunc('minute', time) AS minute, {_BAR_AGGS}
FROM ({CLEAN_TRADES_SQL}) c GROUP BY 1, 2
"""

TIME_BARS_FILLED_SQL = f"""
WITH bars AS ({TIME_BARS_SQL}),
span AS (SELECT symbol, min(minute) AS f, max(minute) AS l FROM bars GROUP BY 1),
cal AS (SELECT symbol, unnest(generate_series(f, l, INTERVAL 1 MINUTE)) AS minute FROM span)
SELECT cal.symbol, cal.minute, open, high, low, close, vwap,
       coalesce(vol, 0)::DECIMAL(30,8) AS vol, coalesce(cnt, 0)::BIGINT AS cnt
FROM cal LEFT JOIN bars USING (symbol, minute)
"""

TICK_BARS_SQL = f"""
WITH c AS (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY time_ms, id) - 1) // 50 AS bar
           FROM ({CLEAN_TRADES_SQL}))
SELECT symbol, bar::BIGINT AS bar, max(time) AS time, {_BAR_AGGS} FROM c GROUP BY 1, 2
"""

VOLUME_BARS_SQL = f"""
WITH c AS (SELECT *, sum(qty) OVER (PARTITION BY symbol ORDER BY time_ms, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
           FROM ({CLEAN_TRADES_SQL}))
SELECT symbol, floor(cum / 1)::BIGINT AS bar, max(time) AS time, {_BAR_AGGS} FROM c GROUP BY 1, 2
"""

DOLLAR_BARS_SQL = f"""
WITH c AS (SELECT *, sum(quote_qty) OVER (PARTITION BY symbol ORDER BY time_ms, id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
           FROM ({CLEAN_TRADES_SQL}))
SELECT symbol, floor(cum / 50000)::BIGINT AS bar, max(time) AS time, {_BAR_AGGS} FROM c GROUP BY 1, 2
"""

OHLC_SQL = f"""
SELECT symbol, CAST(time AS DATE) AS day,
  arg_min(price, {{'t': time_ms, 'i': id}}) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, {{'t': time_ms, 'i': id}}) AS close
FROM ({CLEAN_TRADES_SQL}) GROUP BY 1, 2
"""

VWAP_SQL = f"""
SELECT symbol, CAST(time AS DATE) AS day,
  CAST(sum(price * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap,
  CAST(sum(qty) AS DECIMAL(30,8)) AS qty_total
FROM ({CLEAN_TRADES_SQL}) GROUP BY 1, 2
"""

CUMULATIVE_TOTALS_SQL = f"""
SELECT symbol, id,
  CAST(sum(qty) OVER w AS DECIMAL(30,8)) AS cum_qty,
  CAST(sum(quote_qty) OVER w AS DECIMAL(30,8)) AS cum_quote_qty
FROM ({CLEAN_TRADES_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY time_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RECENT_TRADES_SQL = f"""
SELECT symbol, id, time, price, qty, quote_qty FROM ({CLEAN_TRADES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time_ms DESC, id DESC) <= 500
"""

LATE_TRADES_SQL = """
SELECT symbol, id, epoch_ms(arg_min(time, received_at)) AS time, min(received_at) AS first_received_at,
  floor((epoch_us(min(received_at)) - arg_min(time, received_at) * 1000) / 1000)::BIGINT AS delay_ms
FROM trade_ticks GROUP BY symbol, id
HAVING epoch_us(min(received_at)) - arg_min(time, received_at) * 1000 > 600000000
"""

TRADE_DUPLICATES_SQL = """
WITH per_trade AS (
  SELECT symbol, id, count(*) AS n_rows, count(DISTINCT received_at) AS arrivals
  FROM trade_ticks GROUP BY symbol, id
), whole AS (
  SELECT symbol, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trade_ticks) GROUP BY symbol
)
SELECT p.symbol, sum(n_rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_trades,
  (sum(n_rows) - any_value(w.distinct_rows))::BIGINT AS n_exact_repeats,
  count(*) FILTER (WHERE arrivals > 1)::BIGINT AS n_redelivered
FROM per_trade p JOIN whole w USING (symbol) GROUP BY p.symbol
"""

ROLLING_VWAP_SQL = f"""
WITH c AS ({CLEAN_TRADES_SQL}),
w AS (SELECT symbol, date_trunc('minute', time) - k * INTERVAL 1 MINUTE AS window_start, price, qty
      FROM c, range(5) r(k))
SELECT symbol, window_start,
  CAST(sum(price * qty) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS vwap,
  CAST(sum(qty) AS DECIMAL(30,8)) AS vol, count(*)::BIGINT AS cnt
FROM w GROUP BY 1, 2
"""

INTRADAY_REALIZED_VOLATILITY_SQL = f"""
WITH bars AS (
  SELECT symbol, time_bucket(INTERVAL 5 MINUTE, time) AS bar,
         arg_max(price, {{'t': time_ms, 'i': id}}) AS close
  FROM ({CLEAN_TRADES_SQL}) GROUP BY 1, 2
), r AS (
  SELECT symbol, CAST(bar AS DATE) AS day,
    CASE WHEN CAST(close AS DOUBLE) / NULLIF(CAST(lag(close) OVER (PARTITION BY symbol ORDER BY bar) AS DOUBLE), 0) > 0
         THEN ln(CAST(close AS DOUBLE) / NULLIF(CAST(lag(close) OVER (PARTITION BY symbol ORDER BY bar) AS DOUBLE), 0)) END AS r
  FROM bars
)
SELECT symbol, day, sqrt(sum(r * r)) AS rv, count(*)::BIGINT AS n_returns
FROM r WHERE r IS NOT NULL GROUP BY 1, 2
"""

BACKFILL_BARS_RANGE_SQL = f"""
WITH c AS ({CLEAN_TRADES_SQL}),
stored AS (
  SELECT symbol, date_trunc('minute', time) AS minute, {_BAR_AGGS}
  FROM c WHERE first_received_at < TIMESTAMPTZ '2024-06-10 12:00:00+00' GROUP BY 1, 2),
fresh AS (
  SELECT symbol, date_trunc('minute', time) AS minute, {_BAR_AGGS}
  FROM c WHERE date_trunc('minute', time) >= TIMESTAMP '2024-06-09 00:00:00'
           AND date_trunc('minute', time) < TIMESTAMP '2024-06-10 00:00:00' GROUP BY 1, 2)
SELECT * FROM stored WHERE NOT (minute >= TIMESTAMP '2024-06-09 00:00:00' AND minute < TIMESTAMP '2024-06-10 00:00:00')
UNION ALL SELECT * FROM fresh
"""

_ORDERED_SQL = f"""
SELECT *, row_number() OVER w - 1 AS pos, sum(qty) OVER w AS q, sum(quote_qty) OVER w AS v
FROM ({CLEAN_TRADES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY time_ms, id)
"""

PUBLISH_BARS_SQL = " UNION ALL ".join(
    f"SELECT symbol, '{kind}' AS kind, CAST(floor({bar}) AS BIGINT) AS bar, max(time) AS time, {_BAR_AGGS} FROM ({_ORDERED_SQL}) GROUP BY 1, 2, 3"
    for kind, bar in {"time": "time_ms / 60000", "tick": "pos / 50", "volume": "q", "dollar": "v / 50000"}.items()
)

BAR_IMBALANCE_SQL = f"""
WITH flags AS (SELECT symbol, id, arg_min(is_buyer_maker, received_at) AS sold FROM trade_ticks GROUP BY symbol, id),
b AS (SELECT o.symbol, CAST(floor(o.v / 50000) AS BIGINT) AS bar, max(o.time) AS time,
        CAST(coalesce(sum(o.qty) FILTER (NOT f.sold), 0) AS DECIMAL(30,8)) AS buy_vol,
        CAST(coalesce(sum(o.qty) FILTER (f.sold), 0) AS DECIMAL(30,8)) AS sell_vol,
        count(*) FILTER (NOT f.sold) AS buy_cnt, count(*) FILTER (f.sold) AS sell_cnt
      FROM ({_ORDERED_SQL}) o JOIN flags f USING (symbol, id) GROUP BY 1, 2)
SELECT *, CAST(buy_vol - sell_vol AS DOUBLE) / NULLIF(CAST(buy_vol + sell_vol AS DOUBLE), 0) AS imbalance FROM b
"""

TRADE_TAPE_SQL = f"""
SELECT row_number() OVER (ORDER BY time_ms, encode(symbol), id) AS seq, symbol, id, time, price, qty, quote_qty FROM ({CLEAN_TRADES_SQL})
"""

COMPARE_BAR_KINDS_SQL = f"""
WITH r AS (SELECT symbol, kind, CASE WHEN close > 0 AND before > 0 THEN ln(CAST(close AS DOUBLE) / CAST(before AS DOUBLE)) END AS r
           FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, kind ORDER BY bar) AS before FROM ({PUBLISH_BARS_SQL}))),
c AS (SELECT *, r - avg(r) OVER (PARTITION BY symbol, kind) AS d FROM r),
m AS (SELECT symbol, kind, count(*) AS n_bars, count(r) AS n_returns, avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4, max(r) > min(r) AS varied
      FROM c GROUP BY 1, 2)
SELECT symbol, kind, n_bars, n_returns, CASE WHEN n_returns > 1 THEN sqrt(m2 * n_returns / (n_returns - 1)) END AS sd,
  CASE WHEN varied THEN m4 / m2 ** 2 END AS kurtosis,
  CASE WHEN varied THEN n_returns / 6 * (m3 ** 2 / m2 ** 3 + (m4 / m2 ** 2 - 3) ** 2 / 4) END AS jarque_bera
FROM m
"""
