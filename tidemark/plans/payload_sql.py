"""Reference SQL (DuckDB dialect) stating what the payload jobs return."""

# Successful responses whose body is one complete JSON value.
_OK = "http_status = 200 AND json_valid(body)"

_LATEST = "ORDER BY fetched_at DESC, payload_id DESC"


def _series(endpoint_filter: str, meta_symbol: str, extra_meta: str, key_cast: str, volume_type: str, key_cols: str) -> str:
    return f"""
WITH p AS (SELECT payload_id, fetched_at, body FROM payload_log
           WHERE {endpoint_filter} AND {_OK} AND json_type(body) = 'OBJECT'),
s AS (SELECT payload_id, fetched_at, body,
        (SELECT min(k) FROM unnest(json_keys(body)) t(k) WHERE starts_with(k, 'Time Series (')) AS skey FROM p),
r AS (SELECT s.payload_id, s.fetched_at,
        json_extract_string(s.body, '$."Meta Data"."{meta_symbol}"') AS symbol,
        {extra_meta}
        e.key AS k, e.value AS v
      FROM s, json_each(json_extract(s.body, '$."' || s.skey || '"')) e WHERE s.skey IS NOT NULL)
SELECT {key_cols}, {key_cast} ,
  TRY_CAST(json_extract_string(v, '$."1. open"') AS DOUBLE) AS open,
  TRY_CAST(json_extract_string(v, '$."2. high"') AS DOUBLE) AS high,
  TRY_CAST(json_extract_string(v, '$."3. low"') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(v, '$."4. close"') AS DOUBLE) AS close,
  TRY_CAST(json_extract_string(v, '$."5. volume"') AS {volume_type}) AS volume
FROM r
QUALIFY row_number() OVER (PARTITION BY {key_cols}, k {_LATEST}) = 1
"""


CRYPTO_DAILY_SQL = _series(
    "endpoint = 'DIGITAL_CURRENCY_DAILY'",
    "2. Digital Currency Code",
    """json_extract_string(s.body, '$."Meta Data"."4. Market Code"') AS market,""",
    "CAST(k AS DATE) AS date",
    "DOUBLE",
    "symbol, market",
)

EQUITY_DAILY_SQL = _series(
    "endpoint = 'TIME_SERIES_DAILY'", "2. Symbol", "", "CAST(k AS DATE) AS date", "BIGINT", "symbol"
)

INTRADAY_PRICES_SQL = _series(
    "endpoint IN ('TIME_SERIES_INTRADAY', 'CRYPTO_INTRADAY')",
    "2. Symbol",
    """json_extract_string(s.body, '$."Meta Data"."4. Interval"') AS interval,""",
    "CAST(k AS TIMESTAMP) AS time",
    "DOUBLE",
    "symbol, interval",
)

_QUOTES = """
SELECT payload_id, params, body, fetched_at, json_extract(body, '$."Realtime Currency Exchange Rate"') AS q
FROM payload_log WHERE endpoint = 'CURRENCY_EXCHANGE_RATE' AND http_status = 200 AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$."Realtime Currency Exchange Rate"')) = 'OBJECT'
"""

EXCHANGE_RATE_QUOTE_SQL = f"""
SELECT payload_id,
  json_extract_string(q, '$."1. From_Currency Code"') AS from_code,
  json_extract_string(q, '$."2. From_Currency Name"') AS from_name,
  json_extract_string(q, '$."3. To_Currency Code"') AS to_code,
  json_extract_string(q, '$."4. To_Currency Name"') AS to_name,
  TRY_CAST(json_extract_string(q, '$."5. Exchange Rate"') AS DOUBLE) AS rate,
  TRY_CAST(json_extract_string(q, '$."6. Last Refreshed"') AS TIMESTAMP) AS last_refreshed,
  json_extract_string(q, '$."7. Time Zone"') AS time_zone,
  TRY_CAST(json_extract_string(q, '$."8. Bid Price"') AS DOUBLE) AS bid,
  TRY_CAST(json_extract_string(q, '$."9. Ask Price"') AS DOUBLE) AS ask
FROM ({_QUOTES})
QUALIFY row_number() OVER (PARTITION BY params, body ORDER BY fetched_at, payload_id) = 1
"""

QUOTE_FIELDS_SQL = f"""
SELECT payload_id, e.key AS field, json_extract_string(x.q, '$."' || e.key || '"') AS value
FROM ({_QUOTES}) x, json_each(x.q) e
"""

REJECTED_PAYLOADS_SQL = f"""
SELECT payload_id, source, endpoint, symbol, fetched_at, json_extract_string(body, '$.Information') AS information
FROM payload_log WHERE {_OK} AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Information')
"""

QUARTERLY_EARNINGS_SQL = f"""
WITH p AS (SELECT payload_id, fetched_at, body FROM payload_log
           WHERE endpoint = 'EARNINGS' AND {_OK} AND json_type(body) = 'OBJECT'
             AND json_type(json_extract(body, '$.quarterlyEarnings')) = 'ARRAY'),
r AS (SELECT payload_id, fetched_at, json_extract_string(body, '$.symbol') AS symbol, e.value AS q
      FROM p, json_each(json_extract(p.body, '$.quarterlyEarnings')) e)
SELECT symbol,
  TRY_CAST(json_extract_string(q, '$.fiscalDateEnding') AS DATE) AS fiscal_date_ending,
  TRY_CAST(json_extract_string(q, '$.reportedDate') AS DATE) AS reported_date,
  TRY_CAST(json_extract_string(q, '$.reportedEPS') AS DOUBLE) AS reported_eps,
  TRY_CAST(json_extract_string(q, '$.estimatedEPS') AS DOUBLE) AS estimated_eps,
  TRY_CAST(json_extract_string(q, '$.surprise') AS DOUBLE) AS surprise,
  TRY_CAST(json_extract_string(q, '$.surprisePercentage') AS DOUBLE) AS surprise_percentage
FROM r
QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_date_ending {_LATEST}) = 1
"""

# One CSV field: quoted (doubled quote = literal quote) or unquoted text without commas/quotes.
_FIELD = '("([^"]|"")*"|[^,"]*)'

IPO_CALENDAR_SQL = f"""
WITH p AS (SELECT payload_id, fetched_at, body, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
           FROM payload_log WHERE endpoint = 'IPO_CALENDAR' AND http_status = 200),
v AS (SELECT * FROM p
      WHERE len(list_filter(lines, lambda x: x <> '')) > 0
        AND len(list_filter(lines, lambda x: x <> '' AND NOT regexp_full_match(x, '{_FIELD}(,{_FIELD}){{6}}'))) = 0
      QUALIFY row_number() OVER (PARTITION BY body ORDER BY fetched_at, payload_id) = 1),
l AS (SELECT payload_id, unnest(lines) AS text, generate_subscripts(lines, 1) - 1 AS line FROM v),
f AS (SELECT payload_id, line,
        list_transform(regexp_extract_all(text, '(?:^|,){_FIELD}', 1),
          lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM l WHERE line > 0 AND text <> '')
SELECT payload_id, line::INTEGER AS line, f[1] AS symbol, f[2] AS name, f[3] AS ipo_date,
  f[4] AS price_range_low, f[5] AS price_range_high, f[6] AS currency, f[7] AS exchange
FROM f
"""

TRENDING_COINS_SQL = f"""
WITH p AS (SELECT payload_id, fetched_at, body FROM payload_log
           WHERE endpoint = 'search/trending' AND {_OK} AND json_type(body) = 'OBJECT')
SELECT payload_id, fetched_at, (e.key::INTEGER) AS position,
  json_extract_string(e.value, '$.item.id') AS id,
  TRY_CAST(json_extract(e.value, '$.item.coin_id') AS BIGINT) AS coin_id,
  json_extract_string(e.value, '$.item.name') AS name,
  json_extract_string(e.value, '$.item.symbol') AS symbol,
  TRY_CAST(json_extract(e.value, '$.item.market_cap_rank') AS BIGINT) AS market_cap_rank,
  json_extract_string(e.value, '$.item.slug') AS slug,
  TRY_CAST(json_extract(e.value, '$.item.price_btc') AS DOUBLE) AS price_btc,
  TRY_CAST(json_extract(e.value, '$.item.score') AS BIGINT) AS score
FROM p, json_each(json_extract(p.body, '$.coins')) e
"""

SPOT_PRICES_SQL = f"""
WITH p AS (SELECT payload_id, fetched_at, body, string_split(json_extract_string(params, '$.vs_currencies'), ',') AS vs_list
           FROM payload_log WHERE endpoint = 'simple/price' AND {_OK} AND json_type(body) = 'OBJECT'),
c AS (SELECT payload_id, fetched_at, vs_list, e.key AS coin_id, e.value AS m FROM p, json_each(p.body) e),
r AS (SELECT payload_id, fetched_at, coin_id, m, unnest(vs_list) AS vs FROM c)
SELECT payload_id, fetched_at, coin_id, vs AS vs_currency,
  TRY_CAST(json_extract(m, '$."' || vs || '"') AS DOUBLE) AS price,
  TRY_CAST(json_extract(m, '$."' || vs || '_market_cap"') AS DOUBLE) AS market_cap,
  TRY_CAST(json_extract(m, '$."' || vs || '_24h_vol"') AS DOUBLE) AS vol_24h,
  TRY_CAST(json_extract(m, '$."' || vs || '_24h_change"') AS DOUBLE) AS change_24h,
  to_timestamp(TRY_CAST(json_extract(m, '$.last_updated_at') AS BIGINT))::TIMESTAMP AS last_updated_at
FROM r WHERE len(list_filter(json_keys(m), lambda k: k = vs OR starts_with(k, vs || '_'))) > 0
"""

_LATEST_COIN_LIST = f"""
SELECT body FROM payload_log WHERE endpoint = 'coins/list' AND {_OK} AND json_type(body) = 'ARRAY'
{_LATEST} LIMIT 1
"""

COIN_LIST_SQL = f"""
SELECT json_extract_string(e.value, '$.id') AS id, json_extract_string(e.value, '$.symbol') AS symbol,
       json_extract_string(e.value, '$.name') AS name
FROM ({_LATEST_COIN_LIST}) p, json_each(p.body) e
"""

COIN_SYMBOL_COLLISIONS_SQL = f"""
SELECT lower(trim(symbol)) AS symbol, count(DISTINCT id)::BIGINT AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM ({COIN_LIST_SQL}) GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

_MARKETS = f"""
SELECT payload_id, fetched_at, json_extract_string(params, '$.vs_currency') AS vs_currency, e.value AS m
FROM payload_log p, json_each(p.body) e
WHERE endpoint = 'coins/markets' AND {_OK} AND json_type(body) = 'ARRAY'
"""

COIN_MARKETS_SQL = f"""
SELECT payload_id, vs_currency, json_extract_string(m, '$.id') AS id, json_extract_string(m, '$.symbol') AS symbol,
  json_extract_string(m, '$.name') AS name, TRY_CAST(json_extract(m, '$.current_price') AS DOUBLE) AS current_price,
  TRY_CAST(json_extract(m, '$.market_cap') AS BIGINT) AS market_cap,
  TRY_CAST(json_extract(m, '$.market_cap_rank') AS BIGINT) AS market_cap_rank,
  TRY_CAST(json_extract(m, '$.total_volume') AS DOUBLE) AS total_volume,
  TRY_CAST(json_extract_string(m, '$.last_updated') AS TIMESTAMPTZ)::TIMESTAMP AS last_updated
FROM ({_MARKETS})
"""

TOP_COINS_BY_MARKET_CAP_SQL = f"""
WITH latest AS (SELECT payload_id FROM payload_log
                WHERE endpoint = 'coins/markets' AND {_OK} AND json_type(body) = 'ARRAY'
                QUALIFY row_number() OVER (PARTITION BY json_extract_string(params, '$.vs_currency') {_LATEST}) = 1),
m AS (SELECT * FROM ({COIN_MARKETS_SQL}) WHERE payload_id IN (SELECT payload_id FROM latest) AND market_cap IS NOT NULL)
SELECT vs_currency, (row_number() OVER (PARTITION BY vs_currency ORDER BY market_cap DESC, id))::INTEGER AS rank,
       id, name, market_cap
FROM m QUALIFY rank <= 10
"""

EXCHANGE_LIST_SQL = f"""
SELECT json_extract_string(e.value, '$.id') AS id, json_extract_string(e.value, '$.name') AS name,
  json_extract_string(e.value, '$.country') AS country,
  TRY_CAST(json_extract(e.value, '$.year_established') AS INTEGER) AS year_established,
  TRY_CAST(json_extract(e.value, '$.trust_score') AS INTEGER) AS trust_score,
  TRY_CAST(json_extract(e.value, '$.trust_score_rank') AS INTEGER) AS trust_score_rank,
  TRY_CAST(json_extract(e.value, '$.trade_volume_24h_btc') AS DOUBLE) AS trade_volume_24h_btc
FROM payload_log p, json_each(p.body) e
WHERE endpoint = 'exchanges' AND {_OK} AND json_type(body) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY json_extract_string(e.value, '$.id') {_LATEST}) = 1
"""

DEFI_SUMMARY_SQL = f"""
SELECT payload_id, fetched_at,
  TRY_CAST(json_extract_string(body, '$.data.defi_market_cap') AS DOUBLE) AS defi_market_cap,
  TRY_CAST(json_extract_string(body, '$.data.eth_market_cap') AS DOUBLE) AS eth_market_cap,
  TRY_CAST(json_extract_string(body, '$.data.defi_to_eth_ratio') AS DOUBLE) AS defi_to_eth_ratio,
  TRY_CAST(json_extract_string(body, '$.data.trading_volume_24h') AS DOUBLE) AS trading_volume_24h,
  TRY_CAST(json_extract_string(body, '$.data.defi_dominance') AS DOUBLE) AS defi_dominance,
  json_extract_string(body, '$.data.top_coin_name') AS top_coin_name,
  TRY_CAST(json_extract(body, '$.data.top_coin_defi_dominance') AS DOUBLE) AS top_coin_defi_dominance
FROM payload_log
WHERE endpoint = 'global/decentralized_finance_defi' AND {_OK} AND json_type(body) = 'OBJECT'
  AND json_type(json_extract(body, '$.data')) = 'OBJECT'
"""

FX_LATEST_RATES_SQL = f"""
SELECT json_extract_string(body, '$.base') AS base, e.key AS quote,
  TRY_CAST(json_extract_string(body, '$.date') AS DATE) AS date, TRY_CAST(e.value AS DOUBLE) AS rate
FROM payload_log p, json_each(json_extract(p.body, '$.rates')) e
WHERE endpoint = 'latest_rates' AND {_OK} AND json_type(body) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY date DESC, fetched_at DESC, payload_id DESC) = 1
"""

TRADES_INGEST_SQL = f"""
WITH p AS (SELECT payload_id, symbol, body FROM payload_log
           WHERE endpoint = 'trades' AND {_OK} AND json_type(body) = 'ARRAY'
           QUALIFY row_number() OVER (PARTITION BY params, body ORDER BY fetched_at, payload_id) = 1)
SELECT payload_id, symbol, TRY_CAST(json_extract(e.value, '$.id') AS BIGINT) AS id,
  epoch_ms(TRY_CAST(json_extract(e.value, '$.time') AS BIGINT)) AS time,
  TRY_CAST(json_extract_string(e.value, '$.price') AS DECIMAL(20,8)) AS price,
  TRY_CAST(json_extract_string(e.value, '$.qty') AS DECIMAL(20,8)) AS qty,
  TRY_CAST(json_extract_string(e.value, '$.quoteQty') AS DECIMAL(20,8)) AS quote_qty
FROM p, json_each(p.body) e
"""

OHLC_ARRAYS_SQL = f"""
WITH r AS (SELECT payload_id, fetched_at, json_extract_string(params, '$.id') AS coin_id,
             json_extract_string(params, '$.vs_currency') AS vs_currency, e.value AS a
           FROM payload_log p, json_each(p.body) e
           WHERE endpoint = 'coins/ohlc' AND {_OK} AND json_type(body) = 'ARRAY')
SELECT coin_id, vs_currency, epoch_ms(TRY_CAST(json_extract(a, '$[0]') AS DOUBLE)::BIGINT) AS time,
  TRY_CAST(json_extract(a, '$[1]') AS DOUBLE) AS open, TRY_CAST(json_extract(a, '$[2]') AS DOUBLE) AS high,
  TRY_CAST(json_extract(a, '$[3]') AS DOUBLE) AS low, TRY_CAST(json_extract(a, '$[4]') AS DOUBLE) AS close
FROM r
QUALIFY row_number() OVER (PARTITION BY coin_id, vs_currency, time {_LATEST}) = 1
"""

COMPANY_PROFILE_SQL = f"""
WITH p AS (SELECT payload_id, symbol, body FROM payload_log
           WHERE endpoint = 'company_info' AND {_OK} AND json_type(body) = 'OBJECT'
             AND NOT list_contains(json_keys(body), 'Information')
           QUALIFY row_number() OVER (PARTITION BY symbol {_LATEST}) = 1)
SELECT symbol, e.key AS attribute,
  CASE WHEN e.type = 'NULL' THEN NULL
       WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
       ELSE CAST(e.value AS VARCHAR) END AS value
FROM p, json_each(p.body) e
"""

TRIAGE_PAYLOADS_SQL = f"""
WITH b AS (
  SELECT payload_id, endpoint, params, body, fetched_at,
    CASE WHEN http_status <> 200 OR body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
         WHEN endpoint = 'IPO_CALENDAR' THEN
           CASE WHEN len(list_filter(string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)),
                                     lambda x: x <> '' AND NOT regexp_full_match(x, '{_FIELD}(,{_FIELD}){{6}}'))) = 0
                 AND len(list_filter(string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)), lambda x: x <> '')) > 0
                THEN 'data' ELSE 'malformed' END
         WHEN NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'Information') THEN 'refusal'
         ELSE 'data' END AS base
  FROM payload_log)
SELECT payload_id, endpoint, fetched_at,
  CASE WHEN base = 'data' AND row_number() OVER (PARTITION BY endpoint, params, body, base IN ('data', 'refusal')
                                                 ORDER BY fetched_at, payload_id) > 1 THEN 'repeat'
       ELSE base END AS outcome
FROM b
"""


def _meta(*names: str) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"max(CASE WHEN regexp_replace(e.key, '^[0-9]+[.] ', '') IN ({listed}) THEN json_extract_string(e.value, '$') END)"


PAYLOAD_METADATA_SQL = f"""
SELECT payload_id, endpoint, {_meta('Information')} AS information, {_meta('Symbol', 'Digital Currency Code')} AS symbol,
  {_meta('Market Code')} AS market, {_meta('Interval')} AS interval, {_meta('Output Size')} AS output_size,
  {_meta('Last Refreshed')} AS last_refreshed, {_meta('Time Zone')} AS time_zone
FROM (SELECT * FROM payload_log WHERE {_OK} AND json_type(body, '$."Meta Data"') = 'OBJECT') p, json_each(p.body, '$."Meta Data"') e
GROUP BY payload_id, endpoint
"""

QUOTE_CURRENCY_COUNTS_SQL = f"""
WITH p AS (SELECT json_extract_string(body, '$.base') AS base, json_keys(body, '$.rates') AS codes FROM payload_log
           WHERE endpoint = 'latest_rates' AND {_OK} AND json_type(body, '$.rates') = 'OBJECT')
SELECT p.base, count(DISTINCT c.code) AS n FROM p LEFT JOIN (SELECT base, unnest(codes) AS code FROM p) c ON c.base = p.base GROUP BY p.base
"""

REFETCH_REQUESTS_SQL = f"""
SELECT p.source, p.endpoint, p.params, count(*) AS n_attempts, max(p.fetched_at) AS last_attempt,
  arg_max(t.outcome, {{'f': p.fetched_at, 'i': p.payload_id}}) AS last_outcome
FROM payload_log p JOIN ({TRIAGE_PAYLOADS_SQL}) t USING (payload_id)
GROUP BY 1, 2, 3 HAVING NOT bool_or(t.outcome IN ('data', 'repeat'))
"""
