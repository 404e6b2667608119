"""Jobs that turn landed vendor API responses (``payload_log``) into typed tables.

Every job keeps only successful, complete responses of its endpoint, decodes the body with a
declared schema, and, where the same fact arrives in several payloads, keeps the latest payload
(greatest ``fetched_at``, then ``payload_id``) per output key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import trimmed
from tidemark.operators.latest import latest_per_key
from tidemark.plans.storage import run_folder
from tidemark.sources import read_table
from tidemark.sources.json_fields import field_inventory
from tidemark.sources.payloads import (
    csv_fields,
    csv_lines,
    first_by_content,
    is_complete_json,
    is_json_object,
    is_valid_csv,
    json_arrays,
    json_objects,
    latest_payload,
    param,
    responses,
)

OHLCV_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payload_log")


def _series_rows(df: DataFrame, series_key: str | None) -> DataFrame:
    """Explode an OHLCV time-series object into (payload, meta, series key, field map) rows.

    ``series_key`` names the object holding the series; ``None`` takes the first top-level key
    starting with 'Time Series ('.
    """
    top = F.from_json("body", "map<string,string>")
    if series_key is None:
        keys = F.filter(F.map_keys(top), lambda k: k.startswith("Time Series ("))
        series_text = F.try_element_at(top, F.try_element_at(keys, F.lit(1)))
    else:
        series_text = F.try_element_at(top, F.lit(series_key))
    decoded = df.select(
        "payload_id",
        "fetched_at",
        F.from_json(F.try_element_at(top, F.lit("Meta Data")), "map<string,string>").alias("meta"),
        F.from_json(series_text, "map<string, map<string,string>>").alias("series"),
    ).filter(F.col("series").isNotNull())
    return decoded.select("payload_id", "fetched_at", "meta", F.explode("series").alias("key", "f"))


def _ohlcv(volume_type: str = "double") -> list:
    names = ["open", "high", "low", "close"]
    cols = [F.col("f")[OHLCV_FIELDS[i]].try_cast("double").alias(n) for i, n in enumerate(names)]
    cols.append(F.col("f")["5. volume"].try_cast(volume_type).alias("volume"))
    return cols


def crypto_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily crypto OHLCV per coin and market currency from daily-series payloads."""
    key = "Time Series (Digital Currency Daily)"
    rows = _series_rows(json_objects(_log(spark, root), "DIGITAL_CURRENCY_DAILY"), key)
    typed = rows.select(
        "payload_id",
        "fetched_at",
        F.col("meta")["2. Digital Currency Code"].alias("symbol"),
        F.col("meta")["4. Market Code"].alias("market"),
        F.col("key").try_cast("date").alias("date"),
        *_ohlcv("double"),
    )
    out = latest_payload(typed, ["symbol", "market", "date"])
    return out.select("symbol", "market", "date", "open", "high", "low", "close", "volume")


def equity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily equity OHLCV from compact and full daily-series downloads, latest payload winning."""
    rows = _series_rows(json_objects(_log(spark, root), "TIME_SERIES_DAILY"), "Time Series (Daily)")
    typed = rows.select(
        "payload_id",
        "fetched_at",
        F.col("meta")["2. Symbol"].alias("symbol"),
        F.col("key").try_cast("date").alias("date"),
        *_ohlcv("bigint"),
    )
    return latest_payload(typed, ["symbol", "date"]).select("symbol", "date", "open", "high", "low", "close", "volume")


def intraday_prices(spark: SparkSession, root: str) -> DataFrame:
    """Intraday equity and crypto bars, one row per symbol, interval and bar time."""
    payloads = json_objects(_log(spark, root), ["TIME_SERIES_INTRADAY", "CRYPTO_INTRADAY"])
    rows = _series_rows(payloads, None)
    typed = rows.select(
        "payload_id",
        "fetched_at",
        F.col("meta")["2. Symbol"].alias("symbol"),
        F.col("meta")["4. Interval"].alias("interval"),
        F.to_timestamp_ntz("key").alias("time"),
        *_ohlcv("double"),
    )
    out = latest_payload(typed, ["symbol", "interval", "time"])
    return out.select("symbol", "interval", "time", "open", "high", "low", "close", "volume")


RATE_KEY = "Realtime Currency Exchange Rate"


def _quotes_map(spark: SparkSession, root: str) -> DataFrame:
    payloads = json_objects(_log(spark, root), "CURRENCY_EXCHANGE_RATE")
    inner = F.from_json(F.get_json_object("body", f"$['{RATE_KEY}']"), "map<string,string>")
    return payloads.withColumn("q", inner).filter(F.col("q").isNotNull())


def exchange_rate_quote(spark: SparkSession, root: str) -> DataFrame:
    """Currency-pair quotes (rate, bid, ask, refresh time), one per distinct landed quote."""
    q = first_by_content(_quotes_map(spark, root), ["params", "body"])
    f = F.col("q")
    return q.select(
        "payload_id",
        f["1. From_Currency Code"].alias("from_code"),
        f["2. From_Currency Name"].alias("from_name"),
        f["3. To_Currency Code"].alias("to_code"),
        f["4. To_Currency Name"].alias("to_name"),
        f["5. Exchange Rate"].try_cast("double").alias("rate"),
        F.to_timestamp_ntz(f["6. Last Refreshed"]).alias("last_refreshed"),
        f["7. Time Zone"].alias("time_zone"),
        f["8. Bid Price"].try_cast("double").alias("bid"),
        f["9. Ask Price"].try_cast("double").alias("ask"),
    )


def quote_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each landed currency quote transposed into (field, value) rows."""
    q = _quotes_map(spark, root)
    return q.select("payload_id", F.explode("q").alias("field", "value"))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every successful payload whose body is a vendor refusal ({"Information": ...})."""
    objs = _log(spark, root).filter((F.col("http_status") == 200) & is_complete_json("body"))
    top = F.from_json("body", "map<string,string>")
    refusals = objs.withColumn("_m", top).filter(F.map_contains_key(F.col("_m"), "Information"))
    return refusals.select(
        "payload_id", "source", "endpoint", "symbol", "fetched_at", F.col("_m")["Information"].alias("information")
    )


EARNINGS_SCHEMA = "struct<symbol: string, quarterlyEarnings: array<map<string,string>>>"


def quarterly_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly reported and estimated EPS with surprise, latest payload per quarter."""
    payloads = json_objects(_log(spark, root), "EARNINGS")
    decoded = payloads.select("payload_id", "fetched_at", F.from_json("body", EARNINGS_SCHEMA).alias("e"))
    decoded = decoded.filter(F.col("e.quarterlyEarnings").isNotNull())
    rows = decoded.select("payload_id", "fetched_at", F.col("e.symbol").alias("symbol"), F.explode("e.quarterlyEarnings").alias("q"))

    def num(k: str):
        return F.col("q")[k].try_cast("double")

    typed = rows.select(
        "payload_id",
        "fetched_at",
        "symbol",
        F.col("q")["fiscalDateEnding"].try_cast("date").alias("fiscal_date_ending"),
        F.col("q")["reportedDate"].try_cast("date").alias("reported_date"),
        num("reportedEPS").alias("reported_eps"),
        num("estimatedEPS").alias("estimated_eps"),
        num("surprise").alias("surprise"),
        num("surprisePercentage").alias("surprise_percentage"),
    )
    out = latest_payload(typed, ["symbol", "fiscal_date_ending"])
    return out.select(
        "symbol", "fiscal_date_ending", "reported_date", "reported_eps", "estimated_eps", "surprise", "surprise_percentage"
    )


IPO_COLUMNS = ["symbol", "name", "ipo_date", "price_range_low", "price_range_high", "currency", "exchange"]


def ipo_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming IPOs from landed CSV calendars; every value kept as unquoted, untrimmed text."""
    payloads = responses(_log(spark, root), "IPO_CALENDAR").filter(is_valid_csv("body", len(IPO_COLUMNS)))
    payloads = first_by_content(payloads, ["body"])
    lines = payloads.select("payload_id", F.posexplode(csv_lines("body")).alias("pos", "text"))
    data = lines.filter((F.col("pos") > 0) & (F.col("text") != ""))
    fields = data.select("payload_id", F.col("pos").cast("int").alias("line"), csv_fields(F.col("text")).alias("v"))
    return fields.select("payload_id", "line", *[F.col("v")[i].alias(c) for i, c in enumerate(IPO_COLUMNS)])


TRENDING_SCHEMA = (
    "struct<coins: array<struct<item: struct<id: string, coin_id: bigint, name: string, symbol: string, "
    "market_cap_rank: bigint, slug: string, price_btc: double, score: bigint>>>>"
)


def trending_coins(spark: SparkSession, root: str) -> DataFrame:
    """Trending coins per snapshot with their 0-based position; image fields dropped."""
    payloads = json_objects(_log(spark, root), "search/trending")
    decoded = payloads.select("payload_id", "fetched_at", F.from_json("body", TRENDING_SCHEMA).alias("t"))
    rows = decoded.select("payload_id", "fetched_at", F.posexplode("t.coins").alias("position", "c"))
    return rows.select(
        "payload_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"c.item.{f}").alias(f) for f in ["id", "coin_id", "name", "symbol", "market_cap_rank", "slug", "price_btc", "score"]],
    )


def spot_prices(spark: SparkSession, root: str) -> DataFrame:
    """Spot price per coin and quote currency, with the optional market fields."""
    payloads = json_objects(_log(spark, root), "simple/price")
    decoded = payloads.select(
        "payload_id",
        "fetched_at",
        F.split(param("vs_currencies"), ",").alias("vs_list"),
        F.from_json("body", "map<string, map<string,double>>").alias("p"),
    ).filter(F.col("p").isNotNull())
    coins = decoded.select("payload_id", "fetched_at", "vs_list", F.explode("p").alias("coin_id", "m"))
    rows = coins.select("payload_id", "fetched_at", "coin_id", "m", F.explode("vs_list").alias("vs_currency"))
    present = F.exists(F.map_keys("m"), lambda k: (k == F.col("vs_currency")) | k.startswith(F.concat(F.col("vs_currency"), F.lit("_"))))
    rows = rows.filter(present)

    def field(suffix: str):
        return F.try_element_at(F.col("m"), F.concat(F.col("vs_currency"), F.lit(suffix)))

    return rows.select(
        "payload_id",
        "fetched_at",
        "coin_id",
        "vs_currency",
        field("").alias("price"),
        field("_market_cap").alias("market_cap"),
        field("_24h_vol").alias("vol_24h"),
        field("_24h_change").alias("change_24h"),
        F.timestamp_seconds(F.try_element_at(F.col("m"), F.lit("last_updated_at")).cast("bigint")).alias("last_updated_at"),
    )


def _latest_array(spark: SparkSession, root: str, endpoint: str, element_schema: str) -> DataFrame:
    payloads = json_arrays(_log(spark, root), endpoint)
    chosen = payloads.agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    latest = payloads.join(chosen, "payload_id", "left_semi")
    return latest.select(F.explode(F.from_json("body", f"array<{element_schema}>")).alias("e")).select("e.*")


COIN_SCHEMA = "struct<id: string, symbol: string, name: string>"


def coin_list(spark: SparkSession, root: str) -> DataFrame:
    """The coin directory (id, symbol, name) from the latest landed coin list."""
    return _latest_array(spark, root, "coins/list", COIN_SCHEMA)


def coin_symbol_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ticker symbols (trimmed, lower-cased) shared by several coin ids in the latest list."""
    coins = coin_list(spark, root).select(F.lower(trimmed("symbol")).alias("symbol"), "id")
    grouped = coins.groupBy("symbol").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return grouped.select("symbol", F.size("ids").cast("bigint").alias("n_ids"), "ids").filter(F.col("n_ids") >= 2)


MARKET_SCHEMA = (
    "struct<id: string, symbol: string, name: string, current_price: double, market_cap: bigint, "
    "market_cap_rank: bigint, total_volume: double, last_updated: string>"
)


def coin_markets(spark: SparkSession, root: str) -> DataFrame:
    """Market snapshot per coin and landed snapshot."""
    payloads = json_arrays(_log(spark, root), "coins/markets")
    rows = payloads.select(
        "payload_id", param("vs_currency").alias("vs_currency"), F.explode(F.from_json("body", f"array<{MARKET_SCHEMA}>")).alias("e")
    )
    return rows.select(
        "payload_id",
        "vs_currency",
        *[F.col(f"e.{c}").alias(c) for c in ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume"]],
        F.try_to_timestamp(F.col("e.last_updated")).alias("last_updated"),
    )


def top_coins_by_market_cap(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` largest coins by market cap in the latest snapshot of each quote currency."""
    payloads = json_arrays(_log(spark, root), "coins/markets").withColumn("vs_currency", param("vs_currency"))
    latest = latest_per_snapshot(payloads, "vs_currency")
    rows = latest.select("vs_currency", F.explode(F.from_json("body", f"array<{MARKET_SCHEMA}>")).alias("e"))
    rows = rows.select("vs_currency", "e.id", "e.name", "e.market_cap").filter(F.col("market_cap").isNotNull())
    w = Window.partitionBy("vs_currency").orderBy(F.col("market_cap").desc(), F.col("id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("vs_currency", "rank", "id", "name", "market_cap")


def latest_per_snapshot(payloads: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the latest payload row (greatest fetched_at, then payload_id)."""
    chosen = payloads.groupBy(key).agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    return payloads.join(chosen.select("payload_id"), "payload_id", "left_semi")


EXCHANGE_SCHEMA = (
    "struct<id: string, name: string, country: string, year_established: int, trust_score: int, "
    "trust_score_rank: int, trade_volume_24h_btc: double>"
)


def exchange_list(spark: SparkSession, root: str) -> DataFrame:
    """Exchange directory from all landed pages, latest values per exchange id."""
    payloads = json_arrays(_log(spark, root), "exchanges")
    rows = payloads.select("payload_id", "fetched_at", F.explode(F.from_json("body", f"array<{EXCHANGE_SCHEMA}>")).alias("e"))
    typed = rows.select("payload_id", "fetched_at", "e.*")
    cols = ["id", "name", "country", "year_established", "trust_score", "trust_score_rank", "trade_volume_24h_btc"]
    return latest_payload(typed, ["id"]).select(*cols)


DEFI_TEXT = ["defi_market_cap", "eth_market_cap", "defi_to_eth_ratio", "trading_volume_24h", "defi_dominance"]


def defi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Decentralized-finance sector summary per snapshot, numeric text read as numbers."""
    payloads = json_objects(_log(spark, root), "global/decentralized_finance_defi")
    schema = "struct<data: struct<" + ", ".join(f"{c}: string" for c in DEFI_TEXT) + ", top_coin_name: string, top_coin_defi_dominance: double>>"
    decoded = payloads.select("payload_id", "fetched_at", F.from_json("body", schema).alias("d")).filter(F.col("d.data").isNotNull())
    return decoded.select(
        "payload_id",
        "fetched_at",
        *[F.col(f"d.data.{c}").try_cast("double").alias(c) for c in DEFI_TEXT],
        F.col("d.data.top_coin_name").alias("top_coin_name"),
        F.col("d.data.top_coin_defi_dominance").alias("top_coin_defi_dominance"),
    )


def fx_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Latest known rate from each base to every quote currency, from landed rate maps."""
    payloads = json_objects(_log(spark, root), "latest_rates")
    decoded = payloads.select(
        "payload_id", "fetched_at", F.from_json("body", "struct<base: string, date: string, rates: map<string,double>>").alias("r")
    ).filter(F.col("r.rates").isNotNull())
    cands = decoded.select(
        "payload_id",
        "fetched_at",
        F.col("r.base").alias("base"),
        F.col("r.date").try_cast("date").alias("date"),
        F.explode("r.rates").alias("quote", "rate"),
    )
    return latest_per_key(cands, ["base", "quote"], ["date", "fetched_at", "payload_id"]).select("base", "quote", "date", "rate")


TRADE_SCHEMA = (
    "array<struct<id: bigint, price: string, qty: string, quoteQty: string, time: bigint, "
    "isBuyerMaker: boolean, isBestMatch: boolean>>"
)


def trades_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed trade rows from landed recent-trades snapshots; the exchange flags are dropped."""
    payloads = first_by_content(json_arrays(_log(spark, root), "trades"), ["params", "body"])
    rows = payloads.select("payload_id", "symbol", F.explode(F.from_json("body", TRADE_SCHEMA)).alias("t"))
    return rows.select(
        "payload_id",
        "symbol",
        F.col("t.id").alias("id"),
        F.timestamp_millis(F.col("t.time")).alias("time"),
        F.col("t.price").try_cast("decimal(20,8)").alias("price"),
        F.col("t.qty").try_cast("decimal(20,8)").alias("qty"),
        F.col("t.quoteQty").try_cast("decimal(20,8)").alias("quote_qty"),
    )


def ohlc_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Coin OHLC rows from positional [ms, open, high, low, close] arrays."""
    payloads = json_arrays(_log(spark, root), "coins/ohlc")
    rows = payloads.select(
        "payload_id",
        "fetched_at",
        param("id").alias("coin_id"),
        param("vs_currency").alias("vs_currency"),
        F.explode(F.from_json("body", "array<array<double>>")).alias("a"),
    )
    typed = rows.select(
        "payload_id",
        "fetched_at",
        "coin_id",
        "vs_currency",
        F.timestamp_millis(F.col("a")[0].cast("bigint")).alias("time"),
        *[F.col("a")[i].alias(n) for i, n in enumerate(["open", "high", "low", "close"], start=1)],
    )
    return latest_payload(typed, ["coin_id", "vs_currency", "time"]).select(
        "coin_id", "vs_currency", "time", "open", "high", "low", "close"
    )


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Company attributes (attribute, value text) per equity from its latest profile download."""
    payloads = json_objects(_log(spark, root), "company_info")
    decoded = payloads.withColumn("m", F.from_json("body", "map<string,string>"))
    decoded = decoded.filter(F.col("m").isNotNull() & ~F.map_contains_key("m", "Information"))
    newest = latest_per_snapshot(decoded, "symbol")
    return newest.select("symbol", F.explode("m").alias("attribute", "value"))


def payload_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The metadata that comes with each landed price series, as text, one row per payload.

    Vendors number the fields differently per endpoint ('3. Last Refreshed', '6. Last Refreshed'), so
    a field is found by the name behind its number.
    """
    names = {
        "information": ["Information"],
        "symbol": ["Symbol", "Digital Currency Code"],
        "market": ["Market Code"],
        "interval": ["Interval"],
        "output_size": ["Output Size"],
        "last_refreshed": ["Last Refreshed"],
        "time_zone": ["Time Zone"],
    }
    payloads = _log(spark, root).where((F.col("http_status") == 200) & is_json_object("body"))
    top = F.from_json("body", "struct<`Meta Data`: map<string,string>>")
    found = payloads.select("payload_id", "endpoint", top["Meta Data"].alias("meta")).where("meta is not null")
    entries = F.map_entries("meta")

    def field(wanted: list[str]) -> Column:
        fitting = F.filter(entries, lambda e: F.regexp_replace(e["key"], r"^[0-9]+\. ", "").isin(wanted))
        return F.get(fitting, 0)["value"]

    return found.select("payload_id", "endpoint", *[field(wanted).alias(name) for name, wanted in names.items()])


def quote_currency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of quote currencies in all rate maps of each base currency; 0 if they are all empty."""
    decoded = F.from_json("body", "base string, date string, rates map<string,double>")
    found = json_objects(_log(spark, root), "latest_rates").select(decoded.alias("d")).where("d.base is not null and d.date is not null and d.rates is not null")
    codes = found.select("d.base", F.explode_outer(F.map_keys("d.rates")).alias("code"))
    return codes.groupBy("base").agg(F.count_distinct("code").alias("n"))


CSV_ENDPOINTS = {"IPO_CALENDAR": len(IPO_COLUMNS)}


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload with its outcome: empty, malformed, refusal, repeat or data.

    The first rule that applies wins: 'empty' (not HTTP 200, or a blank body), 'malformed' (not
    one complete JSON value; CSV endpoints: not seven fields per line), 'refusal' (a JSON object
    with a top-level 'Information' key), 'repeat' (an earlier payload, by fetched_at then
    payload_id, with the same endpoint, params and body that is neither empty nor malformed),
    else 'data'. The body is reduced to a digest before the repeat check shuffles, and the
    earliest payload per digest is found by an aggregate (map-side combined), so a body repeated
    across a large share of all payloads is not gathered into one task.
    """
    blank = F.coalesce(trimmed("body") == "", F.lit(True))
    json_ok = is_complete_json("body")
    csv_ok = F.lit(False)
    for ep, n in CSV_ENDPOINTS.items():
        csv_ok = F.when(F.col("endpoint") == ep, is_valid_csv("body", n)).otherwise(csv_ok)
    valid = F.when(F.col("endpoint").isin(list(CSV_ENDPOINTS)), csv_ok).otherwise(json_ok)
    top = F.from_json(F.when(F.substring(trimmed("body"), 1, 1) == "{", F.col("body")), "map<string,string>")
    refusal = F.coalesce(F.map_contains_key(top, "Information"), F.lit(False))
    base = (
        F.when((F.col("http_status") != 200) | blank, F.lit("empty"))
        .when(~valid, F.lit("malformed"))
        .when(~F.col("endpoint").isin(list(CSV_ENDPOINTS)) & refusal, F.lit("refusal"))
        .otherwise(F.lit("data"))
    )
    digest = F.sha2(F.concat_ws("\u0000", F.col("endpoint"), F.coalesce("params", F.lit("\u0001")), F.col("body")), 256)
    narrow = payloads.select("payload_id", "endpoint", "fetched_at", base.alias("_base"), digest.alias("_digest"))
    usable = narrow.filter(F.col("_base").isin("refusal", "data"))
    first = usable.groupBy("_digest").agg(
        F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("_first_id")
    )
    joined = narrow.join(first, "_digest", "left")
    repeat = (F.col("_base") == "data") & (F.col("payload_id") != F.col("_first_id"))
    outcome = F.when(repeat, F.lit("repeat")).otherwise(F.col("_base"))
    return joined.select("payload_id", "endpoint", "fetched_at", outcome.alias("outcome"))


def route_payloads(payloads: DataFrame, outcomes: DataFrame, target: str) -> dict[str, str]:
    """Write data payloads partitioned by endpoint and the quarantine of empty, malformed and
    refused payloads (with their outcome); repeats are skipped."""
    tagged = payloads.join(outcomes.select("payload_id", "outcome"), "payload_id")
    paths = {"data": f"{target}/data", "quarantine": f"{target}/quarantine"}
    tagged.filter(F.col("outcome") == "data").drop("outcome").write.partitionBy("endpoint").parquet(paths["data"])
    tagged.filter(F.col("outcome").isin("empty", "malformed", "refusal")).write.parquet(paths["quarantine"])
    return paths


def triage_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed payload, route data to per-endpoint folders, quarantine the rest."""
    payloads = _log(spark, root)
    target = run_folder(spark, "triage_payloads")
    outcomes = classify_payloads(payloads)
    outcomes.write.parquet(f"{target}/outcomes")
    written = spark.read.parquet(f"{target}/outcomes")
    route_payloads(payloads, written, target)
    return written


def refetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Vendor requests that never brought usable data, with how often they were tried and the last failure.

    A request is a source, endpoint and parameters. One usable answer at any time takes it off the list.
    """
    payloads = _log(spark, root)
    tried = payloads.select("payload_id", "source", "params").join(classify_payloads(payloads), "payload_id")
    usable = F.col("outcome").isin("data", "repeat")
    requests = tried.groupBy("source", "endpoint", "params").agg(
        F.count("*").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.max_by("outcome", F.struct("fetched_at", "payload_id")).alias("last_outcome"),
        F.bool_or(usable).alias("usable"),
    )
    return requests.where("not usable").drop("usable")


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field in the landed JSON payloads with its type, to notice when a vendor changes its format."""
    return field_inventory(_log(spark, root).where("http_status = 200"))
