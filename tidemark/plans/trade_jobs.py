"""Jobs over raw exchange trades (``trade_ticks``): landing, bars, daily summaries, checks.

Trades arrive as text with copies and redeliveries; every job first collapses them to one clean
trade per ``(symbol, id)`` (see ``tidemark.operators.trades``). Jobs that need a per-pair order
(tick, volume and dollar bars, running totals) cluster the rows by ``(symbol, minute)`` once and
use block prefix sums, so a pair holding a large share of all trades is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import epoch_ms_to_ts, log_ratio, order_key, utc_date, utc_timestamp
from tidemark.llm.membership import mark_possible
from tidemark.operators import bars, imbalance
from tidemark.operators.ordering import running_totals
from tidemark.operators.trades import (
    MINUTE_MS,
    TOTAL_TYPE,
    block_start,
    clean_trades,
    first_copies,
    with_block,
)
from tidemark.plans.storage import run_folder
from tidemark.session import cut_lineage
from tidemark.sources import read_table

TRADE_COLUMNS = ["symbol", "id", "time", "price", "qty", "quote_qty"]
BAR_OUTPUT = ["open", "high", "low", "close", "vwap", "vol", "cnt"]


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


LANDED_SCHEMA = (
    "symbol string, id bigint, time timestamp, price decimal(20,8), qty decimal(20,8), quote_qty decimal(20,8), "
    "first_received_at timestamp, is_buyer_maker boolean, valid boolean, trade_date date"
)


def land_trades(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write the typed trades table and the quarantine of invalid raw rows under ``target``.

    Returns the two table locations. Copies are collapsed once. Trades are partitioned by validity and
    UTC trade date, so later jobs (see ``landed_trades``) prune by day; a day gets as many files as its
    size asks for. The few invalid trades are then matched with the raw rows, most of which a filter
    rules out before the join.
    """
    ticks = _ticks(spark, root)
    paths = {"trades": f"{target}/trades", "quarantine": f"{target}/quarantine"}
    typed = first_copies(ticks, keep=("is_buyer_maker",)).withColumn("time", epoch_ms_to_ts("time_ms"))
    landed = typed.withColumn("trade_date", utc_date("time")).select(*[f.split()[0] for f in LANDED_SCHEMA.split(", ")])
    landed.hint("rebalance", "valid", "trade_date").write.option("compression", "zstd").partitionBy("valid", "trade_date").parquet(paths["trades"])
    refused = _stored(spark, paths["trades"]).where("not valid").select("symbol", "id")
    key = F.xxhash64("symbol", "id").alias("_key")
    suspects = mark_possible(ticks.select("*", key), "_key", refused.select(key)).where("possible").select(ticks.columns)
    suspects.join(refused, ["symbol", "id"], "left_semi").write.parquet(paths["quarantine"])
    return paths


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def landed_trades(spark: SparkSession, path: str) -> DataFrame:
    """The valid trades of a table written by ``land_trades``, ready for the bar operators."""
    return _stored(spark, path).where("valid").withColumn("time_ms", F.unix_millis("time"))


def ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    """Land raw trades as a typed, deduplicated table with invalid trades quarantined."""
    paths = land_trades(spark, root, run_folder(spark, "ingest_trades"))
    return landed_trades(spark, paths["trades"]).select(*TRADE_COLUMNS, "first_received_at")


def publish_bars(spark: SparkSession, root: str) -> DataFrame:
    """Land raw trades once, then write time, tick, volume and dollar bars of every pair from that table."""
    target = run_folder(spark, "publish_bars")
    trades = landed_trades(spark, land_trades(spark, root, target)["trades"])
    table = bars.bars_of_all_kinds(trades)
    table.write.option("compression", "zstd").partitionBy("kind").parquet(f"{target}/bars")
    return spark.read.schema(table.schema).parquet(f"{target}/bars").select("symbol", "kind", "bar", "time", *BAR_OUTPUT)


def compare_bar_kinds(spark: SparkSession, root: str) -> DataFrame:
    """How close to normal the returns of time, tick, volume and dollar bars are, per pair.

    Returns are logarithms between the closes of neighbouring bars. A kurtosis near 3 and a small
    Jarque-Bera statistic speak for a normal distribution.
    """
    table = publish_bars(spark, root).select("symbol", "kind", "bar", utc_date("time").alias("day"), "close")
    # A busy pair has too many bars for one task, so bars follow each other within days, and days within pairs.
    table = table.withColumn("before", F.lag("close").over(Window.partitionBy("symbol", "kind", "day").orderBy("bar")))
    last = table.groupBy("symbol", "kind", "day").agg(F.max_by("close", "bar").alias("last"))
    days = Window.partitionBy("symbol", "kind").orderBy("day")
    carried = last.select("symbol", "kind", "day", F.lag("last").over(days).alias("carried"))
    returns = table.join(carried, ["symbol", "kind", "day"]).withColumn("r", log_ratio(F.col("close"), F.coalesce("before", "carried")))
    measured = returns.groupBy("symbol", "kind").agg(
        F.count("*").alias("n_bars"), F.count("r").alias("n_returns"), F.stddev_samp("r").alias("sd"),
        F.skewness("r").alias("skew"), F.kurtosis("r").alias("excess"), (F.min("r") < F.max("r")).alias("varied"),
    )
    normality = F.col("n_returns") / 6 * (F.col("skew") ** 2 + F.col("excess") ** 2 / 4)
    varied = {"kurtosis": F.when(F.col("varied"), F.col("excess") + 3), "jarque_bera": F.when(F.col("varied"), normality)}
    return measured.select("symbol", "kind", "n_bars", "n_returns", "sd", *[c.alias(name) for name, c in varied.items()])


def bar_imbalance(spark: SparkSession, root: str, size: int = 50_000) -> DataFrame:
    """Quantity that buyers and sellers initiated in every dollar bar, and how far they are out of balance.

    The seller initiates a trade if the buyer's order was already in the book (``is_buyer_maker``).
    """
    trades = landed_trades(spark, land_trades(spark, root, run_folder(spark, "bar_imbalance"))["trades"])
    totals = running_totals(trades, ["symbol"], ["time_ms", "id"], {"_value": "quote_qty"}, block_ms=MINUTE_MS)
    sold = F.coalesce("is_buyer_maker", F.lit(False))

    def volume(side: Column) -> Column:
        return F.sum(F.when(side, F.col("qty")).otherwise(F.lit(0).cast("decimal(20,8)"))).cast(TOTAL_TYPE)

    sides = totals.groupBy("symbol", F.expr(f"cast(_value div cast('{size}' as decimal(20,8)) as bigint)").alias("bar")).agg(
        F.max("time").alias("time"),
        volume(~sold).alias("buy_vol"),
        volume(sold).alias("sell_vol"),
        F.count_if(~sold).alias("buy_cnt"),
        F.count_if(sold).alias("sell_cnt"),
    )
    buy, sell = F.col("buy_vol").cast("double"), F.col("sell_vol").cast("double")
    return sides.withColumn("imbalance", F.try_divide((F.col("buy_vol") - F.col("sell_vol")).cast("double"), buy + sell))


def imbalance_bars(spark: SparkSession, root: str, size: int = 50_000) -> DataFrame:
    """Bars that end when buying and selling in a pair differ by ``size`` quote units since the bar began."""
    return imbalance.imbalance_bars(first_copies(_ticks(spark, root), keep=("is_buyer_maker",)).where("valid"), size)


def write_tape(trades: DataFrame, path: str) -> None:
    """Write the trades of all pairs as one tape, numbered from 1 in (time, symbol, id) order.

    Each file holds an unbroken stretch of the tape in order, so its smallest and largest ``seq`` and
    ``time`` tell readers whether they can skip it. There is a file for each shuffle partition, or more
    if these are large.
    """
    numbered = running_totals(trades, [], ["time_ms", "symbol", "id"], {}, block_ms=MINUTE_MS, position="_pos")
    tape = numbered.select((F.col("_pos") + 1).alias("seq"), *TRADE_COLUMNS)
    files = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tape.repartitionByRange(files, "seq").sortWithinPartitions("seq").write.option("maxRecordsPerFile", 5_000_000).parquet(path)


def trade_tape(spark: SparkSession, root: str) -> DataFrame:
    """All pairs' trades merged into one numbered tape in time order, stored so that readers skip files."""
    target = run_folder(spark, "trade_tape")
    trades = landed_trades(spark, land_trades(spark, root, target)["trades"])
    write_tape(trades, f"{target}/tape")
    return spark.read.parquet(f"{target}/tape")


def time_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC, VWAP, volume and count bars per pair; empty minutes have no row."""
    trades = clean_trades(_ticks(spark, root))
    return bars.period_bars(trades, MINUTE_MS, label="minute")


def time_bars_filled(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars with empty minutes between a pair's first and last trade filled."""
    return bars.fill_empty_periods(time_bars(spark, root), "minute", "1 minute")


def _ordered_trades(spark: SparkSession, root: str) -> DataFrame:
    """Clean trades for jobs that need per-pair running totals.

    The block prefix sum reads the trades twice (in-block windows and block totals), so the
    deduplicated trades are checkpointed once instead of being parsed and deduplicated twice.
    """
    return cut_lineage(clean_trades(_ticks(spark, root)))


def tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of fifty consecutive trades per pair."""
    trades = _ordered_trades(spark, root)
    return bars.tick_bars(trades, 50, block_ms=MINUTE_MS)


def volume_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars cut where a pair's running quantity crosses a multiple of one unit."""
    trades = _ordered_trades(spark, root)
    return bars.volume_bars(trades, 1, block_ms=MINUTE_MS)


def dollar_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars cut where a pair's running traded value crosses a multiple of 50,000."""
    trades = _ordered_trades(spark, root)
    return bars.dollar_bars(trades, 50_000, block_ms=MINUTE_MS)


def ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close per pair (UTC days)."""
    trades = clean_trades(_ticks(spark, root))
    ordk = order_key("time_ms", "id")
    return trades.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.min_by("price", ordk).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", ordk).alias("close"),
    )


def vwap(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity-weighted average price and traded quantity per pair."""
    trades = clean_trades(_ticks(spark, root))
    agg = trades.groupBy("symbol", utc_date("time").alias("day")).agg(
        bars.traded_value().alias("_pq"),
        F.sum("qty").cast(TOTAL_TYPE).alias("qty_total"),
    )
    return agg.select(
        "symbol",
        "day",
        F.try_divide(F.col("_pq").cast("double"), F.col("qty_total").cast("double")).alias("vwap"),
        "qty_total",
    )


def cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running traded quantity and value per pair, trade by trade, in (time, id) order."""
    trades = _ordered_trades(spark, root)
    cum = running_totals(
        trades, ["symbol"], ["time_ms", "id"], {"cum_qty": "qty", "cum_quote_qty": "quote_qty"}, block_ms=MINUTE_MS
    )
    return cum.select(
        "symbol", "id", F.col("cum_qty").cast(TOTAL_TYPE).alias("cum_qty"), F.col("cum_quote_qty").cast(TOTAL_TYPE).alias("cum_quote_qty")
    )


def recent_trades(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The latest ``n`` trades of every pair.

    ``row_number() <= n`` lets Spark insert a partial per-partition group limit before the
    shuffle, so at most ``n`` rows per pair and input partition are moved.
    """
    trades = clean_trades(_ticks(spark, root))
    w = Window.partitionBy("symbol").orderBy(F.col("time_ms").desc(), F.col("id").desc())
    return trades.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select(*TRADE_COLUMNS)


def late_trades(spark: SparkSession, root: str, lateness_ms: int = 600_000) -> DataFrame:
    """Trades whose first copy arrived more than ``lateness_ms`` after the trade time."""
    trades = first_copies(_ticks(spark, root))
    delay_us = F.unix_micros("first_received_at") - F.col("time_ms") * 1000
    return trades.filter(delay_us > lateness_ms * 1000).select(
        "symbol",
        "id",
        epoch_ms_to_ts("time_ms").alias("time"),
        "first_received_at",
        F.floor(delay_us / 1000).cast("bigint").alias("delay_ms"),
    )


def trade_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: landed rows, distinct trades, exact repeated rows and redelivered trades.

    The rows are hash-partitioned by ``(symbol, id)`` once; the whole-row distinct and the per
    trade counts both run inside that partitioning.
    """
    ticks = _ticks(spark, root).repartition("symbol", "id")
    rows = ticks.groupBy(*ticks.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_trade = rows.groupBy("symbol", "id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("received_at").alias("_arrivals"),
    )
    return per_trade.groupBy("symbol").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_trades"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("n_exact_repeats"),
        F.count(F.when(F.col("_arrivals") > 1, 1)).alias("n_redelivered"),
    )


def rolling_vwap(spark: SparkSession, root: str, width_minutes: int = 5) -> DataFrame:
    """VWAP over ``width_minutes``-minute windows sliding by one minute.

    Trades are first reduced to per-minute sums; each minute's sums then feed the
    ``width_minutes`` windows that contain it, so the fan-out is on minute rows, not trades.
    """
    trades = with_block(clean_trades(_ticks(spark, root)), MINUTE_MS)
    minutes = trades.groupBy("symbol", "block").agg(
        bars.traded_value().alias("_pq"),
        F.sum("qty").alias("_q"),
        F.count(F.lit(1)).alias("_n"),
    )
    offsets = F.sequence(F.lit(0), F.lit(width_minutes - 1))
    fanned = minutes.withColumn("_k", F.explode(offsets)).withColumn(
        "window_start", epoch_ms_to_ts(F.col("block") - F.col("_k") * MINUTE_MS)
    )
    agg = fanned.groupBy("symbol", "window_start").agg(
        F.sum("_pq").alias("_pq"), F.sum("_q").cast(TOTAL_TYPE).alias("vol"), F.sum("_n").cast("bigint").alias("cnt")
    )
    return agg.select(
        "symbol",
        "window_start",
        F.try_divide(F.col("_pq").cast("double"), F.col("vol").cast("double")).alias("vwap"),
        "vol",
        "cnt",
    )


def intraday_realized_volatility(spark: SparkSession, root: str, bar_minutes: int = 5) -> DataFrame:
    """Daily realized volatility from log returns between consecutive 5-minute bar closes.

    Bars are computed with a map-side combine. Returns between bars of the same UTC day come
    from a window per (pair, day), at most 288 bars; a day's first return uses the last close
    of the pair's previous day with bars, taken from a one-row-per-day table. No window spans a
    pair's whole history.
    """
    width = bar_minutes * MINUTE_MS
    trades = clean_trades(_ticks(spark, root))
    ordk = order_key("time_ms", "id")
    closes = trades.groupBy("symbol", block_start("time_ms", width).alias("bar_ms")).agg(
        F.max_by("price", ordk).alias("close")
    ).withColumn("day", utc_date(epoch_ms_to_ts("bar_ms")))
    in_day = Window.partitionBy("symbol", "day").orderBy("bar_ms")
    closes = closes.withColumn("_prev", F.lag("close").over(in_day))
    day_last = closes.groupBy("symbol", "day").agg(F.max_by("close", "bar_ms").alias("_last"))
    carried = day_last.select(
        "symbol", "day", F.lag("_last").over(Window.partitionBy("symbol").orderBy("day")).alias("_carry")
    )
    joined = closes.join(carried, ["symbol", "day"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    ratio = F.try_divide(F.col("close").cast("double"), prev.cast("double"))
    rets = joined.select("symbol", "day", F.when(ratio > 0, F.ln(ratio)).alias("r")).filter(F.col("r").isNotNull())
    return rets.groupBy("symbol", "day").agg(
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rv"), F.count(F.lit(1)).alias("n_returns")
    )


def trade_size_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade value per pair and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    hot pair-day never collects its trades in one place; the rank error is at most n/accuracy. The
    sketch works in doubles, so its values are looked up among the trades to return exact decimals.
    """
    trades = clean_trades(_ticks(spark, root)).select(
        "symbol", utc_date("time").alias("day"), "quote_qty", F.col("quote_qty").cast("double").alias("_value")
    )
    sketch = trades.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    found = trades.join(sketch, ["symbol", "day"]).where(F.array_contains("_q", F.col("_value")))
    exact = [F.min(F.when(F.col("_value") == F.col("_q")[i], F.col("quote_qty"))).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    return found.groupBy("symbol", "day", "n_trades").agg(*exact)


BAR_TABLE_COLUMNS = ["symbol", "minute", *BAR_OUTPUT]


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars of landed trades, worked out in as many stretches of time as there are shuffle partitions.

    Most bars of most pairs hold one or two trades, so a task has about as many bars in memory as it
    reads trades, and landed files are small for their trades. A stretch also falls into few days, which
    keeps the number of files low when the bars are written by day.
    """
    stretches = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = with_block(trades, MINUTE_MS).repartitionByRange(stretches, "block", "symbol")
    return bars.period_bars(spread, MINUTE_MS, label="minute")


def write_bar_table(bar_rows: DataFrame, path: str, replace_days: bool = False) -> None:
    """Write a one-minute bar table partitioned by UTC day of the bar.

    A new table fails if ``path`` exists. With ``replace_days`` the day partitions present in
    ``bar_rows`` replace the same days of the table at ``path`` and all other days stay as they
    are (dynamic partition overwrite).
    """
    writer = bar_rows.withColumn("day", utc_date("minute")).write.partitionBy("day")
    if replace_days:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def backfill_bars(spark: SparkSession, table: str, trades: DataFrame, start: str, end: str, staging: str) -> None:
    """Recompute the bars whose minute starts in ``[start, end)`` and replace exactly those.

    Only the day partitions overlapping the range are read and rewritten (dynamic partition
    overwrite); bars of those days outside the range are carried over unchanged, and a stored
    bar in the range with no trades left disappears, also if its day has no other bars. The merged days are first written to
    ``staging`` so the rewrite never reads the files it replaces. Running it again with the same
    trades writes the same content.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    minute = F.date_trunc("minute", "time")
    fresh = minute_bars(trades.filter((minute >= lo) & (minute < hi)))
    first_day = spark.range(1).select(utc_date(lo).alias("d"), utc_date(hi - F.expr("interval 1 millisecond")).alias("e"))
    days = first_day.select(F.explode(F.sequence("d", "e")).alias("day"))
    stored = spark.read.parquet(table).join(F.broadcast(days), "day", "left_semi")
    kept = stored.filter(~((F.col("minute") >= lo) & (F.col("minute") < hi)))
    merged = kept.select(*BAR_TABLE_COLUMNS).unionByName(fresh.select(*BAR_TABLE_COLUMNS))
    write_bar_table(merged, staging)
    staged = spark.read.schema(stored.select(*BAR_TABLE_COLUMNS, "day").schema).parquet(staging)
    emptied = stored.select("day").distinct().join(staged.select("day").distinct(), "day", "left_anti").collect()
    write_bar_table(staged.drop("day"), table, replace_days=True)
    for row in emptied:
        staged.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={row.day}")


def backfill_bars_range(
    spark: SparkSession,
    root: str,
    stored_before: str = "2024-06-10 12:00:00",
    start: str = "2024-06-09 00:00:00",
    end: str = "2024-06-10 00:00:00",
) -> DataFrame:
    """Build a bar table from trades received before ``stored_before``, then recompute one range of it
    from all trades, late ones included; returns the final table.

    Trades are landed once. The backfill then reads only the days of its range from that table.
    """
    base = run_folder(spark, "backfill_bars_range")
    trades = landed_trades(spark, land_trades(spark, root, base)["trades"])
    table = f"{base}/bars"
    early = trades.filter(F.col("first_received_at") < utc_timestamp(stored_before))
    write_bar_table(minute_bars(early), table)
    days = F.col("trade_date").between(utc_date(utc_timestamp(start)), utc_date(utc_timestamp(end)))
    backfill_bars(spark, table, trades.where(days), start, end, f"{base}/staging")
    return spark.read.parquet(table).select(*BAR_TABLE_COLUMNS)
