"""Jobs over published reference exchange rates (``fx_releases``) and currency conversion.

Rate tables are keyed by currency pair and business day, so they are bounded by the calendar
(about 260 rows per pair and year) however large the price data they are joined to becomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.fx import asof_rate_by_date, convert_prices
from tidemark.operators.latest import latest_per_key
from tidemark.operators.returns import log_returns as log_rtn
from tidemark.operators.returns import simple_returns as simple_rtn
from tidemark.plans.quote_jobs import quotes
from tidemark.plans.storage import run_folder
from tidemark.sources import read_table


def rates(spark: SparkSession, root: str) -> DataFrame:
    """One rate per (base, quote, date): the latest publication; a null rate is kept.

    Partitioned by pair first, so per-pair windows downstream reuse the dedup's shuffle.
    """
    fx = read_table(spark, root, "fx_releases").repartition("base", "quote")
    return latest_per_key(fx, ["base", "quote", "date"], ["published_at"]).select("base", "quote", "date", "rate")


def pair_rates(spark: SparkSession, root: str, base: str, quote: str) -> DataFrame:
    fx = read_table(spark, root, "fx_releases").filter((F.col("base") == base) & (F.col("quote") == quote))
    return latest_per_key(fx, ["base", "quote", "date"], ["published_at"]).select("base", "quote", "date", "rate")


def ingest_fx_history(spark: SparkSession, root: str) -> DataFrame:
    """Land published rates as one rate per pair and day (latest publication wins)."""
    path = f"{run_folder(spark, 'ingest_fx_history')}/fx_rates"
    rates(spark, root).repartition("base", "quote").sortWithinPartitions("base", "quote", "date").write.parquet(path)
    return spark.read.parquet(path)


def fx_history(spark: SparkSession, root: str, base: str = "USD", quote: str = "EUR") -> DataFrame:
    """Daily reference rates of one pair over the whole history."""
    return pair_rates(spark, root, base, quote)


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple returns of every rate series, the rate carried forward over nulls."""
    return simple_rtn(rates(spark, root), ["base", "quote"], ["date"], "rate", "simple_rtn", fill=True)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns of every rate series, nothing filled."""
    return log_rtn(rates(spark, root), ["base", "quote"], ["date"], "rate", "log_rtn")


def cross_rates(spark: SparkSession, root: str, via: str = "EUR") -> DataFrame:
    """Rates between every ordered pair of currencies quoted against ``via`` on the same day.

    The pair list comes from the distinct quote currencies (a bounded set: currency codes), and
    each side is attached by an equi-join on (currency, date); no join emits pairs per day.
    """
    legs = rates(spark, root).filter((F.col("base") == via) & F.col("rate").isNotNull()).select("quote", "date", "rate")
    codes = legs.select("quote").distinct()
    pairs = codes.select(F.col("quote").alias("a")).join(codes.select(F.col("quote").alias("b")), F.col("a") != F.col("b"))
    a = legs.select(F.col("quote").alias("a"), "date", F.col("rate").alias("ra"))
    b = legs.select(F.col("quote").alias("b"), "date", F.col("rate").alias("rb"))
    out = a.join(F.broadcast(pairs), "a").join(b, ["b", "date"])
    return out.select(
        F.col("a").alias("base"), F.col("b").alias("quote"), "date", (F.col("rb") / F.col("ra")).alias("rate")
    )


def attach_fx_rate(spark: SparkSession, root: str, base: str = "USD", quote: str = "EUR") -> DataFrame:
    """Every daily quote with the last known ``base``/``quote`` rate on or before its date.

    The per-day lookup table has one row per calendar day, so broadcasting it is bounded by the
    date range, not by the number of quotes.
    """
    q = quotes(spark, root).select("symbol", "date")
    lookup = asof_rate_by_date(q, pair_rates(spark, root, base, quote))
    return q.join(F.broadcast(lookup), "date", "left").select("symbol", "date", "rate", "rate_date")


def _listing_currency(spark: SparkSession, root: str) -> DataFrame:
    inst = read_table(spark, root, "instruments")
    return inst.select("symbol", "asset_class", F.upper(F.trim("currency")).alias("currency"))


def convert_currency(spark: SparkSession, root: str, base: str = "USD", quote: str = "EUR") -> DataFrame:
    """Open, high and low of ``base``-listed equities converted at the same day's rate."""
    usd = _listing_currency(spark, root).filter(F.col("currency") == base).select("symbol")
    q = quotes(spark, root).join(usd, "symbol", "left_semi").select("symbol", "date", "open", "high", "low")
    rate = pair_rates(spark, root, base, quote)
    converted = convert_prices(q, rate, ["open", "high", "low"], "_eur", rate_column="usd_eur")
    return converted.select("symbol", "date", "open", "high", "low", "usd_eur", "open_eur", "high_eur", "low_eur")


def convert_by_listing_currency(spark: SparkSession, root: str, target: str = "EUR") -> DataFrame:
    """Every equity's close in ``target`` at the reference rate of its listing currency that day.

    Rates are the ``target``-based table (units of currency per ``target``), so the close is
    divided by the rate; ``target`` itself has rate 1. No carrying forward.
    """
    inst = _listing_currency(spark, root).filter(F.col("asset_class") == "equity").select("symbol", "currency")
    q = quotes(spark, root).join(inst, "symbol")
    legs = rates(spark, root).filter(F.col("base") == target).select(F.col("quote").alias("currency"), "date", F.col("rate").alias("_r"))
    j = q.join(legs, ["currency", "date"], "left")
    eur_rate = F.when(F.col("currency") == target, F.lit(1.0)).otherwise(F.col("_r"))
    j = j.withColumn("eur_rate", eur_rate)
    return j.select("symbol", "date", "currency", "close", "eur_rate", F.try_divide("close", "eur_rate").alias("close_eur"))
