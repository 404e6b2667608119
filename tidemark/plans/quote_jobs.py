"""Jobs over downloaded daily equity quotes (``daily_quotes``).

Every job starts from the same landing rule: one row per ``(symbol, date)``, the latest download
(greatest ``fetched_at``) winning, NaN read as null. After that rule a series holds at most one
row per calendar day, so windows per symbol are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import nulls_from_nan, rounded, safe_ratio
from tidemark.operators.adjust import split_adjust
from tidemark.operators.correlation import pairwise_correlation
from tidemark.operators.fills import backward_fill as bfill
from tidemark.operators.fills import forward_fill as ffill
from tidemark.operators.fills import interpolate_linear as interp
from tidemark.operators.latest import latest_per_key
from tidemark.operators.resample import aggregate_by_period as by_period
from tidemark.operators.resample import month_calendar, resample_last as resample
from tidemark.operators.returns import log_returns, simple_returns
from tidemark.operators.stats import ewma_variance
from tidemark.plans.storage import run_folder
from tidemark.sources import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
QUOTE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def latest_quotes(raw: DataFrame) -> DataFrame:
    """One row per (symbol, date) from the latest download, NaN as null; keeps fetched_at.

    Rows are hash-partitioned by symbol first: that satisfies both this per-(symbol, date)
    aggregate and the per-symbol windows most quote jobs run next, so one shuffle serves both.
    A symbol holds at most one row per calendar day and download, so the partitioning is
    bounded by the calendar.
    """
    return nulls_from_nan(latest_per_key(raw.repartition("symbol"), ["symbol", "date"], ["fetched_at"]), PRICE_COLUMNS)


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return latest_quotes(read_table(spark, root, "daily_quotes"))


def write_prices(df: DataFrame, path: str, replace_years: bool = False) -> None:
    """Write a prices table partitioned by year, each file sorted by symbol and date.

    A new table fails if ``path`` exists. With ``replace_years`` the year partitions present in
    ``df`` replace the same years of the table at ``path``; other years stay as they are.
    """
    out = df.withColumn("year", F.year("date")).repartition("year", "symbol").sortWithinPartitions("symbol", "date")
    writer = out.write.partitionBy("year")
    if replace_years:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("year")


def ingest_daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Land daily quotes as one typed price row per (symbol, date), latest download winning."""
    raw = read_table(spark, root, "daily_quotes")
    path = f"{run_folder(spark, 'ingest_daily_quotes')}/prices"
    write_prices(latest_quotes(raw), path)
    return read_prices(spark, path)


def merge_prices(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge downloaded rows into prices: per (symbol, date) the later fetched_at wins.

    New keys are inserted. Merging the same updates again gives the same rows, since a row
    only replaces a stored row with an earlier ``fetched_at``.
    """
    cols = current.columns
    both = current.unionByName(latest_quotes(updates.select(*cols)))
    return latest_per_key(both, ["symbol", "date"], ["fetched_at"]).select(*cols)


def upsert_prices(spark: SparkSession, table: str, updates: DataFrame, staging: str) -> None:
    """Merge ``updates`` into the year-partitioned prices table at ``table``.

    Only the years the updates touch are read, merged and replaced (dynamic partition
    overwrite); other years are left as they are. The merged years are written to ``staging``
    first so the table is never rewritten while it is being read.
    """
    years = updates.select(F.year("date").alias("year")).distinct()
    current = spark.read.parquet(table).join(F.broadcast(years), "year", "left_semi").drop("year")
    write_prices(merge_prices(current, updates), staging)
    write_prices(spark.read.parquet(staging).drop("year"), table, replace_years=True)


def upsert_daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Build a prices table from each symbol's first download, then merge the later downloads.

    The second merge of the same rows must leave the table unchanged.
    """
    raw = read_table(spark, root, "daily_quotes")
    first_fetch = Window.partitionBy("symbol")
    marked = raw.withColumn("_first", F.col("fetched_at") == F.min("fetched_at").over(first_fetch))
    initial = latest_quotes(marked.filter("_first").drop("_first"))
    later = marked.filter(~F.col("_first")).drop("_first")
    base = run_folder(spark, "upsert_daily_quotes")
    table = f"{base}/prices"
    write_prices(initial, table)
    upsert_prices(spark, table, later, f"{base}/staging-1")
    upsert_prices(spark, table, later, f"{base}/staging-2")
    return read_prices(spark, table)


def price_history(spark: SparkSession, root: str, start: str = "2010-01-01", end: str = "2023-10-01") -> DataFrame:
    """Daily OHLCV of all equities with ``start <= date < end``."""
    q = quotes(spark, root)
    return q.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))).select(*QUOTE_COLUMNS)


def time_slice(spark: SparkSession, root: str, end: str = "2017-01-01") -> DataFrame:
    """Daily quotes up to and including ``end``."""
    return quotes(spark, root).filter(F.col("date") <= F.lit(end).cast("date")).select(*QUOTE_COLUMNS)


def first_observations(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` quotes of every equity by date."""
    w = Window.partitionBy("symbol").orderBy("date")
    q = quotes(spark, root)
    return q.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select(*QUOTE_COLUMNS)


def sample_rows(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``min(n, count)`` distinct quotes per equity.

    Quotes are ranked by a 64-bit hash of (seed, symbol, date), so the choice depends only on
    the seed and the keys, never on partitioning, and every quote can be chosen.
    """
    q = quotes(spark, root)
    rank = F.xxhash64(F.lit(seed), F.col("symbol"), F.col("date"))
    w = Window.partitionBy("symbol").orderBy(rank, F.col("date"))
    return q.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select("symbol", "date", "close", "adj_close")


def observation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: distinct quote dates, dates with a close, first and last date."""
    q = quotes(spark, root)
    return q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count("close").alias("n_close"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close scaled by the vendor's adjustment factor adj_close / close."""
    q = quotes(spark, root)
    factor = safe_ratio(F.col("adj_close"), F.col("close"))
    q = q.withColumn("factor", factor)
    return q.select(
        "symbol",
        "date",
        *[(F.col(c) * F.col("factor")).alias(c) for c in ["open", "high", "low", "close"]],
        "volume",
        "factor",
    )


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple (carried forward) and log returns of every equity's adjusted close."""
    q = quotes(spark, root).select("symbol", "date", "adj_close")
    q = simple_returns(q, ["symbol"], ["date"], "adj_close", "simple_rtn", fill=True)
    return log_returns(q, ["symbol"], ["date"], "adj_close", "log_rtn")


def _daily_log_returns(spark: SparkSession, root: str) -> DataFrame:
    q = quotes(spark, root).select("symbol", "date", "adj_close")
    return log_returns(q, ["symbol"], ["date"], "adj_close", "r")


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sqrt(sum of squared daily log returns), not annualized, with the count."""
    r = _daily_log_returns(spark, root).filter(F.col("r").isNotNull())
    return r.groupBy("symbol", F.last_day("date").alias("month_end")).agg(
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("rv"), F.count(F.lit(1)).alias("n_returns")
    )


def annualized_volatility(spark: SparkSession, root: str, periods_per_year: int = 12) -> DataFrame:
    """Monthly realized volatility times sqrt(periods_per_year)."""
    rv = realized_volatility(spark, root)
    return rv.select("symbol", "month_end", (F.col("rv") * F.lit(math.sqrt(periods_per_year))).alias("rv"))


def resample_last(spark: SparkSession, root: str) -> DataFrame:
    """Monthly last non-null value of each column, labelled by month end, empty months kept."""
    q = quotes(spark, root)
    return resample(q, ["symbol"], "date", ["open", "high", "low", "close", "adj_close", "volume"])


def complete_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every month between each equity's first and last quote with its number of quotes."""
    q = quotes(spark, root)
    counts = q.groupBy("symbol", F.last_day("date").alias("month_end")).agg(F.count(F.lit(1)).alias("n_quotes"))
    cal = month_calendar(q, ["symbol"], "date")
    return cal.join(counts, ["symbol", "month_end"], "left").select(
        "symbol", "month_end", F.coalesce("n_quotes", F.lit(0)).cast("bigint").alias("n_quotes")
    )


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing closes filled with the last known close of the same equity."""
    q = quotes(spark, root).select("symbol", "date", "close")
    return ffill(q, ["symbol"], ["date"], "close", "close_ffill")


def backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing closes filled with the next known close of the same equity."""
    q = quotes(spark, root).select("symbol", "date", "close")
    return bfill(q, ["symbol"], ["date"], "close", "close_bfill")


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """Missing closes filled by straight lines between known closes, by row position."""
    q = quotes(spark, root).select("symbol", "date", "close")
    return interp(q, ["symbol"], ["date"], "close", "close_interp")


def quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Market days missing from a symbol's series strictly between its first and last quote.

    A market day is a date on which any symbol has a row. Each symbol's span is expanded to
    its calendar days (bounded by the span), then kept where the day is a market day and the
    symbol has no row: equi-joins only, no range join.
    """
    raw = read_table(spark, root, "daily_quotes").select("symbol", "date")
    have = raw.distinct()
    market_days = raw.select("date").distinct()
    span = raw.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inside = span.where(F.datediff("_last", "_first") > 1).select(
        "symbol", F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("date")
    ).filter(F.col("date").isNotNull())
    return inside.join(market_days, "date", "left_semi").join(have, ["symbol", "date"], "left_anti").select("symbol", "date")


def ohlc_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per quote and broken consistency rule; comparisons with null never break."""
    q = quotes(spark, root)
    o, h, lo, c = (F.col(x) for x in ["open", "high", "low", "close"])
    prices = [o, h, lo, c, F.col("adj_close")]
    rules = [
        ("high_below_low", h < lo),
        ("open_outside", (o < lo) | (o > h)),
        ("close_outside", (c < lo) | (c > h)),
        ("non_positive_price", reduce(lambda a, b: a | b, [F.coalesce(p <= 0, F.lit(False)) for p in prices])),
        ("negative_volume", F.col("volume") < 0),
        ("missing_close", c.isNull()),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return q.select("symbol", "date", F.explode(F.array_compact(broken)).alias("rule"))


def ewma_volatility(spark: SparkSession, root: str, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted daily volatility per equity, return by return."""
    r = _daily_log_returns(spark, root).select("symbol", "date", "r")
    v = ewma_variance(r, ["symbol"], ["date"], "r", "_v", decay)
    return v.select("symbol", "date", "r", F.sqrt("_v").alias("sigma"))


def return_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 1%, 5%, 50%, 95% and 99% quantiles of each equity's daily log returns.

    ``percentile_approx`` merges bounded partial sketches; each answer is a sample value whose
    rank is within ``n / accuracy`` of the target rank.
    """
    r = _daily_log_returns(spark, root).filter(F.col("r").isNotNull())
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    agg = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_returns"), F.percentile_approx("r", probs, accuracy).alias("_q")
    )
    names = ["q01", "q05", "q50", "q95", "q99"]
    return agg.select("symbol", "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quotes on the ex-dividend dates (corp_actions rows with dividends > 0)."""
    keys = read_table(spark, root, "corp_actions").filter(F.col("dividends") > 0).select("symbol", "date")
    return quotes(spark, root).join(keys, ["symbol", "date"], "left_semi").select(*QUOTE_COLUMNS)


def aggregate_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Monthly per-equity reducers over daily log returns: realized volatility, mean and count.

    Shows the reducer interface: any ``Column -> Column`` aggregate can be passed.
    """
    r = _daily_log_returns(spark, root).filter(F.col("r").isNotNull())
    reducers = {
        "realized_vol": lambda c: F.sqrt(F.sum(c * c)),
        "mean_return": F.avg,
        "n_returns": F.count,
    }
    return by_period(r, ["symbol"], "date", reducers, "r", period="month", label="month_end")


def return_correlation(spark: SparkSession, root: str, min_common: int = 20) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of equities (a < b) with at
    least ``min_common`` common return dates."""
    r = _daily_log_returns(spark, root).select("symbol", "date", "r")
    return pairwise_correlation(r, "symbol", "date", "r", min_common=min_common)


def _distinct_actions(spark: SparkSession, root: str) -> DataFrame:
    acts = read_table(spark, root, "corp_actions")
    return acts.dropDuplicates(["symbol", "date"])


def split_adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices back-adjusted for stock splits, so a series is comparable across splits.

    ``split_factor`` on a date is the product of the split ratios (new shares per old share)
    of every split with a later ex-date; prices are divided by it and volume multiplied.
    """
    q = quotes(spark, root).select("symbol", "date", "open", "high", "low", "close", "volume")
    splits = _distinct_actions(spark, root).select("symbol", "date", F.col("stock_splits").alias("ratio"))
    return split_adjust(q, splits, ["symbol"], "date", ["open", "high", "low", "close"], "volume")


def total_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily price and total returns of every equity, cash dividends added on their ex-dates.

    ``total_rtn = (close + dividend) / previous close - 1`` with the previous row's raw close;
    null when either close is missing or the previous close is 0.
    """
    q = quotes(spark, root).select("symbol", "date", "close")
    divs = _distinct_actions(spark, root).filter(F.col("dividends") != 0).select("symbol", "date", F.col("dividends").alias("dividend"))
    j = q.join(divs, ["symbol", "date"], "left").withColumn("dividend", F.coalesce("dividend", F.lit(0.0)))
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    j = j.withColumn("_prev", prev)
    return j.select(
        "symbol",
        "date",
        "close",
        "dividend",
        (safe_ratio(F.col("close"), F.col("_prev")) - 1).alias("price_rtn"),
        (safe_ratio(F.col("close") + F.col("dividend"), F.col("_prev")) - 1).alias("total_rtn"),
    )


def rounded_quotes(spark: SparkSession, root: str, digits: int = 3) -> DataFrame:
    """Daily quotes with every price rounded for display; a half, as written in decimal, goes to the even digit."""
    return quotes(spark, root).select("symbol", "date", *[rounded(c, digits).alias(c) for c in PRICE_COLUMNS], "volume")
