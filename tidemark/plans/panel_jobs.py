"""Research tables that join equities with other data: what was known, sectors, other vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import carried_change, nan_to_null, safe_ratio, utc_date
from tidemark.operators.asof import known_at
from tidemark.operators.latest import latest_per_key
from tidemark.operators.returns import log_returns, simple_returns
from tidemark.plans.cpi_jobs import HEADLINE
from tidemark.plans.payload_jobs import equity_daily, quarterly_earnings
from tidemark.plans.quote_jobs import quotes
from tidemark.sources import read_table


def point_in_time_panel(spark: SparkSession, root: str, target: str = "EUR", series: str = HEADLINE) -> DataFrame:
    """Monthly prices in ``target``, CPI and inflation per equity, as they were known at each month end.

    Rates and CPI values published after a month's last day (UTC) don't count for that month, and
    neither do later revisions; a null or NaN value is passed over in favour of the one before it.
    """
    known_close = F.when(F.col("close").isNotNull(), F.col("date"))
    prices = quotes(spark, root).groupBy("symbol", F.last_day("date").alias("month_end")).agg(F.max_by("close", known_close).alias("close"))
    listed = read_table(spark, root, "instruments").select("symbol", F.upper(F.trim("currency")).alias("currency"))
    panel = prices.join(listed, "symbol", "left")

    rates = read_table(spark, root, "fx_releases").where(F.col("base") == target).select(
        F.col("quote").alias("currency"), "date", "published_at", nan_to_null("rate").alias("rate"), utc_date("published_at").alias("known_on")
    )
    rate = known_at(panel.where("currency is not null"), rates.where("rate is not null"), ["currency"], "month_end", "known_on", ["date", "published_at"], ["rate"])

    releases = read_table(spark, root, "cpi_releases").where((F.col("series_id") == series) & (F.col("period_type") == "monthly"))
    cpi = releases.select(F.lit(series).alias("series"), F.trunc("date", "month").alias("cpi_month"), "released_on", nan_to_null("value").alias("cpi"))
    cpi = cpi.where("cpi is not null")
    months = panel.select("month_end").distinct().withColumn("series", F.lit(series))
    latest = known_at(months, cpi, ["series"], "month_end", "released_on", ["cpi_month", "released_on"], ["cpi"])
    # The month before may have been revised since, so it is looked up as of the same day.
    earlier = latest.select("month_end", F.add_months("cpi_month", -1).alias("cpi_month")).where("cpi_month is not null")
    before = known_at(earlier, cpi, ["cpi_month"], "month_end", "released_on", ["released_on"], ["cpi"]).select("month_end", F.col("cpi").alias("before"))
    inflation = latest.join(before, "month_end", "left").select("month_end", "cpi_month", "cpi", carried_change(F.col("cpi"), F.col("before")).alias("inflation_rate"))

    joined = panel.join(rate.select("currency", "month_end", "rate"), ["currency", "month_end"], "left").join(inflation, "month_end", "left")
    joined = joined.withColumn("eur_rate", F.when(F.col("currency") == target, F.lit(1.0)).otherwise(F.col("rate")))
    close_eur = safe_ratio(F.col("close"), F.col("eur_rate")).alias("close_eur")
    return joined.select("symbol", "month_end", "close", "currency", "eur_rate", close_eur, "cpi_month", "cpi", "inflation_rate")


def reconcile_vendor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of two vendors side by side, with where each day was found and how far they differ."""
    ours = quotes(spark, root).select("symbol", "date", F.col("close").alias("quote_close"), F.lit(True).alias("quoted"))
    theirs = equity_daily(spark, root).select("symbol", "date", F.col("close").alias("payload_close"), F.lit(True).alias("paid"))
    both = ours.join(theirs, ["symbol", "date"], "full_outer")
    found_in = F.when(F.col("quoted") & F.col("paid"), "both").when(F.col("quoted"), "quotes").otherwise("payloads")
    difference = safe_ratio(F.col("payload_close") - F.col("quote_close"), F.col("quote_close"))
    return both.select("symbol", "date", found_in.alias("found_in"), "quote_close", "payload_close", difference.alias("rel_diff"))


def return_outliers(spark: SparkSession, root: str, days: int = 21, deviations: float = 3.0) -> DataFrame:
    """Daily log returns further from the mean of the ``days`` returns before than ``deviations`` of theirs.

    The return itself is not in that mean, but flagged returns are in those of later days.
    """
    returns = log_returns(quotes(spark, root).select("symbol", "date", "adj_close"), ["symbol"], ["date"], "adj_close", "r").where("r is not null")
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(-days, -1)
    measured = returns.select(
        "symbol", "date", "r", F.avg("r").over(before).alias("mean_prev"), F.stddev_samp("r").over(before).alias("sd_prev"), F.count("r").over(before).alias("n")
    )
    return measured.where((F.col("n") == days) & (F.abs(F.col("r") - F.col("mean_prev")) > deviations * F.col("sd_prev"))).drop("n")


def sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted daily return of every sector's equities, and the level it compounds to from 1.

    Returns carry the last known price forward. Equities without a sector form the sector 'Unknown'.
    """
    sectors = read_table(spark, root, "instruments").where("asset_class = 'equity'").select("symbol", F.coalesce("sector", F.lit("Unknown")).alias("sector"))
    returns = simple_returns(quotes(spark, root).select("symbol", "date", "adj_close"), ["symbol"], ["date"], "adj_close", "r").where("r is not null")
    daily = returns.join(sectors, "symbol").groupBy("sector", "date").agg(F.count("r").alias("n"), F.avg("r").alias("rtn"))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", F.product(1 + F.col("rtn")).over(so_far))


def price_earnings(spark: SparkSession, root: str) -> DataFrame:
    """Price-earnings ratio of every equity at each quarter end, from the earnings of its last four quarters.

    All four quarters must be known and in one currency. The price is the last known close up to the
    quarter's end, converted at the last known rates of that day if the share trades in another currency.
    """
    name = F.upper(F.trim("currency"))
    lines = read_table(spark, root, "statement_lines").where("freq = 'quarterly' and item = 'Diluted EPS'")
    quarters = lines.select("symbol", "period_end", nan_to_null("value").alias("value"), name.alias("eps_currency")).distinct()
    # Each quarter counts towards those that end three, six and nine months later.
    later = F.explode(F.array(*[F.last_day(F.add_months("period_end", months)) for months in (3, 6, 9)])).alias("month")
    earlier = quarters.where(F.col("period_end") == F.last_day("period_end")).select("symbol", later, "value", "eps_currency").groupBy("symbol", "month")
    earlier = earlier.agg(F.count("value").alias("n"), F.sum("value").alias("sum"), F.min("eps_currency").alias("first"), F.max("eps_currency").alias("last"))
    summed = quarters.withColumn("month", F.last_day("period_end")).join(earlier, ["symbol", "month"], "left")
    complete = (F.col("n") == 3) & (F.col("first") == F.col("eps_currency")) & (F.col("last") == F.col("eps_currency"))
    earned = summed.select("symbol", "period_end", "eps_currency", F.when(complete, F.col("value") + F.col("sum")).alias("eps"))

    closes = quotes(spark, root).where("close is not null").select("symbol", "date", "close")
    price = known_at(earned, closes, ["symbol"], "period_end", "date", ["date"], ["close"]).withColumnRenamed("date", "price_date")
    listed = read_table(spark, root, "instruments").select("symbol", name.alias("listed_in"))
    rows = earned.join(price, ["symbol", "period_end"], "left").join(listed, "symbol", "left")

    published = latest_per_key(read_table(spark, root, "fx_releases").where("base = 'EUR'"), ["quote", "date"], ["published_at"])
    rates = published.select(F.col("quote").alias("currency"), "date", nan_to_null("rate").alias("rate")).where("rate is not null")
    asked = rows.select(F.explode(F.array("listed_in", "eps_currency")).alias("currency"), "price_date").where("currency is not null and price_date is not null")
    found = known_at(asked, rates, ["currency"], "price_date", "date", ["date"], ["rate"])
    found = found.select("currency", "price_date", F.when(F.col("currency") == "EUR", F.lit(1.0)).otherwise(F.col("rate")).alias("rate"))
    for currency, rate in (("listed_in", "from_rate"), ("eps_currency", "to_rate")):
        rows = rows.join(found.select(F.col("currency").alias(currency), "price_date", F.nullif("rate", F.lit(0.0)).alias(rate)), [currency, "price_date"], "left")
    converted = F.col("close") / F.col("from_rate") * F.col("to_rate")
    rows = rows.withColumn("price", F.when(F.col("listed_in") == F.col("eps_currency"), F.col("close")).otherwise(converted))
    ratio = F.when(F.col("eps") > 0, safe_ratio(F.col("price"), F.col("eps"))).alias("pe")
    return rows.select("symbol", "period_end", "eps", "eps_currency", "price_date", "close", "price", ratio)


def earnings_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How every equity's price moved over each earnings report, alone and against the market.

    Prices are those of the last day before the report and the first day after it, so reports before
    the opening and after the close are both covered. The market is the mean move of all equities
    with a price on both days.
    """
    reports = quarterly_earnings(spark, root).where("reported_date is not null")
    reports = reports.select("symbol", "fiscal_date_ending", "reported_date", "surprise_percentage")
    closes = quotes(spark, root).select("symbol", "date", nan_to_null("adj_close").alias("price")).where("price > 0")

    # Days count backwards to find the first one after a report in the way that finds the last before.
    day, reported = F.unix_date("date"), F.unix_date("reported_date")
    rows = reports.withColumn("until", reported - 1).withColumn("since", -reported - 1)
    for asked, number, side in (("until", day, "before"), ("since", -day, "after")):
        facts = closes.select("symbol", number.alias("day"), F.col("date").alias(f"date_{side}"), F.col("price").alias(side))
        found = known_at(rows, facts, ["symbol"], asked, "day", ["day"], [f"date_{side}", side]).drop("day")
        rows = rows.join(found, ["symbol", asked], "left")

    spans = rows.select("date_before", "date_after").where("date_before is not null and date_after is not null").distinct()
    first = closes.select("symbol", F.col("date").alias("date_before"), F.col("price").alias("from"))
    last = closes.select("symbol", F.col("date").alias("date_after"), F.col("price").alias("to"))
    moves = spans.join(first, "date_before").join(last, ["symbol", "date_after"])
    market = moves.groupBy("date_before", "date_after").agg(F.avg(F.col("to") / F.col("from") - 1).alias("market"))
    rows = rows.join(market, ["date_before", "date_after"], "left").withColumn("reaction", F.col("after") / F.col("before") - 1)
    excess = (F.col("reaction") - F.col("market")).alias("excess")
    return rows.select("symbol", "fiscal_date_ending", "reported_date", "surprise_percentage", "date_before", "date_after", "reaction", "market", excess)
