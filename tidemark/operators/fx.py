"""Currency conversion: attach a pair's rate to dated rows and convert price columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_rate_by_date(dates: DataFrame, rate_table: DataFrame, date: str = "date", rate: str = "rate") -> DataFrame:
    """For each date in ``dates``: the latest rate date at or before it with a non-null rate.

    Returns ``date, rate, rate_date``. Both inputs are per calendar day (bounded by the date
    range), so the as-of search runs as one window over a single timeline of days; it never
    touches the fact rows.
    """
    known = rate_table.filter(F.col(rate).isNotNull()).select(F.col(date).alias("date"), F.col(rate).alias("_r"))
    timeline = dates.select(F.col(date).alias("date")).distinct().join(known, "date", "full_outer")
    past = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    hit = F.when(F.col("_r").isNotNull(), F.struct(F.col("date").alias("d"), F.col("_r").alias("r")))
    found = timeline.withColumn("_hit", F.last(hit, ignorenulls=True).over(past))
    return found.select("date", F.col("_hit.r").alias("rate"), F.col("_hit.d").alias("rate_date"))


def attach_rate(df: DataFrame, rates: DataFrame, date: str = "date", out: str = "rate", carry_forward: bool = False) -> DataFrame:
    """Add ``out``: the pair's rate on each row's date (``rates`` holds ``date, rate``).

    By default only a rate on the same date is used (null otherwise). With ``carry_forward``
    the last known non-null rate on or before the date is used. The lookup side has one row per
    day, so it is broadcast: its size is bounded by the date range, not by ``df``.
    """
    if carry_forward:
        lookup = asof_rate_by_date(df.select(date), rates).select(F.col("date").alias(date), F.col("rate").alias(out))
    else:
        lookup = rates.select(F.col("date").alias(date), F.col("rate").alias(out))
    return df.join(F.broadcast(lookup), date, "left")


def convert_prices(
    df: DataFrame,
    rates: DataFrame,
    columns: list[str],
    suffix: str,
    date: str = "date",
    rate_column: str = "rate",
    carry_forward: bool = False,
) -> DataFrame:
    """Multiply ``columns`` by the day's rate into ``<column><suffix>``; keeps the rate column.

    The caller names the columns to convert. Rows without a rate get null converted values.
    """
    joined = attach_rate(df, rates, date, rate_column, carry_forward)
    return joined.withColumns({f"{c}{suffix}": F.col(c) * F.col(rate_column) for c in columns})
