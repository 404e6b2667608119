"""Jobs over corporate actions and financial statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import read_table


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividend and split events: distinct rows with a non-zero dividend or split."""
    acts = read_table(spark, root, "corp_actions")
    events = acts.filter((F.col("dividends") != 0) | (F.col("stock_splits") != 0))
    return events.dropDuplicates(["symbol", "date"])


def financial_statements(spark: SparkSession, root: str) -> DataFrame:
    """Statement line items in long form, one value per symbol, frequency, period and item."""
    lines = read_table(spark, root, "statement_lines")
    return lines.dropDuplicates(["symbol", "freq", "period_end", "item"])


def earnings_summary(spark: SparkSession, root: str, revenue: str = "Total Revenue", earnings: str = "Net Income") -> DataFrame:
    """Revenue and earnings per symbol, frequency and fiscal period, side by side."""
    lines = financial_statements(spark, root)
    return lines.groupBy("symbol", "freq", "period_end").agg(
        F.max(F.when(F.col("item") == revenue, F.col("value"))).alias("revenue"),
        F.max(F.when(F.col("item") == earnings, F.col("value"))).alias("earnings"),
    )
