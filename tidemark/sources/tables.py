"""Declared schemas of the landed tables and a reader that applies them.

Each table is read with its schema stated up front, never inferred, so a file with a drifted
column fails at the scan instead of producing silently different types downstream. Reading
through ``spark.read.schema(...).parquet`` keeps column pruning and filter pushdown: a job that
needs two columns of ``trade_ticks`` only reads those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRADE_TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("quote_qty", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("is_best_match", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DAILY_QUOTES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("sector", T.StringType()),
    ]
)

CORP_ACTIONS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

STATEMENT_LINES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("freq", T.StringType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

CPI_RELEASES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("period", T.StringType()),
        T.StructField("period_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("released_on", T.DateType()),
    ]
)

FX_RELEASES = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

PAYLOAD_LOG = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "trade_ticks": TRADE_TICKS,
    "daily_quotes": DAILY_QUOTES,
    "instruments": INSTRUMENTS,
    "corp_actions": CORP_ACTIONS,
    "statement_lines": STATEMENT_LINES,
    "cpi_releases": CPI_RELEASES,
    "fx_releases": FX_RELEASES,
    "payload_log": PAYLOAD_LOG,
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
