"""Readers for vendor downloads landed as CSV files (rather than inside API payloads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IPO_CSV = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ["symbol", "name", "ipoDate", "priceRangeLow", "priceRangeHigh", "currency", "exchange"]
    ]
)

PRICE_CSV = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """CSV files with a header row, read with a declared schema (no inference).

    Double quotes enclose fields and a doubled quote is a literal quote; values are not
    trimmed. Malformed lines fail the read instead of being dropped.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_ipo_calendar_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed IPO calendar CSV files; every value stays text."""
    raw = read_csv_with_header(spark, path, IPO_CSV)
    return raw.select(
        "symbol",
        "name",
        F.col("ipoDate").alias("ipo_date"),
        F.col("priceRangeLow").alias("price_range_low"),
        F.col("priceRangeHigh").alias("price_range_high"),
        "currency",
        "exchange",
    )


def read_price_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed per-symbol daily price CSV files (one file or folder per symbol under ``path``).

    The symbol is taken from the file name (``<SYMBOL>.csv``); columns follow the common
    download layout Date, Open, High, Low, Close, Adj Close, Volume.
    """
    raw = read_csv_with_header(spark, path, PRICE_CSV)
    symbol = F.regexp_extract(F.input_file_name(), r"([^/]+)\.csv$", 1)
    return raw.select(
        symbol.alias("symbol"),
        F.col("Date").alias("date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Adj Close").alias("adj_close"),
        F.col("Volume").alias("volume"),
    )
