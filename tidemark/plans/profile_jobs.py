"""History of company attributes over successive profile downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import number_snapshots, value_intervals
from tidemark.operators.latest import latest_per_key
from tidemark.plans.storage import run_folder
from tidemark.sources import read_table
from tidemark.sources.payloads import json_objects

HISTORY_COLUMNS = ["symbol", "attribute", "valid_from", "valid_to", "value"]
HISTORY_SCHEMA = "symbol string, attribute string, valid_from timestamp, valid_to timestamp, value string, slice int"
SLICES = 32


def profile_intervals(payloads: DataFrame) -> DataFrame:
    """Every company attribute with the time spans in which each of its values held.

    Of a symbol's profiles fetched at the same time the one with the greatest ``payload_id`` counts.
    Numbers are equal by value, however they are written.
    """
    texts, typed = F.from_json("body", "map<string,string>"), F.from_json("body", "map<string,variant>")
    found = json_objects(payloads, "company_info").where(F.col("symbol").isNotNull() & ~F.map_contains_key(texts, "Information"))
    found = latest_per_key(found.select("symbol", "fetched_at", "payload_id", "body"), ["symbol", "fetched_at"], ["payload_id"])
    decoded = number_snapshots(found, ["symbol"], "fetched_at").withColumns({"texts": texts, "typed": typed})

    def field(entry: Column) -> Column:
        exact = F.try_element_at("typed", entry["key"])
        number = F.regexp_replace(exact.cast("string"), r"\.0$", "")
        same = F.when(F.schema_of_variant(exact).rlike("^(BIGINT|DECIMAL|DOUBLE)"), number).otherwise(entry["value"])
        return F.struct(entry["key"].alias("attribute"), entry["value"].alias("value"), same.alias("same"))

    fields = F.inline(F.transform(F.map_entries("texts"), field))
    observed = decoded.select("symbol", "fetched_at", "snapshot", "next_at", fields)
    return value_intervals(observed, ["symbol"], "attribute", "fetched_at", "value", "same")


def _slice() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(SLICES)).cast("int")


def update_profile_history(spark: SparkSession, payloads: DataFrame, arrived: DataFrame, table: str, staging: str) -> None:
    """Bring the history at ``table`` up to date with payloads that ``arrived`` and are in the log.

    A download may arrive late and split a span, so the spans of its symbol are worked out anew from
    the whole log ``payloads``. The table is cut into slices of symbols. Only slices with arrivals are
    read, and only those whose rows change are replaced, by way of ``staging``. Running it again
    changes nothing, not even a file. A table that doesn't exist yet is created by ``write_history``.
    """
    touched = arrived.where("endpoint = 'company_info'").select(_slice().alias("slice")).distinct()
    log = payloads.where("endpoint = 'company_info'").withColumn("slice", _slice()).join(F.broadcast(touched), "slice", "left_semi")
    write_history(profile_intervals(log), staging)
    fresh = spark.read.schema(HISTORY_SCHEMA).parquet(staging)
    stored = read_history(spark, table).join(F.broadcast(touched), "slice", "left_semi").select(*fresh.columns)
    marked = fresh.withColumn("side", F.lit(1)).unionByName(stored.withColumn("side", F.lit(-1)))
    differing = marked.groupBy(*fresh.columns).agg(F.sum("side").alias("side")).where("side <> 0").select("slice").distinct()
    slices = [row.slice for row in differing.collect()]
    changed = fresh.where(F.col("slice").isin(slices))
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(table)


def write_history(intervals: DataFrame, path: str) -> None:
    """Write a new history table, cut into slices of symbols and sorted within them."""
    out = intervals.select(*HISTORY_COLUMNS, _slice().alias("slice"))
    out.repartition("slice").sortWithinPartitions("slice", "symbol", "attribute", "valid_from").write.partitionBy("slice").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Company attributes over all profile downloads, with the time span in which each value held."""
    table = f"{run_folder(spark, 'profile_history')}/history"
    write_history(profile_intervals(read_table(spark, root, "payload_log")), table)
    return read_history(spark, table).select(*HISTORY_COLUMNS)
