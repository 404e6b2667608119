"""Streaming jobs over landed trade files: typed landing, one-minute bars and daily totals.

Trade files land in a folder in arrival order; each job reads them with ``readStream`` and keeps
its progress in a checkpoint folder, so a stopped job resumes where it left off.

* ``land_trades_stream`` deduplicates across micro-batches with ``foreachBatch``: each batch
  collapses its own copies, drops trades already landed within the redelivery horizon (read
  through ``received_date`` partition pruning), and writes its new trades into its own
  ``received_date=D/batch_id=N`` partitions. A replayed batch overwrites exactly those
  partitions, so restarts neither lose nor repeat trades.
* ``bar_stream`` and ``daily_totals_stream`` are event-time aggregations: a trade counts only if
  it arrived within the allowed lateness after its period ended. The watermark delay is the
  allowance plus the period width, so no counted trade is ever discarded as late, and append
  mode emits each period once after its allowance has passed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalar import epoch_ms_to_ts, order_key, utc_date
from tidemark.operators.bars import traded_value
from tidemark.operators.trades import TOTAL_TYPE, collapse_copies, typed_ticks
from tidemark.sources.tables import TRADE_TICKS

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("price", T.DecimalType(20, 8)),
        T.StructField("qty", T.DecimalType(20, 8)),
        T.StructField("quote_qty", T.DecimalType(20, 8)),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
TRADE_COLUMNS = ["symbol", "id", "time", "price", "qty", "quote_qty", "first_received_at"]


def trade_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw trade ticks from a landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(TRADE_TICKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _land_batch(target: str, horizon_hours: int):
    trades_path, quarantine_path = f"{target}/trades", f"{target}/quarantine"

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            first_seen_us = batch.agg(F.min(F.unix_micros("received_at"))).first()[0]
            if first_seen_us is None:
                return
            horizon_us = first_seen_us - horizon_hours * 3_600_000_000
            horizon_start = F.timestamp_micros(F.lit(horizon_us))
            merged = collapse_copies(typed_ticks(batch))
            landed = (
                spark.read.schema(TRADES_SCHEMA)
                .parquet(trades_path)
                .filter(
                    (F.col("received_date") >= utc_date(horizon_start))
                    & (F.col("batch_id") < batch_id)
                    & (F.col("first_received_at") >= horizon_start)
                )
                .select("symbol", "id")
            )
            refused = (
                spark.read.schema(TRADE_TICKS)
                .parquet(quarantine_path)
                .filter((F.col("batch_id") < batch_id) & (F.col("received_at") >= horizon_start))
                .select("symbol", "id", F.lit(True).alias("refused"))
                .distinct()
            )
            fresh = merged.join(landed, ["symbol", "id"], "left_anti").join(refused, ["symbol", "id"], "left")
            fresh = fresh.withColumn("valid", F.col("valid") & F.col("refused").isNull())
            valid = fresh.filter("valid").select(
                "symbol",
                "id",
                epoch_ms_to_ts("time_ms").alias("time"),
                "price",
                "qty",
                "quote_qty",
                "first_received_at",
                utc_date("first_received_at").alias("received_date"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            (
                valid.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("received_date", "batch_id")
                .parquet(trades_path)
            )
            bad = fresh.filter(~F.col("valid")).select("symbol", "id")
            batch.join(bad, ["symbol", "id"], "left_semi").write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return land


def land_trades_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    horizon_hours: int = 48,
) -> DataFrame:
    """Run the landing stream over everything available, then return the trades table.

    Trades redelivered within ``horizon_hours`` of their first landing are dropped; the lookup
    reads only trades first received within that horizon, not the whole table. If the first copy of a
    trade was quarantined, later copies within the horizon are too.
    """
    spark.createDataFrame([], TRADES_SCHEMA).write.mode("append").partitionBy("received_date", "batch_id").parquet(f"{target}/trades")
    spark.createDataFrame([], TRADE_TICKS).write.mode("append").partitionBy("batch_id").parquet(f"{target}/quarantine")
    query = (
        trade_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(_land_batch(target, horizon_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(TRADES_SCHEMA).parquet(f"{target}/trades").select(*TRADE_COLUMNS)


def first_arrivals(raw: DataFrame, period_ms: int, allowance_ms: int) -> DataFrame:
    """Each trade's earliest-received copy, keyed by ``(symbol, id, period_end)``.

    On a stream this is an event-time aggregation on ``period_end`` with a watermark delay of
    ``allowance_ms`` plus the period width (plus a second): every trade that arrives within its
    allowance is still accepted, and all trades of a period are emitted together, once, in the
    micro-batch after the watermark passes the period's end. Copies share their trade time, so
    they share the key. On a batch it is a plain grouped aggregate.
    """
    typed = typed_ticks(raw)
    end_ms = F.col("time_ms") - F.pmod(F.col("time_ms"), F.lit(period_ms)) + period_ms
    typed = typed.withColumn("period_end", epoch_ms_to_ts(end_ms))
    if raw.isStreaming:
        typed = typed.withWatermark("period_end", f"{allowance_ms + period_ms + 1000} milliseconds")
    first = F.col("received_at")
    return typed.groupBy("symbol", "id", "period_end").agg(
        F.min_by("time_ms", first).alias("time_ms"),
        F.min_by("price", first).alias("price"),
        F.min_by("qty", first).alias("qty"),
        F.min_by("quote_qty", first).alias("quote_qty"),
        F.min_by(F.col("valid").cast("int"), first).alias("valid"),
        F.min("received_at").alias("first_received_at"),
    )


def counted_trades(first: DataFrame, allowance_ms: int) -> DataFrame:
    """Valid trades whose first arrival is at most ``allowance_ms`` after their period ended."""
    deadline_us = (F.unix_millis("period_end") + allowance_ms) * 1000
    counted = first.filter((F.col("valid") == 1) & (F.unix_micros("first_received_at") <= deadline_us))
    return counted.withColumn("time", epoch_ms_to_ts("time_ms"))


def bar_aggregates() -> list:
    ordk = order_key("time_ms", "id")
    return [
        F.min_by("price", ordk).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", ordk).alias("close"),
        traded_value().alias("_pq"),
        F.sum("qty").cast(TOTAL_TYPE).alias("vol"),
        F.count(F.lit(1)).alias("cnt"),
    ]


def daily_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.sum("qty").cast(TOTAL_TYPE).alias("vol"),
        F.sum("quote_qty").cast(TOTAL_TYPE).alias("value"),
    ]


def _emit_periods(target: str, allowance_ms: int, aggs):
    def emit(batch: DataFrame, batch_id: int) -> None:
        out = counted_trades(batch, allowance_ms).groupBy("symbol", "period_end").agg(*aggs())
        out.write.mode("overwrite").parquet(f"{target}/emitted/batch_id={batch_id}")

    return emit


def _period_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    period_ms: int,
    allowance_ms: int,
    aggs,
    files_per_batch: int | None,
    drain: bool,
) -> DataFrame:
    spark.createDataFrame([], T.StructType([T.StructField("batch_id", T.LongType())])).write.mode("append").parquet(f"{target}/emitted")
    first = first_arrivals(trade_stream(spark, landing, files_per_batch), period_ms, allowance_ms)
    query = (
        first.writeStream.outputMode("append")
        .foreachBatch(_emit_periods(target, allowance_ms, aggs))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emitted = _read_emitted(spark, target, aggs)
    if drain:
        drained = f"{target}/drained/{uuid.uuid4().hex}"
        _drain(spark, landing, emitted, period_ms, allowance_ms, aggs).write.parquet(drained)
        emitted = emitted.unionByName(spark.read.parquet(drained))
    return emitted


def _read_emitted(spark: SparkSession, target: str, aggs) -> DataFrame:
    """The periods emitted so far (empty, with the right columns, before the first emission)."""
    empty = spark.createDataFrame([], TRADE_TICKS)
    columns = counted_trades(first_arrivals(empty, 60_000, 0), 0).groupBy("symbol", "period_end").agg(*aggs()).schema
    schema = T.StructType([*columns.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{target}/emitted").drop("batch_id")


def bar_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    period_ms: int = 60_000,
    allowance_ms: int = 600_000,
    files_per_batch: int | None = None,
    drain: bool = True,
) -> DataFrame:
    """Bars of ``period_ms`` from counted trades, each emitted once after its allowance.

    With ``drain`` (a bounded input that has fully landed), periods still open when the input
    ends are computed once from the landed files, written to a fresh folder under ``target``
    and added to the result.
    """
    out = _period_stream(spark, landing, target, checkpoint, period_ms, allowance_ms, bar_aggregates, files_per_batch, drain)
    return out.select(
        "symbol",
        epoch_ms_to_ts(F.unix_millis("period_end") - period_ms).alias("minute"),
        "open",
        "high",
        "low",
        "close",
        F.try_divide(F.col("_pq").cast("double"), F.col("vol").cast("double")).alias("vwap"),
        "vol",
        "cnt",
    )


def daily_totals_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    allowance_ms: int = 3_600_000,
    files_per_batch: int | None = None,
    drain: bool = True,
) -> DataFrame:
    """Per pair and UTC day: count, quantity and value of counted trades, emitted once per day."""
    day_ms = 86_400_000
    out = _period_stream(spark, landing, target, checkpoint, day_ms, allowance_ms, daily_aggregates, files_per_batch, drain)
    day = utc_date(epoch_ms_to_ts(F.unix_millis("period_end") - day_ms))
    return out.select("symbol", day.alias("day"), "cnt", "vol", "value")


def _drain(spark: SparkSession, landing: str, emitted: DataFrame, period_ms: int, allowance_ms: int, aggs) -> DataFrame:
    """Periods the stream has not emitted, computed once from the landed files.

    Every period ending at or before the last emitted one has been emitted (or holds no counted
    trade), so only trades after it are read, through a pushed-down time filter.
    """
    raw = spark.read.schema(TRADE_TICKS).parquet(landing)
    last_end_ms = emitted.agg(F.max(F.unix_millis("period_end"))).first()[0]
    if last_end_ms is not None:
        raw = raw.filter(F.col("time") >= F.lit(last_end_ms))
    tail = counted_trades(first_arrivals(raw, period_ms, allowance_ms), allowance_ms).groupBy("symbol", "period_end").agg(*aggs())
    return tail.join(emitted.select("symbol", "period_end"), ["symbol", "period_end"], "left_anti")
