"""Validity intervals: when did each value of a repeatedly observed record hold?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_snapshots(snapshots: DataFrame, by: list[str], at: str) -> DataFrame:
    """Add ``snapshot``, the place of each snapshot of a record ``by`` in time, and ``next_at``, the next one's time."""
    order = Window.partitionBy(*by).orderBy(at)
    return snapshots.withColumns({"snapshot": F.row_number().over(order), "next_at": F.lead(at).over(order)})


def value_intervals(observed: DataFrame, by: list[str], field: str, at: str, value: str, same: str) -> DataFrame:
    """One row per unbroken run of snapshots in which a field keeps its value.

    ``observed`` has a row for every ``field`` found in a snapshot, with the columns that
    ``number_snapshots`` adds. Two values are equal if their ``same`` columns are; null is a value
    like others. Returns ``by``, ``field``, ``valid_from`` (the run's first snapshot), ``valid_to`` (the
    record's next snapshot after the run, null if the run reaches the latest one) and ``value`` (the
    run's first). A field that is missing from a snapshot ends its run there.
    """
    within = Window.partitionBy(*by, field).orderBy("snapshot")
    goes_on = (F.lag("snapshot").over(within) == F.col("snapshot") - 1) & F.lag(same).over(within).eqNullSafe(F.col(same))
    runs = observed.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(within))
    spans = runs.groupBy(*by, field, "_run").agg(
        F.min(at).alias("valid_from"), F.max_by("next_at", "snapshot").alias("valid_to"), F.min_by(value, "snapshot").alias("value")
    )
    return spans.drop("_run")
