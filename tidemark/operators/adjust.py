"""Corporate-action adjustments of price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_adjust(
    prices: DataFrame,
    splits: DataFrame,
    by: list[str],
    date: str,
    price_columns: list[str],
    volume_column: str | None = None,
    ratio: str = "ratio",
    out: str = "split_factor",
) -> DataFrame:
    """Back-adjust prices for splits (``splits``: ``by``, ``date``, ``ratio`` new per old share).

    ``out`` is the product of the ratios of all splits with a later date than the row; prices
    are divided by it and the volume multiplied. A row on a split's own date is post-split and
    is not adjusted for it. Rows and split events share one per-series timeline, newest first,
    and the factor is a running sum of log ratios over it; no range join is needed.
    """
    events = splits.filter(F.col(ratio) > 0).select(*by, date, F.ln(ratio).alias("_ln"), F.lit(1).alias("_kind"))
    rows = prices.withColumn("_kind", F.lit(0)).withColumn("_ln", F.lit(None).cast("double"))
    timeline = rows.unionByName(events, allowMissingColumns=True)
    later = Window.partitionBy(*by).orderBy(F.col(date).desc(), F.col("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = timeline.withColumn(out, F.exp(F.coalesce(F.sum("_ln").over(later), F.lit(0.0)))).filter(F.col("_kind") == 0)
    changes = {c: F.col(c) / F.col(out) for c in price_columns}
    if volume_column:
        changes[volume_column] = F.col(volume_column) * F.col(out)
    return adjusted.withColumns(changes).select(*prices.columns, out)
