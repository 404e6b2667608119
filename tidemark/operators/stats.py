"""Volatility statistics over return series: exponentially weighted variance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ewma_variance(df: DataFrame, by: list[str], order: list[str], value: str, out: str = "ewma_var", decay: float = 0.94) -> DataFrame:
    """Exponentially weighted variance ``v_k = decay * v_(k-1) + (1 - decay) * r_k^2``, ``v_1 = r_1^2``.

    Rows with a null ``value`` are skipped (and dropped). The recursion is evaluated in closed
    form, ``v_k = sum_j w_j decay^(k-j) r_j^2``, with window sums instead of a sequential loop.
    To keep ``decay^-j`` inside double range, positions are cut into blocks of ``B`` returns
    (``decay^B ~ e^-300``); each row adds the final values of all earlier blocks, scaled by the
    distance to them.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie in (0, 1)")
    ln_a = math.log(decay)
    block = max(1, int(300 / -ln_a))
    w = Window.partitionBy(*by).orderBy(*order)
    x = df.filter(F.col(value).isNotNull()).withColumn("_k", F.row_number().over(w))
    x = x.withColumn("_b", F.floor((F.col("_k") - 1) / block)).withColumn("_o", (F.col("_k") - 1) % block)
    weight = F.when(F.col("_k") == 1, F.lit(1.0)).otherwise(F.lit(1.0 - decay))
    term = weight * F.col(value) * F.col(value) * F.exp(-F.col("_o") * F.lit(ln_a))
    wb = Window.partitionBy(*by, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_local", F.exp(F.col("_o") * F.lit(ln_a)) * F.sum(term).over(wb))
    earlier = Window.partitionBy(*by).orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_ends", F.collect_list(F.when(F.col("_o") == block - 1, F.col("_local"))).over(earlier))
    carry = F.aggregate("_ends", F.lit(0.0), lambda total, end: total * F.lit(decay**block) + end)
    v = F.col("_local") + F.exp((F.col("_o") + 1) * F.lit(ln_a)) * carry
    return x.withColumn(out, v).drop("_k", "_b", "_o", "_local", "_ends")
