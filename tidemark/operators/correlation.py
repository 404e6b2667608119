"""Pairwise Pearson correlation of many aligned series, as blocked matrix products.

Correlating every pair of series needs, per pair, sums over the dates both series have:
count, sums, sums of squares and the cross sum. Joining the series to each other on date would
emit every pair of series for every date. Instead the series are numbered and cut into blocks
of ``block_size``; each series-block row is sent to the block pairs it takes part in, and each
``(period, block_i, block_j)`` group multiplies two dense date x series matrices with NumPy.
A group holds at most one period of dates (a calendar year) for ``2 * block_size`` series, so
its size is bounded whatever the history length; per-pair sums are then added across periods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM_SCHEMA = T.StructType(
    [
        T.StructField("bi", T.LongType()),
        T.StructField("bj", T.LongType()),
        T.StructField("pa", T.LongType()),
        T.StructField("pb", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sx", T.DoubleType()),
        T.StructField("sy", T.DoubleType()),
        T.StructField("sxx", T.DoubleType()),
        T.StructField("syy", T.DoubleType()),
        T.StructField("sxy", T.DoubleType()),
    ]
)


def _gram(block_size: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        dates = {d: k for k, d in enumerate(pd.unique(pdf["t"]))}
        rows = len(dates)

        def dense(side: str):
            part = pdf[pdf["side"] == side]
            x = np.zeros((rows, block_size))
            m = np.zeros((rows, block_size))
            r = part["t"].map(dates).to_numpy()
            c = part["pos"].to_numpy()
            x[r, c] = part["v"].to_numpy()
            m[r, c] = 1.0
            return x, m

        xa, ma = dense("a")
        xb, mb = dense("b")
        n = ma.T @ mb
        stats = {
            "n": n,
            "sx": xa.T @ mb,
            "sy": ma.T @ xb,
            "sxx": (xa * xa).T @ mb,
            "syy": ma.T @ (xb * xb),
            "sxy": xa.T @ xb,
        }
        pa, pb = np.nonzero(n > 0)
        if bi == bj:
            keep = pa < pb
            pa, pb = pa[keep], pb[keep]
        out = {"bi": bi, "bj": bj, "pa": pa.astype("int64"), "pb": pb.astype("int64")}
        out.update({k: v[pa, pb] for k, v in stats.items()})
        frame = pd.DataFrame(out)
        frame["n"] = frame["n"].round().astype("int64")
        return frame[[f.name for f in GRAM_SCHEMA.fields]]

    return run


def pairwise_correlation(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    min_common: int = 20,
    block_size: int = 256,
    period: str = "year",
) -> DataFrame:
    """Correlation of ``value`` between every pair of ``key`` series over their common times.

    Returns ``<key>_a < <key>_b`` (string order), ``n`` common non-null observations and
    ``corr``, for pairs with at least ``min_common`` of them; ``corr`` is null when either
    series has no variance over the common observations.
    """
    obs = df.filter(F.col(value).isNotNull()).select(key, time, value)
    keys = obs.select(key).distinct()
    numbered = keys.withColumn("_idx", F.row_number().over(Window.orderBy(key)) - 1)
    numbered = numbered.withColumn("_last", F.max("_idx").over(Window.partitionBy(F.lit(0))))
    numbered = numbered.select(
        key,
        "_idx",
        F.floor(F.col("_idx") / block_size).alias("_blk"),
        (F.col("_idx") % block_size).alias("_pos"),
        F.floor(F.col("_last") / block_size).alias("_maxblk"),
    )
    tagged = obs.join(numbered, key).withColumn("_period", F.date_trunc(period, time))
    base = [F.col("_period"), F.col(time).alias("t"), F.col("_pos").alias("pos"), F.col(value).cast("double").alias("v")]
    side_a = tagged.select(
        *base, F.col("_blk").alias("bi"), F.explode(F.sequence("_blk", "_maxblk")).alias("bj"), F.lit("a").alias("side")
    )
    side_b = tagged.select(
        *base, F.explode(F.sequence(F.lit(0).cast("bigint"), "_blk")).alias("bi"), F.col("_blk").alias("bj"), F.lit("b").alias("side")
    )
    both = side_a.unionByName(side_b)
    partial = both.groupBy("_period", "bi", "bj").applyInPandas(_gram(block_size), GRAM_SCHEMA)
    sums = partial.groupBy("bi", "bj", "pa", "pb").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    names = numbered.select("_blk", "_pos", key)
    a = names.select(F.col("_blk").alias("bi"), F.col("_pos").alias("pa"), F.col(key).alias(f"{key}_a"))
    b = names.select(F.col("_blk").alias("bj"), F.col("_pos").alias("pb"), F.col(key).alias(f"{key}_b"))
    named = sums.filter(F.col("n") >= min_common).join(a, ["bi", "pa"]).join(b, ["bj", "pb"])
    n = F.col("n").cast("double")
    var_a = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_b = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    flat = (var_a <= F.lit(1e-12) * n * F.col("sxx")) | (var_b <= F.lit(1e-12) * n * F.col("syy"))
    corr = F.when(~flat, cov / F.sqrt(var_a * var_b))
    return named.select(f"{key}_a", f"{key}_b", F.col("n").cast("bigint").alias("n"), corr.alias("corr"))
