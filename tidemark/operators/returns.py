"""Period returns over ordered series: simple (carried forward) and log returns.

Each function adds one column and keeps every row. ``by`` are the series keys and ``order`` a
total order within a series (for daily series: the date). A window over one series holds one
row per period, so it stays small however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import carried_change, log_ratio


def simple_returns(df: DataFrame, by: list[str], order: list[str], value: str, out: str = "simple_rtn", fill: bool = True) -> DataFrame:
    """``f_t / f_prev - 1`` where ``f`` is ``value`` carried forward (``fill=True``).

    With carrying forward, a missing value gives a return of 0 and the next row compares with
    the last known value; the first row and rows before any known value are null. With
    ``fill=False`` the raw previous value is used. A zero or missing divisor gives null.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    if fill:
        past = w.rowsBetween(Window.unboundedPreceding, 0)
        carried = F.last(value, ignorenulls=True).over(past)
        tmp = f"_f_{out}"
        with_f = df.withColumn(tmp, carried)
        return with_f.withColumn(out, carried_change(F.col(tmp), F.lag(tmp).over(w))).drop(tmp)
    return df.withColumn(out, carried_change(F.col(value), F.lag(value).over(w)))


def log_returns(df: DataFrame, by: list[str], order: list[str], value: str, out: str = "log_rtn") -> DataFrame:
    """``ln(v_t / v_prev)`` with the previous row's raw value; null when either is null or
    the ratio is not positive. Nothing is filled, so a gap nulls its own and the next return."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, log_ratio(F.col(value), F.lag(value).over(w)))
