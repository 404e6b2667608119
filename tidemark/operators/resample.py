"""Calendar periods: monthly calendars, last-value resampling and per-period reducers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_calendar(df: DataFrame, by: list[str], date: str, label: str = "month_end") -> DataFrame:
    """Every month end from each series' first to its last month, inclusive.

    Months are generated from month starts and then moved to their last day, so 29 February
    does not shift later months. One row per series holds at most twelve months a year.
    """
    span = df.groupBy(*by).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    months = F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))
    starts = span.select(*by, F.explode(months).alias("_start"))
    return starts.select(*by, F.last_day("_start").alias(label))


def resample_last(df: DataFrame, by: list[str], date: str, columns: list[str], label: str = "month_end", complete: bool = True) -> DataFrame:
    """Per series and month: each column's value on the latest date where it is not null.

    Labelled by month end. With ``complete`` the months without any row between a series' first
    and last month are included with nulls.
    """
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(date))).alias(c) for c in columns]
    monthly = df.groupBy(*by, F.last_day(date).alias(label)).agg(*aggs)
    if not complete:
        return monthly
    calendar = month_calendar(df, by, date, label)
    return calendar.join(monthly, [*by, label], "left").select(*by, label, *columns)


def aggregate_by_period(
    df: DataFrame,
    by: list[str],
    time: str,
    reducers: dict[str, Callable[[Column], Column]],
    value: str,
    period: str = "month",
    label: str = "period_end",
) -> DataFrame:
    """Apply caller-supplied reducers to ``value`` per series and calendar period.

    A reducer maps a column to an aggregate column: a built-in (``F.sum``, ``F.stddev``), an
    expression of built-ins, or a grouped-aggregate ``pandas_udf`` (Spark evaluates those
    without a map-side combine and does not mix them with built-ins in one call, so pass
    them in a call of their own). Prefer built-ins: they combine partial results per partition. ``period`` is ``'month'``,
    ``'quarter'``, ``'year'`` or ``'week'``; the label is the period's last day.
    """
    if period == "month":
        end = F.last_day(time)
    elif period == "quarter":
        end = F.date_sub(F.add_months(F.trunc(time, "quarter"), 3), 1)
    elif period == "year":
        end = F.date_sub(F.add_months(F.trunc(time, "year"), 12), 1)
    elif period == "week":
        end = F.date_add(F.trunc(time, "week"), 6)
    else:
        raise ValueError(f"unknown period {period!r}")
    return df.groupBy(*by, end.alias(label)).agg(*[fn(F.col(value)).alias(name) for name, fn in reducers.items()])
