"""Scalar column expressions shared by the operators.

All of these compile to JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space removed from both ends of numeric text before it is validated.
EDGE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space removed (tabs and newlines included)."""
    return F.trim(_col(c), F.lit(EDGE_SPACE))


def _plain_decimal(t: Column) -> Column:
    """Digits with at most one decimal point and at least one digit, nothing else.

    Removing the digits must leave nothing or a single '.', and must remove something. This
    uses ``translate`` instead of a regular expression: it is a single pass over the bytes.
    """
    rest = F.translate(t, "0123456789", "")
    return ((rest == "") | (rest == ".")) & (F.length(rest) < F.length(t))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is plain decimal text; false for null, empty or dirty text."""
    return F.coalesce(_plain_decimal(trimmed(c)), F.lit(False))


def decimal_text(c: Column | str, precision: int = 20, scale: int = 8) -> Column:
    """Trimmed plain decimal text as ``decimal(precision, scale)``; null when not valid.

    Text that is valid but too large for the type also gives null (``try_cast``), so an
    out-of-range value is rejected like any other unparseable text instead of failing the job.
    """
    t = trimmed(c)
    return F.when(_plain_decimal(t), t.try_cast(f"decimal({precision},{scale})"))


def epoch_ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (read in a UTC session)."""
    return F.timestamp_millis(_col(c))


def month_end(c: Column | str) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(_col(c))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so aggregates and comparisons treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def nulls_from_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in the named double columns, keeping column order."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den); null when either is null, den is 0, or the ratio is not positive."""
    r = safe_ratio(num, den)
    return F.when(r > 0, F.ln(r))


def carried_change(current: Column, previous: Column) -> Column:
    """current / previous - 1 with a null for a null or zero previous value."""
    return safe_ratio(current, previous) - F.lit(1.0)


def order_key(time_ms: Column | str, tie: Column | str) -> Column:
    """A single ordering value for (time, tie) that compares like the pair.

    Packs the epoch milliseconds and a signed 64-bit tie breaker into one ``decimal(38,0)``:
    ``time * 2^64 + (tie + 2^63)``. Both parts are exact integers and the tie part lies in
    [0, 2^64), so ordering by the packed value equals ordering by ``(time, tie)``. A decimal key
    keeps ``min_by``/``max_by`` buffers fixed-width, which lets Spark use hash aggregation with a
    map-side combine instead of sorting every group.
    """
    t = _col(time_ms).cast("decimal(38,0)")
    k = _col(tie).cast("decimal(38,0)")
    return t * F.lit("18446744073709551616").cast("decimal(38,0)") + (
        k + F.lit("9223372036854775808").cast("decimal(38,0)")
    )


def rounded(c: Column | str, digits: int = 3) -> Column:
    """Round half to even for display; operators themselves never round."""
    return F.bround(_col(c), digits)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / F.lit(86_400_000)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock text (``YYYY-MM-DD[ HH:MM[:SS]]``)."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_millis(F.lit(int(moment.timestamp() * 1000)))
