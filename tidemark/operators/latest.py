"""Keep the latest version of each keyed row (latest download, release or publication)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _order_value(df: DataFrame, order: list[str]) -> Column:
    """One fixed-width value that orders like ``order`` where possible.

    A single date, timestamp or number is used as is; a timestamp followed by a 64-bit number
    (for example ``fetched_at, payload_id``) is packed exactly into a ``decimal(38,0)``.
    Anything else falls back to a struct.
    """
    types = [df.schema[c].dataType for c in order]
    if len(order) == 1 and isinstance(types[0], _FIXED):
        return F.col(order[0])
    if len(order) == 2 and isinstance(types[0], (T.TimestampType, T.TimestampNTZType)) and isinstance(types[1], (T.LongType, T.IntegerType)):
        micros = F.unix_micros(F.col(order[0]).cast("timestamp")).cast("decimal(38,0)")
        tie = F.col(order[1]).cast("decimal(38,0)") + F.lit("9223372036854775808").cast("decimal(38,0)")
        return micros * F.lit("18446744073709551616").cast("decimal(38,0)") + tie
    return F.struct(*order)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows tied on ``order`` must be copies (a promise of every landed vendor table), so each
    column can be picked on its own with ``max_by``. With fixed-width columns and ordering value
    the aggregate is a hash aggregate with a map-side combine, so a key repeated many times moves
    once per input partition. Rows whose ordering columns are all null are never picked over
    others. Column order is preserved.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = _order_value(df, order)
    picked = df.groupBy(*keys).agg(*[F.max_by(c, ordering).alias(c) for c in rest])
    return picked.select(*df.columns)
