"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from tidemark.functions.scalar import (
    carried_change,
    decimal_text,
    epoch_ms_to_ts,
    is_decimal_text,
    log_ratio,
    month_end,
    nan_to_null,
    nulls_from_nan,
    order_key,
    rounded,
    safe_ratio,
)

__all__ = [
    "carried_change",
    "decimal_text",
    "epoch_ms_to_ts",
    "is_decimal_text",
    "log_ratio",
    "month_end",
    "nan_to_null",
    "nulls_from_nan",
    "order_key",
    "rounded",
    "safe_ratio",
]
