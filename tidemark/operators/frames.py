"""Reshaping helpers: wide multi-ticker tables to long form, and records to field/value rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_ticker_columns(wide: DataFrame, index: list[str], sep: str = "|", drop_empty: bool = True) -> DataFrame:
    """Turn a table with a two-level ``(field, ticker)`` header into long form with ``symbol``.

    Columns other than ``index`` are named ``f"{field}{sep}{ticker}"``. The result has one row
    per index value and ticker, with the index columns, ``symbol`` and one column per field (in
    first-seen order). With ``drop_empty`` rows whose fields are all null are left out, as a
    wide table holds no data for a ticker on such a row. This is a single ``unpivot`` of one
    struct per ticker: no shuffle, and the header is read from the schema, not the data.
    """
    fields: list[str] = []
    tickers: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        if name in index:
            continue
        field, _, ticker = name.partition(sep)
        if not ticker:
            raise ValueError(f"column {name!r} is not named field{sep}ticker")
        if field not in fields:
            fields.append(field)
        tickers.setdefault(ticker, {})[field] = name
    structs = {
        ticker: F.struct(*[(F.col(f"`{cols[f]}`") if f in cols else F.lit(None)).alias(f) for f in fields])
        for ticker, cols in tickers.items()
    }
    staged = wide.select(*index, *[s.alias(t) for t, s in structs.items()])
    long = staged.unpivot(index, list(structs), "symbol", "_v").select(*index, "symbol", "_v.*")
    if drop_empty and fields:
        any_value = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in fields])
        long = long.filter(any_value)
    return long
