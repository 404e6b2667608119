"""Compare a Spark result with a DuckDB reference statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trade_ticks",
    "daily_quotes",
    "instruments",
    "corp_actions",
    "statement_lines",
    "cpi_releases",
    "fx_releases",
    "payload_log",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str], rel: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    columns = spark_df.columns
    got = _rows([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    ref_rel = con.sql(sql)
    ref_cols = ref_rel.columns
    problems = []
    if list(ref_cols) != list(columns):
        problems.append(f"columns differ: spark={columns} sql={ref_cols}")
        return problems
    ref = _rows([dict(zip(ref_cols, r)) for r in ref_rel.fetchall()], columns)
    idx = [columns.index(k) for k in key]

    def keyf(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    got_map = {}
    for r in got:
        k = keyf(r)
        if k in got_map:
            problems.append(f"duplicate key in spark result: {k}")
        got_map[k] = r
    ref_map = {keyf(r): r for r in ref}
    missing = set(ref_map) - set(got_map)
    extra = set(got_map) - set(ref_map)
    if missing:
        problems.append(f"{len(missing)} rows missing, e.g. {ref_map[sorted(missing)[0]]}")
    if extra:
        problems.append(f"{len(extra)} extra rows, e.g. {got_map[sorted(extra)[0]]}")
    bad = 0
    for k in set(got_map) & set(ref_map):
        a, b = got_map[k], ref_map[k]
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark={a} sql={b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
