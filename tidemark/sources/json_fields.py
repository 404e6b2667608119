"""The fields of JSON texts: where they stand and which type they have."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


class _Members(list):
    """Key and value of every member of an object, repeated keys included."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# NaN and Infinity are refused, and numbers of any length are read.
_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=float, parse_constant=_refuse)


def fields(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every value in an object or array; nothing for any other text.

    Paths start with ``$``; ``.key`` leads into an object and ``[]`` into an array. A run of digits in
    a key becomes ``#``, so keys that are dates or numbers share a path. Texts nested too deeply for
    the parser (many hundreds of levels) count as unreadable.
    """
    try:
        root = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return set()
    if not isinstance(root, list):
        return set()
    found, open_values = set(), [("$", root)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            open_values += [(f"{path}.{re.sub('[0-9]+', '#', key)}", inner) for key, inner in value]
        else:
            found.add((path, TYPES[type(value)]))
            if isinstance(value, list):
                open_values += [(f"{path}[]", inner) for inner in value]
    return found


def field_inventory(payloads: DataFrame) -> DataFrame:
    """Every path and type per ``endpoint``, in how many payloads it stands, and when first and last.

    ``payloads`` has ``endpoint``, ``fetched_at`` and ``body``. A payload yields each of its fields
    once, and these are counted before they are shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                rows = [(i, path, kind) for i, body in enumerate(part["body"].to_pylist()) for path, kind in fields(body)]
                at, paths, kinds = zip(*rows) if rows else ((), (), ())
                at = pa.array(at, pa.int64())
                columns = [part["endpoint"].take(at), pa.array(paths, pa.string()), pa.array(kinds, pa.string()), part["fetched_at"].take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["endpoint", "path", "type", "fetched_at"])

    found = payloads.select("endpoint", "fetched_at", "body").mapInArrow(read, "endpoint string, path string, type string, fetched_at timestamp")
    return found.groupBy("endpoint", "path", "type").agg(
        F.count("*").alias("n_payloads"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
