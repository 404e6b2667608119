"""Landed vendor API responses (``payload_log``): validity, selection and decoding helpers.

Each response is one row: request kind (``endpoint``), parameters as JSON text, HTTP status and
the body text. Decoding runs per row with Spark's JSON and CSV functions against a declared
schema per endpoint; only picking the latest or first copy of a payload needs a shuffle, and
that shuffle carries a digest of the body instead of the body itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalar import trimmed
from tidemark.operators.latest import latest_per_key

# One CSV field: a double-quoted field (a doubled quote is a literal quote) or unquoted text
# without commas or quotes.
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_json(body: Column | str) -> Column:
    """True when the body is one complete JSON value, and nothing else.

    Counting stops at the bracket that closes the list, so a body that closes it early is found out
    by a second element behind it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), _col(body), F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def is_json_object(body: Column | str) -> Column:
    return is_complete_json(body) & (F.substring(trimmed(body), 1, 1) == "{")


def is_json_array(body: Column | str) -> Column:
    return is_complete_json(body) & (F.substring(trimmed(body), 1, 1) == "[")


def csv_lines(body: Column | str) -> Column:
    """The body split into lines (LF or CRLF)."""
    return F.split(F.regexp_replace(_col(body), r"\r\n", "\n"), "\n")


def is_valid_csv(body: Column | str, n_fields: int) -> Column:
    """Every non-empty line has exactly ``n_fields`` fields and no quote is left open."""
    line_rx = f"^{CSV_FIELD}(,{CSV_FIELD}){{{n_fields - 1}}}$"
    lines = csv_lines(body)
    ok = F.forall(lines, lambda x: (x == "") | x.rlike(line_rx))
    return F.coalesce(ok & (F.size(F.filter(lines, lambda x: x != "")) > 0), F.lit(False))


def csv_fields(line: Column) -> Column:
    """The unquoted field texts of one valid CSV line, untrimmed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",{CSV_FIELD}"), 1)
    def unquote(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)

    return F.transform(raw, unquote)


def responses(payloads: DataFrame, endpoints: str | list[str]) -> DataFrame:
    """Successful (HTTP 200) responses of the given endpoint(s)."""
    eps = [endpoints] if isinstance(endpoints, str) else endpoints
    return payloads.filter(F.col("endpoint").isin(eps) & (F.col("http_status") == 200))


def json_objects(payloads: DataFrame, endpoints: str | list[str]) -> DataFrame:
    return responses(payloads, endpoints).filter(is_json_object("body"))


def json_arrays(payloads: DataFrame, endpoints: str | list[str]) -> DataFrame:
    return responses(payloads, endpoints).filter(is_json_array("body"))


def param(name: str) -> Column:
    """A request parameter, as text, from the ``params`` JSON."""
    return F.get_json_object("params", f"$.{name}")


def latest_payload(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the row from the latest payload (greatest fetched_at, then payload_id)."""
    return latest_per_key(df, keys, ["fetched_at", "payload_id"])


def first_by_content(df: DataFrame, content: list[str]) -> DataFrame:
    """Of payloads with equal ``content`` columns, keep only the earliest (fetched_at, id).

    Groups by a SHA-256 digest of the content, so the shuffle moves 32 bytes per payload;
    the chosen ids are then matched back to the full rows.
    """
    digest = F.sha2(F.concat_ws("\u0000", *[F.coalesce(F.col(c), F.lit("\u0001")) for c in content]), 256)
    keyed = df.select("payload_id", "fetched_at", digest.alias("_digest"))
    first = keyed.groupBy("_digest").agg(F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    return df.join(first.select("payload_id"), "payload_id", "left_semi")
