"""Drop lines that recur in many documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def _key(line: Column) -> Column:
    return F.btrim(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(WHITE_SPACE))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove boilerplate lines from ``text``, keeping each in one document.

    Lines are compared without surrounding white space and with A-Z in lower case. A line of at
    least ``min_chars`` characters that occurs in at least ``min_docs`` documents stays only in
    the document with the largest ``doc_id``. Returns all columns of ``docs`` with the new
    ``text``, and ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced.

    A null or empty text is one empty line and stays as it is. Every row counts as a document,
    also when ids repeat; rows with one id lose the same lines. Rows with a null id never count
    as the largest. A text that loses all lines becomes empty.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.array_distinct(F.filter(F.transform(lines, _key), lambda k: F.length(k) >= min_chars))
    hashed = docs.select("doc_id", F.explode(keys).alias("key")).select(
        "doc_id", F.xxhash64("key").alias("key"), F.xxhash64(F.lit(1), "key").alias("check")
    )
    common = (
        hashed.groupBy("key", "check")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
    )
    dropped = (
        hashed.join(common, ["key", "check"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set("key").alias("keys"))
    )
    rows = docs.select(F.struct("*").alias("row")).join(dropped, F.col("row.doc_id").eqNullSafe(F.col("of")), "left")
    before = F.split(F.coalesce("row.text", F.lit("")), "\n")
    kept = F.filter(
        before,
        lambda line: (F.length(line) < min_chars)
        | (F.length(_key(line)) < min_chars)
        | ~F.array_contains("keys", F.xxhash64(_key(line))),
    )
    rows = rows.select("row", F.size(before).alias("before"), F.when(F.col("keys").isNotNull(), kept).alias("kept"))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(
        *[F.coalesce(F.array_join("kept", "\n"), "row.text").alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in others],
        F.col("before").cast("long").alias("n_lines"),
        F.coalesce(F.col("before") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
