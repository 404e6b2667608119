"""Values that need every decimal, and series and payloads at the edge of their formats."""

from decimal import Decimal

from pyspark.sql import functions as F
from tidemark.sources.payloads import csv_fields, is_complete_json


def test_csv_line_with_empty_first_and_long_quoted_field(spark):
    long = "x" * 50_000
    row = spark.createDataFrame([(f',"{long}""y",b',)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert row.f == ["", f'{long}"y', "b"]


def test_one_json_value_only(spark):
    bodies = {'{"a":1} {"b":2}': False, "[1] [2]": False, "1 2": False, '{"a":1,"a":2}': True, '{"a":': False, "": False, '[{"a":1}]': True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_complete_json("body").alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies
