"""The inventory of JSON fields. All bodies in the hand-built table are made up for the test."""

import datetime as dt

import pytest

from tests.compare import duck
from tidemark.plans.payload_jobs import payload_fields
from tidemark.sources.json_fields import field_inventory, fields

# Every value by the last step of its path, read by another JSON parser.
LAST_STEPS_SQL = r"""
SELECT endpoint,
  CASE WHEN t.fullkey = '$' THEN '$' WHEN t.fullkey LIKE '%]' THEN '[]' ELSE '.' || regexp_replace(t.key, '[0-9]+', '#', 'g') END AS step,
  CASE WHEN t.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(t.type) WHEN t.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind,
  epoch_us(min(fetched_at)), epoch_us(max(fetched_at))
FROM (SELECT * FROM payload_log WHERE http_status = 200 AND json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY')) p, json_tree(p.body) t
GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_same_fields_as_another_parser_finds(spark, request, which):
    root = request.getfixturevalue(which)
    found = {}
    for r in payload_fields(spark, root).selectExpr("*", "unix_micros(first_seen) AS low", "unix_micros(last_seen) AS high").collect():
        found.setdefault((r.endpoint, r.type), []).append((r.path, r.low, r.high))
    expected = duck(root).execute(LAST_STEPS_SQL).fetchall()
    assert set(found) == {(endpoint, kind) for endpoint, _, kind, _, _ in expected}
    for endpoint, step, kind, low, high in expected:
        # Keys may hold dots, so other paths can end in the same way and have been seen for longer.
        spans = [(a, b) for path, a, b in found[endpoint, kind] if path.endswith(step)]
        assert min(a for a, _ in spans) <= low and max(b for _, b in spans) >= high


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"a 1": {"2024-01-02": 1.5, "2024-01-03": null}}', {("$", "object"), ("$.a #", "object"), ("$.a #.#-#-#", "number"), ("$.a #.#-#-#", "null")}),
        ('[[], true, "x", {}]', {("$", "array"), ("$[]", "array"), ("$[]", "boolean"), ("$[]", "string"), ("$[]", "object")}),
        ('{"a": 1, "a": "\\u0041", "\\u0062": 2}', {("$", "object"), ("$.a", "number"), ("$.a", "string"), ("$.b", "number")}),
        ('{"a": ' + "9" * 5000 + "}", {("$", "object"), ("$.a", "number")}),
        ("[]", {("$", "array")}),
        *[(text, set()) for text in (None, "", "3", '"x"', "null", "{", "{} {}", '{"a": NaN}', "[" * 200_000)],
    ],
)
def test_fields_of_one_text(text, expected):
    assert fields(text) == expected


def test_each_payload_counts_once(spark):
    days = [dt.datetime(2024, 6, d) for d in (3, 1, 2)]
    rows = [("e", days[0], '[{"a": 1}, {"a": 2}]'), ("e", days[1], '[{"a": 3}]'), ("f", days[2], "[]"), ("f", None, "[")]
    out = field_inventory(spark.createDataFrame(rows, "endpoint string, fetched_at timestamp, body string")).where("path in ('$', '$[].a')")
    assert {tuple(r) for r in out.collect()} == {
        ("e", "$", "array", 2, days[1], days[0]), ("e", "$[].a", "number", 2, days[1], days[0]), ("f", "$", "array", 1, days[2], days[2]),
    }
