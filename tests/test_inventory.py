"""Fields of response bodies, on texts made up for each case."""

from __future__ import annotations

import datetime as dt

from marquee.operators.inventory import field_inventory, fields_of


def test_fields_of_odd_bodies():
    assert fields_of('{"a": [1, "x", {"b.c": null}], "": {}, "n": 1.5e999}') == [
        ("$", "object"), ("$.", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "object"),
        ("$.a[]", "string"), ("$.a[].b.c", "null"), ("$.n", "number"),
    ]
    assert fields_of("[]") == [("$", "array")]
    assert fields_of("9" * 5000) == [("$", "number")]
    assert fields_of(" true ") == [("$", "boolean")]
    assert fields_of('{"\\ud800": 1}') == [("$", "object"), ("$.?", "number")]
    for text in (None, "", "{", "NaN", "[Infinity]", "{'a': 1}", "[1,]", "[" * 1_000_000):
        assert fields_of(text) == [("$", "invalid")]


def test_inventory_counts_bodies(spark):
    at = [dt.datetime(2026, 3, d) for d in range(1, 5)]
    rows = [("s", '{"a": 1}', at[2]), ("s", '{"a": 1}', at[2]), ("s", '{"a": "x"}', at[0]), ("s", "<html>", at[3]), ("t", '[{"a": 1}, {"a": 2}]', at[1])]
    found = field_inventory(spark.createDataFrame(rows, "source string, body string, fetched_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        ("s", "$", "invalid", 1, at[3], at[3]),
        ("s", "$", "object", 3, at[0], at[2]),
        ("s", "$.a", "number", 2, at[2], at[2]),
        ("s", "$.a", "string", 1, at[0], at[0]),
        ("t", "$", "array", 1, at[1], at[1]),
        ("t", "$[]", "object", 1, at[1], at[1]),
        ("t", "$[].a", "number", 1, at[1], at[1]),
    ]
