"""Warehouse fields of delimited files: headers that differ in case, options, evolution."""

from __future__ import annotations

import json

from reelframe.plans import schema_inference as SI


def _fields(df):
    return {r.position: (r.name, r.type, r.mode) for r in df.collect()}


def test_headers_differing_in_case_are_one_field(spark):
    first = spark.createDataFrame([("1", None), ("2", "")], "`my id` string, note string")
    second = spark.createDataFrame([("2.5", "true")], "`MY ID` string, NOTE string")
    assert _fields(SI.delimited_fields([first, second])) == {
        1: ("my_id", "FLOAT", "REQUIRED"), 2: ("NOTE", "BOOLEAN", "NULLABLE")}
    assert _fields(SI.delimited_fields([first, second], sanitize_names=False,
                                       quoted_values_are_strings=True)) == {
        1: ("my id", "STRING", "REQUIRED"), 2: ("NOTE", "STRING", "NULLABLE")}
    both = spark.createDataFrame([("1", "x")], "a string, b string").toDF("Id", "id")
    assert _fields(SI.delimited_fields([both])) == {1: ("Id", "STRING", "REQUIRED")}


def test_existing_schema_is_extended(spark):
    existing = [{"name": "A", "type": "INTEGER", "mode": "REQUIRED"},
                {"name": "gone", "type": "STRING", "mode": "REQUIRED"},
                {"name": "day", "type": "DATE", "mode": "NULLABLE"},
                {"name": "text", "type": "STRING", "mode": "REQUIRED"}]
    cells = spark.createDataFrame([("1.5", "7", "x", "1"), ("2", "8", "y", "")],
                                  "a string, day string, new string, text string")
    fields = SI.evolve_delimited_schema(existing, cells)
    assert _fields(fields) == {
        1: ("A", "FLOAT", "REQUIRED"), 2: ("gone", "STRING", "REQUIRED"), 3: ("day", "CONFLICT", None),
        4: ("text", "STRING", "NULLABLE"), 5: ("new", "STRING", "REQUIRED")}
    document = json.loads(SI.fields_document(fields).first().line)
    assert document[0] == {"mode": "REQUIRED", "name": "A", "type": "FLOAT"}
    assert [f["name"] for f in document] == ["A", "gone", "text", "new"]


def test_rows_are_typed_as_records(spark):
    rows = spark.createDataFrame([("1", "x", None, 1.5, True, "2020-01-02"), (None, "2", None, 2.0, None, "2020-01-03")],
                                 "whole string, `mixed.up` string, gone int, part double, flag boolean, day string")
    assert sorted(tuple(r) for r in SI.infer_record_schema(rows).collect()) == [
        ("day", 6, "DATE", "NULLABLE"), ("flag", 5, "BOOLEAN", "NULLABLE"), ("mixed.up", 2, "STRING", "NULLABLE"),
        ("part", 4, "FLOAT", "NULLABLE"), ("whole", 1, "INTEGER", "NULLABLE")]
    assert SI.infer_record_schema(rows.limit(0)).count() == 0
