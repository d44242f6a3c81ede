"""Feed profiling, masking and line facts against plain-Python statements."""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelframe.plans import feed_jobs as J
from reelframe.plans import feed_profile as P
from reelframe.plans import json_schema as S
from reelframe.plans import masking as M
from reelframe.plans.profile_store import ProfileStore
from reelframe.sources.json_lines import field_nodes
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed_case(request, spark):
    source = request.getfixturevalue(request.param)
    feed = spark.read.parquet(os.path.join(source, "title_feed.parquet"))
    pdf = feed.toPandas()
    records = list(zip(pdf.record_id.tolist(), pdf.line.tolist()))
    return source, feed, records, pdf


# Made-up records for the schema rules; each list is one field's values in order.
RULE_CASES = [
    ([1, 2.5], {}, ("FLOAT", "NULLABLE")),
    (["1", 2], {}, ("INTEGER", "NULLABLE")),
    (["1", "x"], {}, ("STRING", "NULLABLE")),
    (["TRUE", False], {}, ("BOOLEAN", "NULLABLE")),
    ([9223372036854775807], {}, ("INTEGER", "NULLABLE")),
    ([9223372036854775808], {}, ("FLOAT", "NULLABLE")),
    (["9223372036854775808"], {}, ("FLOAT", "NULLABLE")),
    (["1"], {"quoted_values_are_strings": True}, ("STRING", "NULLABLE")),
    (["2021-2-30"], {}, ("DATE", "NULLABLE")),
    (["2021-13-01"], {}, ("STRING", "NULLABLE")),
    (["99:99:99"], {}, ("TIME", "NULLABLE")),
    (["2021-2-3 4:5:6 UTC"], {}, ("TIMESTAMP", "NULLABLE")),
    (["2021-02-03", "2021-02-03T04:05:06"], {}, ("STRING", "NULLABLE")),
    ([1, "x"], {}, None),
    ([1, "x", 2], {}, None),
    ([None], {}, None),
    ([[]], {"keep_nulls": True}, ("STRING", "REPEATED")),
    ([None, [1]], {}, ("INTEGER", "REPEATED")),
    ([None, []], {"keep_nulls": True}, None),
    ([1, [1]], {}, None),
    ([[1, None]], {}, None),
    ([[[1]]], {}, None),
    ([{}], {"keep_nulls": True}, ("RECORD", "NULLABLE")),
    ([{"a": 1}, [{"b": "x"}]], {}, ("RECORD", "REPEATED")),
]


@pytest.mark.parametrize("values,options,expected", RULE_CASES)
def test_schema_rules(spark, values, options, expected):
    lines = [(i, json.dumps({"f": v})) for i, v in enumerate(values)]
    records = spark.createDataFrame(lines, "record_id long, line string")
    nodes = field_nodes(records)
    resolved = S.resolve_schema(
        S.schema_profile(nodes, quoted_values_are_strings=options.get("quoted_values_are_strings", False)),
        keep_nulls=options.get("keep_nulls", False))
    got = {r.field: (r.type, r.mode) for r in S.schema_fields(resolved).collect()}
    if expected is None:
        assert "f" not in got
    else:
        assert got["f"] == expected


def test_schema_document_shapes(spark):
    lines = [(1, '{"a": {"b": null}, "e": {}, "Kind": "x", "kind": "y", "n": 1}'),
             (2, '{"a": {"b": null}, "e": {}, "kind": "z"}')]
    nodes = field_nodes(spark.createDataFrame(lines, "record_id long, line string"))
    doc = S.schema_document(S.infer_json_schema(nodes, keep_nulls=False))
    assert doc == [
        {"fields": [], "mode": "NULLABLE", "name": "a", "type": "RECORD"},
        {"mode": "NULLABLE", "name": "Kind", "type": "STRING"},
        {"mode": "NULLABLE", "name": "n", "type": "INTEGER"},
    ]
    kept = S.schema_document(S.infer_json_schema(nodes, keep_nulls=True))
    assert kept[1] == {"fields": [{"mode": "NULLABLE", "name": "__unknown__", "type": "STRING"}],
                       "mode": "NULLABLE", "name": "e", "type": "RECORD"}
    assert list(kept[0]) == ["fields", "mode", "name", "type"]


def test_sanitized_names(spark):
    long_key = "k" * 200
    lines = [(1, json.dumps({"a-b": 1, "A b": 2, long_key: 3}))]
    nodes = field_nodes(spark.createDataFrame(lines, "record_id long, line string"))
    got = {r.path: r.sanitized for r in P.sanitize_field_names(nodes).collect()}
    assert got == {"a-b": "a_b", "A b": "A_b", long_key: "k" * 127}
    fields = S.schema_fields(S.infer_json_schema(nodes, sanitize_names=True)).collect()
    assert sorted(r.field for r in fields) == ["a_b", "k" * 127]


def test_evolve_rules(spark):
    seed_doc = [{"name": "x", "type": "INT64", "mode": "NULLABLE"},
                {"name": "r", "type": "INTEGER", "mode": "REQUIRED"},
                {"name": "q", "type": "INTEGER", "mode": "REQUIRED"}]
    seed = S.seed_profile(spark, seed_doc)
    lines = [(1, '{"x": 2.5, "r": null, "new": "t"}')]
    nodes = field_nodes(spark.createDataFrame(lines, "record_id long, line string"))
    relaxed = {r.field: (r.type, r.mode, r.change)
               for r in S.evolve_schema(nodes, seed, infer_mode=True).collect()}
    assert relaxed["x"] == ("FLOAT", "NULLABLE", "widened")
    assert relaxed["r"] == ("INTEGER", "NULLABLE", "relaxed")
    assert relaxed["q"] == ("INTEGER", "REQUIRED", "unchanged")
    assert relaxed["new"] == ("STRING", "NULLABLE", "added")
    strict = {r.field: r.status for r in S.evolve_schema(nodes, seed).collect()}
    assert strict["r"] == "conflict"


def test_masking_cases(spark):
    # Made-up records for the masking rules, in order.
    lines = [(1, '{"name": "Ada", "age": 36, "ok": false}'),
             (2, '{"age": null, "geo": {"lat": 1.5, "on": "2020-1-2"}}'),
             (3, '[1]'),
             (4, '{"geo": [{"on": "1:2:3"}, [7, "42"]]}')]
    records = spark.createDataFrame(lines, "record_id long, line string")
    got = {r.record_id: r.line for r in M.anonymize_records(records).collect()}
    assert json.loads(got[1]) == {"a...": "***", "b..": 1, "c.": True}
    assert json.loads(got[2]) == {"b..": None, "d..": {"a..": 2.0, "b.": "2018-07-17"}}
    assert 3 not in got
    assert json.loads(got[4]) == {"d..": [{"b.": "09:05:00"}, [1, "**"]]}


def test_alias_base26(spark):
    df = spark.range(0, 30).select(M.base26(F.col("id")).alias("a"))
    got = [r.a for r in df.collect()]
    assert got[:3] == ["a", "b", "c"] and got[25] == "z" and got[26] == "ba" and got[27] == "bb"


def test_schema_document_json(spark, sf001):
    row = J.schema_document_json(spark, sf001).first()
    doc = json.loads(row.document)
    assert isinstance(doc, list) and doc
    assert all(list(f)[-3:] == ["mode", "name", "type"] for f in doc)
    names = [f["name"].lower() for f in doc]
    assert names == sorted(names)

    def count(fields):
        return sum(1 + count(f.get("fields", [])) for f in fields
                   if f["name"] != "__unknown__")
    assert count(doc) == row.field_count
    assert row.spark_schema.startswith("struct<")


def test_fields_in_input_order(spark):
    # Made-up records: keys arrive as z, a, M, then b in a later record.
    lines = [(1, '{"z": 1, "a": "x", "M": true}'), (2, '{"b": 2.5, "a": "y"}')]
    nodes = field_nodes(spark.createDataFrame(lines, "record_id long, line string"))
    by_name = S.schema_document(S.infer_json_schema(nodes))
    by_input = S.schema_document(S.infer_json_schema(nodes, order="input"))
    assert [f["name"] for f in by_name] == ["a", "b", "M", "z"]
    assert [f["name"] for f in by_input] == ["z", "a", "M", "b"]


def _nodes(spark, *lines):
    return field_nodes(spark.createDataFrame(list(enumerate(lines)), "record_id long, line string"))


def test_keys_with_dots_are_fields_of_their_own(spark):
    # A made-up record whose key "a.b" looks like the path of another field.
    nodes = _nodes(spark, '{"a.b": 1, "a": {"b": "x"}}')
    fields = S.schema_fields(S.infer_json_schema(nodes)).collect()
    assert sorted((r.parent, r.name, r.type) for r in fields) == [
        ("", "a", "RECORD"), ("", "a.b", "INTEGER"), ("a", "b", "STRING")]
    assert sorted(tuple(r) for r in P.discover_field_paths(nodes).collect()) == [("a", 1, 1), ("a.b", 1, 1)]


def test_diagnostics_name_one_problem_of_each_kind(spark):
    # Made-up lines: each field breaks one rule.
    lines = ['{"type": 1, "mode": 2, "rec": {"x": 1}, "bad": [1, 2]}',
             '{"type": true, "mode": [2], "rec": [{"x": 1}], "bad": [1, null]}',
             '{"type": true}', "[1]", "{broken"]
    records = spark.createDataFrame(list(enumerate(lines)), "record_id long, line string")
    got = {tuple(r) for r in S.schema_diagnostics(records).collect()}
    assert got == {
        (3, None, "not_object", None, 1), (4, None, "unparsable", None, 1),
        (0, "type", "type_conflict", "INTEGER", 1), (1, "type", "type_conflict", "BOOLEAN", 2),
        (0, "mode", "mode_conflict", "scalar", 1), (1, "mode", "mode_conflict", "array_scalar", 1),
        (0, "rec", "record_to_array", "NULLABLE RECORD became REPEATED RECORD", 1),
        (1, "bad", "invalid_array", None, 1)}


def test_array_element_types(spark):
    nodes = _nodes(spark, '{"n": [1], "o": [{}], "e": [], "x": [[1]]}', '{"n": [2.5], "o": [{"k": 1}]}')
    got = {r.path: (r.element_type, r.arrays) for r in P.profile_arrays(nodes).collect()}
    assert got == {"n": ("FLOAT", 2), "o": ("RECORD", 2), "e": (None, 1), "x": ("INVALID", 1)}


def test_siblings_are_numbered_by_lower_cased_key(spark):
    nodes = _nodes(spark, '{"b": {"Z": 1, "y": 2}, "A": null}', '{"a": 1}')
    got = sorted(tuple(r) for r in P.order_fields(nodes).collect())
    assert got == [("", "a", 1), ("", "b", 2), ("b", "Z", 2), ("b", "y", 1)]


def test_first_day_counts_records_not_occurrences(spark):
    # Made-up lines: "a.b" twice in one record, and "late" only on the second day.
    records = spark.createDataFrame(
        [(0, "2024-01-02 00:00:00", '{"a": [{"b": 1}, {"b": 2}], "late": 1}'),
         (1, "2024-01-01 23:59:59", '{"a": [{"b": 1}, {"b": 2}]}'),
         (2, "2024-01-01 10:00:00", '{"a": null}'), (3, "2023-12-31 10:00:00", "[1]")],
        "record_id long, received_at string, line string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    got = sorted((r.path, str(r.first_day), r.records_that_day)
                 for r in P.schema_drift_by_day(records).collect())
    assert got == [("a", "2024-01-01", 2), ("a.b", "2024-01-01", 1), ("late", "2024-01-02", 1)]
    paths = sorted(tuple(r) for r in P.discover_field_paths(field_nodes(records)).collect())
    assert paths == [("a", 1, 3), ("a.b", 2, 2), ("late", 1, 1)]


def test_modes_name_the_shapes_that_decide(spark):
    # Made-up lines: each field has one value per record.
    nodes = _nodes(spark, '{"s": 1, "r": [1], "c": 1, "o": {"k": 1}, "n": null, "e": [{}]}',
                   '{"s": null, "r": [], "c": [1], "o": [{"k": 1}], "n": [], "e": {}}')
    got = {r.path: (r.mode, r.shapes) for r in P.resolve_field_modes(nodes).collect()}
    assert got == {"s": ("NULLABLE", "null,scalar"), "r": ("REPEATED", "empty_array,array_scalar"),
                   "c": ("CONFLICT", "scalar,array_scalar"), "o": ("REPEATED", "record,array_record"),
                   "o.k": ("NULLABLE", "scalar"), "n": ("CONFLICT", "null,empty_array"),
                   "e": ("REPEATED", "empty_object,empty_object_array")}


def test_masking_check_names_the_fields_that_change(spark, tmp_path):
    # Made-up lines: quoted numbers become text and long integers floats; the rest stays.
    lines = ['{"same": "2020-01-02", "quoted": "12", "long": 99999999999999999999, "list": [1], "o": {"t": "x"}}']
    spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "record_id long, line string").write.parquet(
        str(tmp_path / "title_feed.parquet"))
    got = {r.field: (r.same, r.type_before, r.type_after) for r in J.masking_schema_check(spark, str(tmp_path)).collect()}
    assert got == {"same": (True, "DATE", "DATE"), "quoted": (False, "INTEGER", "STRING"),
                   "long": (True, "FLOAT", "FLOAT"), "list": (True, "INTEGER", "INTEGER"),
                   "o": (True, "RECORD", "RECORD"), "o.t": (True, "STRING", "STRING")}


def test_stored_profiles_stand_for_the_records(spark, feed_case, tmp_path):
    _, feed, _, _ = feed_case
    first = feed.where("record_id % 3 = 0").withColumn("part", F.lit("a"))
    first.write.parquet(str(tmp_path / "first"))
    store = ProfileStore(spark, str(tmp_path / "profiles"), by="part")
    store.add("one", spark.read.parquet(str(tmp_path / "first")))
    shutil.rmtree(tmp_path / "first")  # earlier records are not read again
    store.add("two", feed.where("record_id % 3 != 0").withColumn("part", F.lit("b")))
    with pytest.raises(Exception, match="already exists"):
        store.add("two", feed.withColumn("part", F.lit("b")))
    nodes, whole = store.nodes(), field_nodes(feed)
    for profile in (P.profile_value_types, P.discover_field_paths, P.resolve_field_modes,
                    lambda n: S.schema_fields(S.infer_json_schema(n))):
        assert rows_of(profile(nodes)) == rows_of(profile(whole))


def test_two_hundred_thousand_fields_give_a_document(spark):
    # Made-up records whose keys are really data.
    wide = spark.range(200).select(F.col("id").alias("record_id"), F.concat(F.lit("{"), F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(999)), lambda i: F.format_string('"k%06d": {"v": 1}', F.col("id") * 1000 + i)), ","),
        F.lit("}")).alias("line"))
    document = S.schema_document(S.infer_json_schema(field_nodes(wide)))
    assert len(document) == 200_000 and [f["name"] for f in document[:2]] == ["k000000", "k000001"]
    assert document[-1]["fields"] == [{"mode": "NULLABLE", "name": "v", "type": "INTEGER"}]


def test_a_parent_with_many_keys_is_numbered_by_many_tasks(spark):
    # Made-up records whose keys are really data: a parent with a million of them.
    keys = spark.range(1_000_000).select(F.lit(bytes(16)).alias("parent"), F.concat(F.lit("k"), "id").alias("key_name"),
                                         F.array("id", F.lit(0)).alias("first"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        aliases = M.key_aliases(keys)
        assert len({p.split("/")[-1] for p in aliases.inputFiles()}) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert aliases.where((F.concat(F.lit("k"), F.col("number")) != F.col("key_name"))
                         | (F.rtrim("alias", F.lit(".")) != M.base26(F.col("number")))).count() == 0
    assert aliases.count() == 1_000_000


def test_later_records_evolve_the_earlier_schema(spark, tmp_path):
    # Made-up lines: the first two arrive before December.
    lines = [(datetime(2026, 11, 1), '{"id": 1, "n": 1, "gone": true, "some": null, "bad": 1}'),
             (datetime(2026, 11, 30, 23), '{"id": 2, "n": 2, "gone": false, "bad": 2}'), (datetime(2026, 11, 2), "[1]"),
             (datetime(2026, 12, 1), '{"id": null, "n": 2.5, "new": "x", "none": null, "bad": "text"}')]
    spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "record_id long, received_at timestamp, line string") \
        .write.parquet(str(tmp_path / "some" / "title_feed.parquet"))
    got = {r.field: (r.type, r.mode, r.change) for r in J.evolve_schema(spark, str(tmp_path / "some")).collect()}
    assert got.pop("bad")[2] == "dropped" and got.pop("none")[2] == "omitted"
    assert got == {"id": ("INTEGER", "NULLABLE", "relaxed"), "n": ("FLOAT", "REQUIRED", "widened"),
                   "gone": ("BOOLEAN", "REQUIRED", "unchanged"), "new": ("STRING", "NULLABLE", "added")}
    empty = spark.createDataFrame([], "record_id long, received_at timestamp, line string")
    empty.write.parquet(str(tmp_path / "none" / "title_feed.parquet"))
    assert J.evolve_schema(spark, str(tmp_path / "none")).count() == J.merge_profiles(spark, str(tmp_path / "none")).count() == 0
