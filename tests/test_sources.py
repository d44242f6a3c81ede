"""Readers: typed TSV with dirty cells, headed delimited text, JSON lines."""

from __future__ import annotations

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reelframe.sources.catalog import combine_deliveries, read_delimited, read_tsv
from reelframe.sources.json_lines import keep_objects, read_json_lines

SCHEMA = StructType([StructField("id", IntegerType()), StructField("t", StringType()),
                     StructField("n", IntegerType())])

# Made-up TSV lines with missing tokens, stray quotes, short and long rows.
DIRTY = ["id\tt\tn", "1\t\\N\t\\N", "2\tnull\tabc", "3\t\t7", '4\t"Open quote\t8',
         '5\t"Q" tail\t9', "6\tshort", "7\tlong\t1\textra", '8\t["A","B"]\t2', '9\t"Whole"\t3']


def _write(tmp_path, name, lines):
    p = tmp_path / name
    p.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(p)


def test_tsv_defaults(spark, tmp_path):
    rows = {r.id: (r.t, r.n) for r in read_tsv(spark, _write(tmp_path, "a.tsv", DIRTY), SCHEMA)
            .collect()}
    assert rows == {1: (None, None), 2: ("null", None), 3: (None, 7), 4: ('"Open quote', 8),
                    5: ('"Q" tail', 9), 6: ("short", None), 7: ("long", 1),
                    8: ('["A","B"]', 2), 9: ('"Whole"', 3)}


def test_tsv_with_classic_options(spark, tmp_path):
    df = read_tsv(spark, _write(tmp_path, "b.tsv", DIRTY), SCHEMA, null_token="null", quote='"')
    rows = {r.id: (r.t, r.n) for r in df.collect()}
    assert rows[1] == ("\\N", None)
    assert rows[2] == (None, None)
    assert rows[4] == ("Open quote\t8", None)
    assert rows[9] == ("Whole", 3)


def test_tsv_repartitioned(spark, tmp_path):
    df = read_tsv(spark, _write(tmp_path, "c.tsv", DIRTY), SCHEMA, partitions=5)
    assert df.rdd.getNumPartitions() == 5 and df.count() == 9


def test_delimited_keeps_header_names(spark, tmp_path):
    path = _write(tmp_path, "d.csv", ["Id,id,,n", "1,2,,x", '3,"a,b",\\N,'])
    df = read_delimited(spark, path)
    assert df.columns == ["Id", "id", "", "n"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1", "2", None, "x"), ("3", "a,b", "\\N", None)]


def test_json_lines_skip_and_fail(spark, tmp_path):
    # Made-up lines: an object, an array, broken text and a blank line.
    path = _write(tmp_path, "e.jsonl", ['{"a": 1}', "[1]", "{broken", "  "])
    assert [r.line for r in read_json_lines(spark, path).collect()] == ['{"a": 1}']
    with pytest.raises(Exception):
        read_json_lines(spark, path, on_invalid="fail").collect()
    mixed = spark.createDataFrame([(1, '{"a": 1}'), (2, "[2]")], "record_id long, line string")
    assert keep_objects(mixed).count() == 1
    with pytest.raises(ValueError, match="record 2"):
        keep_objects(mixed, on_invalid="fail")


def test_quoted_headers_and_folders(spark, tmp_path):
    for part in ("k=1", "k=2"):
        (tmp_path / "in" / part).mkdir(parents=True)
        _write(tmp_path / "in" / part, "f.csv", ['"id","full name"', '"1","a ""b"""'])
    df = read_delimited(spark, str(tmp_path / "in"))
    assert df.columns == ["id", "full name", "k"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", 'a "b"', 1), ("1", 'a "b"', 2)]


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up deliveries: columns swapped, one missing, one new, one row too long and one too short.
    for name, lines in {"1.csv": ["a,b", "a1,b1", "a2"], "2.csv": ["b,a,,a", "b3,a3,x,second", "b4,a4,,,5,6"],
                        "3.csv": ["A", "upper"], "4.csv": [], "5.csv": ["a,b"]}.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    exact = read_delimited(spark, str(tmp_path))
    assert exact.columns == ["a", "b", "", "a", "A"]
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([
        ("a1", "b1", None, None, None), ("a2", None, None, None, None), ("a3", "b3", "x", "second", None),
        ("a4", "b4", None, None, None), (None, None, None, None, "upper")], key=str)
    folded = read_delimited(spark, str(tmp_path), ignore_case=True)
    assert folded.columns == ["a", "b", "", "a"]
    assert {r[0] for r in folded.collect()} == {"a1", "a2", "a3", "a4", "upper"}


def test_deliveries_are_combined_by_name_and_typed(spark, tmp_path):
    # Made-up deliveries with line breaks in quotes, in a header too, and numbers that don't fit.
    for folder, text in {"part=x": 'Name,"two\nlines",n\n"a\nb", c ,7\n"q""q",,x\n', "part=y": "N,other,NAME\n8,z,last\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "f.csv").write_text(text, encoding="utf-8")
    schema = StructType([StructField("name", StringType()), StructField("n", IntegerType()),
                         StructField("two\nlines", StringType()), StructField("absent", IntegerType())])
    got = combine_deliveries(spark, str(tmp_path), schema, multiline=True)
    assert got.columns == ["part", "name", "n", "two\nlines", "absent"]
    assert sorted(map(tuple, got.collect())) == [("x", "a\nb", 7, " c ", None), ("x", 'q"q', None, None, None),
                                                 ("y", "last", 8, None, None)]


def test_no_files_no_columns(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert read_delimited(spark, str(tmp_path)).columns == []
