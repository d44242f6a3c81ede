"""Inputs that once were lost, changed or ended a job.  All lines are made up for these tests."""

from __future__ import annotations

import datetime

from reelframe.operators.graph import link_components
from reelframe.plans import feed_jobs, masking
from reelframe.plans.feed_profile import discover_field_paths
from reelframe.plans.reports import characters_played
from reelframe.sources.json_lines import field_nodes, read_json_lines
from reelframe.sources.json_text import parse_strict
from reelframe.sources.sinks import read_csv, write_csv


def test_line_breaks_survive_csv(spark, tmp_path):
    rows = [("a\r\nb",), ("c\rd",), ("e\nf",)]
    df = spark.createDataFrame(rows, "title string")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema).collect())) == sorted(rows)


def test_every_month_is_profiled(spark, tmp_path):
    rows = [(i, "p", datetime.datetime(2026 + (m < 11), m, 3, 12), '{"k": 1}') for i, m in enumerate((11, 12, 1))]
    spark.createDataFrame(rows, "record_id long, partner string, received_at timestamp, line string") \
        .write.parquet(str(tmp_path / "title_feed.parquet"))
    got = feed_jobs.merge_profiles(spark, str(tmp_path)).where("path = 'k'").collect()
    assert [r.value_count for r in got] == [3]


def test_huge_numbers_and_deep_nesting_are_objects(spark, tmp_path):
    deep = '{"a":' * 100_000 + '["x"]' + "}" * 100_000
    lines = ['{"n": ' + "9" * 5000 + "}", deep, deep[:-1]]
    assert [parse_strict(line)[0] for line in lines] == ["object", "object", "unparsable"]
    path = tmp_path / "deep.jsonl"
    path.write_text("\n".join(lines))
    assert {r.line for r in read_json_lines(spark, str(path)).collect()} == set(lines[:2])
    records = spark.createDataFrame(list(enumerate(lines)), "record_id long, line string")
    masked = {r.record_id: r.line for r in masking.anonymize_records(records).collect()}
    assert masked[1].replace(" ", "") == deep.replace("a", "b", 1).replace("x", "*")  # "n" came first
    paths = discover_field_paths(field_nodes(records, max_depth=50)).collect()
    assert {r.path for r in paths} == {"n", *[".".join("a" * n) for n in range(1, 51)]}


def test_only_whole_arrays_name_characters(spark):
    cells = ['["A"]', '["A"]\n', '["A"]["B"]', '["A"] x]', r'["q\"]", "C"]', "[]"]
    credits = spark.createDataFrame([(f"tt{i}", 1, "nm1", c) for i, c in enumerate(cells)],
                                    "tconst string, ordering int, nconst string, characters string")
    got = sorted((r.tconst, r.character) for r in characters_played(credits).collect())
    assert got == [("tt0", "A"), ("tt1", "A"), ("tt4", "C"), ("tt4", 'q"]')]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in link_components(links).collect()} == {0}
