"""Dump parsing, validation, merging and delimited schema inference."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import pytest

from pyspark.sql import functions as F

from reelframe.plans import dump_jobs as J
from reelframe.plans import dump_merge as M
from reelframe.plans.schema_inference import infer_delimited_schema, infer_required_columns
from reelframe.sources import dumps as D
from reelframe.sources.catalog import load_table
from tests.conftest import assert_same_rows, rows_of

SQL_DIR = Path(J.__file__).parent / "sql"


@pytest.mark.parametrize("name", ["parse_title_dumps", "quarantine_dump_lines", "read_dump_cells",
                                  "upsert_title_dumps", "dump_change_log"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dump_job_matches_sql(spark, name, which, request):
    source = request.getfixturevalue(which)
    df = getattr(J, name)(spark, source)
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), source)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, l) for i, (f, n, l) in enumerate(rows)],
        "record_id long, file_name string, line_no int, line string")


HEADER = "\t".join(D.TITLE_COLUMNS)


def test_validation_reasons(spark):
    f = "title.basics.2026-12-01.00000.tsv.gz"
    rows = [(f, 1, HEADER),
            (f, 2, "tt0000001\tmovie\tA\tA\t0\t1990\t\\N\t90\tDrama\r"),
            (f, 3, "   "),
            (f, 4, ""),
            (f, 5, "tt0000002\tmovie\tA"),
            (f, 6, "t0000002\tmovie\tA\tA\t0\t1990\t\\N\t90\tDrama"),
            (f, 7, "tt0000003\tmovie\tA\tA\t0\t19xx\t\\N\t90\tDrama"),
            (f, 8, "tt0000004\tmovie\tA\tA\t0\t99999999999\t\\N\t90\tDrama"),
            (f, 9, "tt0000005\tmovie\t\"open\tA\t+1\t-5\t\\N\t 90\tDrama")]
    got = {r.line_no: r.reason for r in D.quarantine_dump_lines(_lines(spark, rows)).collect()}
    assert got == {3: "empty", 4: "empty", 5: "cell_count", 6: "bad_tconst",
                   7: "bad_integer", 8: "bad_integer", 9: "bad_integer"}
    parsed = {r.line_no: r for r in D.parse_title_dumps(_lines(spark, rows)).collect()}
    assert 4 not in parsed and 3 in parsed
    assert parsed[2].genres == "Drama" and parsed[2].endYear is None
    assert parsed[9].primaryTitle == '"open' and parsed[9].isAdult == 1
    assert parsed[9].startYear == -5 and parsed[9].runtimeMinutes is None
    assert parsed[5].originalTitle is None


def test_merge_last_line_wins_and_restart(spark, tmp_path):
    base = spark.createDataFrame(
        [("tt0000001", "movie", "Old", "Old", 0, 1990, None, 90, "Drama"),
         ("tt0000009", "short", "Keep", "Keep", 0, 2000, None, 5, None)],
        "tconst string, titleType string, primaryTitle string, originalTitle string, "
        "isAdult int, startYear int, endYear int, runtimeMinutes int, genres string")
    d1 = "title.basics.2026-12-01.00000.tsv.gz"
    d2 = "title.basics.2026-12-02.00000.tsv.gz"
    rows = [(d1, 1, HEADER), (d1, 2, "tt0000001\tmovie\tNew\tNew\t0\t1990\t\\N\t90\tDrama"),
            (d1, 3, "tt0000002\tmovie\tIns\tIns\t0\t1991\t\\N\t80\t\\N"),
            (d1, 4, "tt0000002\tmovie\tIns2\tIns2\t0\t1991\t\\N\t80\t\\N"),
            (d2, 1, HEADER), (d2, 2, "tt0000001\tmovie\tNew\tNew\t0\t1990\t\\N\t90\tDrama"),
            (d2, 3, "tt0000002\tmovie\tbad\tbad\t0\tnull\t\\N\t80\t\\N")]
    lines = _lines(spark, rows)
    merged = {r.tconst: r for r in M.upsert_title_dumps(base, lines).collect()}
    assert merged["tt0000001"].primaryTitle == "New"
    assert str(merged["tt0000001"].last_dump_day) == "2026-12-02"
    assert merged["tt0000002"].primaryTitle == "Ins2"
    assert merged["tt0000009"].last_dump_day is None
    log = {(str(r.dump_day), r.tconst): r.change for r in M.dump_change_log(base, lines).collect()}
    assert log == {("2026-12-01", "tt0000001"): "update", ("2026-12-01", "tt0000002"): "insert",
                   ("2026-12-02", "tt0000001"): "unchanged"}
    # One file, then a restart that applies only the rest; re-applying changes nothing.
    writer = M.DumpCatalogWriter(spark, str(tmp_path / "catalog"))
    assert writer.apply(base, lines.where(F.col("file_name") == d1))
    again = M.DumpCatalogWriter(spark, str(tmp_path / "catalog"))
    assert again.apply(base, lines) and not again.apply(base, lines)
    assert rows_of(again.current(base)) == rows_of(M.upsert_title_dumps(base, lines))
    assert again.quarantine().count() == 1


def _title(tconst, name):
    return f"{tconst}\tmovie\t{name}\t{name}\t0\t1990\t\\N\t90\tDrama"


def test_late_days_and_shards_are_merged_in_place(spark, tmp_path):
    # Made-up dumps that arrive in the order: day 2, day 1, a second shard of day 2.
    day1, day2, shard = (f"title.basics.2026-12-{part}.tsv.gz" for part in ("01.00000", "02.00000", "02.00001"))
    lines = _lines(spark, [
        (day2, 1, HEADER), (day2, 2, _title("tt0000001", "Second")), (day2, 3, "broken"),
        (day1, 1, HEADER), (day1, 2, _title("tt0000001", "First")), (day1, 3, _title("tt0000002", "Late")),
        (shard, 1, HEADER), (shard, 2, _title("tt0000003", "Shard"))])
    base = spark.createDataFrame([], "tconst string, titleType string, primaryTitle string, originalTitle string, "
                                     "isAdult int, startYear int, endYear int, runtimeMinutes int, genres string")
    writer = M.DumpCatalogWriter(spark, str(tmp_path / "catalog"))
    for name in (day2, day1, shard):
        writer.apply(base, lines.where(F.col("file_name") == name))
    got = {r.tconst: (r.primaryTitle, str(r.last_dump_day)) for r in writer.current(base).collect()}
    assert got == {"tt0000001": ("Second", "2026-12-02"), "tt0000002": ("Late", "2026-12-01"),
                   "tt0000003": ("Shard", "2026-12-02")}
    assert writer.quarantine().count() == 1


def test_title_history(spark):
    day = [f"title.basics.2026-12-0{d}.00000.tsv.gz" for d in range(1, 5)]
    lines = _lines(spark, [(day[0], 2, _title("tt0000001", "Old")), (day[1], 2, _title("tt0000001", "New")),
                           (day[2], 2, _title("tt0000001", "Old")), (day[2], 3, _title("tt0000002", "Other")),
                           (day[3], 2, _title("tt0000001", "Old"))])
    base = spark.createDataFrame(
        [("tt0000001", "movie", "Old", "Old", 0, 1990, None, 90, "Drama")],
        "tconst string, titleType string, primaryTitle string, originalTitle string, "
        "isAdult int, startYear int, endYear int, runtimeMinutes int, genres string")
    got = [(r.tconst, r.primaryTitle, str(r.valid_from), str(r.valid_to))
           for r in M.title_history(base, lines).orderBy("tconst", F.col("valid_from").asc_nulls_first()).collect()]
    assert got == [("tt0000001", "Old", "None", "2026-12-02"), ("tt0000001", "New", "2026-12-02", "2026-12-03"),
                   ("tt0000001", "Old", "2026-12-03", "None"), ("tt0000002", "Other", "2026-12-03", "None")]


def test_delimited_type_rules(spark):
    df = spark.createDataFrame(
        [("1", "1", "1", "2021-2-30", "x", "true", "", "1"),
         ("2", "2.5", "", "2021-2-3", "1", "FALSE", "", "\\N")],
        "a string, b string, c string, d string, e string, f string, g string, h string")
    got = {r.column_name: (r.type, r.mode) for r in infer_delimited_schema(df).collect()}
    assert got == {"a": ("INTEGER", "REQUIRED"), "b": ("FLOAT", "REQUIRED"),
                   "c": ("INTEGER", "NULLABLE"), "d": ("DATE", "REQUIRED"),
                   "e": ("STRING", "REQUIRED"), "f": ("BOOLEAN", "REQUIRED"),
                   "g": ("STRING", "NULLABLE"), "h": ("STRING", "REQUIRED")}


def test_catalog_base_loads(spark, sf001):
    assert load_table(spark, sf001, "title_basics").where("genres = '\\\\N'").count() == 0
