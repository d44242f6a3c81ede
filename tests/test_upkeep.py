"""Matching titles and keeping the catalog in order, against plain restatements and by hand."""

from __future__ import annotations

import hmac
import json
import os
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reelframe.plans import catalog_jobs, catalog_upkeep, dump_jobs
from reelframe.plans import reports as R
from reelframe.plans.catalog_summaries import reference_check
from reelframe.sources.catalog import CATALOG_SCHEMAS, load_raw_table, load_table
from reelframe.sources.sinks import read_csv
from tests.conftest import rows_of


@pytest.fixture(params=["sf001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def _credits(spark, source):
    people = defaultdict(set)
    for r in load_table(spark, source, "title_principals").select("tconst", "nconst").dropna().collect():
        people[r.nconst].add(r.tconst)
    return people


def test_duplicates_equal_a_plain_search(spark, source):
    titles = {}
    for r in load_table(spark, source, "title_basics").collect():
        name = " ".join((r.primaryTitle or "").lower().split())
        if name and r.titleType is not None and r.startYear is not None:
            titles[r.tconst] = (r.titleType, r.startYear, name)
    group = {t: t for t in titles}
    for named in _credits(spark, source).values():
        by_name = defaultdict(list)
        for t in named & titles.keys():
            by_name[titles[t]].append(t)
        for same in by_name.values():
            least, members = min(group[t] for t in same), {group[t] for t in same}
            group = {t: least if g in members else g for t, g in group.items()} if len(members) > 1 else group
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    want = sorted((t, g, sizes[g]) for t, g in group.items() if sizes[g] > 1)
    assert rows_of(catalog_jobs.duplicate_titles(spark, source)) == want


def test_related_titles_within_the_allowed_error(spark, source):
    people = _credits(spark, source)
    true = defaultdict(lambda: defaultdict(float))
    for titles in people.values():
        for a in titles:
            for b in titles - {a}:
                true[a][b] += 1 / len(titles)
    got = defaultdict(list)
    for r in catalog_jobs.related_titles(spark, source).orderBy("tconst", "position").collect():
        got[r.tconst].append((r.position, r.related_tconst, r.score))
    for title, related in true.items():
        best = sorted(related.values(), reverse=True)[:10]
        found = got.pop(title, [])
        assert [p for p, _, _ in found] == list(range(1, len(found) + 1)) and len({t for _, t, _ in found}) == len(found)
        assert all(abs(score - related[t]) <= 0.005 + 1e-9 for _, t, score in found)
        assert all(related[t] >= best[p - 1] - 0.005 - 1e-9 for p, t, _ in found)
        assert all(score < 0.005 + 1e-9 for score in best[len(found):])
    assert not got


def test_gaps_are_filled_by_the_newest_record(spark, tmp_path):
    basics = spark.createDataFrame(
        [("t1", "movie", None, "", None, None, None, None, ","), ("t2", "movie", "\\N", "", 2012, 1999, None, 0, "A,,B"),
         ("t3", "movie", "X", "", None, None, None, None, "\\N")], CATALOG_SCHEMAS["title_basics"])
    # Made-up partner lines, oldest first but for the third.
    lines = ['{"tconst": "t1", "title": "old", "year": 1, "genres": ["G"], "updated": "2026-01-01T00:00:00Z"}',
             '{"tconst": "t1", "title": "new", "adult": true, "genres": [], "updated": "2026-01-02T00:00:00Z"}',
             '{"tconst": "t1", "title": "undated", "runtime": 1.5}', '{"tconst": "t2", "title": "n", "year": 5}',
             '{"tconst": "T3", "title": "other"}', '{"tconst": "t3", "year": "x"}']
    feed = spark.createDataFrame([(i, "p", datetime(2026, 12, 1), line) for i, line in enumerate(lines)],
                                 "record_id long, partner string, received_at timestamp, line string")
    basics.write.parquet(str(tmp_path / "title_basics.parquet"))
    feed.write.parquet(str(tmp_path / "title_feed.parquet"))
    got = {r.tconst: tuple(r)[1:] for r in catalog_jobs.fill_catalog_gaps(spark, str(tmp_path)).collect()}
    assert got == {
        "t1": ("new", 1, 1, 1.5, ["G"], ["genres", "isAdult", "primaryTitle", "runtimeMinutes", "startYear"]),
        "t2": ("n", 2012, 1999, 0.0, ["A", "B"], ["primaryTitle"]), "t3": ("X", None, None, None, None, [])}


def test_accuracy_is_that_of_the_day(spark):
    history = spark.createDataFrame(
        [("t1", "Old", 0, 1999, 90, "A,B", None, date(2026, 12, 2)), ("t1", "New", 1, None, 91, "A", date(2026, 12, 2), None)],
        "tconst string, primaryTitle string, isAdult int, startYear int, runtimeMinutes int, genres string, "
        "valid_from date, valid_to date")
    records = spark.createDataFrame(
        [("t1", "p", datetime(2026, 12, 1, 23), "Old", 2000, 90.0, False, ["B", "A", "A"]),
         ("t1", "p", datetime(2026, 12, 2), "Old", 1999, 91.5, True, []), ("t2", "p", datetime(2026, 12, 2), "x", 1, 1.0, True, ["A"])],
        "tconst string, partner string, received_at timestamp, title string, year int, runtime double, adult boolean, "
        "genres array<string>")
    assert rows_of(catalog_upkeep.partner_accuracy(history, records)) == [
        ("p", "adult", 2, 2), ("p", "genres", 1, 1), ("p", "runtime", 2, 1), ("p", "title", 2, 1), ("p", "year", 1, 0)]


def test_movements_lead_from_the_first_charts_to_the_last(spark, source, tmp_path):
    target = str(tmp_path / "charts")
    basics, ratings = load_table(spark, source, "title_basics"), load_table(spark, source, "title_ratings")

    def places(titles):
        return {(r.str_decade, r.tconst): r.top for r in R.decade_charts(titles, ratings).collect()}

    charts = places(basics)
    for r in dump_jobs.decade_chart_movements(spark, source, target).orderBy("dump_day").collect():
        assert charts.pop((r.str_decade, r.tconst), None) == r.old_top != r.new_top
        if r.new_top is not None:
            charts[r.str_decade, r.tconst] = r.new_top
    last = dump_jobs.upsert_title_dumps(spark, source)
    assert charts == places(last)
    published = read_csv(spark, target, catalog_jobs.REPORT_COLUMNS)
    assert rows_of(published) == rows_of(R.top_titles_per_decade(last, ratings))


# Made-up feed lines: what stays must be copied as it stands, long numbers and repeated keys too.
CAST = ['{"x": 1.00, "cast": [{"nconst": "nm1", "n": 12345678901234567890123}, {"nconst":"nm2"}, "nm1", 5], "cast2": [{"nconst": "nm1"}]}',
        '{"cast":[ {"nconst":"nm1"} ]}', '{"cast": {"nconst": "nm1"}}', '{"inner": {"cast": [{"nconst": "nm1"}]}}',
        '{"cast": [{"nconst": "nm3"}], "x": 1}', "[1]", "{broken", "{}",
        '{"deep": ' + "[" * 20_000 + "]" * 20_000 + ', "c\\u0061st" :[{"nconst": "nm1", "x": "]\\""} , true]}']
LEFT = ['{"x": 1.00, "cast": [{"nconst":"nm2"}, "nm1", 5], "cast2": [{"nconst": "nm1"}]}', '{"cast":[ ]}', *CAST[2:-1],
        CAST[-1].replace('{"nconst": "nm1", "x": "]\\""} , ', "")]


def test_erased_people_leave_lists_and_lines(spark):
    tables = {
        "name_basics": spark.createDataFrame([("nm1",), ("nm2",), ("nm2",)], "nconst string"),
        "title_principals": spark.createDataFrame([("t1", "nm1"), ("t1", None), ("t2", "nm2")], "tconst string, nconst string"),
        "title_crew": spark.createDataFrame(
            [("t1", "nm3,,nm1, nm1,nm2", "nm1"), ("t1", "\\N", None), ("t2", "nm2", "nm1,")],
            "tconst string, directors string, writers string"),
        "title_feed": spark.createDataFrame(list(enumerate(CAST)), "record_id long, line string")}
    gone = spark.createDataFrame([("nm1",), ("nm1",), ("nm9",)], "nconst string")
    written, summary = catalog_upkeep.erase_people(tables, gone)
    assert {r.table_name: tuple(r)[1:] for r in summary.collect()} == {
        "name_basics": (1, 0, 2), "title_principals": (1, 0, 2), "title_crew": (0, 2, 3), "title_feed": (0, 3, 9)}
    assert rows_of(written["title_crew"]) == [("t1", "\\N", None), ("t1", "nm3,, nm1,nm2", "\\N"), ("t2", "nm2", "\\N")]
    assert [r.line for r in written["title_feed"].orderBy("record_id").collect()] == LEFT
    assert all(r.deleted_rows == r.changed_rows == 0 for r in catalog_upkeep.erase_people(written, gone)[1].collect())


def test_a_masked_catalog_joins_like_the_original(spark, source):
    tables = {n: load_raw_table(spark, source, n) for n in CATALOG_SCHEMAS}
    copy = catalog_upkeep.mask_catalog(tables, "made-up secret")
    assert {n: t.dtypes for n, t in copy.items()} == {n: t.dtypes for n, t in tables.items()}

    def references(tables):
        return rows_of(reference_check({n: t.replace("\\N", None) for n, t in tables.items()}))

    assert references(copy) == references(tables)
    title = tables["title_basics"].first().tconst
    digest = hmac.new(b"made-up secret", title.encode(), "sha256").hexdigest()
    assert copy["title_basics"].first().tconst == f"tt{int(digest[:15], 16):019d}{int(digest[15:30], 16):019d}"
    lines = catalog_jobs.anonymize_catalog(spark, source, "made-up secret")
    assert lines.count() == sum(t.count() for t in tables.values())
    row = json.loads(lines.where("table_name = 'title_ratings'").first().line)
    assert list(row) == ["tconst", "averageRating", "numVotes"]
    assert os.path.commonprefix([row["tconst"], "tt"]) == "tt"
    assert lines.where(F.col("line").contains(title)).count() == 0


def test_ids_are_masked_by_one_digest_each(spark):
    crew = spark.createDataFrame([("t1", "n1,,\\N,n1", None), ("t1", "n1,,\\N,n1", None), ("\\N", "", ","), ("", "\\N", "n2")],
                                 CATALOG_SCHEMAS["title_crew"])
    ratings = spark.createDataFrame([(None, None, 1)], CATALOG_SCHEMAS["title_ratings"])
    copy = catalog_upkeep.mask_catalog({"title_crew": crew, "title_ratings": ratings}, "made-up secret")

    def new(prefix, name):
        digest = hmac.new(b"made-up secret", name.encode(), "sha256").hexdigest()
        return f"{prefix}{int(digest[:15], 16):019d}{int(digest[15:30], 16):019d}"

    one = (new("tt", "t1"), f"{new('nm', 'n1')},,\\N,{new('nm', 'n1')}", None)
    assert sorted(map(tuple, copy["title_crew"].collect()), key=str) == sorted(
        [one, one, ("\\N", "", ","), ("", "\\N", new("nm", "n2"))], key=str)
    assert rows_of(copy["title_ratings"]) == [(None, None, 1)]
    # A digest hashes twice.
    plan = copy["title_crew"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 2 * len(crew.columns)
