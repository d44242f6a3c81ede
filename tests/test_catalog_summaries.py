"""Nested title documents and the walk between people and titles, on small tables."""

from __future__ import annotations

import numpy as np

from reelframe.operators import random_walk
from reelframe.operators.random_walk import walk_scores
from reelframe.plans.catalog_summaries import person_careers, title_documents
from reelframe.sources.catalog import CATALOG_SCHEMAS
from reelframe.sources.sinks import read_text_lines, write_json_lines


def _dealt_first(result) -> list[bool]:
    """For each table dealt out by a key, whether that comes before rows are put together."""
    plan = result._jdf.queryExecution().analyzed().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    return [not any("Aggregate" in plan[j] for j in range(i + 1, next(
                (j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))))
            for i, line in enumerate(plan) if "RepartitionByExpression" in line]


def _empty_catalog(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in CATALOG_SCHEMAS.items()}


def test_lists_of_documents_move_their_rows_once(spark):
    assert _dealt_first(title_documents(_empty_catalog(spark))) == [True, True]


def test_json_lines_can_be_compressed(spark, tmp_path):
    write_json_lines(spark.createDataFrame([(1, None)], "a int, b string"), str(tmp_path / "lines"), compression="gzip")
    assert {p.suffix for p in (tmp_path / "lines").glob("part-*")} == {".gz"}
    assert [r.line for r in read_text_lines(spark, str(tmp_path / "lines")).collect()] == ['{"a":1,"b":null}']


def test_careers_deal_credits_out_before_dropping_repeated_ones(spark):
    tables = _empty_catalog(spark)
    found = _dealt_first(person_careers(*(tables[n] for n in (
        "title_principals", "name_basics", "title_basics", "title_ratings"))))
    assert found and all(found)


def test_title_documents(spark):
    rows = {
        "title_basics": [("t1", "movie", "A", "A", 0, 1990, None, 90, "Drama,,War"),
                         ("t2", "short", "B", "B", 0, None, None, None, None)],
        "title_ratings": [("t1", 7.5, 10)], "title_episode": [("t2", "t1", 1, 2)],
        "title_crew": [("t1", "n2,n1", None)],
        "title_akas": [("t1", None, "z", None, None, None, None, 0), ("t1", 2, "y", "US", None, None, None, 0),
                       ("t1", 1, "x", "UA", "uk", None, None, 1), ("t1", 1, "x", "UA", "uk", None, None, 1)],
        "title_principals": [("t1", 1, "n1", "actor", None, '["C"]'), ("t1", 2, "n9", "editor", None, None)],
        "name_basics": [("n1", "Ada", None, None, None, None)]}
    got = {r.tconst: r for r in title_documents(
        {name: spark.createDataFrame(rows[name], schema) for name, schema in CATALOG_SCHEMAS.items()}).collect()}
    one, two = got["t1"], got["t2"]
    assert (one.genres, one.directors, one.writers) == (["Drama", "War"], ["n2", "n1"], [])
    assert [tuple(a) for a in one.akas] == [(1, "x", "UA", "uk"), (2, "y", "US", None), (None, "z", None, None)]
    assert [tuple(c) for c in one.credits] == [(1, "n1", "Ada", "actor", '["C"]'), (2, "n9", None, "editor", None)]
    assert (two.parentTconst, two.averageRating, two.genres, two.akas, two.credits) == ("t1", None, [], [], [])


def test_walk_scores_match_the_dense_solution(spark):
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "2"), ("e", "3"), ("a", "1"), (None, "1")]
    got = {r.nconst: r.score for r in walk_scores(
        spark.createDataFrame(edges, "nconst string, tconst string"), error=1e-6).collect()}
    links = np.zeros((5, 3))
    for person, title in set(edges) - {(None, "1")}:
        links["abcde".index(person), int(title) - 1] = 1
    step = (links / links.sum(1, keepdims=True)) @ (links / links.sum(0)).T
    want = np.linalg.solve(np.eye(5) - 0.85 * step.T, np.full(5, 0.15 / 5))
    assert np.allclose([got[p] for p in "abcde"], want, atol=1e-6)


def test_walk_steps_move_packed_links_whatever_the_size_of_groups(spark, monkeypatch):
    # One group holds every member, so it is larger than a chunk; the others are small.
    edges = [(f"p{i}", g) for i in range(300) for g in {-1, i % 90, i * i % 70}]
    links = np.zeros((300, 91))
    for person, group in edges:
        links[int(person[1:]), group] = 1
    step = (links / links.sum(1, keepdims=True)) @ (links / np.maximum(links.sum(0), 1)).T
    want = np.linalg.solve(np.eye(300) - 0.85 * step.T, np.full(300, 0.15 / 300))
    rows, write = [], random_walk.materialize

    def counted(table, job):
        table = write(table, job)
        rows.extend([table.count()] if job == "walk" else [])
        return table

    monkeypatch.setattr(random_walk, "materialize", counted)
    got = {r.nconst: r.score for r in walk_scores(spark.createDataFrame(edges, "nconst string, tconst long"),
                                                  error=1e-6, chunk_links=200, part_members=100).collect()}
    assert np.allclose([got[f"p{i}"] for i in range(300)], want, atol=1e-6)
    assert max(rows) < 50
