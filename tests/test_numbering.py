"""Rows are numbered like a window would, by many tasks per group."""

from __future__ import annotations

import random

from reelframe.operators.numbering import number_rows


def test_groups_are_numbered_across_tasks(spark):
    rng = random.Random(1)
    rows = [(None if g == 3 else f"g{g}", n) for g in range(5) for n in range(3000 if g == 1 else 40)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "name string, n long").repartition(7)
    got = number_rows(frame, ["name"], ["n"]).collect()
    assert len(got) == len(rows)
    assert all(r.position == r.n and r.group_size == (3000 if r.name == "g1" else 40) for r in got)


def test_rows_without_groups_and_empty_tables(spark):
    frame = spark.createDataFrame([(5,), (None,), (9,)], "n long")
    assert {(r.n, r.position) for r in number_rows(frame, [], ["n"]).collect()} == {(None, 0), (5, 1), (9, 2)}
    assert number_rows(frame.limit(0), [], ["n"]).count() == 0
