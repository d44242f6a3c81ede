"""Partner deliveries: typed loading with a quarantine, and acceptance as a whole."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from reelframe.plans import feed_jobs

SCHEMA = "record_id long, partner string, received_at timestamp, line string"


def _feed(spark, lines):
    return spark.createDataFrame([(i, "p", datetime(2026, 12, 1), line) for i, line in enumerate(lines)], SCHEMA)


def test_lines_are_loaded_by_their_own_schema(spark, tmp_path):
    # Made-up lines: spellings, quoted values and single records differ; "bad" conflicts.
    lines = ['{"The Name": "a", "n": "1", "x": 1, "ok": "TRUE", "at": "2026-1-2 3:4:5.5 +2", "cast": {"id": 1}, "bad": 1, "e": {}}',
             '{"the-name": "b", "N": 2, "x": "2.5", "ok": false, "at": "2026-02-31T00:00:00Z", "cast": [{"id": "2"}]}',
             '{"the_name": null, "THE NAME": "c", "day": "2026-3-4", "tags": ["x", "y"], "bad": "text", "o": {"p": {"q": null}}}',
             "[1]", "{}"]
    _feed(spark, lines).write.parquet(str(tmp_path / "title_feed.parquet"))
    table = feed_jobs.load_feed_by_inferred_schema(spark, str(tmp_path))
    got = {r.record_id: r.record.asDict(recursive=True) for r in table.collect()}
    name = next(k for k in got[0] if k.lower() == "the_name")
    none = dict.fromkeys(got[0])
    assert set(got) == {0, 1, 2, 4} and got[4] == none and not {"bad", "e", "o"} & set(none)
    assert got[0] == none | {name: "a", "n": 1, "x": 1.0, "ok": True, "at": datetime(2026, 1, 2, 1, 4, 5, 500000), "cast": [{"id": 1}]}
    assert got[2] == none | {name: "c", "day": date(2026, 3, 4), "tags": ["x", "y"]}
    assert {k: v for k, v in got[1].items() if v is not None} == {name: "b", "n": 2, "x": 2.5, "ok": False, "cast": [{"id": 2}]}
