"""Stream jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelframe.plans import dump_merge
from reelframe.plans import feed_profile as P
from reelframe.sources.catalog import load_table
from reelframe.sources.dumps import dump_day
from reelframe.sources.json_lines import field_nodes, line_status
from reelframe.streaming import feed_streams as S
from tests.conftest import rows_of


def _land(df, order, folder, chunks):
    """Write ``df`` as ``chunks`` files in ``order`` with increasing modification times."""
    df.repartitionByRange(chunks, *order).sortWithinPartitions(*order) \
        .write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    base = time.time() - 100 * len(files)
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (base + 10 * i, base + 10 * i))
    return files


def _move_later(src_folder, dest_folder, names):
    os.makedirs(dest_folder, exist_ok=True)
    for i, name in enumerate(names):
        os.replace(os.path.join(src_folder, name), os.path.join(dest_folder, name))
        t = time.time() + i
        os.utime(os.path.join(dest_folder, name), (t, t))


@pytest.fixture()
def feed(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "title_feed.parquet"))


def _stream_over(spark, feed, tmp_path, order):
    landing = str(tmp_path / "landing")
    _land(feed, order, landing, 4)
    return S.feed_stream(spark, landing)


def test_latest_per_title(spark, feed, tmp_path):
    stream = _stream_over(spark, feed, tmp_path, ["received_at", "record_id"])
    got = S.run_latest_per_title(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    want = S.latest_per_title(S.latest_candidates(feed)).select("tconst", "record_id",
                                                                "updated", "line")
    assert rows_of(got) == rows_of(want)


def test_dedup(spark, feed, tmp_path):
    stream = _stream_over(spark, feed, tmp_path, ["received_at", "record_id"])
    got = S.run_feed_dedup(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    want = S.first_deliveries(feed).select("record_id", "received_at", "line")
    assert rows_of(got) == rows_of(want)
    assert got.count() == feed.select("line").distinct().count()


def test_arrivals(spark, feed, tmp_path):
    stream = _stream_over(spark, feed, tmp_path, ["received_at", "record_id"])
    got = S.run_arrivals_per_hour(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    status = {r.record_id: r.status for r in line_status(feed).collect()}
    want = {}
    for r in feed.collect():
        start = r.received_at.replace(minute=0, second=0, microsecond=0)
        k = (start, r.partner)
        lines, objects = want.get(k, (0, 0))
        want[k] = (lines + 1, objects + (status[r.record_id] == "object"))
    assert {(r.window_start, r.partner): (r.lines, r.objects) for r in got.collect()} == want


def test_field_types_with_restart(spark, feed, tmp_path):
    staged = str(tmp_path / "staged")
    files = _land(feed, ["received_at", "record_id"], staged, 4)
    landing = str(tmp_path / "landing")
    _move_later(staged, landing, files[:2])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    S.run_feed_types(S.feed_stream(spark, landing), out, ck)
    _move_later(staged, landing, files[2:])
    got = S.run_feed_types(S.feed_stream(spark, landing), out, ck)
    want = P.unify_field_types(field_nodes(feed))
    assert rows_of(got) == rows_of(want)


def _day(hour, minute=0):
    return datetime(2026, 12, 1, hour, minute, tzinfo=timezone.utc)


# Made-up deliveries in two files: (record_id, partner, received_at, line).
DELIVERIES = [
    [(7, "a", _day(9), '{"tconst": "t1", "updated": "2026-12-01T08:00:00Z", "x": 1}'),
     (3, "a", _day(9, 30), '{"tconst": "t2", "updated": "2026-12-01T08:00:00Z"}'), (4, "b", _day(9, 40), "broken")],
    [(1, "a", _day(10), '{"tconst": "t1", "updated": "2026-12-01T08:00:00Z", "x": "y"}'),
     (2, "a", _day(9, 50), "broken"), (9, "a", _day(11), '{"tconst": "t2", "updated": "2026-11-01T08:00:00Z"}')]]


@pytest.fixture()
def two_runs(spark, tmp_path):
    """Run a job after each of two files has landed; gives the second result."""
    def run(job):
        for number, rows in enumerate(DELIVERIES):
            spark.createDataFrame(rows, S.FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "landing" / str(number)))
            result = job(S.feed_stream(spark, str(tmp_path / "landing" / "*")), str(tmp_path / "out"), str(tmp_path / "ck"))
        return result
    return run


def test_latest_records_by_hand(two_runs):
    got = {r.tconst: r.record_id for r in two_runs(S.run_latest_per_title).collect()}
    assert got == {"t1": 1, "t2": 3}  # the same time: the later arrival; a month late: ignored


def test_first_deliveries_by_hand(two_runs):
    assert sorted(r.record_id for r in two_runs(S.run_feed_dedup).collect()) == [1, 3, 4, 7, 9]


def test_arrivals_by_hand(two_runs):
    got = sorted((r.partner, r.window_start.hour, r.lines, r.objects) for r in two_runs(S.run_arrivals_per_hour).collect())
    assert got == [("a", 9, 3, 2), ("a", 10, 1, 1), ("a", 11, 1, 1), ("b", 9, 1, 0)]


def test_field_types_by_hand(two_runs):
    got = {r.path: r.type for r in two_runs(S.run_feed_types).collect()}
    assert got == {"tconst": "STRING", "updated": "TIMESTAMP", "x": "CONFLICT"}


def test_nothing_landed_gives_empty_results(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for job in (S.run_latest_per_title, S.run_feed_dedup, S.run_arrivals_per_hour, S.run_feed_types, S.run_anonymize):
        stream = S.feed_stream(spark, str(tmp_path / "landing"))
        assert job(stream, str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-ck")).count() == 0


def test_dump_upsert_with_restart(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    staged = str(tmp_path / "staged")
    files = _land(lines.withColumn("_day", dump_day("file_name")),
                  ["_day", "file_name", "line_no"], staged, 4)
    landing = str(tmp_path / "landing")
    base = load_table(spark, sf001, "title_basics")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _move_later(staged, landing, files[:1])
    S.run_dump_upsert(S.dump_stream(spark, landing), base, out, ck)
    _move_later(staged, landing, files[1:])
    got = S.run_dump_upsert(S.dump_stream(spark, landing), base, out, ck)
    want = dump_merge.upsert_title_dumps(base, lines)
    assert rows_of(got) == rows_of(want)
    q = spark.read.parquet(*[os.path.join(out, "quarantine", d)
                             for d in os.listdir(os.path.join(out, "quarantine"))
                             if d.startswith("v=")])
    from reelframe.sources.dumps import quarantine_dump_lines
    assert q.count() == quarantine_dump_lines(lines).count()
    assert q.select(F.countDistinct("record_id")).first()[0] == q.count()
