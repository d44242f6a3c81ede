"""Re-running work after a failure leaves results unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelframe.plans import dump_merge as M
from reelframe.sources import dumps as D
from reelframe.sources.catalog import load_table
from reelframe.streaming.tables import VersionedTable
from tests.conftest import rows_of


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3), 0)
    # A version written without its marker, as after a crash mid-batch.
    spark.range(10).write.parquet(str(tmp_path / "t" / "v=000000000001"))
    assert table.latest() == 0 and table.read().count() == 3
    table.write(spark.range(5), 1)
    assert table.read().count() == 5 and table.read(0).count() == 3


def test_a_replayed_batch_counts_once(spark, tmp_path):
    batches, table = (VersionedTable(spark, str(tmp_path / name)) for name in ("batches", "table"))

    def total(rows):
        return rows.agg(F.sum("id").alias("id"))

    assert table.merge_new(batches, total) is None
    for version, last in ((0, 3), (1, 5), (1, 5)):  # the second batch is delivered again
        batches.write(spark.range(last), version)
    assert table.merge_new(batches, total).first().id == 13
    batches.write(spark.range(2), 2)
    assert [table.merge_new(batches, total).first().id for _ in range(2)] == [14, 14]
    assert table.committed() == [1, 2]


def test_dump_writer_resumes_after_partial_run(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "dump_lines.parquet"))
    base = load_table(spark, sf001, "title_basics")
    target = str(tmp_path / "catalog")
    writer = M.DumpCatalogWriter(spark, target)
    first = lines.agg(F.min("file_name")).first()[0]
    writer.apply(base, lines.where(F.col("file_name") == first))
    before = writer.quarantine().count()

    def stop(path):
        raise OSError("stopped before the commit")

    # The run stops after its tables are written and before they are committed.
    broken = M.DumpCatalogWriter(spark, target)
    find, broken.table._fs = broken.table._fs, lambda path: (
        stop(path) if "/_commits/" in path else find(path))
    with pytest.raises(OSError):
        broken.apply(base, lines)
    again = M.DumpCatalogWriter(spark, target)
    assert again.quarantine().count() == before
    again.apply(base, lines)
    assert rows_of(again.current(base)) == rows_of(M.upsert_title_dumps(base, lines))
    assert again.quarantine().count() == D.quarantine_dump_lines(lines).count()
