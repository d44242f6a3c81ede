"""Writers replace what their folder held, and only when the new files are complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.plans.catalog_jobs import catalog_report_run
from reelframe.sources.sinks import read_csv, read_text_lines, write_csv, write_json_lines


def _beside(folder) -> list[str]:
    return sorted(p.name.split("-")[1] if p.name.startswith("_") else p.name for p in folder.iterdir())


def test_a_second_run_leaves_only_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "report")
    first, second = spark.range(50).repartition(5), spark.range(100, 103)
    assert write_csv(first, path) is None
    earlier = write_csv(second, path + "/")
    assert sorted(r.id for r in read_csv(spark, path, second.schema).collect()) == [100, 101, 102]
    assert read_csv(spark, earlier, first.schema).count() == 50
    assert write_json_lines(second, path) is not None
    assert {r.line for r in read_text_lines(spark, path).collect()} == {'{"id":100}', '{"id":101}', '{"id":102}'}
    assert _beside(tmp_path) == ["earlier", "earlier", "report"]
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 3  # readers pass over earlier files


def test_a_failed_run_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "report")
    write_csv(spark.range(5), path)
    broken = spark.range(50).select(F.when(F.col("id") < 40, F.col("id")).otherwise(F.raise_error(F.lit("made up"))))
    with pytest.raises(Exception, match="made up"):
        write_csv(broken, path)
    assert read_csv(spark, path, spark.range(1).schema).count() == 5
    assert _beside(tmp_path) == ["report"]


def test_reports_run_twice_into_one_folder(spark, sf001, tmp_path):
    rows = [{r.report: r.rows for r in catalog_report_run(spark, sf001, str(tmp_path)).collect()} for _ in range(2)]
    assert rows[0] == rows[1] and len(rows[0]) == 8
