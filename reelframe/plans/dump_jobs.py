"""Dump jobs as ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``dump_lines.parquet`` (raw dump lines) and the catalog
tables.  Jobs that keep state write it under the session's checkpoint folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans import catalog_upkeep as U
from reelframe.plans import dump_merge as M
from reelframe.plans import reports as R
from reelframe.plans import schema_inference as SI
from reelframe.plans.feed_intake import typed_titles
from reelframe.session import materialize, scratch_path
from reelframe.sources import dumps as D
from reelframe.sources.catalog import load_raw_table, load_table
from reelframe.sources.sinks import write_csv


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, "dump_lines.parquet"))


def parse_title_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.parse_title_dumps(_lines(spark, source_dir))


def quarantine_dump_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.quarantine_dump_lines(_lines(spark, source_dir))


def read_dump_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.read_dump_cells(_lines(spark, source_dir))


def upsert_title_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every dump file into a fresh catalog folder and return the result."""
    writer = M.DumpCatalogWriter(spark, scratch_path(spark, "dump-catalog"))
    base = load_table(spark, source_dir, "title_basics")
    writer.apply(base, _lines(spark, source_dir))
    return writer.current(base)


def dump_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.dump_change_log(load_table(spark, source_dir, "title_basics"),
                             _lines(spark, source_dir))


def title_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of every title across the dumps, written as a table and read back."""
    return materialize(M.title_history(load_table(spark, source_dir, "title_basics"),
                                       _lines(spark, source_dir)), "title-history")


def infer_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    cells = D.read_dump_cells(_lines(spark, source_dir))
    return SI.infer_required_columns(cells.drop("file_name", "line_no"))


def infer_delimited_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    cells = D.read_dump_cells(_lines(spark, source_dir))
    return SI.infer_delimited_schema(cells.drop("file_name", "line_no"))


def partner_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each partner's records agree with the catalog of the day they arrived."""
    titles = typed_titles(load_raw_table(spark, source_dir, "title_feed"), "partner", "received_at")
    return U.partner_accuracy(title_history(spark, source_dir), titles.where("reason is null"))


def decade_chart_movements(spark: SparkSession, source_dir: str, target: str | None = None, n: int = 10) -> DataFrame:
    """Titles that enter, leave or move in the decade charts with each daily dump.

    The chart of each day is published in the folder ``target`` (default: a fresh one under the
    checkpoint root) in place of the last one, which stays whole if the run fails.
    """
    target = target or scratch_path(spark, "decade-charts")
    history, ratings = title_history(spark, source_dir), load_table(spark, source_dir, "title_ratings")
    days = [r.dump_day for r in D.valid_title_rows(_lines(spark, source_dir)).select("dump_day").distinct().collect()]

    def chart(day) -> DataFrame:
        return materialize(R.decade_charts(M.titles_on(history, day), ratings, n), "decade-chart")

    before, movements = chart(None), []
    for day in sorted(days):
        after = chart(day)
        write_csv(after.drop("tconst"), target)
        moved = (before.select("str_decade", "tconst", F.col("top").alias("old_top"))
                 .join(after.select("str_decade", "tconst", F.col("top").alias("new_top")), ["str_decade", "tconst"],
                       "full_outer").where(~F.col("old_top").eqNullSafe(F.col("new_top"))))
        names = M.titles_on(history, day).select("tconst", "primaryTitle")
        movements.append(materialize(moved.join(names, "tconst", "left").select(
            F.lit(day).alias("dump_day"), "str_decade", "tconst", "primaryTitle", "old_top", "new_top"), "movements"))
        before = after
    empty = spark.createDataFrame([], "dump_day date, str_decade string, tconst string, primaryTitle string, "
                                      "old_top int, new_top int")
    return reduce(DataFrame.unionByName, movements, empty)
