"""Numbering rows within groups, with any number of tasks per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from reelframe.session import materialize

PART_BITS = 33  # monotonically_increasing_id holds the task above these bits


def number_rows(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``group_size`` to every row.

    Nulls come first, and null groups are groups.  Rows that are equal in ``order`` are
    numbered in any order, so it should tell all rows of a group apart.

    A window would sort a whole group in one task.  Here rows are dealt out by ranges of
    group and order, each task numbers its own range, and a table with one row per task
    and group says how many rows of the group came before.
    """
    keys = [*groups, *order]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("row_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("row_place", PART_BITS)
    spans = (placed.groupBy(part.alias("span_part"), *[F.col(g).alias(f"span_{g}") for g in groups])
             .agg(F.min("row_place").alias("span_first"), F.count("*").alias("span_rows")))
    whole = Window.partitionBy(*[f"span_{g}" for g in groups])
    spans = spans.select("*", F.sum("span_rows").over(whole).alias("group_size"),
                         (F.sum("span_rows").over(whole.orderBy("span_part")) - F.col("span_rows"))
                         .alias("span_before"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"span_{g}")) for g in groups],
                  part == F.col("span_part"))
    return placed.join(spans, same).select(
        *rows.columns, (F.col("row_place") - F.col("span_first") + F.col("span_before")).alias("position"),
        "group_size")
