"""Approximate aggregates: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries,
both built into Spark and merged map-side.  Frequent items use mergeable
Misra-Gries summaries: each partition keeps at most ``k`` counters (its
exact counts, lowered by the (k+1)-th largest), so only ``k`` rows per
partition are shuffled; a summed counter undercounts the true count by at
most ``n / (k + 1)`` and never overcounts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import materialize


def approx_distinct_per_group(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                              name: str = "approx_distinct") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles_per_group(df: DataFrame, key: str, value: str,
                               probabilities: dict[str, float],
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; rank error <= group size / accuracy."""
    q = F.percentile_approx(value, list(probabilities.values()), accuracy)
    return df.groupBy(key).agg(q.alias("_q")).select(
        key, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(probabilities)])


_SUMMARY = pa.schema([("item", pa.string()), ("count", pa.int64()), ("rows", pa.int64())])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        rows = 0
        for batch in batches:
            col = batch.column(0)
            rows += len(col)
            vc = pc.value_counts(col.drop_null()) if col.null_count else pc.value_counts(col)
            for item, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[item] += n
            if len(counts) > 4 * k:
                counts = _truncate(counts, k)
        counts = _truncate(counts, k)
        items = list(counts)
        yield pa.RecordBatch.from_pydict(
            {"item": items + [None], "count": [counts[i] for i in items] + [0],
             "rows": [0] * len(items) + [rows]}, schema=_SUMMARY)
    return summarize


def _truncate(counts: Counter, k: int) -> Counter:
    if len(counts) <= k:
        return counts
    top = counts.most_common(k + 1)
    cut = top[-1][1]
    return Counter({item: n - cut for item, n in top[:k] if n > cut})


def frequent_items(df: DataFrame, col: str, min_share: float, error: float = 0.001) -> DataFrame:
    """Items whose share of all rows may reach ``min_share``, with estimated counts.

    Every item with a true share of at least ``min_share`` is returned; items
    down to ``min_share - error`` may be returned too.  ``estimate`` is
    within ``error`` times the row count below the true count.
    """
    k = int(1 / error)
    summaries = df.select(F.col(col).cast("string")).mapInArrow(
        _misra_gries(k), "item string, count long, rows long")
    merged = materialize(summaries.groupBy("item").agg(F.sum("count").alias("estimate"),
                                                       F.sum("rows").alias("rows")),
                         "frequent-items")
    # The row count is one number, summed from one partial per partition.
    total = merged.where(F.col("item").isNull()).agg(F.sum("rows")).first()[0] or 0
    return (merged.where(F.col("item").isNotNull()
                         & (F.col("estimate") >= F.lit((min_share - error) * total)))
            .select(F.col("item"), F.col("estimate").cast("double").alias("estimate")))
