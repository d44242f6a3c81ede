"""Ranking operators: global top-k and first-N-per-group.

Both keep the sort and the cut adjacent so Spark plans them as a bounded
top-k (``TakeOrderedAndProject``) or as a ``WindowGroupLimit`` that trims each
group before the shuffle.  Every order ends in a unique tie-break column so
results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def cap_per_group(df: DataFrame, keys: Sequence[str], n: int, tie_break: Sequence[Column],
                  rank_col: str = "rank") -> DataFrame:
    """Keep up to ``n`` rows of each group, chosen by ``tie_break`` order."""
    return top_n_per_group(df, keys, tie_break, n, rank_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    The bounded sort runs per partition and merges only ``k`` rows per task,
    so the global numbering window sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))
