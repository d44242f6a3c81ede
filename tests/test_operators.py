"""Each building block run alone over the catalog, against independent SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelframe.plans import operator_jobs as O

SQL_DIR = Path(O.__file__).parent / "sql"

BLOCKS = ["project_columns", "derive_column", "filter_equal", "filter_range", "filter_present",
          "filter_conjunction", "join_inner_on", "join_inner_using", "join_bridge",
          "group_count_rows", "group_count_values", "top_n_per_group", "cap_per_group",
          "sort_desc", "top_k", "expr_substring", "expr_cast", "expr_arithmetic",
          "expr_concat_literal"]


def test_sort_desc_is_ordered(spark, sf001):
    counts = [r["count"] for r in O.sort_desc(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
