"""Property checks on generated records: rules match the plain statement in any order."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reelframe.plans import json_schema as S
from reelframe.sources.json_lines import field_nodes
from tests.conftest import rows_of

# Made-up field values covering every kind, quoted numbers and temporal text.
scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5), st.just(2 ** 64), st.floats(-3, 3, allow_nan=False),
    st.sampled_from(["x", "1", "2.5", "TRUE", "2021-2-3", "2021-02-03T04:05:06", "12:30:00",
                     "", "9223372036854775808"]))
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3),
    st.dictionaries(st.sampled_from(["a", "B", "b", "c d"]), inner, max_size=3)), max_leaves=6)
records = st.lists(st.dictionaries(st.sampled_from(["k", "K", "n", "x-y"]), values, max_size=3),
                   min_size=1, max_size=6)


def _frame(spark, objs):
    lines = [(i, json.dumps(o)) for i, o in enumerate(objs)]
    return spark.createDataFrame(lines, "record_id long, line string"), lines


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(objs=records)
def test_schema_ignores_row_order(spark, objs):
    df, lines = _frame(spark, objs)
    reversed_df = spark.createDataFrame(list(reversed(lines)), "record_id long, line string")
    a = S.schema_fields(S.infer_json_schema(field_nodes(df.repartition(3)), keep_nulls=True))
    b = S.schema_fields(S.infer_json_schema(field_nodes(reversed_df.coalesce(1)), keep_nulls=True))
    assert rows_of(a) == rows_of(b)
