"""Schema inference over JSON lines derived from the events table.

The lines mix key spellings, quoted integers, dates, empty arrays, a field
that is sometimes a boolean and sometimes a number, an always-null field and
a nested object; a few lines are broken or not objects.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelframe.plans import json_schema as S
from reelframe.sources.json_lines import field_nodes, line_status

EVENT_LINE = """
case when event_id % 101 = 0 then '{broken'
     when event_id % 103 = 0 then '[1]'
     else concat('{"id":', event_id, ',"user id":"', user_id, '","day":"', cast(cast(ts as date) as string),
                 '","', if(event_id % 2 = 0, 'kind', 'Kind'), '":"', event_type,
                 '","amount":', if(event_id % 3 = 0, '2.0', '7'),
                 ',"tags":', if(event_id % 4 = 0, '[]', '["x","y"]'),
                 ',"mixed":', if(event_id % 5 = 0, 'true', '3'),
                 ',"note":null,"props":', props, '}') end
"""


def _event_lines(spark, source):
    events = spark.read.parquet(os.path.join(source, "events.parquet"))
    return events.select(F.col("event_id").alias("record_id"), F.expr(EVENT_LINE).alias("line"))


def test_event_line_schema(spark, sf01):
    records = _event_lines(spark, sf01)
    status = {r.status: r["count"] for r in line_status(records).groupBy("status").count().collect()}
    assert status == {"object": 9803, "not_object": 97, "unparsable": 100}
    nodes = field_nodes(records)
    fields = {r.field: (r.name, r.type, r.mode)
              for r in S.schema_fields(S.infer_json_schema(nodes)).collect()}
    assert fields == {
        "amount": ("amount", "FLOAT", "NULLABLE"),
        "day": ("day", "DATE", "NULLABLE"),
        "id": ("id", "INTEGER", "NULLABLE"),
        "kind": ("Kind", "STRING", "NULLABLE"),
        "props": ("props", "RECORD", "NULLABLE"),
        "props.k": ("k", "INTEGER", "NULLABLE"),
        "tags": ("tags", "STRING", "REPEATED"),
        "user id": ("user id", "INTEGER", "NULLABLE"),
    }
    kept = {r.field for r in S.schema_fields(S.infer_json_schema(nodes, keep_nulls=True)).collect()}
    assert "note" in kept and "mixed" not in kept
    sanitized = {r.name for r in S.schema_fields(S.infer_json_schema(nodes, sanitize_names=True))
                 .collect()}
    assert "user_id" in sanitized
