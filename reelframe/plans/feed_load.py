"""Loading JSON lines into a nested table whose schema is inferred from the lines themselves.

The schema comes from ``json_schema``: one field for spellings that differ in case or in characters
that a warehouse doesn't allow, one type for values that differ in how they are written.  Here each
line is brought into that form: keys get the names of the schema, numbers, booleans, dates and
timestamps in text become values, and a record where others have a list becomes a list of one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from reelframe.functions.patterns import SAFE_NAME_CHARS, SAFE_NAME_LENGTH, TIMESTAMP_PATTERN
from reelframe.plans.json_schema import to_struct_type
from reelframe.session import spread
from reelframe.sources.json_text import parse_strict

_TIMESTAMP = re.compile(TIMESTAMP_PATTERN[2:-2])
_UNSAFE = re.compile(SAFE_NAME_CHARS)


def _instant(text: str) -> datetime | None:
    """A timestamp in text; without a zone it is UTC, an impossible one is None."""
    *moment, fraction, sign, hours, minutes = _TIMESTAMP.fullmatch(text).groups()
    offset = timedelta(hours=int(hours or 0), minutes=int(minutes or 0))
    try:
        found = datetime(*map(int, moment), int((fraction or ".0")[1:].ljust(6, "0")), timezone.utc)
        return found + offset if sign == "-" else found - offset
    except (ValueError, OverflowError):
        return None


def _day(text: str) -> date | None:
    try:
        return date(*map(int, text.split("-")))
    except ValueError:
        return None


# What a value becomes, by the type of its field.
_CONVERT: dict[str, Callable] = {
    "INTEGER": int, "FLOAT": float, "BOOLEAN": lambda v: v if isinstance(v, bool) else v.lower() == "true",
    "TIMESTAMP": _instant, "DATE": _day, "TIME": str, "STRING": str}


def _usable(fields: list[dict]) -> list[dict]:
    """The document without records that have no field left, which no table can hold."""
    kept = [f | {"fields": _usable(f["fields"])} if f["type"] == "RECORD" else f for f in fields]
    return [f for f in kept if f["type"] != "RECORD" or f["fields"]]


def _plan(fields: list[dict]) -> dict[str, tuple]:
    """Per folded name: the field's name, whether it repeats, and its converter or inner plan."""
    return {f["name"].lower(): (f["name"], f["mode"] == "REPEATED", _plan(f["fields"]) if f["type"] == "RECORD"
                                else _CONVERT[f["type"]]) for f in fields}


def _folded(key: str) -> str:
    return _UNSAFE.sub("_", key[:SAFE_NAME_LENGTH]).lower()


def _record(value: dict, plan: dict[str, tuple]) -> dict:
    found = {}
    for key, v in value.items():
        if v is None or (known := plan.get(_folded(key))) is None:
            continue
        name, repeated, inner = known
        values = v if isinstance(v, list) else [v]
        values = [_record(e, inner) if isinstance(inner, dict) else inner(e) for e in values]
        if found.get(name) is None:  # of several spellings in one record the first with a value counts
            found[name] = values if repeated else values[0] if values else None
    return found


def load_by_document(records: DataFrame, document: list[dict]) -> DataFrame:
    """The object lines of ``records(record_id, line)`` as a nested table: ``record_id`` and ``record``.

    ``document`` is the schema document of these records with warehouse-safe names; fields
    that it lacks, because their values conflict, are left out.  Dates and times that
    don't exist are NULL.
    """
    fields = _usable(document)
    struct, plan = to_struct_type(fields), _plan(fields)
    kind = to_arrow_type(struct)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, _record(value, plan)) for i, line in zip(*(c.to_pylist() for c in batch.columns))
                    for status, value in [parse_strict(line)] if status == "object"]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()),
                                              pa.array([r for _, r in rows], kind)], ["record_id", "record"])

    return spread(records.select("record_id", "line")).mapInArrow(load, T.StructType(
        [T.StructField("record_id", T.LongType()), T.StructField("record", struct)]))
