"""JSON-lines records: strict parsing, and what is seen at every field.

Records arrive as ``(record_id, line)``.  Spark's own JSON readers either need
a schema or blur distinctions the profiling rules depend on (``1`` versus
``1.0`` versus ``"1"``, key order, integers beyond 64 bits), so each line is
parsed once by a small strict walker running inside the tasks (``mapInArrow``).

The walker counts while it walks.  Per task it sends one row for each field and kind of
value seen there, however many records hold it; every sum, type decision and merge
afterwards is ordinary Spark aggregation.

Node table columns:

- ``keys``      key path from the root (array<string>); ``path`` joins it with '.'
- ``parent``    path of the enclosing field ('' at the root)
- ``key``       the key itself, ``depth`` = number of keys in the path
- ``kind``      null, boolean, integer (JSON integer within 64 bits), float,
                string, object or array
- ``type``      of a string: what its text looks like (``functions.patterns.string_type``)
- ``filled``    whether an object or array holds anything
- ``elements``  of an array: the types of its elements as bits, and two more for elements
                that are empty objects or may not be there (null and arrays)
- ``first``     the record and the pre-order position in it where this was first seen
- ``n``         how many values, ``records`` how many records whose first value at ``path`` this is
- ``record_id`` the record, in rows that are kept apart by record

Objects that are elements of an array put their keys under the array's path;
arrays inside arrays are not entered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.patterns import text_type
from reelframe.functions.typing import BIT
from reelframe.session import spread
from reelframe.sources.json_text import clean_text, parse_strict, value_kind

EMPTY_OBJECT, NO_ELEMENT = 1 << 20, 1 << 21

NODE_ARROW = pa.schema([
    ("keys", pa.list_(pa.string())), ("path", pa.string()), ("parent", pa.string()), ("key", pa.string()),
    ("depth", pa.int32()), ("kind", pa.string()), ("type", pa.string()), ("filled", pa.bool_()),
    ("elements", pa.int32()), ("record_id", pa.int64()),
    ("first", pa.struct([("record_id", pa.int64()), ("pos", pa.int32())])),
    ("n", pa.int64()), ("records", pa.int64())])
NODE_SCHEMA = ("keys array<string>, path string, parent string, key string, depth int, kind string, type string, "
               "filled boolean, elements int, record_id bigint, first struct<record_id:bigint,pos:int>, "
               "n bigint, records bigint")

MAX_DEPTH = 1_000
ENTRIES_PER_TASK = 200_000
ROWS_PER_BATCH, CHARS_PER_BATCH = 5_000, 4_000_000

_ELEMENT_BITS = {"integer": BIT["INTEGER"], "float": BIT["FLOAT"], "boolean": BIT["BOOLEAN"],
                 "null": NO_ELEMENT, "array": NO_ELEMENT}


def _elements(values: list) -> int:
    """What an array holds, as bits."""
    bits = 0
    for v in values:
        kind = value_kind(v)
        bits |= (BIT[text_type(v)] if kind == "string" else
                 (BIT["RECORD"] if v else EMPTY_OBJECT) if kind == "object" else _ELEMENT_BITS[kind])
    return bits


class _Spot:
    """A path as text.  With dots inside keys, several fields can share one."""

    __slots__ = ("parts", "record")

    def __init__(self) -> None:
        self.parts: dict[str, _Spot] = {}
        self.record = None

    def at(self, key: str) -> _Spot:
        spot = self
        for part in key.split("."):
            spot = spot.parts.setdefault(part, _Spot())
        return spot


class _Field:
    """A key at one place and what was seen there: counts by kind of value."""

    __slots__ = ("key", "spot", "fields", "counts")

    def __init__(self, key: str, spot: _Spot) -> None:
        self.key, self.spot = key, spot
        self.fields: dict[str, _Field] = {}
        self.counts: dict[tuple, list[int]] = {}


class FieldTree:
    """The fields of many records, with one count per field and kind of value."""

    def __init__(self, by_record: bool = False, max_depth: int = MAX_DEPTH) -> None:
        self.by_record, self.max_depth = by_record, max_depth
        self.root, self.size, self.record = _Field("", _Spot()), 0, 0

    def _field(self, parent: _Field, raw: str) -> _Field:
        key = clean_text(raw)
        if key not in parent.fields:
            parent.fields[key] = _Field(key, parent.spot.at(key))
            self.size += 1
        parent.fields[raw] = parent.fields[key]
        return parent.fields[key]

    def _count(self, field: _Field, seen: tuple, record_id: int, pos: int) -> None:
        counts = field.counts.get(seen)
        if counts is None:
            counts = field.counts[seen] = [record_id, pos, 0, 0]
            self.size += 1
        if (record_id, pos) < (counts[0], counts[1]):
            counts[:2] = record_id, pos
        counts[2] += 1
        if field.spot.record != self.record:
            field.spot.record = self.record
            counts[3] += 1

    def add(self, record_id: int, status: str, value) -> None:
        """Count a parsed line.  Lines that hold no object are counted at the root only."""
        self.record += 1
        named = record_id if self.by_record and status != "object" else None
        self._count(self.root, (status, None, None, None, named), record_id, 0)
        pos, opened = 0, [(self.root, iter(value.items() if status == "object" else ()))]
        while opened:
            parent, items = opened[-1]
            for key, v in items:
                field = parent.fields.get(key) or self._field(parent, key)
                kind, text, filled, bits, named, inner = value_kind(v), None, None, None, None, None
                if kind == "string":
                    text = text_type(v)
                elif kind == "object":
                    filled, inner = bool(v), v.items()
                elif kind == "array":
                    filled, bits = bool(v), _elements(v)
                    inner = chain.from_iterable(e.items() for e in v if isinstance(e, dict))
                    if self.by_record and (bits & NO_ELEMENT or bits & (bits - 1)):
                        named = record_id
                self._count(field, (kind, text, filled, bits, named), record_id, pos)
                pos += 1
                if inner is not None and len(opened) < self.max_depth:
                    opened.append((field, iter(inner)))
                    break
            else:
                opened.pop()

    def batches(self, extra: list[tuple[pa.Field, object]]) -> Iterator[pa.RecordBatch]:
        """All counts as node rows, in batches of bounded size; ``extra`` columns hold one value."""
        schema = pa.schema([*[f for f, _ in extra], *NODE_ARROW])
        rows, chars = [], 0

        def batch() -> pa.RecordBatch:
            columns = [pa.array([v] * len(rows), f.type) for f, v in extra]
            columns += [pa.array(column, f.type) for column, f in zip(zip(*rows), NODE_ARROW)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        waiting = [(self.root, [], "", "")]
        while waiting:
            field, keys, path, parent = waiting.pop()
            for (kind, text, filled, bits, named), (first, pos, n, records) in field.counts.items():
                rows.append((keys, path, parent, field.key, len(keys), kind, text, filled, bits, named,
                             {"record_id": first, "pos": pos}, n, records))
                chars += 2 * len(path) + 8 * len(keys)
                if len(rows) >= ROWS_PER_BATCH or chars >= CHARS_PER_BATCH:
                    yield batch()
                    rows, chars = [], 0
            waiting += [(inner, [*keys, name], f"{path}.{name}" if keys else name, path)
                        for name, inner in field.fields.items() if name == inner.key]
        if rows:
            yield batch()


def field_evidence(records: DataFrame, by: str | None = None, by_record: bool = False,
                   views: dict[str, Callable] | None = None, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The node table of ``records(record_id, line)`` with rows of depth 0 for whole lines.

    At depth 0 ``kind`` is the line's status: object, not_object or unparsable.

    - ``by`` names a column of ``records`` whose values are counted apart and returned.
    - ``by_record`` gives lines that are no objects, and arrays that mix types or hold null or
      arrays, a row per record.
    - ``views`` maps names to functions of a parsed object; each view is walked and counted
      apart, under its name in the column ``view``.
    - Fields more than ``max_depth`` keys deep are not entered: a line nested a hundred thousand
      times would give gigabytes of paths.
    """
    kinds = [f for f in records.schema if f.name == by]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[tuple, FieldTree] = {}
        extra: list[pa.Field] = []

        def counted() -> Iterator[pa.RecordBatch]:
            for values, tree in trees.items():
                yield from tree.batches(list(zip(extra, values)))
            trees.clear()

        for batch in batches:
            extra = [batch.schema.field(f.name) for f in kinds] + [pa.field("view", pa.string())] * bool(views)
            groups = batch.column(by).to_pylist() if by else [None] * batch.num_rows
            for record_id, line, group in zip(batch.column("record_id").to_pylist(),
                                              batch.column("line").to_pylist(), groups):
                status, value = parse_strict(line)
                for name, view in (views or {None: None}).items():
                    key = (group,) * len(kinds) + (name,) * bool(views)
                    tree = trees.get(key) or trees.setdefault(key, FieldTree(by_record, max_depth))
                    tree.add(record_id, status, view(value) if view and status == "object" else value)
            if sum(tree.size for tree in trees.values()) > ENTRIES_PER_TASK:
                yield from counted()
        yield from counted()

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kinds] + ["view string"] * bool(views)
    return spread(records.select(*[f.name for f in kinds], F.coalesce("record_id", F.lit(-1)).alias("record_id"),
                                 "line")).mapInArrow(nodes, ", ".join([*columns, NODE_SCHEMA]))


def field_nodes(records: DataFrame, by: str | None = None, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The node table of ``records(record_id, line)``; non-object lines give no nodes."""
    return field_evidence(records, by, max_depth=max_depth).where("depth > 0")


def field_sets(records: DataFrame, by: str) -> DataFrame:
    """Which fields the object lines hold together: ``by``, ``fields`` (their keys) and ``records``.

    A task sends each set of fields once per value of the column ``by``, however many records
    hold it.  Fields are entered as deep as in ``field_evidence``.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: list[list[str]] = []
        root: dict[str, tuple[int, dict]] = {}
        counts: Counter = Counter()
        kind = None
        for batch in batches:
            kind = batch.schema.field(by).type
            for line, group in zip(batch.column("line").to_pylist(), batch.column(by).to_pylist()):
                status, value = parse_strict(line)
                if status != "object":
                    continue
                held, opened = set(), [(root, [], iter(value.items()))]
                while opened:
                    fields, above, items = opened[-1]
                    for key, v in items:
                        if key not in fields:
                            fields[key] = len(paths), {}
                            paths.append([*above, clean_text(key)])
                        number, inner = fields[key]
                        held.add(number)
                        if isinstance(v, (dict, list)) and len(opened) < MAX_DEPTH:
                            objects = [v] if isinstance(v, dict) else [e for e in v if isinstance(e, dict)]
                            opened.append((inner, paths[number], chain.from_iterable(o.items() for o in objects)))
                            break
                    else:
                        opened.pop()
                counts[group, frozenset(held)] += 1
        for (group, held), n in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([group], kind), pa.array([[paths[i] for i in held]], pa.list_(pa.list_(pa.string()))),
                 pa.array([n], pa.int64())], [by, "fields", "records"])

    return spread(records.select(by, "line")).mapInArrow(
        sets, f"`{by}` {records.schema[by].dataType.simpleString()}, fields array<array<string>>, records bigint")


def _status_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        status = [parse_strict(line)[0] for line in batch.column("line").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(status, pa.string())],
                                         [*batch.schema.names, "status"])


def classify_lines(records: DataFrame) -> DataFrame:
    """``records`` with ``status``: 'object', 'not_object' or 'unparsable'."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
    return spread(records).mapInArrow(_status_of_batches, f"{columns}, status string")


def line_status(records: DataFrame) -> DataFrame:
    """``(record_id, status)`` of every line."""
    return classify_lines(records.select("record_id", "line")).select("record_id", "status")


def read_json_lines(spark, path: str, on_invalid: str = "skip") -> DataFrame:
    """JSON-lines files as ``(record_id, line)`` objects.

    ``on_invalid='skip'`` drops lines that are not JSON objects; ``'fail'``
    stops the job at the first such line.  Record ids follow file
    order within each input split.
    """
    records = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("record_id"), F.col("value").alias("line"))
    return keep_objects(records, on_invalid)


def keep_objects(records: DataFrame, on_invalid: str = "skip") -> DataFrame:
    """Only the object lines of ``records``.

    With ``on_invalid='fail'`` the lines are checked first (one pass that
    stops at the first other line) and a ``ValueError`` names it.
    """
    classified = classify_lines(records.select("record_id", "line"))
    if on_invalid == "fail":
        bad = (classified.where(F.col("status") != "object")
               .select("record_id", "status").limit(1).collect())
        if bad:
            raise ValueError(f"record {bad[0].record_id} is no JSON object ({bad[0].status})")
    elif on_invalid != "skip":
        raise ValueError("on_invalid must be 'skip' or 'fail'")
    return classified.where(F.col("status") == "object").select("record_id", "line")
