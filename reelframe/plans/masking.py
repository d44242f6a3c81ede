"""Masking datasets while keeping their structure.

Values become constants of their kind: timestamp-, date- and time-like text
become fixed stand-ins, other text becomes as many '*' as it has
characters, booleans true, 64-bit integers 1, other numbers 2.0, and null
stays null.  Keys can be replaced by dataset-wide aliases: within one parent
path, keys are numbered from 0 in order of first appearance (lowest
record_id, then position in the line), written in base 26 with digits a..z
and right-padded with '.' to the original key's length.

This is masking for test data, not a privacy guarantee: lengths, nesting
and array sizes stay visible.

Scale: lines are dealt into blocks that a task can hold.  A block sends each of its keys
once, with the place where it first appears; aliases are numbered from these by any number of
tasks, and each block gets back the aliases of its own keys.  A key that every record holds
costs one row per block, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions.patterns import DATE_PATTERN, TIME_PATTERN, TIMESTAMP_PATTERN, temporal_name
from reelframe.operators.numbering import number_rows
from reelframe.session import materialize, spread
from reelframe.sources.json_text import clean_text, parse_strict, value_kind, write_strict

# Stand-ins for masked temporal text.
MASKED_TIMESTAMP = "2018-07-17T09:05:00-07:00"
MASKED_DATE = "2018-07-17"
MASKED_TIME = "09:05:00"

STAND_INS = {"TIMESTAMP": MASKED_TIMESTAMP, "DATE": MASKED_DATE, "TIME": MASKED_TIME}

BLOCK_BYTES = 4 << 20
ROOT = bytes(16)  # stands for the path of the outermost object


def mask_text(c: Column) -> Column:
    """Masked form of a text column (NULL stays NULL)."""
    return (F.when(c.rlike(TIMESTAMP_PATTERN), F.lit(MASKED_TIMESTAMP))
            .when(c.rlike(DATE_PATTERN), F.lit(MASKED_DATE))
            .when(c.rlike(TIME_PATTERN), F.lit(MASKED_TIME))
            .otherwise(F.repeat(F.lit("*"), F.length(c))))


def mask_column(c: Column, dtype: T.DataType) -> Column:
    """A value of any type as a constant of its kind (NULL stays NULL)."""
    if isinstance(dtype, T.StringType):
        return mask_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNotNull(), F.lit(True))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(c.isNotNull(), F.lit(1).cast(dtype))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c.isNotNull(), F.lit(2.0).cast(dtype))
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[
            mask_column(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: mask_column(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: mask_column(v, dtype.valueType))
    if isinstance(dtype, T.TimestampType):
        return F.when(c.isNotNull(), F.to_timestamp(F.lit(MASKED_TIMESTAMP)))
    if isinstance(dtype, T.DateType):
        return F.when(c.isNotNull(), F.lit(MASKED_DATE).cast("date"))
    return c


def mask_values(df: DataFrame) -> DataFrame:
    """Every value replaced by a constant of its kind; columns and types kept."""
    return df.select(*[mask_column(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def base26(n: Column) -> Column:
    """0 -> 'a', 25 -> 'z', 26 -> 'ba': base 26 with digits a..z."""
    digits = F.lower(F.conv(n.cast("string"), 10, 26))
    return F.translate(digits, "0123456789abcdefghijklmnop", "abcdefghijklmnopqrstuvwxyz")


def _below(parent: bytes, key: str) -> bytes:
    """Digest of the path that leads on from ``parent`` by ``key``."""
    return blake2b(parent + key.encode(), digest_size=16).digest()


def _objects(value) -> Iterator[dict]:
    """The objects in a value: itself, or those in an array, however deeply nested."""
    waiting = [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, dict):
            yield value
        elif isinstance(value, list):
            waiting += reversed(value)


def _entries(value) -> Iterator[tuple]:
    return chain.from_iterable(o.items() for o in _objects(value))


def line_blocks(records: DataFrame, arrival: list[Column] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The lines of ``records(record_id, line)`` as a table of blocks of about ``block_bytes``.

    ``arrival`` says in which order records came, as whole numbers (default: by record_id).
    """
    order = F.array(*(arrival or [F.col("record_id")])).cast("array<bigint>")
    kind = pa.struct([("record_id", pa.int64()), ("line", pa.string()), ("arrival", pa.list_(pa.int64()))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([held], pa.list_(kind))], ["lines"])

        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                size += len(row["line"] or "")
                if size >= block_bytes:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    packed = spread(records.select("record_id", "line", order.alias("arrival"))).mapInArrow(
        blocks, "lines array<struct<record_id:bigint,line:string,arrival:array<bigint>>>")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()), "line-blocks")


def block_keys(blocks: DataFrame, paths: bool = False) -> DataFrame:
    """Each key of each block once: ``block, parent, key_name, first``.

    ``parent`` is a digest of the enclosing path (with ``paths``, ``parent_keys`` spells it out)
    and ``first`` the arrival of the key: its record's, then its pre-order position in
    the line.  Objects inside arrays count under the array's path.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, lines in zip(*map(batch.column, ("block", "lines"))):
                found: dict[tuple[bytes, str], list] = {}
                for row in lines.as_py():
                    status, value = parse_strict(row["line"])
                    pos, opened = 0, [(ROOT, (), _entries(value))] if status == "object" else []
                    while opened:
                        parent, path, entries = opened[-1]
                        for raw, v in entries:
                            key = clean_text(raw)
                            first = [*row["arrival"], pos]
                            if (known := found.get((parent, key))) is None:
                                known = found[parent, key] = [_below(parent, key), path, first]
                            known[2] = min(known[2], first)
                            pos += 1
                            if isinstance(v, (dict, list)):
                                opened.append((known[0], (*path, key) if paths else (), _entries(v)))
                                break
                        else:
                            opened.pop()
                columns = [[number.as_py()] * len(found), [p for p, _ in found], [k for _, k in found],
                           [first for _, _, first in found.values()]]
                arrays = [pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.binary(), pa.string(), pa.list_(pa.int64())))]
                if paths:
                    arrays.append(pa.array([path for _, path, _ in found.values()], pa.list_(pa.string())))
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "block bigint, parent binary, key_name string, first array<bigint>" + ", parent_keys array<string>" * paths
    names = [column.split(" ")[0] for column in schema.split(", ")]
    return materialize(blocks.select("block", "lines").mapInArrow(keys, schema), "block-keys")


def key_aliases(keys: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """Dataset-wide alias per parent path and key, numbered by first appearance.

    ``keys`` is ``block_keys(...)``.  Returns parent, key_name, number and alias, and parent_keys
    if ``keys`` has them.  ``given`` holds earlier results: only keys that it lacks are returned,
    numbered on from the last of their parent.
    """
    spelt = [F.first("parent_keys").alias("parent_keys")] * ("parent_keys" in keys.columns)
    new = keys.groupBy("parent", "key_name").agg(F.min("first").alias("first"), *spelt)
    if given is not None:
        new = new.join(given.select("parent", "key_name"), ["parent", "key_name"], "left_anti")
    numbered = number_rows(new, ["parent"], ["first"]).withColumnRenamed("position", "number")
    if given is not None:
        after = given.groupBy("parent").agg((F.max("number") + 1).alias("after"))
        numbered = (numbered.join(after, "parent", "left")
                    .withColumn("number", F.col("number") + F.coalesce("after", F.lit(0))).drop("after"))
    alias = base26(F.col("number"))
    padded = F.rpad(alias, F.greatest(F.length("key_name"), F.length(alias)), ".")
    return numbered.withColumn("alias", padded).drop("first", "group_size")


def _mask_value(v):
    kind = value_kind(v)
    if kind == "string":
        return STAND_INS.get(temporal_name(v)) or "*" * len(v)
    return {"null": None, "boolean": True, "integer": 1, "float": 2.0}[kind]


def _rewrite(value, aliases: dict | None):
    """A copy with values masked and, given ``aliases``, keys replaced."""
    held = [value]
    waiting = [(held, 0, ROOT)]
    while waiting:
        target, at, path = waiting.pop()
        value = target[at]
        if isinstance(value, dict):
            target[at] = new = {}
            for key, v in value.items():
                name, below = (key, path) if aliases is None else aliases[path, clean_text(key)]
                new[name] = v
                waiting.append((new, name, below))
        elif isinstance(value, list):
            target[at] = new = value[:]
            waiting += [(new, i, path) for i in range(len(new))]
        else:
            target[at] = _mask_value(value)
    return held[0]


def mask_object(value: dict) -> dict:
    """A parsed record with its values masked and its keys kept."""
    return _rewrite(value, None)


def _masked(rows: Iterator[tuple], aliases: dict | None) -> pa.RecordBatch:
    found = [(record_id, value) for record_id, line in rows for status, value in [parse_strict(line)]
             if status == "object"]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in found], pa.int64()),
         pa.array([write_strict(_rewrite(value, aliases)) for _, value in found], pa.string())], ["record_id", "line"])


def anonymize_keep_keys(records: DataFrame) -> DataFrame:
    """Object lines with values masked and keys kept; one pass, no shuffle."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _masked(zip(*[column.to_pylist() for column in batch.columns]), None)

    return spread(records.select("record_id", "line")).mapInArrow(mask, "record_id long, line string")


def apply_aliases(blocks: DataFrame, keys: DataFrame, aliases: DataFrame) -> DataFrame:
    """The object lines of ``blocks`` with keys replaced from ``aliases`` and values masked.

    ``keys`` is ``block_keys(blocks)``.  Every block gets the aliases of its own keys, so a task
    never holds more of the dictionary than it needs.
    """
    told = (keys.select("block", "parent", "key_name").join(aliases.select("parent", "key_name", "alias"),
                                                            ["parent", "key_name"])
            .groupBy("block").agg(F.collect_list(F.struct("parent", "key_name", "alias")).alias("aliases")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, told in zip(*map(batch.column, ("lines", "aliases"))):
                table = {(a["parent"], a["key_name"]): (a["alias"], _below(a["parent"], a["key_name"]))
                         for a in told.as_py() or ()}
                yield _masked(((row["record_id"], row["line"]) for row in lines.as_py()), table)

    return (blocks.join(told, "block", "left").select("lines", "aliases")
            .mapInArrow(rewrite, "record_id long, line string"))


def anonymize_records(records: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Object lines with keys aliased and values masked, structure kept."""
    blocks = line_blocks(records, block_bytes=block_bytes)
    keys = block_keys(blocks)
    return apply_aliases(blocks, keys, key_aliases(keys))
