"""Profiling nested JSON records: field paths, value kinds and type rules.

Input is the node table of ``reelframe.sources.json_lines.field_nodes``: counts
per field and kind of value, already summed within each task.  Every function here
is a column classification followed by one grouped aggregate whose state is a sum,
a bit mask or a min/max, so a path present in every record costs a few rows per
task.  Results have one row per path (or per path and kind); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.patterns import SAFE_NAME_CHARS, SAFE_NAME_LENGTH
from reelframe.functions.typing import BIT, CONFLICT, output_type, resolve_types, type_bit
from reelframe.operators.numbering import number_rows
from reelframe.sources.json_lines import EMPTY_OBJECT, NO_ELEMENT, field_nodes

# Shapes of a value, as bits.  Soft shapes carry no type evidence.
SHAPES = ["null", "empty_object", "empty_array", "empty_object_array", "scalar", "record",
          "array_scalar", "array_record", "invalid_array"]
SHAPE = {name: 1 << i for i, name in enumerate(SHAPES)}
SOFT = SHAPE["null"] | SHAPE["empty_object"] | SHAPE["empty_array"] | SHAPE["empty_object_array"]
HARD = SHAPE["scalar"] | SHAPE["record"] | SHAPE["array_scalar"] | SHAPE["array_record"]
REPEATED_HARD = SHAPE["array_scalar"] | SHAPE["array_record"]

QUOTED = BIT["QINTEGER"] | BIT["QFLOAT"] | BIT["QBOOLEAN"]


def classify_nodes(nodes: DataFrame, quoted_values_are_strings: bool = False) -> DataFrame:
    """Add ``shape`` (name), ``shape_bit``, ``hard`` and ``vtype`` to each node.

    ``vtype`` is the value's type: the scalar type, RECORD for objects, and
    for a valid array its elements' merged type; NULL for soft values and
    invalid arrays.  With ``quoted_values_are_strings`` numbers and booleans found in
    text are plain strings.
    """
    kind, filled, types, elements = (F.col(c) for c in ("kind", "filled", "type", "elements"))
    if quoted_values_are_strings:
        types = F.when(types.startswith("Q"), F.lit("STRING")).otherwise(types)
        elements = (F.when(elements.bitwiseAND(F.lit(QUOTED)) != 0,
                           elements.bitwiseAND(F.lit(~QUOTED)).bitwiseOR(F.lit(BIT["STRING"])))
                    .otherwise(elements))

    def holds(bit: int) -> Column:
        return F.col("_m").bitwiseAND(F.lit(bit)) != 0

    shape = (F.when(kind == "null", F.lit("null"))
             .when(kind == "object", F.when(filled, F.lit("record")).otherwise(F.lit("empty_object")))
             .when(kind == "array",
                   F.when(~filled, F.lit("empty_array"))
                   .when(holds(NO_ELEMENT), F.lit("invalid_array"))
                   .when(F.col("_m") == EMPTY_OBJECT, F.lit("empty_object_array"))
                   .when(holds(EMPTY_OBJECT) | (F.col("_t") == CONFLICT), F.lit("invalid_array"))
                   .when(F.col("_t") == "RECORD", F.lit("array_record"))
                   .otherwise(F.lit("array_scalar")))
             .otherwise(F.lit("scalar")))
    shape_bit = F.coalesce(F.try_element_at(F.create_map(*[x for name in SHAPES for x in (
        F.lit(name), F.lit(SHAPE[name]))]), F.col("shape")), F.lit(0))
    vtype = (F.when(F.col("shape") == "scalar", F.when(kind == "string", types).otherwise(F.upper(kind)))
             .when(F.col("shape") == "record", F.lit("RECORD"))
             .when(F.col("shape").isin("array_scalar", "array_record"), F.col("_t")))
    return (nodes
            .withColumn("_m", elements)
            .withColumn("_t", resolve_types(F.col("_m").bitwiseAND(F.lit(EMPTY_OBJECT - 1))))
            .withColumn("shape", shape)
            .withColumn("shape_bit", shape_bit)
            .withColumn("hard", F.col("shape").isin("scalar", "record", "array_scalar",
                                                    "array_record", "invalid_array"))
            .withColumn("vtype", vtype)
            .drop("_m", "_t"))


def resolve_mode(shape_mask: Column) -> Column:
    """Mode from the mask of shapes seen at a field: NULLABLE, REPEATED or CONFLICT.

    null and {} go with anything; [] and [{}] only with repeated values; a
    scalar with an array conflicts; an object with an array of objects is a
    repeated record.  With soft values only: null -> NULLABLE, [] -> REPEATED,
    {} -> NULLABLE, [{}] (with or without {}) -> REPEATED, other mixes conflict.
    """
    m = shape_mask

    def has(name: str) -> Column:
        return m.bitwiseAND(F.lit(SHAPE[name])) != 0

    hard = m.bitwiseAND(F.lit(HARD))
    repeated = m.bitwiseAND(F.lit(REPEATED_HARD)) != 0
    soft_arrays = m.bitwiseAND(F.lit(SHAPE["empty_array"] | SHAPE["empty_object_array"])) != 0
    soft_only = (F.when(m == SHAPE["null"], F.lit("NULLABLE"))
                 .when(m == SHAPE["empty_array"], F.lit("REPEATED"))
                 .when(m == SHAPE["empty_object"], F.lit("NULLABLE"))
                 .when(m.isin(SHAPE["empty_object_array"],
                              SHAPE["empty_object_array"] | SHAPE["empty_object"]),
                       F.lit("REPEATED"))
                 .otherwise(F.lit(CONFLICT)))
    return (F.when(has("invalid_array"), F.lit(CONFLICT))
            .when(hard == 0, soft_only)
            .when(has("scalar") & repeated, F.lit(CONFLICT))
            .when(~repeated & soft_arrays, F.lit(CONFLICT))
            .when(repeated, F.lit("REPEATED"))
            .otherwise(F.lit("NULLABLE")))


def soft_type(shape_mask: Column) -> Column:
    """Type of a field seen only with soft values: STRING or RECORD."""
    m = shape_mask
    return F.when(m.bitwiseAND(F.lit(SHAPE["empty_object"] | SHAPE["empty_object_array"])) != 0,
                  F.lit("RECORD")).otherwise(F.lit("STRING"))


# --- per-path profiles ----------------------------------------------------------

def discover_field_paths(nodes: DataFrame) -> DataFrame:
    """Every path with its depth and the number of records holding it.

    Keys that hold a dot can give one path at several depths; the smallest is shown.
    """
    return nodes.groupBy("path").agg(F.min("depth").alias("depth"), F.sum("records").alias("records"))


def profile_value_types(nodes: DataFrame) -> DataFrame:
    """Counts of native JSON value kinds per path."""
    return nodes.groupBy("path", "kind").agg(F.sum("n").alias("value_count"))


def _string_types(nodes: DataFrame, *types: str) -> DataFrame:
    return (nodes.where((F.col("kind") == "string") & F.col("type").isin(*types))
            .groupBy("path", F.col("type").alias("kind")).agg(F.sum("n").alias("value_count")))


def profile_temporal_strings(nodes: DataFrame) -> DataFrame:
    """Counts of timestamp-, date- and time-like strings per path."""
    return _string_types(nodes, "TIMESTAMP", "DATE", "TIME")


def profile_quoted_scalars(nodes: DataFrame) -> DataFrame:
    """Counts of numbers and booleans stored as strings per path."""
    return _string_types(nodes, "QINTEGER", "QFLOAT", "QBOOLEAN")


def path_stats(classified: DataFrame, key: Column | str = "path") -> DataFrame:
    """One row per path: type mask over hard values, shape mask, hard flag."""
    k = F.col(key) if isinstance(key, str) else key
    return classified.groupBy(k.alias("path")).agg(
        F.bit_or(F.when(F.col("hard"), type_bit(F.col("vtype"))).otherwise(0)).alias("type_mask"),
        F.bit_or("shape_bit").alias("shape_mask"),
        F.bool_or("hard").alias("hard"))


def field_type(stats_type_mask: Column, shape_mask: Column) -> Column:
    """Rule T, with an invalid array making the field a conflict."""
    invalid = shape_mask.bitwiseAND(F.lit(SHAPE["invalid_array"])) != 0
    return F.when(invalid, F.lit(CONFLICT)).otherwise(resolve_types(stats_type_mask))


def unify_field_types(nodes: DataFrame) -> DataFrame:
    """Each path's hard types reduced to one type (Q prefix dropped) or CONFLICT."""
    stats = path_stats(classify_nodes(nodes))
    return (stats.where(F.col("hard"))
            .select("path", output_type(field_type(F.col("type_mask"), F.col("shape_mask")))
                    .alias("type")))


def profile_arrays(nodes: DataFrame) -> DataFrame:
    """Element type of each array path (or INVALID) and how many arrays it holds."""
    c = classify_nodes(nodes).where(F.col("kind") == "array")
    per_path = c.groupBy("path").agg(
        F.sum("n").alias("arrays"),
        F.bool_or(F.col("shape") == "invalid_array").alias("invalid"),
        F.bit_or(F.when(F.col("shape") == "empty_object_array", F.lit(BIT["RECORD"]))
                 .when(F.col("vtype").isNotNull(), type_bit(F.col("vtype")))
                 .otherwise(0)).alias("mask"))
    element = (F.when(F.col("invalid"), F.lit("INVALID"))
               .otherwise(output_type(resolve_types(F.col("mask")))))
    return per_path.select("path", element.alias("element_type"), "arrays")


def profile_empty_fields(nodes: DataFrame) -> DataFrame:
    """Per path: whether any record holds a hard value (not null, {}, [] or [{}])."""
    return (classify_nodes(nodes).groupBy("path")
            .agg(F.bool_or("hard").alias("hard")))


def resolve_field_modes(nodes: DataFrame) -> DataFrame:
    """Per path: NULLABLE, REPEATED or CONFLICT, with the shapes that decided it."""
    stats = path_stats(classify_nodes(nodes))
    shapes = F.filter(F.array(*[F.when(F.col("shape_mask").bitwiseAND(F.lit(SHAPE[s])) != 0,
                                       F.lit(s)) for s in SHAPES]), lambda x: x.isNotNull())
    return stats.select("path", resolve_mode(F.col("shape_mask")).alias("mode"),
                        F.array_join(shapes, ",").alias("shapes"))


def folded_fields(nodes: DataFrame) -> DataFrame:
    """One row per lower-cased path with the kept spelling (path and keys).

    The kept spelling is the first occurrence with a hard value, else the
    first occurrence; first = lowest record_id, then position in the line.
    """
    c = classify_nodes(nodes)
    first = F.struct((~F.col("hard")).alias("soft"), "first")
    return (c.groupBy(F.lower("path").alias("path_lower"))
            .agg(F.min_by(F.struct("path", "keys"), first).alias("kept"),
                 F.first(F.lower("parent")).alias("parent_lower"))
            .select("path_lower", "parent_lower", F.col("kept.path").alias("path"),
                    F.col("kept.keys").alias("keys")))


def fold_field_case(nodes: DataFrame) -> DataFrame:
    """Paths equal after lower-casing merged into one field, with the spelling kept."""
    return folded_fields(nodes).select("path_lower", "path")


def sanitize_key(key: Column) -> Column:
    """First 127 characters, anything but ASCII letters, digits and '_' as '_'."""
    return F.regexp_replace(F.substring(key, 1, SAFE_NAME_LENGTH), SAFE_NAME_CHARS, "_")


def sanitize_field_names(nodes: DataFrame) -> DataFrame:
    """Each distinct path with its warehouse-safe spelling."""
    paths = nodes.select("path", "keys").dropDuplicates(["path"])
    return paths.select("path", F.array_join(F.transform("keys", sanitize_key), ".")
                        .alias("sanitized"))


def order_fields(nodes: DataFrame) -> DataFrame:
    """Children of each parent numbered 1.. by lower-cased key (code point order).

    Fields are case-folded paths; names and parents use the kept spellings.
    """
    fields = folded_fields(nodes)
    parents = fields.select(F.col("path_lower").alias("parent_lower"),
                            F.col("path").alias("parent"))
    named = (fields.select("path_lower", "parent_lower", F.element_at("keys", -1).alias("name"))
             .join(parents, "parent_lower", "left")
             .withColumn("parent", F.coalesce("parent", F.lit(""))))
    named = named.select("parent_lower", "parent", "name", F.lower("name").alias("name_lower"))
    return number_rows(named, ["parent_lower"], ["name_lower", "name"]).select(
        "parent", "name", (F.col("position") + 1).cast("int").alias("position"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def schema_drift_by_day(records: DataFrame) -> DataFrame:
    """Each path's first day of appearance and how many records held it that day.

    ``records`` has ``(record_id, received_at, line)``.  A task sends one count per path,
    kind of value and day.
    """
    nodes = field_nodes(records.select("record_id", "line", utc_day("received_at").alias("day")), by="day")
    return (nodes.groupBy("path", "day").agg(F.sum("records").alias("n"))
            .groupBy("path").agg(F.min("day").alias("first_day"), F.min_by("n", "day").alias("records_that_day")))
