"""Schema inference, evolution and diagnostics for nested JSON records.

A *schema profile* has one row per field, identified by its lower-cased keys as an
array (optionally warehouse-safe), so that a key holding a dot is never mistaken for a
path.  Paths joined with dots are for output only.  Its columns are commutative
aggregates -- OR-ed type and shape bits, a hard-value flag, and the first
occurrence -- so profiles of separate batches merge with the same aggregate
(``merge_schema_profiles``) and the result never depends on row order or
partitioning.  ``resolve_schema`` applies the type and mode rules;
``schema_document`` renders the resolved fields as a warehouse schema
document (JSON list of ``{fields, mode, name, type}``).

Conflicts are permanent: a field whose values ever disagree is left out of
the schema and reported by ``schema_diagnostics``.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions.typing import (BIT, CONFLICT, TYPE_NAMES, output_type, resolve_types,
                                        type_bit)
from reelframe.plans.feed_profile import (SHAPE, classify_nodes, resolve_mode, sanitize_key,
                                          soft_type)
from reelframe.operators.numbering import number_rows
from reelframe.session import materialize
from reelframe.sources.json_lines import field_evidence, field_nodes

PROFILE_SCHEMA = ("keys array<string>, type_mask int, shape_mask int, "
                  "hard boolean, hard_count bigint, required boolean, "
                  "first struct<soft:boolean,record_id:bigint,pos:int,name:string>")


def _canonical(keys: Column, sanitize_names: bool) -> Column:
    ks = F.transform(keys, sanitize_key) if sanitize_names else keys
    return F.transform(ks, F.lower)


def schema_profile(nodes: DataFrame, sanitize_names: bool = False,
                   quoted_values_are_strings: bool = False) -> DataFrame:
    """One row per case-folded field: masks, hard flag and count, first occurrence."""
    c = classify_nodes(nodes, quoted_values_are_strings)
    lkeys = _canonical(F.col("keys"), sanitize_names)
    name = sanitize_key(F.col("key")) if sanitize_names else F.col("key")
    c = c.select(
        lkeys.alias("keys"),
        F.when(F.col("hard"), type_bit(F.col("vtype"))).otherwise(0).alias("tbit"),
        F.col("shape_bit"), F.col("hard"),
        F.struct((~F.col("hard")).alias("soft"), F.col("first.record_id"), F.col("first.pos"),
                 name.alias("name")).alias("first"), "n")
    return c.groupBy("keys").agg(
        F.bit_or("tbit").alias("type_mask"), F.bit_or("shape_bit").alias("shape_mask"),
        F.bool_or("hard").alias("hard"), F.sum(F.when(F.col("hard"), F.col("n")).otherwise(0)).alias("hard_count"),
        F.lit(False).alias("required"), F.min("first").alias("first"))


def merge_schema_profiles(*profiles: DataFrame) -> DataFrame:
    """Merge profiles of separate batches; equal to profiling all records at once."""
    return reduce(DataFrame.unionByName, profiles).groupBy("keys").agg(
        F.bit_or("type_mask").alias("type_mask"), F.bit_or("shape_mask").alias("shape_mask"),
        F.bool_or("hard").alias("hard"), F.sum("hard_count").alias("hard_count"),
        F.bool_or("required").alias("required"), F.min("first").alias("first"))


def _mode_with_required(infer_mode: bool) -> Column:
    m = F.col("shape_mask")
    base = resolve_mode(m)
    unfilled = m.bitwiseAND(F.lit(SHAPE["null"] | SHAPE["empty_object"])) != 0
    soft_arrays = m.bitwiseAND(F.lit(SHAPE["empty_array"] | SHAPE["empty_object_array"])) != 0
    arr_scalar = m.bitwiseAND(F.lit(SHAPE["array_scalar"])) != 0
    arr_record = m.bitwiseAND(F.lit(SHAPE["array_record"])) != 0
    is_record = F.col("type_mask") == BIT["RECORD"]
    required = (F.when(base == CONFLICT, F.lit(CONFLICT))
                .when(soft_arrays | arr_scalar, F.lit(CONFLICT))
                .when(arr_record & ~is_record, F.lit(CONFLICT))
                .when(unfilled, F.lit("NULLABLE") if infer_mode else F.lit(CONFLICT))
                .otherwise(F.lit("REQUIRED")))
    return F.when(F.col("required"), required).otherwise(base)


def resolve_schema(profile: DataFrame, keep_nulls: bool = False, infer_mode: bool = False,
                   order: str = "name") -> DataFrame:
    """Decide type, mode and visibility of every profiled field.

    Columns: keys, field, parent, depth, name, type, mode, status ('ok', 'conflict',
    'soft' or 'hidden' under an omitted parent), position among visible
    siblings (by lower-cased name, or by first appearance with
    ``order='input'``).
    """
    profile = materialize(profile, "schema-profile")
    hard_type = F.when(F.col("shape_mask").bitwiseAND(F.lit(SHAPE["invalid_array"])) != 0,
                       F.lit(CONFLICT)).otherwise(resolve_types(F.col("type_mask")))
    ftype = F.when(F.col("hard"), hard_type).otherwise(soft_type(F.col("shape_mask")))
    mode = _mode_with_required(infer_mode)
    above = F.slice("keys", 1, F.size("keys") - 1)
    r = profile.select("keys", F.array_join("keys", ".").alias("field"),
                       F.array_join(above, ".").alias("parent"), F.size("keys").alias("depth"),
                       F.col("first.name").alias("name"),
                       F.col("first").alias("first"),
                       output_type(ftype).alias("type"), mode.alias("mode"), "hard")
    own = (F.when((F.col("type") == CONFLICT) | (F.col("mode") == CONFLICT), F.lit("conflict"))
           .when(~F.col("hard") & F.lit(not keep_nulls), F.lit("soft"))
           .otherwise(F.lit("ok")))
    r = r.withColumn("status", own)
    # A field under an omitted ancestor is hidden with it.
    omitted = r.where(F.col("status") != "ok").select(F.col("keys").alias("ancestor"))
    ancestors = r.where(F.col("depth") > 1).select("keys", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("depth") - 1), lambda i: F.slice("keys", 1, i))).alias("ancestor"))
    hidden = ancestors.join(omitted, "ancestor", "left_semi").select("keys").distinct() \
        .withColumn("hidden", F.lit(True))
    r = (r.join(hidden, "keys", "left")
         .withColumn("status", F.when(F.col("hidden") & (F.col("status") == "ok"), F.lit("hidden"))
                     .otherwise(F.col("status"))).drop("hidden"))
    visible = r.where(F.col("status") == "ok").withColumn("above", above).withColumn(
        "place", F.array().cast("array<bigint>") if order == "name" else
        F.array("first.record_id", F.col("first.pos").cast("bigint")))
    visible = (number_rows(visible, ["above"], ["place", "keys"])
               .withColumn("position", (F.col("position") + 1).cast("int")).drop("above", "place", "group_size"))
    rest = r.where(F.col("status") != "ok").withColumn("position", F.lit(None).cast("int"))
    return visible.unionByName(rest).drop("first", "hard")


def schema_fields(resolved: DataFrame) -> DataFrame:
    """Visible fields only, as (field, parent, depth, position, name, type, mode)."""
    return (resolved.where(F.col("status") == "ok")
            .select("field", "parent", "depth", "position", "name", "type", "mode"))


def document_text(resolved: DataFrame) -> DataFrame:
    """Resolved fields as one nested schema document: one row, ``document`` (JSON).

    A record with no known children gets one NULLABLE STRING ``__unknown__``;
    one whose children are all omitted gets an empty list.

    Every field gives the text that opens it and the text that closes it, both placed by the
    positions of its ancestors; in this order they are the document.
    """
    fields = materialize(resolved.select("keys", "depth", "name", "type", "mode", "status", "position"), "fields")
    ok = fields.where("status = 'ok'")
    prefixes = F.transform(F.sequence(F.lit(1), F.col("depth")), lambda i: F.slice("keys", 1, i))
    places = (ok.select("keys", F.explode(prefixes).alias("ancestor"))
              .join(ok.select(F.col("keys").alias("ancestor"), "depth", "position"), "ancestor")
              .groupBy("keys").agg(F.transform(F.sort_array(F.collect_list(F.struct("depth", "position"))),
                                               lambda a: a["position"]).alias("place")))
    parents = (fields.where("depth > 1").select(F.slice("keys", 1, F.col("depth") - 1).alias("keys"))
               .distinct().withColumn("known", F.lit(True)))
    rest = F.to_json(F.struct("mode", "name", "type"))
    record = F.col("type") == "RECORD"
    unknown = F.when(F.col("known").isNull(), F.lit(
        '{"mode": "NULLABLE", "name": "__unknown__", "type": "STRING"}')).otherwise("")
    opening = F.concat(F.when(F.col("position") > 1, ", ").otherwise(""),
                       F.when(record, F.concat(F.lit('{"fields": ['), unknown)).otherwise(rest))
    closing = F.when(record, F.concat(F.lit("], "), F.substr(rest, F.lit(2))))
    end = F.concat("place", F.array(F.lit(2 ** 31 - 1)))
    texts = (ok.join(places, "keys").join(parents, "keys", "left")
             .select(F.explode(F.array(F.struct("place", opening.alias("text")),
                                       F.struct(end.alias("place"), closing.alias("text")))).alias("piece"))
             .where("piece.text is not null"))
    return texts.agg(F.concat(F.lit("["), F.array_join(F.transform(
        F.sort_array(F.collect_list("piece")), lambda p: p["text"]), ""), F.lit("]")).alias("document"))


def schema_document(resolved: DataFrame) -> list:
    """The document of ``document_text`` as a list of dicts, for a Spark schema say."""
    return json.loads(document_text(resolved).first().document)


_SPARK_TYPES = {"STRING": T.StringType(), "INTEGER": T.LongType(), "FLOAT": T.DoubleType(),
                "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
                "DATE": T.DateType(), "TIME": T.StringType(), "BYTES": T.BinaryType(),
                "DATETIME": T.TimestampNTZType()}


def to_struct_type(document: list) -> T.StructType:
    """Spark schema of a schema document (TIME kept as text)."""
    fields = []
    for f in document:
        if f["type"] == "RECORD":
            dtype = to_struct_type(f.get("fields", []))
        else:
            dtype = _SPARK_TYPES[f["type"]]
        if f["mode"] == "REPEATED":
            dtype = T.ArrayType(dtype, True)
        fields.append(T.StructField(f["name"], dtype, f["mode"] != "REQUIRED"))
    return T.StructType(fields)


def infer_json_schema(nodes: DataFrame, keep_nulls: bool = False, sanitize_names: bool = False,
                      quoted_values_are_strings: bool = False, order: str = "name") -> DataFrame:
    """Resolved fields of the whole dataset (use ``schema_document`` to render)."""
    profile = schema_profile(nodes, sanitize_names, quoted_values_are_strings)
    return resolve_schema(profile, keep_nulls=keep_nulls, order=order)


# --- evolution --------------------------------------------------------------------

# Aliases accepted in a seed schema.
SEED_ALIASES = {"INT64": "INTEGER", "FLOAT64": "FLOAT", "BOOL": "BOOLEAN", "STRUCT": "RECORD"}
SEED_TYPES = {name for name in TYPE_NAMES if not name.startswith("Q")}


def seed_profile(spark: SparkSession, document: list | dict) -> DataFrame:
    """A profile holding an existing schema as hard evidence seen before any record."""
    fields = document.get("fields", []) if isinstance(document, dict) else document
    rows = []

    def walk(items: list, keys: list[str]) -> None:
        for pos, f in enumerate(items):
            ftype = SEED_ALIASES.get(f["type"].upper(), f["type"].upper())
            if ftype not in SEED_TYPES:
                raise ValueError(f"unsupported seed type {f['type']!r} for {f['name']!r}")
            mode = f.get("mode", "NULLABLE").upper()
            k = keys + [f["name"].lower()]
            if ftype == "RECORD":
                shape = SHAPE["array_record"] if mode == "REPEATED" else SHAPE["record"]
            else:
                shape = SHAPE["array_scalar"] if mode == "REPEATED" else SHAPE["scalar"]
            rows.append((k, BIT[ftype], shape, True, 0,
                         mode == "REQUIRED", (False, -1, pos, f["name"])))
            if ftype == "RECORD":
                walk(f.get("fields", []), k)

    walk(fields, [])
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def resolved_profile(resolved: DataFrame) -> DataFrame:
    """``seed_profile`` of resolved fields, without rendering them as a document."""
    record, repeated = F.col("type") == "RECORD", F.col("mode") == "REPEATED"

    def shape(single: str, array: str) -> Column:
        return F.when(repeated, F.lit(SHAPE[array])).otherwise(F.lit(SHAPE[single]))

    return resolved.where("status = 'ok'").select(
        "keys", type_bit(F.col("type")).alias("type_mask"),
        F.when(record, shape("record", "array_record")).otherwise(shape("scalar", "array_scalar")).alias("shape_mask"),
        F.lit(True).alias("hard"), F.lit(0).cast("bigint").alias("hard_count"),
        (F.col("mode") == "REQUIRED").alias("required"),
        F.struct(F.lit(False).alias("soft"), F.lit(-1).cast("bigint").alias("record_id"),
                 F.col("position").alias("pos"), "name").alias("first"))


def evolve_schema(nodes: DataFrame, seed: DataFrame, infer_mode: bool = False,
                  keep_nulls: bool = False) -> DataFrame:
    """Extend a seed profile with new records: fields added, types widened,
    REQUIRED relaxed to NULLABLE by nulls under ``infer_mode`` (a conflict
    otherwise).  Adds ``change``: added, widened, relaxed, unchanged, dropped
    (a seed field that now conflicts) or omitted (a new field left out).
    """
    merged = merge_schema_profiles(seed, schema_profile(nodes))
    after = resolve_schema(merged, keep_nulls=keep_nulls, infer_mode=infer_mode)
    before = resolve_schema(seed, keep_nulls=True).select(
        "keys", F.col("type").alias("seed_type"), F.col("mode").alias("seed_mode"))
    j = after.join(before, "keys", "left")
    change = (F.when(F.col("seed_type").isNull() & (F.col("status") != "ok"), F.lit("omitted"))
              .when(F.col("seed_type").isNull(), F.lit("added"))
              .when(F.col("status") != "ok", F.lit("dropped"))
              .when(F.col("type") != F.col("seed_type"), F.lit("widened"))
              .when(F.col("mode") != F.col("seed_mode"), F.lit("relaxed"))
              .otherwise(F.lit("unchanged")))
    return j.withColumn("change", change)


# --- diagnostics ------------------------------------------------------------------

def schema_diagnostics(records: DataFrame, quoted_values_are_strings: bool = False) -> DataFrame:
    """Problems found while inferring a schema of ``(record_id, line)``, one typed row each.

    kind is 'unparsable', 'not_object', 'invalid_array', 'type_conflict', 'mode_conflict'
    or 'record_to_array'.  The first three name every record.  For the others the first
    record of each type or shape involved stands for ``occurrences`` values, so the output
    stays proportional to the number of fields.  Each line is parsed once.
    """
    evidence = classify_nodes(field_evidence(records, by_record=True), quoted_values_are_strings)
    # One row per field, type and shape, and one per invalid array's record.
    found = materialize(
        evidence.groupBy("depth", _canonical(F.col("keys"), False).alias("keys"), "shape", "shape_bit", "vtype",
                         F.when(F.col("depth") == 0, F.col("kind")).alias("status"),
                         F.when((F.col("shape") == "invalid_array") | (F.col("depth") == 0), F.col("record_id"))
                         .alias("bad_record"))
        .agg(F.min(F.struct("first.record_id", "first.pos", "path")).alias("first"),
             F.sum("n").alias("occurrences")), "field-evidence")
    bad_lines = found.where("depth = 0 and status != 'object'").select(
        F.col("bad_record").alias("record_id"), F.lit(None).cast("string").alias("path"),
        F.col("status").alias("kind"), F.lit(None).cast("string").alias("detail"), "occurrences")
    seen = found.where("depth > 0").drop("depth", "status")
    valid = F.when(F.col("shape") != "invalid_array", F.col("shape_bit"))
    fields = seen.groupBy("keys").agg(F.bit_or(type_bit(F.col("vtype"))).alias("types"),
                                      F.bit_or(valid).alias("shapes"))
    kind_of = (F.when(F.col("shape") == "invalid_array", F.lit("invalid_array"))
               .when(resolve_types(F.col("types")) == CONFLICT,
                     F.when(F.col("vtype").isNotNull(), F.lit("type_conflict")))
               .when(resolve_mode(F.col("shapes")) == CONFLICT, F.lit("mode_conflict"))
               .when((F.col("shape") == "record")
                     & (F.col("shapes").bitwiseAND(F.lit(SHAPE["array_record"])) != 0),
                     F.lit("record_to_array")))
    detail = (F.when(F.col("kind") == "type_conflict", output_type(F.col("vtype")))
              .when(F.col("kind") == "mode_conflict", F.col("shape"))
              .when(F.col("kind") == "record_to_array", F.lit("NULLABLE RECORD became REPEATED RECORD")))
    problems = (seen.join(fields, "keys").withColumn("kind", kind_of).where(F.col("kind").isNotNull())
                .withColumn("detail", detail)
                .groupBy("keys", "kind", "detail", "bad_record")
                .agg(F.min("first").alias("first"), F.sum("occurrences").alias("occurrences")))
    return bad_lines.unionByName(problems.select("first.record_id", "first.path", "kind", "detail",
                                                 "occurrences"))


def infer_struct_schema(df: DataFrame, col: str, record_id: str | None = None,
                        keep_nulls: bool = False) -> DataFrame:
    """Schema of records that are already parsed (a struct or map column).

    Each value is written as JSON with its nulls kept and profiled like a
    JSON line, so the same type and mode rules apply.
    """
    rid = F.col(record_id) if record_id else F.monotonically_increasing_id()
    records = df.select(rid.alias("record_id"),
                        F.to_json(F.col(col), {"ignoreNullFields": "false"}).alias("line"))
    return infer_json_schema(field_nodes(records), keep_nulls=keep_nulls)
