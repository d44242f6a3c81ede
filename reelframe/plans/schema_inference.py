"""Schema inference for flat tables: delimited text and already-parsed rows.

Each cell is typed by pattern in the JVM and every column is one aggregate that ORs the
type bits and tracks emptiness.  Work is linear in cells, combines map-side, and only
one row per column is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType, StringType, StructField, DecimalType)

from reelframe.functions.patterns import string_type
from reelframe.functions.typing import BIT, CONFLICT, output_type, resolve_types, type_bit
from reelframe.plans.json_schema import sanitize_key


def _columns(cells: DataFrame, quoted_values_are_strings: bool = False) -> DataFrame:
    """Per column of an all-string table: ``position, column_name, mask, filled``.

    ``mask`` has the types of the present cells, ``filled`` says that no row leaves the
    column empty (NULL or '').  A table without rows gives no columns.
    """
    plain = cells.toDF(*[f"c{i}" for i in range(len(cells.columns))])

    def summary(i: int, name: str) -> Column:
        cell = F.col(f"c{i}").cast("string")
        present = cell.isNotNull() & (cell != "")
        bit = F.when(present, type_bit(string_type(cell, quoted_values_are_strings))).otherwise(0)
        return F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                        F.bit_or(bit).alias("mask"), F.bool_and(present).alias("filled"))

    return (plain.agg(F.array(*[summary(i, name) for i, name in enumerate(cells.columns)]).alias("all"))
            .select(F.inline("all")).where(F.col("mask").isNotNull()))


def _mode(filled: Column) -> Column:
    return F.when(filled, "REQUIRED").otherwise("NULLABLE")


def infer_required_columns(cells: DataFrame) -> DataFrame:
    """REQUIRED when no row leaves the column empty (NULL or '') else NULLABLE.

    ``cells`` is an all-string table, one column per header cell.
    """
    return _columns(cells).select("column_name", "position", _mode(F.col("filled")).alias("mode"))


def infer_delimited_schema(cells: DataFrame, infer_mode: bool = True) -> DataFrame:
    """Type and mode of every column of an all-string table.

    Only an empty or absent cell is missing (so ``\\N`` is text and makes a
    column STRING).  Cells are typed TIMESTAMP, DATE, TIME, then numbers and
    booleans found in text; types merge by the usual rule and a column with
    no value at all is STRING.  With ``infer_mode`` a column no row leaves
    empty is REQUIRED.
    """
    return _columns(cells).select(
        "column_name", "position", _column_type(F.col("mask")).alias("type"),
        _mode(F.col("filled") & F.lit(infer_mode)).alias("mode"))


def _column_type(mask: Column) -> Column:
    return F.coalesce(output_type(resolve_types(mask)), F.lit("STRING"))


def delimited_fields(files: list[DataFrame], sanitize_names: bool = True,
                     quoted_values_are_strings: bool = False) -> DataFrame:
    """Warehouse fields of several headed files -> (position, name, type, mode).

    Columns whose names differ only in case are one field, spelled as in the first file
    that fills a cell of it, else the first that has it.  With
    ``quoted_values_are_strings`` numbers and booleans stay text.
    """
    name = sanitize_key(F.col("column_name")) if sanitize_names else F.col("column_name")
    columns = reduce(DataFrame.unionByName, [
        _columns(cells, quoted_values_are_strings).select("*", F.lit(i).alias("file"))
        for i, cells in enumerate(files)]).withColumn("name", name)
    place = F.struct("file", "position")
    return (columns.groupBy(F.lower("name").alias("key"))
            .agg(F.min_by("position", place).alias("position"),
                 F.min_by("name", F.struct(F.col("mask") == 0, "file", "position")).alias("name"),
                 F.bit_or("mask").alias("mask"), F.bool_and("filled").alias("filled"))
            .select("position", "name", _column_type(F.col("mask")).alias("type"),
                    _mode(F.col("filled")).alias("mode")))


def evolve_delimited_schema(existing: list[dict], cells: DataFrame) -> DataFrame:
    """An existing schema (list of name, type, mode) extended by a headed file.

    Returns (name, position, type, mode): existing fields first, then new columns in file
    order.  The existing type joins those of the present cells: INTEGER with FLOAT gives
    FLOAT, STRING takes anything, other mixes are a CONFLICT without a mode.  A missing
    cell turns REQUIRED into NULLABLE.  Names match ignoring case; fields that the file
    lacks stay as they are.
    """
    known = cells.sparkSession.createDataFrame(
        [(i + 1, f["name"], f["name"].lower(), f["type"], f["mode"]) for i, f in enumerate(existing)],
        "place int, old_name string, key string, old_type string, old_mode string")
    found = _columns(cells).withColumn("key", F.lower("column_name"))
    numbers = F.lit(BIT["INTEGER"] | BIT["FLOAT"])
    plain = reduce(Column.bitwiseOR, [
        F.when(F.col("mask").bitwiseAND(F.lit(bit)) != 0, F.lit(BIT[name.removeprefix("Q")])).otherwise(0)
        for name, bit in BIT.items()])
    types = plain.bitwiseOR(type_bit(F.col("old_type")))
    merged = (F.when(F.coalesce("mask", F.lit(0)) == 0, F.col("old_type"))
              .when(F.bit_count(types) == 1, F.col("old_type"))
              .when(types.bitwiseAND(F.lit(BIT["STRING"])) != 0, F.lit("STRING"))
              .when(types == numbers, F.lit("FLOAT")).otherwise(F.lit(CONFLICT)))
    both = known.join(found, "key", "full_outer")
    is_new = F.col("place").isNull()
    fields = both.select(
        F.coalesce("old_name", "column_name").alias("name"),
        F.coalesce("place", F.col("position") + F.lit(len(existing))).alias("order"),
        F.when(is_new, _column_type(F.col("mask"))).otherwise(merged).alias("type"),
        F.when(is_new, _mode(F.col("filled"))).when(F.col("filled") | F.col("filled").isNull(), F.col("old_mode"))
        .otherwise(F.lit("NULLABLE")).alias("mode"))
    # One row per column of the header, so one window holds them all.
    return fields.select("name", F.row_number().over(Window.orderBy("order")).alias("position"), "type",
                         F.when(F.col("type") != CONFLICT, F.col("mode")).alias("mode"))


def fields_document(fields: DataFrame) -> DataFrame:
    """(position, name, type, mode) rows as one JSON list of {mode, name, type}, conflicts left out."""
    entries = F.sort_array(F.collect_list(F.struct("position", "mode", "name", "type")))
    return fields.where(F.col("type") != CONFLICT).agg(F.to_json(F.transform(
        entries, lambda f: F.struct(f["mode"].alias("mode"), f["name"].alias("name"),
                                    f["type"].alias("type")))).alias("line"))


_NUMERIC_KIND = {IntegerType: "INTEGER", LongType: "INTEGER", ShortType: "INTEGER",
                 ByteType: "INTEGER", FloatType: "FLOAT", DoubleType: "FLOAT",
                 DecimalType: "FLOAT", BooleanType: "BOOLEAN"}


def infer_record_schema(df: DataFrame) -> DataFrame:
    """Schema of rows treated as flat records: (name, position, type, mode).

    Strings are typed by pattern, numbers and booleans by kind; a column
    holding only NULL is omitted and every mode is NULLABLE.
    """
    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])

    def summary(i: int, field: StructField) -> Column:
        kind = next((v for k, v in _NUMERIC_KIND.items() if isinstance(field.dataType, k)), "STRING")
        found = string_type(F.col(f"c{i}")) if isinstance(field.dataType, StringType) else F.lit(kind)
        return F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("name"), F.bit_or(
            F.when(F.col(f"c{i}").isNotNull(), type_bit(found)).otherwise(0)).alias("mask"))

    columns = plain.agg(F.array(*[summary(i, f) for i, f in enumerate(df.schema)]).alias("all"))
    return (columns.select(F.inline("all")).where("mask != 0")
            .select("name", "position", output_type(resolve_types(F.col("mask"))).alias("type"),
                    F.lit("NULLABLE").alias("mode")))
