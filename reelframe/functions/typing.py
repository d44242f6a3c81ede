"""Field types as bits, and the rule that reduces a set of types to one.

Each observed type sets one bit; a field's types are combined with a
bitwise OR (commutative and associative, so partial aggregates merge in any
order and any partitioning).  ``resolve_types`` then maps the mask to a type:

- exactly one type: that type
- BOOLEAN + QBOOLEAN: BOOLEAN
- INTEGER + QINTEGER: INTEGER
- QINTEGER + QFLOAT: QFLOAT
- any other mix of INTEGER, QINTEGER, FLOAT, QFLOAT: FLOAT
- any other mix of STRING, TIMESTAMP, DATE, TIME, QINTEGER, QFLOAT, QBOOLEAN: STRING
- anything else: CONFLICT

The Q types are numbers and booleans found inside strings; ``output_type``
drops the prefix for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE_NAMES = ["BOOLEAN", "QBOOLEAN", "INTEGER", "QINTEGER", "FLOAT", "QFLOAT",
              "STRING", "TIMESTAMP", "DATE", "TIME", "RECORD", "BYTES", "DATETIME"]
BIT = {name: 1 << i for i, name in enumerate(TYPE_NAMES)}
NUMERIC = BIT["INTEGER"] | BIT["QINTEGER"] | BIT["FLOAT"] | BIT["QFLOAT"]
STRINGISH = (BIT["STRING"] | BIT["TIMESTAMP"] | BIT["DATE"] | BIT["TIME"]
             | BIT["QINTEGER"] | BIT["QFLOAT"] | BIT["QBOOLEAN"])
CONFLICT = "CONFLICT"


def _lookup(mapping: dict, key: Column, value_type: str, default) -> Column:
    # One map lookup keeps the key expression single, however large it is.
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs).cast(value_type), key)
    return F.coalesce(found, F.lit(default))


def type_bit(type_name: Column) -> Column:
    """Bit of a type name (0 for NULL or an unknown name)."""
    return _lookup(BIT, type_name, "map<string,int>", 0)


def resolve_types(mask: Column) -> Column:
    """Rule T over a mask of observed types; NULL for an empty mask."""
    single = F.try_element_at(F.create_map(*[x for name in TYPE_NAMES
                                             for x in (F.lit(BIT[name]), F.lit(name))]), mask)
    return (F.when(mask.isNull() | (mask == 0), F.lit(None).cast("string"))
            .when(F.bit_count(mask) == 1, single)
            .when(mask == F.lit(BIT["BOOLEAN"] | BIT["QBOOLEAN"]), F.lit("BOOLEAN"))
            .when(mask == F.lit(BIT["INTEGER"] | BIT["QINTEGER"]), F.lit("INTEGER"))
            .when(mask == F.lit(BIT["QINTEGER"] | BIT["QFLOAT"]), F.lit("QFLOAT"))
            .when(mask.bitwiseAND(F.lit(~NUMERIC & 0x7FFFFFFF)) == 0, F.lit("FLOAT"))
            .when(mask.bitwiseAND(F.lit(~STRINGISH & 0x7FFFFFFF)) == 0, F.lit("STRING"))
            .otherwise(F.lit(CONFLICT)))


def output_type(type_name: Column) -> Column:
    """Drop the Q prefix: QINTEGER -> INTEGER, QFLOAT -> FLOAT, QBOOLEAN -> BOOLEAN."""
    return F.when(type_name.isin("QINTEGER", "QFLOAT", "QBOOLEAN"),
                  F.substring(type_name, 2, 100)).otherwise(type_name)
