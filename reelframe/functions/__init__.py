"""Column expressions shared by the jobs; all run inside the JVM."""

from reelframe.functions.catalog import (
    MISSING_TOKEN,
    decade,
    decade_label,
    list_items,
    missing_to_null,
    nullify,
)
from reelframe.functions.patterns import (
    DATE_PATTERN,
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    TIME_PATTERN,
    TIMESTAMP_PATTERN,
    fits_int32,
    fits_int64,
    string_type,
    temporal_kind,
)

__all__ = [
    "MISSING_TOKEN", "decade", "decade_label", "list_items", "missing_to_null",
    "nullify", "DATE_PATTERN", "FLOAT_PATTERN", "INTEGER_PATTERN", "TIME_PATTERN",
    "TIMESTAMP_PATTERN", "fits_int32", "fits_int64", "string_type", "temporal_kind",
]
