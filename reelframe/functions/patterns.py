"""Whole-string value patterns used to type text cells and JSON strings.

All patterns are anchored with ``\\A`` and ``\\z`` and spell digits as [0-9]
so that Java, Python and SQL engines agree: no Unicode digits, and no match
before a trailing newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of dates and times; their groups are what a parser needs.
DAY = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
CLOCK = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})?"
ZONE = "(?:([+-])([0-9]{1,2})(?::([0-9]{1,2}))?|Z|UTC)"
MONTH_IN_YEAR, DAY_IN_MONTH = "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"

# A day and a clock time with 'T' or a space between, optional spaces, optional zone.
TIMESTAMP_PATTERN = rf"\A{DAY}[T ]{CLOCK} *{ZONE}?\z"
# A date has a month from 1 to 12 and a day from 1 to 31 (no calendar check).
DATE_PATTERN = rf"\A[0-9]{{4}}-{MONTH_IN_YEAR}-{DAY_IN_MONTH}\z"
# A time has no range check.
TIME_PATTERN = rf"\A{CLOCK}\z"
# Optionally signed run of digits.
INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"
# Decimal or exponent number: 1. .5 1e3 -2.5E-1
FLOAT_PATTERN = r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"

# Names that a warehouse allows: at most so long, anything but these characters replaced.
SAFE_NAME_LENGTH, SAFE_NAME_CHARS = 127, "[^a-zA-Z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temporal_kind(text: Column | str) -> Column:
    """'TIMESTAMP', 'DATE' or 'TIME' by the first matching pattern, else NULL."""
    t = _col(text)
    return (F.when(t.rlike(TIMESTAMP_PATTERN), F.lit("TIMESTAMP"))
            .when(t.rlike(DATE_PATTERN), F.lit("DATE"))
            .when(t.rlike(TIME_PATTERN), F.lit("TIME")))


def fits_int64(text: Column | str) -> Column:
    """True when the text is a signed ASCII integer within 64 bits."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))


def fits_int32(text: Column | str) -> Column:
    """True when the text is a signed ASCII integer within 32 bits."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def string_type(text: Column | str, quoted_values_are_strings: bool = False) -> Column:
    """Type of a JSON string value by pattern.

    TIMESTAMP, DATE, TIME first; then, unless quoted values are taken as plain
    strings, QINTEGER (64-bit integer text), QFLOAT (decimal or exponent text,
    or integer text beyond 64 bits) and QBOOLEAN (true/false in any case);
    otherwise STRING.
    """
    t = _col(text)
    expr = temporal_kind(t)
    if not quoted_values_are_strings:
        expr = (expr.when(fits_int64(t), F.lit("QINTEGER"))
                .when(t.rlike(INTEGER_PATTERN) | t.rlike(FLOAT_PATTERN), F.lit("QFLOAT"))
                .when(F.lower(t).isin("true", "false"), F.lit("QBOOLEAN")))
    return expr.otherwise(F.lit("STRING"))


# The same rules for values that are typed where they are parsed, inside the tasks.
_TEMPORAL = [(re.compile(p[2:-2]), name) for p, name in (
    (TIMESTAMP_PATTERN, "TIMESTAMP"), (DATE_PATTERN, "DATE"), (TIME_PATTERN, "TIME"))]
_INTEGER, _FLOAT = re.compile(INTEGER_PATTERN[2:-2]), re.compile(FLOAT_PATTERN[2:-2])
_BOOLEANS = ("true", "false")


def temporal_name(text: str) -> str | None:
    """``temporal_kind`` of one string."""
    if text[:1].isdigit():
        for pattern, name in _TEMPORAL:
            if pattern.fullmatch(text):
                return name
    return None


def text_type(text: str) -> str:
    """``string_type`` of one string."""
    if text[:1] not in "+-.0123456789":
        return "QBOOLEAN" if len(text) < 6 and text.lower() in _BOOLEANS else "STRING"
    if found := temporal_name(text):
        return found
    if _INTEGER.fullmatch(text):
        digits = text.lstrip("+-").lstrip("0")
        fits = len(digits) < 20 and -2 ** 63 <= int(text[0].strip("+0123456789") + (digits or "0")) < 2 ** 63
        return "QINTEGER" if fits else "QFLOAT"
    return "QFLOAT" if _FLOAT.fullmatch(text) else "STRING"
