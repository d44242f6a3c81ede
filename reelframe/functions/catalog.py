"""Expressions for catalog cells: the missing-value token, decades and lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The catalog dumps write a missing value as backslash + capital N.
MISSING_TOKEN = "\\N"


def missing_to_null(col: Column | str, token: str = MISSING_TOKEN) -> Column:
    """NULL where the whole cell equals ``token``; every other text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(token), F.lit(None)).otherwise(c)


def nullify(df: DataFrame, cols: list[str] | None = None,
            token: str = MISSING_TOKEN) -> DataFrame:
    """Turn ``token`` cells into NULL in the given (default: all string) columns.

    One projection, so it fuses into the scan's code-generated stage and keeps
    column pruning intact.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    wanted = set(cols)
    return df.select(*[
        missing_to_null(F.col(f"`{name}`"), token).alias(name) if name in wanted
        else F.col(f"`{name}`")
        for name in df.columns
    ])


def decade(year: Column | str) -> Column:
    """First year of the decade: 1994 -> 1990.  Meant for positive years."""
    y = F.col(year) if isinstance(year, str) else year
    return y - F.pmod(y, F.lit(10))


def decade_label(year: Column | str) -> Column:
    """Decade as text with the catalog's suffix: 1994 -> '1990-s'."""
    return F.concat(decade(year).cast("string"), F.lit("-s"))


def list_items(col: Column | str) -> Column:
    """Split a comma-joined list cell into its items, dropping empty items.

    Items are neither trimmed nor case-folded; a NULL cell gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, ",", -1), lambda item: item != F.lit(""))
