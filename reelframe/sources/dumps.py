"""Raw lines of the daily title dumps: splitting, validation and typing.

A dump file is headed TSV in ``title_basics`` column order.  The lines arrive
as a table ``(record_id, file_name, line_no, line)``; line 1 of each file is
its header.  Everything here is per-row column logic that runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.catalog import MISSING_TOKEN
from reelframe.functions.patterns import INTEGER_PATTERN, fits_int32
from reelframe.sources.catalog import CATALOG_SCHEMAS

TITLE_COLUMNS = [f.name for f in CATALOG_SCHEMAS["title_basics"].fields]
INT_COLUMNS = [f.name for f in CATALOG_SCHEMAS["title_basics"].fields
               if f.dataType.typeName() == "integer"]
# A valid title id: 'tt' and seven or more ASCII digits.
TCONST_PATTERN = r"\Att[0-9]{7,}\z"
# The day is part of each dump's file name: title.basics.YYYY-MM-DD.SHARD.tsv.gz
DUMP_DAY_PATTERN = r"title\.basics\.([0-9]{4}-[0-9]{2}-[0-9]{2})"


def dump_day(file_name: Column | str) -> Column:
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(f, DUMP_DAY_PATTERN, 1), "yyyy-MM-dd")


def data_lines(dump_lines: DataFrame) -> DataFrame:
    """Data lines (all but line 1) with one trailing CR removed and cells split.

    Adds ``text`` (the cleaned line), ``cells`` (array of tab-separated cells,
    quotes ordinary, nothing trimmed) and ``dump_day``.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (dump_lines.where(F.col("line_no") != 1)
            .select("record_id", "file_name", "line_no", text.alias("text"))
            .withColumn("cells", F.split("text", "\t", -1))
            .withColumn("dump_day", dump_day("file_name")))


def _cell(i: int) -> Column:
    # Absent trailing cells are NULL (element_at past the end is NULL).
    return F.get(F.col("cells"), i)


def _int_cell(i: int) -> Column:
    c = _cell(i)
    return F.when(fits_int32(c), c.try_cast("int"))


def _str_cell(i: int) -> Column:
    c = _cell(i)
    return F.when(c != F.lit(MISSING_TOKEN), c)


def typed_title_columns() -> list[Column]:
    """The nine title_basics columns typed from ``cells``."""
    return [(_int_cell(i) if name in INT_COLUMNS else _str_cell(i)).alias(name)
            for i, name in enumerate(TITLE_COLUMNS)]


def parse_title_dumps(dump_lines: DataFrame) -> DataFrame:
    """Dump lines as typed title rows, like a schema-applying TSV reader.

    One row per non-empty data line; surplus cells ignored, absent cells NULL,
    ``\\N`` NULL, integers outside 32 bits or not plain digits NULL.
    """
    lines = data_lines(dump_lines).where(F.length("text") > 0)
    return lines.select("file_name", "line_no", "dump_day", *typed_title_columns())


def read_dump_cells(dump_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each dump as headed delimited text: every cell an untyped string.

    Columns are named by the header (the title_basics order unless given);
    only absent cells are NULL, ``\\N`` and 'null' stay text.
    """
    names = columns or TITLE_COLUMNS
    lines = data_lines(dump_lines).where(F.length("text") > 0)
    return lines.select("file_name", "line_no",
                        *[_cell(i).alias(n) for i, n in enumerate(names)])


def validation_reason() -> Column:
    """First failed check of a data line, NULL when the line is valid."""
    cells = F.col("cells")
    bad_int = F.lit(False)
    for name in INT_COLUMNS:
        c = _cell(TITLE_COLUMNS.index(name))
        bad_int = bad_int | ((c != F.lit(MISSING_TOKEN)) & ~fits_int32(c))
    return (F.when(F.col("text").rlike(r"\A\s*\z"), F.lit("empty"))
            .when(F.size(cells) != len(TITLE_COLUMNS), F.lit("cell_count"))
            .when(~F.coalesce(_cell(0).rlike(TCONST_PATTERN), F.lit(False)), F.lit("bad_tconst"))
            .when(bad_int, F.lit("bad_integer")))


def checked_lines(dump_lines: DataFrame) -> DataFrame:
    """Data lines with their validation ``reason`` (NULL when valid)."""
    return data_lines(dump_lines).withColumn("reason", validation_reason())


def quarantine_dump_lines(dump_lines: DataFrame) -> DataFrame:
    """Data lines that fail validation, with the first failed check."""
    return (checked_lines(dump_lines).where(F.col("reason").isNotNull())
            .select("record_id", "file_name", "line_no", "reason"))


def valid_title_rows(dump_lines: DataFrame) -> DataFrame:
    """Valid data lines as typed title rows with dump_day, file_name and line_no."""
    return (checked_lines(dump_lines).where(F.col("reason").isNull())
            .select("dump_day", "file_name", "line_no", *typed_title_columns()))


__all__ = ["INTEGER_PATTERN", "TITLE_COLUMNS", "checked_lines", "data_lines", "dump_day",
           "parse_title_dumps", "quarantine_dump_lines", "read_dump_cells",
           "valid_title_rows", "validation_reason"]
