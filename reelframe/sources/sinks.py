"""Writers: report folders of gzip CSV and folders of JSON lines.

A writer replaces what its folder held.  The new files are written to a folder beside it,
which takes its place only when they are complete, so a run that fails leaves the old ones.
Earlier contents are moved aside, never deleted: the writer returns where they are, for the
caller to keep or remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that make a write/read round trip exact: quotes doubled inside
# quoted cells, no trimming, NULL as an empty cell and '' as "".
CSV_ROUND_TRIP = {
    "sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str | None:
    """Fill a new folder with ``write(folder)``, then put it in the place of ``path``.

    Returns the folder that holds the earlier contents, None if there were none.  Both folders
    lie beside ``path`` under names that start with ``_``, which Spark's readers pass over.
    The swap is two renames: a reader sees the old files, no folder for a moment, or the new
    files.  If ``write`` or the swap fails, ``path`` is as before.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path.rstrip("/"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    run = uuid.uuid4().hex[:12]
    fresh, earlier = (hadoop.Path(target.getParent(), f"_{target.getName()}-{state}-{run}")
                      for state in ("new", "earlier"))

    def move(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"{source.toString()} could not be renamed to {destination.toString()}")

    held = fs.exists(target)
    try:
        write(fresh.toString())
        if held:
            move(target, earlier)
        try:
            move(fresh, target)
        except Exception:
            if held:
                move(earlier, target)
            raise
    except Exception:
        fs.delete(fresh, True)  # made by this run
        raise
    return earlier.toString() if held else None


def write_csv(df: DataFrame, path: str, header: bool = False, compression: str = "gzip") -> str | None:
    """Write ``df`` as compressed comma-separated text in place of what ``path`` holds.

    Returns where earlier contents went, as ``replace_folder`` does.
    """
    writer = (df.write.options(**CSV_ROUND_TRIP)
              .option("header", str(header).lower()).option("compression", compression))
    return replace_folder(df.sparkSession, path, writer.csv)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its schema."""
    # An unquoted empty cell is NULL and a quoted one ("") the empty string.
    return (spark.read.schema(schema).options(**CSV_ROUND_TRIP)
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("header", str(header).lower()).option("multiLine", "true")
            .option("lineSep", "\n")  # else line breaks inside quotes are rewritten
            .option("mode", "FAILFAST").csv(path))


def to_json_line(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One JSON object per row, keys in column order, NULLs written as null."""
    cols = cols or df.columns
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]),
                               {"ignoreNullFields": "false"}).alias("line"))


def write_json_lines(df: DataFrame, path: str, line_col: str | None = None,
                     compression: str = "none") -> str | None:
    """Write text files, one JSON object per line, in place of what ``path`` holds.

    With ``line_col`` the column already holds JSON text; otherwise each row
    is serialised with ``to_json_line``.  ``compression`` is a codec of Spark's text
    files, such as ``gzip``.  Returns where earlier contents went.
    """
    lines = df.select(F.col(line_col).alias("line")) if line_col else to_json_line(df)
    return replace_folder(df.sparkSession, path, lines.write.option("compression", compression).text)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
