"""The seven catalog tables: declared schemas and readers.

The catalog arrives as headed, gzip-compressed TSV dumps in which a missing
value is written ``\\N``.  ``read_tsv`` applies a declared schema while
reading, so unparsable numbers become NULL instead of failing the job;
``load_table`` reads one table by name, from TSV dumps or from a Parquet copy,
always with ``\\N`` cells turned into NULL.
"""

from __future__ import annotations

import csv
import io
import os
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from reelframe.functions.catalog import MISSING_TOKEN, nullify


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, F32 = StringType(), IntegerType(), FloatType()

# Column names and types of each catalog table, in file order.
CATALOG_SCHEMAS: dict[str, StructType] = {
    "title_akas": _schema(("titleId", S), ("ordering", I), ("title", S), ("region", S),
                          ("language", S), ("types", S), ("attributes", S),
                          ("isOriginalTitle", I)),
    "title_basics": _schema(("tconst", S), ("titleType", S), ("primaryTitle", S),
                            ("originalTitle", S), ("isAdult", I), ("startYear", I),
                            ("endYear", I), ("runtimeMinutes", I), ("genres", S)),
    "title_crew": _schema(("tconst", S), ("directors", S), ("writers", S)),
    "title_episode": _schema(("tconst", S), ("parentTconst", S), ("seasonNumber", I),
                             ("episodeNumber", I)),
    "title_principals": _schema(("tconst", S), ("ordering", I), ("nconst", S),
                                ("category", S), ("job", S), ("characters", S)),
    "title_ratings": _schema(("tconst", S), ("averageRating", F32), ("numVotes", I)),
    "name_basics": _schema(("nconst", S), ("primaryName", S), ("birthYear", I),
                           ("deathYear", I), ("primaryProfession", S),
                           ("knownForTitles", S)),
}

# File name of each table in the catalog's published dump folder.
DUMP_FILE_NAMES = {
    "title_akas": "title.akas.tsv.gz",
    "title_basics": "title.basics.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "title_episode": "title.episode.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
}


def read_tsv(spark: SparkSession, path: str, schema: StructType,
             null_token: str | None = MISSING_TOKEN, quote: str | None = None,
             header: bool = True, partitions: int | None = None) -> DataFrame:
    """Read headed (optionally gzipped) TSV with a declared schema.

    Columns bind by position.  Cells equal to ``null_token`` and cells that do
    not parse as the declared type become NULL; surplus cells are ignored and
    absent trailing cells are NULL.  By default quotes are ordinary characters
    (``quote=None``), so a stray opening quote never swallows the rest of a row;
    pass ``quote='"'`` to honour CSV quoting.  ``partitions`` spreads the rows
    over that many partitions after the scan, which helps when the input is a
    single gzip file (one task) feeding a wide job.
    """
    reader = (spark.read.schema(schema)
              .option("sep", "\t")
              .option("header", str(header).lower())
              .option("mode", "PERMISSIVE")
              .option("enforceSchema", "true")
              .option("quote", quote if quote is not None else ""))
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    df = reader.csv(path)
    if partitions:
        df = df.repartition(partitions)
    return df


def load_table(spark: SparkSession, source_dir: str, name: str,
               fmt: str = "parquet", null_token: str = MISSING_TOKEN,
               stored_filter: Column | None = None) -> DataFrame:
    """One catalog table by name, with missing-value tokens turned into NULL.

    ``fmt='parquet'`` reads ``{source_dir}/{name}.parquet`` (a typed copy whose
    string cells may still hold the token); ``fmt='tsv'`` reads the published
    dump file of that table.  Either way the result has the declared columns.

    ``stored_filter`` is a predicate on the values as stored, applied before
    the token is replaced.  Predicates on replaced columns cannot reach the
    Parquet reader, so a job passes its selective string predicates here
    (for example ``language = 'uk'`` or ``region`` present) to have them
    pushed into the scan.
    """
    if name not in CATALOG_SCHEMAS:
        raise KeyError(f"unknown catalog table {name!r}")
    if fmt == "parquet":
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        if stored_filter is not None:
            df = df.where(stored_filter)
        return nullify(df, token=null_token)
    if fmt == "tsv":
        df = read_tsv(spark, os.path.join(source_dir, DUMP_FILE_NAMES[name]),
                      CATALOG_SCHEMAS[name], null_token=null_token)
        return df if stored_filter is None else df.where(stored_filter)
    raise ValueError(f"unknown format {fmt!r}")


def load_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet catalog table exactly as stored: the token stays text."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def stored_present(col: str, token: str = MISSING_TOKEN) -> Column:
    """Stored value is neither NULL nor the missing-value token (pushable)."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(token))


FROM_FOLDER = "from_folder"  # marks columns that come from folder names like day=1


def _file_headers(reader: DataFrameReader, path: str, sep: str, quote: str | None) -> dict[str, list[str]]:
    """The header cells of each file, by file path.

    The reader is given one column, so it keeps the text of every longer row; only the first
    row of each file leaves the tasks.
    """
    rows = (reader.option("header", "false").option("columnNameOfCorruptRecord", "whole_row")
            .schema("first_cell string, whole_row string").csv(path))
    found = rows.select("first_cell", "whole_row", F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("start"))
    if len(rows.inputFiles()) > 1:
        found = (found.where("start = 0").withColumn("row", F.monotonically_increasing_id())
                 .groupBy("file").agg(F.min_by(F.struct("first_cell", "whole_row"), "row").alias("header"))
                 .select("header.*", "file"))
    else:
        found = found.limit(1)
    quoting = {"quoting": csv.QUOTE_NONE} if quote is None else {"quotechar": quote}
    return {r.file: [r.first_cell or ""] if r.whole_row is None else
            next(csv.reader(io.StringIO(r.whole_row.rstrip("\r\n"), newline=""), delimiter=sep, **quoting))
            for r in found.collect()}


def read_delimited(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False,
                   quote: str | None = '"', ignore_case: bool = False, line_sep: str | None = None) -> DataFrame:
    """Headed CSV or TSV as untyped strings named by the header, exactly as written there.

    Every file is read by its own header: a cell belongs to the column that this header
    names, wherever it stands, and columns that a file lacks are NULL.  Columns keep the order of the
    first file (by path), then that of later ones.  With ``ignore_case`` names that differ in case
    only are one column, spelled as in the first file; otherwise they are two.  The n-th of
    several equal names in one header matches the n-th in others.

    Every cell stays text (``\\N`` and 'null' included); absent and empty cells are NULL,
    a quoted empty cell ("") is the empty string, cells beyond the header are ignored.
    ``quote=None`` makes quotes ordinary characters (as in the catalog's TSV dumps).
    ``line_sep`` keeps other line breaks inside quotes as they are.
    """
    reader = (spark.read.option("sep", sep)
              .option("quote", quote if quote is not None else "")
              .option("escape", quote if quote is not None else "\\")
              .option("multiLine", str(multiline).lower()).option("nullValue", "\u0000")
              .option("emptyValue", ""))
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    headers = _file_headers(reader, path, sep, quote)
    names: dict[tuple[str, int], str] = {}
    files: dict[tuple, list[str]] = {}
    for file in sorted(headers):
        seen = Counter()
        keys = []
        for name in headers[file]:
            key = name.lower() if ignore_case else name
            seen[key] += 1
            keys.append((key, seen[key]))
            names.setdefault(keys[-1], name)
        files.setdefault(tuple(keys), []).append(file)
    width = max(map(len, files), default=0)
    rows = (reader.option("header", "true").option("enforceSchema", "true")
            .schema(StructType([StructField(f"cell_{i}", S) for i in range(width)])).csv(path))
    folders = [F.col(f"`{c}`").alias(c, metadata={FROM_FOLDER: True}) for c in rows.columns[width:]]
    most = max(files, key=lambda keys: len(files[keys]), default=())
    others = [file for keys in files if keys != most for file in files[keys]]
    path_of = F.col("_metadata.file_path")
    parts = []
    for keys, own in files.items():
        # Spark opens only the files that pass; those with the usual header need no list.
        part = rows if not others else rows.where(~path_of.isin(others) if keys == most else path_of.isin(own))
        places = {key: F.col(f"cell_{i}") for i, key in enumerate(keys)}
        parts.append(part.select(*[places.get(key, F.lit(None).cast("string")) for key in names], *folders))
    return reduce(DataFrame.union, parts or [rows]).toDF(*names.values(), *rows.columns[width:])


def combine_deliveries(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Headed files as one typed table, whatever the order, number and case of their columns.

    Returns the columns of ``schema`` and those of the folders' names.  Cells that are empty
    or don't fit their column's type are NULL, as are columns that a file lacks; other columns
    are left out.  ``options`` are those of ``read_delimited``.
    """
    cells = read_delimited(spark, path, ignore_case=True, **options)
    known = [c.lower() for c in cells.columns]
    plain = cells.toDF(*[f"cell_{i}" for i in range(len(known))])
    folders = [i for i, f in enumerate(cells.schema) if f.metadata.get(FROM_FOLDER)]

    def typed(field: StructField) -> Column:
        if field.name.lower() not in known:
            return F.lit(None).cast(field.dataType).alias(field.name)
        cell = F.col(f"cell_{known.index(field.name.lower())}")
        return F.nullif(cell, F.lit("")).try_cast(field.dataType).alias(field.name)

    return plain.select(*[F.col(f"cell_{i}").alias(cells.columns[i]) for i in folders], *map(typed, schema))
