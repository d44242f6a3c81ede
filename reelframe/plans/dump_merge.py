"""Merging the daily title dumps into the title catalog.

The merge rule is "last line wins": valid lines count in order of dump day, file name
and line number, each replacing the whole row of its tconst or inserting it.  Every
catalog row keeps the place of the line it came from, so files can be merged in any
order, late ones included, and the result is the same.  The merge is one aggregation
that combines map-side: a tconst that fills a large share of the dumps costs one partial
row per task, and there is no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.session import materialize
from reelframe.sources import dumps as D
from reelframe.streaming.tables import VersionedTable

PAYLOAD = D.TITLE_COLUMNS[1:]
PLACE = ["dump_day", "file_name", "line_no"]


def placed_titles(basics: DataFrame) -> DataFrame:
    """Catalog rows without a place: every dump line ranks above them."""
    return basics.select("tconst", F.lit(None).cast("date").alias("dump_day"),
                         F.lit(None).cast("string").alias("file_name"),
                         F.lit(None).cast("int").alias("line_no"), *PAYLOAD)


def last_line_wins(rows: DataFrame) -> DataFrame:
    """One row per tconst of ``rows`` (tconst, place, other columns): the one placed last."""
    place = F.struct(F.col("file_name").isNotNull().alias("from_dump"), *PLACE)
    return (rows.groupBy("tconst").agg(F.max_by(F.struct(*PLACE, *PAYLOAD), place).alias("last"))
            .select("tconst", "last.*"))


def as_catalog(placed: DataFrame) -> DataFrame:
    """Merged rows as the title catalog with ``last_dump_day``."""
    return placed.select("tconst", *PAYLOAD, F.col("dump_day").alias("last_dump_day"))


def upsert_title_dumps(basics: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """The title catalog after merging every valid dump line into it."""
    return as_catalog(last_line_wins(
        placed_titles(basics).unionByName(D.valid_title_rows(dump_lines))))


def dump_change_log(basics: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Per dump day and tconst: 'insert', 'update' or 'unchanged'.

    The last valid line of a tconst within a day stands for that day and is
    compared with the state after all earlier days: the previous day's
    winning line, else the catalog row.  The window per tconst holds at most
    one row per dump day.
    """
    valid = D.valid_title_rows(dump_lines)
    per_day = valid.groupBy("tconst", "dump_day").agg(
        F.max_by(F.struct(*PAYLOAD), F.struct("file_name", "line_no")).alias("now"))
    w = Window.partitionBy("tconst").orderBy("dump_day")
    with_prev = per_day.withColumn("prev", F.lag("now").over(w))
    base = basics.select("tconst", F.struct(*PAYLOAD).alias("base"))
    joined = with_prev.join(base, "tconst", "left")
    before = F.coalesce(F.col("prev"), F.col("base"))
    same = F.lit(True)
    for c in PAYLOAD:
        same = same & F.col(f"now.{c}").eqNullSafe(before[c])
    change = (F.when(before.isNull(), F.lit("insert"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("update")))
    return joined.select("dump_day", "tconst", change.alias("change"))


def title_history(basics: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Every version of each title with the days between which it held.

    The last valid line of a day is the title's state for that day; ``basics`` is the
    state before the first.  A version begins where the state differs from the one
    before: ``valid_from`` is NULL for the catalog's own, ``valid_to`` for the current.
    The windows hold at most one row per dump day.
    """
    rows = placed_titles(basics).unionByName(D.valid_title_rows(dump_lines))
    from_dump = F.col("file_name").isNotNull().alias("from_dump")
    states = rows.groupBy("tconst", from_dump, "dump_day").agg(
        F.max_by(F.struct(*PAYLOAD), F.struct("file_name", "line_no")).alias("state"))
    days = Window.partitionBy("tconst").orderBy("from_dump", "dump_day")
    return (states.withColumn("before", F.lag("state").over(days))
            .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("dump_day").over(days))
            .select("tconst", "state.*", F.col("dump_day").alias("valid_from"), "valid_to"))


def titles_on(history: DataFrame, day: date | None) -> DataFrame:
    """The catalog as ``title_history`` has it at the end of a day (None: before the first dump)."""
    if day is None:
        return history.where("valid_from is null")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day)))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


@dataclass
class DumpCatalogWriter:
    """Incremental, restartable merge of dump files into a catalog folder.

    Each run merges the files not applied yet and commits the merged catalog, the
    invalid lines of these files (``quarantine``) and their names (``files``) together.
    A run that stops early leaves nothing behind that counts, a file applied before
    changes nothing, and a late file takes its place among the lines already merged.
    """

    spark: SparkSession
    target: str

    def __post_init__(self) -> None:
        self.table = VersionedTable(self.spark, self.target)

    def current(self, base: DataFrame) -> DataFrame:
        """The catalog as of the last run (``base`` if none)."""
        placed = self.table.read()
        return as_catalog(placed_titles(base) if placed is None else placed)

    def quarantine(self) -> DataFrame | None:
        """Invalid lines of all applied files."""
        return self.table.read_all("quarantine")

    def apply(self, base: DataFrame, dump_lines: DataFrame) -> bool:
        """Merge every file of ``dump_lines`` not applied yet; False if there is none."""
        files = dump_lines.select("file_name").distinct()
        done = self.table.read_all("files")
        if done is not None:
            files = files.join(done, "file_name", "left_anti")
        files = materialize(files, "dump-files")
        if files.isEmpty():
            return False
        lines = dump_lines.join(files, "file_name", "left_semi")
        placed = self.table.read()
        merged = last_line_wins((placed_titles(base) if placed is None else placed)
                                .unionByName(D.valid_title_rows(lines)))
        latest = self.table.latest()
        self.table.write(merged, 0 if latest is None else latest + 1,
                         quarantine=D.quarantine_dump_lines(lines), files=files)
        return True
