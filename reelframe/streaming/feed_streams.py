"""Streaming jobs over the partner feed and the daily dumps.

Every job: ``run_*(stream, target, checkpoint, ...)`` starts a query over a
streaming DataFrame, processes what is available (``availableNow``) and
returns the result read back.  ``target`` is where the result lives and ``checkpoint``
where Spark keeps stream progress; both must be on shared storage.

A micro-batch appends its own rows, already reduced, as a Parquet folder under its batch id;
run again after a failure it finds them committed.  When all files that have landed are
read, the new folders are merged into the result table once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from reelframe.plans import dump_merge
from reelframe.plans import feed_profile as P
from reelframe.plans import masking as M
from reelframe.functions.typing import output_type
from reelframe.sources import dumps as D
from reelframe.sources.feed import parse_feed_timestamp, with_line_facts
from reelframe.sources.json_lines import classify_lines, field_nodes
from reelframe.streaming.tables import VersionedTable

FEED_SCHEMA = StructType([
    StructField("record_id", LongType(), False), StructField("partner", StringType(), False),
    StructField("received_at", TimestampType(), False), StructField("line", StringType(), False)])


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed rows from Parquet files landing in a folder, oldest files first."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _run_merged(stream: DataFrame, target: str, checkpoint: str, reduced: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append ``reduced`` rows of each batch, then merge the new ones into the table of results."""
    spark = stream.sparkSession
    batches, table = VersionedTable(spark, f"{target}/batches"), VersionedTable(spark, f"{target}/table")
    _run(stream, checkpoint, lambda batch, batch_id: batches.write(reduced(batch), batch_id))
    result = table.merge_new(batches, merge)
    return merge(reduced(spark.createDataFrame([], stream.schema))) if result is None else result


# --- latest record per title -------------------------------------------------------

def latest_candidates(batch: DataFrame, max_delay_seconds: int = 3 * 86_400) -> DataFrame:
    """Object lines with a string tconst and a parsable updated, not too late.

    A row that arrived more than ``max_delay_seconds`` after its updated
    time is ignored (compared as instants, whatever the session time zone).
    """
    facts = with_line_facts(batch.select("record_id", "received_at", "line"))
    updated = parse_feed_timestamp("updated_text")
    delay = F.unix_micros("received_at") - F.unix_micros("updated")
    return (facts.where((F.col("status") == "object") & F.col("tconst").isNotNull())
            .withColumn("updated", updated)
            .where(F.col("updated").isNotNull()
                   & (delay <= F.lit(max_delay_seconds * 1_000_000)))
            .select("tconst", "record_id", "updated", "received_at", "line"))


def latest_per_title(rows: DataFrame) -> DataFrame:
    """One row per tconst: latest updated, then later received_at, then higher record_id."""
    key = F.struct("updated", "received_at", "record_id")
    return (rows.groupBy("tconst")
            .agg(F.max_by(F.struct("record_id", "updated", "received_at", "line"), key).alias("w"))
            .select("tconst", "w.record_id", "w.updated", "w.received_at", "w.line"))


def run_latest_per_title(stream: DataFrame, target: str, checkpoint: str,
                         max_delay_seconds: int = 3 * 86_400) -> DataFrame:
    """Latest record per title as lines stream in, written as a table after each run."""
    def latest(batch: DataFrame) -> DataFrame:
        return latest_per_title(latest_candidates(batch, max_delay_seconds))

    found = _run_merged(stream, target, checkpoint, latest, latest_per_title)
    return found.select("tconst", "record_id", "updated", "line")


# --- first delivery of each distinct line ------------------------------------------

def first_deliveries(rows: DataFrame) -> DataFrame:
    """Per distinct line text: the delivery with the earliest received_at, then lowest id."""
    first = F.min(F.struct("received_at", "record_id", "line"))
    return (rows.groupBy(F.sha2("line", 256).alias("line_key")).agg(first.alias("f"))
            .select("f.record_id", "f.received_at", "f.line"))


def run_feed_dedup(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """First delivery of each distinct line."""
    return _run_merged(stream, target, checkpoint, first_deliveries, first_deliveries)


# --- arrivals per partner and hour ---------------------------------------------------

def arrivals_per_hour(feed: DataFrame) -> DataFrame:
    """Lines and object lines per partner per one-hour window of received_at."""
    lines = classify_lines(feed.select("partner", "received_at", "line"))
    return (lines.groupBy(F.window("received_at", "1 hour")["start"].alias("window_start"), "partner")
            .agg(F.count("*").alias("lines"), F.count_if(F.col("status") == "object").alias("objects")))


def run_arrivals_per_hour(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Arrivals per partner and hour as lines stream in.  Every row counts, however late."""
    def added(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "partner").agg(F.sum("lines").alias("lines"),
                                                             F.sum("objects").alias("objects"))

    return _run_merged(stream, target, checkpoint, arrivals_per_hour, added)


# --- field types as lines arrive --------------------------------------------------

def run_feed_types(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Per path, the OR of type and shape bits over every line so far.

    ORs are order-free, so conflicts are permanent.  Returns (path, type) for paths with a hard
    value, as the batch profile does.
    """
    def stats(batch: DataFrame) -> DataFrame:
        return P.path_stats(P.classify_nodes(field_nodes(batch)))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("path").agg(F.bit_or("type_mask").alias("type_mask"),
                                        F.bit_or("shape_mask").alias("shape_mask"),
                                        F.bool_or("hard").alias("hard"))

    found = _run_merged(stream, target, checkpoint, stats, merge)
    return (found.where(F.col("hard"))
            .select("path", output_type(P.field_type(F.col("type_mask"), F.col("shape_mask")))
                    .alias("type")))


# --- anonymizing as lines arrive ------------------------------------------------------

def run_anonymize(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Mask lines as they arrive, keeping one alias dictionary across batches.

    Keys are numbered in order of arrival: by received_at, then record_id, then position in the
    line.  New keys of a batch follow those their parent already has; aliases already
    given are never changed.  As long as files land in order of arrival, the result
    doesn't depend on how they are cut into batches.
    """
    spark = stream.sparkSession
    dictionary = VersionedTable(spark, f"{target}/aliases")
    output = VersionedTable(spark, f"{target}/records")

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = M.line_blocks(batch, arrival=[F.unix_micros("received_at"), F.col("record_id")])
        keys = M.block_keys(blocks)
        dictionary.write(M.key_aliases(keys, given=dictionary.read_all(before=batch_id)), batch_id)
        output.write(M.apply_aliases(blocks, keys, dictionary.read_all()), batch_id)

    _run(stream, checkpoint, handle)
    masked = output.read_all()
    return spark.createDataFrame([], "record_id long, line string") if masked is None else masked


# --- dump files merged as they arrive ----------------------------------------------

DUMP_SCHEMA = StructType([
    StructField("record_id", LongType(), False), StructField("file_name", StringType(), False),
    StructField("line_no", IntegerType(), False), StructField("line", StringType(), False)])


def dump_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Dump lines from Parquet files landing in a folder, oldest files first."""
    return (spark.readStream.schema(DUMP_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def run_dump_upsert(stream: DataFrame, base: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Merge dump lines into the catalog as they arrive; quarantine invalid lines.

    Each batch appends its valid lines with their places, and its invalid ones to the
    quarantine table.  Once all files that have landed are read, the catalog is ``base`` with
    the last line of each title.
    """
    spark = stream.sparkSession
    quarantine, batches, lines, catalog = (VersionedTable(spark, f"{target}/{name}")
                                           for name in ("quarantine", "batches", "lines", "catalog"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(D.quarantine_dump_lines(batch), batch_id)
        batches.write(dump_merge.last_line_wins(D.valid_title_rows(batch)), batch_id)

    _run(stream, checkpoint, handle)
    merged, rows = lines.merge_new(batches, dump_merge.last_line_wins), dump_merge.placed_titles(base)
    last = lines.latest()
    catalog.write(dump_merge.as_catalog(dump_merge.last_line_wins(
        rows if merged is None else rows.unionByName(merged))), -1 if last is None else last)
    return catalog.read()
