"""Session settings the jobs rely on, and where they may write lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces small shuffle partitions at runtime, and its skew-join handling
# splits the partitions of hot keys (one person or series can hold a large share
# of all credits or episodes).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a session the caller owns."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so on a
    cluster the folder must be on storage every executor can reach; a
    cluster session must name it.  Only a single-machine session
    (``local`` master) that left it unset gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelframe-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used where one intermediate feeds several branches of a job: the work
    (often Python parsing) runs once, the lineage is cut, and every branch
    scans only the columns it needs.  Survives executor loss because the
    table lives on shared storage.
    """
    path = scratch_path(df.sparkSession, job)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.parquet(path)
    # With the schema given, no job has to look it up in the files.
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


# Where the tables lie that ``materialize`` returned.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``materialize`` returned and nothing reads any more; others are left alone."""
    for table in tables:
        if path := _written.pop(table, None):
            _remove(table.sparkSession, path)


# Tables that ``conclude`` removes once their job's result is written.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started meanwhile hand at most ``rows`` rows at a time to Python.

    For whole texts, of which Spark's usual batch takes tens of megabytes on both sides.
    """
    before = spark.conf.get(BATCH_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs started meanwhile remove their shuffle files as they end.

    Else the files stay until the driver happens to collect its garbage.  For chains of large
    steps that are each written once and then read from their table.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def conclude(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``materialize`` what ``build`` returns, then remove the tables it materialized on the way.

    For jobs with a small result and large steps, so that a chain of them needs the disk of
    one at a time.  Only folders made by this very call are removed.
    """
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        with small_batches(spark):
            result = build()
            path = scratch_path(spark, job)
            result.write.parquet(path)
    finally:
        _steps.reset(token)
        for step in steps:
            _remove(spark, step)
    if (outer := _steps.get()) is not None:
        outer.append(path)
    return spark.read.schema(result.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before per-row Python work, when needed.

    A large table arrives in many file splits and is left as it is; a table
    read as one or a few splits (one big row group, say) would run its
    Python step in a single task, so it is round-robin repartitioned to the
    cluster's default parallelism.  Streaming frames are left alone.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
