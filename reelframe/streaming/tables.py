"""Tables kept as committed Parquet versions, for jobs that may stop and start again.

``VersionedTable.write(df, version)`` writes a folder of its own and then a marker in
``_commits``; readers only see what a marker names.  A version is written once: the same
micro-batch run again after a failure finds it committed and leaves it alone, which makes
``foreachBatch`` sinks exactly-once.  Folders are plain Parquet that any reader opens.
Markers and listings go through Hadoop's FileSystem API, so the root may be on any
shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _names(self) -> dict[int, str]:
        """Folder name of each committed version, in order."""
        fs, commits = self._fs(f"{self.root}/_commits")
        if not fs.exists(commits):
            return {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(commits))
        return {int(name.split("-")[0]): name for name in names}

    def _path(self, name: str, beside: str | None) -> str:
        return f"{self.root}/{beside}/v={name}" if beside else f"{self.root}/v={name}"

    def committed(self) -> list[int]:
        return list(self._names())

    def latest(self) -> int | None:
        return max(self._names(), default=None)

    def path(self, version: int | None = None, beside: str | None = None) -> str:
        """Folder of a committed version (default: the latest)."""
        names = self._names()
        return self._path(names[max(names) if version is None else version], beside)

    def read(self, version: int | None = None) -> DataFrame | None:
        """A committed version (default: the latest), or None if there is none."""
        return self.spark.read.parquet(self.path(version)) if self._names() else None

    def read_all(self, beside: str | None = None, before: int | None = None,
                 after: int | None = None) -> DataFrame | None:
        """Every committed version (``before`` or ``after`` one) unioned, for append-style tables."""
        names = [n for v, n in self._names().items()
                 if (before is None or v < before) and (after is None or v > after)]
        return self.spark.read.parquet(*[self._path(n, beside) for n in names]) if names else None

    def write(self, df: DataFrame, version: int, **beside: DataFrame) -> None:
        """Commit ``df``, and the tables ``beside`` it by name, as one version."""
        if version in self._names():
            return
        name = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        for part, rows in beside.items():
            rows.write.parquet(self._path(name, part))
        df.write.parquet(self._path(name, None))
        fs, marker = self._fs(f"{self.root}/_commits/{name}")
        fs.create(marker, False).close()

    def merge_new(self, batches: VersionedTable, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Bring this table up to date with what micro-batches have written since its last version.

        ``merge`` maps the union of rows to the merged ones in the same schema; its rule must not
        depend on their order.  A run rewrites the result once, however many batches it took.
        """
        last, done = batches.latest(), self.latest()
        if last is not None and last != done:
            rows = batches.read_all(after=done)
            self.write(merge(rows if done is None else rows.unionByName(self.read())), last)
        return self.read()
