"""Profiles of deliveries, kept so that no record has to be parsed again.

A store is a folder of Parquet tables, one per delivery, partitioned by month of arrival (or
by any other text).  They hold the node table of the delivery, summed up: one row per field
and kind of value, however many records came.  Every profile, the schema included, is computed
from these rows as it would be from the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.json_lines import NODE_SCHEMA, field_evidence

FIELD = ["keys", "path", "parent", "key", "depth", "kind", "type", "filled", "elements", "record_id"]


def summed(nodes: DataFrame, *by: str) -> DataFrame:
    """A node table with one row per field and kind of value (and value of ``by``)."""
    return nodes.groupBy(*by, *FIELD).agg(F.min("first").alias("first"), F.sum("n").alias("n"),
                                          F.sum("records").alias("records"))


@dataclass
class ProfileStore:
    """The stored profiles below ``path``, a folder on shared storage, apart by the column ``by``."""

    spark: SparkSession
    path: str
    by: str = "month"

    def add(self, delivery: str, records: DataFrame) -> None:
        """Profile ``records`` (``record_id, line`` and the column ``by``) in one pass.

        A delivery is stored once: adding its name again is an error, and a run that fails
        leaves nothing that counts.
        """
        rows = records.withColumn(self.by, F.col(self.by).cast("string"))
        (summed(field_evidence(rows, self.by), self.by)
         .write.partitionBy(self.by).parquet(f"{self.path}/delivery={delivery}"))

    def evidence(self) -> DataFrame:
        """All stored rows, those of whole lines (depth 0) included, with ``delivery`` and ``by`` (text).
        Filters on these two columns pick the folders to read."""
        return self.spark.read.schema(f"{NODE_SCHEMA}, delivery string, {self.by} string").parquet(self.path)

    def nodes(self) -> DataFrame:
        """The stored node table, ready for the functions of ``feed_profile`` and ``json_schema``."""
        return self.evidence().where("depth > 0")
