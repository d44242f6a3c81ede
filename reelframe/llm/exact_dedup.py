"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct
text.  A batch is reduced to one row per digest, anti-joined with the index
(the index side is neither shuffled nor, while each bucket is one file, sorted)
and what is new is appended, so later batches are compared with all earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelframe.session import materialize, scratch_path


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text without ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, length in code points and digest of each document."""
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"),
                       text_digest(F.col("text")).alias("digest"))


class DigestIndex:
    """A folder of known digests: ``digest, keep_id, copies``.

    ``path`` is a folder on shared storage; an existing one is reopened with the
    number of ``buckets`` it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 200) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, copies BIGINT)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest)
                      INTO {int(buckets)} BUCKETS LOCATION '{path}'""")

    def add(self, prints: DataFrame) -> None:
        """Append the digests of a batch (``fingerprints``) that the index lacks.

        Of equal texts in the batch the one with the most code points stays, then
        the smallest ``doc_id`` (a null id only if there is no other).
        """
        order = F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id")
        batch = prints.groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("copies"))
        known = self.spark.table(self.table).select("digest")
        (batch.join(known.hint("merge"), "digest", "left_anti")
         .select("digest", F.col("best.doc_id").alias("keep_id"), "copies")
         .repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """All known digests, read as plain files so that joins with skewed batches can be split."""
        return self.spark.read.schema("digest BINARY, keep_id BIGINT, copies BIGINT").parquet(self.path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None, buckets: int | None = None) -> DataFrame:
    """For every document the one that stays for its text, after adding ``docs`` to an index.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  ``group_size`` counts the
    rows of the batch that brought the text.  Without ``index_path`` a new index is
    made under the checkpoint folder.  Rows equal in both id and text are one document
    that was delivered twice: they share ``kept``.
    """
    spark = docs.sparkSession
    index = DigestIndex(spark, index_path or scratch_path(spark, "digest-index"),
                        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    prints = materialize(fingerprints(docs), "digests")
    index.add(prints)
    return (prints.join(index.rows(), "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
