"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it as
Parquet under the checkpoint folder and reads it back as the next stage's documents.
All stages but the last return the columns they were given, whatever their names.

A stage first settles which rows stay, as a table of row keys (id and text together, see
``row_keys``), then passes these rows on.  What it wrote on the way to that table is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelframe.llm import decontamination, jaccard_join, language_crf, mixing, token_codes
from reelframe.llm.row_keys import join_rows, keyed, without_rows
from reelframe.session import conclude, materialize, scratch_path, small_batches

# The workers that encode keep their words while later jobs run, so they remember fewer than by default.
KNOWN_WORDS = 250_000


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    The model learns from the documents' own ``lang`` labels.
    """
    def rejected() -> DataFrame:
        found = language_crf.identify_languages(keyed(docs), docs)
        return found.where(F.col("lang_pred") == language_crf.UNKNOWN).select("doc_id").distinct()

    return without_rows(docs, conclude(spark, "no-language", rejected))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    def decided() -> DataFrame:
        groups = jaccard_join.near_duplicate_groups(keyed(docs))
        return (groups.groupBy("doc_id").agg(F.first("component_id").alias("stays"), F.count("*").alias("rows"))
                .where("doc_id != stays or rows > 1"))

    decisions = conclude(spark, "near-duplicates", decided)
    kept = without_rows(docs, decisions)
    repeated = decisions.where("doc_id = stays")
    if repeated.isEmpty():
        return kept
    # Rows delivered several times share their key; one of them stays.
    again = join_rows(docs, repeated.select("doc_id"), "inner")
    return kept.union(again.dropDuplicates(["doc_id"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    copies = conclude(spark, "mix", lambda: mixing.mix_sources(keyed(docs, "source"))
                      .groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0"))
    return (join_rows(docs, copies, "inner")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token store and return where each document lies in it."""
    path = scratch_path(spark, "tokens")
    with small_batches(spark):
        token_codes.write_tokens(docs, token_codes.default_tokenizer("word_bpe_49k.json"), path, end_id=2,
                                 known_words=KNOWN_WORDS)
    return token_codes.read_documents(spark, path)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
