"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, folder)`` and works on every row and whole text of
its table.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelframe.llm import (chat, decontamination, exact_dedup, jaccard_join, language_crf, merkle_manifest,
                           mixing, secret_scan, sentence_spans, suffix_tree, token_codes, token_counts,
                           vector_codes)
from reelframe.session import materialize, scratch_path

CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids as an addressable store and read it back: position,
    length and CRC-32 of each document's ids."""
    path = scratch_path(spark, "tokens")
    token_codes.write_tokens(_table(spark, folder, "documents"),
                             token_codes.default_tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_codes.read_documents(spark, path)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a model's context."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"),
                                       token_codes.default_tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, from a new digest index."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each participant's point of view."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and its edits."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lose repeated passages, with what stays of their text."""
    return sentence_spans.remove_repeated_passages(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates on five-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, folder, "documents"))


def _fold(doc_id, folds: int) -> int:
    """A document's fold, by the CRC-32 of its id as text."""
    return crc32(str(doc_id).encode()) % folds


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a suffix tree that learns from six of seven folds."""
    scores = suffix_tree.score_texts(_table(spark, folder, "documents"), lambda i: _fold(i, 7) != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that learns from three of four folds."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    found = language_crf.identify_languages(docs, docs.where(fold != 2))
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the corpus's hash tree, and an audit of a damaged copy.

    The audit recomputes the root from each row as the copy has it.  In the copy ``n_chars`` is
    one too large in every document whose id has a CRC-32 that 7 divides.
    """
    def leaf(n_chars: Column) -> Column:
        return merkle_manifest.row_digest("doc_id", "source", "lang", n_chars, "text")

    n_chars = F.col("n_chars")
    damaged = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & n_chars.isNotNull()
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(damaged, leaf(n_chars + 1)).alias("damaged"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (merkle_manifest.build_manifest(leaves, "lang", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    merkle_manifest.fold(F.coalesce("damaged", "leaf"), "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook entries, with its error and that of its label."""
    units = vector_codes.whole_vectors(_table(spark, folder, "embeddings"))
    books = vector_codes.learn_codebooks(units)
    codes = materialize(vector_codes.encode_vectors(units, books), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, their digest, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
