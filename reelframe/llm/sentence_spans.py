"""Remove passages that repeat across the corpus, by sliding spans of consecutive sentences.

1. Texts are cut into sentences; where none starts for a while, at the word with the lowest hash
   nearby.  Cuts depend on the words around them only, so a passage is cut alike in every text.
2. From each cut, the shortest run of consecutive sentences with ``SPAN_WORDS`` words is a span.
   Spans are joined over the whole corpus, and each learns where it occurs first.
3. Around its repeated spans a text is compared with those first places word by word, so a
   match is extended into the sentences that the passage cuts, and nothing goes on a hash alone.
   Matches of ``min_words`` or more are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from reelframe.session import discard, materialize

MIN_WORDS = 40
# Any 40 words hold a whole span: cuts are at most NEAR words apart, and 3 * NEAR + SPAN_WORDS <= 42.
NEAR = 8
SPAN_WORDS = 16
BLOCK_WORDS = 128
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
WORD = re.compile(r"\S+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def sentence_starts(text: str) -> list[int]:
    """Where sentences start; the white space after a sentence belongs to it."""
    starts = [0, *(m.end() for m in SENTENCE_END.finditer(text))]
    return starts if starts[-1] < len(text) or len(starts) == 1 else starts[:-1]


def spans_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each span of a text."""
    words = text.split()
    n = len(words)
    if n < SPAN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    order = each | np.uint64(1)
    order[1:][[w[-1] in ".!?" for w in words[:-1]]] = 0  # the start of a sentence comes before any other word
    lowest = np.lib.stride_tricks.sliding_window_view(order, NEAR).argmin(axis=1)
    cuts = np.unique(np.arange(len(lowest)) + lowest)
    ends = np.append(cuts, n)[np.searchsorted(cuts, cuts + SPAN_WORDS)]
    whole = ends - cuts >= SPAN_WORDS
    cuts, ends = cuts[whole], ends[whole]
    # Prefix sums of hash * BASE^i; dividing by BASE^first makes a span's hash free of its place.
    powers = np.cumprod(np.full(n, BASE), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(n, np.uint64(pow(int(BASE), -1, 1 << 64))), dtype=np.uint64)
    return (sums[ends] - sums[cuts]) * back[cuts], cuts


class Words(dict):
    """Words as numbers, so that texts are compared as arrays."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def __call__(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, text.split()), np.int64)


def equal_runs(own: np.ndarray, first: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Where two arrays of one length agree in at least ``min_words`` places on end."""
    same = np.concatenate([[False], own == first, [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= min_words]


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut passages of ``min_words`` (at least 40) or more words that repeat out of ``docs`` (``doc_id, text``;
    other columns are ignored).

    Returns the documents that lose something: ``doc_id, text`` (what stays),
    ``n_sentences, n_removed`` (sentences that lose words) and ``first_doc_ids``, the documents
    that keep the passages.  The first occurrence is the one with the smallest ``doc_id`` (null
    first), then place.

    Null and empty texts have no words.  Rows equal in id and text are one document
    delivered twice.  Passages within one document count as well; one that overlaps its own first
    occurrence loses only what lies behind that.
    """
    source = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(t.as_py() or "") for t in batch.column("text")]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(h) for h, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("row_key").take(rows),
                 pa.array(np.concatenate([h for h, _ in found]).view(np.int64)),
                 pa.array(np.concatenate([f for _, f in found]), pa.int32())],
                ["doc_id", "row_key", "hash", "first"])

    spans = materialize(source.select("doc_id", "row_key", "text").mapInArrow(
        mark, f"doc_id {kind}, row_key long, hash long, first int"), "spans")
    again = materialize(spans.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    again = materialize(spans.join(again, "hash"), "repeated-spans")
    place = F.struct("doc_id", "row_key", "first")
    origins = again.groupBy("hash").agg(F.min(place).alias("origin"))
    # Spans that stand equally far behind their first places are one stretch of text; what a passage
    # has beyond its outermost spans is shorter than ``min_words``.
    beyond = SPAN_WORDS + NEAR + min_words
    stretches = materialize(
        again.join(origins, "hash").where(place != F.col("origin"))
        .groupBy("row_key", F.col("origin.row_key").alias("origin_key"), F.col("origin.doc_id").alias("origin_id"),
                 (F.col("first") - F.col("origin.first")).alias("shift"))
        .agg(F.greatest(F.lit(0), F.min("origin.first") - min_words).alias("low"),
             (F.max("origin.first") + beyond).alias("high")), "stretches")
    discard(spans, again)
    wanted = stretches.select("row_key", "origin_key", F.explode(F.sequence(
        F.floor(F.col("low") / BLOCK_WORDS), F.floor(F.col("high") / BLOCK_WORDS))).alias("block")).distinct()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, numbers in zip(*map(batch.column, ("row_key", "text", "blocks"))):
                words = text.as_py().split()
                found = [(n, words[n * BLOCK_WORDS:(n + 1) * BLOCK_WORDS]) for n in numbers.as_py()]
                found = [(n, " ".join(part)) for n, part in found if part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(found), pa.int64()), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([part for _, part in found], pa.string())], ["origin_key", "block", "words"])

    # Each block of words is cut out once, however many texts want it.
    needed = wanted.groupBy(F.col("origin_key").alias("row_key")).agg(F.collect_set("block").alias("blocks"))
    first_words = source.join(needed, "row_key").select("row_key", "text", "blocks").mapInArrow(
        blocks, "origin_key long, block long, words string")
    told = (wanted.join(first_words, ["origin_key", "block"]).groupBy("row_key")
            .agg(F.collect_list(F.struct("origin_key", "block", "words")).alias("others"))
            .join(stretches.groupBy("row_key").agg(F.collect_list(F.struct(
                "origin_key", "origin_id", "shift", "low", "high")).alias("stretches")), "row_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, totals, removed, firsts = [], [], [], [], []
            columns = [batch.column(c) for c in ("row_key", "text", "others", "stretches")]
            for row, (key, text, others, found) in enumerate(zip(*columns)):
                key, text, numbers, blocks = key.as_py(), text.as_py(), Words(), {}
                words = numbers(text)
                for o in others.as_py():
                    blocks[o["origin_key"], o["block"]] = numbers(o["words"])
                gone, kept_by = np.zeros(len(words), bool), set()
                for s in found.as_py():
                    block, shift = s["low"] // BLOCK_WORDS, s["shift"]
                    first = np.concatenate([blocks.get((s["origin_key"], b), words[:0])
                                            for b in range(block, s["high"] // BLOCK_WORDS + 1)])
                    start = max(block * BLOCK_WORDS + shift, 0)
                    first = first[start - shift - block * BLOCK_WORDS:][:len(words) - start]
                    for begin, end in equal_runs(words[start:start + len(first)], first, min_words):
                        begin, end = begin + start, end + start
                        if s["origin_key"] == key:
                            begin = max(begin, begin - shift + min_words)
                        gone[begin:end] = True
                        kept_by.add(s["origin_id"])
                if not gone.any():
                    continue
                at = np.array([m.start() for m in WORD.finditer(text)])
                # The white space after a word belongs to it.
                texts.append(text[:at[0]] + "".join(
                    text[a:b] for a, b, g in zip(at, [*at[1:], len(text)], gone) if not g))
                starts = sentence_starts(text)
                rows.append(row)
                totals.append(len(starts))
                removed.append(len(np.unique(np.searchsorted(starts, at[gone], side="right"))))
                firsts.append(list(kept_by))
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(texts, pa.string()), pa.array(totals, pa.int32()),
                 pa.array(removed, pa.int32()), pa.array(firsts, pa.list_(ids.type))],
                ["doc_id", "text", "n_sentences", "n_removed", "first_doc_ids"])

    return (source.join(told, "row_key").select("doc_id", "row_key", "text", "others", "stretches")
            .mapInArrow(cut, f"doc_id {kind}, text string, n_sentences int, n_removed int, "
                             f"first_doc_ids array<{kind}>"))
