"""Token ids in a directly addressable binary form.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the first chunk of
every id, level 1 the second chunk of those ids that need one, and so on.  A
bitmap beside each level marks the ids that go on, and a directory of running
counts turns a position in the bitmap into a position in the next level.  So any
token can be read on its own: one byte and one bit per level, no block to decode.

Segment layout (little endian): ``DAC1``, number of levels (uint32), then for each
level its number of chunks (uint64), the chunks, the bitmap (lowest bit first,
one byte for each started eight chunks) and the directory (uint32 per started 512 chunks: marks before
them).

A store is a Parquet folder of segments, so that any storage Spark can write to
holds it and a lost task is simply written again.  Each row has whole documents in
order: ``part, seq, first, doc_ids, doc_tokens, codes``; ``first`` counts the tokens
of the part before the segment.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

MAGIC = b"DAC1"
BLOCK = 512
SEGMENT_TOKENS = 1 << 16
KNOWN_WORDS = 1_000_000
CLOSING_MARKS = ".,;:!?"
SEGMENTS = ("part long, seq long, first long, doc_ids array<{id}>, doc_tokens array<long>, "
            "codes binary")


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as one segment."""
    levels = []
    rest = ids.astype("<u4")
    while True:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else more
        before = np.cumsum(counts, dtype="<u4") - counts
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes()
                      + marks.tobytes() + before.astype("<u4").tobytes())
        if not more.any():
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Codes:
    """Reads tokens of one segment in place."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        (n_levels,), at = struct.unpack_from("<I", data, 4), 8
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<Q", data, at)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            marks = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n)
            before = np.frombuffer(data, "<u4", -(-n // BLOCK), at + 8 + n + len(marks))
            at += 8 + n + len(marks) + 4 * len(before)
            self.levels.append((chunks, marks, before))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(level, i: int) -> int:
        """Marked chunks before position ``i``."""
        chunks, marks, before = level
        if i >= len(chunks):
            i = len(chunks)
            if not i:
                return 0
        block = min(i // BLOCK, len(before) - 1)
        bits = np.unpackbits(marks[block * BLOCK // 8:-(-i // 8)], bitorder="little")
        return int(before[block]) + int(bits[:i - block * BLOCK].sum())

    def __getitem__(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, level in enumerate(self.levels):
            value |= int(level[0][i]) << 8 * depth
            if not level[1][i // 8] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The tokens ``start .. stop - 1`` as unsigned 32-bit integers."""
        out = np.zeros(max(0, stop - start), "<u4")
        where = slice(None)
        for depth, level in enumerate(self.levels):
            if start >= stop:
                break
            out[where] |= level[0][start:stop].astype("<u4") << 8 * depth
            bits = np.unpackbits(level[1][start // 8:-(-stop // 8)], bitorder="little")
            going = np.flatnonzero(bits[start % 8:start % 8 + stop - start])
            where = going if depth == 0 else where[going]
            start = self._rank(level, start)
            stop = start + len(going)
        return out


class WordIds(dict):
    """Token ids of single words, each encoded when first asked for and then remembered, ``most`` at a time.

    If the tokenizer ignores case or cuts words from the marks behind them, words that
    differ in these only are encoded once.
    """

    def __init__(self, model, most: int = KNOWN_WORDS) -> None:
        self.encode, self.most = model.encode, most
        special = [t.content for t in model.get_added_tokens_decoder().values()]
        cut = model.pre_tokenizer.pre_tokenize_str if model.pre_tokenizer else lambda _: []
        self.marks = "".join(m for m in CLOSING_MARKS if m not in "".join(special)
                             and [at for _, at in cut("a" + m)] == [(0, 1), (1, 2)])
        fold = model.normalizer.normalize_str if model.normalizer else str
        self.folds = fold(ascii_uppercase) == ascii_lowercase and not any(map(str.isalpha, special))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        stem = word.rstrip(self.marks)
        tail = word[len(stem):]
        if tail and stem[-1:].isascii() and stem[-1:].isalpha():
            ids = self[stem] + self[tail]
        elif self.folds and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            found = self.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    If the tokenizer drops white space, no token spans it: then a text's ids are
    those of its words one after another, and words are looked up in ``WordIds``.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS) -> None:
        # Spark's tasks keep all cores busy; the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        a, b, *rest = self._encode(["a", "b", " a", "a ", "a b", "a  b", "\na\n\nb\t"])
        self.by_word = rest == [a, a, a + b, a + b, a + b]
        self.known = WordIds(self.model, known_words)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        return [b"".join(map(self.known.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))
                for text in texts]


@lru_cache(maxsize=1)
def encoder(path: str, known_words: int = KNOWN_WORDS) -> Encoder:
    """One encoder for all tasks of a worker process, with the words it knows."""
    return Encoder(path, known_words)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None,
                 segment_tokens: int = SEGMENT_TOKENS, known_words: int = KNOWN_WORDS) -> None:
    """Write the token ids of ``docs`` (``doc_id, text``) to ``path`` in ascending ``doc_id``.

    Null texts are empty; each document ends with ``end_id`` if one is given.  Rows with
    one ``doc_id`` follow each other in an order that depends on their texts only; a null
    id comes first.  ``tokenizer`` is a tokenizers file found at this path on every machine.
    Each Python worker remembers the ids of up to ``known_words`` words, about 200 bytes each;
    fewer take less memory and more time.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [f.split(" ")[0] for f in SEGMENTS.split(", ")]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, known_words)
        part, seq, first, filled = TaskContext.get().partitionId(), 0, 0, 0
        ids, sizes, held = [], [], []

        def segment() -> pa.RecordBatch:
            codes = pack(np.frombuffer(b"".join(held), "<u4"))
            row = [part, seq, first, ids, sizes, codes]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types)], names)

        types = None
        for batch in batches:
            types = types or [pa.int64(), pa.int64(), pa.int64(), pa.list_(batch.schema.field(0).type),
                              pa.list_(pa.int64()), pa.binary()]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = encode([text.as_py() or ""])[0] + end
                ids.append(doc_id.as_py())
                sizes.append(len(data) // 4)
                held.append(data)
                filled += sizes[-1]
                if filled >= segment_tokens:
                    yield segment()
                    seq, first, filled = seq + 1, first + filled, 0
                    ids, sizes, held = [], [], []
        if ids:
            yield segment()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select("doc_id", "text").mapInArrow(segments, SEGMENTS.format(id=kind))
     .write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of all tokens before each."""
    stored = spark.read.parquet(path)
    # One row per part (a task that wrote), so the window over all of them stays small.
    ends = stored.groupBy("part").agg(F.max(F.col("first") + F.aggregate(
        "doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    before = ends.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
                         .alias("before"))
    # Sent to every task rather than shuffled with the codes: it has a row per task that wrote them.
    return stored.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document, from its ids as read."""
    stored = read_segments(spark, path).select("doc_ids", "doc_tokens", "codes", "start")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, codes, start in zip(*batch.columns):
                sizes = np.array(sizes.as_py(), np.int64)
                at = np.cumsum(sizes) - sizes
                reader = Codes(codes.as_py())
                sums = [zlib.crc32(reader.slice(a, a + n)) for a, n in zip(at.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(at + start.as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return stored.mapInArrow(rows, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
