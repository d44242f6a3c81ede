"""Corpus statistics too large to send to every task.

Documents are kept in *blocks* of some million words.  A block asks for exactly the
statistics it needs: it sends each distinct key once, with what it adds to it, to
the *bucket* that owns that range of keys; the bucket sums over all blocks and sends
totals back in the order of the keys.  So a frequent key costs one entry a block
however often it occurs, and no table of all keys is ever in one place.

``block_words`` sets the memory of a task, about 100 bytes a word.  Every block writes to every
bucket, so very large corpora want blocks as large as executors can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from reelframe.session import materialize

BLOCK_WORDS = 600_000
BLOCKS_PER_BUCKET = 2
HASH_BITS = np.uint64(0xFFFFFFFFFFFFFF00)  # the low byte stays 0 and takes no room
CODEC = pa.Codec("zstd", 3)


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array, bytes of equal weight together."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + CODEC.compress(raw, asbytes=True)


def unsqueeze(data: bytes, dtype) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = CODEC.decompress(data[8:], decompressed_size=n * size, asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(size, n).T.copy().view(dtype).ravel()


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Compress sorted unsigned keys by their differences."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint64), dtype=np.uint64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where one of each stands, and which of them each value is."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    which = np.empty(len(values), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], order[new], which


class _Codes(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


class Block:
    """Documents as word codes: ``ids``, ``sizes`` (words of each), ``codes`` (all words), and the
    56-bit hash of each code's word.  Words are runs without ASCII white space, A-Z lower-cased."""

    COLUMNS = "ids array<{id}>, sizes binary, codes binary, words binary"

    def __init__(self, row: dict) -> None:
        self.ids = row["ids"]
        self.sizes = unsqueeze(row["sizes"], np.int64)
        self.codes = unsqueeze(row["codes"], np.uint32)
        self.words = unsqueeze(row["words"], np.uint64)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of every word in place."""
        return self.words[self.codes]


def word_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Write ``docs`` (``doc_id, text``) as blocks ``block, ids, sizes, codes, words``.

    Null and empty texts are documents without words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, codes, seen = TaskContext.get().partitionId() << 32, [], [], _Codes()

        def block(id_type) -> pa.RecordBatch:
            words = np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen)) & HASH_BITS
            row = [number, ids, squeeze(np.array([len(c) for c in codes], np.int64)),
                   squeeze(np.concatenate(codes)), squeeze(words)]
            types = [pa.int64(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              ["block", "ids", "sizes", "codes", "words"])

        held = 0
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = (text.as_py() or b"").lower().split()
                ids.append(doc_id.as_py())
                codes.append(np.fromiter(map(seen.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= block_words:
                    yield block(id_type)
                    number, ids, codes, seen, held = number + 1, [], [], _Codes(), 0
        if ids:
            yield block(id_type)

    schema = "block long, " + Block.COLUMNS.format(id=kind)
    return materialize(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                       .mapInArrow(build, schema), "blocks")


def bucket_count(blocks: DataFrame, keys: int | None = None) -> int:
    """Buckets that hold the keys of a few blocks each, or ``keys`` keys in all if that is known."""
    return max(1, (blocks.count() if keys is None else -(-keys // BLOCK_WORDS)) // BLOCKS_PER_BUCKET)


ASKED = "block long, topic int, bucket int, keys binary, adds binary"
ASKED_ARROW = pa.schema([("block", pa.int64()), ("topic", pa.int32()), ("bucket", pa.int32()),
                         ("keys", pa.binary()), ("adds", pa.binary())])


def ask(block: int, topic: int, buckets: int, keys: np.ndarray, adds: np.ndarray) -> pa.Table:
    """Rows ``ASKED`` with a block's sorted distinct ``keys`` and what it adds to each."""
    # Equal ranges of the key space; keys are hashes, so buckets get equal shares.
    lowest = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    cuts = np.searchsorted(keys, lowest).tolist() + [len(keys)]
    adds = adds.astype(_dtype(topic))
    return pa.Table.from_pylist(
        [{"block": block, "topic": topic, "bucket": i, "keys": squeeze_keys(keys[a:b]),
          "adds": squeeze(adds[a:b])} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
        ASKED_ARROW)


def spare_bits(keys: int) -> np.uint64:
    """Low bits of a 64-bit hash that are not needed to tell about ``keys`` keys apart."""
    return np.uint64(max(0, 64 - 8 - max(1, keys).bit_length()))


def _dtype(topic: int):
    """Topics below 0 sum amounts, all others count."""
    return np.float32 if topic < 0 else np.uint32


def totals(asked: DataFrame, least: float = 0.0) -> DataFrame:
    """Answer rows ``ASKED``: for every block rows ``block, topic, bucket, sums``.

    ``sums`` are the totals of all blocks for each key that the block asked for.  Counts are
    doubled, and the lowest bit is set for one of the blocks that add to the key: it accounts
    for the key in sums over distinct keys.  Of amounts only this is told: 1 if above ``least``, else 0.
    """
    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        dtype = _dtype(table["topic"][0].as_py())
        keys = [unsqueeze_keys(k.as_py()) for k in table["keys"]]
        place = distinct(np.concatenate(keys))[2]
        every = np.concatenate([unsqueeze(a.as_py(), dtype) for a in table["adds"]])
        found = np.bincount(place, every)[place].astype(dtype)
        if dtype == np.uint32:
            adding = np.flatnonzero(every)
            one = np.zeros(place.max(initial=-1) + 1, np.int64)
            one[place[adding]] = adding
            found *= 2
            found[one[place[adding]]] |= 1
        else:
            found = (found > least).astype(np.uint8)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"block": table["block"], "topic": table["topic"], "bucket": table["bucket"],
                         "sums": pa.array([squeeze(s) for s in np.split(found, ends)], pa.binary())})

    return asked.groupBy("topic", "bucket").applyInArrow(
        answer, "block long, topic int, bucket int, sums binary")


def told(answers: pa.Table, topic: int) -> np.ndarray:
    """The totals of one topic in the order of the keys that the block asked for."""
    dtype = np.uint8 if topic < 0 else np.uint32
    rows = sorted((b, s) for t, b, s in zip(*(answers[c].to_pylist() for c in ("topic", "bucket", "sums")))
                  if t == topic)
    return np.concatenate([np.zeros(0, dtype), *(unsqueeze(s, dtype) for _, s in rows)])


def each_block(blocks: DataFrame, use: Callable[[int, Block], pa.Table], schema: str) -> DataFrame:
    """Run ``use(number, block)`` for every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield from use(row["block"], Block(row)).to_batches()

    return blocks.mapInArrow(run, schema)


def with_answers(blocks: DataFrame, answers: DataFrame,
                 use: Callable[[int, Block, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``use(number, block, answers)`` for every block together with its answers."""
    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        return use(row["block"], Block(row), right)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)
