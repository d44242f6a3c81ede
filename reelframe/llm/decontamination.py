"""Find benchmark passages in a corpus, allowing for small edits.

A passage of ``m`` characters within ``k`` edits shares at least ``m + 1 - q - k * q``
character q-grams with its source, all on diagonals at most ``k`` apart.  So shared
q-grams are counted in overlapping bands of diagonals, bands that meet the bound are
kept, and a banded alignment decides.

The benchmark is the query set: it is indexed in blocks of bounded size, and several
blocks at a time are compared with every document where that document lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelframe.llm.row_keys import keyed, without_rows
from reelframe.session import conclude, materialize

Q = 12
EDIT_RATE = 0.05
BLOCK_CHARS = 1 << 21
BLOCKS_PER_PASS = 4  # about 50 MB of index each
WINDOW_CHARS = 1 << 20
SEARCH_CHARS = 1 << 18
ROWS = 256
FILTER_BITS = 24
NOT_WORD = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case letters and digits, everything else as single blanks."""
    return NOT_WORD.sub(" ", (text or "").lower()).strip()


def _grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    out = np.zeros(max(0, len(chars) - Q + 1), np.uint64)
    for i in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += chars[i:i + len(out)]
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PassageIndex:
    """The q-grams of one block of passages ``(item_id, plain text)``."""

    def __init__(self, items: list[tuple], edit_rate: float) -> None:
        self.ids = [i for i, _ in items]
        self.chars = [_chars(t) for _, t in items]
        sizes = np.array([len(c) for c in self.chars], np.int64)
        # Edits are allowed as far as the lemma still asks for a quarter of the q-grams.
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64),
                                np.maximum(0, (sizes + 1 - Q) * 3 // 4 // Q))
        self.least = np.maximum(1, sizes + 1 - Q - self.edits * Q)
        grams = [_grams(c) for c in self.chars]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g), dtype=np.int32) for g in grams] or [np.zeros(0, np.int32)])[order]
        # Enough places for each key that few other q-grams are looked up.
        bits = min(FILTER_BITS, len(keys).bit_length() + 5)
        self.spare = np.uint64(64 - bits)
        self.filter = np.zeros(1 << bits, bool)
        self.filter[self.keys >> self.spare] = True
        self.longest = int(sizes.max(initial=0) + 2 * self.edits.max(initial=0) + 2)

    def search(self, chars: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, start, edits)`` of each band of ``chars`` that holds a passage."""
        grams = _grams(chars)
        at = np.flatnonzero(self.filter[grams >> self.spare])
        low = np.searchsorted(self.keys, grams[at])
        sizes = np.searchsorted(self.keys, grams[at], side="right") - low
        at, low, sizes = at[sizes > 0], low[sizes > 0], sizes[sizes > 0]
        if not len(at):
            return []
        hits = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        item = self.item[hits]
        # Bands are two steps wide and start at every step, so k + 1 diagonals lie in one.
        step = self.edits[item] + 1
        band = (np.repeat(at, sizes) - self.place[hits]) // step
        pairs = np.concatenate([np.stack([item, band], 1), np.stack([item, band - 1], 1)])
        pairs, counts = np.unique(pairs, axis=0, return_counts=True)
        pairs = pairs[counts >= self.least[pairs[:, 0]]]
        found = []
        for i in np.unique(pairs[:, 0]):
            step = int(self.edits[i]) + 1
            starts = pairs[pairs[:, 0] == i, 1] * step
            for part in np.array_split(starts, -(-len(starts) // 4096)):
                edits = self._align(int(i), chars, part, 2 * step)
                found += [(int(i), int(s), int(e)) for s, e in zip(part, edits) if e <= self.edits[i]]
        return found

    def _align(self, i: int, chars: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Least edits between the passage and the text, within a band of diagonals from each start."""
        offset = np.arange(width)
        cost = np.zeros((len(starts), width), np.int32)
        for row, char in enumerate(self.chars[i]):
            column = starts[:, None] + offset + row
            inside = (column >= 0) & (column < len(chars))
            same = inside & (chars[np.clip(column, 0, len(chars) - 1)] == char)
            best = cost + ~same
            best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(best - offset, axis=1) + offset
        return cost.min(axis=1)


def windows(text: str, longest: int) -> Iterator[np.ndarray]:
    """A text's characters in pieces that overlap by the longest passage."""
    chars = _chars(text)
    step = max(WINDOW_CHARS, 2 * longest)
    for start in range(0, max(1, len(chars) - longest), step):
        yield chars[start:start + step + longest]


def _blocks(benchmark: DataFrame, id_column: str, limit: int) -> Iterator[list[tuple]]:
    block, held = [], 0
    for item_id, text in benchmark.select(id_column, "text").toLocalIterator():
        if len(text := plain(text)) < Q:
            continue
        if block and held + len(text) > limit:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, edits``, one row per pair.

    ``docs`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``.  Case and
    punctuation are ignored.  Null and empty texts match nothing, nor do passages of less
    than ``Q`` characters.  Passages may differ by ``edit_rate`` times their length,
    short ones by less.  Repeated rows give one pair.
    """
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id {kind}, item_id {item_kind.simpleString()}, edits int"

    def found_in(index: PassageIndex, batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        rows, found, edits = [], [], []
        held: list[np.ndarray] = []
        owner: list[int] = []
        size = 0

        def flush() -> None:
            # Texts are searched together; the gap keeps passages from spanning two.
            gap = np.zeros(index.longest, np.uint32)
            ends = np.cumsum([len(c) + len(gap) for c in held])
            text = np.concatenate([x for c in held for x in (c, gap)])
            for item, start, cost in index.search(text):
                middle = start + len(index.chars[item]) // 2
                rows.append(owner[int(np.searchsorted(ends, middle, side="right"))])
                found.append(index.ids[item])
                edits.append(cost)
            held.clear()
            owner.clear()

        for row, text in enumerate(texts):
            for chars in windows(text, index.longest):
                held.append(chars)
                owner.append(row)
                size += len(chars) + index.longest
                if size >= SEARCH_CHARS:
                    flush()
                    size = 0
        if held:
            flush()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())),
             pa.array(found, item_type), pa.array(edits, pa.int32())],
            ["doc_id", "item_id", "edits"])

    def scan(blocks: tuple[list[tuple], ...]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = [PassageIndex(items, edit_rate) for items in blocks]
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    rows = batch.slice(start, ROWS)
                    texts = [plain(text.as_py()) for text in rows.column("text")]
                    for index in indexes:
                        yield found_in(index, rows, texts)

        return source.mapInArrow(search, schema)

    item_type = to_arrow_type(item_kind)
    parts = [materialize(scan(blocks), "leaks")
             for blocks in batched(_blocks(benchmark, "item_id", block_chars), BLOCKS_PER_PASS)]
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which ``find_leaks`` finds nothing, with all their columns.

    Rows are told apart by id and text, so a clean text stays if another with its id goes.
    """
    leaks = conclude(docs.sparkSession, "leaking",
                     lambda: find_leaks(keyed(docs), benchmark).select("doc_id").distinct())
    return without_rows(docs, leaks)
