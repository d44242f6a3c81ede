"""Exact Jaccard join of documents on word shingles, with heavy and light sets.

1. Each shingle's document frequency is summed over the corpus (``word_blocks``).  A
   shingle of one document links nothing, so only sets with enough shared
   shingles go on.
2. Two similar sets have their rarest common shingles near the front of both sets
   when shingles are ordered by frequency.  Small sets enumerate all pairs of their
   front shingles, which few others have in common.  Large sets would have too many
   pairs; they put single front shingles into inverted lists.  The boundary is where
   the rows written and the comparisons expected on both sides together are least.
3. Sets that meet in a list or a pair form a family.  Within a family sets are compared
   until no two of different groups are left unseen: a set joined to a group
   needs no comparison with the rest of it, so a thousand near copies cost little
   more than a thousand comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelframe.llm.word_blocks import (ASKED, Block, ask, bucket_count, each_block, spare_bits, squeeze, told, totals,
                                       unsqueeze, with_answers, word_blocks)
from reelframe.operators.graph import link_components
from reelframe.session import materialize

WORDS = 5
PERCENT = 80
SLOT_ITEMS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def shingle_sets(block: Block, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a block."""
    hashes = block.hashes
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs = _scramble(runs * MIX + hashes[i:i + len(runs)])
    sets, start = [], 0
    for size in block.sizes.tolist():
        if 0 < size < words:
            whole = xxhash.xxh3_64_intdigest(hashes[start:start + size].tobytes(), seed=size)
            sets.append(np.array([whole], np.uint64))
        else:
            own = np.sort(runs[start:start + max(0, size - words + 1)])
            sets.append(own[np.diff(own, prepend=own[:1] + np.uint64(1)) != 0])
        start += size
    return sets


def _describe(blocks: DataFrame, words: int, kind: str) -> DataFrame:
    """``doc_id, n_shingles, signature, block, at``; equal sets have equal signatures."""
    def rows(number: int, block: Block) -> pa.Table:
        sets = shingle_sets(block, words)
        return pa.table({"doc_id": pa.array(block.ids, id_type),
                         "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                         "signature": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                         "block": pa.array([number] * len(sets), pa.int64()),
                         "at": pa.array(range(len(sets)), pa.int32())})

    id_type = to_arrow_type(blocks.schema["ids"].dataType.elementType)
    return materialize(each_block(
        blocks, rows, f"doc_id {kind}, n_shingles long, signature binary, block long, at int"), "shingle-sets")


def _shared_sets(blocks: DataFrame, chosen: DataFrame, total: int, words: int, percent: int) -> DataFrame:
    """Sets that may be similar to another: ``signature, n, items, weights``.

    ``items`` are the set's shingles that other documents share, rarest first, and
    ``weights`` their frequencies.  Frequencies are summed for the leading bits of a shingle,
    as many as tell the corpus's shingles apart; a collision makes one look more frequent,
    which costs time and loses nothing.
    """
    spare = spare_bits(total)
    buckets = bucket_count(blocks)

    def keys_of(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]) >> spare << spare, return_counts=True)

    def request(number: int, block: Block) -> pa.Table:
        return ask(number, 0, buckets, *keys_of(shingle_sets(block, words)))

    def select(_: int, block: Block, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(block, words)
        keys, _ = keys_of(sets)
        counts = told(answers, 0) >> 1
        places = next(s for t, s in zip(answers["topic"].to_pylist(), answers["sums"].to_pylist()) if t == 1)
        out = {"signature": [], "n": [], "items": [], "weights": []}
        for at in map(int, places.split(b",")):
            items = sets[at]
            weights = counts[np.searchsorted(keys, items >> spare << spare)]
            common = weights > 1
            if 100 * common.sum() < percent * len(items):
                continue
            order = np.lexsort((items[common], weights[common]))
            out["signature"].append(xxhash.xxh3_128_digest(items.tobytes()))
            out["n"].append(len(items))
            out["items"].append(squeeze(items[common][order]))
            out["weights"].append(squeeze(weights[common][order]))
        return pa.table(out, schema=pa.schema([("signature", pa.binary()), ("n", pa.int64()),
                                               ("items", pa.binary()), ("weights", pa.binary())]))

    places = chosen.groupBy("block").agg(
        F.concat_ws(",", F.collect_list("at")).cast("binary").alias("sums"))
    answers = totals(each_block(blocks, request, ASKED)).union(
        places.select("block", F.lit(1), F.lit(0), "sums"))
    # Blocks without a chosen document have nothing to select.
    needed = blocks.join(places.select("block"), "block", "left_semi")
    answers = answers.join(places.select("block"), "block", "left_semi")
    return materialize(with_answers(needed, answers, select,
                                    "signature binary, n long, items binary, weights binary"), "shared-sets")


def _front(n: int, shared: int, percent: int, common: int) -> int:
    """How many of the rarest items hold the ``common`` rarest ones of any similar pair."""
    return shared - -(-percent * n // 100) + common


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Keys ``key, signature`` at which similar sets meet."""
    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            pairs, scans = [], []
            for n, weights in zip(sizes.tolist(), batch.column("weights")):
                weights = unsqueeze(weights.as_py(), np.uint32)
                pairs.append(float(math.comb(_front(n, len(weights), percent, 2), 2)))
                # Sets that share two of these shingles meet either way.  What the longest list has
                # beyond the second longest has only this shingle in common.
                front = weights[:_front(n, len(weights), percent, 1)].astype(float)
                scans.append(float(len(front) + front[-1] - (front[-2] if len(front) > 1 else 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((4 * np.log2(sizes)).astype(np.int32)), pa.array(pairs), pa.array(scans)],
                ["class", "pairs", "scans"])

    # One row for each quarter power of two: a few dozen rows at any scale.
    rows = sorted(sets.select("n", "weights").mapInArrow(costs, "class int, pairs double, scans double")
                  .groupBy("class").agg(F.sum("pairs"), F.sum("scans")).collect())
    choices = [(sum(p for _, p, _ in rows[:i]) + sum(s for _, _, s in rows[i:]), i) for i in range(len(rows) + 1)]
    cut = min(choices)[1]
    # Sets below this size are light; those near it take part on both sides.
    bound = math.inf if cut == len(rows) else 2 ** (rows[cut][0] / 4)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, signature, items in zip(*batch.columns):
                n, items = n.as_py(), unsqueeze(items.as_py(), np.uint64)
                keys = []
                if n < bound:
                    front = items[:_front(n, len(items), percent, 2)]
                    a, b = np.triu_indices(len(front), 1)
                    keys.append(_scramble(front[a] * MIX + front[b]))
                if 100 * n >= percent * bound:
                    keys.append(items[:_front(n, len(items), percent, 1)])
                keys = np.concatenate(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array([signature.as_py()] * len(keys), pa.binary())], ["key", "signature"])

    return sets.select("n", "signature", "items").mapInArrow(index, "key long, signature binary")


class _Holders:
    """Which sets of a family hold each shingle; ``codes`` are the sets' shingles one set after the other."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        self.sets = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[np.argsort(codes, kind="stable")]
        self.counts = np.bincount(codes)
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The sets that hold each of ``codes``, and no other entries of the family."""
        counts = self.counts[codes]
        before = np.cumsum(counts) - counts
        return self.sets[np.repeat(self.starts[codes] - before, counts) + np.arange(counts.sum())]


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of a family's sets; ``group`` holds what is known already."""
    names = table["signature"].to_pylist()
    sizes = table["n"].to_numpy()
    items = [unsqueeze(i.as_py(), np.uint64) for i in table["items"]]
    _, group = np.unique(np.array([g.hex() for g in table["group"].to_pylist()]), return_inverse=True)
    starts = np.cumsum([0] + [len(i) for i in items])
    codes = np.unique(np.concatenate(items), return_inverse=True)[1]
    holders = _Holders(codes, np.diff(starts))
    seen = np.zeros(len(names), bool)
    links, barren = [], 0
    while True:
        largest = np.bincount(group).argmax()
        # First let the largest group grow; then every set outside it is compared with all.
        inside = np.flatnonzero((group == largest) & ~seen) if barren < 3 else ()
        outside = np.flatnonzero((group != largest) & ~seen)
        if not (group != largest).any() or not len(outside):
            break
        pivot = inside[0] if len(inside) else outside[0]
        common = np.bincount(holders.of(codes[starts[pivot]:starts[pivot + 1]]), minlength=len(names))
        similar = 100 * common >= percent * (sizes + sizes[pivot] - common)
        joined, first = np.unique(group[similar], return_index=True)
        for other, at in zip(joined, np.flatnonzero(similar)[first]):
            if other != group[pivot]:
                links.append((names[pivot], names[at]))
        barren = barren + 1 if len(joined) == 1 and len(inside) else barren
        group[np.isin(group, joined)] = group[pivot]
        seen[pivot] = True
    return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]},
                    schema=pa.schema([("a", pa.binary()), ("b", pa.binary())]))


def _deal_pairs(sets: DataFrame) -> DataFrame:
    """Deal families so that any two sets of different groups share a ``slot``.

    A family's largest group and the sets outside it are cut into parts of ``SLOT_ITEMS``.  A slot
    holds two parts, however many sets are outside; two parts of the largest group never meet.
    """
    main = (sets.groupBy("family", "group").agg(F.count("*").alias("size"))
            .groupBy("family").agg(F.max(F.struct("size", "group")).alias("main")))
    sets = sets.join(main, "family").withColumn("inside", F.col("group") == F.col("main.group")).drop("main")

    def parts(chosen):
        return F.ceil(F.sum(F.when(chosen, F.col("n"))) / SLOT_ITEMS).cast("long")

    counts = sets.groupBy("family").agg(parts(~F.col("inside")).alias("outer"), parts(F.col("inside")).alias("inner"))
    place, zero, every = F.xxhash64("signature", F.lit(2)), F.lit(0).cast("long"), F.col("outer") + F.col("inner")
    return (sets.join(counts.where("outer > 0"), "family")
            .withColumn("part", F.when(F.col("inside"), F.col("outer") + F.pmod(place, "inner"))
                        .otherwise(F.pmod(place, "outer")))
            .withColumn("other", F.explode(F.sequence(zero, F.when(F.col("inside"), F.col("outer")).otherwise(every) - 1)))
            .where("part != other")
            .withColumn("slot", F.least("part", "other") * every + F.greatest("part", "other"))
            .drop("inside", "outer", "inner", "part", "other"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between signatures that connect all similar sets."""
    meetings = materialize(_meetings(sets, percent), "meetings")
    stars = (meetings.join(meetings.groupBy("key").agg(F.min("signature").alias("b"), F.count("*").alias("n"))
                           .where("n > 1"), "key")
             .select(F.col("signature").alias("a"), "b").distinct())
    families = link_components(stars).withColumnRenamed("component", "family")
    members = sets.withColumn("shared", F.length("items")).join(
        families, F.col("signature") == F.col("node")).drop("node", "weights")
    # A large family is dealt into slots that one task can hold.
    slots = members.groupBy("family").agg(
        F.ceil(F.sum("n") / SLOT_ITEMS).cast("int").alias("slots"), F.count("*").alias("sets")).where("sets > 1")
    members = materialize(members.join(slots.drop("sets"), "family"), "families")

    def compared(rows: DataFrame) -> DataFrame:
        return materialize(rows.groupBy("family", "slot").applyInArrow(
            lambda t: _compare(t, percent), "a binary, b binary"), "similar")

    alone = members.withColumn("group", F.col("signature"))
    links = compared(alone.withColumn("slot", F.pmod(F.xxhash64("signature"), F.col("slots"))))
    large = members.where("slots > 1")
    if large.isEmpty():
        return links
    # Another deal joins groups across slots.  Then slots are compared two by two, so that
    # no pair of different groups stays unseen.
    links = links.union(compared(alone.where("slots > 1").withColumn(
        "slot", F.pmod(F.xxhash64("signature", F.lit(1)), F.col("slots")))))
    known = link_components(links)
    large = materialize(large.join(known, F.col("signature") == F.col("node"), "left")
                        .withColumn("group", F.coalesce("component", "signature")).drop("node", "component"),
                        "families")
    return links.union(compared(_deal_pairs(large)))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id, text``; other columns are ignored.  Returns ``doc_id, n_shingles,
    component_id`` for every row; ``component_id`` is the smallest ``doc_id`` reachable by links.

    Words are runs without ASCII white space, A-Z in lower case.  A text of fewer than ``words``
    words is one shingle.  Null texts and texts without words are linked with nothing.  Equal
    sets are compared once and then share their group.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = word_blocks(docs)
    members = _describe(blocks, words, kind)
    filled = members.where("n_shingles > 0")
    classes = materialize(filled.groupBy("signature").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("block", "at")).alias("place")), "classes")
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    sets = _shared_sets(blocks, classes.select("place.*"), total, words, percent)
    groups = link_components(_links(sets, percent))
    labelled = (classes.join(groups, F.col("signature") == F.col("node"), "left")
                .select("signature", "least", F.coalesce("component", "signature").alias("group")))
    named = labelled.join(labelled.groupBy("group").agg(F.min("least").alias("component_id")), "group") \
        .select("signature", "component_id")
    return (filled.join(named, "signature").select("doc_id", "n_shingles", "component_id")
            .union(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id"))))
