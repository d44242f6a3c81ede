"""A Merkle manifest of a dataset: one root, and for every row a proof that leads to it.

The rows of a group are cut into blocks of ``fanout ** height`` rows.  Each task hashes
the subtrees of its blocks.  Then blocks exchange subtree roots like a butterfly: in each
round those that differ in one digit of their number form a team, tell each other their
roots, and each hashes the common parent for itself.  A block thus knows the upper part of
its proofs when the last round ends; nothing is sent back down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reelframe.operators.numbering import number_rows
from reelframe.session import materialize

FANOUT = 2
HEIGHT = 12
STEPS = "array<struct<before:string,after:string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 size, ``:`` and its text; null as ``-``."""
    cells = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in cells]), 256)


def fold(digest: Column | str, proof: Column | str) -> Column:
    """The root that a digest leads to; another row's digest leads elsewhere."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def _levels(leaves: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """All levels of a block's subtree; it ends early if the group has no other block."""
    levels = [leaves]
    while len(levels) <= height and total > 1:
        levels.append(_parents(levels[-1], fanout))
        total = -(-total // fanout)
    return levels


def _block_roots(batches: Iterator[pa.RecordBatch], fanout: int, height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [_levels(leaves.values.field("digest").to_pylist(), total.as_py(), fanout, height)[-1][0]
                 for leaves, total in zip(batch.column("leaves"), batch.column("group_size"))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())],
                                         ["name", "block", "blocks", "node"])


def _leaf_proofs(batches: Iterator[pa.RecordBatch], fanout: int, height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for leaves, total, top, upper in zip(*map(batch.column, ("leaves", "group_size", "node", "proof"))):
            rows = leaves.values
            levels = _levels(rows.field("digest").to_pylist(), total.as_py(), fanout, height)[:-1]
            upper = [(s["before"], s["after"]) for s in upper.as_py()]
            steps = []
            for nodes in levels:
                runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
                steps.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
            before, after, ends = [], [], [0]
            for at in range(len(rows)):
                for level in steps:
                    before.append(level[at][0])
                    after.append(level[at][1])
                    at //= fanout
                before += [b for b, _ in upper]
                after += [a for _, a in upper]
                ends.append(len(before))
            proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(STEP)))
            yield pa.RecordBatch.from_arrays(
                [rows.field("row"), pa.array([top.as_py()] * len(rows), pa.string()), proofs], ["row", "top", "proof"])


def _exchange(roots: DataFrame, fanout: int) -> DataFrame:
    """Butterfly rounds over ``name, block, blocks, node``; adds each block's upper ``proof``.

    In round r the blocks whose numbers differ in digit r alone form a team of at most
    ``fanout``.  Where the last subtree lacks a block, the last block of all speaks for it.
    """
    most = roots.agg(F.max("blocks")).first()[0] or 0
    state = roots.withColumn("proof", F.array().cast(STEPS))
    span = 1
    while span < most:
        own = F.col("block") % span
        # A group that has reached its root waits for the others.
        ended = F.col("blocks") <= span
        last = F.when(~ended & (F.col("block") == F.col("blocks") - 1), F.lit(span - 1)).otherwise(own)
        teams = (state.withColumn("seat", F.explode(F.sequence(own, last)))
                 .groupBy("name", F.floor(F.col("block") / (span * fanout)).alias("team"), "seat")
                 .agg(F.sort_array(F.collect_list(F.struct("block", "blocks", "node", "proof"))).alias("members")))
        told = teams.select("name", "seat", "members", F.posexplode("members").alias("at", "own"))

        def joined(start: Column, size: Column) -> Column:
            return F.array_join(F.slice(F.col("members.node"), start, size), "")

        everyone = F.size("members")
        step = F.struct(joined(F.lit(1), F.col("at")).alias("before"),
                        joined(F.col("at") + 2, everyone - F.col("at") - 1).alias("after"))
        ended = F.col("own.blocks") <= span
        state = told.where(F.col("own.block") % span == F.col("seat")).select(
            "name", "own.block", "own.blocks",
            F.when(ended, F.col("own.node")).otherwise(F.sha2(joined(F.lit(1), everyone), 256)).alias("node"),
            F.when(ended, F.col("own.proof")).otherwise(F.concat("own.proof", F.array(step))).alias("proof"))
        span *= fanout
    return materialize(state, "merkle-roots")


def hash_trees(rows: DataFrame, fanout: int = FANOUT, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """One hash tree per group over ``name, place, digest, row``.

    Leaves follow each other by ``place``, then ``digest``.  While more than one node is left,
    every ``fanout`` consecutive ones (the last run may be shorter) become the hash of their
    digests.  Returns ``row, top, proof`` and the roots ``name, top``.
    """
    numbered = number_rows(rows, ["name"], ["place", "digest"])
    size = fanout ** height
    blocks = materialize(
        numbered.groupBy("name", F.floor(F.col("position") / size).alias("block"),
                         F.ceil(F.col("group_size") / size).alias("blocks"), "group_size")
        .agg(F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("leaves")), "merkle-blocks")
    hashed = partial(_block_roots, fanout=fanout, height=height)
    kind = rows.schema["name"].dataType.simpleString()
    upper = _exchange(blocks.select("name", "block", "blocks", "group_size", "leaves").mapInArrow(
        hashed, f"name {kind}, block long, blocks long, node string"), fanout)
    found = upper.select(F.col("name").alias("of"), F.col("block").alias("at"), "node", "proof")
    proofs = partial(_leaf_proofs, fanout=fanout, height=height)
    told = blocks.join(found, F.col("name").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    return (told.select("leaves", "group_size", "node", "proof").mapInArrow(
                proofs, f"row {rows.schema['row'].dataType.simpleString()}, top string, proof {STEPS}"),
            upper.where("block = 0").select("name", F.col("node").alias("top")))


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "leaf",
                   fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` and ``proof``.

    The groups' roots, ordered by group, are the leaves of the tree above; both trees are built
    by ``hash_trees``.  ``proof`` holds one step per level: the digests before and after the
    own one, empty where a node has no siblings.  ``fold`` follows it to the root.

    ``rows`` should hold keys and digests rather than texts, since whole rows are moved; its
    columns may have any names but the three new ones.  Nulls come first in both orders and rows
    with equal ``order`` follow each other by digest, so repeated rows are leaves of their own.
    A table of one row has the row's digest as its root; an empty one gives no rows.
    """
    leaves, tops = hash_trees(rows.select(
        F.col(group).alias("name"), F.col(order).alias("place"), F.col(digest).alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), fanout, height)
    above, _ = hash_trees(tops.select(
        F.lit(0).alias("name"), F.col("name").alias("place"), F.col("top").alias("digest"),
        F.struct(F.col("name").alias("of"), F.col("top").alias("subroot")).alias("row")), fanout, height)
    above = materialize(above, "merkle-top")  # small as a rule, which Spark then knows
    above = above.select("row.of", "row.subroot", F.col("top").alias("root"), F.col("proof").alias("rest"))
    return leaves.join(above, F.col(f"row.`{group}`").eqNullSafe(F.col("of"))).select(
        "row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))
