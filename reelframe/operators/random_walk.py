"""Where a random walk between members and their groups spends its time.

A step needs a number for each member in each group, but hardly anything else.  So links are
packed once: groups are dealt into *chunks* of some million links, members into *parts*.  In
each step the parts send every chunk the flows of the members it holds, once each, and the
chunks send back what these members receive.  Names and links are not joined again.

A group too large for a chunk is its own chunk without links: parts send it one sum each, and
it sends one number back, which all its members receive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reelframe.session import discard, materialize

CHUNK_LINKS = 2_000_000
PART_MEMBERS = 500_000
PACKED = "part int, chunk int, kind string, data binary"
COUNTS = ("links", "route", "who", "sizes")


def _pack(rows: list[tuple[int, int, str, np.ndarray]]) -> pa.Table:
    parts, chunks, kinds, data = zip(*rows)
    data = [np.asarray(d, np.int32 if k in COUNTS else np.float64).tobytes() for k, d in zip(kinds, data)]
    return pa.table([pa.array(parts, pa.int32()), pa.array(chunks, pa.int32()), pa.array(kinds),
                     pa.array(data, pa.binary())], ["part", "chunk", "kind", "data"])


def _unpack(table: pa.Table, key: str) -> dict[tuple[str, int], np.ndarray]:
    """Arrays by kind and ``key``, in the order of ``key``."""
    rows = zip(*(table[c].to_pylist() for c in ("kind", key, "data")))
    return {(k, at): np.frombuffer(d, np.int32 if k in COUNTS else np.float64)
            for k, at, d in sorted(rows, key=lambda row: row[:2])}


def _pack_chunk(table: pa.Table) -> pa.Table:
    """A chunk's links, group by group, and the members that it holds of each part."""
    chunk = table["chunk"][0].as_py()
    group = table["g"].combine_chunks().dictionary_encode().indices.to_numpy()
    places = table["part"].to_numpy().astype(np.int64) << 32 | table["place"].to_numpy()
    held, who = np.unique(places, return_inverse=True)
    parts, first = np.unique(held >> 32, return_index=True)
    return _pack([(-1, chunk, "who", who[np.argsort(group, kind="stable")]), (-1, chunk, "sizes", np.bincount(group)),
                  *((part, chunk, "route", own & 0xFFFFFFFF) for part, own in zip(parts, np.split(held, first[1:])))])


def _pack_large(table: pa.Table) -> pa.Table:
    """A part's members of a group that is too large for a chunk."""
    return _pack([(table["part"][0].as_py(), table["chunk"][0].as_py(), "route", table["place"].to_numpy())])


def _through_groups(table: pa.Table) -> pa.Table:
    """What the members of a chunk receive from their groups."""
    chunk, rows = table["chunk"][0].as_py(), _unpack(table, "part")
    flows = {part: values for (kind, part), values in rows.items() if kind == "flow"}
    if chunk < 0:
        total, size = np.sum(list(flows.values()), axis=0)
        return _pack([(part, chunk, "back", [total / size]) for part in flows])
    who, sizes = rows["who", -1], rows["sizes", -1]
    arrived = np.add.reduceat(np.concatenate(list(flows.values()))[who], np.cumsum(sizes) - sizes) / sizes
    back = np.bincount(who, np.repeat(arrived, sizes))
    ends = np.cumsum([len(values) for values in flows.values()])[:-1]
    return _pack([(part, chunk, "back", own) for part, own in zip(flows, np.split(back, ends))])


def _step(change: Callable) -> Callable[[pa.Table], pa.Table]:
    """Let ``change(rows, received)`` give a part's new ``score, rest, move``, and send the moves on."""
    def run(table: pa.Table) -> pa.Table:
        part, rows = table["part"][0].as_py(), _unpack(table, "chunk")
        links = rows["links", -1]
        routes = {chunk: places for (kind, chunk), places in rows.items() if kind == "route"}
        received = np.zeros(len(links))
        for chunk, places in routes.items():
            received[places] += rows.get(("back", chunk), 0.0)
        state = change(rows, received)
        flow, out = state["move"] / links, [(part, -1, kind, values) for kind, values in state.items()]
        for chunk, places in routes.items():
            sent = flow[places]
            out.append((part, chunk, "flow", sent if chunk >= 0 else [sent.sum(), len(sent)]))
        return _pack(out)

    return run


def walk_scores(edges: DataFrame, member: str = "nconst", group: str = "tconst", stay: float = 0.85,
                error: float = 1e-8, chunk_links: int = CHUNK_LINKS, part_members: int = PART_MEMBERS) -> DataFrame:
    """Share of time a random walk spends at each member -> (member, score).

    With probability ``stay`` the walker goes to one of the member's groups and on to one
    of its members, all equally likely, else to any member.  The shares solve a linear
    system whose eigenvalues lie between ``1 - stay`` and 1, so Chebyshev's iteration
    needs a fixed number of steps for ``error``, about a quarter of the plain walk's.

    ``chunk_links`` and ``part_members`` set the memory of a task, about 50 bytes for each.
    """
    e = materialize(edges.select(F.col(member).alias("m"), F.col(group).alias("g")).dropna().distinct(), "edges")
    people = materialize(e.groupBy("m").agg(F.count("*").cast("int").alias("links")), "members")
    n = people.count()
    if not n:
        return people.select(F.col("m").alias(member), F.lit(0.0).alias("score"))
    part = F.pmod(F.xxhash64("m"), F.lit(-(-n // part_members))).cast("int")
    people = materialize(people.withColumn("part", part).withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy("m")) - 1), "members")
    # At most one such group for every ``chunk_links`` links.
    large = e.groupBy("g").count().where(F.col("count") > chunk_links).select(
        "g", (-F.row_number().over(Window.orderBy("g"))).alias("own"))
    chunk = F.pmod(F.xxhash64("g"), F.lit(-(-e.count() // chunk_links))).cast("int")
    placed = materialize(e.join(people.select("m", "part", "place"), "m").join(large, "g", "left")
                         .select("g", "part", "place", F.coalesce("own", chunk).alias("chunk")), "links")
    packed = materialize(
        placed.where("chunk >= 0").groupBy("chunk").applyInArrow(_pack_chunk, PACKED)
        .union(placed.where("chunk < 0").groupBy("chunk", "part").applyInArrow(_pack_large, PACKED))
        .union(people.groupBy("part").applyInArrow(
            lambda t: _pack([(t["part"][0].as_py(), -1, "links", t.sort_by("place")["links"].to_numpy())]), PACKED)),
        "links")
    discard(placed, e)
    chunks, parts = packed.where("part < 0"), packed.where("part >= 0")

    middle, radius = 1 - stay / 2, stay / 2
    root = math.sqrt(1 - stay)
    steps = math.ceil(math.log(error / 2) / math.log((1 - root) / (1 + root)))

    def begin(_: dict, received: np.ndarray) -> dict[str, np.ndarray]:
        rest = np.full(len(received), (1 - stay) / n)
        return {"score": np.zeros(len(rest)), "rest": rest, "move": rest / middle}

    def follow(ratio: float, following: float) -> Callable:
        def change(rows: dict, received: np.ndarray) -> dict[str, np.ndarray]:
            score, rest, move = (rows[kind, -1] for kind in ("score", "rest", "move"))
            rest = rest - move + stay * received
            return {"score": score + move, "rest": rest,
                    "move": following * ratio * move + 2 * following / radius * rest}

        return change

    state = materialize(parts.groupBy("part").applyInArrow(_step(begin), PACKED), "walk")
    ratio = radius / middle
    for _ in range(steps):
        following = 1 / (2 * middle / radius - ratio)
        back = chunks.union(state.where("kind = 'flow'")).groupBy("chunk").applyInArrow(_through_groups, PACKED)
        after = materialize(parts.union(state.where("kind != 'flow'")).union(back)
                            .groupBy("part").applyInArrow(_step(follow(ratio, following)), PACKED), "walk")
        discard(state)
        state, ratio = after, following

    def name(members: pa.Table, scores: pa.Table) -> pa.Table:
        return pa.table({member: members["m"], "score": _unpack(scores, "chunk")["score", -1][members["place"].to_numpy()]})

    kind = people.schema["m"].dataType.simpleString()
    return people.groupBy("part").cogroup(state.where("kind = 'score'").groupBy("part")).applyInArrow(
        name, f"`{member}` {kind}, score double")
