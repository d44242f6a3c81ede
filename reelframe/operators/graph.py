"""Connected groups and distances over large graphs, without materialising pairs.

Members of one group (people who share a title, say) are all linked, but listing
those pairs would be quadratic in the size of a group.  Groups are joined to a star
around their smallest member, or walked member -> group -> member.  Every round
is written to the checkpoint folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import materialize


def _edges(edges: DataFrame, member: str, group: str) -> DataFrame:
    return edges.select(F.col(member).alias("m"), F.col(group).alias("g")).dropna().distinct()


def link_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it is connected to.

    Each round every node points to the neighbour with the lowest hash, pointers are
    followed once more, and the graph is contracted along them.  Hashes change from
    round to round, so the graph shrinks by a constant factor and the rounds grow with
    the logarithm of its size, whatever its shape.  Links with a null end are ignored;
    a link from a node to itself makes it known.  Returns ``(node, component)``.
    """
    links = materialize(links.select("a", "b").dropna().distinct(), "links")
    labels = (links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
              .withColumn("label", F.col("node")))
    edges, salt = links.where("a != b"), 0
    while not edges.isEmpty():
        def rank(node):
            return F.struct(F.xxhash64(node, F.lit(salt)).alias("hash"), F.col(node).alias("node"))

        near = (edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("least"))
                .select("a", F.when(F.col("least") < rank("a"), F.col("least.node"))
                        .otherwise(F.col("a")).alias("to")))
        near = materialize(near, "pointers")
        far = near.select(F.col("a").alias("to"), F.col("to").alias("far"))
        moved = materialize(near.join(far, "to").select(F.col("a").alias("was"), "far"), "pointers")
        edges = materialize(
            edges.join(moved, F.col("a") == F.col("was")).select(F.col("far").alias("a"), "b")
            .join(moved, F.col("b") == F.col("was")).select("a", F.col("far").alias("b"))
            .where("a != b").distinct(), "links")
        labels = materialize(
            labels.join(moved, F.col("label") == F.col("was"), "left")
            .select("node", F.coalesce("far", "label").alias("label")), "labels")
        salt += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def connected_components(edges: DataFrame, member: str = "nconst", group: str = "tconst") -> DataFrame:
    """Label every member with the smallest member it is connected to through groups.

    Returns (member, component); members without a group have no edge and no row.
    """
    e = materialize(_edges(edges, member, group), "edges")
    stars = e.join(e.groupBy("g").agg(F.min("m").alias("b")), "g").select(F.col("m").alias("a"), "b")
    return link_components(stars).select(F.col("node").alias(member), "component")


def hops_from(edges: DataFrame, source: str, member: str = "nconst", group: str = "tconst") -> DataFrame:
    """Fewest shared-group steps from ``source`` to every reachable member.

    Breadth-first: each round moves the frontier through groups not used yet to
    members not reached yet, and writes only those.  Returns (member, hops), the source
    with 0; unreachable members are absent.
    """
    e = materialize(_edges(edges, member, group), "edges")
    steps = [materialize(e.where(F.col("m") == source).select("m").distinct()
                         .withColumn("hops", F.lit(0)), "reached")]
    used = []
    while not steps[-1].isEmpty():
        groups = e.join(steps[-1], "m", "left_semi").select("g").distinct()
        if used:
            groups = groups.join(reduce(DataFrame.union, used), "g", "left_anti")
        used.append(materialize(groups, "groups"))
        steps.append(materialize(
            e.join(used[-1], "g", "left_semi").select("m").distinct()
            .join(reduce(DataFrame.union, steps), "m", "left_anti")
            .withColumn("hops", F.lit(len(steps))), "reached"))
    return reduce(DataFrame.union, steps).select(F.col("m").alias(member), "hops")
