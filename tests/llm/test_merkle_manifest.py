"""Hash trees against a plain loop over the sorted rows.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelframe.llm import merkle_manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and each leaf's steps."""
    nodes, places, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            start = at // fanout * fanout
            proofs[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + fanout])))
            places[leaf] = at // fanout
        nodes = [_hash(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "height"), [(2, 0), (2, 2), (3, 1), (2, 12)])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout, height):
    rows = [(i, name, "x" * (i % 5) or None) for name, n in
            (("en", 45), ("é", 7), ("de", 4), ("Z", 1), (None, 9)) for i in range(n)]
    rows += [(None, "en", "ß"), (3, "en", "other"), (3, "en", "other")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, block string").repartition(5)
    keyed = frame.withColumn("leaf", merkle_manifest.row_digest("doc_id", "lang", "block"))
    manifest = merkle_manifest.build_manifest(keyed, "lang", "doc_id", fanout=fanout, height=height)
    got = manifest.withColumn("folded", merkle_manifest.fold("leaf", "proof")).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[name] = ordered, _tree([_leaf(r) for r in ordered], fanout)
    root, above = _tree([trees[n][1][0] for n in names], fanout)
    want = [(*row, _leaf(row), subroot, root, [*proof, *above[names.index(name)]], root)
            for name, (ordered, (subroot, proofs)) in trees.items() for row, proof in zip(ordered, proofs)]
    assert sorted(str((*r[:6], [tuple(s) for s in r.proof], r.folded)) for r in got) == sorted(map(str, want))


def test_a_changed_row_leads_to_another_root(spark):
    frame = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang")).withColumn(
        "leaf", merkle_manifest.row_digest("doc_id", "lang"))
    manifest = merkle_manifest.build_manifest(frame, "lang", "doc_id", height=1)
    changed = merkle_manifest.row_digest(F.col("doc_id") + 1, "lang")
    assert manifest.where(merkle_manifest.fold(changed, "proof") == F.col("root")).count() == 0


def test_one_row_and_no_row(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, lang string").withColumn(
        "leaf", merkle_manifest.row_digest("doc_id", "lang"))
    row = merkle_manifest.build_manifest(frame, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.proof) == (row.leaf, row.leaf, [])
    assert merkle_manifest.build_manifest(frame.limit(0), "lang", "doc_id").count() == 0
