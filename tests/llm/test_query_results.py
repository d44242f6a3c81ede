"""The jobs over whole tables against plain restatements of what they return."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import pytest

from reelframe.llm import queries
from tests.llm.test_merkle_manifest import _leaf, _tree
from tests.llm.test_vector_codes import _plain


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_document_proofs(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "source", "lang", "n_chars", "text").collect()]
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {v: sorted((r for r in rows if r[2] == v), key=lambda r: (r[0], _leaf(r))) for v in langs}
    trees = {v: _tree([_leaf(r) for r in group], 2) for v, group in groups.items()}
    root, above = _tree([trees[v][0] for v in langs], 2)
    want = {}
    for v, group in groups.items():
        for row, proof in zip(group, trees[v][1]):
            siblings = "".join(a + b for a, b in [*proof, *above[langs.index(v)]])
            intact = crc32(str(row[0]).encode()) % 7 != 0 or row[3] is None
            want.setdefault((row[0], _leaf(row)), set()).add(
                (trees[v][0], root, sha256(siblings.encode()).hexdigest(), intact))
    got = {}
    for r in queries.document_proofs(spark, folder).collect():
        assert r.verified == (r.folded_root == r.root)
        got.setdefault((r.doc_id, r.leaf), set()).add((r.subroot, r.root, r.proof_sha256, r.verified))
    assert got == want


def test_embedding_codes(spark, folder):
    kept = {r.vec_id: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and abs(x) < float("inf") for x in r.embedding)}
    want, books = _plain([(i, [int(4096 * x // 1) for x in r.embedding]) for i, r in kept.items()], 8, 16, 6)
    labels = {}
    for i, r in kept.items():
        labels[r.label] = labels.get(r.label, 0) + want[i][1]
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {tuple(r) for r in queries.embedding_codes(spark, folder).collect()} == {
        (i, *want[i], labels[r.label], digest) for i, r in kept.items()}


def test_document_secrets(spark, folder):
    patterns = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                     re.I | re.A),
                "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, p) in enumerate(patterns.items())
                 for m in p.finditer(r.text or "")
                 if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]]
        counts = [sum(o == order for _, o, _ in found) for order in range(3)]
        want.setdefault(r.doc_id, set()).add(
            (*counts, sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()))
    got = {}
    for r in queries.document_secrets(spark, folder).collect():
        got.setdefault(r.doc_id, set()).add((r.n_assign, r.n_access, r.n_hex, r.base_sha256))
        assert r.n_assign + r.n_access + r.n_hex <= len(r.spans.split(","))
    assert got == want
