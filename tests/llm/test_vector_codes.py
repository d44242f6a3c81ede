"""Vector codes against plain loops over whole codebooks.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, units string"


def test_candidates_and_nearest_equal_brute_force():
    rng = np.random.default_rng(3)
    for entries in (1, 2, 16, 64):
        book = rng.integers(-9, 9, (entries, 5))
        book[-1] = book[0]
        points = rng.integers(-12, 12, (500, 5))
        index = vector_codes.SliceIndex(book)
        radius = rng.integers(0, 12, 500)
        inside = (np.abs(points[:, None] - book) <= radius[:, None, None]).all(axis=2)
        masks = index.candidates(points, radius)
        assert (inside == (masks[:, None] >> np.arange(entries, dtype=np.uint64) & np.uint64(1)).astype(bool)).all()
        far = ((points[:, None] - book) ** 2).sum(axis=2)
        found, least = index.nearest(points)
        assert (found == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of ``(vec_id, integers)`` by plain loops."""
    size = len(rows[0][1]) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(book, point):
        return min((sum((a - b) ** 2 for a, b in zip(entry, point)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(book, v[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(own[at]) for c in zip(*own[at])] if at in own else entry
                        for at, entry in enumerate(book)]
    found = {i: [nearest(book, part) for book, part in zip(books, v)] for i, v in cut.items()}
    return {i: ("".join(f"{at:02x}" for _, at in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_and_codebooks_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    vectors = [(i * 3, rng.normal(size=8).astype(np.float32).tolist(), i % 3 or None, "clash") for i in range(150)]
    odd = [(1, None, 1, ""), (2, [1.0, None] * 4, 1, ""), (4, [float("nan")] * 8, 1, ""), (5, [-math.inf] * 8, 1, "")]
    frame = spark.createDataFrame(vectors + odd, SCHEMA).repartition(4)
    units = vector_codes.whole_vectors(frame, parts=4)
    books = vector_codes.learn_codebooks(units, parts=4, entries=5, rounds=3)
    want, plain = _plain([(i, [math.floor(4096 * x) for x in v]) for i, v, *_ in vectors], 4, 5, 3)
    assert books.tolist() == plain
    codes = vector_codes.encode_vectors(units, books)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    exact = {i: np.array(v) for i, v, *_ in vectors}
    told = {r.vec_id: np.array(r.embedding) for r in vector_codes.decode_vectors(codes, books).collect()}
    for i, v in exact.items():
        assert ((told[i] - v) ** 2).sum() == pytest.approx(want[i][1] / 4096 ** 2, abs=0.01)


def test_odd_vectors_have_defined_codes(spark):
    rows = [(None, [1.0], 1, ""), (7, [3e38, -3e38], 1, ""), (7, [3e38, -3e38], 1, ""), (8, [], None, "")]
    units = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    books = vector_codes.learn_codebooks(units, parts=2, entries=4, rounds=1)
    assert {(r.vec_id, r.error) for r in vector_codes.encode_vectors(units, books).collect()} == {
        (None, 0), (7, 0), (8, 0)}
    none = vector_codes.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.learn_codebooks(none, entries=65)
