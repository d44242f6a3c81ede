"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slices.  In every dimension the entries' coordinates are kept
sorted, with a bit mask of the entries before each place.  The distance to one entry gives a
radius that the nearest cannot exceed; per dimension the entries within it are a range, whose mask
is the difference of two prefix masks.  The ranges' masks ANDed are the only candidates.

All arithmetic is on integers, so codes and codebooks don't depend on how rows are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelframe.session import materialize

MOST_ENTRIES = 64  # bits of a mask


class SliceIndex:
    """Nearest entries of a codebook (``entries x dimensions``, integers)."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((len(bits), 1), np.uint64),
                                      np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries within ``radius`` of each point in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for column, coordinates, before in zip(points.T, self.coordinates, self.before):
            masks &= (before[np.searchsorted(coordinates, column + radius, "right")]
                      ^ before[np.searchsorted(coordinates, column - radius, "left")])
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each point; the lower number wins ties."""
        first = np.searchsorted(self.coordinates[0], points[:, 0]).clip(max=len(self.entries) - 1)
        guess = self.entries[np.argsort(self.entries[:, 0], kind="stable")[first]]
        # One more than the root makes up for its rounding.
        radius = np.sqrt(((points - guess) ** 2).sum(axis=1)).astype(np.int64) + 1
        masks = self.candidates(points, radius)
        found, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks >> np.uint64(number) & np.uint64(1))
            far = ((points[rows] - entry) ** 2).sum(axis=1)
            nearer = far < least[rows]
            found[rows[nearer]], least[rows[nearer]] = number, far[nearer]
        return found, least


def whole_vectors(vectors: DataFrame, parts: int = 8, scale: int = 4096) -> DataFrame:
    """``vec_id, label, units``: each component as the integer ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out.  Shorter ones
    are filled up with zeros to the longest length, rounded up to a multiple of ``parts``.
    Components whose squared distances might exceed 64 bits count as the largest that don't.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(finite)
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts) * parts
    limit = float(math.isqrt(2 ** 60 // width) // 2)
    units = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))))
    return materialize(kept.select("vec_id", "label", F.concat(
        units, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))).alias("units")), "vectors")


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors' parts: ``parts x rows x dimensions``."""
    units = batch.column("units").flatten().to_numpy()
    return units.reshape(batch.num_rows, parts, -1).swapaxes(0, 1)


def learn_codebooks(units: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (``parts x entries x dimensions``) for ``whole_vectors``.

    They start as the vectors with the smallest ``vec_id`` (a null one last, equal ones by
    components).  Each round moves every entry to the mean, rounded down, of the parts nearest
    to it; one without parts stays.  A task sends one sum per component of the codebooks, so
    what reaches the driver doesn't grow with the data.  Fewer vectors give fewer entries.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"entries must be between 1 and {MOST_ENTRIES}")
    seeds = units.orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).select("units").collect()
    if not seeds:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.units for r in seeds], np.int64).reshape(len(seeds), parts, -1).swapaxes(0, 1)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [SliceIndex(book) for book in books]
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for index, points, own in zip(indexes, _points(batch, parts), sums):
                found, _ = index.nearest(points)
                own[:, 0] += np.bincount(found, minlength=len(own))
                for number in np.unique(found):
                    own[number, 1:] += points[found == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    for _ in range(rounds):
        totals = units.select("units").mapInArrow(summed, "slot long, total long").groupBy("slot").agg(F.sum("total"))
        sums = np.array([total for _, total in sorted(totals.collect())]).reshape(*books.shape[:2], -1)
        counts = sums[:, :, :1]
        books = np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), books)
    return books


def encode_vectors(units: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of ``whole_vectors``: the entries' numbers, two hex digits
    per part, and the squared distance to them."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [SliceIndex(book) for book in books]
        for batch in batches:
            found = [index.nearest(points) for index, points in zip(indexes, _points(batch, len(books)))]
            digits = np.stack([f for f, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(books)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                 pa.array(sum(far for _, far in found))], ["vec_id", "label", "code", "error"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in units.schema if f.name != "units"]
    return units.mapInArrow(encoded, ", ".join([*kinds, "code string", "error long"]))


def decode_vectors(codes: DataFrame, books: np.ndarray, scale: int = 4096) -> DataFrame:
    """``vec_id, embedding``: what the codes say of the vectors."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8)
            numbers = numbers.reshape(-1, len(books))
            # The middle of the interval that was rounded down.
            values = np.concatenate([book[n] for book, n in zip(books, numbers.T)], axis=1) + 0.5
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(list(values / scale), pa.list_(pa.float64()))], ["vec_id", "embedding"])

    kind = codes.schema["vec_id"].dataType.simpleString()
    return codes.select("vec_id", "code").mapInArrow(decoded, f"vec_id {kind}, embedding array<double>")
