"""Vectors compressed to a byte for each of a few parts, by codebooks learned from all of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import with_row

#: Components are cut off here, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 27
#: Distances worked out at once.
PAIRS = 400_000


class Codes(NamedTuple):
    """The compressed rows, and the codebooks as an array of (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray

    def codebooks_sha256(self) -> str:
        """A digest of all components as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


class NearestEntry:
    """Finds the nearest of some entries, exactly, by the ranges that their coordinates lie in.

    In each dimension the entries' coordinates are sorted, and a bitmask for each
    place tells which entries come before it. Two of these masks give the entries
    within a radius; the masks of all dimensions, intersected, those in the box.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T
        words = -(-len(entries) // 64)
        bits = np.zeros((len(entries), words), np.uint64)
        places = np.arange(len(entries))
        bits[places, places // 64] = np.uint64(1) << (places % 64).astype(np.uint64)
        self.before = np.zeros((entries.shape[1], len(entries) + 1, words), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        # At first, look as far as half of the entries have to for their own neighbour.
        gaps = np.abs(entries[:, None] - entries[None]).max(axis=2)
        np.fill_diagonal(gaps, 2 * LARGEST)
        self.radius = int(np.median(gaps.min(axis=1))) + 1

    def _in_box(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A row of 64-bit masks for each vector: the entries within its radius in all dimensions."""
        inside = np.full((len(vectors), self.before.shape[2]), ~np.uint64(0))
        for values, coordinates, before in zip(vectors.T, self.sorted, self.before):
            low = np.searchsorted(coordinates, values - radius, "left")
            high = np.searchsorted(coordinates, values + radius, "right")
            inside &= before[high] & ~before[low]
        return inside

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry (the first of equals) and its squared distance."""
        nearest = np.zeros(len(vectors), np.int64)
        squared = np.full(len(vectors), np.iinfo(np.int64).max)
        step = max(1, PAIRS // len(self.entries))
        for first in range(0, len(vectors), step):
            open_ = np.arange(first, min(first + step, len(vectors)))
            radius = np.full(len(open_), self.radius)
            while len(open_):
                masks = self._in_box(vectors[open_], radius)
                vector, entry = np.nonzero(np.unpackbits(
                    masks.astype("<u8").view(np.uint8), axis=1, bitorder="little"))
                apart = np.repeat(vectors[open_], np.bincount(vector, minlength=len(open_)), axis=0)
                apart -= self.entries.take(entry, axis=0)
                distance = np.einsum("ij,ij->i", apart, apart)
                at = np.flatnonzero(np.r_[True, vector[1:] != vector[:-1]][:len(vector)])
                if len(at):
                    least = np.minimum.reduceat(distance, at)
                    best = np.flatnonzero(distance == np.repeat(least, np.diff(np.r_[at, len(vector)])))
                    best = best[np.r_[True, vector[best][1:] != vector[best][:-1]]]
                    nearest[open_[vector[best]]] = entry[best]
                    squared[open_[vector[best]]] = distance[best]
                # Outside the box every entry is farther away than the radius.
                found = squared[open_]
                more = found.astype(float) > radius.astype(float) ** 2
                needed = np.ceil(np.sqrt(found[more].astype(float))).astype(np.int64) + 1
                radius = np.minimum(np.where(found[more] == np.iinfo(np.int64).max,
                                             4 * radius[more], needed), 1 << 40)
                open_ = open_[more]
        return nearest, squared


def _integers(vectors: pa.ListArray, scale: int, parts: int) -> np.ndarray:
    """The vectors as (part, vector, component), in whole units of 1 / ``scale``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _moved(usable: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts that are nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in codebooks]
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for part, vectors in enumerate(_integers(batch.column("vector"), scale, parts)):
                entry = finders[part].find(vectors)[0] + part * entries
                order = np.argsort(entry, kind="stable")
                entry = entry[order]
                first = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]][:len(entry)])
                if len(first):
                    counted = np.c_[vectors[order], np.ones(len(order), np.int64)]
                    totals[entry[first]] += np.add.reduceat(counted, first)
        used = np.flatnonzero(totals[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
             pa.array(totals[used].ravel())], ["entry", "place", "total"])

    sums = (usable.select("vector").mapInArrow(add_up, "entry long, place long, total long")
            .groupBy("entry", "place").agg(F.sum("total").alias("total")))
    totals = np.zeros((parts * entries, width + 1), np.int64)
    # One row for each component of the codebooks, and one for each entry's count.
    for entry, place, total in sums.collect():
        totals[entry, place] = total
    moved, counts = codebooks.reshape(-1, width).copy(), totals[:, -1]
    used = counts > 0
    moved[used] = totals[used, :-1] // counts[used, None]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> Codes:
    """Each row of ``vectors`` (vec_id, embedding, ...) as ``row``, with its ``code`` and ``error``.

    A component x counts as the integer floor(``scale`` * x). Vectors are cut into
    equal ``parts``. Each part has a codebook of up to 256 ``entries``, which starts with
    the vectors of the smallest vec_ids. In each of the ``rounds`` over all vectors, every
    entry moves to the floor of the mean of the parts nearest to it; one without any stays.
    ``code`` has a byte for each part, the number of its nearest entry (the lower one of
    equals). ``error`` is the sum of the parts' squared distances.

    Rows are left out if their vector is null, has null or non-finite components, or
    isn't as long as that of the smallest vec_id. That length must be a multiple of
    ``parts``. Rows without a vec_id come last among the first entries, and equal
    vec_ids go by vector. Scaled components are cut off at 2**27.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select(F.struct("*").alias("row"), F.col("vec_id").alias("number"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("vector IS NOT NULL AND size(vector) > 0 AND forall(vector, "
                        "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    by_number = [F.asc_nulls_last("number"), F.asc("vector")]
    first = usable.select("number", "vector").orderBy(*by_number).limit(1).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    start = usable.select("number", "vector").orderBy(*by_number).limit(entries).collect()
    codebooks = _integers(pa.array([row.vector for row in start], pa.list_(pa.float64())),
                          scale, parts) if start else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if start else 0):
        codebooks = _moved(usable, codebooks, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = None
        for batch in batches:
            finders = finders or [NearestEntry(book) for book in codebooks]
            found = [finder.find(part) for finder, part in
                     zip(finders, _integers(batch.column("vector"), scale, parts))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(squared for _, squared in found))], ["row", "code", "error"])

    chosen = usable.select("row", "vector")
    return Codes(chosen.mapInArrow(encode, with_row(chosen, "code binary, error long")), codebooks)
