"""Vector codes against a plain nearest-entry search over all entries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.queries import compressed_embeddings
from tallyline.llm.vector_codes import NearestEntry, compress_vectors


def _plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of whole-numbered vectors in order of their ids."""
    codes, errors, books = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squared = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squared.argmin(axis=1)
            for entry in np.unique(nearest) if turn < rounds else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + squared.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("spread", [2, 30, 100_000])
def test_nearest_entry_equals_a_plain_search(spread):
    rng = np.random.default_rng(spread)
    for _ in range(60):
        width = rng.integers(1, 6)
        entries = rng.integers(-spread, spread, (rng.integers(1, 257), width))
        vectors = rng.integers(-3 * spread, 3 * spread, (300, width))
        squared = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        nearest, least = NearestEntry(entries).find(vectors)
        assert (nearest == squared.argmin(axis=1)).all() and (least == squared.min(axis=1)).all()


def test_whole_table_equals_plain_rounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    vectors = np.floor(np.array([row.embedding for row in rows]) * 1024).astype(int)
    codes, errors, books = _plain(vectors, 4, 256, 4)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {}
    for row, error in zip(rows, errors.tolist()):
        by_label[row.label] = by_label.get(row.label, 0) + error
    found = {row.vec_id: tuple(row)[1:] for row in compressed_embeddings(spark, folder).collect()}
    assert found == {row.vec_id: (bytes(code.tolist()).hex(), error, by_label[row.label], digest)
                     for row, code, error in zip(rows, codes, errors.tolist())}


def test_unusable_vectors_are_left_out(spark):
    rows = [(3, [1.0, -2.0]), (1, [0.5, 0.25]), (3, [1.0, -2.0]), (4, None), (5, []), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [1.0]), (9, [float("-inf"), 1.0]), (None, [9e30, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn(
        "code", F.lit("other"))
    # The very long vector draws the second entry away from the others of its kind.
    codes = compress_vectors(vectors, parts=2, entries=3, rounds=2)
    found = sorted((str(r.row.vec_id), r.code.hex(), r.error) for r in codes.rows.collect())
    assert [row[:2] for row in found] == [("1", "0000"), ("3", "0201"), ("3", "0201"), ("None", "0100")]
    assert compress_vectors(vectors.limit(0)).rows.collect() == []
    with pytest.raises(ValueError):
        compress_vectors(vectors, parts=3)
