"""Rounds of exact integer centroids over a table of vectors.

Vectors are cut into equal consecutive parts, and each part position has its own
centroids (one part makes this plain clustering).  A round sends every vector to
its nearest centroids, adds up what each of them got, and moves it to the mean.
Tasks add up in memory and send on one row per centroid, so neither the size of
the table nor that of one cluster matters; the driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Nearest(Protocol):
    """A way to search the centroids of one part position."""

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and its squared distance; ties go to
        the smaller number."""


# Builds a search over the rows of an array of centroids.
Searcher = Callable[[np.ndarray], Nearest]


def usable_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """Rows with a vec_id whose embedding has ``length`` components, all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & finite)


def quantised(embeddings: pa.Array, length: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector."""
    values = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if values.size and (2 * float(np.abs(values).max()) * length) ** 2 >= 2.0 ** 63:
        raise ValueError("components are too large for squared distances in 64 bits")
    return values.astype(np.int64).reshape(len(embeddings), length)


def assigned(rows: np.ndarray, searches: list[Nearest]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part position the nearest centroid and its squared distance."""
    found = [search.nearest(part) for search, part in zip(searches, np.split(rows, len(searches), axis=1), strict=True)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def refine(vectors: DataFrame, centroids: np.ndarray, rounds: int, scale: int, searcher: Searcher) -> np.ndarray:
    """The centroids (parts x centroids x components) after some rounds.

    Each round replaces a centroid by the componentwise floor(sum / count) of what is
    nearest to it; one that got nothing stays.  ``vectors`` are usable ones.
    """
    parts, size, width = centroids.shape
    sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width)]
    for _ in range(rounds):
        searches = [searcher(part) for part in centroids]

        def add_up(batches: Iterator[pa.RecordBatch], searches: list[Nearest] = searches) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, size, width), dtype=np.int64)
            count = np.zeros((parts, size), dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows = quantised(batch.column("embedding"), parts * width, scale)
                    for p, index in enumerate(assigned(rows, searches)[0].T):
                        np.add.at(total[p], index, rows[:, p * width:(p + 1) * width])
                        count[p] += np.bincount(index, minlength=size)
            part, index = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part, pa.int32()), "centroid": pa.array(index, pa.int32()),
                "n": pa.array(count[part, index], pa.int64()),
                "total": pa.array(list(total[part, index]), pa.list_(pa.int64()))})

        moved = (vectors.select("embedding")
                 .mapInArrow(add_up, "part int, centroid int, n long, total array<bigint>")
                 .groupBy("part", "centroid").agg(F.sum("n").alias("n"), *sums).collect())
        centroids = centroids.copy()
        for part, index, n, *total in moved:
            centroids[part, index] = [t // n for t in total]
    return centroids


def decimal_text(values: np.ndarray) -> str:
    """All integers in order, joined by commas."""
    return ",".join(map(str, values.ravel().tolist()))
