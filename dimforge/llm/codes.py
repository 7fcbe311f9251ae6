"""Vector codes: each part of a vector becomes the number of its codebook entry.

The nearest entry is found by equal-average search.  A codebook is sorted by the sum
of its entries' components.  From a part's own sum the search goes outwards, nearest
sums first.  As the squared gap between two sums, divided by the number of components,
is never more than the squared distance, the search ends once it is more than the
best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.centroids import assigned, decimal_text, quantised, refine, usable_vectors
from dimforge.session import materialize

# A gap that ends every search: its square still fits 64 bits.
_END = isqrt(2 ** 63 - 1)


class EqualAverageSearch:
    """Nearest entries of one codebook, in exact integers."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.entries = sums[self.order], entries[self.order]

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row and its squared distance.  Entries as far as
        the best one are looked at too, so that ties go to the lowest index."""
        size, width = self.entries.shape
        sums = rows.sum(axis=1)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(rows), (2 ** 63 - 1) // width)
        index = np.full(len(rows), size)
        going = np.arange(len(rows))
        while True:
            up, down = above[going], below[going]
            gap_up = np.where(up < size, self.sums[np.minimum(up, size - 1)] - sums[going], _END)
            gap_down = np.where(down >= 0, sums[going] - self.sums[np.maximum(down, 0)], _END)
            gap = np.minimum(gap_up, gap_down)
            more = (gap < _END) & (gap * gap <= best[going] * width)
            if not more.any():
                return index, best
            rise = (gap_up <= gap_down)[more]
            going = going[more]
            at = np.where(rise, up[more], down[more])
            above[going] += rise
            below[going] -= ~rise
            distance = ((rows[going] - self.entries[at]) ** 2).sum(axis=1)
            entry = self.order[at]
            closer = (distance < best[going]) | ((distance == best[going]) & (entry < index[going]))
            best[going[closer]], index[going[closer]] = distance[closer], entry[closer]


def first_parts(vectors: DataFrame, parts: int, entries: int, length: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest vec_ids: parts x entries x components."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    rows = quantised(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), length, scale)
    return rows.reshape(len(first), parts, length // parts).swapaxes(0, 1)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: int = 256, length: int = 64) -> DataFrame:
    """The code of each vector, its error and that of its label.

    ``vectors`` has vec_id, embedding and label; components become floor(scale * x).
    Codebooks start from the vectors with the smallest vec_ids and are refined in
    ``rounds``.  Returns vec_id, label, code (two hexadecimal digits a part), error
    (squared distance to the coded vector), label_error (summed over equal labels,
    nulls together) and codebooks_sha256.

    Rows without a vec_id take no part, nor do vectors that are null, not of ``length``
    components, or hold a null or non-finite one.  Rows that repeat a vec_id each count;
    fewer than ``entries`` rows make smaller codebooks, and none give no rows.  Other
    columns are ignored.  Components too large for exact distances are an error.
    """
    if length % parts or entries > 256:
        raise ValueError("parts must divide the length, and entries must fit two hexadecimal digits")
    rows = usable_vectors(vectors, length).select("vec_id", "label", "embedding")
    books = first_parts(rows, parts, entries, length, scale)
    if books.shape[1]:
        books = refine(rows, books, rounds, scale, EqualAverageSearch)
    searches = [EqualAverageSearch(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, distance = assigned(quantised(batch.column("embedding"), length, scale), searches)
                code = [row.tobytes().hex() for row in index.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()),
                     pa.array(distance.sum(axis=1), pa.int64())], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = materialize(rows.mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(decimal_text(books).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The codes of all embeddings, with the errors that they bring."""
    return (compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
