"""Clusters of vectors around centroids, found through a vantage-point tree.

The tree splits the centroids by their distance from a vantage point, level by level.
A vector looks into the most promising branch first.  A branch is left out only if
the triangle inequality puts all of it farther away than the best centroid so far;
one that may hold an equally near centroid is searched, so ties are settled exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.centroids import assigned, decimal_text, quantised, refine, usable_vectors
from dimforge.session import materialize

# Bounds are compared in doubles: room for their rounding, relative to the distances.
_ROUNDING = 1e-12


class VantagePointTree:
    """Nearest centroids by best-first search; distances are exact integers."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4):
        self.centroids, self.leaf_size = centroids, leaf_size
        # Of each node: its own centroids (a vantage point or a leaf's), and its
        # branches as (node, least and greatest distance from the vantage point).
        self.points: list[np.ndarray] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.points)
        leaf = len(members) <= self.leaf_size
        self.points.append(members if leaf else members[:1])
        self.branches.append([])
        if not leaf:
            away = np.sqrt(((self.centroids[members[1:]] - self.centroids[members[0]]) ** 2).sum(axis=1))
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                branch = (away[half[0]], away[half[-1]])
                self.branches[node].append((self._grow(members[1:][half]), *branch))
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and its squared distance.

        All rows search at once, each in its own order: ``bounds`` holds how near the
        centroids of an unvisited node can be to a row.
        """
        bounds = np.full((len(rows), len(self.points)), np.inf)
        bounds[:, 0] = 0
        best = np.full(len(rows), 2 ** 63 - 1)
        index = np.full(len(rows), len(self.centroids))
        going = np.arange(len(rows))
        while len(going):
            node = bounds[going].argmin(axis=1)
            bound = bounds[going, node]
            more = np.isfinite(bound) & (bound <= np.sqrt(best[going]))
            going, node = going[more], node[more]
            bounds[going, node] = np.inf
            for one in np.unique(node):
                self._visit(one, rows, going[node == one], bounds, best, index)
        return index, best

    def _visit(self, node: int, rows: np.ndarray, at: np.ndarray, bounds: np.ndarray,
               best: np.ndarray, index: np.ndarray) -> None:
        for point in self.points[node]:
            distance = ((rows[at] - self.centroids[point]) ** 2).sum(axis=1)
            closer = (distance < best[at]) | ((distance == best[at]) & (point < index[at]))
            best[at[closer]], index[at[closer]] = distance[closer], point
        for branch, least, most in self.branches[node]:
            away = np.sqrt(distance)
            bounds[at, branch] = np.maximum(0, np.maximum(away - most, least - away) - _ROUNDING * (away + most))


def first_centroids(vectors: DataFrame, clusters: int, length: int, scale: int, seed: str) -> np.ndarray:
    """The vectors whose vec_id has the smallest hash, in order of hash."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (vectors.select(drawn.alias("drawn"), "embedding").orderBy("drawn", "embedding")
             .limit(clusters).collect())
    return quantised(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), length, scale)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64,
            length: int = 64, seed: str = "1") -> DataFrame:
    """The cluster of each vector, and how far it is from its centroid.

    ``vectors`` has vec_id and embedding; components become floor(scale * x).  The
    centroids start from vectors drawn by a hash of ``seed`` and vec_id and move for
    ``rounds``.  Returns vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256.

    Rows without a vec_id take no part, nor do vectors that are null, not of ``length``
    components, or hold a null or non-finite one.  Rows that repeat a vec_id each count;
    fewer rows than ``clusters`` make fewer clusters, and none give no rows.  Other
    columns are ignored.  Components too large for exact distances are an error.
    """
    rows = usable_vectors(vectors, length).select("vec_id", "embedding")
    centroids = first_centroids(rows, clusters, length, scale, seed)
    if len(centroids):
        centroids = refine(rows, centroids[None], rounds, scale, VantagePointTree)[0]
    tree = VantagePointTree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, distance = assigned(quantised(batch.column("embedding"), length, scale), [tree])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(index[:, 0], pa.int32()), pa.array(distance[:, 0], pa.int64())],
                    ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = materialize(rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"))
    sums = {r["cluster"]: r["inertia"]
            for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per cluster, and the number of clusters is a parameter.
    described = found.sparkSession.createDataFrame(
        [(i, inertia, sum(sums.values()), hashlib.sha256(decimal_text(centroids[i]).encode()).hexdigest())
         for i, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(described), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clusters of all embeddings."""
    return cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
