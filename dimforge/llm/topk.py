"""Exact top-k inner-product search by sorted lists without random access.

In every block of vectors each dimension is a list sorted by value.  The lists are
read from both ends at the same pace, so they serve queries of either sign.  What
was read gives each vector a partial score; the values at the reading points bound
what is still unread.  Reading stops when no vector outside the candidates can
reach the k-th best lower bound; only then are the candidates' scores resolved.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def best_in_block(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int,
                  rounds: int = 4) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the row numbers and scores of every row that may be among
    its ``k`` best.  ``own[q, r]`` marks rows that are no candidates of q.

    Queries and rows hold integers.  Bounds are computed in doubles, and kept apart by
    more than their rounding; scores are exact."""
    n, dims = rows.shape
    whole_queries, whole_rows = queries, rows
    queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    largest = np.abs(rows).max(initial=0)
    if largest * np.abs(queries).max(initial=0) * dims >= 2.0 ** 63:
        raise ValueError("components are too large for inner products in 64 bits")
    rounding = np.abs(queries).sum(axis=1) * largest * dims * 2.0 ** -51
    order = np.argsort(rows, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    values = np.take_along_axis(rows, order, axis=0)
    open_, found = np.arange(len(queries)), [None] * len(queries)
    for step in range(1, rounds + 1):
        depth = ceil(n * step / (2 * rounds))
        unread = (place >= depth) & (place < n - depth)
        low, high = values[min(depth, n - 1)], values[max(n - 1 - depth, 0)]
        q = queries[open_]
        partial = np.where(unread, 0, rows) @ q.T
        gap = unread.astype(np.float64)
        most = np.maximum(q * low, q * high)
        least = np.minimum(q * low, q * high)
        lower = np.where(own[open_].T, -np.inf, partial + gap @ least.T - rounding[open_])
        upper = np.where(own[open_].T, -np.inf, partial + gap @ most.T + rounding[open_])
        bar = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(q), -np.inf)
        inside = (upper >= bar) & (upper > -np.inf)
        ready = (inside.sum(axis=0) <= 4 * k) | (step == rounds)
        for j in np.flatnonzero(ready):
            picked = np.flatnonzero(inside[:, j])
            found[open_[j]] = (picked, whole_rows[picked] @ whole_queries[open_[j]])
        open_ = open_[~ready]
        if not len(open_):
            break
    return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Quantised vectors as rows; missing components at the end are 0."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best ``k`` rows of one block for each query of one block."""
        queries, rows = (x.assign(v=x["v"].map(tuple)).sort_values(["vec_id", "v"])
                         .drop_duplicates("vec_id") for x in (queries, rows))
        out = []
        if len(queries) and len(rows):
            width = max(x["v"].map(len).max() for x in (queries, rows))
            ids, data = rows["vec_id"].to_numpy(), _matrix(rows["v"], width)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                own = part["vec_id"].to_numpy()[:, None] == ids[None]
                for query_id, (picked, scores) in zip(
                        part["vec_id"], best_in_block(_matrix(part["v"], width), data, own, k), strict=True):
                    best = np.lexsort((ids[picked], -scores))[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[picked][best],
                                             "score": scores[best].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
          block_rows: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; components become floor(scale * x).
    Returns query_id, rank (from 1), vec_id, score; equal scores go to the smaller
    vec_id.  Vectors that are null or hold a null or non-finite component take no
    part.  Shorter vectors count as ending in zeros.  Of rows that repeat a vec_id
    the one with the smallest vector counts.  No rows, or no other vector, give no rows.
    Components too large for exact scores in 64 bits are an error.

    Queries and candidates are dealt into blocks of about ``block_rows``; every
    pair of blocks is one group, and a query's best rows of all blocks are merged.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.where(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull())
            .withColumn("asked", F.coalesce(is_query, F.lit(False)))
            .select("vec_id", "asked", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    n = vectors.agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries")).first()
    q_blocks, r_blocks = (max(1, ceil(x / block_rows)) for x in (n["queries"], n["rows"]))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("asked").select("vec_id", "v", block(q_blocks).alias("qb"), every(r_blocks).alias("rb"))
    others = rows.select("vec_id", "v", block(r_blocks).alias("rb"), every(q_blocks).alias("qb"))
    found = (queries.groupBy("qb", "rb").cogroup(others.groupBy("qb", "rb"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
