"""Top-k search against a brute-force version."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.topk import nearest_embeddings, top_k

SCHEMA = "vec_id long, embedding array<float>"


def brute(rows, is_query, k=5, scale=256):
    vectors = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            q = tuple(math.floor(scale * float(np.float32(x))) for x in v)
            vectors[i] = min(vectors.get(i, q), q)
    out = set()
    for a in filter(is_query, vectors):
        scored = sorted((-sum(x * y for x, y in zip(vectors[a], v)), b) for b, v in vectors.items() if b != a)
        out |= {(a, rank, b, -s) for rank, (s, b) in enumerate(scored[:k], 1)}
    return out


def test_whole_table(spark, tables_root):
    path = f"{tables_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = nearest_embeddings(spark, path).collect()
    assert {tuple(r) for r in got} == brute(rows, lambda i: i % 50 == 0) and len(got) > 40


def test_odd_vectors_ties_and_blocks(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 6) / 4]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 340)] + [(7, [9.0] * 6), (5, rows[5][1])]
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [float("inf")]), (404, []), (405, [3.0])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("v", F.lit(1)).withColumn("qb", F.lit(1))
    for block_rows in (8192, 64):
        got = {tuple(r) for r in top_k(frame, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect()}
        assert got == brute(rows, lambda i: i % 5 == 0)


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert top_k(one, F.lit(True)).count() == 0 and top_k(one.limit(0), F.lit(True)).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [0.5])], SCHEMA)
    assert [tuple(r) for r in top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]


def test_large_components_count_in_full(spark):
    rows = [(0, [9000.0, -1.0]), (1, [5000.0, 0.0]), (2, [9000.0, 3.0]), (3, [1e5, 1e5]), (4, [1e5, 100000.0078125])]
    got = {tuple(r) for r in top_k(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()}
    assert got == brute(rows, lambda i: True)
    with pytest.raises(Exception, match="too large"):
        top_k(spark.createDataFrame([(0, [1e12]), (1, [1e12])], SCHEMA), F.lit(True)).collect()
