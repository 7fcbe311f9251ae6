"""Vector codes and clusters against plain loops over the same rows."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.clusters import VantagePointTree, cluster, embedding_clusters
from dimforge.llm.codes import EqualAverageSearch, compress, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def kept(rows, length, scale):
    """(vec_id, label, integers) of the rows that take part."""
    return [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
            if i is not None and v is not None and len(v) == length
            and all(x is not None and math.isfinite(x) for x in v)]


def closest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))


def moved(vectors, centroids):
    members = defaultdict(list)
    for v in vectors:
        members[closest(v, centroids)[1]].append(v)
    return [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c
            for i, c in enumerate(centroids)]


def sha(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def plain_codes(rows, parts, entries, rounds, scale, length):
    rows = sorted(kept(rows, length, scale), key=lambda r: (r[0], r[2]))
    width = length // parts
    cut = lambda p: [r[2][p * width:(p + 1) * width] for r in rows]
    codes, errors, books = [""] * len(rows), [0] * len(rows), []
    for p in range(parts):
        book = cut(p)[:entries]
        for _ in range(rounds):
            book = moved(cut(p), book)
        books += [x for entry in book for x in entry]
        for i, v in enumerate(cut(p)):
            distance, index = closest(v, book)
            codes[i] += f"{index:02x}"
            errors[i] += distance
    by_label = defaultdict(int)
    for r, e in zip(rows, errors):
        by_label[r[1]] += e
    return sorted((r[0], c, e, by_label[r[1]], sha(books)) for r, c, e in zip(rows, codes, errors))


def plain_clusters(rows, clusters, rounds, scale, length):
    rows = kept(rows, length, scale)
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[2]))
    centroids = [r[2] for r in order[:clusters]]
    for _ in range(rounds):
        centroids = moved([r[2] for r in rows], centroids)
    found = [(r[0], *closest(r[2], centroids)) for r in rows]
    inertia = defaultdict(int)
    for _, distance, index in found:
        inertia[index] += distance
    return sorted((i, index, distance, inertia[index], sum(inertia.values()), sha(centroids[index]))
                  for i, distance, index in found)


def as_tuples(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("search", [EqualAverageSearch, VantagePointTree])
def test_searches_settle_ties_and_repeats(search):
    draw = np.random.default_rng(5)
    for size, width in ((1, 3), (2, 1), (7, 2), (64, 4), (200, 5)):
        entries, rows = draw.integers(-4, 5, (size, width)), draw.integers(-6, 7, (300, width))
        distance = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        index, best = search(entries).nearest(rows)
        assert (index == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_whole_tables(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    assert as_tuples(embedding_codes(spark, path)) == plain_codes(rows, 16, 64, 2, 256, 64)
    assert as_tuples(embedding_clusters(spark, path)) == plain_clusters(rows, 16, 3, 64, 64)


def test_odd_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 4) / 4], i % 3 or None) for i in range(120)]
    rows += [(i, [0.25] * 4, 1) for i in range(120, 200)] + [(7, [5000.0, -9000.0, 1.0, 0.0], 2), rows[5]]
    rows += [(300, None, 1), (301, [1.0, None, 1.0, 1.0], 1), (302, [float("nan")] * 4, 1), (303, [], 1),
             (304, [float("-inf")] * 4, 1), (305, [1.0] * 5, 1), (None, [1.0] * 4, 1)]
    frame = (spark.createDataFrame(rows, SCHEMA).repartition(5)
             .withColumn("code", F.lit(1)).withColumn("cluster", F.lit(1)).withColumn("error", F.lit("x")))
    codes = compress(frame, parts=2, entries=8, length=4).drop("label")
    assert as_tuples(codes) == plain_codes(rows, 2, 8, 2, 256, 4)
    assert as_tuples(cluster(frame, clusters=9, length=4)) == plain_clusters(rows, 9, 3, 64, 4)


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    assert [r["code"] for r in compress(few, parts=1, length=2).collect()] == ["00", "00"]
    assert {r["cluster"] for r in cluster(few, length=2).collect()} == {0}
    for operator in (compress, cluster):
        assert operator(few.limit(0), length=16).count() == 0


def test_too_large_components_are_an_error(spark):
    large = spark.createDataFrame([(1, [1e30, 0.0], 1)], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        cluster(large, length=2)
