"""Approximate aggregates, sampling and models, checked against exact or
brute-force answers on the sf0.01 tables (or rows built here)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from dimforge.operators import approx, learn
from dimforge.plans import queries as q
from dimforge.plans.warehouse import Warehouse


def test_approx_distinct_within_tolerance_and_exact_when_small(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).cast("string").alias("g"),
                                      (F.col("id") % 7001).alias("v"))
    small = spark.createDataFrame([(None, 1), (None, 2), ("x", 5)], "g string, v long")
    got = {r["g"]: r["n"] for r in approx.approx_distinct(df.unionByName(small), ["g"], "v", "n").collect()}
    exact = defaultdict(set)
    for r in df.unionByName(small).collect():
        exact[r["g"]].add(r["v"])
    for g, values in exact.items():
        if len(values) < 100:
            assert got[g] == len(values)
        else:
            assert abs(got[g] - len(values)) <= 0.05 * len(values)


def test_approx_quantiles_rank_tolerance(spark, tables_root):
    out = q.approx_income_quantiles_by_state(spark, f"{tables_root}/sf0.01").collect()
    cur = Warehouse(spark, f"{tables_root}/sf0.01").county_current.filter(
        F.col("median_household_income").isNotNull()).collect()
    by_state = defaultdict(list)
    for r in cur:
        by_state[r["state_code"]].append(r["median_household_income"])
    for r in out:
        values = sorted(by_state[r["state_code"]])
        n = len(values)
        assert r["n"] == n
        for qq, col in ((0.25, "income_q1"), (0.5, "income_median"), (0.75, "income_q3")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_per_group_law(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id"))
    tiny = spark.createDataFrame([(9, 1), (9, 1)], "g long, id long")
    out = approx.sample_per_group(df.unionByName(tiny), "g", 100).collect()
    counts = Counter(r["g"] for r in out)
    assert counts == {0: 100, 1: 100, 2: 100, 9: 2}
    assert all(r["sample_size"] == counts[r["g"]] for r in out)
    assert all(r["id"] % 3 == r["g"] for r in out if r["g"] != 9)


def test_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(50, 10, 200)
    x2 = rng.normal(15, 4, 200)
    y = 1.5 + 0.02 * x1 - 0.1 * x2 + rng.normal(0, 0.3, 200)
    rows = [("A", float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)]
    rows += [("B", 1.0, 2.0, 3.0)] * 5
    df = spark.createDataFrame(rows, "region string, x1 double, x2 double, y double")
    from dimforge.operators.learn import least_squares_2
    fit = {r["region"]: r for r in least_squares_2(df, "region", "y", "x1", "x2").collect()}
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x1, x2]), y, rcond=None)
    a = fit["A"]
    assert np.allclose([a["intercept"], a["income_coef"], a["poverty_coef"]], coef, atol=1e-8)
    assert fit["B"]["income_coef"] is None and fit["B"]["n"] == 5


def test_segments_laws(spark, tables_root):
    out = q.county_segments(spark, f"{tables_root}/sf0.01").collect()
    measures = ["median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate"]
    cur = {r["fips_code"]: [float(r[m]) for m in measures] for r in
           Warehouse(spark, f"{tables_root}/sf0.01").county_current.dropna(subset=measures).collect()}
    assert set(cur) == {r["fips_code"] for r in out}
    x = np.array(list(cur.values()))
    mean, sd = x.mean(axis=0), x.std(axis=0)
    z = {f: (np.array(v) - mean) / sd for f, v in cur.items()}
    cents = {}
    for r in out:
        cents[r["segment"]] = np.array([r["centroid_income"], r["centroid_poverty"],
                                        r["centroid_child_poverty"], r["centroid_deep_poverty"]])
    assert sorted(cents) == list(range(6))
    members = defaultdict(list)
    for r in out:
        members[r["segment"]].append(z[r["fips_code"]])
        d = [float(np.sum((z[r["fips_code"]] - cents[j]) ** 2)) for j in range(6)]
        assert d[r["segment"]] <= min(d) + 1e-9
    for j, pts in members.items():
        assert np.allclose(np.mean(pts, axis=0), cents[j], atol=1e-9)


def test_rating_prediction_beats_median(spark, tables_root):
    base = f"{tables_root}/sf0.01"
    pred = {r["facility_id"]: r["predicted_rating"] for r in q.rating_prediction(spark, base).collect()}
    dim = {r["facility_id"]: r["overall_rating_2025"] for r in
           Warehouse(spark, base).hospital_dim.collect()}
    assert all(1 <= p <= 5 for p in pred.values())
    train = [dim[f] for f in pred if dim[f] is not None and not f.endswith("0")]
    held = [(pred[f], dim[f]) for f in pred if dim[f] is not None and f.endswith("0")]
    median = float(np.median(train))
    mae_model = np.mean([abs(p - y) for p, y in held])
    mae_median = np.mean([abs(median - y) for _, y in held])
    assert mae_model < mae_median


def test_fewer_distinct_points_than_segments(spark):
    rows = [(str(i), i % 3, 2.0 * (i % 3)) for i in range(12)]
    frame = spark.createDataFrame(rows, "key string, a long, b double")
    found, centers = learn.kmeans_segments(frame, "key", ["a", "b"])
    assert len(centers) == 3 and {(int(r["key"]) % 3, r["segment"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_rating_model_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def hospital_type(number):
        computed.add(1)
        return f"type {number % 2}"

    measures = ["median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate"]
    rows = spark.range(40).select(
        F.col("id").cast("string").alias("facility_id"), hospital_type("id").alias("hospital_type_normalized"),
        F.lit("NON_PROFIT").alias("ownership_group"), *[F.col("id").cast("double").alias(m) for m in measures],
        F.lit(True).alias("emergency_flag_2025"), F.lit(None).cast("boolean").alias("birthing_friendly_flag_2025"),
        (F.col("id") % 5 + 1).cast("int").alias("rating"))
    scored = learn.fit_and_score_ratings(rows, "rating", F.col("facility_id").endswith("0")).collect()
    assert len(scored) == 40 and all(1 <= r["predicted_rating"] <= 5 for r in scored)
    assert computed.value == 40
