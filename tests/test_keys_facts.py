"""Surrogate keys and fact scores."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.operators.facts import (
    availability_score, high_risk_area, quality_score, risk_access_index,
)
from dimforge.operators.keys import assign_keys


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_assign_keys_dense_in_order_whatever_the_partitioning(spark, parts):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("v"),
                                    (F.col("id") % 3).alias("g")).repartition(parts)
    keyed = assign_keys(df, [F.col("g"), F.col("v").desc()], "k", offset=10, num_partitions=parts)
    rows = keyed.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(11, 511))
    assert [(r["g"], -r["v"]) for r in rows] == sorted((r["g"], -r["v"]) for r in rows)


def test_small_frames_are_numbered_too(spark):
    df = spark.range(0, 50).select((49 - F.col("id")).alias("v"))
    keyed = assign_keys(df, [F.col("v")], "k")
    assert [(r["v"], r["k"]) for r in keyed.orderBy("k").collect()] == [(i, i + 1) for i in range(50)]


# Measures of the fixture counties and their expected risk index and flag.
RISK_CASES = [
    ("15.7851", "54943.00", "7.0773", "3.31", 0),
    ("13.5785", "62660.00", "6.2502", "3.00", 0),
    ("9.2049", "64346.00", "4.0434", "2.73", 0),
    ("26.4719", "36422.00", "12.8270", "4.34", 1),
    ("16.9429", "54277.00", "9.0762", "3.41", 0),
    ("13.2366", "52830.00", "5.2912", "3.23", 0),
    ("14.3945", "55870.00", "6.5855", "3.22", 0),
    ("0.0000", "200000.00", "0.0000", "1.00", 0),
    ("99.9999", "0.00", "99.9999", "10.00", 1),
]


@pytest.mark.parametrize("p,i,d,risk,flag", RISK_CASES)
def test_risk_index_and_flag(spark, p, i, d, risk, flag):
    df = spark.createDataFrame([(Decimal(p), Decimal(i), Decimal(d))],
                               "p decimal(6,4), i decimal(12,2), d decimal(6,4)")
    r = df.select(risk_access_index(F.col("p"), F.col("i"), F.col("d")).alias("r"),
                  high_risk_area(F.col("p"), F.col("i"), F.col("d")).alias("h")).first()
    assert r["r"] == Decimal(risk)
    assert r["h"] == flag


@pytest.mark.parametrize("e,b,r,avail,quality", [
    (True, True, 1, "1.0", "1.0"), (False, False, 3, "0.5", "2.1"),
    (False, True, 3, "0.5", "2.3"), (False, True, 5, "0.5", "3.7"),
    (None, None, None, "0.5", None), (True, None, 4, "1.0", "2.9"),
])
def test_scores(spark, e, b, r, avail, quality):
    df = spark.createDataFrame([(e, b, r)], "e boolean, b boolean, r int")
    got = df.select(availability_score(F.col("e")).alias("a"),
                    quality_score(F.col("r"), F.col("b"), F.col("e")).alias("q")).first()
    assert got["a"] == Decimal(avail)
    assert got["q"] == (Decimal(quality) if quality else None)
