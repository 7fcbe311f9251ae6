"""Failures that must leave published data alone, and rules at their edges.  All rows
are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dimforge.operators.approx import approx_distinct
from dimforge.operators.dimensions import batch_calendar
from dimforge.operators.quality import check_table, checks_after_each_batch, county_dim_checks


def test_every_overlapping_pair_counts(spark):
    day = lambda d: dt.date(2024, 1, d)
    rows = [(1, "a", day(1), day(9), "N"), (2, "a", day(2), day(8), "N"), (3, "a", day(3), day(7), "Y"), (4, "b", day(1), day(9), "Y")]
    dim = spark.createDataFrame(rows, "county_dim_id long, fips_code string, scd2_start_date date, scd2_end_date date, current_flag string")
    found = {r["check_name"]: r["violations"] for r in check_table(county_dim_checks(dim)).collect()}
    assert found["county_ranges_disjoint"] == 3


def test_distinct_counts_are_exact_for_small_groups(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") < 99, "small").otherwise("large").alias("g"), "id")
    got = {r["g"]: r["n"] for r in approx_distinct(rows, ["g"], "id", "n").collect()}
    assert got["small"] == 99 and abs(got["large"] - 199_901) < 0.05 * 199_901


def test_checks_name_the_batch_that_broke_them(spark):
    """Two facilities under one id from the second batch on, a county without a current
    version in the second batch only, and a fact of an unknown type."""
    first, second, third = (dt.date(2024, m, 1) for m in (1, 4, 7))
    frame = spark.createDataFrame
    calendar = batch_calendar(frame([(first,), (second,), (third,)], "batch_date date"))
    county = frame([(1, "a", "A", first, dt.date(2024, 3, 31)), (2, "a", "A", third, dt.date(9999, 12, 31)),
                    (3, "b", None, first, dt.date(9999, 12, 31))],
                   "county_dim_id long, fips_code string, county_name string, scd2_start_date date, scd2_end_date date")
    hospitals = frame([("h", first, first, "H", "x" * 256, "C", "A"), ("i", second, second, "I", "x", "C", "A"),
                       ("i", second, second, "I", "x", "C", "A")],
                      "facility_id string, batch_date date, first_batch_date date, hospital_name string, address string, "
                      "city string, county_name string")
    keys = frame([("h", 1), ("i", 2)], "facility_id string, hospital_dim_id long")
    states = frame([("AL", first, first)], "state_code string, batch_date date, first_batch_date date")
    fact = frame([(20240101, 20240101, 1, 1, 1), (20240701, 20240701, 1, 2, 9)], "date_dim_id int, fact_insert_date_dim_id int, "
                 "hospital_dim_id long, county_dim_id long, hospital_type_dim_id long")
    checks = checks_after_each_batch(
        calendar, county, hospitals, keys, states, frame([("AL", 1)], "state_code string, state_dim_id long"),
        frame([(1,)], "hospital_type_dim_id long"), frame([(1,)], "hospital_ownership_dim_id long"),
        frame([(20240101,), (20240701,)], "date_dim_id int"), fact,
        frame([(20240101, 1, -1), (20240101, 1, None)], "date_dim_id int, state_dim_id long, hospital_ownership_dim_id long"))
    rows = checks.collect()
    assert len(rows) == 3 * 11
    broken = {(r["check_name"], r["batch_date"]): (r["rows_checked"], r["violations"], r["broken_since"])
              for r in rows if r["violations"]}
    always = lambda name, sizes, since=first: {(name, d): (n, 1, since) for d, n in zip((first, second, third), sizes)}
    assert broken == {
        **always("county_dim_not_null", (2, 2, 3)), **always("hospital_dim_lengths", (1, 3, 3)),
        **always("state_fact_references", (2, 2, 2)),
        ("county_dim_one_current", second): (2, 1, second),
        ("hospital_dim_key", second): (3, 1, second), ("hospital_dim_key", third): (3, 1, second),
        ("hospital_fact_references", third): (2, 1, third)}
