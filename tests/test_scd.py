"""Slowly changing dimensions: the closed form over all batches equals
merging the batches one at a time, on random histories built here, plus the
named cases (A -> B -> A, absent keys, repeats, conflicts)."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dimforge.operators import scd

BATCHES = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1),
           dt.date(2025, 1, 1)]
CLEAN_COUNTY = ("batch_date date, fips_code string, state_code string, county_name string, "
                "median_household_income string, poverty_rate string, poverty_rate_0_17 string, "
                "deep_poverty_rate string, record_hash string")
VALUES = [("50000", "10.5", "12", "3"), ("62000.0", "21", "30.25", "7"), ("81000", "5", "6", "15.5")]


def county_row(d, fips, values):
    h = hashlib.sha256(("|".join((fips,) + values)).encode()).hexdigest()
    return (d, fips, "AL", f"County {fips}") + values + (h,)


def random_county_history(seed):
    rnd = random.Random(seed)
    rows = []
    for d in BATCHES:
        for fips in ("1001", "1003", "1005", "10007", "20"):
            if rnd.random() < 0.25:
                continue
            rows.append(county_row(d, fips, VALUES[rnd.randrange(len(VALUES))]))
            if rnd.random() < 0.2:
                rows.append(rows[-1])
    return rows


def collect_sorted(df, key):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple(str(r[k]) for k in key))


@pytest.mark.parametrize("seed", [1, 2])
def test_scd2_closed_form_equals_batch_merges(spark, seed):
    rows = random_county_history(seed)
    clean = spark.createDataFrame(rows, CLEAN_COUNTY)
    closed = scd.county_dim(clean).select(*scd.COUNTY_DIM_COLUMNS)
    dim = None
    for d in BATCHES:
        batch = clean.filter(F.col("batch_date") == F.lit(d))
        dim = scd.scd2_merge(dim, batch, d).cache()
    key = ["fips_code", "scd2_start_date"]
    assert collect_sorted(closed, key) == collect_sorted(dim, key)


def test_scd2_a_b_a_gives_three_versions(spark):
    rows = [county_row(BATCHES[0], "1001", VALUES[0]), county_row(BATCHES[1], "1001", VALUES[1]),
            county_row(BATCHES[2], "1001", VALUES[0]), county_row(BATCHES[3], "1003", VALUES[0])]
    dim = collect_sorted(scd.county_dim(spark.createDataFrame(rows, CLEAN_COUNTY)),
                         ["fips_code", "scd2_start_date"])
    v = [r for r in dim if r["fips_code"] == "1001"]
    assert [r["current_flag"] for r in v] == ["N", "N", "Y"]
    assert v[0]["scd2_end_date"] == BATCHES[1] - dt.timedelta(days=1)
    assert v[2]["scd2_end_date"] == dt.date(9999, 12, 31)
    assert [r["county_dim_id"] for r in dim] == [1, 2, 3, 4]


def test_scd2_conflicting_hashes_in_one_batch_fail(spark):
    rows = [county_row(BATCHES[0], "1001", VALUES[0]),
            county_row(BATCHES[0], "1001", VALUES[1])[:2] + ("AL", "Other name") + VALUES[1] + ("x",)]
    with pytest.raises(Exception, match="conflicting county rows"):
        scd.county_dim(spark.createDataFrame(rows, CLEAN_COUNTY)).collect()


CLEAN_HOSPITAL = ("facility_id string, batch_date date, loaded_at timestamp, facility_name string, "
                  "address string, city_town string, state_code string, zip_code string, "
                  "county_parish string, hospital_type string, hospital_ownership string, "
                  "hospital_overall_rating string, emergency_flag int, birthing_friendly_flag int, "
                  "ownership_group string, hospital_type_normalized string, record_hash string")


def hospital_row(fid, d, e, b, r, minute=0, name=None):
    parts = [fid] + [str(x) for x in (e, b) if x is not None] + ([r] if r is not None else [])
    h = hashlib.sha256("|".join(parts).encode()).hexdigest()
    return (fid, d, dt.datetime(d.year, d.month, 2, 0, minute), name or f"H {fid}", "ADDR", "CITY",
            "AL", "35233", "JEFFERSON", "Acute Care Hospitals", "Proprietary", r, e, b, "FOR_PROFIT",
            "ACUTE_CARE", h)


def random_hospital_history(seed):
    rnd = random.Random(seed)
    rows = []
    for d in BATCHES:
        for fid in ("010001", "010002", "010005", "050137"):
            if rnd.random() < 0.25:
                continue
            e, b = rnd.choice([1, 0]), rnd.choice([1, 0, None])
            r = rnd.choice(["3", "4", "Not Available", None])
            rows.append(hospital_row(fid, d, e, b, r, name=f"H {fid} {d}"))
            if rnd.random() < 0.3:
                e2 = 1 - e
                rows.append(hospital_row(fid, d, e2, b, r, minute=30, name=f"H {fid} {d}"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_scd3_closed_form_equals_batch_merges(spark, seed):
    clean = spark.createDataFrame(random_hospital_history(seed), CLEAN_HOSPITAL)
    states = scd.hospital_states(clean)
    closed = scd.hospital_dim(states, scd.hospital_keys(states))
    dim = None
    for d in BATCHES:
        dim = scd.scd3_merge(dim, clean.filter(F.col("batch_date") == F.lit(d))).cache()
    assert collect_sorted(closed, ["facility_id"]) == collect_sorted(dim, ["facility_id"])


def test_scd3_shift_and_descriptive_columns(spark):
    rows = [hospital_row("010012", BATCHES[0], 1, 0, "5", name="FIRST NAME"),
            hospital_row("010012", BATCHES[1], 0, 1, "3", name="SECOND NAME"),
            hospital_row("010001", BATCHES[1], 1, 1, "1")]
    states = scd.hospital_states(spark.createDataFrame(rows, CLEAN_HOSPITAL))
    dim = {r["facility_id"]: r for r in scd.hospital_dim(states, scd.hospital_keys(states)).collect()}
    h = dim["010012"]
    assert h["hospital_name"] == "FIRST NAME"
    assert (h["emergency_flag_2025"], h["birthing_friendly_flag_2025"], h["overall_rating_2025"]) == (False, True, 3)
    assert (h["emergency_flag_2024"], h["birthing_friendly_flag_2024"], h["overall_rating_2024"]) == (True, False, 5)
    assert dim["010001"]["overall_rating_2024"] is None
    assert (h["hospital_dim_id"], dim["010001"]["hospital_dim_id"]) == (1, 2)


def test_scd3_takes_the_greatest_of_tied_rows(spark):
    """Rows are compared column by column, a missing value being the lowest."""
    rows = [hospital_row("010001", BATCHES[0], 1, 1, "3", name="A NAME"),
            hospital_row("010001", BATCHES[0], 0, 1, "2", name="B NAME"),
            hospital_row("010001", BATCHES[0], 0, 1, None, name="B NAME")]
    for order in (rows, rows[::-1]):
        states = scd.hospital_states(spark.createDataFrame(order, CLEAN_HOSPITAL))
        dim = scd.hospital_dim(states, scd.hospital_keys(states)).collect()
        assert [(r["hospital_name"], r["emergency_flag_2025"], r["overall_rating_2025"]) for r in dim] == [
            ("B NAME", False, 2)]


STATE_REF = ("batch_date date, state_code string, state_name string, census_region string, "
             "population long")


@pytest.mark.parametrize("seed", [1, 2])
def test_scd1_closed_form_equals_batch_merges(spark, seed):
    rnd = random.Random(seed)
    ref, clean = [], []
    for d in BATCHES:
        for code in ("AL", "CA", "TX", "GU"):
            ref.append((d, code, rnd.choice([f"Name {code}", f"Renamed {code}"]),
                        rnd.choice(["South", None]), rnd.choice([100, 0, None])))
            if rnd.random() < 0.7:
                clean.append(county_row(d, f"{code}1", VALUES[0])[:2] + (code,) + county_row(d, "1", VALUES[0])[3:])
    ref_df = spark.createDataFrame(ref, STATE_REF)
    clean_df = spark.createDataFrame(clean, CLEAN_COUNTY)
    presence = scd.state_presence(clean_df, ref_df)
    closed = scd.state_dim(presence, scd.state_keys(presence))
    dim = None
    for d in BATCHES:
        states = (clean_df.filter(F.col("batch_date") == F.lit(d)).select("batch_date", "state_code")
                  .distinct().join(ref_df, ["batch_date", "state_code"]))
        if states.count() == 0:
            continue
        dim = scd.scd1_merge(dim, states).cache()
    assert collect_sorted(closed, ["state_code"]) == collect_sorted(dim, ["state_code"])


def test_reports_resolve_tied_corrections_by_content_order(spark):
    a = hospital_row("010001", BATCHES[0], 1, 1, "3", name="A NAME")
    b = hospital_row("010001", BATCHES[0], 0, 1, "3", name="B NAME")
    rows = scd.latest_per_batch(spark.createDataFrame([a, b, b], CLEAN_HOSPITAL)).collect()
    assert len(rows) == 1 and rows[0]["facility_name"] == "B NAME"
