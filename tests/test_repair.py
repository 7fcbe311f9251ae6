"""Repairs on rows built here: quarantined rows, county names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.operators import repair
from dimforge.operators.scrub import EMERGENCY_UNMAPPED, scrub_hospital
from dimforge.plans import queries

from tests.test_scrub import RULES, STAGED, hospital


def test_release_repairs_spelling_and_keeps_the_rest(spark):
    rows = [hospital("1", zip_code=" 35233\t"), hospital("2", zip_code="35233-1234"), hospital("3", zip_code="352331234"),
            hospital("4", zip_code="1234"), hospital("5", zip_code="35-233"), hospital("6", zip_code=None),
            hospital("7", em=" YES "), hospital("8", bi="no"), hospital("9", em="Maybe", zip_code="1234"),
            hospital("10", em="unknown"), hospital("10", em="unknown"), hospital("11", em=None), hospital("12")]
    scrubbed = scrub_hospital(spark.createDataFrame(rows, STAGED), RULES)
    out = repair.release_quarantined(scrubbed.where("status = 'rejected'"), RULES)
    found = {r["facility_id"]: r for r in out.collect()}
    assert out.count() == 12 and "12" not in found
    assert {f: r["zip_code"] for f, r in found.items() if r["status"] == "released"} == {
        "1": "35233", "2": "35233", "3": "35233", "4": "01234", "7": "35233", "8": "35233"}
    assert (found["7"]["emergency_flag"], found["8"]["birthing_friendly_flag"]) == (1, 0)
    assert found["9"]["reason"] == EMERGENCY_UNMAPPED != found["9"]["first_reason"]
    assert found["9"]["record_hash"] is None and found["5"]["zip_code"] == "35-233"


def test_plain_county_names(spark):
    names = {"DE KALB COUNTY": "dekalb", "DeKalb": "dekalb", "Doña Ana County ": "donaana", "Doña Ana": "donaana",
             "St. John the Baptist Parish": "stjohnthebaptist", "Countyline": "countyline", "County": "", "": "", None: None,
             "Parish County": "parish"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r[0]: r[1] for r in df.select("n", repair.plain_county_name(F.col("n"))).collect()} == names


def test_hospitals_find_their_only_county(spark):
    day = dt.date(2025, 1, 1)
    hospitals = spark.createDataFrame(
        [("1", day, "AL", "DE KALB COUNTY"), ("2", day, "AL", "dekalb"), ("3", day, "AL", "ST CLAIR"),
         ("4", day, "AL", None), ("5", day, "GA", "DE KALB")],
        "facility_id string, batch_date date, state_code string, county_name string")
    counties = spark.createDataFrame(
        [("01", "AL", "DeKalb"), ("02", "AL", "St. Clair"), ("03", "AL", "Saint Clair"), ("04", "AL", "St.Clair")],
        "fips_code string, state_code string, county_name string").selectExpr(
        "*", "cast(fips_code as long) as county_dim_id", "cast(20 as decimal(6,4)) as poverty_rate",
        "cast(75000 as decimal(12,2)) as median_household_income", "cast(null as decimal(6,4)) as deep_poverty_rate")
    snap = counties.withColumn("as_of_date", F.lit(day))
    out = {r["facility_id"]: tuple(r)[3:] for r in repair.repair_counties(hospitals, snap, counties).collect()}
    nothing = (None, None, None)
    assert out == {"1": (1, "01", "DeKalb", Decimal("2.80")), "3": (2, *nothing), "4": (0, *nothing), "5": (0, *nothing)}


def test_area_totals_add_up(spark, tables_root):
    rows = queries.access_and_risk_by_area(spark, f"{tables_root}/sf0.001").groupBy("date_dim_id").pivot(
        "level", ["state", "region", "nation"]).sum("hospitals", "scored_hospitals").collect()
    for r in rows:
        assert len({r[f"{level}_sum(hospitals)"] for level in ("state", "region", "nation")}) == 1
        assert len({r[f"{level}_sum(scored_hospitals)"] for level in ("state", "region", "nation")}) == 1
