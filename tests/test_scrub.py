"""Scrub scenarios on rows built here: the first failing rule wins, clean rows
get flags, groups and hashes, and clean + rejected = input."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from dimforge.operators.reshape import pivot_attributes
from dimforge.operators.scrub import (
    BIRTHING_UNMAPPED, EMERGENCY_UNMAPPED, INVALID_STATE, NON_NUMERIC, OUT_OF_RANGE,
    quarantine_payload, scrub_county, scrub_hospital,
)

STAGED = ("facility_id string, facility_name string, address string, city_town string, "
          "state_code string, zip_code string, county_parish string, telephone_number string, "
          "hospital_type string, hospital_ownership string, emergency_services string, "
          "birthing_friendly_designation string, hospital_overall_rating string, "
          "batch_date date, loaded_at timestamp")

RULES = {
    "emergency": [("Yes", 1), ("No", 0), ("Unknown", 9), ("Not Available", None)],
    "birthing": [("Yes", 1), ("No", 0)],
    "ownership": [("voluntary non-profit - private", "NON_PROFIT"), ("proprietary", "FOR_PROFIT"),
                  ("government - hospital district or authority", "GOVERNMENT")],
    "type": [("Acute Care", "ACUTE_CARE"), ("Critical Access", "CRITICAL_ACCESS")],
}


def hospital(fid, zip_code="35233", em="Yes", bi="Yes", rating="3", owner="Proprietary",
             htype="Acute Care Hospitals"):
    import datetime as dt
    return (fid, "NAME " + fid, "1 MAIN ST", "CITY", "AL", zip_code, "JEFFERSON", "(205) 555-0100",
            htype, owner, em, bi, rating, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, 3, 4, 5))


def test_hospital_rules_in_order(spark):
    rows = [
        hospital("010001"),
        hospital("999991", zip_code="1234"),
        hospital("999992", em="Maybe"),
        hospital("999993", bi="Maybe"),
        hospital("999994", zip_code=None, em="Maybe"),
        hospital("999995", em=None),
        hospital("999996", em="Unknown"),
        hospital("999997", em="Not Available"),
        hospital("010002", bi=None, owner="  ", htype=None),
        hospital("010003", owner="Tribal", htype="Psychiatric"),
    ]
    out = {r["facility_id"]: r for r in
           scrub_hospital(spark.createDataFrame(rows, STAGED), RULES).collect()}
    assert out["010001"]["status"] == "clean"
    assert out["010001"]["record_hash"] == hashlib.sha256(b"010001|1|1|3").hexdigest()
    assert (out["010001"]["ownership_group"], out["010001"]["hospital_type_normalized"]) == \
        ("FOR_PROFIT", "ACUTE_CARE")
    assert out["999991"]["reason"] == "zip code must be exactly 5 characters"
    assert out["999992"]["reason"] == EMERGENCY_UNMAPPED
    assert out["999993"]["reason"] == BIRTHING_UNMAPPED
    assert out["999994"]["reason"] == "zip code is null"
    for fid in ("999995", "999996", "999997"):
        assert out[fid]["reason"] == EMERGENCY_UNMAPPED
    assert out["010002"]["status"] == "clean"
    assert out["010002"]["birthing_friendly_flag"] is None
    assert out["010002"]["ownership_group"] is None
    assert out["010002"]["hospital_type_normalized"] is None
    assert out["010002"]["record_hash"] == hashlib.sha256(b"010002|1|3").hexdigest()
    assert (out["010003"]["ownership_group"], out["010003"]["hospital_type_normalized"]) == \
        ("OTHER", "OTHER")
    for fid in ("999991", "999992"):
        assert out[fid]["emergency_flag"] is None and out[fid]["record_hash"] is None


def test_quarantine_payload_keeps_nulls(spark):
    rows = spark.createDataFrame([hospital("999994", zip_code=None)], STAGED)
    rejected = scrub_hospital(rows, RULES)
    payload = quarantine_payload(rejected, rows.columns + ["reason"], None).first()
    assert '"zip_code":null' in payload["row_data"]
    assert '"reason":"zip code is null"' in payload["row_data"]


COUNTY = "batch_date date, fips_code string, state_code string, county_name string, attribute string, value string"


def county_lines(fips, state, name, income, pov, child, deep, extra=True):
    import datetime as dt
    d = dt.date(2025, 1, 1)
    out = []
    for attr, value in (("Median_HH_Inc_ACS", income), ("Poverty_Rate_ACS", pov),
                        ("Poverty_Rate_0_17_ACS", child), ("Deep_Pov_All", deep)):
        if value is not False:
            out.append((d, fips, state, name, attr, value))
    if extra:
        out.append((d, fips, state, name, "MedHHInc", "1"))
    return out


def test_pivot_text_maximum_and_empty_groups(spark):
    import datetime as dt
    lines = (county_lines("1001", "AL", "Autauga", "62660", "13.5785", "18.6739", "6.2502")
             + [(dt.date(2025, 1, 1), "1001", "AL", "Autauga", "Poverty_Rate_ACS", "9")]
             + [(dt.date(2025, 1, 1), "1001", "AL", "Autauga", "Poverty_Rate_ACS", "")]
             + [(dt.date(2025, 1, 1), "7", "AL", "Only Extra", "PCTPOVALL", "5")]
             + [(dt.date(2025, 1, 1), None, None, None, "Deep_Pov_All", "2")])
    keys = ["batch_date", "fips_code", "state_code", "county_name"]
    out = {r["fips_code"]: r for r in
           pivot_attributes(spark.createDataFrame(lines, COUNTY), keys, "attribute", "value").collect()}
    assert out["1001"]["poverty_rate"] == "9"
    assert out["1001"]["median_household_income"] == "62660"
    assert out["7"]["poverty_rate"] is None and out["7"]["median_household_income"] is None
    assert out[None]["deep_poverty_rate"] == "2"


def test_county_scrub_strict_and_lenient(spark):
    import datetime as dt
    lines = (county_lines("1000", "AL", "Alabama", "54943", "15.78505", "22.2619", "7.0773")
             + county_lines("1001", "AL", "Autauga", "62660.0", "13.5785", "18.6739", "6.2502")
             + county_lines("1002", "AL", "Bad", "1e3", "13.5", "18.6", "6.2")
             + county_lines("1003", "US", "Nation", "1", "1", "1", "1")
             + county_lines("1004", "AL", "Hundred", "1", "99.99995", "1", "1")
             + county_lines("1005", "AL", "Missing", "1", "1", "1", False))
    keys = ["batch_date", "fips_code", "state_code", "county_name"]
    pivot = pivot_attributes(spark.createDataFrame(lines, COUNTY), keys, "attribute", "value")
    ref = spark.createDataFrame([(dt.date(2025, 1, 1), "AL", "Alabama", "South", 5)],
                                "batch_date date, state_code string, state_name string, census_region string, population long")
    strict = {r["fips_code"]: r for r in scrub_county(pivot, ref, strict=True).collect()}
    assert strict["1000"]["status"] == "clean"
    assert strict["1000"]["record_hash"] == hashlib.sha256(
        b"1000|54943.00|15.7851|22.2619|7.0773").hexdigest()
    assert strict["1000"]["record_hash"].startswith("817f46002628ae47")
    assert strict["1001"]["record_hash"].startswith("e5ac5b159f2f9dff")
    assert strict["1002"]["reason"] == NON_NUMERIC
    assert strict["1003"]["reason"] == INVALID_STATE
    assert strict["1004"]["reason"] == OUT_OF_RANGE
    assert strict["1005"]["reason"] == NON_NUMERIC
    lenient = {r["fips_code"]: r for r in scrub_county(pivot, None, strict=False).collect()}
    assert lenient["1003"]["status"] == "clean"
    assert lenient["1005"]["status"] == "clean"
    assert lenient["1004"]["reason"] == OUT_OF_RANGE
    assert lenient["1001"]["record_hash"] == hashlib.sha256(
        b"62660.0|13.5785|18.6739|6.2502").hexdigest()


def test_clean_plus_rejected_is_input(spark, tables_root):
    from dimforge.plans.warehouse import Warehouse
    w = Warehouse(spark, f"{tables_root}/sf0.001")
    for scrubbed, source in ((w.hospital_scrubbed, w.hospital_staged),
                             (w.county_scrubbed, w.county_pivot)):
        counts = {r["status"]: r["count"] for r in scrubbed.groupBy("status").count().collect()}
        assert sum(counts.values()) == source.count()
        assert scrubbed.filter(F.col("status").isNull()).count() == 0
