"""Mending delivered data: values without a rule, quarantined rows that can be
released, and hospitals whose county name needs another spelling."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import first_match, lookup_flag
from dimforge.operators.facts import county_match_side, risk_access_index
from dimforge.operators.scrub import scrub_hospital


def _strip(c: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


# ---------------------------------------------------------------- missing rules

def unmapped_values(hospital_feed: DataFrame, county_feed: DataFrame, rules: dict,
                    state_ref: DataFrame) -> DataFrame:
    """Every delivered value that its map table does not cover, with the number of
    lines that hold it and the first and last batch they came in.

    Lines are counted per distinct value before any rule is tried, so the rules run
    over a few values however many lines there are.
    """
    value = F.col("source_value")
    given = F.trim(value) != ""
    uncovered = {
        "emergency_service_map": ("emergency_services", _no_flag(value, rules["emergency"])),
        "birthing_friendly_map": ("meets_criteria_for_birthing_friendly_designation",
                                  _no_flag(value, rules["birthing"])),
        "ownership_rules": ("hospital_ownership", given & first_match(
            value, rules["ownership"], None, False).isNull()),
        "type_rules": ("hospital_type", given & first_match(value, rules["type"], None, True).isNull()),
    }
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("map_name"), F.col(column).alias("source_value"))
                                 for name, (column, _) in uncovered.items()]))
    hospital = (hospital_feed.select(values.alias("v"), "batch_date").select("v.*", "batch_date")
                .where(value.isNotNull()).groupBy("map_name", "source_value").agg(*_lines(F.lit(1))))
    missing = F.lit(False)
    for name, (_, condition) in uncovered.items():
        missing = missing | ((F.col("map_name") == name) & condition)
    known = F.broadcast(state_ref.select("batch_date", F.col("state_code").alias("source_value")))
    states = (county_feed.where("state is not null")
              .groupBy(F.col("state").alias("source_value"), "batch_date").agg(F.count("*").alias("_n"))
              .join(known, ["batch_date", "source_value"], "left_anti")
              .groupBy(F.lit("state_codes").alias("map_name"), "source_value").agg(*_lines(F.col("_n"))))
    return hospital.where(missing).unionByName(states)


def _no_flag(value: Column, mapping: list) -> Column:
    return ~F.coalesce(lookup_flag(value, mapping).isin(0, 1), F.lit(False))


def _lines(n: Column) -> list[Column]:
    return [F.sum(n).cast("bigint").alias("lines"), F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch")]


# ---------------------------------------------------------------- quarantine

def repaired_zip(zip_code: Column) -> Column:
    """Five digits from a padded ZIP, from ZIP+4 with or without its dash, and from four
    digits that lost their leading zero; any other value as it is."""
    bare = _strip(zip_code)
    return (F.when(bare.rlike(r"^[0-9]{5}(-?[0-9]{4})?\z"), F.substring(bare, 1, 5))
            .when(bare.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), bare)).otherwise(zip_code))


def repaired_flag(value: Column, mapping: list) -> Column:
    """A value its map lacks in the map's own spelling, if only case and white space at
    the ends differ (the smallest of several spellings); any other value as it is."""
    known = F.array(*[F.lit(k) for k, _ in mapping]).cast("array<string>")
    alike = F.filter(known, lambda k: F.lower(_strip(k)) == F.lower(_strip(value)))
    return F.when(F.array_contains(known, value), value).otherwise(F.coalesce(F.array_min(alike), value))


def release_quarantined(rejected: DataFrame, rules: dict) -> DataFrame:
    """Repair rejected hospital rows and scrub them again: ``status`` is 'released' for a
    row that now passes, with its flags and hash, or 'rejected' with the rule that still
    fails.  Every row is kept once; repairing what stayed rejected changes nothing."""
    repaired = rejected.withColumns({
        "first_reason": F.col("reason"),
        "zip_code": repaired_zip(F.col("zip_code")),
        "emergency_services": repaired_flag(F.col("emergency_services"), rules["emergency"]),
        "birthing_friendly_designation": repaired_flag(F.col("birthing_friendly_designation"), rules["birthing"]),
    })
    status = F.when(F.col("status") == "clean", "released").otherwise(F.col("status"))
    return scrub_hospital(repaired, rules).withColumn("status", status).select(
        "facility_id", "batch_date", "loaded_at", "first_reason", "status", "reason", "zip_code",
        "emergency_flag", "birthing_friendly_flag", "record_hash")


# ---------------------------------------------------------------- county names

@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """Accented characters and combining marks, and the plain characters that replace
    the former; the marks come last and have no replacement."""
    plain, marks = {}, []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.category(char).startswith("M"):
            marks.append(char)
        elif unicodedata.decomposition(char):
            bare = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
            if len(bare) == 1 and bare[0] != char:
                plain[char] = bare[0]
    return "".join([*plain, *marks]), "".join(plain.values())


def plain_county_name(name: Column) -> Column:
    """A county name for comparison: no accents, lower case, without a final word
    'county' or 'parish', letters and digits only."""
    bare = _strip(F.lower(F.translate(name, *_accents())))
    return F.regexp_replace(F.regexp_replace(bare, r"(?<![\p{L}\p{Nd}])(?:county|parish)\z", ""), r"[^\p{L}\p{Nd}]", "")


def repair_counties(hospitals: DataFrame, county_snap: DataFrame, county_current: DataFrame) -> DataFrame:
    """Hospitals (states of one batch) that match no county by name, each with the number
    of current counties of its state that share its plain name; a single one is named,
    with the risk index the hospital would get from it."""
    matched = county_match_side(county_snap).select("batch_date", "_county_lower", "state_code")
    lost = (hospitals.withColumn("_county_lower", F.lower("county_name"))
            .join(matched, ["batch_date", "_county_lower", "state_code"], "left_anti")
            .select("facility_id", "state_code", "county_name", plain_county_name(F.col("county_name")).alias("_plain")))
    counties = (county_current.withColumn("_plain", plain_county_name(F.col("county_name"))).where("_plain != ''")
                .groupBy("state_code", "_plain").agg(
                    F.count_distinct("fips_code").alias("_n"),
                    F.min(F.struct("fips_code", "county_name", risk_access_index(
                        F.col("poverty_rate"), F.col("median_household_income"), F.col("deep_poverty_rate"))
                        .alias("risk"))).alias("_county")))
    only = lambda field: F.when(F.col("_n") == 1, F.col(f"_county.{field}"))
    return lost.join(counties, ["state_code", "_plain"], "left").select(
        "facility_id", "state_code", "county_name", F.coalesce("_n", F.lit(0)).cast("int").alias("candidates"),
        only("fips_code").alias("fips_code"), only("county_name").alias("matched_county_name"),
        only("risk").alias("risk_access_index"))
