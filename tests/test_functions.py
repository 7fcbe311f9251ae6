"""Scalar rules: numeric gate, exact rounding, ZIP rules, classification, hashes."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.functions.numeric import (
    digits_to_int, half_up_mean, half_up_ratio, is_numeric, round_text,
)
from dimforge.functions.text import first_match, lookup_flag, normalize_zip, record_hash, zip_reason


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


@pytest.mark.parametrize("text,ok", [
    ("+1", True), ("-1.5", True), ("62660", True), ("0.000000001", True),
    (".5", False), ("5.", False), ("1e3", False), (" 5", False), ("5 ", False),
    ("5\n", False), ("12.3.4", False), ("", False), ("N/A", False), ("１２", False), (None, False),
])
def test_numeric_gate(spark, text, ok):
    assert one(spark, is_numeric(F.col("v")), text) is ok


@pytest.mark.parametrize("text,scale,expected", [
    ("15.78505", 4, Decimal("15.7851")), ("15.785049999", 4, Decimal("15.7850")),
    ("-2.5", 0, Decimal("-3")), ("62660.0", 2, Decimal("62660.00")), ("7", 2, Decimal("7.00")),
    ("99.99995", 4, Decimal("100.0000")), ("0.000049999999999999999999", 4, Decimal("0.0000")),
    ("abc", 2, None),
])
def test_round_text_is_exact_half_up(spark, text, scale, expected):
    assert one(spark, round_text(F.col("v"), scale), text) == expected


def test_digits_to_int(spark):
    rows = spark.createDataFrame([("4",), (" 4",), ("Not Available",), ("3.0",), (None,), ("0",)], "v string")
    got = [r["o"] for r in rows.select(digits_to_int(F.col("v")).alias("o")).collect()]
    assert got == [4, None, None, None, None, 0]


@pytest.mark.parametrize("zip_code,reason", [
    (None, "zip code is null"), ("1234", "zip code must be exactly 5 characters"),
    ("12345-6789", "zip code must be exactly 5 characters"),
    (" 12345", "zip code must contain only digits"), ("12A45", "zip code must contain only digits"),
    (" 1234", "zip code must be exactly 5 characters"),
    ("01234", None), ("123456789", "zip code must be exactly 5 characters"),
])
def test_zip_reason_first_failure_wins(spark, zip_code, reason):
    assert one(spark, zip_reason(F.col("v")), zip_code) == reason


@pytest.mark.parametrize("zip_code,expected", [
    ("123456789", "12345"), ("12345-6789", "12345-6789"), (" 12345", " 12345"),
    ("1234", "1234"), (None, None), ("12345", "12345"),
])
def test_normalize_zip_is_idempotent(spark, zip_code, expected):
    once = one(spark, normalize_zip(F.col("v")), zip_code)
    assert once == expected
    assert one(spark, normalize_zip(F.col("v")), once) == once


def test_first_match_priority_wildcards_and_blank(spark):
    rules = [("voluntary non-profit - private", "NON_PROFIT"), ("proprietary", "FOR_PROFIT"),
             ("government - %", "GOVERNMENT"), ("non-profit", "NON_PROFIT_OTHER")]
    rows = spark.createDataFrame(
        [("Voluntary non-profit - Private",), ("PROPRIETARY",), ("Government - State",),
         ("Tribal",), ("   ",), (None,), ("Voluntary non-profit - Church",)], "v string")
    got = [r["o"] for r in rows.select(first_match(F.col("v"), rules, "OTHER", False).alias("o")).collect()]
    assert got == ["NON_PROFIT", "FOR_PROFIT", "GOVERNMENT", "OTHER", None, None, "NON_PROFIT_OTHER"]


def test_first_match_folds_pattern_when_asked(spark):
    rules = [("Acute Care", "ACUTE_CARE")]
    assert one(spark, first_match(F.col("v"), rules, "OTHER", True), "Acute Care Hospitals") == "ACUTE_CARE"
    assert one(spark, first_match(F.col("v"), rules, "OTHER", False), "Acute Care Hospitals") == "OTHER"


def test_lookup_flag_is_exact_and_case_sensitive(spark):
    mapping = [("Yes", 1), ("No", 0), ("Unknown", 9), ("Not Available", None)]
    rows = spark.createDataFrame([("Yes",), ("yes",), ("Unknown",), ("Not Available",), (None,)], "v string")
    got = [r["o"] for r in rows.select(lookup_flag(F.col("v"), mapping).alias("o")).collect()]
    assert got == [1, None, 9, None, None]


def test_record_hash_skips_nulls(spark):
    row = spark.createDataFrame([("010001", 1, 1, "1")], "f string, e int, b int, r string")
    got = row.select(record_hash(F.col("f"), F.col("e"), F.col("b"), F.col("r")).alias("h")).first()["h"]
    assert got == hashlib.sha256(b"010001|1|1|1").hexdigest()
    assert got.startswith("b13c59eba2b7313a")
    row = spark.createDataFrame([("010001", 1, None, "1")], "f string, e int, b int, r string")
    got = row.select(record_hash(F.col("f"), F.col("e"), F.col("b"), F.col("r")).alias("h")).first()["h"]
    assert got == hashlib.sha256(b"010001|1|1").hexdigest()


def test_half_up_ratio_and_mean_are_exact(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (5, 0), (-1, 8)], "n long, d long")
    got = [r["o"] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2).alias("o")).collect()]
    assert got == [Decimal("0.33"), Decimal("0.67"), Decimal("0.13"), None, Decimal("-0.13")]
    df = spark.createDataFrame([(11242601, 1), (7, 2), (0, 0)], "s long, n long")
    got = [r["o"] for r in df.select(half_up_mean(F.col("s"), F.col("n"), 2, 2, 14).alias("o")).collect()]
    assert got == [Decimal("112426.01"), Decimal("0.04"), None]
