"""Property tests: exact rounding and the number gate against Python's
decimal module, on many generated texts checked in one Spark job each."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.functions.numeric import is_numeric, round_text

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
numbers = st.builds(lambda s, i, f: f"{s}{i}" + (f".{f}" if f else ""),
                    st.sampled_from(["", "+", "-"]), digits,
                    st.one_of(st.just(""), digits))
texts = st.one_of(numbers, st.text(alphabet="0123456789.+-e ", max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=50, max_size=200), st.sampled_from([0, 2, 4]))
def test_round_text_matches_decimal_half_up(spark, values, scale):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["o"] for r in df.select(round_text(F.col("v"), scale).alias("o")).collect()]
    q = Decimal(1).scaleb(-scale)
    for v, g in zip(values, got):
        assert g == Decimal(v).quantize(q, rounding=ROUND_HALF_UP), v


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_number_gate_matches_pattern(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["o"] for r in df.select(is_numeric(F.col("v")).alias("o")).collect()]
    for v, g in zip(values, got):
        assert g == bool(PLAIN.fullmatch(v)), v
