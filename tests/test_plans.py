"""Plan shape: no Python evaluation, no Cartesian product and no nested-loop
join in the warehouse queries, and filters and column pruning reach the scan."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from dimforge.plans import queries
from dimforge.plans.warehouse import Warehouse

CHECKED = ["scrub_hospital_batch", "scrub_county_batch", "county_dim_scd2", "hospital_dim_scd3",
           "hospital_access_fact_load", "state_ownership_fact_load", "risk_by_poverty_band",
           "top_risk_hospitals", "hospital_risk_ranks", "exact_duplicate_lines", "late_arrivals"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_forbidden_operators(spark, tables_root, name):
    text = plan_text(getattr(queries, name)(spark, f"{tables_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark, tables_root):
    text = plan_text(queries.zip_normalize(spark, f"{tables_root}/sf0.001"))
    assert "ReadSchema: struct<facility_id:string,zip_code:string,batch_date:date>" in text


def test_top_k_is_taken_before_ranking(spark, tables_root):
    text = plan_text(queries.top_risk_hospitals(spark, f"{tables_root}/sf0.001"))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["top_counties_by_poverty_per_state", "sampled_quarantine_review"])
def test_group_limits_apply_before_the_shuffle(spark, tables_root, name):
    text = plan_text(getattr(queries, name)(spark, f"{tables_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_risk_of_one_snapshot_and_of_current_counties(spark, tables_root):
    base, day = f"{tables_root}/sf0.001", dt.date(2024, 1, 1)
    fact = [r for r in queries.hospital_access_fact_load(spark, base).collect() if r["date_dim_id"] == 20240101]
    current = {r["county_dim_id"] for r in queries.county_dim_scd2(spark, base).where("current_flag = 'Y'").collect()}
    counts = lambda df: {r["county_dim_id"]: r["hospitals_in_county"] for r in df.collect()}
    every = Counter(r["county_dim_id"] for r in fact)
    assert counts(queries.county_risk_stats(spark, base, day)) == every
    assert counts(queries.county_risk_stats(spark, base, day, True)) == {c: n for c, n in every.items() if c in current}
    assert queries.hospital_risk_ranks(spark, base, day).count() == len(fact)


def test_duplicate_lines_move_each_line_once(spark, tables_root):
    """Whole lines are shuffled once per feed, and then only counts per batch."""
    plan = plan_text(queries.exact_duplicate_lines(spark, f"{tables_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 4


def test_tables_with_a_row_per_facility_are_not_broadcast(spark, tables_root):
    w = Warehouse(spark, f"{tables_root}/sf0.001")
    for rows in (w.hospital_dim, w.hospital_access_fact, w.state_ownership_fact):
        plan = plan_text(rows)
        assert "SortMergeJoin" in plan
        assert not re.search(r"BroadcastHashJoin \[[^\]]*(facility_id|_county_lower)", plan)
