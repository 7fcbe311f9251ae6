"""Recalling a delivery gives the warehouse that was never sent it, and restoring it gives
the first one back."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimforge.plans import queries
from dimforge.plans.pipeline import Pipeline

from tests import compare

BATCHES = [dt.date(2023, 10, 1), dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
TABLES = {"dims/state": queries.state_dim_scd1, "dims/county": queries.county_dim_scd2,
          "dims/hospital": queries.hospital_dim_scd3, "facts/hospital_access": queries.hospital_access_fact_load,
          "facts/state_ownership_access": queries.state_ownership_fact_load}


@pytest.fixture(scope="module")
def delivered(spark, tables_root, tmp_path_factory):
    """Makes a folder of tables with the feed lines of some batches."""
    def folder(batches):
        root = str(tmp_path_factory.mktemp("delivered"))
        for name in compare.TABLES:
            source = f"{tables_root}/sf0.001/{name}.parquet"
            if name.endswith("_feed"):
                spark.read.parquet(source).where(F.col("batch_date").isin(batches)).write.parquet(f"{root}/{name}.parquet")
            else:
                os.symlink(source, f"{root}/{name}.parquet")
        return root
    return folder


def members(spark, base):
    """Every row of five tables under its natural key, without surrogate keys."""
    rows = {name: [r.asDict() for r in query(spark, base).collect()] for name, query in TABLES.items()}
    types = {r["hospital_type_dim_id"]: r["hospital_type_name"] for r in queries.hospital_type_dim_load(spark, base).collect()}
    groups = {r["hospital_ownership_dim_id"]: r["ownership_group"] for r in queries.ownership_dim_load(spark, base).collect()}
    facility = {r["hospital_dim_id"]: r["facility_id"] for r in rows["dims/hospital"]}
    state = {r["state_dim_id"]: r["state_code"] for r in rows["dims/state"]}
    day = lambda r: dt.datetime.strptime(str(r["date_dim_id"]), "%Y%m%d").date()
    names = {
        "dims/state": lambda r: ("state_dim", r["state_code"], None, None),
        "dims/county": lambda r: ("county_dim", r["fips_code"], r["scd2_start_date"], None),
        "dims/hospital": lambda r: ("hospital_dim", r["facility_id"], None, None),
        "facts/hospital_access": lambda r: ("hospital_access_fact", facility[r["hospital_dim_id"]], day(r),
                                            types[r["hospital_type_dim_id"]]),
        "facts/state_ownership_access": lambda r: ("state_ownership_access_fact", state[r["state_dim_id"]], day(r),
                                                   groups.get(r["hospital_ownership_dim_id"]))}
    return {names[table](r): {c: v for c, v in r.items() if not c.endswith("_dim_id")}
            for table, held in rows.items() for r in held}


def test_restored_batch(spark, delivered, scratch_dir):
    load = Pipeline(spark, delivered(BATCHES[:2]), scratch_dir)
    draft = load.store.draft()
    load.load(draft, load.received())
    first = draft.publish()
    held = {table: Counter(compare.rows_of_spark(first.read(table))) for table in TABLES}
    lines = first.read("staging/hospital").where(F.col("batch_date") == BATCHES[1]).count()

    recalled = load.recall(BATCHES[1])
    assert recalled.read("staging/hospital").where(F.col("batch_date") == BATCHES[1]).isEmpty()
    assert recalled.read("recalled/staging/hospital").count() == lines
    assert load.run() == []  # the batch waits until it is restored
    with pytest.raises(ValueError, match="no received lines"):
        load.recall(BATCHES[1])

    restored = load.restore(BATCHES[1])
    assert {table: Counter(compare.rows_of_spark(restored.read(table))) for table in TABLES} == held
    assert restored.notes["received"] == first.notes["received"]
    events = load.log.read().where("message in ('recalled', 'restored') and target_table = 'staging.hospital'")
    assert {(r["message"], r["row_count"]) for r in events.collect()} == {("recalled", lines), ("restored", lines)}
