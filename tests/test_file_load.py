"""Delivered files end in the same warehouse as the same lines in the feeds, and each
file is loaded once."""

from __future__ import annotations

import io
import os

import pandas as pd
import pytest
from dimforge.plans import queries
from dimforge.plans.file_load import FileLoad

RULES = ("header_rules", "emergency_service_map", "birthing_friendly_map", "ownership_rules", "type_rules", "state_codes")


@pytest.fixture
def deliver(spark, scratch_dir):
    """Writes the tables of a small delivery: (file_id, file_name, text) per feed."""
    rules = [(1, "hospital", "id", "facility_id", True), (2, "county", "fips", "fips_code", True),
             (3, "county", "amount", "value", True)]
    spark.createDataFrame(rules, "id int, target_table string, source_column string, target_column string, "
                          "is_active boolean").write.parquet(f"{scratch_dir}/header_rules.parquet")

    def write(hospital, county):
        for feed, files in (("hospital", hospital), ("county", county)):
            rows = [(i, name, text.encode("latin-1")) for i, name, text in files]
            spark.createDataFrame(rows, "file_id long, file_name string, content binary").write.mode(
                "overwrite").parquet(f"{scratch_dir}/{feed}_files.parquet")
        return FileLoad(spark, scratch_dir, f"{scratch_dir}/store")
    return write


def ledger(version, feed):
    return {r["file_id"]: (r["status"], r["line_count"], r["dropped_count"]) for r in version.read(f"files/{feed}").collect()}


def test_each_file_is_loaded_once(deliver):
    # Made up for the test: a record with too many fields, copies, and a file without a month.
    hospital = [(1, "h_2024_01_00.csv", "id\n7\n8\n")]
    county = [(1, "c_2024_01_00.csv", "fips,amount\n1,NA\n2,3,4\n"), (2, "d_2024_01_00.csv", "fips,amount\n1,NA\n2,3,4\n"),
              (3, "c_2024_02_00.csv", "fips,amount\n1,NA\n2,3,4\n"), (4, "c_2024_13_00.csv", "fips,amount\n1,2\n")]
    first = deliver(hospital, county).run()
    assert ledger(first, "hospital") == {1: ("loaded", 2, 0)}
    assert ledger(first, "county") == {1: ("loaded", 1, 1), 2: ("copy of a loaded file", 0, 0), 3: ("loaded", 1, 1),
                                       4: ("no month in its name", 0, 0)}
    dropped = first.read("records/county", ["000001_dropped"]).collect()
    assert [r["dropped"] for r in dropped] == [["2", "3", "4"]] * 2

    again = deliver(hospital, county)
    assert again.run().number == 1
    more = deliver([*hospital, (2, "resent_2024_01_00.csv", "id\n7\n8\n"), (3, "h_2024_02_00.csv", "id\n9\n")], county).run()
    assert more.number == 2 and more.parts("files/county") == first.parts("files/county")
    assert ledger(more, "hospital") == {1: ("loaded", 2, 0), 2: ("copy of a loaded file", 0, 0), 3: ("loaded", 1, 0)}
    events = {(r["source_file"], r["message"]): r["row_count"] for r in again.log.read().collect()}
    assert events == {
        ("h_2024_01_00.csv", None): 2, ("h_2024_02_00.csv", None): 1, ("c_2024_01_00.csv", None): 1,
        ("c_2024_02_00.csv", None): 1, ("c_2024_01_00.csv", "too many fields"): 1,
        ("c_2024_02_00.csv", "too many fields"): 1, ("d_2024_01_00.csv", "copy of a loaded file"): 1,
        ("c_2024_13_00.csv", "no month in its name"): 1, ("resent_2024_01_00.csv", "copy of a loaded file"): 1}
