"""Delivered CSV files: odd records by hand, and whole tables against pandas."""

import io
from collections import Counter

import pandas as pd
import pytest

from dimforge.plans import operator_queries
from dimforge.sources.csv import DEFAULT_NA_TOKENS, check_headers, csv_files, parse_csv


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_odd_records(spark, scratch_dir):
    # Made up for the test: line breaks and quotes in fields, short records, empty lines.
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,name\n007,"x\ny"\n\n2,"say ""hi"", é"\n3\n"4",\n')
    open(f"{scratch_dir}/b.csv", "w").close()
    files = csv_files(spark, scratch_dir)
    check_headers(files, ["id", "name"])
    with pytest.raises(ValueError, match="a.csv: born, died$"):
        check_headers(files, ["id", "born", "died"])
    assert rows(parse_csv(files, ["id", "name"])) == [
        ("007", "x\ny", "a.csv"), ("2", 'say "hi", é', "a.csv"), ("3", None, "a.csv"), ("4", None, "a.csv")]
    assert {r["born"] for r in parse_csv(files, ["id", "born"]).collect()} == {None}


def test_long_records(spark):
    # Made up for the test: extra fields, empty or not, and words for a missing value.
    text = "a,b\n1,2\n3,4,\n5,6,,7\nNA, NA\n".encode("latin-1")
    files = spark.createDataFrame([("x.csv", text)], "file_name string, content binary")
    got = parse_csv(files, ["a", "b"], "latin-1", skip_long=True, missing=DEFAULT_NA_TOKENS)
    assert rows(got) == [("1", "2", "x.csv"), (None, " NA", "x.csv")]
    both = parse_csv(files, ["a"], "latin-1", keep=(), long_record="long")
    assert rows(both) == [("1", None), ("NA", None), (None, ["3", "4", ""]), (None, ["5", "6", "", "7"])]
    with pytest.raises(Exception, match="a record has 3 fields"):
        parse_csv(files, ["a", "b"]).collect()


@pytest.mark.parametrize("name, table, options", [
    ("csv_ingest", "hospital", {"keep_default_na": False, "na_values": [""]}),
    ("csv_ingest_tolerant", "county", {"encoding": "latin-1", "on_bad_lines": "skip"})])
def test_whole_tables(spark, tables_root, name, table, options):
    base = f"{tables_root}/sf0.001"
    rules = pd.read_parquet(f"{base}/header_rules.parquet").query("is_active and target_table == @table").sort_values("id")
    want = Counter()
    for file in pd.read_parquet(f"{base}/{table}_files.parquet").itertuples():
        read = pd.read_csv(io.BytesIO(file.content), dtype=str, **options)[list(rules["source_column"])]
        want.update((*(None if pd.isna(v) else v for v in row), file.file_name, 0) for row in read.itertuples(index=False))
    got = getattr(operator_queries, name)(spark, base)
    assert got.columns == [*rules["target_column"], "source_file", "processed_flag"]
    assert Counter(map(tuple, got.collect())) == want
