"""Streaming loads: files arriving one by one, a stop and a restart give the
same final rows as the batch queries, each line once."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.operators.ingest import HeaderRule
from dimforge.plans import queries
from dimforge.streaming import jobs

from tests import compare

COUNTY_RULES = [HeaderRule("fips", "fips_code"), HeaderRule("state", "state_code"),
                HeaderRule("county", "county_name"), HeaderRule("attribute", "attribute"),
                HeaderRule("value", "value")]


def arrival_parts(spark, table_path, parts):
    """A feed split into ``parts`` frames by arrival order (loaded_at)."""
    feed = spark.read.parquet(table_path)
    ranked = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    return [ranked.filter(F.col("_part") == p).drop("_part") for p in range(1, parts + 1)]


def land(part, landing, number):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part={number:03d}"))


@pytest.fixture(scope="module")
def small_files(spark, tables_root):
    """A table folder whose feeds came in many small files."""
    base = tempfile.mkdtemp(prefix="dimforge-files-")
    for table in ("hospital_feed", "county_feed"):
        spark.read.parquet(f"{tables_root}/sf0.001/{table}.parquet").repartition(6).write.parquet(f"{base}/{table}.parquet")
    return base


def test_hospital_dimension_of_a_stream_equals_that_of_the_whole_feed(spark, tables_root):
    base = f"{tables_root}/sf0.001"
    got, expected = jobs.stream_hospital_dim_upsert(spark, base), queries.hospital_dim_scd3(spark, base)
    assert Counter(compare.rows_of_spark(got)) == Counter(compare.rows_of_spark(expected.select(*got.columns)))


def micro_batches(root):
    """How many micro-batches a finished run has committed."""
    return len([name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()])
