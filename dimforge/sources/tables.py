"""Parquet tables of the warehouse: two delivered feeds and the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Feed columns that are not text.
FEED_CONTROL = {
    "batch_date": T.DateType(),
    "loaded_at": T.TimestampType(),
}

TABLES = (
    "hospital_feed", "county_feed", "header_rules", "emergency_service_map",
    "birthing_friendly_map", "ownership_rules", "type_rules", "state_codes",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` by name."""
    return spark.read.parquet(table_path(base_dir, name))


def feed_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a delivered feed, read from the file footer only."""
    return spark.read.parquet(path).columns


def read_feed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``columns`` of a feed with an explicit schema: text, plus the
    control columns ``batch_date`` and ``loaded_at``.

    Every requested column must exist in the file: Parquet fills a missing
    column with nulls, which would hide a broken delivery.
    """
    present = set(feed_columns(spark, path))
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"feed {path} lacks mapped columns: {missing}")
    schema = T.StructType([
        T.StructField(c, FEED_CONTROL.get(c, T.StringType()), True) for c in columns
    ])
    return spark.read.schema(schema).parquet(path)
