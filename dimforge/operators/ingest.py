"""Loading feeds into staging: header rules, control columns, batch scoping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL_COLUMNS = ("source_file", "batch_date", "loaded_at")


@dataclass(frozen=True)
class HeaderRule:
    source_column: str
    target_column: str


def active_rules(header_rules: DataFrame, dataset: str) -> list[HeaderRule]:
    """The active header rules of one dataset, in rule-id order.

    Header rules are configuration (a handful of rows per dataset), so they are
    collected to build a single projection.
    """
    rows = (header_rules
            .filter((F.col("target_table") == dataset) & F.col("is_active"))
            .select("id", "source_column", "target_column")
            .orderBy("id").collect())
    return [HeaderRule(r["source_column"], r["target_column"]) for r in rows]


def check_mapped(columns: list[str], rules: list[HeaderRule]) -> None:
    """Fail before anything is written when a mapped column is missing."""
    present = set(columns)
    missing = [r.source_column for r in rules if r.source_column not in present]
    if missing:
        raise ValueError(f"mapped columns missing from the feed: {missing}")


def map_headers(df: DataFrame, rules: list[HeaderRule]) -> DataFrame:
    """Keep and rename the columns that have an active rule, values unchanged."""
    check_mapped(df.columns, rules)
    return df.select(*[F.col(f"`{r.source_column}`").cast("string").alias(r.target_column)
                       for r in rules])


def stage(df: DataFrame, rules: list[HeaderRule]) -> DataFrame:
    """Feed lines as staging rows: mapped text columns, the control columns
    copied from the line, and ``processed_flag`` 0 (not yet scrubbed)."""
    check_mapped(df.columns, rules)
    mapped = [F.col(f"`{r.source_column}`").cast("string").alias(r.target_column)
              for r in rules]
    return df.select(*mapped, *[F.col(c) for c in CONTROL_COLUMNS],
                     F.lit(0).cast("int").alias("processed_flag"))


def mark_processed(df: DataFrame, now) -> DataFrame:
    """Set ``processed_flag`` to 1 and stamp ``processed_date``."""
    return df.withColumns({"processed_flag": F.lit(1).cast("int"),
                           "processed_date": F.lit(now).cast("timestamp")})


def unprocessed(df: DataFrame) -> DataFrame:
    """Rows a scrub still has to act on."""
    return df.filter(F.col("processed_flag") == 0)
