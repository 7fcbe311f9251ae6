"""The hospital-access warehouse as one lazily built lineage.

``Warehouse(spark, base_dir)`` reads the feeds and rule tables of one folder
and exposes every layer (staging, scrubbed rows, dimensions, facts) as a
DataFrame built on first use.  Layers that several others read are built once
per ``Warehouse``; the clean scrubbed rows, which every dimension reads
several times, are checkpointed so the feed scan and pivot run once, and the
surrogate-key operator checkpoints the frames it numbers.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import dimensions as dims
from dimforge.operators import facts, scd
from dimforge.operators.ingest import active_rules, stage
from dimforge.operators.reshape import pivot_attributes
from dimforge.operators.scrub import (
    hospital_rules, scrub_county, scrub_hospital, state_reference,
)
from dimforge.session import materialize
from dimforge.sources.tables import read_feed, read_table, table_path

COUNTY_KEYS = ["batch_date", "fips_code", "state_code", "county_name"]


class Warehouse:
    """All layers of the warehouse for the tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    # ------------------------------------------------------------ inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def header_rules(self) -> DataFrame:
        return self.table("header_rules")

    @cached_property
    def state_codes(self) -> DataFrame:
        return self.table("state_codes")

    def _feed(self, name: str, dataset: str) -> DataFrame:
        rules = active_rules(self.header_rules, dataset)
        path = table_path(self.base_dir, name)
        columns = [r.source_column for r in rules] + ["source_file", "batch_date", "loaded_at"]
        return stage(read_feed(self.spark, path, list(dict.fromkeys(columns))), rules)

    @cached_property
    def hospital_feed(self) -> DataFrame:
        """Raw hospital feed lines (every column)."""
        return self.table("hospital_feed")

    @cached_property
    def county_feed(self) -> DataFrame:
        """Raw county feed lines (every column)."""
        return self.table("county_feed")

    # ------------------------------------------------------------ staging
    @cached_property
    def hospital_staged(self) -> DataFrame:
        """Hospital lines renamed by the active header rules, as text."""
        return self._feed("hospital_feed", "hospital")

    @cached_property
    def county_dock(self) -> DataFrame:
        """County lines renamed by the active header rules, as text."""
        return self._feed("county_feed", "county")

    @cached_property
    def county_pivot(self) -> DataFrame:
        return pivot_attributes(self.county_dock, COUNTY_KEYS, "attribute", "value")

    @cached_property
    def calendar(self) -> DataFrame:
        """Distinct batch dates of both feeds with their positions."""
        return dims.batch_calendar(self.hospital_feed, self.county_feed)

    @cached_property
    def hospital_batches(self) -> DataFrame:
        return self.hospital_feed.select("batch_date").distinct()

    @cached_property
    def county_batches(self) -> DataFrame:
        return self.county_feed.select("batch_date").distinct()

    @cached_property
    def state_ref(self) -> DataFrame:
        """State reference rows in force at each batch date."""
        return state_reference(self.calendar.select("batch_date"), self.state_codes)

    # ------------------------------------------------------------ scrub
    @cached_property
    def rules(self) -> dict:
        return hospital_rules(self.table("emergency_service_map"),
                              self.table("birthing_friendly_map"),
                              self.table("ownership_rules"), self.table("type_rules"))

    @cached_property
    def hospital_scrubbed(self) -> DataFrame:
        return scrub_hospital(self.hospital_staged, self.rules)

    @cached_property
    def hospital_clean(self) -> DataFrame:
        """Clean hospital rows, pinned: every dimension and fact reads them,
        several times each (key ranges, checkpoints, joins)."""
        return materialize(self.hospital_scrubbed.filter(F.col("status") == "clean"))

    @cached_property
    def county_scrubbed(self) -> DataFrame:
        return scrub_county(self.county_pivot, self.state_ref, strict=True)

    @cached_property
    def county_scrubbed_lenient(self) -> DataFrame:
        return scrub_county(self.county_pivot, None, strict=False)

    @cached_property
    def county_clean(self) -> DataFrame:
        """Clean county rows, pinned for the same reason: the pivot behind them
        is the largest shuffle of the lineage and must run once."""
        return materialize(self.county_scrubbed.filter(F.col("status") == "clean"))

    # ------------------------------------------------------------ dimensions
    @cached_property
    def county_dim_full(self) -> DataFrame:
        """County versions with keys and the next version's start date."""
        return scd.county_dim(self.county_clean)

    @cached_property
    def county_dim(self) -> DataFrame:
        return self.county_dim_full.select(*scd.COUNTY_DIM_COLUMNS)

    @cached_property
    def county_current(self) -> DataFrame:
        return self.county_dim.filter(F.col("current_flag") == "Y")

    @cached_property
    def hospital_states(self) -> DataFrame:
        return scd.hospital_states(self.hospital_clean)

    @cached_property
    def hospital_keys(self) -> DataFrame:
        return scd.hospital_keys(self.hospital_states)

    @cached_property
    def hospital_dim(self) -> DataFrame:
        return scd.hospital_dim(self.hospital_states, self.hospital_keys)

    @cached_property
    def hospital_latest_clean(self) -> DataFrame:
        """Per facility and batch, the clean row with the latest loaded_at."""
        return scd.latest_per_batch(self.hospital_clean)

    @cached_property
    def state_presence(self) -> DataFrame:
        return scd.state_presence(self.county_clean, self.state_ref)

    @cached_property
    def state_keys(self) -> DataFrame:
        return scd.state_keys(self.state_presence)

    @cached_property
    def state_dim(self) -> DataFrame:
        return scd.state_dim(self.state_presence, self.state_keys)

    @cached_property
    def ownership_dim(self) -> DataFrame:
        return dims.ownership_dim(self.hospital_clean, self.table("ownership_rules"))

    @cached_property
    def type_dim(self) -> DataFrame:
        return dims.hospital_type_dim(self.hospital_clean)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dims.build_date_dim(self.hospital_feed, self.county_feed)

    # ------------------------------------------------------------ facts
    @cached_property
    def county_snapshots(self) -> DataFrame:
        return facts.county_snapshots(self.county_dim_full, self.calendar)

    @cached_property
    def hospital_access_fact(self) -> DataFrame:
        return self.hospital_access_fact_loaded_on(None)

    def hospital_access_fact_loaded_on(self, day: dt.date | None) -> DataFrame:
        """The fact with ``day``, or else the snapshot date, as its insert date."""
        return facts.hospital_access_fact(
            self.hospital_states, self.hospital_keys, self.hospital_clean, self.type_dim,
            self.county_snapshots, self.date_dim, None if day is None else F.lit(day))

    @cached_property
    def hospital_access_fact_pinned(self) -> DataFrame:
        """The same fact built once, for queries that read it more than once."""
        return materialize(self.hospital_access_fact)

    @cached_property
    def state_ownership_counts(self) -> DataFrame:
        return facts.state_ownership_counts(
            self.state_presence, self.state_keys, self.hospital_states,
            self.hospital_latest_clean, self.ownership_dim, self.calendar,
            self.hospital_batches)

    @cached_property
    def state_ownership_fact(self) -> DataFrame:
        return facts.state_ownership_fact_from_counts(self.state_ownership_counts, self.date_dim)

    @cached_property
    def state_ownership_fact_raw(self) -> DataFrame:
        return facts.state_ownership_fact_raw(
            self.state_presence, self.state_keys, self.hospital_states,
            self.hospital_latest_clean, self.calendar, self.hospital_batches, self.date_dim)
