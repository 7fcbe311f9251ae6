"""Queries that show one warehouse operator at work over the whole tables.

Each takes a session and the table folder, like the queries in
:mod:`dimforge.plans.queries`, and returns the operator's output for every
row it applies to: the rule columns of the scrubs, the hashes, the gates, the
score columns of the facts, and the store behaviours (reloading a batch,
replacing a snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.numeric import is_numeric
from dimforge.functions.text import first_match, lookup_flag, zip_reason
from dimforge.operators.dimensions import (
    PERCENT_POVERTY_BANDS, date_key, deep_poverty_band, income_band, poverty_band,
)
from dimforge.operators.facts import county_match_side, require_dates
from dimforge.operators.ingest import active_rules, map_headers, mark_processed
from dimforge.operators.scrub import (
    MEASURES, county_measure_hash, quarantine_payload, split,
)
from dimforge.operators.store import Store
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize
from dimforge.sources.csv import DEFAULT_NA_TOKENS, check_headers, parse_csv
from dimforge.streaming.runner import stream_root

PIVOT_KEYS = ("batch_date", "fips_code", "state_code", "county_name")


def header_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital feed columns kept and renamed by the active header rules."""
    w = Warehouse(spark, base_dir)
    return map_headers(w.hospital_feed, active_rules(w.header_rules, "hospital"))


def _delivered_records(w: Warehouse, dataset: str, encoding: str, **options) -> DataFrame:
    """Records of a dataset's delivered files under the names of its header rules, with
    the name of their file."""
    files, rules = w.table(f"{dataset}_files"), active_rules(w.header_rules, dataset)
    columns = list(dict.fromkeys(r.source_column for r in rules))
    check_headers(files, columns, encoding)
    records = parse_csv(files, columns, encoding, **options)
    return records.select(*[F.col(f"`{r.source_column}`").alias(r.target_column) for r in rules],
                          F.col("file_name").alias("source_file"), F.lit(0).alias("processed_flag"))


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered hospital CSV files as staging rows, all as text."""
    return _delivered_records(Warehouse(spark, base_dir), "hospital", "utf-8-sig")


def csv_ingest_tolerant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered Latin-1 county CSV files as staging rows: over-long records are left
    out, short ones filled up, and words for a missing value become NULL."""
    return _delivered_records(Warehouse(spark, base_dir), "county", "latin-1",
                              skip_long=True, missing=DEFAULT_NA_TOKENS)


def processed_marking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean hospital rows as the scrub leaves them in staging: flag 1 and
    the time of processing."""
    w = Warehouse(spark, base_dir)
    clean, _ = split(w.hospital_scrubbed)
    return mark_processed(clean, F.current_timestamp()).select(
        "facility_id", "batch_date", "loaded_at", "processed_flag", "processed_date")


def numeric_gate_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pivoted county row and whether all four measures are present
    plain numbers."""
    p = Warehouse(spark, base_dir).county_pivot
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & is_numeric(F.col(m))
    return p.select(*PIVOT_KEYS, ok.alias("passes"))


def numeric_gate_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pivoted county row and whether every present measure is a plain
    number (missing measures pass)."""
    p = Warehouse(spark, base_dir).county_pivot
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & (F.col(m).isNull() | is_numeric(F.col(m)))
    return p.select(*PIVOT_KEYS, ok.alias("passes"))


def reference_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pivoted county row and whether its state code is in the state
    reference in force at its batch date (exact match; NULL fails)."""
    w = Warehouse(spark, base_dir)
    known = F.broadcast(w.state_ref.select("batch_date", "state_code",
                                           F.lit(True).alias("_known")))
    return (w.county_pivot.join(known, ["batch_date", "state_code"], "left")
            .select(*PIVOT_KEYS, F.coalesce(F.col("_known"), F.lit(False)).alias("passes")))


def zip_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital line's ZIP and the reason it fails, NULL when it passes."""
    s = Warehouse(spark, base_dir).hospital_staged
    return s.select("facility_id", "batch_date", "zip_code",
                    zip_reason(F.col("zip_code")).alias("zip_reason"))


def emergency_flag_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital line's emergency value, its mapped flag and whether the
    flag is usable (0 or 1)."""
    w = Warehouse(spark, base_dir)
    flag = lookup_flag(F.col("emergency_services"), w.rules["emergency"])
    return w.hospital_staged.select(
        "facility_id", "batch_date", "emergency_services", flag.alias("emergency_flag"),
        F.coalesce(flag.isin(0, 1), F.lit(False)).alias("valid"))


def birthing_flag_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital line's birthing value, its mapped flag and whether it
    passes (a missing value passes with a NULL flag)."""
    w = Warehouse(spark, base_dir)
    src = F.col("birthing_friendly_designation")
    flag = F.when(src.isNotNull(), lookup_flag(src, w.rules["birthing"]))
    return w.hospital_staged.select(
        "facility_id", "batch_date", "birthing_friendly_designation",
        flag.alias("birthing_friendly_flag"),
        (src.isNull() | F.coalesce(flag.isin(0, 1), F.lit(False))).alias("valid"))


def ownership_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital line's ownership label and its group by the first
    matching rule ('OTHER' when none; NULL for a blank label)."""
    w = Warehouse(spark, base_dir)
    return w.hospital_staged.select(
        "facility_id", "batch_date", "hospital_ownership",
        first_match(F.col("hospital_ownership"), w.rules["ownership"], "OTHER", False)
        .alias("ownership_group"))


def type_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital line's type and its normalised type."""
    w = Warehouse(spark, base_dir)
    return w.hospital_staged.select(
        "facility_id", "batch_date", "hospital_type",
        first_match(F.col("hospital_type"), w.rules["type"], "OTHER", True)
        .alias("hospital_type_normalized"))


def quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows of both scrubs as quarantine records: the row as JSON
    with NULL fields kept, the reason and the time."""
    w = Warehouse(spark, base_dir)
    now = F.current_timestamp()
    _, hosp = split(w.hospital_scrubbed)
    _, county = split(w.county_scrubbed)
    h_cols = [c for c in w.hospital_staged.columns if c != "processed_flag"] + ["reason"]
    c_cols = list(w.county_pivot.columns) + ["reason"]
    return (quarantine_payload(hosp, h_cols, now).withColumn("feed", F.lit("hospital"))
            .unionByName(quarantine_payload(county, c_cols, now).withColumn("feed", F.lit("county")))
            .select("feed", "batch_date", "reason", "row_data", "created_at"))


def hospital_record_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change hash of every clean hospital line."""
    clean, _ = split(Warehouse(spark, base_dir).hospital_scrubbed)
    return clean.select("facility_id", "batch_date", "loaded_at", "record_hash")


def county_record_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change hash over rounded measures of every row the strict scrub
    keeps (numeric, known state, in range)."""
    clean, _ = split(Warehouse(spark, base_dir).county_scrubbed)
    return clean.select(*PIVOT_KEYS, county_measure_hash(True).alias("record_hash"))


def county_record_hash_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change hash over the raw measure text of every pivoted row."""
    p = Warehouse(spark, base_dir).county_pivot
    return p.select(*PIVOT_KEYS, county_measure_hash(False).alias("record_hash"))


def county_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands of every county version, with the poverty band also under the
    percentage preset (20 and 10)."""
    d = Warehouse(spark, base_dir).county_dim
    return d.select("county_dim_id", "fips_code", "poverty_rate", "median_household_income",
                    "deep_poverty_rate", "poverty_band",
                    poverty_band(F.col("poverty_rate"), PERCENT_POVERTY_BANDS).alias("poverty_band_percent"),
                    income_band(F.col("median_household_income")).alias("income_band"),
                    deep_poverty_band(F.col("deep_poverty_rate")).alias("deep_poverty_band"))


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital keys: each facility's first batch with a clean line and its
    key, increasing by (first batch, facility_id)."""
    w = Warehouse(spark, base_dir)
    firsts = w.hospital_states.select("facility_id", "first_batch_date").distinct()
    return firsts.join(w.hospital_keys, "facility_id")


def date_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot and load dates of every hospital batch resolved against the
    date dimension; an unknown date fails the job."""
    w = Warehouse(spark, base_dir)
    keys = w.hospital_batches.select(
        "batch_date", date_key(F.col("batch_date")).alias("date_dim_id"),
        date_key(F.col("batch_date")).alias("fact_insert_date_dim_id"))
    return require_dates(keys, w.date_dim, ["date_dim_id", "fact_insert_date_dim_id"])


def _fact_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and matched hospital: the minima P, I and D and the
    tracked values the scores read."""
    w = Warehouse(spark, base_dir)
    counties = county_match_side(w.county_snapshots)
    return (w.hospital_states.select("facility_id", "batch_date", "state_code",
                                     F.lower("county_name").alias("_county_lower"),
                                     "emergency_flag_2025", "birthing_friendly_flag_2025",
                                     "overall_rating_2025")
            .join(counties, ["batch_date", "_county_lower", "state_code"])
            .join(w.hospital_keys, "facility_id"))


def risk_access_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk index of every matched hospital at every snapshot, with the
    county minima it is computed from."""
    from dimforge.operators.facts import risk_access_index as risk
    rows = _fact_inputs(spark, base_dir)
    return rows.select(date_key(F.col("batch_date")).alias("date_dim_id"), "hospital_dim_id",
                       F.col("_p").alias("poverty_rate"), F.col("_i").alias("median_household_income"),
                       F.col("_d").alias("deep_poverty_rate"),
                       risk(F.col("_p"), F.col("_i"), F.col("_d")).alias("risk_access_index"))


def high_risk_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high-risk flag of every matched hospital at every snapshot."""
    from dimforge.operators.facts import high_risk_area as flag
    rows = _fact_inputs(spark, base_dir)
    return rows.select(date_key(F.col("batch_date")).alias("date_dim_id"), "hospital_dim_id",
                       flag(F.col("_p"), F.col("_i"), F.col("_d")).alias("high_risk_area"))


def availability_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The availability score of every matched hospital at every snapshot."""
    from dimforge.operators.facts import availability_score as score
    rows = _fact_inputs(spark, base_dir)
    return rows.select(date_key(F.col("batch_date")).alias("date_dim_id"), "hospital_dim_id",
                       "emergency_flag_2025",
                       score(F.col("emergency_flag_2025")).alias("availability_score"))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every matched hospital at every snapshot."""
    from dimforge.operators.facts import quality_score as score
    rows = _fact_inputs(spark, base_dir)
    return rows.select(date_key(F.col("batch_date")).alias("date_dim_id"), "hospital_dim_id",
                       "overall_rating_2025", "birthing_friendly_flag_2025", "emergency_flag_2025",
                       score(F.col("overall_rating_2025"), F.col("birthing_friendly_flag_2025"),
                             F.col("emergency_flag_2025")).alias("quality_score"))


def _scratch_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, stream_root(spark, name))


def staging_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged hospital lines after loading every batch twice into a store, all batches
    in one job: a reload takes the place of what a batch held, so no line appears twice."""
    w = Warehouse(spark, base_dir)
    store = _scratch_store(spark, "staging_reload")
    dates = [r["batch_date"].isoformat() for r in w.hospital_batches.collect()]
    for _ in range(2):
        draft = store.draft()
        draft.write_parts("staging/hospital", w.hospital_staged.withColumn("part", F.col("batch_date").cast("string")),
                          "part", dates)
        draft.publish()
    return store.version().read("staging/hospital")


def snapshot_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital access facts after writing all snapshots and then rewriting each one:
    a rerun replaces its own dates and leaves the others alone."""
    w = Warehouse(spark, base_dir)
    fact = materialize(w.hospital_access_fact)
    parts = fact.withColumn("part", F.col("date_dim_id").cast("string"))
    store = _scratch_store(spark, "snapshot_replace")
    keys = sorted(str(r["date_dim_id"]) for r in w.hospital_batches.select(
        date_key(F.col("batch_date")).alias("date_dim_id")).collect())
    for names in (keys, keys[::2], keys[1::2]):
        if names:
            draft = store.draft()
            draft.write_parts("facts/hospital_access", parts.where(F.col("part").isin(names)), "part", names)
            draft.publish()
    return store.version().read("facts/hospital_access") if keys else fact
