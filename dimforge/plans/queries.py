"""Named warehouse queries.

Each function takes a session and the folder holding the tables and returns a
DataFrame with the query's columns.  They share the layers of
:class:`~dimforge.plans.warehouse.Warehouse`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import normalize_zip
from dimforge.operators import analytics as A
from dimforge.operators import approx, learn, quality, repair
from dimforge.operators.analytics import latest
from dimforge.operators.facts import unmatched_hospitals
from dimforge.plans.changes import changed_members
from dimforge.plans.file_load import FileLoad, FileWarehouse
from dimforge.plans.pipeline import Pipeline, changed_facts
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize

HOSPITAL_STAGING_COLUMNS = (
    "facility_id", "facility_name", "address", "city_town", "state_code", "zip_code",
    "county_parish", "telephone_number", "hospital_type", "hospital_ownership",
    "emergency_services", "birthing_friendly_designation", "hospital_overall_rating",
    "source_file", "batch_date", "loaded_at", "processed_flag",
)
COUNTY_DOCK_COLUMNS = (
    "fips_code", "state_code", "county_name", "attribute", "value", "source_file",
    "batch_date", "loaded_at", "processed_flag",
)
PIVOT_COLUMNS = (
    "batch_date", "fips_code", "state_code", "county_name", "median_household_income",
    "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate",
)
HOSPITAL_SCRUB_COLUMNS = (
    "facility_id", "batch_date", "loaded_at", "facility_name", "address", "city_town",
    "state_code", "zip_code", "county_parish", "hospital_type", "hospital_ownership",
    "hospital_overall_rating", "status", "reason", "emergency_flag",
    "birthing_friendly_flag", "ownership_group", "hospital_type_normalized", "record_hash",
)
COUNTY_SCRUB_COLUMNS = PIVOT_COLUMNS + ("status", "reason", "record_hash")


# ---------------------------------------------------------------- staging

def ingest_hospital_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital lines renamed by the active header rules, as text, stamped with
    batch and control fields (one row per line, repeats kept)."""
    return Warehouse(spark, base_dir).hospital_staged.select(*HOSPITAL_STAGING_COLUMNS)


def ingest_county_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """County long-format lines renamed by the active header rules (the dock)."""
    return Warehouse(spark, base_dir).county_dock.select(*COUNTY_DOCK_COLUMNS)


def county_attribute_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide text row per batch and (fips, state, name) with the four kept
    measures, each the greatest non-empty text value of its attribute."""
    return Warehouse(spark, base_dir).county_pivot.select(*PIVOT_COLUMNS)


def scrub_hospital_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged hospital row with its status, reason and derived columns."""
    return Warehouse(spark, base_dir).hospital_scrubbed.select(*HOSPITAL_SCRUB_COLUMNS)


def scrub_county_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pivoted county row through the strict scrub."""
    return Warehouse(spark, base_dir).county_scrubbed.select(*COUNTY_SCRUB_COLUMNS)


def scrub_county_batch_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pivoted county row through the lenient scrub."""
    return Warehouse(spark, base_dir).county_scrubbed_lenient.select(*COUNTY_SCRUB_COLUMNS)


def zip_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hospital line's ZIP and its five-digit normal form."""
    feed = Warehouse(spark, base_dir).hospital_feed
    return feed.select("facility_id", "batch_date", "zip_code",
                       normalize_zip(F.col("zip_code")).alias("zip_normalized"))


# ---------------------------------------------------------------- dimensions

def state_dim_scd1(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 1 state dimension after the last batch."""
    return Warehouse(spark, base_dir).state_dim


def county_dim_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 2 county dimension (every version) after the last batch."""
    return Warehouse(spark, base_dir).county_dim


def hospital_dim_scd3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 3 hospital dimension after the last batch."""
    return Warehouse(spark, base_dir).hospital_dim


def ownership_dim_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ownership groups matched exactly (ignoring case) by a clean label."""
    return Warehouse(spark, base_dir).ownership_dim.select("hospital_ownership_dim_id",
                                                            "ownership_group")


def hospital_type_dim_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised hospital types seen on clean rows with a raw type."""
    return Warehouse(spark, base_dir).type_dim.select("hospital_type_dim_id",
                                                       "hospital_type_name")


def date_dim_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days spanning the years of all batch dates."""
    return Warehouse(spark, base_dir).date_dim


# ---------------------------------------------------------------- facts

def hospital_access_fact_load(spark: SparkSession, base_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """The dated hospital access snapshot of every batch.  ``load_date`` is the day on which
    the facts count as inserted, by default that of the snapshot."""
    w = Warehouse(spark, base_dir)
    return w.hospital_access_fact if load_date is None else w.hospital_access_fact_loaded_on(load_date)


def state_ownership_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated state by ownership snapshot of every batch."""
    return Warehouse(spark, base_dir).state_ownership_fact


def state_ownership_fact_raw_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state snapshot keyed by the raw ownership label."""
    return Warehouse(spark, base_dir).state_ownership_fact_raw



# ---------------------------------------------------------------- quality and audit

def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per feed, batch and reason with their share of the batch."""
    w = Warehouse(spark, base_dir)
    return quality.quarantine_summary({"hospital": w.hospital_scrubbed,
                                       "county": w.county_scrubbed})


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, late lines, scrubbed, clean and rejected rows per batch."""
    w = Warehouse(spark, base_dir)
    return quality.batch_reconciliation({
        "hospital": (w.hospital_feed, w.hospital_scrubbed),
        "county": (w.county_feed, w.county_scrubbed)})


def state_fact_as_of_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of all dimensions and facts as they stood after each batch, with the batch
    that broke one."""
    w = Warehouse(spark, base_dir)
    return quality.checks_after_each_batch(
        w.calendar, w.county_dim, w.hospital_states, w.hospital_keys, w.state_presence, w.state_keys, w.type_dim,
        w.ownership_dim, w.date_dim, w.hospital_access_fact_pinned, materialize(w.state_ownership_fact))


def constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, reference, not-null and domain checks over the built tables."""
    w = Warehouse(spark, base_dir)
    return quality.constraint_checks(w.county_dim, w.hospital_dim, w.state_dim, w.type_dim,
                                     w.date_dim, w.hospital_access_fact_pinned,
                                     materialize(w.state_ownership_fact))


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and re-sent lines per feed and batch."""
    w = Warehouse(spark, base_dir)
    return quality.exact_duplicate_lines({"hospital": w.hospital_feed, "county": w.county_feed})


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each feed's lines arrive relative to their batch date."""
    w = Warehouse(spark, base_dir)
    return quality.late_arrivals({"hospital": w.hospital_feed, "county": w.county_feed})


def conflicting_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities delivered with different lines in one batch."""
    return quality.conflicting_corrections(Warehouse(spark, base_dir).hospital_feed)


def hospital_openings_closures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities appearing and dropping out per delivery and state."""
    return quality.openings_closures(Warehouse(spark, base_dir).hospital_feed)


def incomplete_county_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivoted county areas without a usable value, per batch and measure."""
    return quality.incomplete_county_rows(Warehouse(spark, base_dir).county_pivot)


def unmapped_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered values that no map table covers, with their lines and batches."""
    w = Warehouse(spark, base_dir)
    return repair.unmapped_values(w.hospital_feed, w.county_feed, w.rules, w.state_ref)


def quarantine_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined hospital rows repaired and scrubbed again, released or still rejected."""
    w = Warehouse(spark, base_dir)
    return repair.release_quarantined(w.hospital_scrubbed.where("status = 'rejected'"), w.rules)


def hospital_county_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The county meant by each hospital of the last delivery whose county name matches none."""
    w = Warehouse(spark, base_dir)
    last = w.hospital_batches.agg(F.max("batch_date").alias("batch_date"))
    hospitals = w.hospital_states.join(F.broadcast(last), "batch_date")
    return repair.repair_counties(hospitals, w.county_snapshots, w.county_current)


# ---------------------------------------------------------------- dimension history

def county_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """County measures as they stood on every county batch date."""
    w = Warehouse(spark, base_dir)
    return A.county_point_in_time(w.county_snapshots, w.county_batches)


def county_dim_as_of(spark: SparkSession, base_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The county versions valid on each of ``dates``, by default on the last day of every
    month from the first county delivery to the last."""
    w = Warehouse(spark, base_dir)
    if dates is None:
        first, last = w.county_batches.agg(F.min("batch_date"), F.max("batch_date")).first()
        months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1) if first else []
        dates = [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]
    return A.county_dim_as_of(w.county_dim, dates)


def county_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure changes between consecutive county versions."""
    return A.county_change_history(Warehouse(spark, base_dir).county_dim)


def state_dim_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """States inserted or overwritten by each batch's type 1 load."""
    return A.state_dim_change_log(Warehouse(spark, base_dir).state_presence)


def hospital_rating_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every type 3 update of a facility with values before and after."""
    return A.hospital_rating_changes(Warehouse(spark, base_dir).hospital_states)


# ---------------------------------------------------------------- access and risk

def state_access_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitals per state and snapshot, with access per 100,000 people."""
    w = Warehouse(spark, base_dir)
    return A.state_access_rollup(w.state_ownership_fact, w.state_dim)


def state_access_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's access per snapshot and its change since the previous one."""
    w = Warehouse(spark, base_dir)
    return A.state_access_trend(A.state_access_rollup(w.state_ownership_fact, w.state_dim))


def hospital_risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hospital's risk per snapshot and its change since its previous snapshot."""
    return A.hospital_risk_trend(Warehouse(spark, base_dir).hospital_access_fact)


def emergency_access_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """States by emergency hospitals per 100,000 people in the latest snapshot, lowest first."""
    w = Warehouse(spark, base_dir)
    return A.emergency_access_ranking(materialize(w.state_ownership_counts), w.state_dim)


def birthing_access_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """States by birthing-friendly hospitals per 100,000 people in the latest snapshot, lowest first."""
    w = Warehouse(spark, base_dir)
    return A.birthing_access_ranking(materialize(w.state_ownership_counts), w.state_dim)


def nonprofit_access_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-profit state facts of every snapshot ranked by access per 100,000 people, lowest first."""
    w = Warehouse(spark, base_dir)
    return A.nonprofit_access_ranking(w.state_ownership_fact, w.ownership_dim, w.state_dim)


def _risk_inputs(w: Warehouse, snapshot: dt.date | None, current_only: bool) -> tuple[DataFrame, DataFrame]:
    """Hospital facts of one ``snapshot`` or of all, and the county versions: with
    ``current_only`` the current ones."""
    fact = w.hospital_access_fact
    if snapshot is not None:
        fact = fact.where(F.col("date_dim_id") == int(f"{snapshot:%Y%m%d}"))
    return fact, w.county_current if current_only else w.county_dim


def hospital_risk_ranks(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None) -> DataFrame:
    """Every hospital fact row, or those of one ``snapshot``, numbered by descending risk,
    overall and within its county."""
    return A.hospital_risk_ranks(_risk_inputs(Warehouse(spark, base_dir), snapshot, False)[0])


def county_risk_stats(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None,
                      current_only: bool = False) -> DataFrame:
    """Per county version: hospital fact rows and their exact mean risk, with income and band.
    ``snapshot`` and ``current_only`` restrict it to one snapshot and to current counties."""
    return A.county_risk_stats(*_risk_inputs(Warehouse(spark, base_dir), snapshot, current_only))


def poverty_band_income(spark: SparkSession, base_dir: str, current_only: bool = False) -> DataFrame:
    """Mean income and number of county versions per poverty band, over all history or with
    ``current_only`` of the current versions."""
    w = Warehouse(spark, base_dir)
    return A.poverty_band_income(w.county_current if current_only else w.county_dim)


def top_risk_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 highest-risk fact rows with county statistics and income against the band mean."""
    w = Warehouse(spark, base_dir)
    return A.top_risk_hospitals(w.hospital_access_fact_pinned, w.county_dim)


def risk_by_poverty_band(spark: SparkSession, base_dir: str, snapshot: dt.date | None = None,
                         current_only: bool = False) -> DataFrame:
    """How hospital access risk is distributed across county poverty bands.
    ``snapshot`` and ``current_only`` restrict it to one snapshot and to current counties."""
    return A.risk_by_poverty_band(*_risk_inputs(Warehouse(spark, base_dir), snapshot, current_only))


def county_risk_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each county's mean risk in the latest snapshot as a percent rank within its state."""
    w = Warehouse(spark, base_dir)
    return A.county_risk_percentile(w.hospital_access_fact_pinned, w.county_dim)


def unmatched_hospital_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospitals per batch and state whose county matches no current county."""
    w = Warehouse(spark, base_dir)
    return unmatched_hospitals(w.hospital_states, w.county_snapshots).select(
        "batch_date", "state_code", F.col("hospitals").cast("bigint"),
        F.col("unmatched").cast("bigint"), F.col("unmatched_share").cast("double"))


def counties_without_hospital(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current counties that no hospital of the last batch matches."""
    w = Warehouse(spark, base_dir)
    last = w.hospital_batches.agg(F.max("batch_date").alias("batch_date"))
    present = w.hospital_states.join(F.broadcast(last), "batch_date")
    return A.counties_without_hospital(w.county_current, present)


def emergency_access_by_income_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emergency share and mean quality per snapshot and county income band."""
    w = Warehouse(spark, base_dir)
    return A.emergency_access_by_income_band(w.hospital_access_fact, w.county_dim)


def _access_and_risk_by_area(w: Warehouse) -> DataFrame:
    return A.access_and_risk_by_area(w.state_ownership_fact, w.hospital_access_fact, w.state_dim, w.hospital_dim)


def access_and_risk_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hospital access and risk per snapshot for every state, census region and the nation."""
    return _access_and_risk_by_area(Warehouse(spark, base_dir))


def snapshot_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """County income and hospital risk per poverty band, for each snapshot alone."""
    w = Warehouse(spark, base_dir)
    fact = materialize(w.hospital_access_fact.select("date_dim_id", "county_dim_id", "risk_access_index"))
    dates = [dt.datetime.strptime(str(r[0]), "%Y%m%d").date()
             for r in fact.select("date_dim_id").distinct().orderBy("date_dim_id").collect()]
    return A.snapshot_risk_report(fact, w.county_dim, dates)


# ---------------------------------------------------------------- deliveries

def ownership_mix_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities of the latest delivery per census region and ownership group, with shares."""
    w = Warehouse(spark, base_dir)
    return A.ownership_mix_by_region(w.hospital_latest_clean, w.state_ref)


def rating_distribution_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities of the latest delivery per state and rating, unrated included, with shares."""
    return A.rating_distribution_by_state(Warehouse(spark, base_dir).hospital_latest_clean)


def hospital_type_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facilities per delivery, state and normalised type."""
    return A.hospital_type_mix_by_state(Warehouse(spark, base_dir).hospital_latest_clean)


# ---------------------------------------------------------------- counties

def top_counties_by_poverty_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five current counties with the highest poverty rate in each state."""
    return A.top_counties_by_poverty_per_state(Warehouse(spark, base_dir).county_current)


def income_poverty_correlation_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of current county income and poverty per state."""
    return A.income_poverty_correlation_by_state(Warehouse(spark, base_dir).county_current)


def county_income_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current counties more than three standard deviations from their state's mean income."""
    return A.county_income_outliers(Warehouse(spark, base_dir).county_current)


def county_value_jumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """County versions whose income moved by more than ten percent from the previous version."""
    return A.county_value_jumps(Warehouse(spark, base_dir).county_dim)


def income_band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counties by income band of their first and of their current version."""
    return A.income_band_transitions(Warehouse(spark, base_dir).county_dim)


def rating_current_vs_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, facilities whose current rating improved, worsened or held against the prior."""
    return A.rating_current_vs_prior(Warehouse(spark, base_dir).hospital_dim)


def county_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current counties sharing a lower-cased name within a state."""
    return A.county_name_collisions(Warehouse(spark, base_dir).county_current)


# ---------------------------------------------------------------- approximate and sampled

def approx_income_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate income quartiles of current counties per state (exact counts)."""
    cur = Warehouse(spark, base_dir).county_current.filter(
        F.col("median_household_income").isNotNull())
    return approx.approx_quantiles(cur, ["state_code"], "median_household_income",
                                   [0.25, 0.5, 0.75], ["income_q1", "income_median", "income_q3"])


def approx_distinct_facilities_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct facilities ever delivered per raw state value."""
    feed = Warehouse(spark, base_dir).hospital_feed
    return approx.approx_distinct(feed, ["state"], "facility_id", "facilities")


def approx_distinct_counties_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct county areas per county delivery, with exact line counts."""
    feed = Warehouse(spark, base_dir).county_feed
    areas = approx.approx_distinct(feed, ["batch_date"], "fips", "areas")
    lines = feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines"))
    return areas.join(lines, "batch_date").select("batch_date", "areas",
                                                  F.col("lines").cast("bigint"))


def sampled_quarantine_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """A uniform sample of up to 100 rejected hospital lines per reason for review."""
    rejected = Warehouse(spark, base_dir).hospital_scrubbed.filter(F.col("status") == "rejected")
    cols = rejected.select("reason", "facility_id", "batch_date", "loaded_at", "zip_code",
                           "emergency_services", "birthing_friendly_designation")
    return approx.sample_per_group(cols, "reason", 100)


def approx_risk_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of the risk index in every snapshot."""
    fact = Warehouse(spark, base_dir).hospital_access_fact
    return approx.approx_deciles(fact, ["date_dim_id"], "risk_access_index")


# ---------------------------------------------------------------- models

def _latest_fact_hospitals(w: Warehouse) -> DataFrame:
    """Latest snapshot fact rows with the hospital's dimension values and its
    county version's measures."""
    fact = latest(w.hospital_access_fact_pinned, "date_dim_id")
    county = w.county_dim.select("county_dim_id", "median_household_income", "poverty_rate",
                                 "poverty_rate_0_17", "deep_poverty_rate")
    return fact.join(w.hospital_dim, "hospital_dim_id").join(county, "county_dim_id")


def rating_income_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per census region, least squares of hospital rating on county income and poverty."""
    w = Warehouse(spark, base_dir)
    rows = (_latest_fact_hospitals(w).filter(F.col("overall_rating_2025").isNotNull())
            .join(F.broadcast(w.state_dim.select("state_code", "census_region")),
                  "state_code", "left")
            .withColumn("_income_k", F.col("median_household_income").cast("double") / 1000))
    return learn.least_squares_2(rows, "census_region", "overall_rating_2025", "_income_k",
                                 "poverty_rate")


def county_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current counties in six segments of similar standardised income and poverty."""
    measures = ["median_household_income", "poverty_rate", "poverty_rate_0_17",
                "deep_poverty_rate"]
    cur = Warehouse(spark, base_dir).county_current
    rows = cur.dropna(subset=measures).select("fips_code", *measures)
    seg, centers = learn.kmeans_segments(rows, "fips_code", measures, k=6)
    cents = spark.createDataFrame(
        [(j, *c) for j, c in enumerate(centers)],
        "segment int, centroid_income double, centroid_poverty double, "
        "centroid_child_poverty double, centroid_deep_poverty double")
    return seg.select("fips_code", F.col("segment").cast("int")).join(F.broadcast(cents), "segment") \
        .select("fips_code", "segment", "centroid_income", "centroid_poverty",
                "centroid_child_poverty", "centroid_deep_poverty")


def rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted integer rating of every hospital of the latest snapshot (held-out ids end in 0)."""
    w = Warehouse(spark, base_dir)
    rows = _latest_fact_hospitals(w)
    one = rows.groupBy("hospital_dim_id").agg(F.min("hospital_type_dim_id").alias("hospital_type_dim_id"))
    rows = rows.join(one, ["hospital_dim_id", "hospital_type_dim_id"])
    last = w.hospital_latest_clean.join(
        F.broadcast(w.hospital_latest_clean.agg(F.max("batch_date").alias("batch_date"))),
        "batch_date").select("facility_id", "hospital_type_normalized", "ownership_group")
    rows = rows.join(last, "facility_id", "left")
    holdout = F.col("facility_id").endswith("0")
    scored = learn.fit_and_score_ratings(rows, "overall_rating_2025", holdout)
    return scored.select("facility_id", "hospital_dim_id", "predicted_rating")
