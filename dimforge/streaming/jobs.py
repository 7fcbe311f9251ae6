"""Streaming loads of the two feeds.

Each job has two layers: a function taking the stream and the rules and
running it into a run folder, and a query function of (spark, table folder)
that streams the folder's feed table and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.days import days_after
from dimforge.operators import scd
from dimforge.operators.ingest import HeaderRule, active_rules, stage
from dimforge.operators.reshape import COUNTY_MEASURES, pivot_attributes
from dimforge.operators.scrub import (
    hospital_rules, scrub_county, scrub_hospital, state_reference,
)
from dimforge.operators.store import Draft, Store
from dimforge.sources.tables import read_table, table_path
from dimforge.streaming.merging import ARRIVED, arrival_quarter, batch_of, merge_in_order
from dimforge.streaming.runner import batch_folder, feed_stream, run_to_completion, stream_root

COUNTY_KEYS = ["batch_date", "fips_code", "state_code", "county_name"]
DOCK_COLUMNS = ("fips_code", "state_code", "county_name", "attribute", "value", "source_file",
                "batch_date", "loaded_at", "processed_flag")
SCRUB_STREAM_COLUMNS = ("facility_id", "batch_date", "loaded_at", "status", "reason",
                        "emergency_flag", "birthing_friendly_flag", "ownership_group",
                        "hospital_type_normalized", "record_hash")
LATE_AFTER_DAYS = 60


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _read_all(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).select(*columns)


# ---------------------------------------------------------------- ingest

def run_county_ingest(stream: DataFrame, rules: list[HeaderRule], root: str) -> str:
    """Stage streamed county lines into the dock, partitioned by batch."""
    dock = f"{root}/dock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(stage(batch, rules), batch_folder(dock, batch_id), ["batch_date"])

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return dock


def stream_county_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dock after streaming the whole county feed."""
    rules = active_rules(read_table(spark, base_dir, "header_rules"), "county")
    root = stream_root(spark, "county_ingest")
    dock = run_county_ingest(feed_stream(spark, table_path(base_dir, "county_feed")), rules, root)
    return _read_all(spark, dock, DOCK_COLUMNS)


# ---------------------------------------------------------------- hospital scrub

def run_hospital_scrub(stream: DataFrame, header: list[HeaderRule], rules: dict,
                       root: str) -> tuple[str, str]:
    """Scrub streamed hospital lines one by one: clean rows to staging,
    rejected rows to quarantine (JSON payload with NULLs kept, reason, time)."""
    staging, quarantine = f"{root}/staging", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, header)
        scrubbed = scrub_hospital(staged, rules).cache()
        clean = scrubbed.filter(F.col("status") == "clean")
        rejected = scrubbed.filter(F.col("status") == "rejected")
        payload = F.to_json(F.struct(*[F.col(c) for c in staged.columns + ["reason"]]),
                            {"ignoreNullFields": "false"})
        rejected_rows = rejected.select(*SCRUB_STREAM_COLUMNS, payload.alias("row_data"),
                                        F.current_timestamp().alias("created_at"))
        _write(clean, batch_folder(staging, batch_id))
        _write(rejected_rows, batch_folder(quarantine, batch_id))
        scrubbed.unpersist()

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return staging, quarantine


def _hospital_rules(spark: SparkSession, base_dir: str) -> tuple[list[HeaderRule], dict]:
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    header = active_rules(t("header_rules"), "hospital")
    rules = hospital_rules(t("emergency_service_map"), t("birthing_friendly_map"),
                           t("ownership_rules"), t("type_rules"))
    return header, rules


def stream_hospital_scrub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and quarantined rows after streaming the whole hospital feed."""
    header, rules = _hospital_rules(spark, base_dir)
    root = stream_root(spark, "hospital_scrub")
    staging, quarantine = run_hospital_scrub(
        feed_stream(spark, table_path(base_dir, "hospital_feed")), header, rules, root)
    return (_read_all(spark, staging, SCRUB_STREAM_COLUMNS)
            .unionByName(_read_all(spark, quarantine, SCRUB_STREAM_COLUMNS)))


# ---------------------------------------------------------------- quarantine counts

def run_quarantine_counts(stream: DataFrame, header: list[HeaderRule], rules: dict,
                          root: str) -> str:
    """Rejected lines per reason in daily windows of arrival time, kept as
    streaming state (days × reasons) with no watermark, so late lines still
    count; each micro-batch republishes the complete result."""
    out = f"{root}/counts"
    rejected = scrub_hospital(stage(stream, header), rules).filter(F.col("status") == "rejected")
    counts = rejected.groupBy(F.window("loaded_at", "1 day"), "reason").agg(
        F.count(F.lit(1)).alias("rejected"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch.select(F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "reason",
                            F.col("rejected").cast("bigint")), out)

    query = (counts.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def stream_quarantine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    header, rules = _hospital_rules(spark, base_dir)
    root = stream_root(spark, "quarantine_counts")
    out = run_quarantine_counts(feed_stream(spark, table_path(base_dir, "hospital_feed")),
                                header, rules, root)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- late lines

def late_line(days: int = LATE_AFTER_DAYS):
    """True when a line arrives ``days`` or more after its batch date at
    00:00 UTC: the split depends only on the line's own two dates."""
    return days_after(F.col("batch_date"), F.col("loaded_at")) >= days


def run_late_filter(stream: DataFrame, root: str) -> tuple[str, str]:
    """Accepted lines and diverted (late) lines of one feed stream."""
    accepted, late = f"{root}/accepted", f"{root}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(batch.where(~late_line()), batch_folder(accepted, batch_id))
        _write(batch.where(late_line()), batch_folder(late, batch_id))

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return accepted, late


def stream_late_row_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and diverted line counts per feed and batch after streaming
    both feeds."""
    out = None
    for feed, table in (("hospital", "hospital_feed"), ("county", "county_feed")):
        root = stream_root(spark, f"late_filter_{feed}")
        accepted, late = run_late_filter(feed_stream(spark, table_path(base_dir, table)), root)
        a = _read_all(spark, accepted, ["batch_date"]).withColumn("_a", F.lit(1))
        d = _read_all(spark, late, ["batch_date"]).withColumn("_a", F.lit(0))
        counts = a.unionByName(d).groupBy("batch_date").agg(
            F.sum("_a").cast("bigint").alias("accepted"),
            F.sum(1 - F.col("_a")).cast("bigint").alias("diverted"))
        rows = counts.select(F.lit(feed).alias("feed"), "batch_date", "accepted", "diverted")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- dedup

def run_dedup(stream: DataFrame, root: str) -> str:
    """Per micro-batch, partial (first arrival, copies) per line content; the
    partials combine with min and sum, so no per-content state is held."""
    partials = f"{root}/partials"
    content = [c for c in stream.columns if c != "loaded_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(*content).agg(F.min("loaded_at").alias("first_loaded_at"),
                                           F.count(F.lit(1)).alias("copies"))
        _write(part, batch_folder(partials, batch_id))

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return partials


def combine_partials(partials: DataFrame) -> DataFrame:
    """One row per line content from the partials of all micro-batches.  Those of a single
    micro-batch are complete, and so aren't compared again."""
    content = [c for c in partials.columns if c not in ("first_loaded_at", "copies", "batch_id")]
    if len({file.rpartition("/")[0] for file in partials.inputFiles()}) == 1:
        return partials.drop("batch_id")
    return partials.groupBy(*content).agg(F.min("first_loaded_at").alias("first_loaded_at"),
                                          F.sum("copies").cast("bigint").alias("copies"))


def stream_dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct county line content with its first arrival and
    number of copies, after streaming the whole feed."""
    partials = run_dedup(feed_stream(spark, table_path(base_dir, "county_feed")), stream_root(spark, "dedup"))
    return combine_partials(spark.read.option("basePath", partials).parquet(partials))


# ---------------------------------------------------------------- dimension upserts

def run_county_dim_upsert(stream: DataFrame, rules: list[HeaderRule], state_codes: DataFrame,
                          root: str) -> Store:
    """Merge county lines into the type 2 dimension, table ``county_dim`` of the returned store.

    Lines are kept as one row of measures per county, batch and quarter of arrival.  A merge
    replays only the counties that got lines, each from the first batch that it got any for,
    so a new delivery reads itself and the dimension, and a late line corrects history.
    """
    store, spark = Store(stream.sparkSession, f"{root}/store"), stream.sparkSession

    def merge(draft: Draft, new: list[str], merged: list[str]) -> None:
        first = min(map(batch_of, new))
        recent = [p for p in merged if batch_of(p) >= first]
        since = draft.read(ARRIVED, new).groupBy("fips_code").agg(F.min("batch_date").alias("since"))
        rows = (draft.read(ARRIVED, recent).join(since, "fips_code").where("batch_date >= since")
                .groupBy(*COUNTY_KEYS).agg(*[F.max(m).alias(m) for m in COUNTY_MEASURES.values()]))
        dates = spark.createDataFrame([(d,) for d in sorted(set(map(batch_of, recent)))], "batch_date date")
        clean = scrub_county(rows, state_reference(dates, state_codes), strict=True).where("status = 'clean'")
        if "county_dim" in draft.tables:
            dim = scd.scd2_replay(draft.read("county_dim"), clean, since, first)
        else:
            dim = scd.county_dim(clean).select(*scd.COUNTY_DIM_COLUMNS)
        draft.write("county_dim", dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = stage(batch, rules).withColumn("quarter", arrival_quarter())
        merge_in_order(store, batch_id, pivot_attributes(lines, ["quarter", *COUNTY_KEYS], "attribute", "value"), merge)

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return store


def stream_county_dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 2 county dimension after streaming the whole county feed."""
    rules = active_rules(read_table(spark, base_dir, "header_rules"), "county")
    root = stream_root(spark, "county_dim")
    store = run_county_dim_upsert(feed_stream(spark, table_path(base_dir, "county_feed")),
                                  rules, read_table(spark, base_dir, "state_codes"), root)
    return store.version().read("county_dim").select(
        "county_dim_id", "fips_code", "median_household_income", "poverty_rate",
        "poverty_rate_0_17", "deep_poverty_rate", "record_hash", "scd2_start_date",
        "scd2_end_date", "current_flag")


def run_hospital_dim_upsert(stream: DataFrame, header: list[HeaderRule], rules: dict,
                            root: str) -> Store:
    """Merge hospital lines into the type 3 dimension, table ``hospital_dim`` of the returned
    store.  A merge replays only the facilities that got clean lines, late lines and
    corrections included."""
    store = Store(stream.sparkSession, f"{root}/store")

    def merge(draft: Draft, new: list[str], merged: list[str]) -> None:
        touched = draft.read(ARRIVED, new).select("facility_id").distinct()
        clean = draft.read(ARRIVED, merged).join(touched, "facility_id", "left_semi")
        if "hospital_dim" in draft.tables:
            dim = scd.scd3_replay(draft.read("hospital_dim"), clean, min(map(batch_of, new)))
        else:
            dim = scd.dated_hospital_dim(scd.hospital_states(clean))
        draft.write("hospital_dim", dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = scrub_hospital(stage(batch, header), rules).where("status = 'clean'")
        merge_in_order(store, batch_id, clean.select("batch_date", "loaded_at", *scd.HOSPITAL_CONTENT,
                                                     arrival_quarter().alias("quarter")), merge)

    run_to_completion(stream, handle, f"{root}/checkpoint")
    return store


def stream_hospital_dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type 3 hospital dimension after streaming the whole hospital feed."""
    header, rules = _hospital_rules(spark, base_dir)
    root = stream_root(spark, "hospital_dim")
    store = run_hospital_dim_upsert(feed_stream(spark, table_path(base_dir, "hospital_feed")),
                                    header, rules, root)
    return store.version().read("hospital_dim").select(
        "hospital_dim_id", "facility_id", "record_hash", "emergency_flag_2025",
        "birthing_friendly_flag_2025", "overall_rating_2025", "emergency_flag_2024",
        "birthing_friendly_flag_2024", "overall_rating_2024")
