"""Data-quality, reconciliation and audit queries over feeds and warehouse
tables.  All of them are aggregations (map-side combined before the shuffle),
so a hot batch, facility or content group is never gathered in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.days import days_after
from dimforge.operators.dimensions import expand_over_calendar
from dimforge.operators.facts import UNKNOWN_OWNERSHIP_KEY

MEASURES = ("median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate")


def next_batch_dates(feed: DataFrame) -> DataFrame:
    """Each distinct batch date of a feed with the feed's next one (NULL for
    the last); one row per delivery."""
    dates = feed.select("batch_date").distinct()
    w = Window.orderBy("batch_date")
    return dates.withColumn("next_batch_date", F.lead("batch_date").over(w))


def _is_late(next_date: Column) -> Column:
    """Loaded on or after the next batch date at 00:00 UTC."""
    return next_date.isNotNull() & (days_after(next_date, F.col("loaded_at")) >= 0)


def _with_next(feed: DataFrame) -> DataFrame:
    return feed.join(F.broadcast(next_batch_dates(feed)), "batch_date")


def quarantine_summary(scrubbed: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per feed, batch and reason, with their share of the rows
    the feed's scrub saw in that batch."""
    out = None
    for feed, df in scrubbed.items():
        per_reason = df.groupBy("batch_date", "reason").agg(F.count(F.lit(1)).alias("_n"))
        total = F.sum("_n").over(Window.partitionBy("batch_date"))
        rows = (per_reason.withColumn("_total", total)
                .filter(F.col("reason").isNotNull())
                .select(F.lit(feed).alias("feed"), "batch_date", "reason",
                        F.col("_n").cast("bigint").alias("rejected_rows"),
                        (F.col("_n") / F.col("_total")).cast("double").alias("share")))
        out = rows if out is None else out.unionByName(rows)
    return out


def batch_reconciliation(feeds: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per feed and batch: lines read, late lines, rows entering the scrub and
    the clean and rejected rows it produced.  ``feeds`` maps a feed name to
    (raw lines, scrubbed rows)."""
    out = None
    for feed, (lines, scrubbed) in feeds.items():
        read = _with_next(lines).groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(_is_late(F.col("next_batch_date"))).alias("late_lines"))
        scrub = scrubbed.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("scrub_rows"),
            F.count_if(F.col("status") == "clean").alias("clean_rows"),
            F.count_if(F.col("status") == "rejected").alias("rejected_rows"))
        rows = read.join(scrub, "batch_date", "left").select(
            F.lit(feed).alias("feed"), "batch_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
              ("lines_read", "late_lines", "scrub_rows", "clean_rows", "rejected_rows")])
        out = rows if out is None else out.unionByName(rows)
    return out


def exact_duplicate_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and batch: lines, distinct lines (every column, NULLs equal),
    duplicates and lines re-sending an earlier line's content."""
    out = None
    for feed, df in feeds.items():
        content = [c for c in df.columns if c != "loaded_at"]
        # Dealt by content, lines stay where they are for both groupings.
        per_line = df.repartition(*content).groupBy(*content, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
        per_content = per_line.groupBy(*content).agg(
            F.sum("_n").alias("_lines"), F.count(F.lit(1)).alias("_distinct"),
            F.min_by("_n", "loaded_at").alias("_first_n"))
        rows = per_content.groupBy("batch_date").agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum("_distinct").cast("bigint").alias("distinct_lines"),
            F.sum(F.col("_lines") - F.col("_first_n")).cast("bigint").alias("resent_lines"))
        rows = rows.select(F.lit(feed).alias("feed"), "batch_date", "lines", "distinct_lines",
                           (F.col("lines") - F.col("distinct_lines")).alias("duplicate_lines"),
                           "resent_lines")
        out = rows if out is None else out.unionByName(rows)
    return out


def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and batch: lines, lines loaded on or after the next batch date,
    the greatest and the lower median delay in whole days (rounded down).

    Delays are whole days, so the median comes from a histogram of
    (batch, delay) counts and a running sum over it: exact, and no batch's
    lines are ever sorted in one task.
    """
    out = None
    for feed, df in feeds.items():
        delay = days_after(F.col("batch_date"), F.col("loaded_at"))
        hist = (_with_next(df).groupBy("batch_date", delay.cast("int").alias("delay"))
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(_is_late(F.col("next_batch_date"))).alias("_late")))
        w = Window.partitionBy("batch_date")
        upto = w.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        h = hist.withColumns({"_total": F.sum("_n").over(w), "_cum": F.sum("_n").over(upto)})
        half = F.ceil(F.col("_total") / 2)
        rows = h.groupBy("batch_date").agg(
            F.max("_total").cast("bigint").alias("lines"),
            F.sum("_late").cast("bigint").alias("late_lines"),
            F.max("delay").cast("int").alias("max_delay_days"),
            F.min(F.when(F.col("_cum") >= half, F.col("delay"))).cast("int").alias("median_delay_days"))
        rows = rows.select(F.lit(feed).alias("feed"), "batch_date", "lines", "late_lines",
                           "max_delay_days", "median_delay_days")
        out = rows if out is None else out.unionByName(rows)
    return out


def conflicting_corrections(feed: DataFrame, key: str = "facility_id") -> DataFrame:
    """Keys delivered with two or more different lines (every column but
    loaded_at, NULLs equal) in one batch, the winning loaded_at and whether
    two different lines tie on it."""
    content = [c for c in feed.columns if c != "loaded_at"]
    per_content = feed.groupBy(*content).agg(F.max("loaded_at").alias("_last"))
    per_time = per_content.groupBy(key, "batch_date", "_last").agg(F.count(F.lit(1)).alias("_k"))
    per_key = per_time.groupBy(key, "batch_date").agg(
        F.sum("_k").alias("versions"), F.max("_last").alias("winning_loaded_at"),
        F.max_by("_k", "_last").alias("_at_top"))
    return per_key.filter(F.col("versions") >= 2).select(
        key, "batch_date", F.col("versions").cast("int"), "winning_loaded_at",
        (F.col("_at_top") >= 2).alias("tie"))


def openings_closures(feed: DataFrame, key: str = "facility_id", state: str = "state") -> DataFrame:
    """Per batch and state: keys appearing for the first time and keys present
    in the previous batch but not in this one (the state is the greatest raw
    value among the key's lines of the batch it is counted from)."""
    presence = feed.groupBy(key, "batch_date").agg(F.max(state).alias("state"))
    cal = next_batch_dates(feed)
    first = presence.groupBy(key).agg(F.min("batch_date").alias("batch_date"))
    opened = presence.join(first, [key, "batch_date"]).select(
        "batch_date", "state", F.lit(1).alias("_o"), F.lit(0).alias("_c"))
    nxt = presence.join(F.broadcast(cal), "batch_date").filter(F.col("next_batch_date").isNotNull())
    still = presence.select(key, F.col("batch_date").alias("next_batch_date"))
    closed = nxt.join(still, [key, "next_batch_date"], "left_anti").select(
        F.col("next_batch_date").alias("batch_date"), "state",
        F.lit(0).alias("_o"), F.lit(1).alias("_c"))
    return opened.unionByName(closed).groupBy("batch_date", "state").agg(
        F.sum("_o").cast("bigint").alias("opened"), F.sum("_c").cast("bigint").alias("closed"))


def incomplete_county_rows(pivot: DataFrame) -> DataFrame:
    """Per batch and kept measure: pivoted areas and those without a value."""
    agg = pivot.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("areas"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES])
    stack = ", ".join(f"'{m}', {m}" for m in MEASURES)
    return agg.selectExpr("batch_date", f"stack({len(MEASURES)}, {stack}) as (measure, missing)",
                          "areas").select("batch_date", "measure",
                                          F.col("areas").cast("bigint"),
                                          F.col("missing").cast("bigint"))


# ---------------------------------------------------------------- constraints

def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key: sum of (count - 1) over repeated keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).alias("v"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))


def county_dim_checks(county_dim: DataFrame) -> list[tuple[str, DataFrame]]:
    """Checks of the type 2 county dimension: unique keys, one current row per
    fips, disjoint non-empty validity ranges."""
    cur = county_dim.filter(F.col("current_flag") == "Y")
    ranges = county_dim.filter(F.col("scd2_end_date") >= F.col("scd2_start_date"))
    w = Window.partitionBy("fips_code").orderBy("scd2_start_date", "scd2_end_date")
    # One row per delivery and fips at most, so the earlier ends fit in a row.
    earlier = F.collect_list("scd2_end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = ranges.select("scd2_start_date", earlier.alias("_ends")).agg(F.coalesce(F.sum(F.size(
        F.filter("_ends", lambda end: end >= F.col("scd2_start_date")))), F.lit(0)).alias("v"))
    return [
        ("county_key_unique", _duplicates(county_dim, ["county_dim_id"])),
        ("county_one_current", cur.groupBy("fips_code").count().filter(F.col("count") > 1)
         .agg(F.count(F.lit(1)).alias("v"))),
        ("county_ranges_disjoint", overlaps),
    ]


def check_table(checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per check: its violations and whether it passed."""
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"),
                        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("violations") == 0)


def constraint_checks(county_dim: DataFrame, hospital_dim: DataFrame, state_dim: DataFrame,
                      type_dim: DataFrame, date_dim: DataFrame, hospital_fact: DataFrame,
                      state_fact: DataFrame) -> DataFrame:
    """Key, reference, not-null and domain checks over the warehouse tables:
    one row per check with its violations and whether it passed."""
    refs = (hospital_fact
            .join(hospital_dim.select("hospital_dim_id", F.lit(1).alias("_h")), "hospital_dim_id", "left")
            .join(county_dim.select("county_dim_id", F.lit(1).alias("_c")), "county_dim_id", "left")
            .join(F.broadcast(type_dim.select("hospital_type_dim_id", F.lit(1).alias("_t"))),
                  "hospital_type_dim_id", "left")
            .join(F.broadcast(date_dim.select("date_dim_id", F.lit(1).alias("_d"))), "date_dim_id", "left")
            .filter(F.col("_h").isNull() | F.col("_c").isNull() | F.col("_t").isNull()
                    | F.col("_d").isNull()))
    checks = county_dim_checks(county_dim) + [
        ("hospital_facility_unique", _duplicates(hospital_dim, ["facility_id"])),
        ("state_code_unique", _duplicates(state_dim, ["state_code"])),
        ("hospital_fact_key_unique", _duplicates(
            hospital_fact, ["date_dim_id", "hospital_dim_id", "hospital_type_dim_id"])),
        ("hospital_fact_references", _count(refs)),
        ("hospital_fact_risk_range", _count(hospital_fact.filter(
            (F.col("risk_access_index") < 1) | (F.col("risk_access_index") > 10)))),
        ("state_fact_key_unique", _duplicates(
            state_fact, ["date_dim_id", "state_dim_id", "hospital_ownership_dim_id"])),
        ("state_fact_not_null", _count(state_fact.filter(
            F.col("date_dim_id").isNull() | F.col("state_dim_id").isNull()
            | F.col("hospital_ownership_dim_id").isNull()))),
    ]
    return check_table(checks)


# Longest texts that the hospital dimension is meant to hold.
HOSPITAL_LENGTHS = {"hospital_name": 255, "address": 255, "city": 100, "county_name": 100}


def _repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key that several rows hold, the batch (``since``) that brought the second."""
    per_batch = rows.groupBy(*keys, "since").agg(F.count(F.lit(1)).alias("_n"))
    dates = F.sort_array(F.collect_list("since"))
    return (per_batch.groupBy(*keys).agg(dates.alias("_dates"), F.min_by("_n", "since").alias("_first"))
            .select(F.when(F.col("_first") > 1, F.col("_dates")[0])
                    .when(F.size("_dates") > 1, F.get("_dates", F.lit(1))).alias("since"))
            .where("since is not null"))


def _dangling(rows: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Rows in which a column of ``references`` is null or has no row in its dimension."""
    broken = F.lit(False)
    for i, (column, dimension) in enumerate(references.items()):
        known = dimension.select(F.col(dimension.columns[0]).alias(column)).distinct().withColumn(f"_k{i}", F.lit(True))
        rows = rows.join(known, column, "left")
        broken = broken | F.col(f"_k{i}").isNull()
    return rows.where(broken)


def checks_after_each_batch(calendar: DataFrame, county_dim: DataFrame, hospital_states: DataFrame,
                            hospital_keys: DataFrame, state_presence: DataFrame, state_keys: DataFrame,
                            type_dim: DataFrame, ownership_dim: DataFrame, date_dim: DataFrame,
                            hospital_fact: DataFrame, state_fact: DataFrame) -> DataFrame:
    """Key, reference, not-null and length checks of the warehouse as of every batch.

    Rows are added to dimensions and facts but never taken away, so each row and each
    violation counts from the batch that brought it: one pass covers all batches.  Only
    whether a county has one current row is looked at batch by batch.  Returns batch_date,
    check_name, rows_checked, violations and broken_since, the batch at which the violations
    last rose from zero.
    """
    day = F.to_date(F.col("date_dim_id").cast("string"), "yyyyMMdd")
    tables = {
        "state_dim": state_presence.join(state_keys, "state_code")
        .where("batch_date = first_batch_date").withColumn("since", F.col("batch_date")),
        "county_dim": county_dim.withColumn("since", F.col("scd2_start_date")),
        "hospital_dim": hospital_states.join(hospital_keys, "facility_id")
        .where("batch_date = first_batch_date").withColumn("since", F.col("batch_date")),
        "hospital_fact": hospital_fact.withColumn("since", day),
        "state_fact": state_fact.withColumn("since", day),
    }
    too_long = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in HOSPITAL_LENGTHS.items()])
    owners = ownership_dim.select("hospital_ownership_dim_id").unionByName(
        ownership_dim.sparkSession.createDataFrame([(UNKNOWN_OWNERSHIP_KEY,)], "hospital_ownership_dim_id long"))
    dates = date_dim.select("date_dim_id")
    found = {
        "state_dim_key": _repeated_keys(tables["state_dim"], ["state_code"]),
        "county_dim_key": _repeated_keys(tables["county_dim"], ["fips_code", "scd2_start_date"]),
        "hospital_dim_key": _repeated_keys(tables["hospital_dim"], ["facility_id"]),
        "hospital_fact_key": _repeated_keys(tables["hospital_fact"],
                                            ["date_dim_id", "hospital_dim_id", "hospital_type_dim_id"]),
        "state_fact_key": _repeated_keys(tables["state_fact"],
                                         ["date_dim_id", "state_dim_id", "hospital_ownership_dim_id"]),
        "hospital_fact_references": _dangling(tables["hospital_fact"], {
            "date_dim_id": dates, "fact_insert_date_dim_id": dates, "hospital_dim_id": hospital_keys.select("hospital_dim_id"),
            "county_dim_id": county_dim.select("county_dim_id"),
            "hospital_type_dim_id": type_dim.select("hospital_type_dim_id")}),
        "state_fact_references": _dangling(tables["state_fact"], {
            "date_dim_id": dates, "state_dim_id": state_keys.select("state_dim_id"), "hospital_ownership_dim_id": owners}),
        "hospital_dim_not_null": tables["hospital_dim"].where("hospital_name is null"),
        "county_dim_not_null": tables["county_dim"].where("county_name is null"),
        "hospital_dim_lengths": tables["hospital_dim"].where(too_long),
    }
    names = [*found, "county_dim_one_current"]
    table_of = {name: next(t for t in tables if name.startswith(t)) for name in names}
    per_batch = lambda rows, label, name: (rows.groupBy(F.col("since").alias("batch_date")).agg(F.count(F.lit(1)).alias(name))
                                           .withColumn("of", F.lit(label)))
    sizes = reduce(DataFrame.unionByName, [per_batch(rows, t, "_rows") for t, rows in tables.items()])
    broken = reduce(DataFrame.unionByName, [per_batch(rows, name, "_new") for name, rows in found.items()])

    held = expand_over_calendar(county_dim.select("fips_code", "scd2_start_date", "scd2_end_date"),
                                "scd2_start_date", None, calendar)
    current = (held.groupBy("as_of_date", "fips_code")
               .agg(F.count_if(F.col("scd2_end_date") >= F.col("as_of_date")).alias("_n")).where("_n <> 1")
               .groupBy(F.col("as_of_date").alias("batch_date")).agg(F.count(F.lit(1)).alias("_now"))
               .withColumn("of", F.lit("county_dim_one_current")))

    # From here on there is one row per batch and check.
    pairs = F.explode(F.create_map(*[F.lit(x) for name in names for x in (name, table_of[name])]))
    grid = calendar.select("batch_date", pairs.alias("check_name", "_table"))
    upto = Window.partitionBy("check_name").orderBy("batch_date")
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("bigint")
    rows = (grid.join(sizes.withColumnRenamed("of", "_table"), ["batch_date", "_table"], "left")
            .join(broken.withColumnRenamed("of", "check_name"), ["batch_date", "check_name"], "left")
            .join(current.withColumnRenamed("of", "check_name"), ["batch_date", "check_name"], "left")
            .select("batch_date", "check_name", total("_rows").alias("rows_checked"),
                    (total("_new") + F.coalesce("_now", F.lit(0))).alias("violations")))
    rose = (F.col("violations") > 0) & (F.coalesce(F.lag("violations").over(upto), F.lit(0)) == 0)
    return (rows.withColumn("_rose", F.when(rose, F.col("batch_date")))
            .select("batch_date", "check_name", "rows_checked", "violations",
                    F.when(F.col("violations") > 0, F.last("_rose", True).over(upto)).alias("broken_since")))
