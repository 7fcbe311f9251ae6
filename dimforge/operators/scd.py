"""Slowly changing dimensions over a sequence of batches.

Replaying ``merge(dim, batch)`` batch after batch has a closed form: a member's
stored state only changes when its batch row's hash differs from the hash it
holds, and the hash it holds is that of its previous *present* batch.  So the
whole history is a window over each natural key ordered by batch date (``lag``
finds the change points, ``lead`` closes validity ranges).  After the
per-(key, batch) aggregation a key has at most one row per delivery, so no
window partition can grow with the data, and no driver loop over batches is
needed.  The incremental ``*_merge`` functions compute the same result one
batch at a time for a pipeline that publishes a version per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.numeric import digits_to_int, round_text
from dimforge.operators.dimensions import OPEN_END, apply_bands
from dimforge.operators.keys import assign_keys, assign_keys_bounded
from dimforge.session import materialize

MEASURES = ("median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate")
TRACKED = ("emergency_flag", "birthing_friendly_flag", "overall_rating")


def _fips_order() -> list[Column]:
    """Numeric fips order; non-numeric text last, then by text."""
    return [F.col("fips_code").try_cast("decimal(38,0)").asc_nulls_last(), F.col("fips_code")]


def typed_county_measures() -> dict[str, Column]:
    return {
        "median_household_income": round_text(F.col("median_household_income"), 2).cast("decimal(12,2)"),
        "poverty_rate": round_text(F.col("poverty_rate"), 4).cast("decimal(6,4)"),
        "poverty_rate_0_17": round_text(F.col("poverty_rate_0_17"), 4).cast("decimal(6,4)"),
        "deep_poverty_rate": round_text(F.col("deep_poverty_rate"), 4).cast("decimal(6,4)"),
    }


def _keep_keys(rows: DataFrame, dim: DataFrame, member: list[str], start: str, first: dt.date,
               order_by: list[Column], key_col: str) -> DataFrame:
    """``rows`` with their keys.  Before ``first`` no row came or went, so those that start
    earlier keep their key in ``dim``; the others are numbered after them."""
    early = F.col(start) < F.lit(first)
    known = dim.where(early).select(*member, key_col)
    rows = materialize(rows)
    return rows.where(early).join(known, member).unionByName(
        assign_keys(rows.where(~early), order_by, key_col, offset=known.count()))


# ---------------------------------------------------------------- type 2

def county_batch_rows(clean: DataFrame) -> DataFrame:
    """One row per (fips_code, batch_date): of rows with one hash the smallest state and
    name counts (a missing name last), and two different hashes for one fips in one batch
    fail the job when it runs."""
    per = clean.groupBy("fips_code", "batch_date").agg(
        F.min("record_hash").alias("_h_lo"),
        F.max("record_hash").alias("_h_hi"),
        F.min(F.struct("state_code", F.col("county_name").isNull().alias("_unnamed"), "county_name", *MEASURES))
        .alias("_row"))
    checked = F.when(F.col("_h_lo") == F.col("_h_hi"), F.col("batch_date")).otherwise(
        F.raise_error(F.concat(F.lit("conflicting county rows in one batch for fips "),
                               F.col("fips_code"))))
    return per.select("fips_code", checked.alias("batch_date"), "_row.*",
                      F.col("_h_hi").alias("record_hash")).drop("_unnamed")


def scd2_versions(clean: DataFrame) -> DataFrame:
    """All type 2 versions of the county dimension after the last batch,
    without keys: start at the batch that brings a new hash, end the day
    before the next version starts (or 9999-12-31), flag 'Y' for the open one.
    """
    rows = county_batch_rows(clean)
    w = Window.partitionBy("fips_code").orderBy("batch_date")
    prev = F.lag("record_hash").over(w)
    starts = rows.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("record_hash")))
    nxt = F.lead("batch_date").over(w)
    versions = starts.withColumn("_next_start", nxt)
    return versions.select(
        "fips_code", "state_code", "county_name",
        *[v.alias(k) for k, v in typed_county_measures().items()],
        "record_hash",
        F.col("batch_date").alias("scd2_start_date"),
        F.coalesce(F.date_sub("_next_start", 1), F.lit(OPEN_END).cast("date")).alias("scd2_end_date"),
        F.when(F.col("_next_start").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("current_flag"),
        F.col("_next_start"),
    )


def county_dim(clean: DataFrame, poverty_bands=None) -> DataFrame:
    """The type 2 county dimension with bands and keys.

    ``county_dim_id`` follows (start date, numeric fips): each batch's inserts
    get keys above all earlier ones.
    """
    versions = scd2_versions(clean)
    banded = apply_bands(versions) if poverty_bands is None else apply_bands(versions, poverty_bands)
    return assign_keys(banded, [F.col("scd2_start_date"), *_fips_order()], "county_dim_id")


COUNTY_DIM_COLUMNS = (
    "county_dim_id", "fips_code", "state_code", "county_name", *MEASURES,
    "poverty_band", "income_band", "deep_poverty_band", "record_hash",
    "scd2_start_date", "scd2_end_date", "current_flag",
)


def scd2_replay(dim: DataFrame, clean: DataFrame, since: DataFrame, first: dt.date) -> DataFrame:
    """A stored type 2 dimension after lines arrived for some counties, in any batches.

    ``since`` has one row per such county: its ``fips_code`` and the first batch that got
    lines (``since``); ``first`` is the earliest of these.  ``clean`` holds the counties' clean
    rows from that batch on.  The version valid on the day before it is where the
    replay starts; older versions and all other counties are kept as they are.
    """
    held = dim.join(since, "fips_code", "left")
    day_before = F.date_sub("since", 1)
    kept = held.where(F.col("since").isNull() | (F.col("scd2_end_date") < day_before))
    base = held.where((F.col("scd2_start_date") <= day_before) & (F.col("scd2_end_date") >= day_before)).select(
        "fips_code", F.col("scd2_start_date").alias("batch_date"), "state_code", "county_name",
        *[F.col(m).cast("string").alias(m) for m in MEASURES], "record_hash")
    replayed = apply_bands(scd2_versions(base.unionByName(clean.select(*base.columns))))
    columns = COUNTY_DIM_COLUMNS[1:]
    return _keep_keys(kept.select(*columns).unionByName(replayed.select(*columns)), dim,
                      ["fips_code", "scd2_start_date"], "scd2_start_date", first,
                      [F.col("scd2_start_date"), *_fips_order()], "county_dim_id").select(*COUNTY_DIM_COLUMNS)


def scd2_merge(dim: DataFrame | None, batch: DataFrame, as_of: dt.date) -> DataFrame:
    """One batch merged into a stored type 2 dimension (incremental form).

    Closes current rows whose hash differs (end ``as_of`` - 1 day, flag 'N')
    and inserts batch rows without a current row of equal fips and hash, with
    keys above the stored maximum in numeric fips order.  ``batch`` holds the
    batch's clean rows.
    """
    rows = county_batch_rows(batch.withColumn("batch_date", F.lit(as_of).cast("date")))
    start = F.lit(as_of).cast("date")
    if dim is None:
        current = None
        max_key = 0
    else:
        current = dim.filter(F.col("current_flag") == "Y")
        max_key = dim.agg(F.max("county_dim_id")).first()[0] or 0
    incoming = rows.select("fips_code", F.col("record_hash").alias("_new_hash"))
    if current is not None:
        changed = (current.join(incoming, "fips_code")
                   .filter(F.col("record_hash") != F.col("_new_hash"))
                   .select("county_dim_id", F.lit(True).alias("_close")))
        updated = (dim.join(changed, "county_dim_id", "left")
                   .withColumns({
                       "scd2_end_date": F.when(F.col("_close"), F.date_sub(start, 1))
                       .otherwise(F.col("scd2_end_date")),
                       "current_flag": F.when(F.col("_close"), F.lit("N"))
                       .otherwise(F.col("current_flag")),
                   }).drop("_close"))
        same = current.select("fips_code", "record_hash")
        new_rows = rows.join(same, ["fips_code", "record_hash"], "left_anti")
    else:
        updated = None
        new_rows = rows
    inserted = apply_bands(new_rows.select(
        "fips_code", "state_code", "county_name",
        *[v.alias(k) for k, v in typed_county_measures().items()],
        "record_hash",
        start.alias("scd2_start_date"),
        F.lit(OPEN_END).cast("date").alias("scd2_end_date"),
        F.lit("Y").alias("current_flag")))
    keyed = assign_keys(inserted, _fips_order(), "county_dim_id", offset=max_key)
    keyed = keyed.select(*COUNTY_DIM_COLUMNS)
    return keyed if updated is None else updated.select(*COUNTY_DIM_COLUMNS).unionByName(keyed)


# ---------------------------------------------------------------- type 3

HOSPITAL_CONTENT = (
    "facility_id", "facility_name", "address", "city_town", "state_code", "zip_code",
    "county_parish", "hospital_type", "hospital_ownership", "hospital_overall_rating",
    "emergency_flag", "birthing_friendly_flag", "ownership_group",
    "hospital_type_normalized", "record_hash",
)


def latest_per_batch(clean: DataFrame, key: str = "facility_id",
                     content: tuple[str, ...] = HOSPITAL_CONTENT) -> DataFrame:
    """The row with the latest ``loaded_at`` per (key, batch_date).

    Of different rows that share it, the greatest in content-column order counts
    (text by code point, NULL lowest).  Pure aggregation, so a hot key is combined
    map-side before the shuffle.
    """
    rest = [c for c in content if c != key]
    row = F.max(F.struct("loaded_at", *rest)).alias("_row")
    return (clean.groupBy(key, "batch_date").agg(row)
            .select(key, "batch_date", *[F.col(f"_row.{c}").alias(c) for c in (*rest, "loaded_at")]))


def _flag(c: Column) -> Column:
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def hospital_states(clean: DataFrame) -> DataFrame:
    """The type 3 state of each facility after every batch in which it has a
    clean row: one row per (facility_id, batch_date).

    Columns: descriptive values of the first (inserting) row, the hash held
    after the batch, current (``*_2025``) and prior (``*_2024``) tracked
    values, ``changed`` (the batch updated the facility), ``first_batch_date``
    and ``next_batch_date`` (the facility's next present batch).
    """
    rows = latest_per_batch(clean)
    vals = F.struct(_flag(F.col("emergency_flag")).alias("emergency_flag"),
                    _flag(F.col("birthing_friendly_flag")).alias("birthing_friendly_flag"),
                    digits_to_int(F.col("hospital_overall_rating")).alias("overall_rating"))
    w = Window.partitionBy("facility_id").orderBy("batch_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s1 = rows.withColumns({
        "_vals": vals,
        "_prev": F.lag("record_hash").over(w),
        "next_batch_date": F.lead("batch_date").over(w),
        "_first": F.first(F.struct("batch_date", "facility_name", "address", "city_town",
                                   "state_code", "zip_code", "county_parish")).over(upto),
    })
    s1 = s1.withColumn("_start", ~F.col("record_hash").eqNullSafe(F.col("_prev")))
    s2 = s1.withColumn("_cur", F.last(F.when(F.col("_start"), F.col("_vals")), True).over(upto))
    s3 = s2.withColumn("_prior_at_start",
                       F.when(F.col("_start"), F.lag("_cur").over(w)))
    s4 = s3.withColumn("_prior", F.last("_prior_at_start", True).over(upto))
    return s4.select(
        "facility_id", "batch_date", "next_batch_date",
        F.col("_first.batch_date").alias("first_batch_date"),
        F.col("_first.facility_name").alias("hospital_name"),
        F.col("_first.address").alias("address"),
        F.col("_first.city_town").alias("city"),
        F.col("_first.state_code").alias("state_code"),
        F.col("_first.zip_code").alias("zip_code"),
        F.col("_first.county_parish").alias("county_name"),
        "record_hash",
        *[F.col(f"_cur.{t}").alias(f"{t}_2025") for t in TRACKED],
        *[F.col(f"_prior.{t}").alias(f"{t}_2024") for t in TRACKED],
        (F.col("_start") & F.col("_prev").isNotNull()).alias("changed"),
    )


HOSPITAL_DIM_COLUMNS = (
    "hospital_dim_id", "facility_id", "hospital_name", "address", "city", "state_code",
    "zip_code", "county_name", "record_hash",
    "emergency_flag_2025", "birthing_friendly_flag_2025", "overall_rating_2025",
    "emergency_flag_2024", "birthing_friendly_flag_2024", "overall_rating_2024",
)


def hospital_keys(states: DataFrame) -> DataFrame:
    """``hospital_dim_id`` per facility: new facilities of each batch get keys
    above all earlier ones, in facility_id order."""
    firsts = states.filter(F.col("batch_date") == F.col("first_batch_date")) \
        .select("facility_id", "first_batch_date")
    return assign_keys(firsts, [F.col("first_batch_date"), F.col("facility_id")],
                       "hospital_dim_id").select("facility_id", "hospital_dim_id")


def hospital_dim(states: DataFrame, keys: DataFrame) -> DataFrame:
    """The type 3 hospital dimension after the last batch.  The keys of all facilities are
    joined by sorting, so that the driver never holds them for a broadcast."""
    last = states.filter(F.col("next_batch_date").isNull())
    return last.join(keys.hint("merge"), "facility_id").select(*HOSPITAL_DIM_COLUMNS)


def dated_hospital_dim(states: DataFrame) -> DataFrame:
    """The type 3 hospital dimension with each facility's ``first_batch_date``."""
    firsts = states.where("next_batch_date IS NULL").select("facility_id", "first_batch_date")
    return hospital_dim(states, hospital_keys(states)).join(firsts, "facility_id")


def scd3_replay(dim: DataFrame, clean: DataFrame, first: dt.date) -> DataFrame:
    """A stored type 3 dimension (with ``first_batch_date``) after lines arrived for some
    facilities, in batches from ``first`` on.  ``clean`` holds all clean rows of these
    facilities; the others are kept as they are."""
    replayed = hospital_states(clean).where("next_batch_date IS NULL")
    kept = dim.join(replayed.select("facility_id"), "facility_id", "left_anti")
    columns = [*HOSPITAL_DIM_COLUMNS[1:], "first_batch_date"]
    return _keep_keys(kept.select(*columns).unionByName(replayed.select(*columns)), dim,
                      ["facility_id"], "first_batch_date", first,
                      [F.col("first_batch_date"), F.col("facility_id")], "hospital_dim_id").select(*dim.columns)


def scd3_merge(dim: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One batch's latest clean rows merged into a stored type 3 dimension
    (incremental form).  Hash changes shift all three tracked values to the
    prior columns; descriptive columns never change; new facilities get keys
    above the stored maximum in facility_id order."""
    rows = latest_per_batch(batch)
    typed = rows.select(
        "facility_id", "facility_name", "address", "city_town", "state_code", "zip_code",
        "county_parish", F.col("record_hash").alias("_new_hash"),
        _flag(F.col("emergency_flag")).alias("_e"),
        _flag(F.col("birthing_friendly_flag")).alias("_b"),
        digits_to_int(F.col("hospital_overall_rating")).alias("_r"))
    if dim is None:
        existing_keys = 0
        joined = typed.withColumn("_in_dim", F.lit(False))
        stored = None
    else:
        existing_keys = dim.agg(F.max("hospital_dim_id")).first()[0] or 0
        stored = dim
    if stored is not None:
        j = stored.join(typed.select("facility_id", "_new_hash", "_e", "_b", "_r"),
                        "facility_id", "left")
        change = F.col("_new_hash").isNotNull() & ~F.col("record_hash").eqNullSafe(F.col("_new_hash"))
        updated = j.select(
            "hospital_dim_id", "facility_id", "hospital_name", "address", "city", "state_code",
            "zip_code", "county_name",
            F.when(change, F.col("_new_hash")).otherwise(F.col("record_hash")).alias("record_hash"),
            F.when(change, F.col("_e")).otherwise(F.col("emergency_flag_2025")).alias("emergency_flag_2025"),
            F.when(change, F.col("_b")).otherwise(F.col("birthing_friendly_flag_2025")).alias("birthing_friendly_flag_2025"),
            F.when(change, F.col("_r")).otherwise(F.col("overall_rating_2025")).alias("overall_rating_2025"),
            F.when(change, F.col("emergency_flag_2025")).otherwise(F.col("emergency_flag_2024")).alias("emergency_flag_2024"),
            F.when(change, F.col("birthing_friendly_flag_2025")).otherwise(F.col("birthing_friendly_flag_2024")).alias("birthing_friendly_flag_2024"),
            F.when(change, F.col("overall_rating_2025")).otherwise(F.col("overall_rating_2024")).alias("overall_rating_2024"),
        )
        joined = typed.join(stored.select("facility_id"), "facility_id", "left_anti")
    new = joined.select(
        "facility_id", F.col("facility_name").alias("hospital_name"), "address",
        F.col("city_town").alias("city"), "state_code", "zip_code",
        F.col("county_parish").alias("county_name"), F.col("_new_hash").alias("record_hash"),
        F.col("_e").alias("emergency_flag_2025"), F.col("_b").alias("birthing_friendly_flag_2025"),
        F.col("_r").alias("overall_rating_2025"),
        F.lit(None).cast("boolean").alias("emergency_flag_2024"),
        F.lit(None).cast("boolean").alias("birthing_friendly_flag_2024"),
        F.lit(None).cast("int").alias("overall_rating_2024"))
    keyed = assign_keys(new, [F.col("facility_id")], "hospital_dim_id", offset=existing_keys)
    keyed = keyed.select(*HOSPITAL_DIM_COLUMNS)
    return keyed if stored is None else updated.select(*HOSPITAL_DIM_COLUMNS).unionByName(keyed)


# ---------------------------------------------------------------- type 1

STATE_ATTRS = ("state_name", "census_region", "population")


def state_presence(clean_counties: DataFrame, state_ref: DataFrame) -> DataFrame:
    """Per (state_code, batch_date) where the state has clean county rows: the
    reference attributes of that batch, the action the type 1 load takes
    ('insert', 'update' or NULL) and which attributes changed."""
    present = clean_counties.select("batch_date", "state_code").distinct()
    attrs = present.join(F.broadcast(state_ref), ["batch_date", "state_code"])
    w = Window.partitionBy("state_code").orderBy("batch_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = {a: F.lag(a).over(w) for a in STATE_ATTRS}
    first = F.lag("batch_date").over(w).isNull()
    s = attrs.withColumns({f"_p_{a}": prev[a] for a in STATE_ATTRS}).withColumns({
        "_first": first,
        "first_batch_date": F.min("batch_date").over(upto),
        "next_batch_date": F.lead("batch_date").over(w),
    })
    changed = {a: F.when(F.col("_first"), F.lit(False))
               .otherwise(~F.col(a).eqNullSafe(F.col(f"_p_{a}"))) for a in STATE_ATTRS}
    s = s.withColumns({
        "name_changed": changed["state_name"],
        "region_changed": changed["census_region"],
        "population_changed": changed["population"],
    })
    any_change = F.col("name_changed") | F.col("region_changed") | F.col("population_changed")
    return s.withColumn("action", F.when(F.col("_first"), F.lit("insert"))
                        .when(any_change, F.lit("update"))).select(
        "state_code", "batch_date", "next_batch_date", "first_batch_date", *STATE_ATTRS,
        "action", "name_changed", "region_changed", "population_changed")


def state_keys(presence: DataFrame) -> DataFrame:
    """``state_dim_id`` in (first batch, state_code) order; bounded by the
    state reference."""
    firsts = presence.filter(F.col("action") == "insert").select("state_code", "first_batch_date")
    return assign_keys_bounded(firsts, [F.col("first_batch_date"), F.col("state_code")],
                               "state_dim_id").select("state_code", "state_dim_id")


STATE_DIM_COLUMNS = ("state_dim_id", "state_code", "state_name", "census_region",
                     "population", "current_flag")


def state_dim(presence: DataFrame, keys: DataFrame) -> DataFrame:
    """The type 1 state dimension after the last batch."""
    last = presence.filter(F.col("next_batch_date").isNull())
    return (last.join(keys, "state_code").withColumn("current_flag", F.lit("Y"))
            .select(*STATE_DIM_COLUMNS))


def scd1_merge(dim: DataFrame | None, batch_states: DataFrame) -> DataFrame:
    """One batch's states merged into a stored type 1 dimension: changed
    attributes are overwritten, new states inserted with flag 'Y'."""
    incoming = batch_states.select("state_code", *STATE_ATTRS).distinct()
    if dim is None:
        new = incoming
        max_key = 0
        kept = None
    else:
        max_key = dim.agg(F.max("state_dim_id")).first()[0] or 0
        marker = incoming.select("state_code", F.lit(True).alias("_in"))
        j = dim.join(incoming.select("state_code", *[F.col(a).alias(f"_b_{a}") for a in STATE_ATTRS]),
                     "state_code", "left").join(marker, "state_code", "left")
        kept = j.select("state_dim_id", "state_code",
                        *[F.when(F.col("_in"), F.col(f"_b_{a}")).otherwise(F.col(a)).alias(a)
                          for a in STATE_ATTRS], "current_flag")
        new = incoming.join(dim.select("state_code"), "state_code", "left_anti")
    keyed = assign_keys_bounded(new, [F.col("state_code")], "state_dim_id", offset=max_key) \
        .withColumn("current_flag", F.lit("Y")).select(*STATE_DIM_COLUMNS)
    return keyed if kept is None else kept.select(*STATE_DIM_COLUMNS).unionByName(keyed)
