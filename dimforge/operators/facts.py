"""Dated fact snapshots.

Every snapshot date is built in one pass: dimension states are expanded to
the snapshot dates they hold at (an equi-join on calendar positions), so the
facts of all snapshots come from a handful of joins and one aggregation
instead of a loop over dates.

Tables with rows per facility or county are joined by sorting.  Spark would broadcast
them while their files are small, and the driver would hold several unpacked at once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.numeric import half_up_mean, half_up_ratio
from dimforge.operators.dimensions import date_key, expand_over_calendar

UNKNOWN_OWNERSHIP_KEY = -1


# ---------------------------------------------------------------- scores

def _clamp(c: Column, lo, hi) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def risk_access_index(p: Column, i: Column, d: Column) -> Column:
    """4·u(P/100) + 4·(1 - u(I/150000)) + 2·u(D/100), clamped to [1, 10] and
    rounded half-up to 2 places, with u clamping to [0, 1]; NULL counts as 0.

    With clamped inputs this is (1500·P + 750·D + 150000 - I) / 37500, so the
    rounding is one exact integer division of the numerator in units of
    10^-4 by 3,750,000.
    """
    pc = _clamp(F.coalesce(p, F.lit(Decimal("0"))), Decimal("0"), Decimal("100"))
    dc = _clamp(F.coalesce(d, F.lit(Decimal("0"))), Decimal("0"), Decimal("100"))
    ic = _clamp(F.coalesce(i, F.lit(Decimal("0"))), Decimal("0"), Decimal("150000"))
    numerator = ((pc * 1500 + dc * 750 + F.lit(150000) - ic) * 10000).cast("decimal(38,0)")
    twice = numerator * 2 + F.lit(3750000)
    div = F.lit(7500000).cast("decimal(38,0)")
    hundredths = ((twice - F.pmod(twice, div)) / div).cast("decimal(38,0)")
    return (_clamp(hundredths, 100, 1000) / F.lit(100)).cast("decimal(6,2)")


def high_risk_area(p: Column, i: Column, d: Column) -> Column:
    """1 when P >= 0.20, I < 50000 and D >= 0.10, else 0 (the poverty terms
    compare percentages with fractions, so this is in effect income < 50000)."""
    cond = (p >= F.lit(Decimal("0.20"))) & (i < F.lit(50000)) & (d >= F.lit(Decimal("0.10")))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def availability_score(emergency: Column) -> Column:
    """1.0 with emergency services, else 0.5 (also for NULL)."""
    return F.when(emergency, F.lit(Decimal("1.0"))).otherwise(F.lit(Decimal("0.5"))) \
        .cast("decimal(6,4)")


def quality_score(rating: Column, birthing: Column, emergency: Column) -> Column:
    """0.7·rating + 0.2·[birthing] + 0.1·[emergency]; NULL rating gives NULL."""
    b = F.when(birthing, F.lit(Decimal("0.2"))).otherwise(F.lit(Decimal("0")))
    e = F.when(emergency, F.lit(Decimal("0.1"))).otherwise(F.lit(Decimal("0")))
    return F.when(rating.isNotNull(), rating * F.lit(Decimal("0.7")) + b + e).cast("decimal(6,4)")


# ---------------------------------------------------------------- date keys

def require_dates(df: DataFrame, date_dim: DataFrame, key_cols: list[str]) -> DataFrame:
    """Resolve date keys against the date dimension; a key the dimension lacks
    fails the job before anything is written (the check rides on the key
    column itself, so it cannot be pruned)."""
    ids = F.broadcast(date_dim.select("date_dim_id"))
    order = df.columns
    out = df
    for c in key_cols:
        marker = ids.select(F.col("date_dim_id").alias(c), F.lit(True).alias(f"_ok_{c}"))
        out = out.join(marker, c, "left").withColumn(
            c, F.when(F.col(f"_ok_{c}"), F.col(c)).otherwise(
                F.raise_error(F.concat(F.lit("date key not in the date dimension: "),
                                       F.col(c).cast("string"))).cast("int"))
        ).drop(f"_ok_{c}")
    return out.select(*order)


# ---------------------------------------------------------------- snapshots

def county_snapshots(county_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each county version repeated for every calendar date at which it is
    the current version (``as_of_date``)."""
    return expand_over_calendar(county_dim, "scd2_start_date", "_next_start", calendar)


def county_match_side(county_snap: DataFrame) -> DataFrame:
    """County measures per (snapshot, lower-cased name, state), pre-aggregated
    to independent minima so the hospital join is many-to-one whatever the
    name collisions."""
    return county_snap.groupBy(
        F.col("as_of_date").alias("batch_date"),
        F.lower("county_name").alias("_county_lower"), "state_code",
    ).agg(F.min("county_dim_id").alias("county_dim_id"),
          F.min("poverty_rate").alias("_p"),
          F.min("median_household_income").alias("_i"),
          F.min("deep_poverty_rate").alias("_d"))


def hospital_access_fact(hstates: DataFrame, hkeys: DataFrame, clean: DataFrame,
                         type_dim: DataFrame, county_snap: DataFrame,
                         date_dim: DataFrame, load_date: Column | None = None) -> DataFrame:
    """One row per snapshot, hospital and type: hospitals with a clean row in
    the snapshot's batch, matched to current counties on lower-cased name and
    state, with the risk index, high-risk flag and the two scores.

    ``load_date`` (the fact insert date) defaults to the snapshot date.
    """
    present = hstates.select(
        "facility_id", "batch_date", F.lower("county_name").alias("_county_lower"),
        "state_code", "emergency_flag_2025", "birthing_friendly_flag_2025",
        "overall_rating_2025").join(hkeys.hint("merge"), "facility_id")
    types = (clean.select("facility_id", "batch_date", F.col("hospital_type_normalized")
                          .alias("hospital_type_name")).distinct()
             .join(F.broadcast(type_dim.select("hospital_type_name", "hospital_type_dim_id")),
                   "hospital_type_name"))
    counties = county_match_side(county_snap)
    j = (present.join(counties.hint("merge"), ["batch_date", "_county_lower", "state_code"])
         .join(types.hint("merge"), ["facility_id", "batch_date"]))
    load = F.col("batch_date") if load_date is None else load_date
    fact = j.select(
        date_key(F.col("batch_date")).alias("date_dim_id"),
        date_key(load).alias("fact_insert_date_dim_id"),
        "hospital_dim_id", "county_dim_id", "hospital_type_dim_id",
        risk_access_index(F.col("_p"), F.col("_i"), F.col("_d")).alias("risk_access_index"),
        high_risk_area(F.col("_p"), F.col("_i"), F.col("_d")).alias("high_risk_area"),
        availability_score(F.col("emergency_flag_2025")).alias("availability_score"),
        quality_score(F.col("overall_rating_2025"), F.col("birthing_friendly_flag_2025"),
                      F.col("emergency_flag_2025")).alias("quality_score"),
    )
    return require_dates(fact, date_dim, ["date_dim_id", "fact_insert_date_dim_id"])


def unmatched_hospitals(hstates: DataFrame, county_snap: DataFrame) -> DataFrame:
    """Per batch and state, hospitals with a clean row in the batch and how
    many match no current county (a NULL name never matches)."""
    counties = county_match_side(county_snap).select(
        "batch_date", "_county_lower", "state_code", F.lit(True).alias("_matched"))
    j = (hstates.select("facility_id", "batch_date", "state_code",
                        F.lower("county_name").alias("_county_lower"))
         .join(counties.hint("merge"), ["batch_date", "_county_lower", "state_code"], "left"))
    return (j.groupBy("batch_date", "state_code")
            .agg(F.count(F.lit(1)).alias("hospitals"),
                 F.count_if(F.col("_matched").isNull()).alias("unmatched"))
            .withColumn("unmatched_share", F.col("unmatched") / F.col("hospitals")))


def _state_snapshot_rows(state_presence: DataFrame, state_keys: DataFrame,
                         hstates: DataFrame, latest_clean: DataFrame,
                         calendar: DataFrame, snapshot_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facilities of the hospital dimension as of each snapshot, with each one's
    latest clean row of the snapshot's batch (NULL when it has none), and the states
    as of each snapshot."""
    snaps = F.broadcast(snapshot_dates.select(F.col("batch_date").alias("as_of_date")).distinct())
    states = (expand_over_calendar(state_presence, "batch_date", "next_batch_date", calendar)
              .join(snaps, "as_of_date", "left_semi")
              .join(F.broadcast(state_keys), "state_code")
              .select("as_of_date", "state_dim_id", "state_code", "population"))
    facilities = (expand_over_calendar(
        hstates.select("facility_id", "batch_date", "next_batch_date", "state_code",
                       "emergency_flag_2025", "birthing_friendly_flag_2025",
                       "overall_rating_2025"),
        "batch_date", "next_batch_date", calendar)
        .join(snaps, "as_of_date", "left_semi"))
    rows = latest_clean.select(F.col("batch_date").alias("as_of_date"), "facility_id",
                               "ownership_group", "hospital_ownership")
    return facilities.join(rows.hint("merge"), ["as_of_date", "facility_id"], "left"), states


def _count_by_state(facilities: DataFrame, states: DataFrame, label: str,
                    aggregates: list[Column]) -> DataFrame:
    """Facilities counted per snapshot, state and label, and a row of zeros with a NULL
    label for every state without any.  Facilities are counted before they meet the
    states, so a state with very many of them moves only its counts."""
    counts = facilities.groupBy("as_of_date", "state_code", label).agg(*aggregates)
    tallies = [c for c in counts.columns if c not in ("as_of_date", "state_code", label, "_rsum")]
    return (states.join(counts, ["as_of_date", "state_code"], "left").na.fill(0, tallies)
            .withColumnRenamed("population", "_pop"))


def _access_aggregates(with_rating: bool) -> list[Column]:
    aggs = [
        F.count("facility_id").alias("_n"),
        F.count_if(F.col("birthing_friendly_flag_2025")).alias("_births"),
        F.count_if(F.col("emergency_flag_2025")).alias("_emerg"),
    ]
    if with_rating:
        aggs += [F.sum("overall_rating_2025").alias("_rsum"),
                 F.count("overall_rating_2025").alias("_rcnt")]
    return aggs


def _access_columns(with_rating: bool) -> list[Column]:
    per = 100000
    cols = [
        F.col("_n").cast("int").alias("hospital_count"),
        half_up_ratio(F.col("_n") * per, F.col("_pop"), 2, 10).alias("hospitals_per_100k"),
        half_up_ratio(F.col("_births") * per, F.col("_pop"), 2, 10).alias("safe_birthing_places_per_100k"),
        half_up_ratio(F.col("_emerg") * per, F.col("_pop"), 2, 10).alias("emergency_hospital_access_per_100k"),
    ]
    if with_rating:
        cols.append(half_up_mean(F.col("_rsum"), F.col("_rcnt"), 0, 2, 10).alias("average_hospital_rating"))
    else:
        cols.append(F.lit(None).cast("decimal(10,2)").alias("average_hospital_rating"))
    return cols


def state_ownership_counts(state_presence: DataFrame, state_keys: DataFrame,
                           hstates: DataFrame, latest_clean: DataFrame,
                           ownership: DataFrame, calendar: DataFrame,
                           snapshot_dates: DataFrame) -> DataFrame:
    """Counts behind the state by ownership fact, before rounding: one row per
    snapshot, state and ownership key with facilities (``_n``),
    birthing-friendly (``_births``) and emergency (``_emerg``) facilities,
    population (``_pop``) and the rating sum and count.

    Facilities without a resolved group (no clean row in the batch, or a group
    not yet in the ownership dimension) go to key -1; a state without
    facilities gives one -1 row with count 0.
    """
    facilities, states = _state_snapshot_rows(state_presence, state_keys, hstates, latest_clean,
                                              calendar, snapshot_dates)
    return state_counts_from_rows(facilities, states, ownership)


def state_counts_from_rows(facilities: DataFrame, states: DataFrame, ownership: DataFrame) -> DataFrame:
    """Count the facilities of each snapshot (with tracked values and their
    ownership group in the batch) by state and ownership.
    A group resolves only from the snapshot on which the ownership dimension
    holds it (``first_batch_date``)."""
    own = F.broadcast(ownership.select("ownership_group", "hospital_ownership_dim_id",
                                       F.col("first_batch_date").alias("_own_since")))
    keyed = facilities.join(own, "ownership_group", "left").withColumn(
        "_own_key", F.when(F.col("_own_since") <= F.col("as_of_date"),
                           F.col("hospital_ownership_dim_id"))
        .otherwise(F.lit(UNKNOWN_OWNERSHIP_KEY)).cast("bigint"))
    agg = _count_by_state(keyed, states, "_own_key", _access_aggregates(True))
    return agg.na.fill(UNKNOWN_OWNERSHIP_KEY, ["_own_key"]).withColumn("date_dim_id", date_key(F.col("as_of_date")))


def state_ownership_fact_from_counts(counts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The published state by ownership fact: distinct facilities and
    facilities, birthing-friendly and emergency facilities per 100,000 people
    (half-up, 2 places; NULL without population) and the mean rating."""
    fact = counts.select("date_dim_id", "state_dim_id",
                         F.col("_own_key").alias("hospital_ownership_dim_id"),
                         *_access_columns(True))
    return require_dates(fact, date_dim, ["date_dim_id"])


def state_ownership_fact_raw(state_presence: DataFrame, state_keys: DataFrame,
                             hstates: DataFrame, latest_clean: DataFrame,
                             calendar: DataFrame, snapshot_dates: DataFrame,
                             date_dim: DataFrame) -> DataFrame:
    """As :func:`state_ownership_fact`, grouped by the raw ownership label of
    the facility's clean row in the batch (NULL when it has none), without a
    mean rating."""
    facilities, states = _state_snapshot_rows(state_presence, state_keys, hstates, latest_clean,
                                              calendar, snapshot_dates)
    return state_fact_raw_from_rows(facilities, states, date_dim)


def state_fact_raw_from_rows(facilities: DataFrame, states: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The raw-label state fact from the facilities and states of each snapshot."""
    agg = _count_by_state(facilities.withColumnRenamed("hospital_ownership", "raw_ownership_label"),
                          states, "raw_ownership_label", _access_aggregates(False))
    fact = agg.select(date_key(F.col("as_of_date")).alias("date_dim_id"), "state_dim_id",
                      "raw_ownership_label", *_access_columns(False))
    return require_dates(fact, date_dim, ["date_dim_id"])
