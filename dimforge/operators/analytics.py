"""Ranking, distribution and history queries over the warehouse tables.

Aggregations pre-aggregate fact rows per county (or state) before joining the
dimension, so the join is one row per key.  Global rankings over fact rows use
the range-partitioned position operator; per-group top-k filters on
``row_number`` are planned by Spark as a group limit applied before the
shuffle.  Windows partitioned by a natural key run over one row per delivery.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.numeric import (
    digits_to_int, exact_mean_double, half_up_mean, half_up_ratio, units,
)
from dimforge.operators.keys import assign_keys, assign_keys_bounded



def risk_order() -> list[Column]:
    """Descending risk, ties by hospital, date and type: a total order."""
    return [F.col("risk_access_index").desc(), F.col("hospital_dim_id"),
            F.col("date_dim_id"), F.col("hospital_type_dim_id")]
PER_100K = 100000


def _exact_rate(count: Column, population: Column) -> Column:
    """count × 100000 / population as an exact decimal, NULL without people."""
    return F.when(population > 0, (count.cast("decimal(20,0)") * F.lit(PER_100K))
                  / population.cast("decimal(20,0)"))


def latest(df: DataFrame, col: str) -> DataFrame:
    """Rows holding the greatest value of ``col`` (one aggregate, broadcast)."""
    top = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(top), col)


# ---------------------------------------------------------------- access rankings

def nonprofit_access_ranking(state_fact: DataFrame, ownership: DataFrame,
                             state_dim: DataFrame) -> DataFrame:
    """State facts of the 'NON_PROFIT' group (every snapshot) ranked by
    non-profit hospitals per 100,000 people, lowest first (unrounded rate,
    NULL last, ties by state code then date).  The state fact holds one row
    per snapshot, state and group, so the ranked set is bounded by reference
    data and one ordered window suffices."""
    groups = F.broadcast(ownership.filter(F.col("ownership_group") == "NON_PROFIT")
                         .select(F.col("hospital_ownership_dim_id")))
    rows = (state_fact.join(groups, "hospital_ownership_dim_id", "left_semi")
            .join(F.broadcast(state_dim.select("state_dim_id", "state_code", "state_name",
                                               "population")), "state_dim_id"))
    rate = _exact_rate(F.col("hospital_count"), F.col("population"))
    ranked = assign_keys_bounded(rows.withColumn("_rate", rate),
                                 [F.col("_rate").asc_nulls_last(), F.col("state_code"),
                                  F.col("date_dim_id")], "rank")
    return ranked.select(
        F.col("rank").cast("int"), "date_dim_id", "state_code", "state_name",
        F.col("hospital_count").alias("non_profit_hospital_count"), "population",
        half_up_ratio(F.col("hospital_count") * PER_100K, F.col("population"), 2, 10)
        .alias("non_profit_hospitals_per_100k"))


def _latest_state_ranking(counts: DataFrame, state_dim: DataFrame, count_col: str,
                          out_col: str) -> DataFrame:
    last = latest(counts, "date_dim_id")
    per_state = last.groupBy("state_dim_id").agg(F.sum(count_col).alias(out_col))
    rows = per_state.join(F.broadcast(state_dim.select("state_dim_id", "state_code",
                                                       "population")), "state_dim_id")
    rate = _exact_rate(F.col(out_col), F.col("population"))
    ranked = assign_keys_bounded(rows.withColumn("_rate", rate),
                                 [F.col("_rate").asc_nulls_last(), F.col("state_code")], "rank")
    return ranked.select(
        F.col("rank").cast("int"), "state_code", F.col(out_col).cast("bigint").alias(out_col),
        "population",
        half_up_ratio(F.col(out_col) * PER_100K, F.col("population"), 2, 10).alias("rate"))


def emergency_access_ranking(counts: DataFrame, state_dim: DataFrame) -> DataFrame:
    """States ranked by emergency hospitals per 100,000 people in the latest
    snapshot, lowest first."""
    return _latest_state_ranking(counts, state_dim, "_emerg", "emergency_hospitals")


def birthing_access_ranking(counts: DataFrame, state_dim: DataFrame) -> DataFrame:
    """States ranked by birthing-friendly hospitals per 100,000 people in the
    latest snapshot, lowest first."""
    return _latest_state_ranking(counts, state_dim, "_births", "birthing_hospitals")


def state_access_rollup(state_fact: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Hospitals per state and snapshot summed over ownership rows, with
    access per 100,000 people recomputed from the state dimension."""
    per = state_fact.groupBy("date_dim_id", "state_dim_id").agg(
        F.sum("hospital_count").cast("bigint").alias("hospitals"))
    j = per.join(F.broadcast(state_dim.select("state_dim_id", "state_code", "population")),
                 "state_dim_id")
    return j.select("date_dim_id", "state_code", "hospitals", "population",
                    half_up_ratio(F.col("hospitals") * PER_100K, F.col("population"), 2, 10)
                    .alias("hospitals_per_100k"))


def state_access_trend(rollup: DataFrame) -> DataFrame:
    """Each state's access per snapshot and its change since the state's
    previous snapshot."""
    w = Window.partitionBy("state_code").orderBy("date_dim_id")
    change = (F.col("hospitals_per_100k") - F.lag("hospitals_per_100k").over(w)).cast("decimal(11,2)")
    out = rollup.select("state_code", "date_dim_id", "hospitals_per_100k",
                        change.alias("change_from_previous"))
    direction = (F.when(F.col("change_from_previous") > 0, F.lit("up"))
                 .when(F.col("change_from_previous") < 0, F.lit("down"))
                 .when(F.col("change_from_previous") == 0, F.lit("same")))
    return out.withColumn("direction", direction)


# ---------------------------------------------------------------- risk

def hospital_risk_ranks(fact: DataFrame) -> DataFrame:
    """Every fact row numbered by descending risk, overall and within its
    county (ties by hospital, date, type).

    Both numberings are global positions from the range-partitioned key
    operator; the county number is the position in (county, risk order) minus
    the county's first position, so a county holding a third of all rows is
    still spread over many tasks.
    """
    base = fact.select("date_dim_id", "hospital_dim_id", "hospital_type_dim_id",
                       "county_dim_id", "risk_access_index")
    overall = assign_keys(base, risk_order(), "overall_rank")
    by_county = assign_keys(overall, [F.col("county_dim_id").asc_nulls_last(), *risk_order()], "_pos")
    firsts = by_county.groupBy("county_dim_id").agg(F.min("_pos").alias("_first"))
    out = by_county.join(firsts, "county_dim_id")
    return out.select(
        "date_dim_id", "hospital_dim_id", "hospital_type_dim_id", "county_dim_id",
        "risk_access_index", F.col("overall_rank").cast("bigint"),
        (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("county_rank"))


def _risk_per_county(fact: DataFrame) -> DataFrame:
    """Fact rows pre-aggregated per county version."""
    r = F.col("risk_access_index")
    return fact.groupBy("county_dim_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(units(r, 2)).alias("_units"),
        F.count_if(r >= 5).alias("_vh"),
        F.count_if((r >= 4) & (r < 5)).alias("_h"),
        F.count_if((r >= 3) & (r < 4)).alias("_m"),
        F.count_if(r < 3).alias("_l"))


def county_risk_stats(fact: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Per county version with fact rows: their number and exact mean risk
    (half-up, 6 places), with name, state, income and poverty band."""
    per = _risk_per_county(fact)
    j = per.join(county_dim.select("county_dim_id", "county_name", "state_code",
                                   "median_household_income", "poverty_band"), "county_dim_id")
    return j.select("county_dim_id", "county_name", "state_code", "median_household_income",
                    "poverty_band", F.col("_n").cast("bigint").alias("hospitals_in_county"),
                    half_up_mean(F.col("_units"), F.col("_n"), 2, 6, 12).alias("avg_county_risk"))


def poverty_band_income(county_dim: DataFrame) -> DataFrame:
    """Per poverty band over every county version: exact mean income (half-up,
    2 places) and the number of versions."""
    inc = F.col("median_household_income")
    agg = county_dim.groupBy("poverty_band").agg(
        F.sum(units(inc, 2)).alias("_units"), F.count(inc).alias("_n"),
        F.count("county_dim_id").alias("counties_in_band"))
    return agg.select("poverty_band",
                      half_up_mean(F.col("_units"), F.col("_n"), 2, 2, 14).alias("avg_income"),
                      F.col("counties_in_band").cast("bigint"))


def top_risk_hospitals(fact: DataFrame, county_dim: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest-risk fact rows with county statistics and the county's
    income against its poverty band's mean.

    The top rows are taken first (a distributed top-k); their county numbers
    are right because every row ordered before a top row is itself a top row.
    """
    top = fact.orderBy(*risk_order()).limit(n)
    ranked = top.withColumns({
        "risk_rank": F.row_number().over(Window.orderBy(*risk_order())).cast("bigint"),
        "risk_rank_in_county": F.row_number().over(
            Window.partitionBy("county_dim_id").orderBy(*risk_order())).cast("bigint"),
    })
    stats = county_risk_stats(fact, county_dim)
    bands = poverty_band_income(county_dim)
    j = ranked.join(stats, "county_dim_id").join(bands, "poverty_band")
    return j.select(
        "risk_rank", "risk_rank_in_county", "hospital_dim_id", "risk_access_index",
        "county_name", "state_code", "hospitals_in_county", "avg_county_risk",
        "median_household_income", "poverty_band", "avg_income",
        (F.col("median_household_income") - F.col("avg_income")).cast("decimal(15,2)")
        .alias("income_vs_band_avg")).orderBy("risk_rank")


def risk_by_poverty_band(fact: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Per poverty band: fact rows by risk class (very high >= 5, high [4, 5),
    medium [3, 4), low < 3), their shares (half-up, 1 place) and the mean
    risk (half-up, 2 places), ordered by band."""
    per = _risk_per_county(fact).join(county_dim.select("county_dim_id", "poverty_band"),
                                      "county_dim_id")
    agg = per.groupBy("poverty_band").agg(*[F.sum(c).alias(c) for c in
                                            ("_n", "_units", "_vh", "_h", "_m", "_l")])

    def pct(c: Column) -> Column:
        return half_up_ratio(c * 100, F.col("_n"), 1, 5)

    return agg.select(
        "poverty_band",
        F.col("_n").cast("bigint").alias("total_hospitals"),
        F.col("_vh").cast("bigint").alias("very_high_risk_hospitals"),
        F.col("_h").cast("bigint").alias("high_risk_hospitals"),
        F.col("_m").cast("bigint").alias("medium_risk_hospitals"),
        F.col("_l").cast("bigint").alias("low_risk_hospitals"),
        pct(F.col("_vh")).alias("pct_very_high_risk"),
        pct(F.col("_h")).alias("pct_high_risk"),
        pct(F.col("_m")).alias("pct_medium_risk"),
        pct(F.col("_l")).alias("pct_low_risk"),
        pct(F.col("_vh") + F.col("_h")).alias("pct_high_or_very_high_risk"),
        half_up_mean(F.col("_units"), F.col("_n"), 2, 2, 6).alias("avg_risk_in_band"),
    ).orderBy("poverty_band")


def county_risk_percentile(fact: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Each county version's exact mean risk in the latest snapshot, as a
    percent rank within its state.  Ranks are differences of global positions, so a
    state with very many counties is still spread over many tasks."""
    per = _risk_per_county(latest(fact, "date_dim_id"))
    j = per.join(county_dim.select("county_dim_id", "state_code", "fips_code"), "county_dim_id")
    avg = exact_mean_double(F.col("_units"), F.col("_n"), 2)
    rows = assign_keys(j.select("state_code", "county_dim_id", "fips_code", avg.alias("avg_risk")),
                       [F.col("state_code"), F.col("avg_risk"), F.col("county_dim_id")], "_pos")
    level = rows.groupBy("state_code", "avg_risk").agg(F.min("_pos").alias("_at"), F.count("*").alias("_n"))
    state = level.groupBy("state_code").agg(F.min("_at").alias("_first"), F.sum("_n").alias("_all"))
    ranks = level.alias("l").join(state.alias("s"), F.col("l.state_code").eqNullSafe(F.col("s.state_code"))).select(
        F.col("l.state_code").alias("_state"), F.col("l.avg_risk").alias("_risk"),
        F.when(F.col("_all") == 1, 0.0).otherwise((F.col("_at") - F.col("_first")) / (F.col("_all") - 1))
        .alias("percent_rank"))
    same = F.col("state_code").eqNullSafe(F.col("_state")) & F.col("avg_risk").eqNullSafe(F.col("_risk"))
    return rows.join(ranks, same).select("state_code", "county_dim_id", "fips_code", "avg_risk", "percent_rank")


def emergency_access_by_income_band(fact: DataFrame, county_dim: DataFrame) -> DataFrame:
    """Per snapshot and county income band: hospitals, those with emergency
    services, their share and the mean quality score."""
    q = F.col("quality_score")
    per = fact.groupBy("date_dim_id", "county_dim_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("availability_score") == F.lit(Decimal("1.0"))).alias("_e"),
        F.sum(units(q, 4)).alias("_q"), F.count(q).alias("_qn"))
    j = per.join(county_dim.select("county_dim_id", "income_band"), "county_dim_id")
    agg = j.groupBy("date_dim_id", "income_band").agg(
        *[F.sum(c).alias(c) for c in ("_n", "_e", "_q", "_qn")])
    return agg.select("date_dim_id", "income_band",
                      F.col("_n").cast("bigint").alias("hospitals"),
                      F.col("_e").cast("bigint").alias("emergency_hospitals"),
                      (F.col("_e") / F.col("_n")).alias("emergency_share"),
                      exact_mean_double(F.col("_q"), F.col("_qn"), 4).alias("avg_quality"))


def hospital_risk_trend(fact: DataFrame) -> DataFrame:
    """Each fact row with the risk of the same hospital and type at its
    previous snapshot and the change since."""
    w = Window.partitionBy("hospital_dim_id", "hospital_type_dim_id").orderBy("date_dim_id")
    prev = F.lag("risk_access_index").over(w)
    return fact.select("hospital_dim_id", "hospital_type_dim_id", "date_dim_id",
                       "risk_access_index", prev.alias("previous_risk")) \
        .withColumn("risk_change",
                    (F.col("risk_access_index") - F.col("previous_risk")).cast("decimal(7,2)"))


def counties_without_hospital(county_current: DataFrame, hospitals_last: DataFrame) -> DataFrame:
    """Current county versions that no hospital of the last batch matches on
    lower-cased name and state."""
    keys = hospitals_last.select(F.lower("county_name").alias("_n"), "state_code").distinct()
    c = county_current.withColumn("_n", F.lower("county_name"))
    return c.join(keys, ["_n", "state_code"], "left_anti").select(
        "county_dim_id", "fips_code", "state_code", "county_name",
        "median_household_income", "poverty_rate")


# ---------------------------------------------------------------- deliveries

def ownership_mix_by_region(latest_rows: DataFrame, state_ref: DataFrame) -> DataFrame:
    """Facilities of the latest delivery per census region and ownership
    group, with each group's share of its region."""
    last = latest(latest_rows, "batch_date")
    regions = state_ref.select("batch_date", "state_code", "census_region")
    j = last.join(F.broadcast(regions), ["batch_date", "state_code"], "left")
    agg = j.groupBy("census_region", "ownership_group").agg(F.count(F.lit(1)).alias("hospitals"))
    total = F.sum("hospitals").over(Window.partitionBy("census_region"))
    return agg.withColumn("share", F.col("hospitals") / total)


def rating_distribution_by_state(latest_rows: DataFrame) -> DataFrame:
    """Facilities of the latest delivery per state and integer rating (NULL
    for unrated), with the share of the state's facilities."""
    last = latest(latest_rows, "batch_date")
    agg = last.groupBy("state_code", digits_to_int(F.col("hospital_overall_rating"))
                       .alias("rating")).agg(F.count(F.lit(1)).alias("hospitals"))
    total = F.sum("hospitals").over(Window.partitionBy("state_code"))
    return agg.withColumn("share", F.col("hospitals") / total)


def hospital_type_mix_by_state(latest_rows: DataFrame) -> DataFrame:
    """Facilities per delivery, state and normalised type."""
    return latest_rows.groupBy("batch_date", "state_code", "hospital_type_normalized") \
        .agg(F.count(F.lit(1)).alias("hospitals"))


# ---------------------------------------------------------------- counties

def _fips_number() -> Column:
    return F.col("fips_code").try_cast("decimal(38,0)")


def top_counties_by_poverty_per_state(county_current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` current counties with the highest poverty rate per state."""
    w = Window.partitionBy("state_code").orderBy(
        F.col("poverty_rate").desc_nulls_last(), _fips_number().asc_nulls_last(),
        F.col("fips_code"))
    return (county_current.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("state_code", F.col("rank").cast("int"), "fips_code", "county_name",
                    "poverty_rate", "median_household_income"))


def income_poverty_correlation_by_state(county_current: DataFrame) -> DataFrame:
    """Pearson correlation of current county income and poverty rate per state
    with at least three counties; NULL when either has no variance."""
    x = F.col("median_household_income").cast("double")
    y = F.col("poverty_rate").cast("double")
    rows = county_current.filter(F.col("median_household_income").isNotNull()
                                 & F.col("poverty_rate").isNotNull())
    agg = rows.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("_c"),
        F.min("median_household_income").alias("_x0"), F.max("median_household_income").alias("_x1"),
        F.min("poverty_rate").alias("_y0"), F.max("poverty_rate").alias("_y1"))
    flat = (F.col("_x0") == F.col("_x1")) | (F.col("_y0") == F.col("_y1"))
    return agg.filter(F.col("n") >= 3).select(
        "state_code", F.col("n").cast("bigint"),
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_c")).alias("correlation"))


def county_income_outliers(county_current: DataFrame, k: float = 3.0) -> DataFrame:
    """Current counties whose income lies more than ``k`` population standard
    deviations from their state's mean."""
    rows = county_current.filter(F.col("median_household_income").isNotNull())
    x = F.col("median_household_income").cast("double")
    stats = rows.groupBy("state_code").agg(F.avg(x).alias("state_mean"),
                                           F.stddev_pop(x).alias("_sd"))
    j = rows.join(stats, "state_code")
    dev = x - F.col("state_mean")
    return (j.filter((F.col("_sd") > 0) & (F.abs(dev) > F.lit(k) * F.col("_sd")))
            .select("fips_code", "state_code", "median_household_income", "state_mean",
                    (dev / F.col("_sd")).alias("z_score")))


def _version_window() -> Window:
    return Window.partitionBy("fips_code").orderBy("scd2_start_date")


def county_value_jumps(county_dim: DataFrame, threshold: Decimal = Decimal("0.10")) -> DataFrame:
    """County versions whose income moved by more than ``threshold`` (relative)
    from the previous version; the comparison is exact."""
    w = _version_window()
    inc = F.col("median_household_income")
    v = county_dim.select("fips_code", "scd2_start_date", inc,
                          F.lag(inc).over(w).alias("previous_income"))
    prev = F.col("previous_income")
    cond = inc.isNotNull() & prev.isNotNull() & (prev > 0) \
        & (F.abs(inc - prev) > prev * F.lit(threshold))
    return v.filter(cond).select(
        "fips_code", "scd2_start_date", "previous_income", "median_household_income",
        ((inc - prev) / prev).cast("double").alias("relative_change"))


def income_band_transitions(county_dim: DataFrame) -> DataFrame:
    """Counties by income band of their first version and of their current
    version."""
    per = county_dim.groupBy("fips_code").agg(
        F.min_by("income_band", "scd2_start_date").alias("from_band"),
        F.max(F.when(F.col("current_flag") == "Y", F.col("income_band"))).alias("to_band"))
    return per.groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("counties"))


def county_name_collisions(county_current: DataFrame) -> DataFrame:
    """Current counties sharing a lower-cased name within a state."""
    named = county_current.filter(F.col("county_name").isNotNull()).select(
        "state_code", F.lower("county_name").alias("county_name_lower"), "fips_code").distinct()
    agg = named.groupBy("state_code", "county_name_lower").agg(
        F.count(F.lit(1)).alias("fips_count"),
        F.array_sort(F.collect_list("fips_code")).alias("fips_codes"))
    return agg.filter(F.col("fips_count") >= 2).select(
        "state_code", "county_name_lower", F.col("fips_count").cast("int"), "fips_codes")


def county_point_in_time(county_snap: DataFrame, dates: DataFrame) -> DataFrame:
    """County versions as they stood on each of the given dates."""
    d = F.broadcast(dates.select(F.col("batch_date").alias("as_of_date")).distinct())
    return county_snap.join(d, "as_of_date", "left_semi").select(
        "as_of_date", "fips_code", "county_dim_id", "state_code", "county_name",
        "median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate")


def county_change_history(county_dim: DataFrame) -> DataFrame:
    """Each county version with a predecessor: the change of every measure and
    how many measures changed."""
    w = _version_window()
    measures = {"median_household_income": ("income_change", "decimal(13,2)"),
                "poverty_rate": ("poverty_rate_change", "decimal(7,4)"),
                "poverty_rate_0_17": ("poverty_rate_0_17_change", "decimal(7,4)"),
                "deep_poverty_rate": ("deep_poverty_rate_change", "decimal(7,4)")}
    v = county_dim.select("fips_code", "scd2_start_date",
                          F.lag("scd2_start_date").over(w).alias("previous_start_date"),
                          *[F.col(m) for m in measures],
                          *[F.lag(m).over(w).alias(f"_p_{m}") for m in measures])
    changed = None
    for m in measures:
        c = F.when(~F.col(m).eqNullSafe(F.col(f"_p_{m}")), 1).otherwise(0)
        changed = c if changed is None else changed + c
    return v.filter(F.col("previous_start_date").isNotNull()).select(
        "fips_code", "scd2_start_date", "previous_start_date",
        *[(F.col(m) - F.col(f"_p_{m}")).cast(t).alias(name) for m, (name, t) in measures.items()],
        changed.cast("int").alias("changed_measures"))


# ---------------------------------------------------------------- dimension logs

def state_dim_change_log(presence: DataFrame) -> DataFrame:
    """Per batch, the states the type 1 load inserted or overwrote and which
    attributes changed."""
    return presence.filter(F.col("action").isNotNull()).select(
        "batch_date", "state_code", "action", "name_changed", "region_changed",
        "population_changed")


def hospital_rating_changes(hstates: DataFrame) -> DataFrame:
    """Every type 3 update with the tracked values before and after it."""
    return hstates.filter(F.col("changed")).select(
        "facility_id", "batch_date",
        F.col("emergency_flag_2024").alias("prior_emergency"),
        F.col("emergency_flag_2025").alias("new_emergency"),
        F.col("birthing_friendly_flag_2024").alias("prior_birthing"),
        F.col("birthing_friendly_flag_2025").alias("new_birthing"),
        F.col("overall_rating_2024").alias("prior_rating"),
        F.col("overall_rating_2025").alias("new_rating"))


def rating_current_vs_prior(hospital_dim: DataFrame) -> DataFrame:
    """Per state, facilities whose current rating improved, worsened or held
    against the prior rating, and those without both."""
    cur = F.col("overall_rating_2025")
    pri = F.col("overall_rating_2024")
    both = cur.isNotNull() & pri.isNotNull()
    return hospital_dim.groupBy("state_code").agg(
        F.count_if(both & (cur > pri)).alias("improved"),
        F.count_if(both & (cur < pri)).alias("worsened"),
        F.count_if(both & (cur == pri)).alias("unchanged"),
        F.count_if(~both).alias("no_prior"))


def county_dim_as_of(county_dim: DataFrame, dates: list) -> DataFrame:
    """Each county version once for every one of ``dates`` within its validity, both ends
    included.  The dates are a short list from the caller, so no join is needed."""
    valid = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"),
                     lambda d: d.between(F.col("scd2_start_date"), F.col("scd2_end_date")))
    return county_dim.select(
        F.explode(valid).alias("as_of_date"), "fips_code", "county_dim_id", "state_code", "county_name",
        "median_household_income", "poverty_rate", "poverty_rate_0_17", "deep_poverty_rate",
        "poverty_band", "income_band", "deep_poverty_band", "scd2_start_date", "scd2_end_date")


# ---------------------------------------------------------------- both facts together

def access_and_risk_by_area(state_fact: DataFrame, access_fact: DataFrame, state_dim: DataFrame,
                            hospital_dim: DataFrame) -> DataFrame:
    """Hospitals per 100,000 people and hospital risk per snapshot for every state, census
    region and the nation.  Both facts are reduced to one row per snapshot and state
    first; a hospital counts for the state of its dimension row."""
    access = (state_fact.groupBy("date_dim_id", "state_dim_id").agg(F.sum("hospital_count").alias("_hospitals"))
              .join(F.broadcast(state_dim.select("state_dim_id", "state_code", "census_region", "population")),
                    "state_dim_id"))
    risk = (access_fact.join(hospital_dim.select("hospital_dim_id", "state_code"), "hospital_dim_id")
            .groupBy("date_dim_id", "state_code").agg(
                F.count("*").alias("_scored"), F.count_if(F.col("high_risk_area") == 1).alias("_high"),
                F.sum(units(F.col("risk_access_index"), 2)).alias("_units"),
                F.count("risk_access_index").alias("_rated")))
    area = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("area"))
    areas = F.array(area("state", F.col("state_code")), area("region", F.col("census_region")),
                    area("nation", F.lit("US")))
    rows = access.join(risk, ["date_dim_id", "state_code"], "left").withColumn("a", F.explode(areas))
    peopled = F.col("population") > 0
    total = rows.groupBy("date_dim_id", "a.level", "a.area").agg(
        F.sum("population").cast("bigint").alias("population"),
        F.sum("_hospitals").cast("bigint").alias("hospitals"),
        F.sum(F.when(peopled, F.col("_hospitals"))).alias("_h"), F.sum(F.when(peopled, F.col("population"))).alias("_p"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_scored", "_high", "_units", "_rated")])
    return total.select(
        "date_dim_id", "level", "area", "population", "hospitals",
        half_up_ratio(F.col("_h") * PER_100K, F.col("_p"), 2, 10).alias("hospitals_per_100k"),
        F.col("_scored").cast("bigint").alias("scored_hospitals"),
        F.col("_high").cast("bigint").alias("high_risk_hospitals"),
        half_up_mean(F.col("_units"), F.col("_rated"), 2, 2, 6).alias("avg_risk"))


def snapshot_risk_report(fact: DataFrame, county_dim: DataFrame, dates: list) -> DataFrame:
    """County income and hospital risk per poverty band in each snapshot, from the county
    versions valid on its date.  ``dates`` are the snapshots of ``fact``, ascending.  Bands
    take the poverty rate as a percentage: High from 20, Medium from 10, else Low."""
    rate, income = F.col("poverty_rate"), F.col("median_household_income")
    keys = [int(f"{d:%Y%m%d}") for d in dates]
    counties = county_dim_as_of(county_dim, dates).select(
        F.date_format("as_of_date", "yyyyMMdd").cast("int").alias("date_dim_id"), "county_dim_id", income,
        F.when(rate >= 20, "High").when(rate >= 10, "Medium").otherwise("Low").alias("poverty_band"))
    risk = F.col("risk_access_index")
    per_county = fact.groupBy("date_dim_id", "county_dim_id").agg(
        F.count("*").alias("_n"), F.count_if(risk >= 4).alias("_high"), F.sum(units(risk, 2)).alias("_units"))
    bands = (counties.join(per_county, ["date_dim_id", "county_dim_id"], "left")
             .groupBy("date_dim_id", "poverty_band").agg(
                 F.count("*").alias("counties"), F.sum(units(income, 2)).alias("_income"), F.count(income).alias("_earn"),
                 *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", "_high", "_units")]))
    place = F.array_position(F.array(*map(F.lit, keys)).cast("array<int>"), F.col("date_dim_id"))
    before = Window.partitionBy("poverty_band").orderBy("date_dim_id")  # one row per snapshot
    last = F.when(F.lag(place).over(before) == place - 1, F.lag("avg_risk").over(before))
    return bands.select(
        "date_dim_id", "poverty_band", "counties",
        half_up_mean(F.col("_income"), F.col("_earn"), 2, 2, 14).alias("avg_income"),
        F.col("_n").cast("bigint").alias("hospitals"),
        half_up_ratio(F.col("_high") * 100, F.col("_n"), 1, 5).alias("pct_high_or_very_high_risk"),
        half_up_mean(F.col("_units"), F.col("_n"), 2, 2, 6).alias("avg_risk"),
    ).withColumn("avg_risk_change", (F.col("avg_risk") - last).cast("decimal(7,2)"))
