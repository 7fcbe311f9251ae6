"""Calendar, lookup dimensions, county bands and validity expansion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.keys import assign_keys_bounded

OPEN_END = "9999-12-31"

# County band thresholds, first match wins.  Poverty bands compare the stored
# rate with fractions (0.20, 0.10) although rates are percentages, so almost
# every county is 'High'; ``PERCENT_POVERTY_BANDS`` is the percentage preset.
POVERTY_BANDS = ((Decimal("0.20"), "High"), (Decimal("0.10"), "Medium"), (None, "Low"))
PERCENT_POVERTY_BANDS = ((20, "High"), (10, "Medium"), (None, "Low"))
DEEP_POVERTY_BANDS = ((15, "High Deep Poverty"), (5, "Moderate Deep Poverty"), (None, "Low Deep Poverty"))


def _at_least_chain(c: Column, bands) -> Column:
    expr = None
    for threshold, label in bands:
        if threshold is None:
            return expr.otherwise(F.lit(label))
        cond = c >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def poverty_band(rate: Column, bands=POVERTY_BANDS) -> Column:
    """NULL falls through to the last band."""
    return _at_least_chain(rate, bands)


def income_band(income: Column) -> Column:
    """Below 50000, up to and including 80000, above; NULL is 'Above Average'."""
    return (F.when(income < 50000, F.lit("Below Average"))
            .when(income <= 80000, F.lit("Average"))
            .otherwise(F.lit("Above Average")))


def deep_poverty_band(rate: Column) -> Column:
    return _at_least_chain(rate, DEEP_POVERTY_BANDS)


def apply_bands(dim: DataFrame, poverty_bands=POVERTY_BANDS) -> DataFrame:
    """Bands from the stored measures of each county version."""
    return dim.withColumns({
        "poverty_band": poverty_band(F.col("poverty_rate"), poverty_bands),
        "income_band": income_band(F.col("median_household_income")),
        "deep_poverty_band": deep_poverty_band(F.col("deep_poverty_rate")),
    })


# ---------------------------------------------------------------- calendars

def date_key(d: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def batch_calendar(*dated: DataFrame) -> DataFrame:
    """Distinct batch dates of the given frames with their position
    (``batch_idx`` 1..B) and the last position (``last_idx``).

    The distinct step is an aggregation; the window then runs over one row per
    delivery, a small bounded set.
    """
    dates = None
    for df in dated:
        d = df.select("batch_date").distinct()
        dates = d if dates is None else dates.unionByName(d)
    dates = dates.distinct()
    w = Window.orderBy("batch_date")
    return (dates.withColumn("batch_idx", F.row_number().over(w))
            .withColumn("last_idx", F.max("batch_idx").over(Window.partitionBy())))


def expand_over_calendar(rows: DataFrame, start_col: str, next_col: str | None,
                         calendar: DataFrame, out_col: str = "as_of_date") -> DataFrame:
    """Repeat each row for every calendar date from ``start_col`` up to the
    date before ``next_col`` (or to the last date when it is NULL).

    Both columns hold calendar dates, so the expansion is an ``explode`` of
    positions and an equi-join: no range or nested-loop join.
    """
    cal = F.broadcast(calendar)
    starts = cal.select(F.col("batch_date").alias(start_col), F.col("batch_idx").alias("_si"),
                        F.col("last_idx").alias("_li"))
    out = rows.join(starts, start_col)
    if next_col is not None:
        nexts = cal.select(F.col("batch_date").alias(next_col), F.col("batch_idx").alias("_ni"))
        out = out.join(nexts, next_col, "left")
        end = F.coalesce(F.col("_ni") - 1, F.col("_li"))
    else:
        end = F.col("_li")
    out = out.withColumn("_idx", F.explode(F.sequence(F.col("_si"), end)))
    cal_dates = cal.select(F.col("batch_idx").alias("_idx"), F.col("batch_date").alias(out_col))
    dropped = ["_si", "_li", "_idx"] + (["_ni"] if next_col is not None else [])
    return out.join(cal_dates, "_idx").drop(*dropped)


def build_date_dim(*dated: DataFrame) -> DataFrame:
    """One row per day from 1 January of the earliest batch year to
    31 December of the latest: ``date_dim_id`` (yyyymmdd), ``full_date``,
    ``year``, ``quarter``, ``month``, ``day``.

    Only the two year bounds are aggregated from the feeds; the days come from
    one bounded ``sequence`` (at most 366 per year spanned).
    """
    bounds = None
    for df in dated:
        b = df.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_dim_id"),
        F.col("full_date"),
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        F.dayofmonth("full_date").cast("int").alias("day"),
    )


# ---------------------------------------------------------------- lookup dims

def ownership_dim(clean_hospitals: DataFrame, ownership_rules: DataFrame) -> DataFrame:
    """Ownership groups whose rule text equals, ignoring case, a label seen on
    clean rows (no trimming, no wildcards), with the first batch that adds
    each group and a key in (first batch, group) order.

    The result is bounded by the rule table, so it is keyed with one window.
    """
    labels = (clean_hospitals.filter(F.col("hospital_ownership").isNotNull())
              .groupBy(F.lower("hospital_ownership").alias("_label"))
              .agg(F.min("batch_date").alias("batch_date")))
    rules = F.broadcast(ownership_rules.select(F.lower("match_text").alias("_label"),
                                               "ownership_group"))
    groups = (labels.join(rules, "_label")
              .groupBy("ownership_group").agg(F.min("batch_date").alias("first_batch_date")))
    return assign_keys_bounded(groups, [F.col("first_batch_date"), F.col("ownership_group")],
                               "hospital_ownership_dim_id")


def hospital_type_dim(clean_hospitals: DataFrame) -> DataFrame:
    """Normalised types of clean rows with a raw type, keyed in (first batch,
    name) order.  Bounded by the type rules plus 'OTHER'."""
    types = (clean_hospitals
             .filter(F.col("hospital_type").isNotNull()
                     & F.col("hospital_type_normalized").isNotNull())
             .groupBy(F.col("hospital_type_normalized").alias("hospital_type_name"))
             .agg(F.min("batch_date").alias("first_batch_date")))
    return assign_keys_bounded(types, [F.col("first_batch_date"), F.col("hospital_type_name")],
                               "hospital_type_dim_id")


def ownership_dim_merge(dim: DataFrame | None, clean_batch: DataFrame,
                        ownership_rules: DataFrame, batch_date) -> DataFrame:
    """One batch merged into a stored ownership dimension: groups matched
    exactly (ignoring case) by the batch's clean labels and not yet present
    get keys above the stored maximum, in group order."""
    found = ownership_dim(clean_batch.withColumn("batch_date", F.lit(batch_date).cast("date")),
                          ownership_rules).select("ownership_group", "first_batch_date")
    return _insert_new(dim, found, "ownership_group", "hospital_ownership_dim_id")


def type_dim_merge(dim: DataFrame | None, clean_batch: DataFrame, batch_date) -> DataFrame:
    """One batch merged into a stored hospital type dimension."""
    found = hospital_type_dim(clean_batch.withColumn("batch_date", F.lit(batch_date).cast("date"))) \
        .select("hospital_type_name", "first_batch_date")
    return _insert_new(dim, found, "hospital_type_name", "hospital_type_dim_id")


def _insert_new(dim: DataFrame | None, found: DataFrame, name: str, key: str) -> DataFrame:
    if dim is None:
        return assign_keys_bounded(found, [F.col(name)], key).select(key, name, "first_batch_date")
    top = dim.agg(F.max(key)).first()[0] or 0
    new = found.join(dim.select(name), name, "left_anti")
    keyed = assign_keys_bounded(new, [F.col(name)], key, offset=top)
    return dim.select(key, name, "first_batch_date").unionByName(
        keyed.select(key, name, "first_batch_date"))
