"""Validation and standardisation of staged rows.

Each scrub is one projection: every rule becomes a column expression, the
first failing rule gives the row's ``reason`` and the row is then either
``clean`` (derived columns filled) or ``rejected`` (derived columns NULL).
Clean and rejected rows come from the same annotated frame, so no row can be
lost or counted twice.  Lookups are map literals or broadcast joins of small,
bounded reference data; nothing here shuffles the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.numeric import is_numeric, round_text
from dimforge.functions.text import first_match, lookup_flag, record_hash, zip_reason

# Quarantine reasons, exactly as they are stored.
EMERGENCY_UNMAPPED = "invalid emergency flag value found, unmapped source value"
BIRTHING_UNMAPPED = "invalid birthing friendly designation, unmapped source value"
NON_NUMERIC = "non-numeric value found in one or more numeric fields"
INVALID_STATE = "invalid state code"
OUT_OF_RANGE = "numeric value out of range"

INCOME = "median_household_income"
RATES = ("poverty_rate", "poverty_rate_0_17", "deep_poverty_rate")
MEASURES = (INCOME, *RATES)

# Largest magnitudes the county dimension stores: income is decimal(12,2) and
# rates decimal(6,4).
INCOME_LIMIT = 10 ** 10
RATE_LIMIT = 100


def _collect_pairs(df: DataFrame, key: str, value: str, order: str | None = None) -> list:
    """Collect a small rule table (configuration, a few dozen rows)."""
    if order:
        df = df.orderBy(order)
    return [(r[key], r[value]) for r in df.select(key, value).collect()]


# ---------------------------------------------------------------- hospitals

def hospital_rules(emergency_map: DataFrame, birthing_map: DataFrame,
                   ownership_rules: DataFrame, type_rules: DataFrame) -> dict:
    """The four rule tables in the form the scrub uses (ordered pairs)."""
    return {
        "emergency": _collect_pairs(emergency_map, "source_value", "standardized_flag"),
        "birthing": _collect_pairs(birthing_map, "source_value", "standardized_flag"),
        "ownership": _collect_pairs(ownership_rules, "match_text", "ownership_group", "priority"),
        "type": _collect_pairs(type_rules, "match_text", "hospital_type", "priority"),
    }


def scrub_hospital(staged: DataFrame, rules: dict) -> DataFrame:
    """Annotate staged hospital rows with ``status`` and ``reason`` and, for
    clean rows, the mapped flags, ownership group, normalised type and the
    change hash.

    Rules in order, first failure wins: ZIP (null, length, digits); emergency
    value null, unmapped or mapped to other than 0/1; birthing value present
    and likewise unmapped.
    """
    emergency_src = F.col("emergency_services")
    birthing_src = F.col("birthing_friendly_designation")
    emergency = lookup_flag(emergency_src, rules["emergency"])
    birthing = F.when(birthing_src.isNotNull(), lookup_flag(birthing_src, rules["birthing"]))
    emergency_bad = ~F.coalesce(emergency.isin(0, 1), F.lit(False))
    birthing_bad = birthing_src.isNotNull() & ~F.coalesce(birthing.isin(0, 1), F.lit(False))
    reason = F.coalesce(zip_reason(F.col("zip_code")),
                        F.when(emergency_bad, F.lit(EMERGENCY_UNMAPPED)),
                        F.when(birthing_bad, F.lit(BIRTHING_UNMAPPED)))
    annotated = staged.withColumn("reason", reason)
    clean = F.col("reason").isNull()

    def if_clean(c: Column) -> Column:
        return F.when(clean, c)

    return annotated.withColumns({
        "status": F.when(clean, F.lit("clean")).otherwise(F.lit("rejected")),
        "emergency_flag": if_clean(emergency).cast("int"),
        "birthing_friendly_flag": if_clean(birthing).cast("int"),
        "ownership_group": if_clean(first_match(F.col("hospital_ownership"),
                                                rules["ownership"], "OTHER", False)),
        "hospital_type_normalized": if_clean(first_match(F.col("hospital_type"),
                                                         rules["type"], "OTHER", True)),
    }).withColumn("record_hash", if_clean(record_hash(
        F.col("facility_id"), F.col("emergency_flag"), F.col("birthing_friendly_flag"),
        F.col("hospital_overall_rating"))))


# ---------------------------------------------------------------- counties

def latest_snapshot(dates: DataFrame, date_col: str, snapshots: DataFrame,
                    snapshot_col: str) -> DataFrame:
    """For each distinct date, the latest snapshot date not after it.

    Both inputs are reduced to their distinct dates (one per delivery and one
    per reference revision), so the single ordered window runs over a small,
    bounded set; the as-of match needs no range or nested-loop join.
    """
    q = dates.select(F.col(date_col).alias("_d")).distinct().withColumn("_tag", F.lit(1))
    s = snapshots.select(F.col(snapshot_col).alias("_d")).distinct().withColumn("_tag", F.lit(0))
    w = Window.orderBy("_d", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    return (q.unionByName(s)
            .withColumn("_snap", F.last(F.when(F.col("_tag") == 0, F.col("_d")), True).over(w))
            .filter(F.col("_tag") == 1)
            .select(F.col("_d").alias(date_col), F.col("_snap").alias("effective_date")))


def state_reference(batch_dates: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per batch date, the state rows of the latest reference revision not
    after it: (batch_date, state_code, state_name, census_region, population).

    Its size is bounded by deliveries × states, so it is broadcast.
    """
    snap = latest_snapshot(batch_dates, "batch_date", state_codes, "effective_date")
    states = state_codes.select("effective_date", "state_code", "state_name",
                                "census_region", "population").distinct()
    return (snap.join(states, "effective_date")
            .select("batch_date", "state_code", "state_name", "census_region", "population"))


def _range_violation(c: Column, scale: int, limit: int) -> Column:
    """Non-NULL numeric text whose rounded magnitude reaches ``limit``."""
    return c.isNotNull() & F.coalesce(F.abs(round_text(c, scale)) >= F.lit(limit), F.lit(True))


def county_measure_hash(strict: bool) -> Column:
    """Strict: hash of fips and the measures rounded to their stored scale, so
    '7' and '7.0' hash alike.  Lenient: hash of the raw measure texts."""
    if strict:
        return record_hash(F.col("fips_code"),
                           round_text(F.col(INCOME), 2).cast("decimal(12,2)"),
                           *[round_text(F.col(r), 4).cast("decimal(6,4)") for r in RATES])
    return record_hash(*[F.col(m) for m in MEASURES])


def scrub_county(rows: DataFrame, state_ref: DataFrame | None, strict: bool = True) -> DataFrame:
    """Annotate pivoted county rows with ``status``, ``reason`` and, for clean
    rows, ``record_hash``.

    Strict: every measure must be present and numeric, the state must be in
    the batch's state reference, rates must stay below 100 and income below
    10^10 after rounding.  Lenient: NULL measures pass and states are not
    checked.
    """
    cols = [F.col(m) for m in MEASURES]
    if strict:
        bad_number = F.lit(False)
        for c in cols:
            bad_number = bad_number | ~is_numeric(c)
    else:
        bad_number = F.lit(False)
        for c in cols:
            bad_number = bad_number | (c.isNotNull() & ~is_numeric(c))
    out_of_range = _range_violation(F.col(INCOME), 2, INCOME_LIMIT)
    for r in RATES:
        out_of_range = out_of_range | _range_violation(F.col(r), 4, RATE_LIMIT)

    reasons = [F.when(bad_number, F.lit(NON_NUMERIC))]
    annotated = rows
    if strict:
        known = F.broadcast(state_ref.select("batch_date", "state_code",
                                             F.lit(True).alias("_known_state")))
        annotated = rows.join(known, ["batch_date", "state_code"], "left")
        reasons.append(F.when(F.col("_known_state").isNull(), F.lit(INVALID_STATE)))
    reasons.append(F.when(out_of_range, F.lit(OUT_OF_RANGE)))
    annotated = annotated.withColumn("reason", F.coalesce(*reasons))
    clean = F.col("reason").isNull()
    out = annotated.withColumns({
        "status": F.when(clean, F.lit("clean")).otherwise(F.lit("rejected")),
        "record_hash": F.when(clean, county_measure_hash(strict)),
    })
    return out.drop("_known_state")


# ---------------------------------------------------------------- quarantine

def quarantine_payload(rejected: DataFrame, payload_cols: list[str], now, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows as quarantine records: the row as JSON with NULL fields
    kept, its reason and the time it was quarantined, and the columns to ``keep``."""
    body = F.to_json(F.struct(*[F.col(c) for c in payload_cols]),
                     {"ignoreNullFields": "false"})
    return rejected.select(body.alias("row_data"), F.col("reason"),
                           F.lit(now).cast("timestamp").alias("created_at"),
                           F.col("batch_date"), *keep)


def split(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and rejected rows of one annotated frame."""
    return (annotated.filter(F.col("status") == "clean"),
            annotated.filter(F.col("status") == "rejected"))
