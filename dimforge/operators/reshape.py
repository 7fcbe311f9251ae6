"""Long-to-wide reshaping of attribute/value feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attribute names of the county feed that the warehouse keeps, and the wide
# column each one becomes.
COUNTY_MEASURES = {
    "Median_HH_Inc_ACS": "median_household_income",
    "Poverty_Rate_ACS": "poverty_rate",
    "Poverty_Rate_0_17_ACS": "poverty_rate_0_17",
    "Deep_Pov_All": "deep_poverty_rate",
}


def pivot_attributes(df: DataFrame, keys: list[str], attribute: str, value: str,
                     mapping: dict[str, str] = COUNTY_MEASURES) -> DataFrame:
    """One row per key tuple (NULLs group together) holding, for each mapped
    attribute, the greatest non-empty value compared as text.

    A group with none of the mapped attributes still yields an all-NULL row,
    so the input is not pre-filtered.  This is a single aggregation with
    map-side partial aggregation; a hot key is combined before the shuffle.
    """
    v = F.col(value)
    usable = v.isNotNull() & (v != "")
    aggs = [F.max(F.when((F.col(attribute) == a) & usable, v)).alias(out)
            for a, out in mapping.items()]
    return df.groupBy(*keys).agg(*aggs)
