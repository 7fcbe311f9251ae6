"""Approximate aggregates and sampling.

Sketches keep a fixed-size state per group (a theta sketch, a
Greenwald-Khanna summary), merge map-side and never gather a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch keeps up to 2**14 hashes a group: counts below that are exact, larger
# ones are within about 1%.
DISTINCT_LOG_SIZE = 14
# Accuracy of the quantile summary (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, group: list[str], col: str, out: str) -> DataFrame:
    """Distinct ``col`` values per group (NULL keys a group of their own), by a
    theta sketch."""
    sketch = F.theta_sketch_agg(col, DISTINCT_LOG_SIZE)
    return df.groupBy(*group).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, group: list[str], col: str,
                     probs: list[float], names: list[str]) -> DataFrame:
    """Approximate quantiles of ``col`` per group, with the exact group size."""
    q = F.percentile_approx(col, probs, QUANTILE_ACCURACY)
    agg = df.groupBy(*group).agg(F.count(col).alias("n"), q.alias("_q"))
    return agg.select(*group, F.col("n").cast("bigint"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_deciles(df: DataFrame, group: list[str], col: str) -> DataFrame:
    """Approximate deciles 1..9 of ``col`` per group, one row per decile."""
    probs = [k / 10 for k in range(1, 10)]
    agg = df.groupBy(*group).agg(F.count(col).alias("n"),
                                 F.percentile_approx(col, probs, QUANTILE_ACCURACY).alias("_q"))
    return agg.select(*group, F.posexplode("_q").alias("_k", "risk"), "n").select(
        *group, (F.col("_k") + 1).cast("int").alias("decile"),
        F.col("n").cast("bigint"), "risk")


def sample_per_group(df: DataFrame, group: str, k: int, seed: int = 17) -> DataFrame:
    """A uniform random sample of min(k, n) rows per group, without
    replacement: each row draws a random number and the k smallest of a group
    are kept.  Spark applies the per-group limit inside each map task before
    the shuffle, so at most k rows per group and task are moved; the group's
    size comes from a separate count.  ``sample_size`` is min(k, n)."""
    keyed = df.withColumn("_draw", F.rand(seed))
    w = Window.partitionBy(group).orderBy("_draw")
    picked = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    sizes = df.groupBy(group).agg(F.least(F.count(F.lit(1)), F.lit(k)).cast("int")
                                  .alias("sample_size"))
    return picked.join(sizes, group).drop("_draw", "_rn")
