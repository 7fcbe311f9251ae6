"""Models over the warehouse: per-region least squares, county segments and a
rating predictor.

Fitting statistics are aggregations computed where the data lives; only the
fitted parameters (a few numbers per group or per segment) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import materialize

# Relative size below which a determinant counts as zero (collinear inputs).
SINGULAR = 1e-12


def least_squares_2(df: DataFrame, group: str, y: str, x1: str, x2: str,
                    min_rows: int = 4) -> DataFrame:
    """Per group, the least-squares plane y = a + b1·x1 + b2·x2 from centred
    second moments (numerically stable aggregates), its R² and row count.
    Coefficients are NULL when they are not unique (collinear or constant
    inputs); groups with fewer than ``min_rows`` rows are dropped."""
    yy, a, b = F.col(y).cast("double"), F.col(x1).cast("double"), F.col(x2).cast("double")
    m = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yy).alias("my"), F.avg(a).alias("m1"), F.avg(b).alias("m2"),
        F.var_pop(a).alias("s11"), F.var_pop(b).alias("s22"), F.var_pop(yy).alias("syy"),
        F.covar_pop(a, b).alias("s12"), F.covar_pop(a, yy).alias("s1y"),
        F.covar_pop(b, yy).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("s11") > 0) & (F.col("s22") > 0) \
        & (det > F.lit(SINGULAR) * F.col("s11") * F.col("s22"))
    b1 = F.when(unique, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(unique, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fit = m.filter(F.col("n") >= min_rows).withColumns({"b1": b1, "b2": b2})
    sse = F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")
    r2 = F.when(F.col("syy") > 0, 1 - sse / F.col("syy"))
    return fit.select(group, F.col("n").cast("bigint"),
                      (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2"))
                      .alias("intercept"),
                      F.col("b1").alias("income_coef"), F.col("b2").alias("poverty_coef"),
                      F.when(F.col("b1").isNotNull(), r2).alias("r_squared"))


# ---------------------------------------------------------------- segments

def _nearest(cols: list[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the lower."""
    dists = [sum(((c - F.lit(v)) * (c - F.lit(v)) for c, v in zip(cols, ctr)), F.lit(0.0))
             for ctr in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def kmeans_segments(df: DataFrame, key: str, features: list[str], k: int = 6,
                    seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """Group rows into ``k`` segments of standardised ``features``.

    Spark ML's k-means (k-means|| seeding) finds the centers; Lloyd rounds in
    DataFrame form then run until no row changes segment, so on return every
    row is in the segment of its nearest centroid (ties to the lower number)
    and every centroid is the mean of its members.  An empty segment is
    re-seeded with the row farthest from its centroid.  Of fewer distinct points
    than ``k`` each is a segment.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    stats = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                   *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features]).first()
    z_cols = []
    for f in features:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        z = (F.col(f).cast("double") - F.lit(float(mean))) / F.lit(float(sd)) if sd else F.lit(0.0)
        z_cols.append(z.alias(f"z_{f}"))
    z = materialize(df.select(key, *z_cols))
    zc = [F.col(f"z_{f}") for f in features]
    points = z.select(*zc).distinct().take(k)
    if len(points) < k:
        centers = sorted([float(x) for x in point] for point in points)
        return z.withColumn("segment", _nearest(zc, centers) if centers else F.lit(0)), centers
    vec = VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="_v").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    while True:
        seg = _nearest(zc, centers)
        means = z.withColumn("_s", seg).groupBy("_s").agg(
            *[F.avg(c).alias(f"c{i}") for i, c in enumerate(zc)], F.count(F.lit(1)).alias("_n"))
        got = {r["_s"]: [r[f"c{i}"] for i in range(len(zc))] for r in means.collect()}
        new = [got.get(j) for j in range(k)]
        if any(c is None for c in new):
            own = None
            for j, ctr in enumerate(centers):
                dj = sum(((c - F.lit(v)) * (c - F.lit(v)) for c, v in zip(zc, ctr)), F.lit(0.0))
                own = F.when(seg == j, dj) if own is None else own.when(seg == j, dj)
            far = z.withColumn("_d", own).orderBy(F.col("_d").desc(), F.col(key))
            spares = [[float(x) for x in r] for r in far.select(*zc).take(k)]
            for j in range(k):
                if new[j] is None:
                    new[j] = spares.pop(0)
        moved = z.agg(F.count_if(_nearest(zc, centers) != _nearest(zc, new)).alias("m")).first()["m"]
        centers = new
        if moved == 0 and len(got) == k:
            break
    seg = _nearest(zc, centers)
    return z.withColumn("segment", seg), centers


# ---------------------------------------------------------------- rating model

def rating_model_frame(rows: DataFrame) -> DataFrame:
    """Numeric features of a hospital row: county income (thousands) and the
    three rates, one-hot type and ownership group, and the two flags."""
    return rows.withColumns({
        "_income": F.col("median_household_income").cast("double") / 1000,
        "_pov": F.col("poverty_rate").cast("double"),
        "_pov17": F.col("poverty_rate_0_17").cast("double"),
        "_deep": F.col("deep_poverty_rate").cast("double"),
        "_emerg": F.coalesce(F.col("emergency_flag_2025").cast("double"), F.lit(0.5)),
        "_birth": F.coalesce(F.col("birthing_friendly_flag_2025").cast("double"), F.lit(0.5)),
    })


def fit_and_score_ratings(rows: DataFrame, label: str, holdout: Column,
                          seed: int = 11) -> DataFrame:
    """Train a gradient-boosted regressor on labelled rows outside the
    holdout and score every row, rounding to an integer rating 1..5.

    Categorical features (type, ownership group) are indexed and one-hot
    encoded inside the Spark ML pipeline; training runs on the executors.  Every
    stage reads the rows, so they are pinned first.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    frame = rating_model_frame(rows).fillna({"hospital_type_normalized": "NONE",
                                             "ownership_group": "NONE"})
    frame = materialize(frame.fillna(0.0, subset=["_income", "_pov", "_pov17", "_deep"]))
    train = frame.filter(F.col(label).isNotNull() & ~holdout)
    stages = [
        StringIndexer(inputCols=["hospital_type_normalized", "ownership_group"],
                      outputCols=["_ti", "_oi"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ti", "_oi"], outputCols=["_tv", "_ov"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_income", "_pov", "_pov17", "_deep", "_emerg", "_birth",
                                   "_tv", "_ov"], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="_label", maxIter=40, maxDepth=4,
                     lossType="absolute", seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("_label", F.col(label).cast("double")))
    scored = model.transform(frame.withColumn("_label", F.lit(0.0)))
    rounded = F.least(F.greatest(F.round(F.col("prediction")), F.lit(1.0)), F.lit(5.0))
    return scored.withColumn("predicted_rating", rounded.cast("int"))
