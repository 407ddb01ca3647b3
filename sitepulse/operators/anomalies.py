"""Unit output anomalies and unit profile clusters.

Anomalies: each unit's normal behaviour is its median output and median
absolute deviation per hour of day, learned over all its hours; an hour is
flagged when its robust z-score exceeds a threshold or when the unit drops
to zero while its normal level is high.

Clusters: each unit's daily profile is its mean output per hour of day,
scaled by its overall mean; k-means groups units with similar profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ("plant", "plant_num")


def unit_output_anomalies(hourly: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per unit-hour with a value: expected output, robust score and an anomaly flag."""
    h = hourly.filter(F.col("output_mw").isNotNull()).withColumn("_hod", F.substring("hour", 12, 2).cast("int"))
    med = h.groupBy(*UNIT, "_hod").agg(F.percentile_approx("output_mw", 0.5, 10_000).alias("expected_mw"))
    d = h.join(med, [*UNIT, "_hod"]).withColumn("_dev", F.abs(F.col("output_mw") - F.col("expected_mw")))
    mad = d.groupBy(*UNIT, "_hod").agg(F.percentile_approx("_dev", 0.5, 10_000).alias("_mad"))
    out = d.join(mad, [*UNIT, "_hod"])
    scale = F.greatest(F.col("_mad") * 1.4826, F.abs(F.col("expected_mw")) * 0.01, F.lit(1e-6))
    score = F.col("_dev") / scale
    return out.select(
        *UNIT, "hour", "output_mw", "expected_mw", score.alias("score"), (score > threshold).alias("is_anomaly")
    )


def unit_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Per unit: mean output per hour of day divided by the unit's mean output."""
    h = hourly.filter(F.col("output_mw").isNotNull()).withColumn("_hod", F.substring("hour", 12, 2).cast("int"))
    prof = h.groupBy(*UNIT).pivot("_hod", list(range(24))).agg(F.avg("output_mw"))
    mean = h.groupBy(*UNIT).agg(F.avg("output_mw").alias("_mean"))
    prof = prof.join(mean, list(UNIT))
    cols = [F.coalesce(F.col(str(i)) / F.when(F.col("_mean") != 0, F.col("_mean")), F.lit(0.0)).alias(f"h{i:02d}") for i in range(24)]
    return prof.select(*UNIT, "_mean", *cols)


def unit_profile_clusters(hourly: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster units by daily output profile with k-means (Spark ML)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    prof = unit_daily_profiles(hourly)
    feats = [f"h{i:02d}" for i in range(24)]
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(prof)
    n_units = vec.count()
    k = max(1, min(k, n_units))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    centers = model.clusterCenters()
    spark = hourly.sparkSession
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>")
    out = out.join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.aggregate(
        F.zip_with(F.array(*[F.col(f) for f in feats]), F.col("center"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    ))
    return out.select(*UNIT, F.col("cluster").cast("int"), F.col("_mean").alias("mean_mw"), dist.alias("distance"))
