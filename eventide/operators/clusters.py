"""Pickup hotspots by k-means (Spark ML, k-means|| initialisation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import flat_km


def pickup_clusters(starts: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 400) -> DataFrame:
    """Centre, pickups and mean distance of ``k`` clusters; fails if the centres have not settled by ``max_iter``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = starts.select(F.col("start_lon").cast("double").alias("lon"),
                           F.col("start_lat").cast("double").alias("lat"))
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"cluster centres still move after {max_iter} iterations; raise max_iter")
    assigned = model.transform(features)
    centres = model.clusterCenters()
    centre_lon = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster") + 1)
    centre_lat = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster") + 1)
    return (assigned.withColumns({"c_lon": centre_lon, "c_lat": centre_lat})
            .withColumn("km", flat_km("lon", "lat", "c_lon", "c_lat", compat=False))
            .groupBy("cluster", "c_lon", "c_lat")
            .agg(F.count(F.lit(1)).alias("pickups"), F.avg("km").alias("mean_km"))
            .select("cluster", F.col("c_lon").alias("lon"), F.col("c_lat").alias("lat"),
                    "pickups", "mean_km"))
