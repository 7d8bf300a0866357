"""Models over rides and fares, fitted with distributed aggregations or Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import NYC, Grid, flat_km
from eventide.operators.fares import final_fares, normalized_payment_type
from eventide.operators.rides import cleanse_rides, rides_by_phase


def fare_training_rows(rides: DataFrame, fares: DataFrame, grid: Grid = NYC) -> DataFrame:
    """One row per finished in-box ride with a fare: km, minutes, net fare and tip facts.

    Where a ride has several in-box ENDs that differ, the first to arrive counts.
    """
    # Later fields only settle ties between ENDs that arrive together.
    fields = ["arrival_time", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat"]
    ends = (cleanse_rides(rides_by_phase(rides, False), grid)
            .groupBy("ride_id").agg(F.min(F.struct(*fields)).alias("first_end"))
            .select("ride_id", "first_end.*")
            .select("ride_id", "start_time", "end_time",
                    flat_km("start_lon", "start_lat", "end_lon", "end_lat", compat=False).alias("km"),
                    ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0))
                    .alias("minutes")))
    fare = final_fares(fares).select(
        "ride_id", normalized_payment_type().alias("payment_type"), "tip", "tolls", "total_fare")
    joined = ends.join(fare, "ride_id")
    tip = F.coalesce(F.col("tip").cast("double"), F.lit(0.0))
    return joined.withColumns({
        "y": F.col("total_fare").cast("double") - tip - F.col("tolls").cast("double"),
        "tipped": (tip > 0).cast("double"),
        "hour": F.hour("start_time"),
    })


def linear_fit(rows: DataFrame, x1: str, x2: str, y: str) -> DataFrame:
    """Ordinary least squares y = a + b*x1 + c*x2 in one aggregation pass.

    The sums are combined map-side; the 2x2 normal equations of the centred
    problem are then solved with Cramer's rule as column expressions, so the
    whole fit stays a lazy one-row DataFrame.
    """
    n = F.count(F.lit(1))
    s = rows.agg(
        n.alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.sum(F.col(x1) * F.col(x1)).alias("q11"), F.sum(F.col(x2) * F.col(x2)).alias("q22"),
        F.sum(F.col(x1) * F.col(x2)).alias("q12"), F.sum(F.col(x1) * F.col(y)).alias("q1y"),
        F.sum(F.col(x2) * F.col(y)).alias("q2y"), F.sum(F.col(y) * F.col(y)).alias("qyy"))
    c = F.col
    s = s.withColumns({
        "s11": c("q11") - c("n") * c("m1") * c("m1"), "s22": c("q22") - c("n") * c("m2") * c("m2"),
        "s12": c("q12") - c("n") * c("m1") * c("m2"), "s1y": c("q1y") - c("n") * c("m1") * c("my"),
        "s2y": c("q2y") - c("n") * c("m2") * c("my"), "syy": c("qyy") - c("n") * c("my") * c("my"),
    })
    det = c("s11") * c("s22") - c("s12") * c("s12")
    s = s.withColumns({"b": (c("s1y") * c("s22") - c("s2y") * c("s12")) / det,
                       "c": (c("s2y") * c("s11") - c("s1y") * c("s12")) / det})
    return s.select((c("my") - c("b") * c("m1") - c("c") * c("m2")).alias("a"), "b", "c", "n",
                    ((c("b") * c("s1y") + c("c") * c("s2y")) / c("syy")).alias("r2"))


def tip_model_report(rows: DataFrame, held_out: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit a logistic model of tipping and report weights and held-out quality."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    spark = rows.sparkSession
    # Fitting and scoring read the rows several times.
    data = rows.where(F.col("km").isNotNull() & ~F.isnan("km") & F.col("minutes").isNotNull()).persist()
    # Deterministic split by ride id: the same ride is always on the same side.
    is_test = (F.abs(F.xxhash64("ride_id")) % 1000) < int(held_out * 1000)
    train, test = data.where(~is_test), data.where(is_test)
    stages = [
        StringIndexer(inputCol="payment_type", outputCol="pt_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pt_idx", "hour"], outputCols=["pt_vec", "hour_vec"],
                      handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=["pt_vec", "hour_vec", "km", "minutes"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="tipped", maxIter=50, regParam=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="tipped").evaluate(scored) if test.head(1) else None
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    described = scored.schema["features"].metadata["ml_attr"]["attrs"]
    named = {a["idx"]: a["name"] for group in described.values() for a in group}
    names = [named[i].replace("pt_vec_", "payment_type=").replace("hour_vec_", "hour=") for i in range(len(weights))]
    quality = scored.agg(
        F.avg((F.col("prediction") == F.col("tipped")).cast("double")).alias("held_out_accuracy"),
        F.avg("tipped").alias("held_out_base_rate")).first()
    rows_out = [(n, float(w)) for n, w in zip(names, weights)]
    rows_out.append(("intercept", float(lr.intercept)))
    rows_out.append(("held_out_accuracy", quality["held_out_accuracy"]))
    rows_out.append(("held_out_auc", auc))
    rows_out.append(("held_out_base_rate", quality["held_out_base_rate"]))
    rows_out.append(("converged", float(lr.summary.totalIterations < lr.getMaxIter())))
    data.unpersist()
    return spark.createDataFrame(rows_out, "name string, value double")
