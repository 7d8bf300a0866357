"""Queries that run user logic inside the jobs (functions, aggregates, keyed state)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.geo import NYC, in_box
from eventide.operators import extend as X
from eventide.operators.payments import PROVINCES
from eventide.sources import feeds
from eventide.sources.tables import read_table
from eventide.streaming.processors import FRAUD_ALERT_SCHEMA, FraudDetector


def scalar_udf_column(spark: SparkSession, tables: str) -> DataFrame:
    """A user's province-name function used as a column, as a filter and by name in SQL.

    The function is registered as ``province_name``; a second user function
    keeps only payments whose province it knows.
    """
    names = list(PROVINCES)

    def province_name(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: names[int(i)] if pd.notna(i) and 0 <= int(i) < len(names) else None)

    def known_province(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: bool(pd.notna(i) and 0 <= int(i) < len(names))).astype(bool)

    X.scalar_udf(province_name, "string", name="province_name", spark=spark)
    known = X.scalar_udf(known_province, "boolean")
    payments = feeds.valid_payments(read_table(spark, tables, "payment_feed"))
    kept = X.apply_scalar_udf(payments, known, ["province_id"], as_filter=True)
    return kept.select("topic_partition", "msg_offset", "order_id", "province_id",
                       F.expr("province_name(province_id)").alias("province"), "pay_amount")


def window_aggregate_udf(spark: SparkSession, tables: str) -> DataFrame:
    """A user's counting aggregate (create, add, merge, result) per page and 15 s window."""
    clicks = feeds.valid_clicks(read_table(spark, tables, "click_feed"))
    out = X.window_aggregate(clicks, "page", "click_time", "15 seconds",
                             create=lambda: 0, add=lambda acc, _: acc + 1,
                             merge=lambda a, b: a + b, result=lambda acc: acc,
                             value_col="page", result_type="long")
    return out.select("window_start", "window_end", "page", F.col("value").alias("count"))


def window_reduce_udf(spark: SparkSession, tables: str) -> DataFrame:
    """Tips per driver and hour by a user's pairwise reduce, labelled by window end."""
    fares = read_table(spark, tables, "taxi_fares").where(F.col("tip").isNotNull())
    fares = fares.withColumn("tip", F.col("tip").cast("double"))
    out = X.window_reduce(fares, "driver_id", "start_time", "1 hour", lambda a, b: a + b,
                          "tip", "double")
    return out.select("window_end", "driver_id", F.col("value").alias("tips"))


def window_apply_udf(spark: SparkSession, tables: str) -> DataFrame:
    """A user function sees each driver's fares of one hour: count, tip sum and largest tip."""
    fares = read_table(spark, tables, "taxi_fares").select("driver_id", "start_time", "tip")

    def summarize(driver, start, end, rows: pd.DataFrame) -> dict:
        tips = rows["tip"].to_numpy(dtype=float)
        tips = tips[~np.isnan(tips)]
        return {"driver_id": driver, "window_end": end, "fares": len(rows),
                "tips": float(tips.sum()), "max_tip": float(tips.max()) if len(tips) else None}

    return X.window_apply(fares, "driver_id", "start_time", "1 hour", summarize,
                          "driver_id long, window_end timestamp, fares long, tips double, "
                          "max_tip double")


def flat_map_rows_udf(spark: SparkSession, tables: str) -> DataFrame:
    """A user function turns each ride event into one row per end inside the city box."""
    g = NYC

    def ends(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[["ride_id", "is_start"]].assign(end=end, lon=pdf[f"{side}_lon"].astype("float64"),
                                                     lat=pdf[f"{side}_lat"].astype("float64"))
                 for end, side in (("pickup", "start"), ("dropoff", "end"))]
        both = pd.concat(sides)
        return both[both["lon"].between(g.west, g.east) & both["lat"].between(g.south, g.north)]

    rides = read_table(spark, tables, "taxi_rides").select(
        "ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat")
    return X.flat_map_rows(rides, ends, "ride_id long, is_start boolean, end string, lon double, lat double")


def flat_map_rows_native(rides: DataFrame) -> DataFrame:
    """The same rows as ``flat_map_rows_udf`` from built-in expressions (for checking)."""
    pick = rides.where(in_box("start_lon", "start_lat")).select(
        "ride_id", "is_start", F.lit("pickup").alias("end"),
        F.col("start_lon").cast("double").alias("lon"), F.col("start_lat").cast("double").alias("lat"))
    drop = rides.where(in_box("end_lon", "end_lat")).select(
        "ride_id", "is_start", F.lit("dropoff").alias("end"),
        F.col("end_lon").cast("double").alias("lon"), F.col("end_lat").cast("double").alias("lat"))
    return pick.unionByName(drop)


class RideHours:
    """Table function: the clock hours that a ride touches, with the minutes it spends in each."""

    def eval(self, start_us: int, end_us: int):
        hour_us = 3_600_000_000
        hour = start_us - start_us % hour_us
        while hour < end_us:
            yield hour, (min(end_us, hour + hour_us) - max(start_us, hour)) / 60_000_000
            hour += hour_us


def ride_minutes_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes that each taxi's finished rides spend in every clock hour, by a user's table function.

    Exact repeats of an END count once. The function is registered for SQL as ``ride_hours``.
    """
    ended = read_table(spark, tables, "taxi_rides").where("NOT is_start").select(
        "ride_id", "taxi_id", F.unix_micros("start_time").alias("start_us"), F.unix_micros("end_time").alias("end_us")).distinct()
    spent = X.join_table_function(ended, RideHours, "hour_us long, minutes double", ["start_us", "end_us"], name="ride_hours")
    return (spent.groupBy("taxi_id", F.timestamp_micros("hour_us").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("minutes").alias("minutes")))


RIDE_MINUTES_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT ride_id, taxi_id, CAST(timezone('UTC', start_time) AS TIMESTAMP) AS s,
                  CAST(timezone('UTC', end_time) AS TIMESTAMP) AS e FROM taxi_rides WHERE NOT is_start),
h AS (SELECT *, unnest(range(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour FROM r WHERE e > s)
SELECT taxi_id, hour, count(*) AS rides,
       sum((least(epoch_us(e), epoch_us(hour) + 3600000000) - greatest(epoch_us(s), epoch_us(hour))) / 60000000.0) AS minutes
FROM h GROUP BY 1, 2
"""


def keyed_process_udf(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud alerts from a user's keyed processor with value state and timers."""
    tx = read_table(spark, tables, "card_transactions").dropDuplicates(["tx_id"])
    return X.keyed_process(tx, ["account_id"], FraudDetector(), FRAUD_ALERT_SCHEMA,
                           order=["ts", "tx_id"], time_mode="EventTime")


def fraud_alerts_processing_time(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud alerts with the one-minute gap measured on the processing clock.

    Transactions are taken in arrival order (tx_id rises with arrival); the
    gap is the time between processing the two rows, so a replay of a stored
    table, processed at once, alerts on every direct small-then-large pair.
    """
    tx = read_table(spark, tables, "card_transactions").dropDuplicates(["tx_id"])
    return X.keyed_process(tx, ["account_id"], FraudDetector(clock="processing"),
                           FRAUD_ALERT_SCHEMA, order=["tx_id"], time_mode="ProcessingTime")


def watermark_heartbeats(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly top drivers where event-time progress comes from the ride source's marks.

    The ride source announces, after each arrival minute, the latest event
    time it has delivered; those marks, not the fares themselves, drive the
    fare stream's watermark. Fares whose hour has closed under that watermark
    when they arrive are left out; the marks never reach the output.
    """
    from eventide.operators.fares import hourly_tips, top_driver_per_window
    from eventide.operators.lateness import not_late, with_arrival_watermark
    from eventide.operators.rides import event_time

    rides = read_table(spark, tables, "taxi_rides")
    marks = rides.select(event_time().alias("start_time"), "arrival_time")
    fares = read_table(spark, tables, "taxi_fares")
    marked = with_arrival_watermark(fares, "start_time", "arrival_time", marks_from=marks)
    hour_end = F.date_trunc("hour", "start_time") + F.expr("INTERVAL 1 HOUR")
    return top_driver_per_window(hourly_tips(marked.where(not_late(hour_end))))
