"""Fare operators: final fares, tip windows, joins with rides and fare models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.geo import NYC, Grid
from eventide.operators.ordered import running_best
from eventide.operators.rides import (RIDE_COLUMNS, cleanse_rides, first_arrival_per_ride,
                                      rides_by_phase, with_cells)

HOUR = "1 hour"


def final_fares(fares: DataFrame) -> DataFrame:
    """One fare per ride: the latest-arriving row (a correction replaces the first).

    Ties on arrival go to the larger total_fare, then the larger tip. Computed
    as a max over a struct, so it aggregates map-side before the shuffle.
    """
    cols = [c for c in fares.columns if c not in ("ride_id", "arrival_time", "total_fare", "tip")]
    best = F.max(F.struct("arrival_time", "total_fare", "tip", *cols)).alias("__f")
    return (fares.groupBy("ride_id").agg(best)
            .select("ride_id", *[F.col(f"__f.{c}").alias(c) for c in fares.columns if c != "ride_id"]))


def tip_projection(fares: DataFrame) -> DataFrame:
    return fares.select("driver_id", "tip")


def hourly_tips(fares: DataFrame, size: str = HOUR) -> DataFrame:
    """Tips per driver per tumbling window of fare time, labelled by window end."""
    w = F.window("start_time", size)
    return (fares.where(F.col("tip").isNotNull())
            .groupBy(w.alias("w"), "driver_id")
            .agg(F.sum(F.col("tip").cast("double")).alias("tips"))
            .select(F.col("w.end").alias("window_end"), "driver_id", "tips"))


def top_driver_per_window(hourly: DataFrame) -> DataFrame:
    """The driver with the largest tips per window; a tie goes to the lowest id."""
    best = F.max(F.struct("tips", (-F.col("driver_id")).alias("neg_driver"))).alias("b")
    return (hourly.groupBy("window_end").agg(best)
            .select("window_end", (-F.col("b.neg_driver")).alias("driver_id"),
                    F.col("b.tips").alias("tips")))


def best_tip_hour(fares: DataFrame, span: str = "3 hours", size: str = HOUR) -> DataFrame:
    """``span_start, span_end, driver_id, tips``: the largest tips of one driver in one window, per span.

    ``span`` must be a multiple of ``size``; ties go to the lowest driver id. Works on tables and, with a
    watermark on ``start_time``, on streams. Fares without a tip are left out at the end only, as a
    stream's watermark must see them.
    """
    hourly = (fares.groupBy(F.window("start_time", size).alias("w"), "driver_id")
              .agg(F.sum(F.col("tip").cast("double")).alias("tips")))
    best = F.max(F.when(F.col("tips").isNotNull(), F.struct("tips", (-F.col("driver_id")).alias("neg_driver"))))
    return (hourly.groupBy(F.window(F.window_time("w"), span).alias("s")).agg(best.alias("b")).where("b IS NOT NULL")
            .select(F.col("s.start").alias("span_start"), F.col("s.end").alias("span_end"),
                    (-F.col("b.neg_driver")).alias("driver_id"), F.col("b.tips").alias("tips")))


def daily_leaders(leaders: DataFrame, size: str = HOUR) -> DataFrame:
    """``day, driver_id, hours_led, tips, place`` from the leaders of each window, a day's at most 24."""
    day = F.to_date(F.col("window_end") - F.expr(f"INTERVAL {size}")).alias("day")
    led = leaders.groupBy(day, "driver_id").agg(F.count(F.lit(1)).alias("hours_led"), F.sum("tips").alias("tips"))
    order = Window.partitionBy("day").orderBy(F.desc("hours_led"), F.desc("tips"), "driver_id")
    return led.withColumn("place", F.row_number().over(order))


def running_hourly_leader(hourly: DataFrame, drivers: int = 10_000) -> DataFrame:
    """Leader so far within each window, taking drivers in id order.

    A window is cut into ranges of ``drivers`` ids, so its drivers spread over many tasks.
    """
    led = running_best(hourly, ["window_end"], ["driver_id"], F.floor(F.col("driver_id") / drivers),
                       value="tips", holder="driver_id", best_value="leader_tips", best_holder="leader_id")
    return led.select("window_end", "driver_id", "tips", "leader_id", "leader_tips")


def normalized_payment_type() -> F.Column:
    t = F.upper(F.trim(F.col("payment_type")))
    return F.when(t.isNull() | (t == ""), F.lit("UNKNOWN")).otherwise(t)


def tip_rate_by_payment_type(fares: DataFrame) -> DataFrame:
    final = final_fares(fares).withColumn("payment_type", normalized_payment_type())
    return final.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("fares"),
        F.count(F.when(F.col("tip") > 0, True)).alias("tipped"),
        F.avg(F.col("tip").cast("double")).alias("avg_tip"),
    ).select("payment_type", "fares", "tipped",
             (F.col("tipped") / F.col("fares")).alias("tip_rate"), "avg_tip")


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner equi-join of START events with every fare of the same ride."""
    starts = rides_by_phase(rides, True).select(
        "ride_id", "taxi_id", "driver_id", "start_time", "passenger_cnt")
    paid = fares.select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    return starts.join(paid, "ride_id")


def unmatched_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares whose ride never sent a START event (END events do not count)."""
    starts = rides_by_phase(rides, True).select("ride_id")
    return (fares.join(starts, "ride_id", "left_anti")
            .groupBy("ride_id").agg(F.count(F.lit(1)).alias("fare_rows"),
                                    F.min("arrival_time").alias("first_arrival")))


def pair_once(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair each ride's START with its fare, one slot per side, in arrival order.

    A row arriving while the other side's slot is full pairs with it and
    empties it; otherwise it replaces its own side's slot. Hence rows pair
    inside runs of alternating sides: 1-2, 3-4, ... of each run, and a new
    run starts where two neighbours come from the same side.
    """
    left = rides_by_phase(rides, True).select(
        "ride_id", F.lit(0).alias("side"), "arrival_time",
        F.struct("taxi_id", "driver_id", "start_time").alias("ride"),
        F.lit(None).cast("struct<payment_type:string,tip:float,tolls:float,total_fare:float>")
        .alias("fare"))
    right = fares.select(
        "ride_id", F.lit(1).alias("side"), "arrival_time",
        F.lit(None).cast("struct<taxi_id:bigint,driver_id:bigint,start_time:timestamp>")
        .alias("ride"),
        F.struct("payment_type", "tip", "tolls", "total_fare").alias("fare"))
    both = left.unionByName(right)
    order = [F.col("arrival_time"), F.col("side"), F.col("ride"), F.col("fare")]
    w = Window.partitionBy("ride_id").orderBy(*order)
    both = both.withColumn("__prev_side", F.lag("side").over(w))
    both = both.withColumn("__new_run", F.when(F.col("__prev_side").isNull()
                                               | (F.col("__prev_side") == F.col("side")), 1)
                           .otherwise(0))
    both = both.withColumn("__run", F.sum("__new_run").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("ride_id", "__run").orderBy(*order)
    both = (both.withColumn("__pos", F.row_number().over(wr))
            .withColumn("__prev_ride", F.lag("ride").over(wr))
            .withColumn("__prev_fare", F.lag("fare").over(wr))
            .withColumn("__prev_arrival", F.lag("arrival_time").over(wr)))
    pairs = both.where(F.col("__pos") % 2 == 0)
    ride = F.coalesce(F.col("ride"), F.col("__prev_ride"))
    fare = F.coalesce(F.col("fare"), F.col("__prev_fare"))
    return pairs.select(
        "ride_id", ride["taxi_id"].alias("taxi_id"), ride["driver_id"].alias("driver_id"),
        ride["start_time"].alias("start_time"), fare["payment_type"].alias("payment_type"),
        fare["tip"].alias("tip"), fare["tolls"].alias("tolls"),
        fare["total_fare"].alias("total_fare"),
        F.when(F.col("side") == 0, F.col("arrival_time")).otherwise(F.col("__prev_arrival"))
        .alias("ride_arrival"),
        F.when(F.col("side") == 1, F.col("arrival_time")).otherwise(F.col("__prev_arrival"))
        .alias("fare_arrival"))


def pair_or_expire(rides: DataFrame, fares: DataFrame, wait: str = "2 hours") -> DataFrame:
    """``ride_id, ride_arrival, fare_arrival``: ``pair_once`` with a limit on waiting.

    Every distinct START and fare appears once, paired or alone. What waits is always the row that
    arrived last, so rows pair 1-2, 3-4... inside runs whose neighbours come from different sides
    and at most ``wait`` apart.
    """
    sides = [part.distinct().select("ride_id", F.lit(side).alias("side"), "arrival_time")
             for side, part in enumerate((rides_by_phase(rides, True), fares))]
    w = Window.partitionBy("ride_id").orderBy("arrival_time", "side")
    linked = (F.lag("side").over(w) != F.col("side")) & (
        F.col("arrival_time") <= F.lag("arrival_time").over(w) + F.expr(f"INTERVAL {wait}"))
    both = (sides[0].unionByName(sides[1]).withColumn("_breaks", F.when(linked, 0).otherwise(1))
            .withColumn("_nth", F.row_number().over(w))
            .withColumn("_run", F.sum("_breaks").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    run = Window.partitionBy("ride_id", "_run").orderBy("_nth")
    placed = (both.withColumn("_place", F.row_number().over(run)).withColumn("_next", F.lead("arrival_time").over(run))
              .where("_place % 2 = 1"))
    ride_first = F.col("side") == 0
    return placed.select("ride_id", F.when(ride_first, F.col("arrival_time")).otherwise(F.col("_next")).alias("ride_arrival"),
                         F.when(ride_first, F.col("_next")).otherwise(F.col("arrival_time")).alias("fare_arrival"))


def cell_hourly_revenue(rides: DataFrame, fares: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Revenue, tips and rides per pickup cell and hour of in-box rides with a fare.

    A ride counts by the first of its STARTs inside the box to arrive; those outside play no part.
    """
    inside = with_cells(cleanse_rides(rides_by_phase(rides, True), grid), grid)
    starts = (inside.groupBy("ride_id")
              .agg(F.min(F.struct("arrival_time", "start_time", "start_cell")).alias("first"))
              .select("ride_id", "first.start_cell", "first.start_time"))
    final = final_fares(fares).select("ride_id", "total_fare", "tip")
    joined = starts.join(final, "ride_id")
    return (joined.groupBy("start_cell", F.date_trunc("hour", "start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum(F.col("total_fare").cast("double")).alias("revenue"),
                 F.sum(F.coalesce(F.col("tip").cast("double"), F.lit(0.0))).alias("tips")))


def driver_daily_summary(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per driver and UTC day: rides started and closed, fares, tips and takings."""
    day = F.to_date("start_time")
    starts = (rides_by_phase(rides, True)
              .select("ride_id", "driver_id", day.alias("day")).distinct())
    ended = rides_by_phase(rides, False).select("ride_id").distinct().withColumn("__closed", F.lit(1))
    ride_side = (starts.join(ended, "ride_id", "left")
                 .groupBy("driver_id", "day")
                 .agg(F.count(F.lit(1)).alias("started"),
                      F.count("__closed").alias("closed")))
    fare_side = (final_fares(fares).groupBy("driver_id", day.alias("day"))
                 .agg(F.count(F.lit(1)).alias("fares"),
                      F.sum(F.coalesce(F.col("tip").cast("double"), F.lit(0.0))).alias("tips"),
                      F.sum(F.col("total_fare").cast("double")).alias("takings")))
    out = ride_side.join(fare_side, ["driver_id", "day"], "full")
    return out.select(
        "driver_id", "day",
        F.coalesce("started", F.lit(0)).cast("long").alias("started"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        F.coalesce("fares", F.lit(0)).cast("long").alias("fares"),
        F.coalesce("tips", F.lit(0.0)).alias("tips"),
        F.coalesce("takings", F.lit(0.0)).alias("takings"))


def fare_arrival_delay_by_hour(rides: DataFrame, fares: DataFrame, accuracy: int = 1000) -> DataFrame:
    """How long after a ride's START its fare arrives, per hour of pickup.

    One row per ride on each side first (the first START and the first fare
    to arrive, both partial aggregations), then one join on ride_id. Delays
    are seconds (negative when the fare came first); p50 and p99 are
    Greenwald-Khanna estimates with rank error at most rides / ``accuracy``.
    """
    starts = first_arrival_per_ride(rides_by_phase(rides, True),
                                    ["ride_id", "arrival_time", "start_time"])
    first_fare = fares.groupBy("ride_id").agg(F.min("arrival_time").alias("fare_arrival"))
    delay = ((F.unix_micros("fare_arrival") - F.unix_micros("arrival_time")) / F.lit(1e6))
    joined = starts.join(first_fare, "ride_id").select(
        F.date_trunc("hour", "start_time").alias("hour"), delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return (joined.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count(F.when(F.col("delay_s") < 0, True)).alias("fare_first"),
                 q.alias("__q"), F.max("delay_s").alias("max_s"))
            .select("hour", "rides", "fare_first", F.col("__q")[0].alias("p50_s"),
                    F.col("__q")[1].alias("p99_s"), "max_s"))
