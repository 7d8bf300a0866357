"""What the fleet does over time: rides under way, idle time, use of taxis, periods of work, trips.

All of it follows from the ride events and, for takings, the fares. A driver or taxi may hold a
large share of all events, so days and hours are worked on apart and only a summary of each goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.geo import NYC, Grid, in_box_predicate
from eventide.operators.fares import final_fares
from eventide.operators.ordered import best_before
from eventide.operators.rides import event_time, rides_by_phase

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def _us(time: str | Column) -> Column:
    return F.unix_micros(time)


def rides_under_way_by_minute(rides: DataFrame) -> DataFrame:
    """``minute, rides``: how many rides hold a passenger at each whole minute.

    A ride counts from its pickup up to, but not including, its drop-off, however often its END
    is repeated. Each ride adds 1 where it begins and takes 1 where it ends; the rest is a running
    total over minutes, whose number is bounded by the time that the feed spans.
    """
    def minutes(time: str) -> Column:
        return F.ceil(_us(time) / MINUTE_US)

    spans = rides_by_phase(rides, False).select("ride_id", minutes("start_time").alias("a"), minutes("end_time").alias("b"))
    # Several ENDs of one ride may overlap: each counts from where those before it stop.
    before = Window.partitionBy("ride_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    apart = spans.where("a < b").withColumn("a", F.greatest("a", F.max("b").over(before))).where("a < b")
    steps = (apart.select(F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("step")),
                                            F.struct(F.col("b").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("s.at").agg(F.sum("s.step").alias("step")))
    line = Window.orderBy("at")
    levels = steps.select("at", F.sum("step").over(line).alias("rides"), F.lead("at").over(line).alias("next")).where("rides > 0")
    return (levels.select(F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "rides")
            .select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "rides"))


def driver_shift_gaps(rides: DataFrame) -> DataFrame:
    """``driver_id, day, gaps, idle_minutes, longest_minutes``: idle time between rides of one day.

    A gap runs from the latest END so far to the next pickup. Where the ride before has no END,
    nothing is known about the time after it, so there is no gap.
    """
    pickups = rides.groupBy("driver_id", "start_time").agg(F.max(F.when(~F.col("is_start"), F.col("end_time"))).alias("end"))
    day = F.to_date("start_time")
    seen = best_before(pickups, ["driver_id"], "start_time", day, "end", "free_since")
    last = F.lag("start_time").over(Window.partitionBy("driver_id", day).orderBy("start_time"))
    gaps = seen.withColumn("last", last).where(
        (F.col("free_since") < F.col("start_time")) & (F.to_date("free_since") == day)
        & (F.col("last").isNull() | (F.col("last") <= F.col("free_since"))))
    minutes = (_us("start_time") - _us("free_since")) / MINUTE_US
    return (gaps.groupBy("driver_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("gaps"), F.sum(minutes).alias("idle_minutes"), F.max(minutes).alias("longest_minutes")))


def taxi_utilisation_by_hour(rides: DataFrame) -> DataFrame:
    """``taxi_id, hour, busy_minutes, rides``: time with a passenger aboard, overlaps counted once."""
    ends = rides_by_phase(rides, False).where("end_time > start_time").select("taxi_id", "ride_id", _us("start_time").alias("a"), _us("end_time").alias("b"))
    first, last = F.floor(F.col("a") / HOUR_US), F.floor((F.col("b") - 1) / HOUR_US)
    parts = ends.select("*", F.explode(F.sequence(first, last)).alias("h")).select(
        "taxi_id", "ride_id", "h", F.greatest("a", F.col("h") * HOUR_US).alias("a"), F.least("b", (F.col("h") + 1) * HOUR_US).alias("b"))
    before = Window.partitionBy("taxi_id", "h").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("b") - F.greatest("a", F.max("b").over(before)), F.lit(0))
    return (parts.withColumn("added", added).groupBy("taxi_id", "h")
            .agg((F.sum("added") / MINUTE_US).alias("busy_minutes"), F.count_distinct("ride_id").alias("rides"))
            .select("taxi_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "busy_minutes", "rides"))


def driver_work_periods(rides: DataFrame, fares: DataFrame, rest: str = "8 hours") -> DataFrame:
    """``driver_id, period_start, period_end, rides, takings``: work between rests of ``rest`` or longer."""
    ended = rides_by_phase(rides, False).where("end_time >= start_time").select("driver_id", "ride_id", "start_time", "end_time")
    pickups = ended.groupBy("driver_id", "start_time").agg(F.max("end_time").alias("end"))
    day = F.to_date("start_time")
    rested = best_before(pickups, ["driver_id"], "start_time", day, "end", "free_since").withColumn(
        "begins", F.when(F.col("free_since").isNull() | (F.col("start_time") >= F.col("free_since") + F.expr(f"INTERVAL {rest}")),
                         F.col("start_time")))
    periods = best_before(rested, ["driver_id"], "start_time", day, "begins", "earlier").select(
        "driver_id", "start_time", F.coalesce("begins", "earlier").alias("period_start"))
    held = (ended.join(periods, ["driver_id", "start_time"]).groupBy("driver_id", "period_start", "ride_id")
            .agg(F.max("end_time").alias("end")))
    paid = held.join(final_fares(fares).select("ride_id", F.col("total_fare").cast("double").alias("fare")), "ride_id", "left")
    return paid.groupBy("driver_id", "period_start").agg(
        F.max("end").alias("period_end"), F.count(F.lit(1)).alias("rides"), F.sum(F.coalesce("fare", F.lit(0.0))).alias("takings"))


def taxi_status_board(rides: DataFrame) -> DataFrame:
    """``taxi_id, status, since, ride_id, driver_id, lon, lat``: each taxi's latest event.

    The latest event is the maximum of a struct, so the boards of any parts of a feed can be
    merged by taking the maximum again.
    """
    free = ~F.col("is_start")
    event = F.struct(event_time().alias("since"), free.alias("free"), "ride_id", "driver_id",
                     F.when(free, F.col("end_lon")).otherwise(F.col("start_lon")).alias("lon"),
                     F.when(free, F.col("end_lat")).otherwise(F.col("start_lat")).alias("lat"))
    return rides.groupBy("taxi_id").agg(F.max(event).alias("e")).select(
        "taxi_id", F.when(F.col("e.free"), "free").otherwise("occupied").alias("status"), "e.since", "e.ride_id",
        "e.driver_id", "e.lon", "e.lat")


def trips(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride: its first START to arrive, or without one its END, its end and its last fare."""
    def in_order(columns: list[str]) -> list[Column]:
        # Null comes last in a minimum.
        return [c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]

    told = [c for c in rides.columns if c != "arrival_time"]
    row = F.struct("arrival_time", *in_order(told))
    found = rides.groupBy("ride_id").agg(
        F.coalesce(F.min(F.when(F.col("is_start"), row)), F.min(F.when(~F.col("is_start"), row))).alias("r"),
        F.min(F.when(~F.col("is_start"), row)).alias("e"))
    last = fares.groupBy("ride_id").agg(F.max(F.struct("arrival_time", "total_fare", "tip", "tolls", "payment_type")).alias("f"))
    return found.join(last, "ride_id", "left").select(
        "ride_id", "r.driver_id", "r.taxi_id", "r.start_time", "e.end_time", "r.start_lon", "r.start_lat", "r.end_lon",
        "r.end_lat", "r.passenger_cnt", "f.payment_type", "f.tip", "f.tolls", "f.total_fare")


def pickup_demand_forecast(rides: DataFrame, grid: Grid = NYC, zone: int = 10, faith: float = 3.0) -> DataFrame:
    """``zone_x, zone_y, hour, pickups, forecast`` for the last 168 hours, from what came before.

    A zone's hour is expected to be like the same hour of earlier weeks. Few pickups make that
    a poor guess, so it counts together with ``faith`` weeks of the zone's usual share of the
    city's pickups in that hour.
    """
    lon, lat = F.col("start_lon").cast("double"), F.col("start_lat").cast("double")
    x = F.floor((-grid.west - F.abs(lon)) / grid.lon_step)
    y = F.floor((grid.north - lat) / grid.lat_step)
    counts = (rides_by_phase(rides, True).where(in_box_predicate("start_lon", "start_lat", grid))
              .groupBy(F.floor(x / zone).cast("int").alias("zone_x"), F.floor(y / zone).cast("int").alias("zone_y"),
                       F.floor(F.unix_seconds("start_time") / 3600).alias("h"))
              .agg(F.count_distinct("ride_id").alias("pickups")))
    first, last = counts.agg(F.min("h"), F.max("h")).first()
    if last is None:
        first = last = 0
    edge = last - 168
    history = counts.where(F.col("h") <= edge).withColumn("slot", F.pmod("h", F.lit(168)))
    zones = history.groupBy("zone_x", "zone_y").agg(F.sum("pickups").alias("in_zone"))
    profile = history.groupBy("slot").agg(F.sum("pickups").alias("in_slot"))
    seen = history.groupBy("zone_x", "zone_y", "slot").agg(F.sum("pickups").alias("seen"))
    week = zones.select("*", F.explode(F.sequence(F.lit(edge + 1), F.lit(last))).alias("h")).withColumn("slot", F.pmod("h", F.lit(168)))
    # Weeks of history that hold the hour, all hours of the feed counted.
    weeks = F.floor((F.col("h") - first) / 168)
    total = Window.partitionBy("h")
    usual = F.col("in_zone") / F.sum("in_zone").over(total) * F.coalesce("in_slot", F.lit(0)) / F.greatest(weeks, F.lit(1))
    return (week.join(profile, "slot", "left").join(seen, ["zone_x", "zone_y", "slot"], "left")
            .join(counts, ["zone_x", "zone_y", "h"], "left")
            .select("zone_x", "zone_y", F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
                    F.coalesce("pickups", F.lit(0)).alias("pickups"),
                    ((F.coalesce("seen", F.lit(0)) + faith * usual) / (weeks + faith)).alias("forecast")))
