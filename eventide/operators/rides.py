"""Ride event operators: cleansing, phases, grid cells, durations and orderings.

A ride is two events with the same ``ride_id``: START (``is_start``) and END.
A START already carries the drop-off position and has ``end_time`` at the
epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.geo import NYC, Grid, cell_id, ride_in_box
from eventide.functions.timefmt import iso_utc, minutes_between, shortest_decimal
from eventide.operators.ordered import running_best, sequence_number

RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]

EPOCH = "1970-01-01 00:00:00"


def cleanse_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Keep events whose pickup and drop-off both lie in the box."""
    return rides.where(ride_in_box(grid))


def rides_by_phase(rides: DataFrame, is_start: bool = True) -> DataFrame:
    """Keep only START events (default) or only END events."""
    return rides.where(F.col("is_start") == F.lit(is_start))


def event_time() -> Column:
    """Pickup time for START, drop-off time for END."""
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", event_time())


def with_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    return rides.withColumns({
        "start_cell": cell_id("start_lon", "start_lat", grid),
        "end_cell": cell_id("end_lon", "end_lat", grid),
    })


def enrich_with_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Cleanse, then add the pickup and drop-off cells."""
    return with_cells(cleanse_rides(rides, grid), grid)


def ride_durations(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Finished rides in the box: pickup cell and whole minutes of duration."""
    ends = cleanse_rides(rides_by_phase(rides, False), grid)
    return ends.withColumns({
        "start_cell": cell_id("start_lon", "start_lat", grid),
        "minutes": minutes_between("start_time", "end_time"),
    })


def longest_ride_per_cell(durations: DataFrame) -> DataFrame:
    return durations.groupBy("start_cell").agg(F.max("minutes").alias("minutes"))


def driver_event_counts(rides: DataFrame) -> DataFrame:
    """Ride events per driver; START and END both count, repeats too."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("ride_events"))


def arrival_order(rides: DataFrame) -> list[Column]:
    """Arrival order: time, then ride id, then START before END."""
    return [F.col("arrival_time"), F.col("ride_id"), F.col("is_start").desc()]


def driver_running_event_count(rides: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Every intermediate per-driver event count, one row per event in arrival order."""
    b = F.date_trunc(_trunc_unit(bucket), "arrival_time")
    out = sequence_number(rides, ["driver_id"], arrival_order(rides), b, "running_count")
    return out.select("driver_id", "ride_id", "is_start", "arrival_time", "running_count")


def ride_event_order(rides: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Number each driver's events by event time, START before END, then ride id."""
    timed = with_event_time(rides)
    order = [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id")]
    b = F.date_trunc(_trunc_unit(bucket), "event_time")
    out = sequence_number(timed, ["driver_id"], order, b, "seq")
    return out.select("driver_id", "seq", "ride_id", "is_start", "event_time")


def cell_running_longest_ride(rides: DataFrame, grid: Grid = NYC,
                              bucket: str = "1 hour") -> DataFrame:
    """Longest ride so far per pickup cell, one row per finished ride in arrival order."""
    durations = ride_durations(rides, grid)
    order = [F.col("arrival_time"), F.col("ride_id")]
    b = F.date_trunc(_trunc_unit(bucket), "arrival_time")
    out = running_best(durations, ["start_cell"], order, b, value="minutes", holder="ride_id",
                       best_value="best_minutes", best_holder="best_ride_id", seq="seq")
    return out.select("start_cell", "seq", "ride_id", "minutes", "best_ride_id", "best_minutes")


def _trunc_unit(bucket: str) -> str:
    units = {"1 minute": "minute", "1 hour": "hour", "1 day": "day", "1 week": "week"}
    if bucket not in units:
        raise ValueError(f"bucket must be one of {sorted(units)}")
    return units[bucket]


def _position_problem() -> Column:
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    bad = F.lit(False)
    for c in coords:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c))
    return bad


def validate_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Every event with the first rule it breaks, or a null ``reason``.

    Rules in order: null_position, outside_box, bad_end_time, bad_passengers,
    repeat (second and later copies of an exact repeat).
    """
    epoch = F.lit(EPOCH).cast("timestamp")
    bad_end = F.when(F.col("is_start"), F.col("end_time") != epoch).otherwise(
        F.col("end_time") < F.col("start_time"))
    copies = Window.partitionBy(*RIDE_COLUMNS, "arrival_time").orderBy("ride_id")
    reason = (F.when(_position_problem(), F.lit("null_position"))
              .when(~F.coalesce(ride_in_box(grid), F.lit(False)), F.lit("outside_box"))
              .when(bad_end, F.lit("bad_end_time"))
              .when(F.col("passenger_cnt").isNull()
                    | ~F.col("passenger_cnt").between(0, 6), F.lit("bad_passengers"))
              .when(F.row_number().over(copies) > 1, F.lit("repeat")))
    return rides.withColumn("reason", reason)


def console_lines(rides: DataFrame) -> DataFrame:
    """Comma-joined text of each event: id, START/END, times, positions, counts."""
    def txt(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    fields = [
        F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        iso_utc("start_time"), iso_utc("end_time"),
        shortest_decimal("start_lon", "float"), shortest_decimal("start_lat", "float"),
        shortest_decimal("end_lon", "float"), shortest_decimal("end_lat", "float"),
        F.col("passenger_cnt").cast("string"),
        F.col("taxi_id").cast("string"), F.col("driver_id").cast("string"),
    ]
    return rides.select("ride_id", F.concat_ws(",", *[txt(f) for f in fields]).alias("line"))


def with_position_phase(rides: DataFrame) -> DataFrame:
    """The event's own position: pickup for START, drop-off for END."""
    return rides.withColumns({
        "pos_lon": F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon")),
        "pos_lat": F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat")),
    })


def first_arrival_per_ride(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ride_id: the first to arrive (then the smallest values) of ``columns``.

    A ride's repeated START counts once, as a stream keeps the first START it
    sees. A max/min over a struct aggregates map-side before the shuffle.
    """
    rest = [c for c in columns if c not in ("ride_id", "arrival_time")]
    first = F.min(F.struct("arrival_time", *rest)).alias("__first")
    return (events.groupBy("ride_id").agg(first)
            .select("ride_id", *[F.col(f"__first.{c}").alias(c) for c in ["arrival_time", *rest]]))


def starts_in_box(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """START events with both ends in the box, with their cells."""
    return enrich_with_cells(rides_by_phase(rides, True), grid)

