"""Ride feed queries: cleansing, grid cells, durations, orderings and long-ride alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import rides as R
from eventide.operators.lateness import not_late, with_arrival_watermark
from eventide.plans.sql_parts import RIDE_BOX, cell, minute_watermarks, minutes, nan
from eventide.sources.tables import read_table

RIDE_OUT = R.RIDE_COLUMNS + ["arrival_time"]
ALERT_COLUMNS = ["ride_id", "start_time", "taxi_id", "driver_id", "start_lon", "start_lat"]


def _rides(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_rides")


def ride_cleansing_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Ride events whose pickup and drop-off both lie in the city box.

    With ``out`` the kept events are also written there as a Parquet table.
    """
    kept = R.cleanse_rides(_rides(spark, tables)).select(*RIDE_OUT)
    if out:
        kept.write.parquet(out)
        return spark.read.parquet(out)
    return kept


RIDE_CLEANSING_JOB_SQL = f"SELECT * FROM taxi_rides WHERE {RIDE_BOX}"


def ride_phase_filter(spark: SparkSession, tables: str, is_start: bool = True) -> DataFrame:
    """Only START events (default) or only END events."""
    return R.rides_by_phase(_rides(spark, tables), is_start).select(*RIDE_OUT)


RIDE_PHASE_FILTER_SQL = "SELECT * FROM taxi_rides WHERE is_start"


def ride_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with its event time: pickup for START, drop-off for END."""
    return R.with_event_time(_rides(spark, tables))


RIDE_EVENT_TIME_SQL = ("SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time "
                       "FROM taxi_rides")


def ride_grid_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Events in the box with the grid cells of pickup and drop-off."""
    return R.enrich_with_cells(_rides(spark, tables))


RIDE_GRID_ENRICHMENT_SQL = (f"SELECT *, {cell('start_')} AS start_cell, {cell('end_')} AS end_cell "
                            f"FROM taxi_rides WHERE {RIDE_BOX}")


def ride_duration_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Finished rides in the box: pickup cell and whole minutes."""
    return R.ride_durations(_rides(spark, tables)).select("ride_id", "start_cell", "minutes")


RIDE_DURATION_MINUTES_SQL = (f"SELECT ride_id, {cell('start_')} AS start_cell, {minutes()} AS minutes "
                             f"FROM taxi_rides WHERE NOT is_start AND {RIDE_BOX}")


def longest_ride_per_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Longest finished ride, in whole minutes, per pickup cell."""
    return R.longest_ride_per_cell(R.ride_durations(_rides(spark, tables)))


LONGEST_RIDE_PER_CELL_SQL = (f"SELECT start_cell, max(minutes) AS minutes FROM "
                             f"({RIDE_DURATION_MINUTES_SQL}) GROUP BY start_cell")


def cell_running_longest_ride(spark: SparkSession, tables: str) -> DataFrame:
    """Longest ride so far per pickup cell, one row per finished ride in arrival order."""
    return R.cell_running_longest_ride(_rides(spark, tables))


CELL_RUNNING_LONGEST_RIDE_SQL = f"""
WITH d AS (
  SELECT ride_id, arrival_time, {cell('start_')} AS start_cell, {minutes()} AS minutes
  FROM taxi_rides WHERE NOT is_start AND {RIDE_BOX}),
s AS (
  SELECT *, row_number() OVER (PARTITION BY start_cell ORDER BY arrival_time, ride_id) AS seq FROM d)
SELECT start_cell, seq, ride_id, minutes,
       arg_max(ride_id, minutes * 1e9 - seq) OVER w AS best_ride_id,
       max(minutes) OVER w AS best_minutes
FROM s WINDOW w AS (PARTITION BY start_cell ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def driver_running_event_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-driver event count, one row per event in arrival order."""
    return R.driver_running_event_count(_rides(spark, tables))


DRIVER_RUNNING_EVENT_COUNT_SQL = """
SELECT driver_id, ride_id, is_start, arrival_time,
       row_number() OVER (PARTITION BY driver_id ORDER BY arrival_time, ride_id, is_start DESC)
         AS running_count
FROM taxi_rides
"""


def ride_event_order(spark: SparkSession, tables: str) -> DataFrame:
    """Each driver's events numbered by event time, START before END, then ride id."""
    return R.ride_event_order(_rides(spark, tables))


RIDE_EVENT_ORDER_SQL = """
SELECT driver_id,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id) AS seq,
       ride_id, is_start, event_time
FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM taxi_rides)
"""


def ride_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ride events per driver, START and END alike."""
    return R.driver_event_counts(_rides(spark, tables))


RIDE_COUNT_JOB_SQL = "SELECT driver_id, count(*) AS ride_events FROM taxi_rides GROUP BY driver_id"


def ride_feed_validation(spark: SparkSession, tables: str, clean_out: str | None = None,
                         quarantine_out: str | None = None) -> DataFrame:
    """Every event with the first rule it breaks (null when it passes).

    With output paths the failing rows go to a quarantine table and the
    passing rows to a clean table; the checked rows are computed once.
    """
    checked = R.validate_rides(_rides(spark, tables))
    if clean_out or quarantine_out:
        from eventide.sinks.tables import split_write
        checked = split_write(checked, F.col("reason").isNull(), clean_out, quarantine_out)
    return checked.select("ride_id", "is_start", "arrival_time", "reason")


RIDE_FEED_VALIDATION_SQL = f"""
SELECT ride_id, is_start, arrival_time,
  CASE
    WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
      OR {nan('start_lon')} OR {nan('start_lat')} OR {nan('end_lon')} OR {nan('end_lat')}
      THEN 'null_position'
    WHEN NOT {RIDE_BOX} THEN 'outside_box'
    WHEN (is_start AND end_time <> TIMESTAMPTZ '1970-01-01 00:00:00+00')
      OR (NOT is_start AND end_time < start_time) THEN 'bad_end_time'
    WHEN passenger_cnt IS NULL OR passenger_cnt NOT BETWEEN 0 AND 6 THEN 'bad_passengers'
    WHEN row_number() OVER (PARTITION BY ride_id, is_start, start_time, end_time, start_lon, start_lat,
      end_lon, end_lat, passenger_cnt, taxi_id, driver_id, arrival_time) > 1 THEN 'repeat'
  END AS reason
FROM taxi_rides
"""


def ride_console_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Events rendered as the comma-joined lines the ride jobs print."""
    return R.console_lines(_rides(spark, tables))


def unclosed_rides(spark: SparkSession, tables: str, timeout_hours: float = 2.0) -> DataFrame:
    """Rides whose START has no END within the timeout of pickup (both ends included)."""
    return unclosed(_rides(spark, tables), timeout_hours, require_after_start=True)


def unclosed(rides: DataFrame, timeout_hours: float = 2.0,
             require_after_start: bool = True) -> DataFrame:
    """Interval anti-join: START events with no END in [start, start + timeout]."""
    limit = int(timeout_hours * 3_600_000_000)
    starts = R.first_arrival_per_ride(R.rides_by_phase(rides, True),
                                      ALERT_COLUMNS + ["arrival_time"]).select(*ALERT_COLUMNS)
    ends = R.rides_by_phase(rides, False).select(
        F.col("ride_id").alias("e_ride"), F.col("end_time").alias("e_end"))
    deadline = F.timestamp_micros(F.unix_micros("start_time") + F.lit(limit))
    cond = (starts["ride_id"] == ends["e_ride"]) & (ends["e_end"] <= deadline)
    if require_after_start:
        cond = cond & (ends["e_end"] >= starts["start_time"])
    return starts.join(ends, cond, "left_anti")


# A repeated START counts once: the first to arrive.
FIRST_START = "ORDER BY ride_id, arrival_time, start_time, taxi_id, driver_id, start_lon NULLS FIRST, start_lat NULLS FIRST"

UNCLOSED_RIDES_SQL = f"""
SELECT ride_id, start_time, taxi_id, driver_id, start_lon, start_lat
FROM (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start {FIRST_START}) s
WHERE NOT EXISTS (
  SELECT 1 FROM taxi_rides e WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND e.end_time BETWEEN s.start_time AND s.start_time + INTERVAL 2 HOURS)
"""


def _kept_ride_events(rides: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Ride events that are not late when they arrive, with arrival minute and watermark."""
    timed = R.with_event_time(rides)
    marked = with_arrival_watermark(timed, "event_time", "arrival_time", delay_ms)
    return marked.where(not_late("event_time"))


def long_ride_alerts_job(spark: SparkSession, tables: str, timeout_hours: float = 2.0) -> DataFrame:
    """Rides whose START sees no END within the timeout, under the streaming late rule.

    Rows at or behind the watermark when they arrive are left out; among the
    rest an END closes its ride when its end_time is at most start + timeout.
    """
    kept = _kept_ride_events(_rides(spark, tables)).drop("arrival_minute", "watermark", "event_time")
    return unclosed(kept, timeout_hours, require_after_start=False)


_KEPT_RIDES_SQL = f"""
  SELECT r.*, m.arrival_minute, m.watermark FROM
    (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
            date_trunc('minute', arrival_time) AS am FROM taxi_rides) r
    JOIN ({minute_watermarks("SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ev FROM taxi_rides", "ev", "arrival_time")}) m
      ON r.am = m.arrival_minute
  WHERE m.watermark IS NULL OR r.event_time > m.watermark
"""

LONG_RIDE_ALERTS_JOB_SQL = f"""
WITH k AS ({_KEPT_RIDES_SQL})
SELECT ride_id, start_time, taxi_id, driver_id, start_lon, start_lat
FROM (SELECT DISTINCT ON (ride_id) * FROM k WHERE is_start {FIRST_START}) s WHERE NOT EXISTS (
  SELECT 1 FROM k e WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND e.end_time <= s.start_time + INTERVAL 2 HOURS)
"""


def long_ride_alerts_any_end_cancels(spark: SparkSession, tables: str,
                                    timeout_hours: float = 2.0) -> DataFrame:
    """Long-ride alerts where any END arriving before the alert fires cancels it.

    A kept START's timer fires in the first arrival minute whose watermark
    reaches start + timeout (or after the last minute); a kept END of the ride
    arriving earlier or in that minute cancels the alert, whatever its time.
    The timer has fired before minute e exactly when the watermark of the
    minute preceding e has reached the deadline, so the rule needs only an
    equi-join of each ride's first END minute with the per-minute watermarks.
    """
    from eventide.operators.lateness import minute_watermarks_with_previous

    timed = R.with_event_time(_rides(spark, tables))
    marks = minute_watermarks_with_previous(timed, "event_time", "arrival_time")
    rows = timed.withColumn("arrival_minute", F.date_trunc("minute", "arrival_time"))
    kept = rows.join(marks, "arrival_minute", "left").where(not_late("event_time"))
    limit = int(timeout_hours * 3_600_000_000)
    starts = (R.first_arrival_per_ride(kept.where("is_start"), ALERT_COLUMNS + ["arrival_time"])
              .withColumn("deadline", F.timestamp_micros(F.unix_micros("start_time") + F.lit(limit)))
              .select(*ALERT_COLUMNS, "deadline"))
    first_end = (kept.where(~F.col("is_start")).groupBy("ride_id")
                 .agg(F.min("arrival_minute").alias("arrival_minute")))
    cancels = (first_end.join(marks.select("arrival_minute", "previous_watermark"),
                              "arrival_minute", "left")
               .select("ride_id", "previous_watermark", F.lit(True).alias("has_end")))
    out = starts.join(cancels, "ride_id", "left")
    alert = (F.col("has_end").isNull()
             | (F.col("previous_watermark").isNotNull()
                & (F.col("previous_watermark") >= F.col("deadline"))))
    return out.where(alert).select(*ALERT_COLUMNS)


LONG_RIDE_ALERTS_ANY_END_CANCELS_SQL = f"""
WITH k AS ({_KEPT_RIDES_SQL}),
marks AS ({minute_watermarks("SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ev FROM taxi_rides", "ev", "arrival_time")}),
s AS (SELECT DISTINCT ON (ride_id) * FROM k WHERE is_start {FIRST_START}),
f AS (SELECT s.ride_id, (SELECT min(arrival_minute) FROM marks
                         WHERE watermark >= s.start_time + INTERVAL 2 HOURS) AS fire_minute FROM s),
e AS (SELECT ride_id, min(arrival_minute) AS first_end FROM k WHERE NOT is_start GROUP BY ride_id)
SELECT s.ride_id, s.start_time, s.taxi_id, s.driver_id, s.start_lon, s.start_lat
FROM s JOIN f USING (ride_id) LEFT JOIN e USING (ride_id)
WHERE e.first_end IS NULL OR (f.fire_minute IS NOT NULL AND e.first_end > f.fire_minute)
"""


def late_ride_events_by_hour(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """Per hour of event time: ride events, and how many the streaming late rule drops.

    Monitors the ride feed's lateness: a row is late when its event time is at
    or behind the watermark in force when it arrives (arrival-minute batches).
    """
    timed = R.with_event_time(_rides(spark, tables))
    marked = with_arrival_watermark(timed, "event_time", "arrival_time", delay_ms)
    late = ~not_late("event_time")
    return (marked.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(late, True)).alias("late_events"),
                 F.count(F.when(late & F.col("is_start"), True)).alias("late_starts"),
                 F.count(F.when(late & ~F.col("is_start"), True)).alias("late_ends")))


LATE_RIDE_EVENTS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS events,
       count(*) FILTER (WHERE late) AS late_events,
       count(*) FILTER (WHERE late AND is_start) AS late_starts,
       count(*) FILTER (WHERE late AND NOT is_start) AS late_ends
FROM (SELECT r.*, coalesce(r.event_time <= m.watermark, false) AS late FROM
        (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
                date_trunc('minute', arrival_time) AS am FROM taxi_rides) r
        JOIN ({minute_watermarks("SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ev FROM taxi_rides", "ev", "arrival_time")}) m
          ON r.am = m.arrival_minute)
GROUP BY 1
"""
