"""Fleet queries: rides under way, idle time, use of taxis, work periods, status board, trips, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import fleet as FL
from eventide.plans.sql_parts import ts
from eventide.session import new_scratch_folder
from eventide.sinks.tables import load_into_table
from eventide.sources.tables import read_table

_ENDS = f"SELECT * REPLACE ({ts('start_time')} AS start_time, {ts('end_time')} AS end_time) FROM taxi_rides WHERE NOT is_start"


def _rides(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_rides")


def rides_under_way_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    """How many rides are under way at each minute."""
    return FL.rides_under_way_by_minute(_rides(spark, tables))


RIDES_UNDER_WAY_BY_MINUTE_SQL = f"""
SELECT minute, count(DISTINCT ride_id) AS rides
FROM (SELECT ride_id, end_time, unnest(generate_series(time_bucket(INTERVAL 1 MINUTE, start_time + INTERVAL 59999999 MICROSECONDS),
                                                       end_time, INTERVAL 1 MINUTE)) AS minute FROM ({_ENDS}))
WHERE minute < end_time GROUP BY minute
"""


def driver_shift_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """How often and how long each driver stood idle on each day."""
    return FL.driver_shift_gaps(_rides(spark, tables))


DRIVER_SHIFT_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT driver_id, {ts('start_time')} AS p FROM taxi_rides),
e AS (SELECT p.driver_id, p.p, max(r.end_time) AS e FROM p JOIN ({_ENDS}) r ON r.driver_id = p.driver_id AND r.start_time < p.p GROUP BY 1, 2),
g AS (SELECT *, (epoch_us(p) - epoch_us(e)) / 6e7 AS minutes FROM e
      WHERE e < p AND CAST(e AS DATE) = CAST(p AS DATE)
        AND NOT EXISTS (SELECT 1 FROM p q WHERE q.driver_id = e.driver_id AND q.p > e.e AND q.p < e.p))
SELECT driver_id, CAST(p AS DATE) AS day, count(*) AS gaps, sum(minutes) AS idle_minutes, max(minutes) AS longest_minutes
FROM g GROUP BY 1, 2
"""


def taxi_utilisation_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes with a passenger aboard per taxi and hour."""
    return FL.taxi_utilisation_by_hour(_rides(spark, tables))


TAXI_UTILISATION_BY_HOUR_SQL = f"""
WITH h AS (SELECT taxi_id, ride_id, start_time, end_time,
                  unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour
           FROM ({_ENDS}) WHERE end_time > start_time),
c AS (SELECT taxi_id, ride_id, hour, greatest(start_time, hour) AS a, least(end_time, hour + INTERVAL 1 HOUR) AS b FROM h WHERE end_time > hour),
m AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY taxi_id, hour ORDER BY a, b, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM c),
i AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY taxi_id, hour ORDER BY a, b, ride_id ROWS UNBOUNDED PRECEDING) AS island FROM m)
SELECT u.taxi_id, u.hour, u.busy_minutes, r.rides
FROM (SELECT taxi_id, hour, sum(len) / 6e7 AS busy_minutes
      FROM (SELECT taxi_id, hour, island, epoch_us(max(b)) - epoch_us(min(a)) AS len FROM i GROUP BY 1, 2, 3) GROUP BY 1, 2) u
JOIN (SELECT taxi_id, hour, count(DISTINCT ride_id) AS rides FROM c GROUP BY 1, 2) r USING (taxi_id, hour)
"""


def driver_work_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each driver's periods of work between rests of eight hours, with rides and takings."""
    return FL.driver_work_periods(_rides(spark, tables), read_table(spark, tables, "taxi_fares"))


DRIVER_WORK_PERIODS_SQL = f"""
WITH r AS (SELECT DISTINCT driver_id, ride_id, start_time, end_time FROM ({_ENDS}) WHERE end_time >= start_time),
b AS (SELECT DISTINCT driver_id, start_time AS period_start FROM r
      WHERE NOT EXISTS (SELECT 1 FROM r q WHERE q.driver_id = r.driver_id AND q.start_time < r.start_time
                        AND q.end_time > r.start_time - INTERVAL 8 HOURS)),
p AS (SELECT r.driver_id, r.ride_id, max(b.period_start) AS period_start, r.end_time
      FROM r JOIN b ON b.driver_id = r.driver_id AND b.period_start <= r.start_time GROUP BY r.driver_id, r.ride_id, r.start_time, r.end_time),
f AS (SELECT ride_id, CAST(arg_max(total_fare, {{'a': arrival_time, 't': total_fare}}) AS DOUBLE) AS fare FROM taxi_fares GROUP BY 1),
one AS (SELECT driver_id, period_start, ride_id, max(end_time) AS e FROM p GROUP BY 1, 2, 3)
SELECT driver_id, period_start, max(e) AS period_end, count(*) AS rides, sum(coalesce(fare, 0)) AS takings
FROM one LEFT JOIN f USING (ride_id) GROUP BY 1, 2
"""


def taxi_status_board(spark: SparkSession, tables: str) -> DataFrame:
    """Where each taxi is, occupied or free, and since when."""
    return FL.taxi_status_board(_rides(spark, tables))


TAXI_STATUS_BOARD_SQL = f"""
SELECT taxi_id, CASE WHEN is_start THEN 'occupied' ELSE 'free' END AS status, since, ride_id, driver_id, lon, lat
FROM (SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY since DESC, is_start, ride_id DESC, driver_id DESC,
                                   lon DESC NULLS LAST, lat DESC NULLS LAST) AS n
      FROM (SELECT *, {ts('CASE WHEN is_start THEN start_time ELSE end_time END')} AS since,
                   CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
                   CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM taxi_rides))
WHERE n = 1
"""


def trip_table_load(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """One trip per ride, loaded into the named ``table`` and read back.

    Running the job again with the same name leaves the table as it is. Without a name the trips
    go to a new table in the shared checkpoint folder.
    """
    location = None
    if table is None:
        location = new_scratch_folder(spark, "trips")
        table = location.rsplit("/", 1)[1].replace("-", "_")
    return load_into_table(FL.trips(_rides(spark, tables), read_table(spark, tables, "taxi_fares")), table, ["ride_id"], location)


_TRIP_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "arrival_time", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"))

TRIP_TABLE_LOAD_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY is_start DESC, {_TRIP_ORDER}) AS n,
                  row_number() OVER (PARTITION BY ride_id, is_start ORDER BY {_TRIP_ORDER}) AS k FROM taxi_rides),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrival_time DESC, total_fare DESC NULLS LAST,
        tip DESC NULLS LAST, tolls DESC NULLS LAST, payment_type DESC NULLS LAST) AS n FROM taxi_fares) WHERE n = 1)
SELECT r.ride_id, r.driver_id, r.taxi_id, {ts('r.start_time')} AS start_time, {ts('e.end_time')} AS end_time, r.start_lon, r.start_lat,
       r.end_lon, r.end_lat, r.passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare
FROM r LEFT JOIN (SELECT * FROM r WHERE NOT is_start AND k = 1) e ON e.ride_id = r.ride_id LEFT JOIN f ON f.ride_id = r.ride_id WHERE r.n = 1
"""


def pickup_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Pickups per city zone and hour of the last week, forecast from the weeks before."""
    return FL.pickup_demand_forecast(_rides(spark, tables))
