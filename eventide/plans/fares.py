"""Fare feed queries: tip windows, late-data rules, joins with rides and fare models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import fares as FR
from eventide.operators.lateness import not_late, with_arrival_watermark
from eventide.plans.rides import FIRST_START
from eventide.plans.sql_parts import FINAL_FARES, RIDE_BOX, cell, minute_watermarks
from eventide.sources.tables import read_table

FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls",
                "total_fare", "arrival_time"]


def _fares(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_fares")


def _rides(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_rides")


def fare_tip_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Fares narrowed to driver and tip, the input of the tip jobs."""
    return FR.tip_projection(_fares(spark, tables))


FARE_TIP_PROJECTION_SQL = "SELECT driver_id, tip FROM taxi_fares"


def hourly_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Tips per driver per hour of fare time, labelled by the window end."""
    return FR.hourly_tips(_fares(spark, tables))


_HOURLY = """
  SELECT time_bucket(INTERVAL 1 HOUR, start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
         sum(CAST(tip AS DOUBLE)) AS tips
  FROM ({src}) WHERE tip IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TIPS_SQL = _HOURLY.format(src="SELECT * FROM taxi_fares")


def hourly_top_driver(spark: SparkSession, tables: str) -> DataFrame:
    """The driver with the most tips per hour; ties to the lowest driver id."""
    return FR.top_driver_per_window(FR.hourly_tips(_fares(spark, tables)))


_TOP = """
  SELECT window_end, driver_id, tips FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rn
    FROM ({hourly})) WHERE rn = 1
"""

HOURLY_TOP_DRIVER_SQL = _TOP.format(hourly=HOURLY_TIPS_SQL)


def running_hourly_leader(spark: SparkSession, tables: str) -> DataFrame:
    """Leader so far within each hour, drivers taken in id order."""
    return FR.running_hourly_leader(FR.hourly_tips(_fares(spark, tables)))


RUNNING_HOURLY_LEADER_SQL = f"""
SELECT window_end, driver_id, tips,
  arg_max(driver_id, [tips, -driver_id]) OVER w AS leader_id, max(tips) OVER w AS leader_tips
FROM ({HOURLY_TIPS_SQL})
WINDOW w AS (PARTITION BY window_end ORDER BY driver_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _marked_fares(fares: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Fares with the watermark in force when each arrived (arrival-minute batches)."""
    return with_arrival_watermark(fares, "start_time", "arrival_time", delay_ms)


def _hour_end(ts: str = "start_time") -> F.Column:
    return F.date_trunc("hour", ts) + F.expr("INTERVAL 1 HOUR")


def drop_late_events(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """Fares whose time is after the watermark in force when they arrive."""
    return (_marked_fares(_fares(spark, tables), delay_ms).where(not_late("start_time"))
            .select(*FARE_COLUMNS))


def dropped_late_fares(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """One-row report: how many fares the late rule drops."""
    marked = _marked_fares(_fares(spark, tables), delay_ms)
    return marked.agg(F.count(F.when(~not_late("start_time"), True)).alias("dropped"))


_MARKED_FARES = f"""
  SELECT f.*, m.watermark FROM
    (SELECT *, date_trunc('minute', arrival_time) AS am FROM taxi_fares) f
    JOIN ({minute_watermarks("SELECT * FROM taxi_fares", "start_time", "arrival_time")}) m
      ON f.am = m.arrival_minute
"""

DROP_LATE_EVENTS_SQL = f"""
SELECT {", ".join(FARE_COLUMNS)} FROM ({_MARKED_FARES})
WHERE watermark IS NULL OR start_time > watermark
"""


def timer_window_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly tips per driver, dropping every fare at or behind the watermark."""
    return FR.hourly_tips(drop_late_events(spark, tables))


TIMER_WINDOW_SUM_SQL = _HOURLY.format(src=DROP_LATE_EVENTS_SQL)


def hourly_tips_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top driver per hour, leaving out fares that arrive after their hour closed."""
    marked = _marked_fares(_fares(spark, tables))
    on_time = marked.where(not_late(_hour_end()))
    return FR.top_driver_per_window(FR.hourly_tips(on_time))


HOURLY_TIPS_JOB_SQL = _TOP.format(hourly=_HOURLY.format(src=f"""
  SELECT * FROM ({_MARKED_FARES})
  WHERE watermark IS NULL OR time_bucket(INTERVAL 1 HOUR, start_time) + INTERVAL 1 HOUR > watermark"""))


def daily_tip_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Drivers ranked per day by how many hours they led in tips."""
    return FR.daily_leaders(hourly_tips_job(spark, tables))


DAILY_TIP_LEADERS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hours_led DESC, tips DESC, driver_id) AS INTEGER) AS place
FROM (SELECT CAST(window_end - INTERVAL 1 HOUR AS DATE) AS day, driver_id, count(*) AS hours_led, sum(tips) AS tips
      FROM ({HOURLY_TIPS_JOB_SQL}) GROUP BY 1, 2)
"""


def late_fare_loss_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of fare time: fares, and the fares and tips lost to late arrival."""
    marked = _marked_fares(_fares(spark, tables)).withColumn("window_end", _hour_end())
    late = ~not_late("window_end")
    return marked.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("fares"),
        F.count(F.when(late, True)).alias("late_fares"),
        F.coalesce(F.sum(F.when(late, F.col("tip").cast("double"))), F.lit(0.0)).alias("late_tips"))


LATE_FARE_LOSS_BY_HOUR_SQL = f"""
SELECT window_end, count(*) AS fares, count(*) FILTER (WHERE late) AS late_fares,
       coalesce(sum(CAST(tip AS DOUBLE)) FILTER (WHERE late), 0.0) AS late_tips
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, start_time) + INTERVAL 1 HOUR AS window_end,
             coalesce(time_bucket(INTERVAL 1 HOUR, start_time) + INTERVAL 1 HOUR <= watermark, false) AS late
      FROM ({_MARKED_FARES}))
GROUP BY window_end
"""


def tip_rate_by_payment_type(spark: SparkSession, tables: str) -> DataFrame:
    """Share of rides tipped and the average tip per payment type."""
    return FR.tip_rate_by_payment_type(_fares(spark, tables))


TIP_RATE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS fares, count(*) FILTER (WHERE tip > 0) AS tipped,
       count(*) FILTER (WHERE tip > 0) / count(*) AS tip_rate, avg(CAST(tip AS DOUBLE)) AS avg_tip
FROM (SELECT CASE WHEN payment_type IS NULL OR trim(payment_type) = '' THEN 'UNKNOWN'
                  ELSE upper(trim(payment_type)) END AS payment_type, tip FROM ({FINAL_FARES}))
GROUP BY payment_type
"""


def rides_with_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a START event and a fare of the same ride."""
    return FR.rides_with_fares(_rides(spark, tables), _fares(spark, tables))


RIDES_WITH_FARES_SQL = """
SELECT r.ride_id, r.taxi_id, r.driver_id, r.start_time, r.passenger_cnt,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id WHERE r.is_start
"""


def rides_and_fares_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each ride's START paired once with its fare, in arrival order."""
    return FR.pair_once(_rides(spark, tables), _fares(spark, tables))


def ride_fare_join_with_expiry(spark: SparkSession, tables: str, wait: str = "2 hours") -> DataFrame:
    """Rides and fares paired as they arrive; what finds no partner within ``wait`` stays alone.

    The long-lived form, with its state and timers, is ``streaming.jobs.ride_fare_expiry_stream``.
    """
    return FR.pair_or_expire(_rides(spark, tables), _fares(spark, tables), wait)


RIDES_AND_FARES_JOB_SQL = """
WITH u AS (
  SELECT ride_id, 0 AS side, arrival_time, taxi_id, driver_id, start_time,
         CAST(NULL AS VARCHAR) AS payment_type, CAST(NULL AS FLOAT) AS tip,
         CAST(NULL AS FLOAT) AS tolls, CAST(NULL AS FLOAT) AS total_fare
  FROM taxi_rides WHERE is_start
  UNION ALL
  SELECT ride_id, 1, arrival_time, NULL, NULL, NULL, payment_type, tip, tolls, total_fare
  FROM taxi_fares),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS prev_side FROM u
  WINDOW w AS (PARTITION BY ride_id ORDER BY arrival_time, side, taxi_id NULLS FIRST,
               driver_id NULLS FIRST, start_time NULLS FIRST, payment_type NULLS FIRST,
               tip NULLS FIRST, tolls NULLS FIRST, total_fare NULLS FIRST)),
r AS (
  SELECT *, sum(CASE WHEN prev_side IS NULL OR prev_side = side THEN 1 ELSE 0 END)
              OVER (PARTITION BY ride_id ORDER BY rn) AS run FROM o),
p AS (SELECT *, row_number() OVER (PARTITION BY ride_id, run ORDER BY rn) AS pos FROM r)
SELECT a.ride_id,
       CASE WHEN a.side = 0 THEN a.taxi_id ELSE b.taxi_id END AS taxi_id,
       CASE WHEN a.side = 0 THEN a.driver_id ELSE b.driver_id END AS driver_id,
       CASE WHEN a.side = 0 THEN a.start_time ELSE b.start_time END AS start_time,
       CASE WHEN a.side = 1 THEN a.payment_type ELSE b.payment_type END AS payment_type,
       CASE WHEN a.side = 1 THEN a.tip ELSE b.tip END AS tip,
       CASE WHEN a.side = 1 THEN a.tolls ELSE b.tolls END AS tolls,
       CASE WHEN a.side = 1 THEN a.total_fare ELSE b.total_fare END AS total_fare,
       CASE WHEN a.side = 0 THEN a.arrival_time ELSE b.arrival_time END AS ride_arrival,
       CASE WHEN a.side = 1 THEN a.arrival_time ELSE b.arrival_time END AS fare_arrival
FROM p a JOIN p b ON a.ride_id = b.ride_id AND a.run = b.run AND b.pos = a.pos + 1
WHERE a.pos % 2 = 1
"""


def unmatched_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Fares whose ride never sent a START event."""
    return FR.unmatched_fares(_rides(spark, tables), _fares(spark, tables))


UNMATCHED_FARES_SQL = """
SELECT ride_id, count(*) AS fare_rows, min(arrival_time) AS first_arrival FROM taxi_fares f
WHERE NOT EXISTS (SELECT 1 FROM taxi_rides r WHERE r.is_start AND r.ride_id = f.ride_id)
GROUP BY ride_id
"""


def cell_hourly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, tips and rides per pickup cell and hour."""
    return FR.cell_hourly_revenue(_rides(spark, tables), _fares(spark, tables))


CELL_HOURLY_REVENUE_SQL = f"""
SELECT s.start_cell, s.hour, count(*) AS rides, sum(CAST(f.total_fare AS DOUBLE)) AS revenue,
       sum(coalesce(CAST(f.tip AS DOUBLE), 0.0)) AS tips
FROM (SELECT ride_id, {cell('start_')} AS start_cell, date_trunc('hour', start_time) AS hour
      FROM (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start AND {RIDE_BOX}
            ORDER BY ride_id, arrival_time, start_time, {cell('start_')})) s
JOIN ({FINAL_FARES}) f USING (ride_id)
GROUP BY s.start_cell, s.hour
"""


def driver_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per driver and day: rides started and closed, fares, tips and takings."""
    return FR.driver_daily_summary(_rides(spark, tables), _fares(spark, tables))


DRIVER_DAILY_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT ride_id, driver_id, CAST(start_time AS DATE) AS day
           FROM taxi_rides WHERE is_start),
e AS (SELECT DISTINCT ride_id FROM taxi_rides WHERE NOT is_start),
r AS (SELECT driver_id, day, count(*) AS started, count(e.ride_id) AS closed
      FROM s LEFT JOIN e USING (ride_id) GROUP BY driver_id, day),
f AS (SELECT driver_id, CAST(start_time AS DATE) AS day, count(*) AS fares,
             sum(coalesce(CAST(tip AS DOUBLE), 0.0)) AS tips, sum(CAST(total_fare AS DOUBLE)) AS takings
      FROM ({FINAL_FARES}) GROUP BY 1, 2)
SELECT coalesce(r.driver_id, f.driver_id) AS driver_id, coalesce(r.day, f.day) AS day,
       coalesce(started, 0) AS started, coalesce(closed, 0) AS closed, coalesce(fares, 0) AS fares,
       coalesce(tips, 0.0) AS tips, coalesce(takings, 0.0) AS takings
FROM r FULL JOIN f ON r.driver_id = f.driver_id AND r.day = f.day
"""


def best_tip_hour(spark: SparkSession, tables: str) -> DataFrame:
    """For every three hours, the driver who took the most tips within one of them."""
    return FR.best_tip_hour(_fares(spark, tables))


BEST_TIP_HOUR_SQL = """
WITH h AS (
  SELECT date_trunc('hour', CAST(timezone('UTC', start_time) AS TIMESTAMP)) AS hour, driver_id, sum(CAST(tip AS DOUBLE)) AS tips
  FROM taxi_fares WHERE tip IS NOT NULL GROUP BY 1, 2)
SELECT DISTINCT ON (span_start) span_start, span_start + INTERVAL 3 HOURS AS span_end, driver_id, tips
FROM (SELECT *, time_bucket(INTERVAL 3 HOURS, hour, TIMESTAMP '1970-01-01') AS span_start FROM h)
ORDER BY span_start, tips DESC, driver_id
"""


def fare_estimate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares fare estimate from trip km and minutes (one row)."""
    from eventide.operators.models import fare_training_rows, linear_fit

    rows = fare_training_rows(_rides(spark, tables), _fares(spark, tables))
    return linear_fit(rows, "km", "minutes", "y").select(
        F.col("a").alias("intercept"), F.col("b").alias("per_km"), F.col("c").alias("per_minute"),
        F.col("n").alias("rides"), "r2")


FARE_ESTIMATE_MODEL_SQL = f"""
WITH e AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start AND {RIDE_BOX}
           ORDER BY ride_id, arrival_time NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST,
                    start_lon, start_lat, end_lon, end_lat),
d AS (
  SELECT 110.25e0 * sqrt(pow(CAST(e.end_lat AS DOUBLE) - CAST(e.start_lat AS DOUBLE), 2)
           + pow((CAST(e.end_lon AS DOUBLE) - CAST(e.start_lon AS DOUBLE))
                 * cos(radians(CAST(e.end_lat AS DOUBLE))), 2)) AS x1,
         (epoch_us(e.end_time) - epoch_us(e.start_time)) / 60000000.0 AS x2,
         CAST(f.total_fare AS DOUBLE) - coalesce(CAST(f.tip AS DOUBLE), 0) - CAST(f.tolls AS DOUBLE) AS y
  FROM e JOIN ({FINAL_FARES}) f USING (ride_id)),
s AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             sum(x1*x1) - count(*)*avg(x1)*avg(x1) AS s11, sum(x2*x2) - count(*)*avg(x2)*avg(x2) AS s22,
             sum(x1*x2) - count(*)*avg(x1)*avg(x2) AS s12, sum(x1*y) - count(*)*avg(x1)*avg(y) AS s1y,
             sum(x2*y) - count(*)*avg(x2)*avg(y) AS s2y, sum(y*y) - count(*)*avg(y)*avg(y) AS syy FROM d),
c AS (SELECT *, (s1y*s22 - s2y*s12) / (s11*s22 - s12*s12) AS b,
             (s2y*s11 - s1y*s12) / (s11*s22 - s12*s12) AS c FROM s)
SELECT my - b*m1 - c*m2 AS intercept, b AS per_km, c AS per_minute, n AS rides,
       (b*s1y + c*s2y) / syy AS r2 FROM c
"""


def tip_given_model(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic model of P(tipped) from payment type, hour, km and minutes.

    Rows: the fitted weights per feature and the intercept, then held-out
    accuracy, area under the ROC curve and the base rate of tipping on a
    deterministic 20% split by ride id.
    """
    from eventide.operators.models import fare_training_rows, tip_model_report

    rows = fare_training_rows(_rides(spark, tables), _fares(spark, tables))
    return tip_model_report(rows)


def fare_arrival_delay_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of pickup: rides with a fare, fares that came first, p50/p99/max delay (s)."""
    return FR.fare_arrival_delay_by_hour(_rides(spark, tables), _fares(spark, tables))
