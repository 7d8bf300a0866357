"""Grid analytics queries over the ride feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import approx as AX
from eventide.operators import grid as G
from eventide.operators import rides as R
from eventide.plans.sql_parts import RIDE_BOX, cell, minutes
from eventide.sources.tables import read_table


def _rides(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_rides")


_STARTS = f"SELECT *, {cell('start_')} AS start_cell, {cell('end_')} AS end_cell FROM taxi_rides WHERE is_start AND {RIDE_BOX}"


def pickup_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """START events per pickup cell, placed at the cell centre."""
    return G.pickup_heatmap(_rides(spark, tables))


PICKUP_HEATMAP_SQL = f"""
SELECT start_cell AS cell, -(74.05e0 - (start_cell % 250 + 0.5e0) * 0.0014e0) AS lon,
       41.0e0 - (start_cell // 250 + 0.5e0) * 0.00125e0 AS lat, count(*) AS rides
FROM ({_STARTS}) GROUP BY start_cell
"""


def cell_to_cell_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Rides from each pickup cell to each drop-off cell."""
    return G.cell_to_cell_flows(_rides(spark, tables))


CELL_TO_CELL_FLOWS_SQL = f"SELECT start_cell, end_cell, count(*) AS rides FROM ({_STARTS}) GROUP BY 1, 2"


def top_pickup_cells_per_hour(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The three busiest pickup cells in every hour."""
    return G.top_pickup_cells_per_hour(_rides(spark, tables), k)


TOP_PICKUP_CELLS_PER_HOUR_SQL = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, start_cell, pickups FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY pickups DESC, start_cell) AS rank FROM (
    SELECT date_trunc('hour', start_time) AS hour, start_cell, count(*) AS pickups
    FROM ({_STARTS}) GROUP BY 1, 2))
WHERE rank <= 3
"""


def ride_distances(spark: SparkSession, tables: str, compat: bool = True) -> DataFrame:
    """Every event's flat-earth trip length in kilometres."""
    return G.ride_distances(_rides(spark, tables), compat)


RIDE_DISTANCES_SQL = """
SELECT ride_id, is_start, arrival_time,
  110.25e0 * sqrt(pow(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE), 2)
    + pow((CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * cos(CAST(end_lat AS DOUBLE)), 2)) AS km
FROM taxi_rides
"""


def rides_near_point(spark: SparkSession, tables: str, lon: float = -73.9947,
                     lat: float = 40.750626, radius_km: float = 1.0) -> DataFrame:
    """Events within ``radius_km`` of a point (pickup for START, drop-off for END)."""
    return G.rides_near_point(_rides(spark, tables), lon, lat, radius_km)


RIDES_NEAR_POINT_SQL = """
SELECT ride_id, is_start, arrival_time, km FROM (
  SELECT *, 110.25e0 * sqrt(pow(CAST(CAST(40.750626 AS FLOAT) AS DOUBLE) - la, 2)
             + pow((CAST(CAST(-73.9947 AS FLOAT) AS DOUBLE) - lo) * cos(la), 2)) AS km
  FROM (SELECT *, CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lo,
               CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS la FROM taxi_rides))
WHERE km IS NOT NULL AND CAST(km AS VARCHAR) <> 'nan' AND km <= 1.0
"""


def ride_heading_profile(spark: SparkSession, tables: str) -> DataFrame:
    """START events in the box per compass heading."""
    return G.ride_heading_profile(_rides(spark, tables))


RIDE_HEADING_PROFILE_SQL = f"""
SELECT CAST(trunc(degrees(atan2(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE),
         (CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * cos(CAST(start_lat AS DOUBLE))))) AS INTEGER)
         + 179 AS heading, count(*) AS rides
FROM taxi_rides WHERE is_start AND {RIDE_BOX} AND NOT (start_lon = end_lon AND start_lat = end_lat)
GROUP BY 1
"""


def route_cell_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Rides whose straight path from pickup to drop-off crosses each cell."""
    return G.route_cell_traffic(_rides(spark, tables))


def approx_distinct_drivers_per_cell_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct drivers picking up per cell and hour (HLL sketches)."""
    starts = R.starts_in_box(_rides(spark, tables))
    return AX.grouped_distinct(starts, ["start_cell", F.date_trunc("hour", "start_time").alias("hour")],
                               "driver_id", "drivers")


def approx_ride_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ride counts and approximate p50/p90/p99 minutes per pickup cell."""
    durations = R.ride_durations(_rides(spark, tables))
    return AX.grouped_quantiles(durations, "start_cell", "minutes",
                                {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def cell_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Damped random-walk score of every cell in the pickup-to-drop-off graph."""
    from eventide.operators.graph import pagerank, weighted_edges

    starts = R.starts_in_box(_rides(spark, tables))
    scores = pagerank(weighted_edges(starts, "start_cell", "end_cell"))
    return scores.select(F.col("node").alias("cell"), "score")


def pickup_hotspot_clusters(spark: SparkSession, tables: str, k: int = 8,
                            seed: int = 11) -> DataFrame:
    """k pickup hotspots by iterative centroid refinement (k-means on positions).

    Returns one row per hotspot: cluster, centre lon/lat, pickups and the mean
    distance of its pickups to the centre in kilometres (flat-earth, radians).
    """
    from eventide.operators.clusters import pickup_clusters

    return pickup_clusters(R.starts_in_box(_rides(spark, tables)), k, seed)


# Exact distinct drivers: the sketch estimate is checked against this within tolerance.
EXACT_DISTINCT_DRIVERS_PER_CELL_HOUR_SQL = f"""
SELECT start_cell, date_trunc('hour', start_time) AS hour, CAST(count(DISTINCT driver_id) AS DOUBLE) AS drivers
FROM ({_STARTS}) GROUP BY 1, 2
"""

# Exact quantiles (smallest value with at least q of the values at or below it).
EXACT_RIDE_DURATION_QUANTILES_SQL = f"""
SELECT start_cell, count(*) AS rides,
       CAST(quantile_disc(minutes, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(minutes, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(minutes, 0.99) AS DOUBLE) AS p99
FROM (SELECT {cell('start_')} AS start_cell, {minutes()} AS minutes FROM taxi_rides WHERE NOT is_start AND {RIDE_BOX})
GROUP BY start_cell
"""
