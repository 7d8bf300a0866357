"""Grid analytics over ride events: heat map, flows, headings, distances, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.geo import (NYC, Grid, cell_centre_lat, cell_centre_lon, flat_km,
                                    heading)
from eventide.operators.ordered import top_k_per_group
from eventide.operators.rides import starts_in_box, with_position_phase


def pickup_heatmap(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """START events per pickup cell, placed at the cell centre."""
    counts = starts_in_box(rides, grid).groupBy(F.col("start_cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("rides"))
    return counts.select("cell", cell_centre_lon("cell", grid).alias("lon"),
                         cell_centre_lat("cell", grid).alias("lat"), "rides")


def cell_to_cell_flows(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Origin-destination matrix of START events in the box."""
    return (starts_in_box(rides, grid).groupBy("start_cell", "end_cell")
            .agg(F.count(F.lit(1)).alias("rides")))


def top_pickup_cells_per_hour(rides: DataFrame, k: int = 3, grid: Grid = NYC) -> DataFrame:
    """The k busiest pickup cells of every hour, ranked by pickups then cell id.

    Pickups are first summed per (hour, cell) with map-side partial
    aggregation; the ranking is two-level (see ``top_k_per_group``).
    """
    counts = (starts_in_box(rides, grid)
              .groupBy(F.date_trunc("hour", "start_time").alias("hour"), "start_cell")
              .agg(F.count(F.lit(1)).alias("pickups")))
    ranked = top_k_per_group(counts, ["hour"], [F.col("pickups").desc(), F.col("start_cell")], k,
                             spread_by="start_cell")
    return ranked.select("hour", "rank", "start_cell", "pickups")


def ride_distances(rides: DataFrame, compat: bool = True) -> DataFrame:
    """Flat-earth length of every event's trip, from its start to its end."""
    return rides.select("ride_id", "is_start", "arrival_time",
                        flat_km("start_lon", "start_lat", "end_lon", "end_lat", compat)
                        .alias("km"))


def rides_near_point(rides: DataFrame, lon: float = -73.9947, lat: float = 40.750626,
                     radius_km: float = 1.0, compat: bool = True) -> DataFrame:
    """Events whose own position (pickup for START, drop-off for END) is near a point."""
    plon = F.lit(lon).cast("float").cast("double")
    plat = F.lit(lat).cast("float").cast("double")
    located = with_position_phase(rides)
    lat_d = F.col("pos_lat").cast("double")
    lon_d = F.col("pos_lon").cast("double")
    # Distance from the point, with the cosine taken at the event's latitude.
    cos_lat = F.cos(lat_d) if compat else F.cos(F.radians(lat_d))
    km = F.lit(110.25) * F.sqrt(F.pow(plat - lat_d, 2) + F.pow((plon - lon_d) * cos_lat, 2))
    return (located.withColumn("km", km)
            .where(F.col("km").isNotNull() & ~F.isnan("km") & (F.col("km") <= F.lit(radius_km)))
            .select("ride_id", "is_start", "arrival_time", "km"))


def ride_heading_profile(rides: DataFrame, compat: bool = True, grid: Grid = NYC) -> DataFrame:
    """START events in the box per compass heading; zero-length rides have none."""
    starts = starts_in_box(rides, grid).where(
        (F.col("start_lon") != F.col("end_lon")) | (F.col("start_lat") != F.col("end_lat")))
    return (starts.groupBy(heading("start_lon", "start_lat", "end_lon", "end_lat", compat)
                           .alias("heading"))
            .agg(F.count(F.lit(1)).alias("rides")))


def route_cell_rows(pairs: DataFrame, start: str = "start_cell", end: str = "end_cell",
                    corner: float = 0.05, columns: int = NYC.columns) -> DataFrame:
    """One row per (input row, cell) for the cells a straight line between two
    cell centres passes through; other columns are kept.

    Closed form, one grid column at a time: within column x the line covers
    rows from floor(lo) to ceil(hi) - 1, where lo and hi are its heights where
    it enters and leaves the column. Heights within ``corner`` of a row
    boundary snap onto it, so a line passing that close to a cell corner steps
    diagonally instead of clipping the corner cells. Two ``explode(sequence)``
    steps keep it in generated code; no Python and no lambda functions.
    """
    a, b = F.col(start), F.col(end)
    keep = list(pairs.columns)
    ends = pairs.select(*keep, F.pmod(a, F.lit(columns)).alias("__ax"),
                        F.floor(a / F.lit(columns)).alias("__ay"),
                        F.pmod(b, F.lit(columns)).alias("__bx"),
                        F.floor(b / F.lit(columns)).alias("__by"))
    west_first = (F.col("__ax") < F.col("__bx")) | (
        (F.col("__ax") == F.col("__bx")) & (F.col("__ay") <= F.col("__by")))
    ends = ends.select(*keep,
                       F.when(west_first, F.col("__ax")).otherwise(F.col("__bx")).alias("__sx"),
                       F.when(west_first, F.col("__ay")).otherwise(F.col("__by")).alias("__sy"),
                       F.when(west_first, F.col("__bx")).otherwise(F.col("__ax")).alias("__ex"),
                       F.when(west_first, F.col("__by")).otherwise(F.col("__ay")).alias("__ey"))
    ends = ends.withColumn("__k", F.when(F.col("__ex") > F.col("__sx"),
                                         (F.col("__ey") - F.col("__sy")) / (F.col("__ex") - F.col("__sx"))))
    by_column = ends.select(*keep, "__sx", "__sy", "__ex", "__ey", "__k",
                            F.explode(F.sequence("__sx", "__ex")).alias("__x"))
    # Heights where the line enters and leaves column x (cell centres at +0.5).
    u = (F.col("__x") - F.col("__sx")).cast("double")
    base = F.col("__sy") + F.lit(0.5)
    y_in = F.when(u == 0, base).otherwise(base + (u - F.lit(0.5)) * F.col("__k"))
    y_out = F.when(F.col("__x") == F.col("__ex"), F.col("__ey") + F.lit(0.5)).otherwise(
        base + (u + F.lit(0.5)) * F.col("__k"))
    heights = by_column.select(*keep, "__x", "__sy", "__ey", "__k",
                               y_in.alias("__yi"), y_out.alias("__yo"))

    def snap(name: str) -> F.Column:
        # floor(v + 0.5) instead of round(): round() on doubles goes through BigDecimal.
        v = F.col(name)
        r = F.floor(v + F.lit(0.5)).cast("double")
        return F.when(F.abs(v - r) < F.lit(corner), r).otherwise(v)

    snapped = heights.select(*keep, "__x", "__sy", "__ey", "__k",
                             snap("__yi").alias("__a"), snap("__yo").alias("__b"))
    lo, hi = F.least("__a", "__b"), F.greatest("__a", "__b")
    bounds = snapped.select(*keep, "__x", "__sy", "__ey", "__k",
                            lo.alias("__lo"), hi.alias("__hi"))
    vertical = F.col("__k").isNull()
    y_from = F.when(vertical, F.least("__sy", "__ey")).otherwise(F.floor("__lo"))
    y_to = F.when(vertical, F.greatest("__sy", "__ey")).otherwise(
        F.greatest(F.when(F.col("__hi") > F.col("__lo"), F.ceil("__hi") - 1)
                   .otherwise(F.floor("__lo")), F.floor("__lo")))
    rows = bounds.select(*keep, "__x", F.explode(F.sequence(y_from.cast("long"), y_to.cast("long")))
                         .alias("__y"))
    return rows.select(*keep, (F.col("__x") + F.lit(columns) * F.col("__y")).cast("int").alias("cell"))


def route_cell_traffic(rides: DataFrame, corner: float = 0.05, grid: Grid = NYC) -> DataFrame:
    """Rides whose straight path from pickup to drop-off crosses each cell.

    Each START in the box expands to the cells on its path, which are counted
    per cell with a partial aggregation in the same stage, so only
    per-partition counts are shuffled.
    """
    # Every ride expands to hundreds of cells: spread the (small) pairs over
    # the cluster first, so the expansion never runs in a few scan tasks.
    spark = rides.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = starts_in_box(rides, grid).select("start_cell", "end_cell").repartition(spread)
    cells = route_cell_rows(starts, corner=corner, columns=grid.columns)
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("rides"))
