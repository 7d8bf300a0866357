"""City box, grid cells, flat-earth distance and heading as Column expressions.

Coordinates arrive as 32-bit floats. Every test widens them exactly to double
before comparing with the double bounds, so float -73.7 and -74.05 fall just
outside the box while 40.5 and 41.0 stay inside. Nulls and NaN never pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A lon/lat box cut into cells of fixed size, numbered x + columns * y.

    Defaults: the New York City box (lon -74.05..-73.7, lat 40.5..41.0) with
    cells of 0.0014 degrees of longitude by 0.00125 of latitude, 250 columns.
    """

    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    lon_step: float = 0.0014
    lat_step: float = 0.00125
    columns: int = 250


NYC = Grid()

# Kilometres per degree of latitude used by the flat-earth distance.
KM_PER_DEGREE = 110.25


def _d(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def float_range(lo: float, hi: float) -> tuple[float, float]:
    """Float32 bounds equivalent to a double range for float inputs.

    For any 32-bit float f: lo <= double(f) <= hi exactly when
    flo <= f <= fhi. Comparing the float column with float literals keeps the
    predicate pushable to the Parquet scan (no cast on the column).
    """
    flo, fhi = np.float32(lo), np.float32(hi)
    if float(flo) < lo:
        flo = np.nextafter(flo, np.float32(np.inf))
    if float(fhi) > hi:
        fhi = np.nextafter(fhi, np.float32(-np.inf))
    return float(flo), float(fhi)


def _between(col: Column, lo: float, hi: float, float_input: bool) -> Column:
    # NaN compares above every number in Spark, so the upper bound rejects it;
    # a null gives null, which a filter drops.
    if float_input:
        flo, fhi = float_range(lo, hi)
        return (col >= F.lit(flo).cast("float")) & (col <= F.lit(fhi).cast("float"))
    return (col.cast("double") >= F.lit(lo)) & (col.cast("double") <= F.lit(hi))


def in_box_predicate(lon: Column | str, lat: Column | str, grid: Grid = NYC,
                     float_input: bool = True) -> Column:
    """Filter predicate: the point lies in the box, edges included (null for null input).

    ``float_input`` states that the columns are 32-bit floats widened exactly
    to double: the test then runs on the floats themselves and reaches the
    Parquet scan.
    """
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return (_between(lon_c, grid.west, grid.east, float_input)
            & _between(lat_c, grid.south, grid.north, float_input))


def in_box(lon: Column | str, lat: Column | str, grid: Grid = NYC,
           float_input: bool = True) -> Column:
    """True when the point lies in the box, edges included; null/NaN give false."""
    return F.coalesce(in_box_predicate(lon, lat, grid, float_input), F.lit(False))


def ride_in_box(grid: Grid = NYC) -> Column:
    """Both ends of a ride event inside the box (the ride cleansing rule), as a filter."""
    return (in_box_predicate("start_lon", "start_lat", grid)
            & in_box_predicate("end_lon", "end_lat", grid))


def cell_x(lon: Column | str, grid: Grid = NYC) -> Column:
    # West of Greenwich abs(lon) equals -lon, so this is the distance from the west edge.
    return F.floor((F.lit(-grid.west) - F.abs(_d(lon))) / F.lit(grid.lon_step))


def cell_y(lat: Column | str, grid: Grid = NYC) -> Column:
    # Unclamped: latitude exactly on the south edge lands one row past the grid.
    return F.floor((F.lit(grid.north) - _d(lat)) / F.lit(grid.lat_step))


def cell_id(lon: Column | str, lat: Column | str, grid: Grid = NYC) -> Column:
    return (cell_x(lon, grid) + F.lit(grid.columns) * cell_y(lat, grid)).cast("int")


def cell_centre_lon(cell: Column | str, grid: Grid = NYC) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    x = F.pmod(c, F.lit(grid.columns))
    return -(F.lit(-grid.west) - (x + F.lit(0.5)) * F.lit(grid.lon_step))


def cell_centre_lat(cell: Column | str, grid: Grid = NYC) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    y = F.floor(c / F.lit(grid.columns))
    return F.lit(grid.north) - (y + F.lit(0.5)) * F.lit(grid.lat_step)


def _cos_lat(lat: Column, compat: bool) -> Column:
    # compat keeps the historic behaviour of feeding degrees to cos() as radians.
    return F.cos(lat) if compat else F.cos(F.radians(lat))


def flat_km(lon1, lat1, lon2, lat2, compat: bool = True) -> Column:
    """Flat-earth distance; the cosine uses the second point's latitude."""
    dlat = _d(lat2) - _d(lat1)
    dlon = _d(lon2) - _d(lon1)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + F.pow(dlon * _cos_lat(_d(lat2), compat), 2))


def heading(lon1, lat1, lon2, lat2, compat: bool = True) -> Column:
    """Compass bucket 0..359: east about 359, south 89, west 179, north 269.

    With compat the cosine takes the start latitude in degrees as radians,
    which in New York is negative and gives the compass above. Without compat
    the factor is -cos(radians(lat)) so that the same compass holds anywhere.
    """
    dlat = _d(lat2) - _d(lat1)
    dlon = _d(lon2) - _d(lon1)
    factor = F.cos(_d(lat1)) if compat else -F.cos(F.radians(_d(lat1)))
    return (F.degrees(F.atan2(dlat, dlon * factor)).cast("int") + F.lit(179)).cast("int")
