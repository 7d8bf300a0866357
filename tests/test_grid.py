"""Grid maths: route cells, headings and distances against plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.geo import flat_km, heading
from eventide.operators.grid import route_cell_rows

COLUMNS = 250


def _cells(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                               "id long, start_cell int, end_cell int")
    got = {}
    for r in route_cell_rows(df).collect():
        got.setdefault(r.id, set()).add(r.cell)
    return got


def test_route_hand_cases(spark):
    got = _cells(spark, [(250, 1), (0, 2), (0, 500), (5, 5), (0, 3 + 250)])
    assert got[0] == {250, 1}          # diagonal through a corner
    assert got[1] == {0, 1, 2}         # along a row
    assert got[2] == {0, 250, 500}     # along a column
    assert got[3] == {5}               # zero length
    assert got[4] == {0, 1, 252, 253}  # shallow slope


def _sampled(sx, sy, ex, ey, corner=0.05):
    """Cells met by dense samples of the centre-to-centre segment, away from corners."""
    cells = set()
    steps = 4000
    for k in range(steps + 1):
        t = k / steps
        x = sx + 0.5 + (ex - sx) * t
        y = sy + 0.5 + (ey - sy) * t
        near_x = abs(x - round(x)) < 1e-9
        near_y = abs(y - round(y)) < corner
        if near_x or near_y:
            continue
        cells.add(math.floor(x) + COLUMNS * math.floor(y))
    return cells


def test_route_cells_cover_the_segment(spark):
    rnd = random.Random(4)
    pairs = []
    while len(pairs) < 40:
        sx, sy, ex, ey = (rnd.randint(0, 30) for _ in range(4))
        pairs.append((sx + COLUMNS * sy, ex + COLUMNS * ey))
    got = _cells(spark, pairs)
    for i, (a, b) in enumerate(pairs):
        sx, sy, ex, ey = a % COLUMNS, a // COLUMNS, b % COLUMNS, b // COLUMNS
        sampled = _sampled(sx, sy, ex, ey)
        assert sampled <= got[i], (a, b, sampled - got[i])
        assert a in got[i] and b in got[i]
        # A 4- or 8-connected path never needs more cells than |dx| + |dy| + 1.
        assert len(got[i]) <= abs(ex - sx) + abs(ey - sy) + 1


@pytest.mark.parametrize("compat", [True, False])
def test_distance_and_heading_match_python(spark, compat):
    pts = [(-73.99, 40.75, -73.95, 40.78), (-73.98, 40.70, -74.01, 40.69), (-73.9, 40.8, -73.9, 40.9)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(flat_km("a", "b", "c", "d", compat).alias("km"),
                     heading("a", "b", "c", "d", compat).alias("h")).collect()
    for (lon1, lat1, lon2, lat2), r in zip(pts, rows):
        cos = math.cos(lat2) if compat else math.cos(math.radians(lat2))
        assert r.km == pytest.approx(110.25 * math.sqrt((lat2 - lat1) ** 2 + ((lon2 - lon1) * cos) ** 2))
        f = math.cos(lat1) if compat else -math.cos(math.radians(lat1))
        assert r.h == int(math.degrees(math.atan2(lat2 - lat1, (lon2 - lon1) * f))) + 179


def test_heading_compass_in_the_city(spark):
    # East about 359, south 89, west 179, north 269 (with the historic degrees-as-radians cosine).
    moves = [(0.01, 0.0), (0.0, -0.01), (-0.01, 0.0), (0.0, 0.01)]
    df = spark.createDataFrame([(-73.95, 40.75, -73.95 + dx, 40.75 + dy) for dx, dy in moves],
                               "a double, b double, c double, d double")
    got = [r.h for r in df.select(heading("a", "b", "c", "d").alias("h")).collect()]
    assert [abs(g - w) <= 1 for g, w in zip(got, [359, 89, 179, 269])] == [True] * 4
