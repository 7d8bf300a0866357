"""Queries without exact SQL: clusters, the tip model and the top pages report."""

import os

import numpy as np

from eventide.functions.geo import NYC
from eventide.operators.rides import starts_in_box
from eventide.plans import clicks, fares, grid
from eventide.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_for


def _tables(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_hotspot_counts_follow_nearest_centre(spark):
    got = grid.pickup_hotspot_clusters(spark, _tables()).toPandas()
    assert len(got) == 8
    pts = starts_in_box(read_table(spark, _tables(), "taxi_rides")).select(
        "start_lon", "start_lat").toPandas().astype(float).to_numpy()
    assert got.pickups.sum() == len(pts)
    centres = got[["lon", "lat"]].to_numpy()
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    counts = np.bincount(nearest, minlength=len(centres))
    assert sorted(counts) == sorted(got.pickups)
    assert (got.lon.between(NYC.west, NYC.east) & got.lat.between(NYC.south, NYC.north)).all()


def test_tip_model_beats_chance_on_held_out_rides(spark):
    report = dict(fares.tip_given_model(spark, _tables()).toPandas().values)
    assert 0.0 <= report["held_out_accuracy"] <= 1.0
    assert report["held_out_auc"] > 0.6
    majority = max(report["held_out_base_rate"], 1 - report["held_out_base_rate"])
    assert report["held_out_accuracy"] >= majority - 0.02


def test_top_pages_equal_exact_counts(spark):
    for name in ("sf0.01", "odd"):
        got = clicks.approx_top_pages_per_day(spark, _tables(name)).toPandas()
        want = duck_for(_tables(name)).sql(clicks.EXACT_TOP_PAGES_PER_DAY_SQL).df()
        assert_same_rows(got, want)


def test_fare_arrival_delay_against_exact(spark):
    got = fares.fare_arrival_delay_by_hour(spark, _tables("odd")).toPandas()
    r = read_table(spark, _tables("odd"), "taxi_rides").where("is_start").toPandas()
    f = read_table(spark, _tables("odd"), "taxi_fares").toPandas()
    first = r.sort_values(["ride_id", "arrival_time", "start_time"]).groupby("ride_id").head(1)
    ff = f.groupby("ride_id").arrival_time.min().rename("fare_arrival").reset_index()
    j = first.merge(ff, on="ride_id")
    j["delay"] = (j.fare_arrival - j.arrival_time).dt.total_seconds()
    j["hour"] = j.start_time.dt.tz_localize(None).dt.floor("h") if j.start_time.dt.tz is not None \
        else j.start_time.dt.floor("h")
    assert got.rides.sum() == len(j)
    for row in got.itertuples(index=False):
        v = np.sort(j[j.hour == row.hour].delay.to_numpy())
        assert row.rides == len(v) and row.fare_first == int((v < 0).sum())
        assert abs(row.max_s - v[-1]) < 1e-6
        for q, est in ((0.5, row.p50_s), (0.99, row.p99_s)):
            rank = int(np.ceil(q * len(v)))
            lo, hi = np.searchsorted(v, est - 1e-9, "left") + 1, np.searchsorted(v, est + 1e-9, "right")
            assert lo - 0.01 * len(v) - 1 <= rank <= hi + 0.01 * len(v) + 1
