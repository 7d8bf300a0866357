"""Sketch estimates within their bounds; graph scores and linear fit against brute force."""

import os

import numpy as np
import pandas as pd

from eventide.operators.graph import pagerank, weighted_edges
from eventide.plans import cards, grid
from tests.conftest import data_root, duck_for


def _within(est, exact):
    est, exact = np.asarray(est, float), np.asarray(exact, float)
    small = exact < 10
    assert np.all(est[small] == exact[small])
    assert np.all(np.abs(est[~small] - exact[~small]) <= 0.05 * exact[~small])


def test_distinct_drivers_sketch(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = grid.approx_distinct_drivers_per_cell_hour(spark, tables).toPandas()
    want = duck_for(tables).sql(grid.EXACT_DISTINCT_DRIVERS_PER_CELL_HOUR_SQL).df()
    want["hour"] = want["hour"].dt.tz_localize(None) if want["hour"].dt.tz is not None else want["hour"]
    m = got.merge(want, on=["start_cell", "hour"], suffixes=("", "_x"))
    assert len(m) == len(got) == len(want)
    _within(m.drivers, m.drivers_x)


def test_distinct_accounts_sketch(spark):
    tables = os.path.join(data_root(), "odd")
    got = cards.approx_distinct_accounts_per_hour(spark, tables).toPandas()
    want = duck_for(tables).sql(cards.EXACT_DISTINCT_ACCOUNTS_PER_HOUR_SQL).df()
    want["hour"] = want["hour"].dt.tz_localize(None) if want["hour"].dt.tz is not None else want["hour"]
    m = got.merge(want, on="hour", suffixes=("", "_x"))
    assert len(m) == len(got) == len(want)
    _within(m.accounts, m.accounts_x)


def test_duration_quantiles_rank_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = grid.approx_ride_duration_quantiles(spark, tables).toPandas()
    from eventide.plans.sql_parts import RIDE_BOX, cell, minutes
    values = duck_for(tables).sql(
        f"SELECT {cell('start_')} AS c, {minutes()} AS m FROM taxi_rides WHERE NOT is_start AND {RIDE_BOX}").df()
    groups = {c: np.sort(g.m.to_numpy()) for c, g in values.groupby("c")}
    for r in got.itertuples(index=False):
        v = groups[r.start_cell]
        assert r.rides == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = int(np.ceil(q * len(v)))
            lo, hi = np.searchsorted(v, est, "left") + 1, np.searchsorted(v, est, "right")
            assert lo - 0.01 * len(v) - 1 <= exact_rank <= hi + 0.01 * len(v) + 1


def test_pagerank_against_dense_solve(spark):
    rng = np.random.default_rng(5)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 40, size=(300, 2))] + [(100, 101), (7, 7)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = pagerank(weighted_edges(df, "a", "b")).toPandas()
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        w[idx[a], idx[b]] += 1
    out = w.sum(1)
    dang = out == 0
    p = np.zeros_like(w)
    p[~dang] = w[~dang] / out[~dang][:, None]
    m = np.eye(n) - 0.85 * p.T - 0.85 * np.outer(np.ones(n) / n, dang.astype(float))
    r = np.linalg.solve(m, np.full(n, 0.15 / n))
    got_r = got.set_index("node").loc[nodes, "score"].to_numpy()
    assert np.allclose(got_r, r, rtol=1e-8, atol=1e-12)
    assert abs(got_r.sum() - 1) < 1e-9


def test_fare_model_recovers_known_coefficients(spark):
    from eventide.operators.models import linear_fit
    rng = np.random.default_rng(1)
    x1, x2 = rng.uniform(0, 10, 500), rng.uniform(0, 60, 500)
    y = 2.5 + 1.75 * x1 + 0.3 * x2
    df = spark.createDataFrame(pd.DataFrame({"km": x1, "minutes": x2, "y": y}))
    r = linear_fit(df, "km", "minutes", "y").first()
    assert np.allclose([r.a, r.b, r.c, r.r2], [2.5, 1.75, 0.3, 1.0], atol=1e-6) and r.n == 500
