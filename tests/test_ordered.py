"""Bucketed ordered operators equal plain per-key windows, hot keys included."""

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import (previous_row, running_best, running_sum, sequence_number,
                                        top_k_per_group)


def _data(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 20)   # key 0 is hot
        rows.append((key, rnd.randint(0, 500), i, rnd.choice([None, rnd.randint(0, 50)])))
    return spark.createDataFrame(rows, "k long, t long, id long, v long")


def test_sequence_number_matches_row_number(spark):
    df = _data(spark)
    got = sequence_number(df, ["k"], ["t", "id"], F.floor(F.col("t") / 37), "seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    cols = ["k", "id", "seq"]
    a = got.select(cols).toPandas().sort_values(cols).reset_index(drop=True)
    b = want.select(cols).toPandas().sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_running_best_matches_brute_force(spark):
    df = _data(spark).where(F.col("v").isNotNull())
    got = running_best(df, ["k"], ["t", "id"], F.floor(F.col("t") / 50), "v", "id",
                       "best_v", "best_id", seq="seq").toPandas()
    pdf = df.toPandas().sort_values(["k", "t", "id"])
    want = []
    for k, g in pdf.groupby("k"):
        best = None
        for seq, r in enumerate(g.itertuples(index=False), 1):
            if best is None or r.v > best[0]:
                best = (r.v, r.id)
            want.append((k, seq, r.id, best[0], best[1]))
    got_rows = sorted(zip(got.k, got.seq, got.id, got.best_v, got.best_id))
    assert got_rows == sorted(want)


def test_previous_row_crosses_buckets(spark):
    df = _data(spark)
    got = previous_row(df, ["k"], ["t", "id"], F.floor(F.col("t") / 13), ["id", "v"]).toPandas()
    pdf = df.toPandas().sort_values(["k", "t", "id"])
    pdf["prev_id"] = pdf.groupby("k")["id"].shift()
    want = dict(zip(pdf.id, pdf.prev_id))
    for i, p in zip(got.id, got.prev_id):
        assert (pd.isna(p) and pd.isna(want[i])) or p == want[i]


def test_running_sum_matches_window(spark):
    df = _data(spark)
    got = running_sum(df, ["k"], ["t", "id"], F.floor(F.col("t") / 29), "v", "total")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("total", F.coalesce(F.sum("v").over(w), F.lit(0)))
    cols = ["k", "id", "total"]
    a = got.select(cols).toPandas().sort_values(cols).reset_index(drop=True)
    b = want.select(cols).toPandas().sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_top_k_matches_single_ranking(spark):
    df = _data(spark, n=5000)
    order = [F.col("t").desc(), F.col("id")]
    got = top_k_per_group(df, ["k"], order, 3, spread_by="id", buckets=7).select("k", "rank", "id")
    w = Window.partitionBy("k").orderBy(*order)
    want = (df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
            .select("k", F.col("rank").cast("int"), "id"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hourly_leader_does_not_depend_on_the_id_ranges(spark):
    from eventide.operators.fares import running_hourly_leader
    # Many ties, ids on both sides of the cuts and of zero.
    rows = [(hour, driver, float(driver * 7 % 5)) for hour in range(3) for driver in range(-20, 40, hour + 1)]
    want = []
    for hour, driver, tips in rows:
        lead = max((t, -d) for h, d, t in rows if h == hour and d <= driver)
        want.append((hour, driver, tips, -lead[1], lead[0]))
    hourly = spark.createDataFrame(rows, "window_end int, driver_id long, tips double")
    for drivers in (1, 7, 10_000):
        assert sorted(map(tuple, running_hourly_leader(hourly, drivers).collect())) == sorted(want)
