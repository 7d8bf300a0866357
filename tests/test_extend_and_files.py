"""User-function operators equal their built-in forms; files and upserts round-trip."""

import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import cards, clicks, extend, fares, payments
from eventide.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root


def _tables(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_scalar_udf_equals_lookup(spark):
    got = extend.scalar_udf_column(spark, _tables("odd")).drop("pay_amount").toPandas()
    want = payments.province_lookup(spark, _tables("odd")).where("province IS NOT NULL").toPandas()
    assert_same_rows(got, want)
    by_sql = spark.sql("SELECT province_name(4) AS p").first().p
    assert by_sql == "Jiangxi"


def test_window_aggregate_equals_click_counts(spark):
    got = extend.window_aggregate_udf(spark, _tables("odd")).toPandas()
    want = clicks.click_counts(spark, _tables("odd")).toPandas()
    assert_same_rows(got, want)


def test_window_reduce_equals_hourly_tips(spark):
    got = extend.window_reduce_udf(spark, _tables()).toPandas()
    want = fares.hourly_tips(spark, _tables()).toPandas()
    assert_same_rows(got, want)


def test_window_apply_equals_grouped_aggregate(spark):
    got = extend.window_apply_udf(spark, _tables("odd")).toPandas()
    f = read_table(spark, _tables("odd"), "taxi_fares")
    want = (f.groupBy("driver_id", F.window("start_time", "1 hour").end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("fares"),
                 F.coalesce(F.sum(F.col("tip").cast("double")), F.lit(0.0)).alias("tips"),
                 F.max(F.col("tip").cast("double")).alias("max_tip"))).toPandas()
    assert_same_rows(got, want)


def test_window_apply_meets_each_group_once(spark):
    rows = [(k, s, v) for k in (None, 1, 2) for s in (None, 0, 1800, 3600, 9000) for v in range(7)]
    df = spark.createDataFrame(rows, "k long, s long, v long").selectExpr(
        "k", "timestamp_seconds(s) AS at", "v")

    def whole(key, start, end, group):
        return {"k": None if pd.isna(key) else int(key), "start": start, "n": len(group), "total": int(group["v"].sum())}

    def framed(*group):
        return pd.DataFrame([whole(*group)])

    want = df.selectExpr("k", "date_trunc('hour', at) AS start", "v").groupBy("k", "start").agg(
        F.count("v").alias("n"), F.sum("v").alias("total")).toPandas()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for most in ("1", "5", "7", before):
            spark.conf.set(size, most)
            for fn in (whole, framed):
                got = extend.X.window_apply(df, "k", "at", "1 hour", fn, "k long, start timestamp, n long, total long")
                assert_same_rows(got.toPandas(), want)
    finally:
        spark.conf.set(size, before)


def test_flat_map_equals_native(spark):
    got = extend.flat_map_rows_udf(spark, _tables("odd")).toPandas()
    want = extend.flat_map_rows_native(read_table(spark, _tables("odd"), "taxi_rides")).toPandas()
    assert_same_rows(got, want)


def test_keyed_process_equals_fraud_rule(spark):
    for name in ("sf0.01", "odd"):
        got = extend.keyed_process_udf(spark, _tables(name)).toPandas()
        want = cards.fraud_detection_job(spark, _tables(name)).toPandas()
        assert_same_rows(got, want)


def test_processing_time_alerts_follow_arrival_order(spark):
    got = extend.fraud_alerts_processing_time(spark, _tables("sf0.01")).toPandas()
    tx = read_table(spark, _tables("sf0.01"), "card_transactions").dropDuplicates(["tx_id"]).toPandas()
    tx = tx.sort_values(["account_id", "tx_id"])
    tx["prev_amount"] = tx.groupby("account_id")["amount"].shift()
    tx["prev_id"] = tx.groupby("account_id")["tx_id"].shift()
    want = tx[(tx.prev_amount < 1.0) & (tx.amount > 500.0)]
    assert sorted(zip(got.small_tx_id, got.large_tx_id)) == sorted(
        zip(want.prev_id.astype("int64"), want.tx_id))


def test_upserts_keep_other_keys_and_replace_their_own(spark):
    from eventide.sinks.upsert import compact, read_current, write_batch
    path = f"{spark.conf.get('spark.checkpoint.dir')}/test-upsert-{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(2, "c"), (3, None)], "id int, v string")
    write_batch(first, path)
    write_batch(second, path)
    write_batch(second, path)
    want = [(1, "a"), (2, "c"), (3, None)]
    assert sorted(map(tuple, read_current(spark, path, ["id"]).collect())) == want
    compact(spark, path, ["id"], f"{path}-compact")
    assert spark.read.parquet(f"{path}-compact").count() == 3
    # A stream with a new checkpoint counts its batches from 0 again; its rows still win.
    write_batch(first, f"{path}-compact")
    assert sorted(map(tuple, read_current(spark, f"{path}-compact", ["id"]).collect())) == [(1, "a"), (2, "b"), (3, None)]


def test_spend_merge_twice_is_the_same(spark):
    from eventide.operators.spend import merge_by_key
    from eventide.plans import transactions
    once = transactions.spend_report_upsert(spark, _tables("odd"))
    updates = transactions.spend_by_floored_hour(spark, _tables("odd"))
    twice = merge_by_key(once, updates, ["account_id", "log_ts"])
    assert_same_rows(twice.toPandas(), once.toPandas())
