"""Streaming jobs replayed from files equal their batch forms for on-time data.

Inputs are staged in event-time order (so nothing is late) as several files,
one micro-batch each; a far-future heartbeat closes the last windows where
a job emits only closed windows. One test stops half way and restarts from
the checkpoint.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators import cards, clicks as C, fares as FR, spend
from eventide.plans.rides import unclosed
from eventide.schemas import TABLE_SCHEMAS
from eventide.sinks.upsert import read_current
from eventide.sources import feeds
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from tests.conftest import assert_same_rows, data_root
from tests.replay import slice_bounds, stage_in_arrival_order

FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
ONCE = {"availableNow": True}


def _extended(name, *extra):
    """A copy of a feed schema with extra (name, type) columns; the original stays untouched."""
    schema = StructType(list(TABLE_SCHEMAS[name].fields))
    for col, kind in extra:
        schema = schema.add(col, kind)
    return schema


def _scratch(spark, label):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{label}-{uuid.uuid4().hex[:10]}"


def _stream(spark, folder, name):
    return (spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def _stage(df, order_col, folder, slices=5):
    return stage_in_arrival_order(df, order_col, folder, slice_bounds(df, order_col, slices))


def _tables(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_spend_report_stream_with_restart(spark):
    feed = read_table(spark, _tables(), "transaction_feed")
    decoded = feeds.decode_transactions(feed)
    ordered = feed.join(decoded.select(*feeds.POSITION, "transaction_time").dropDuplicates(feeds.POSITION),
                        feeds.POSITION).withColumn("transaction_time",
                                                   F.coalesce("transaction_time", F.col("msg_time")))
    base = _scratch(spark, "spend")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    bounds = slice_bounds(ordered, "transaction_time", 6)
    first, rest = ordered.where(F.col("transaction_time") < bounds[2]), ordered.where(
        F.col("transaction_time") >= bounds[2])
    stage_in_arrival_order(first.drop("transaction_time"), "msg_time", src, [])
    q = jobs.spend_report_stream(_stream(spark, src, "transaction_feed"), out, ckpt, trigger=ONCE)
    q.awaitTermination()
    stage_in_arrival_order(rest.drop("transaction_time"), "msg_time", src, [])
    q = jobs.spend_report_stream(_stream(spark, src, "transaction_feed"), out, ckpt, trigger=ONCE)
    q.awaitTermination()
    got = read_current(spark, out, ["account_id", "log_ts"]).toPandas()
    want = spend.spend_by_floored_hour(feeds.valid_transactions(feed)).toPandas()
    assert_same_rows(got[["account_id", "log_ts", "amount"]], want[["account_id", "log_ts", "amount"]])


def test_click_count_stream_with_heartbeat(spark):
    feed = read_table(spark, _tables(), "click_feed")
    timed = feed.join(feeds.decode_clicks(feed).select(*feeds.POSITION, "click_time")
                      .dropDuplicates(feeds.POSITION), feeds.POSITION)
    ordered = timed.where(F.col("click_time").isNotNull())
    base = _scratch(spark, "clicks")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    _stage(ordered.withColumn("is_heartbeat", F.lit(False))
           .withColumnRenamed("click_time", "__order"), "__order", src)
    # The second heartbeat gives the replay a batch in which the last windows are released.
    for later in (FAR, FAR + dt.timedelta(days=1)):
        beat = spark.createDataFrame([(-1, 0, None, later, True)],
                                     "topic_partition int, msg_offset long, msg_value string, "
                                     "msg_time timestamp, is_heartbeat boolean")
        beat.withColumn("__order", F.col("msg_time")).write.mode("append").parquet(src)
    schema = _extended("click_feed", ("is_heartbeat", "boolean"), ("__order", "timestamp"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src).drop("__order")
    jobs.click_count_stream(stream, out, ckpt, trigger=ONCE).awaitTermination()
    got = spark.read.parquet(out).select("window_start", "window_end", "page", "count").toPandas()
    want = C.click_counts(feeds.valid_clicks(feed)).toPandas()
    assert_same_rows(got, want)


def test_fraud_alert_stream(spark):
    tx = read_table(spark, _tables("sf0.01"), "card_transactions")
    base = _scratch(spark, "fraud")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    _stage(tx, "ts", src, 4)
    # Alerts come out once the watermark has passed them.
    for later in (FAR, FAR + dt.timedelta(days=1)):
        spark.createDataFrame([(-1, -1, later, None)], TABLE_SCHEMAS["card_transactions"]).write.mode("append").parquet(src)
    jobs.fraud_alert_stream(_stream(spark, src, "card_transactions"), out, ckpt,
                            small=10.0, large=100.0, within_ms=6 * 3_600_000,
                            trigger=ONCE).awaitTermination()
    got = spark.read.parquet(out).toPandas()
    want = cards.fraud_alerts(tx, 10.0, 100.0, 6 * 3_600_000).toPandas()
    assert len(want) > 0
    assert_same_rows(got[list(want.columns)], want)


def test_long_ride_alert_stream(spark):
    rides = read_table(spark, _tables(), "taxi_rides")
    timed = rides.withColumn("__t", F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")))
    base = _scratch(spark, "longrides")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    _stage(timed, "__t", src, 5)
    beat = spark.createDataFrame([(-1, True, FAR, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
                                   None, None, None, None, None, -1, -1, FAR, FAR)],
                                 _extended("taxi_rides", ("__t", "timestamp")))
    beat.write.mode("append").parquet(src)
    stream = (spark.readStream.schema(_extended("taxi_rides", ("__t", "timestamp")))
              .option("maxFilesPerTrigger", 1).parquet(src).drop("__t"))
    jobs.long_ride_alert_stream(stream, out, ckpt, trigger=ONCE).awaitTermination()
    got = spark.read.parquet(out).toPandas()
    want = unclosed(rides, require_after_start=False).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_rides_and_fares_stream(spark):
    rides = read_table(spark, _tables(), "taxi_rides")
    fares = read_table(spark, _tables(), "taxi_fares")
    base = _scratch(spark, "pairs")
    bounds = slice_bounds(fares, "arrival_time", 4)
    stage_in_arrival_order(rides, "arrival_time", f"{base}/rides", bounds)
    stage_in_arrival_order(fares, "arrival_time", f"{base}/fares", bounds)
    jobs.rides_and_fares_stream(_stream(spark, f"{base}/rides", "taxi_rides"),
                                _stream(spark, f"{base}/fares", "taxi_fares"),
                                f"{base}/out", f"{base}/ckpt", trigger=ONCE).awaitTermination()
    got = spark.read.parquet(f"{base}/out").toPandas()
    want = FR.pair_once(rides, fares).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_timer_window_sum_stream(spark):
    fares = read_table(spark, _tables(), "taxi_fares")
    base = _scratch(spark, "timers")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    _stage(fares, "start_time", src, 4)
    beat = spark.createDataFrame([(-1, -1, -1, FAR, None, None, 0.0, 0.0, FAR)], TABLE_SCHEMAS["taxi_fares"])
    beat.write.mode("append").parquet(src)
    jobs.timer_window_sum_stream(_stream(spark, src, "taxi_fares"), out, ckpt,
                                 trigger=ONCE).awaitTermination()
    got = spark.read.parquet(out).toPandas()
    want = FR.hourly_tips(fares).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_word_running_count_stream(spark):
    from eventide.operators.text import word_running_count
    lines = read_table(spark, _tables(), "text_lines")
    base = _scratch(spark, "words")
    _stage(lines, "line_id", f"{base}/src", 4)
    jobs.word_running_count_stream(_stream(spark, f"{base}/src", "text_lines"), f"{base}/out",
                                   f"{base}/ckpt", trigger=ONCE).awaitTermination()
    got = spark.read.parquet(f"{base}/out").toPandas()
    want = word_running_count(lines).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_merge_statement_text():
    from eventide.sinks.jdbc import merge_statement
    sql = merge_statement("spend_report", "spend_report_staging", ["account_id", "log_ts"],
                          ["account_id", "log_ts", "amount"])
    assert sql == ("MERGE INTO spend_report t USING spend_report_staging s ON "
                   "(t.account_id = s.account_id AND t.log_ts = s.log_ts) "
                   "WHEN MATCHED THEN UPDATE SET amount = s.amount "
                   "WHEN NOT MATCHED THEN INSERT (account_id, log_ts, amount) "
                   "VALUES (s.account_id, s.log_ts, s.amount)")


def test_hourly_tips_stream_chained_windows(spark):
    fares = read_table(spark, _tables(), "taxi_fares")
    base = _scratch(spark, "tips")
    src = f"{base}/src"
    _stage(fares, "start_time", src, 4)
    # Heartbeats without a tip move the watermark and add no row of their own; the
    # second gives the replay (which runs no idle batch at its end) a batch in which
    # the last hour is released.
    for later in (FAR, FAR + dt.timedelta(days=1)):
        spark.createDataFrame([(-1, -1, -1, later, None, None, 0.0, 0.0, later)],
                              TABLE_SCHEMAS["taxi_fares"]).write.mode("append").parquet(src)
    jobs.hourly_tips_stream(_stream(spark, src, "taxi_fares"), f"{base}/out", f"{base}/ckpt",
                            trigger=ONCE).awaitTermination()
    got = read_current(spark, f"{base}/out", ["window_end"]).toPandas()
    want = FR.top_driver_per_window(FR.hourly_tips(fares)).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_payment_province_stream(spark):
    from eventide.operators.payments import province_documents
    feed = read_table(spark, _tables("odd"), "payment_feed")
    base = _scratch(spark, "provinces")
    _stage(feed, "msg_time", f"{base}/src", 4)
    jobs.payment_province_stream(_stream(spark, f"{base}/src", "payment_feed"), f"{base}/out",
                                 f"{base}/ckpt", trigger=ONCE).awaitTermination()
    got = read_current(spark, f"{base}/out", ["doc_id"]).toPandas()
    want = province_documents(feeds.valid_payments(feed)).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_word_count_stream(spark):
    from eventide.operators.text import word_counts
    lines = read_table(spark, _tables(), "text_lines")
    base = _scratch(spark, "wordcount")
    _stage(lines, "arrival_time", f"{base}/src", 3)
    jobs.word_count_stream(_stream(spark, f"{base}/src", "text_lines"), f"{base}/out",
                           f"{base}/ckpt", trigger=ONCE).awaitTermination()
    got = read_current(spark, f"{base}/out", ["word"]).toPandas()
    want = word_counts(lines).toPandas()
    assert_same_rows(got[list(want.columns)], want)
