"""Late rows of open windows, alerts over several runs, bad messages, rides with several STARTs."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators import fares as FR
from eventide.operators.models import tip_model_report
from eventide.plans import cards, quarantine
from eventide.schemas import TABLE_SCHEMAS
from eventide.sinks.upsert import read_current
from eventide.sources import feeds
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from tests.conftest import data_root

UTC = dt.timezone.utc


def _at(text):
    return dt.datetime.fromisoformat(f"2026-03-02 {text}").replace(tzinfo=UTC)


def _scratch(spark, label):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{label}-{uuid.uuid4().hex[:10]}"


def _replay(spark, name, rows, folder):
    """One file, and so one micro-batch, per list of rows."""
    for batch in rows:
        spark.createDataFrame(batch, TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_spend_counts_late_messages_of_open_hours_once(spark):
    def message(offset, amount, time):
        return (0, offset, "7", f"7, {amount}, 2026-03-02 {time}", _at(time))

    late, closed = message(50, 1000, "10:05:00"), message(60, 5000, "10:06:00")
    batches = [[message(1, 100, "10:10:00")], [message(2, 20, "10:40:00")], [message(3, 11, "10:50:00")],
               [message(4, 0, "10:55:00")], [late, late], [late], [message(5, 7, "12:30:00")],
               [message(6, 0, "12:31:00")], [message(7, 0, "12:32:00")], [closed]]
    base = _scratch(spark, "late-spend")
    stream = _replay(spark, "transaction_feed", batches, f"{base}/src")
    jobs.spend_report_stream(stream, f"{base}/out", f"{base}/ckpt", trigger={"availableNow": True}).awaitTermination()
    got = {r.log_ts.hour: r.amount for r in read_current(spark, f"{base}/out", ["account_id", "log_ts"]).collect()}
    assert got == {10: 1131, 12: 7}


def test_clicks_count_late_messages_of_open_windows(spark):
    def message(offset, second):
        text = f'{{"timestamp":"02-03-2026 10:00:{second:02d}:000","page":"/home"}}'
        return (0, offset, text, _at(f"10:00:{second:02d}"))

    batches = [[message(1, 1)], [message(2, 10)], [message(3, 12)], [message(4, 13)], [message(9, 2)],
               [message(5, 40)], [message(6, 41)], [message(7, 42)]]
    base = _scratch(spark, "late-clicks")
    stream = _replay(spark, "click_feed", batches, f"{base}/src")
    jobs.click_count_stream(stream, f"{base}/out", f"{base}/ckpt", trigger={"availableNow": True}).awaitTermination()
    got = {r.window_start.second: r["count"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {0: 5}


def test_alert_table_keeps_alerts_of_earlier_runs(spark):
    base = _scratch(spark, "alerts")
    for day in (2, 3):
        folder = f"{base}/day{day}"
        rows = [(10 * day + i, 7, dt.datetime(2026, 3, day, 10, 0, i, tzinfo=UTC), amount)
                for i, amount in enumerate((0.5, 900.0))]
        spark.createDataFrame(rows, TABLE_SCHEMAS["card_transactions"]).write.parquet(f"{folder}/card_transactions.parquet")
        table = cards.fraud_detection_job(spark, folder, out=f"{base}/alerts")
    assert cards.fraud_detection_job(spark, folder, out=f"{base}/alerts").count() == table.count() == 2


#: Made-up payment messages: text, ok, order id, amount.
PAYMENTS = [
    ('{"orderId": 5, "payAmount": 1.5}', True, 5, 1.5),
    ('{"orderId": 5, "payAmount": {"x": 1}}', True, 5, None),
    ('{"orderId": null}', True, None, None),
    ('{"orderId": 99999999999999999999}', True, None, None),
    ("{'orderId': 5}", False, None, None),
    ('{"orderId": 5} and more', False, None, None),
    ('{"orderId": 5}] [{}', False, None, None),
    ('{"orderId": 5}, {}', False, None, None),
    ('{"orderId": [{"a": 1} ]}', True, None, None),
    ('{"orderId": 5', False, None, None), ("[1]", False, None, None), ("7", False, None, None),
    ("", False, None, None), (None, False, None, None),
]


def test_payment_messages_are_bad_only_if_no_json_object(spark):
    rows = [(0, i, text, _at("10:00:00")) for i, (text, *_) in enumerate(PAYMENTS)]
    feed = spark.createDataFrame(rows, TABLE_SCHEMAS["payment_feed"])
    got = {r.msg_offset: (r.ok, r.order_id, r.pay_amount) for r in feeds.decode_payments(feed).collect()}
    assert got == {i: tuple(want) for i, (_, *want) in enumerate(PAYMENTS)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bad_and_good_messages_make_up_the_feeds(spark, scale):
    tables = os.path.join(data_root(), scale)
    bad = quarantine.bad_message_quarantine(spark, tables, out=f"{_scratch(spark, 'bad')}/messages")
    held = {r.feed: r["count"] for r in bad.groupBy("feed").count().collect()}
    for name, valid in (("transaction", feeds.valid_transactions), ("click", feeds.valid_clicks),
                        ("payment", feeds.valid_payments)):
        feed = read_table(spark, tables, f"{name}_feed")
        assert held.get(name, 0) + valid(feed).count() == feed.select(*feeds.POSITION).distinct().count()


def test_revenue_counts_a_ride_by_its_first_start_inside_the_box(spark):
    def start(lon, minute):
        return (1, True, _at(f"10:{minute}:00"), dt.datetime(1970, 1, 1, tzinfo=UTC), lon, 40.75, -73.9, 40.8,
                1, 2, 3, _at(f"10:{minute}:30"))

    rides = spark.createDataFrame([start(-80.0, "01"), start(-73.95, "02"), start(-73.8, "03")], TABLE_SCHEMAS["taxi_rides"])
    fares = spark.createDataFrame([(1, 2, 3, _at("10:01:00"), "CARD", 1.0, 0.0, 10.0, _at("10:01:30"))],
                                  TABLE_SCHEMAS["taxi_fares"])
    row, = FR.cell_hourly_revenue(rides, fares).collect()
    assert (row.rides, row.revenue, row.start_cell % 250) == (1, 10.0, 71)


def test_tip_model_names_its_weights(spark):
    # Made up: only distance decides.
    rows = spark.range(4000).select(
        F.col("id").alias("ride_id"), F.when(F.col("id") % 2 == 0, "CARD").otherwise("CASH").alias("payment_type"),
        (F.col("id") % 24).cast("int").alias("hour"), (F.col("id") % 97 / 10).alias("km"),
        (F.col("id") % 89).cast("double").alias("minutes"), (F.col("id") % 97 > 48).cast("double").alias("tipped"))
    weights = {r.name: r.value for r in tip_model_report(rows).collect()}
    assert weights["km"] > 1 and abs(weights["minutes"]) < 0.1 and {"hour=0", "hour=23"} <= set(weights)


def test_mysql_upsert_statement():
    from eventide.sinks.jdbc import mysql_upsert_statement
    assert mysql_upsert_statement("spend_report", "s", ["account_id", "log_ts"], ["account_id", "log_ts", "amount"]) == (
        "INSERT INTO spend_report (account_id, log_ts, amount) SELECT account_id, log_ts, amount FROM s "
        "ON DUPLICATE KEY UPDATE amount = VALUES(amount)")


def test_console_prints_every_row(spark, capsys):
    from eventide.sinks.topics import console
    base = _scratch(spark, "console")
    spark.range(50).select(F.concat(F.lit("line "), "id").alias("line")).write.parquet(f"{base}/src")
    lines = spark.readStream.schema("line string").parquet(f"{base}/src")
    console(lines, f"{base}/ckpt", trigger={"availableNow": True}).awaitTermination()
    assert sorted(capsys.readouterr().out.split("\n")[:-1]) == sorted(f"line {i}" for i in range(50))
