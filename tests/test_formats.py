"""Text renderings: shortest decimals, ISO times, console lines, encoders that decode back."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.functions.timefmt import iso_utc, shortest_decimal
from eventide.plans import cards, clicks, rides
from eventide.sources import feeds
from eventide.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("value", [40.5, 41.0, -73.975, 0.0, 1e-4, 1.5e7, -74.05, 123456.78, 3e-7])
def test_shortest_float_text(spark, value):
    got = spark.createDataFrame([(value,)], "x float").select(
        shortest_decimal("x", "float").alias("s")).first().s
    want = np.format_float_positional(np.float32(value), unique=True, trim="0")
    want = want + "0" if want.endswith(".") else want
    assert got == want and np.float32(float(got)) == np.float32(value)


def test_special_float_text(spark):
    got = [r.s for r in spark.createDataFrame([(float("nan"),), (None,)], "x float")
           .select(shortest_decimal("x", "float").alias("s")).collect()]
    assert got == ["NaN", None]


def test_iso_times(spark):
    rows = [(dt.datetime(2026, 3, 2, 0, 0, 10, 278000, tzinfo=dt.timezone.utc),),
            (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),),
            (dt.datetime(2026, 3, 2, 0, 0, 10, 278001, tzinfo=dt.timezone.utc),)]
    got = [r.s for r in spark.createDataFrame(rows, "t timestamp").select(iso_utc("t").alias("s")).collect()]
    assert got == ["2026-03-02T00:00:10.278Z", "1970-01-01T00:00:00Z", "2026-03-02T00:00:10.278001Z"]


def test_console_lines_shape(spark):
    lines = rides.ride_console_lines(spark, os.path.join(data_root(), "odd")).collect()
    for r in lines:
        parts = r.line.split(",")
        assert len(parts) == 11 and parts[0] == str(r.ride_id) and parts[1] in ("START", "END")
        assert parts[2].endswith("Z") and parts[3].endswith("Z")
        for p in parts[4:8]:
            assert p in ("NaN", "null") or np.isfinite(float(p))


def test_click_encode_decodes_back(spark):
    tables = os.path.join(data_root(), "odd")
    encoded = clicks.click_json_encode(spark, tables).withColumn("msg_time", F.current_timestamp())
    again = feeds.decode_clicks(encoded).select("topic_partition", "msg_offset", "click_time", "page")
    orig = feeds.valid_clicks(read_table(spark, tables, "click_feed")).select(
        "topic_partition", "msg_offset", "click_time", "page")
    assert_same_rows(again.toPandas(), orig.toPandas())


def test_csv_encode_decodes_back(spark):
    tables = os.path.join(data_root(), "odd")
    enc = cards.card_transaction_csv_encode(spark, tables)
    parts = enc.select("tx_id", "msg_key", F.split("msg_value", ", ").alias("p"))
    tx = read_table(spark, tables, "card_transactions").dropDuplicates(["tx_id"]).where("amount IS NOT NULL")
    joined = parts.join(tx, "tx_id")
    bad = joined.where((F.col("p")[0] != F.col("account_id").cast("string"))
                       | (F.col("p")[1].cast("double") != F.col("amount"))
                       | (F.col("p")[2] != F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
                       | (F.col("msg_key") != F.col("account_id").cast("string")))
    assert bad.count() == 0 and joined.count() == tx.count() == enc.count()
