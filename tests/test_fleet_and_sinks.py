"""Repeated loads, bulk requests, delivery gaps and the demand forecast."""

import json
import uuid

from pyspark.sql import functions as F

from eventide.operators.fleet import pickup_demand_forecast
from eventide.plans import fleet, payments, quarantine
from eventide.sinks.documents import bulk_requests
from eventide.sinks.tables import load_into_table
from tests.conftest import assert_same_rows, data_root


def _scratch(spark, label):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{label}-{uuid.uuid4().hex[:10]}"


def test_loading_a_table_again_changes_nothing_and_a_correction_replaces(spark):
    name, place = f"loads_{uuid.uuid4().hex[:8]}", _scratch(spark, "loads")
    rows = spark.createDataFrame([(1, "a", None), (2, "b", 2.0)], "id long, word string, x double")
    for _ in range(2):
        got = load_into_table(rows, name, ["id"], place)
        assert sorted(map(tuple, got.collect())) == [(1, "a", None), (2, "b", 2.0)]
    assert spark.table(name).count() == 2
    fixed = spark.createDataFrame([(1, "a", 1.0), (3, None, None)], rows.schema)
    assert sorted(map(tuple, load_into_table(fixed, name, ["id"], place).collect())) == [(1, "a", 1.0), (2, "b", 2.0), (3, None, None)]


def test_bulk_requests_keep_both_limits(spark):
    docs = spark.range(500).select(F.col("id").cast("string").alias("doc_id"), F.repeat(F.lit("é\n"), (F.col("id") % 40).cast("int")).alias("text"))
    for most_documents, most_bytes in ((32, 42_000_000), (32, 900), (1000, 100)):
        requests = bulk_requests(docs, most_documents, most_bytes).collect()
        held = [json.loads(line) for r in requests for line in r.body.split("\n")]
        assert sorted((d["doc_id"], d["text"]) for d in held) == sorted(map(tuple, docs.collect()))
        for r in requests:
            assert r.bytes == len(r.body.encode()) and r.documents == r.body.count("\n") + 1 <= most_documents
            assert r.bytes <= most_bytes or r.documents == 1


def test_indexing_orders_again_changes_nothing(spark):
    tables, out = f"{data_root()}/odd", _scratch(spark, "orders")
    first = payments.payment_order_index(spark, tables, out, bad_out=_scratch(spark, "bad-orders")).toPandas()
    assert_same_rows(payments.payment_order_index(spark, tables, out).toPandas(), first)


def test_delivery_audit_across_blocks(spark, monkeypatch):
    offsets = [o for o in range(5, 60) if o not in (20, 21, 40)]
    feed = spark.createDataFrame([(0, o) for o in [*offsets, 7, 7]] + [(1, 3)] + [(2, 1), (2, 9)], "topic_partition int, msg_offset long")
    want = [(0, 5, 59, 52, 2, 3, 20), (1, 3, 3, 1, 0, 0, None), (2, 1, 9, 2, 0, 7, 2)]
    for size in (1_000_000, 7, 10):
        monkeypatch.setattr(quarantine, "OFFSETS_AT_ONCE", size)
        assert sorted(map(tuple, quarantine.delivery_audit(feed).collect())) == want


def test_forecast_beats_repeating_last_week_and_sees_no_future(spark):
    tables = f"{data_root()}/sf0.01"
    got = fleet.pickup_demand_forecast(spark, tables).toPandas()
    assert (got["forecast"] >= 0).all() and not got.duplicated(["zone_x", "zone_y", "hour"]).any()
    rides = fleet._rides(spark, tables)
    earlier = rides.where(F.col("start_time") < F.lit(got["hour"].min()))
    # The last week's rides once more, a week later, stand for the forecast that repeats them.
    week = F.expr("INTERVAL 168 HOURS")
    last = earlier.where(F.col("start_time") >= F.lit(got["hour"].min()) - week)
    naive = pickup_demand_forecast(earlier.unionByName(last.withColumn("start_time", F.col("start_time") + week)
                                                       .withColumn("ride_id", -F.col("ride_id")))).toPandas()
    both = got.merge(naive, on=["zone_x", "zone_y", "hour"], suffixes=("", "_naive"))
    assert len(both) == len(got)
    assert ((got["forecast"] - got["pickups"]) ** 2).sum() <= ((both["pickups_naive"] - both["pickups"]) ** 2).sum()
    # Without the target week's own rides the forecast stays the same.
    assert abs(both["forecast"] - both["forecast_naive"]).max() < 1e-9
