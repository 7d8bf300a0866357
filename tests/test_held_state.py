"""Streams that hold rows back: late halves of a pair, expiry, and restarts between minutes."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators import cards, fares as FR
from eventide.plans import transactions
from eventide.schemas import TABLE_SCHEMAS
from eventide.sinks.upsert import read_current
from eventide.sources import feeds
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from eventide.streaming.replay import CAUGHT_UP, replay
from tests.conftest import assert_same_rows, data_root

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def _scratch(spark, label):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{label}-{uuid.uuid4().hex[:10]}"


def _batches(spark, parts, schema, folder):
    """A stream of ``parts``, each a list of rows and a micro-batch of its own."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_fraud_pairs_that_arrive_in_any_order(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randrange(4), START + dt.timedelta(seconds=rnd.randrange(3000)),
             rnd.choice([0.5, 0.99, 1.0, 20.0, 500.0, 600.0, 900.0, None])) for i in range(600)]
    # The later half of this pair comes first, two batches before the other.
    rows[590], rows[30] = (590, 9, START, 0.5), (30, 9, START + dt.timedelta(seconds=30), 700.0)
    shuffled = [rows[i::5] for i in range(5)]
    shuffled = [shuffled[0], shuffled[3], shuffled[1], shuffled[2], [*shuffled[4], rows[7], rows[590]]]
    beats = [[(-1 - i, -1, FAR + dt.timedelta(days=i), None)] for i in range(3)]
    schema, base = TABLE_SCHEMAS["card_transactions"], _scratch(spark, "held-fraud")
    stream = _batches(spark, [*shuffled, *beats], schema, f"{base}/src")
    jobs.fraud_alert_stream(stream, f"{base}/out", f"{base}/state", delay="1 hour", trigger=CAUGHT_UP).awaitTermination()
    got = spark.read.parquet(f"{base}/out").toPandas()
    want = cards.fraud_alerts(spark.createDataFrame(rows, schema)).toPandas()
    assert 9 in set(want["account_id"]) and len(want) > 10
    assert_same_rows(got[list(want.columns)], want)
    # Of the state only the last heartbeat may be left.
    held = (spark.read.format("statestore").option("stateVarName", "held").load(f"{base}/state"))
    assert {r[0] for r in held.select("key.account_id").collect()} <= {-1}


def _plain_pairs(rides, fares, wait):
    """The waiting slot, row by row."""
    events = sorted({(r, 0, t, x) for r, t, x in rides} | {(r, 1, t, x) for r, t, x in fares}, key=lambda e: (e[0], e[2], e[1]))
    slots, out = {}, []
    for ride, side, at, _ in events:
        slot = slots.pop(ride, None)
        if slot and slot[0] != side and at - slot[1] <= wait:
            out.append((ride, slot[1], at) if side else (ride, at, slot[1]))
            continue
        if slot:
            out.append((ride, None, slot[1]) if slot[0] else (ride, slot[1], None))
        slots[ride] = (side, at)
    return out + [(ride, None, at) if side else (ride, at, None) for ride, (side, at) in slots.items()]


def test_waiting_rows_pair_or_expire(spark):
    rnd = random.Random(5)
    hour = dt.timedelta(hours=1)
    moments = [START + hour * h for h in (0, 1, 1, 2, 3, 4, 6)] + [START + 2 * hour + dt.timedelta(microseconds=1)]
    rides = [(rnd.randrange(40), rnd.choice(moments), rnd.randrange(2)) for _ in range(120)]
    fares = [(rnd.randrange(40), rnd.choice(moments), rnd.randrange(2)) for _ in range(120)]
    ride_rows = [(r, True, t, START, 0.0, 0.0, 0.0, 0.0, x, 1, 1, t) for r, t, x in rides]
    fare_rows = [(r, 1, 1, START, "CASH", float(x), 0.0, 1.0, t) for r, t, x in fares]
    schemas = TABLE_SCHEMAS["taxi_rides"], TABLE_SCHEMAS["taxi_fares"]
    # The pickup time differs from ride row to ride row, the tip from fare to fare.
    want = sorted(_plain_pairs([(r[0], r[11], r[2:]) for r in ride_rows], [(r[0], r[8], r[4:]) for r in fare_rows], 2 * hour), key=str)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    table = FR.pair_or_expire(spark.createDataFrame(ride_rows, schemas[0]), spark.createDataFrame(fare_rows, schemas[1]))
    assert sorted(((r[0], utc(r[1]), utc(r[2])) for r in table.collect()), key=str) == want

    base = _scratch(spark, "expiry")
    cuts = [START, START + 1.5 * hour, START + 2.5 * hour, FAR]
    cut = lambda rows: [[r for r in rows if a <= r[-1] < b] for a, b in zip(cuts, cuts[1:])]
    beats = [[(-1, True, FAR, START, 0.0, 0.0, 0.0, 0.0, 0, 1, 1, FAR + i * hour)] for i in range(0, 9, 3)]
    beat_fares = [[(-2, 1, 1, START, "CASH", 0.0, 0.0, 1.0, FAR + i * hour)] for i in range(0, 9, 3)]
    jobs.ride_fare_expiry_stream(_batches(spark, [*cut(ride_rows), *beats], schemas[0], f"{base}/rides"),
                                 _batches(spark, [*cut(fare_rows), *beat_fares], schemas[1], f"{base}/fares"),
                                 f"{base}/out", f"{base}/state", trigger=CAUGHT_UP).awaitTermination()
    out = spark.read.parquet(f"{base}/out").where("ride_id >= 0")
    assert sorted(((r.ride_id, utc(r.ride_arrival), utc(r.fare_arrival)) for r in out.collect()), key=str) == want
    alone = F.col("ride_arrival").isNull() | F.col("fare_arrival").isNull()
    assert out.where(alone != (F.col("outcome") == "unpaired")).count() == 0
    left = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{base}/state")
    assert {r[0] for r in left.select("key.ride_id").collect()} <= {-1, -2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_spend_report_equals_the_job_however_it_is_cut(spark, scale):
    tables = f"{data_root()}/{scale}"
    want = transactions.spend_report_job(spark, tables).toPandas()
    for slices in (1, 5):
        assert_same_rows(transactions.stream_replay_spend_report(spark, tables, slices).toPandas(), want)


def test_late_and_bad_messages_in_a_resumed_spend_stream(spark):
    # Made-up messages: the third arrives after its hour has closed, the fourth cannot be read.
    minute = lambda m: START + dt.timedelta(minutes=m)
    messages = [(0, 1, None, "7, 10, 2026-03-02 00:10:00", minute(10)), (0, 2, None, "7, 5, 2026-03-02 01:30:00", minute(90)),
                (0, 3, None, "7, 99, 2026-03-02 00:20:00", minute(91)), (0, 4, None, "7, x, 2026-03-02 01:00:00", minute(92)),
                (0, 5, None, "7, 1, 2026-03-02 01:01:00", minute(93)), (0, 5, None, "7, 1, 2026-03-02 01:01:00", minute(93))]
    feed = spark.createDataFrame(messages, TABLE_SCHEMAS["transaction_feed"])
    base = _scratch(spark, "late-spend")
    replay(feed, "msg_time", f"{base}/landing",
           lambda rows: jobs.spend_report_by_minute_stream(rows, base, f"{base}/state", trigger=CAUGHT_UP), slices=6)
    got = {(r.account_id, r.log_ts.astimezone(dt.timezone.utc).hour): r.amount for r in jobs.current_spend(spark, base).collect()}
    assert got == {(7, 0): 10, (7, 1): 6}
    assert [r.msg_offset for r in read_current(spark, f"{base}/bad", feeds.POSITION).collect()] == [4]
