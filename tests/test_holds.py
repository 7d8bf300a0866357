"""Account holds: alerts, orders of staff, holds handed over, and the state that is left."""

import datetime as dt
import random

from eventide.operators.cards import held_transactions
from eventide.schemas import TABLE_SCHEMAS
from eventide.streaming import jobs
from eventide.streaming.replay import CAUGHT_UP
from tests.conftest import assert_same_rows
from tests.test_held_state import FAR, START, _batches, _scratch

HOUR = dt.timedelta(hours=1)
ORDERS = "account_id long, ts timestamp, until timestamp"


def _beats(count=3):
    return [[(-1 - i, -1, FAR + i * 24 * HOUR, None)] for i in range(count)]


def test_holds_in_any_order_of_arrival(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.randrange(5), START + dt.timedelta(seconds=20 * rnd.randrange(20_000)),
             rnd.choice([0.5, 0.99, 1.0, 20.0, 501.0, 600.0, None])) for i in range(900)]
    # Neighbours within a minute are rare at random, so some pairs are set.
    rows += [(1000 + 2 * i + j, i % 5, START + i * 9 * HOUR + j * dt.timedelta(seconds=5), amount)
             for i in range(12) for j, amount in enumerate((0.5, 700.0))]
    rnd.shuffle(rows)
    schema, base = TABLE_SCHEMAS["card_transactions"], _scratch(spark, "holds")
    stream = _batches(spark, [rows[:400], rows[300:], *_beats()], schema, f"{base}/tx")
    jobs.fraud_hold_stream(stream, f"{base}/out", f"{base}/state", delay="30 days", trigger=CAUGHT_UP).awaitTermination()
    want = held_transactions(spark.createDataFrame(rows, schema)).toPandas()
    assert len(want) > 20
    assert_same_rows(spark.read.parquet(f"{base}/out").toPandas()[list(want.columns)], want)


def test_orders_and_holds_of_an_earlier_run(spark):
    at = lambda hours: START + hours * HOUR
    # Made-up transactions of three accounts. Account 1 is held from before, 2 by staff, 3 by an alert.
    tx = [(10, 1, at(1), 5.0), (11, 1, at(3), 5.0), (20, 2, at(1), 5.0), (21, 2, at(2), 5.0), (22, 2, at(9), 5.0),
          (30, 3, at(1), 0.5), (31, 3, at(1) + dt.timedelta(seconds=9), 900.0), (32, 3, at(2), 5.0), (33, 3, at(4), 5.0)]
    orders = [(2, at(2), at(8)), (3, at(3), None)]
    base = _scratch(spark, "orders")
    holds = spark.createDataFrame([(1, 7, at(2)), (1, 6, at(1)), (5, 8, FAR + 1000 * 24 * HOUR)],
                                  "account_id long, alert_tx_id long, held_until timestamp")

    def run(parts):
        stream = _batches(spark, parts, TABLE_SCHEMAS["card_transactions"], f"{base}/tx")
        staff = spark.readStream.schema(ORDERS).parquet(f"{base}/orders")
        jobs.fraud_hold_stream(stream, f"{base}/out", f"{base}/state", staff, holds, delay="1 day",
                               trigger=CAUGHT_UP).awaitTermination()

    def state(name):
        found = spark.read.format("statestore").option("stateVarName", name).load(f"{base}/state")
        return {r[0] for r in found.select("key.account_id").collect()}

    spark.createDataFrame(orders, ORDERS).write.parquet(f"{base}/orders")
    run([tx])
    assert state("hold") == {1, 5} and state("waiting") == {1, 2, 3}
    # A restart goes on with the holds as they stand and does not take over the old ones again.
    run(_beats())
    utc = lambda t: t.astimezone(dt.timezone.utc)
    got = {(r.tx_id, r.alert_tx_id, utc(r.held_until)) for r in spark.read.parquet(f"{base}/out").collect()}
    alert_ends = at(25) + dt.timedelta(seconds=9)
    assert got == {(10, 7, at(2)), (21, None, at(8)), (32, 31, alert_ends)}
    # The timers have ended all holds but the one that lasts for years.
    assert state("hold") == {5} and state("waiting") <= {-1}
