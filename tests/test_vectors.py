"""Small literal inputs with known answers, including odd rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import cards, fares, rides, spend, text
from eventide.operators.payments import with_province
from eventide.schemas import TAXI_FARES, TAXI_RIDES
from eventide.sources import feeds

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
STATION = (-73.9947, 40.750626)
POLE = (0.0, 90.0)


def t(*args):
    return dt.datetime(*args, tzinfo=UTC)


def ride(spark, rows):
    full = [(r[0], r[1], r[2], r[3], *r[4], *r[5], 1, 0, r[6] if len(r) > 6 else 0,
             r[7] if len(r) > 7 else r[2]) for r in rows]
    return spark.createDataFrame(full, TAXI_RIDES)


def fare(spark, rows):
    return spark.createDataFrame(rows, TAXI_FARES)


def test_spend_report_ten_rows(spark):
    base = t(2020, 1, 1)
    data = [(1, 188, 12), (2, 374, 47), (3, 112, 36), (4, 478, 3), (5, 208, 8),
            (1, 379, 53), (2, 351, 32), (3, 320, 31), (4, 259, 19), (5, 273, 42)]
    tx = spark.createDataFrame([(a, m, base + dt.timedelta(minutes=mi)) for a, m, mi in data],
                               "account_id long, amount long, transaction_time timestamp")
    want = {(1, 567), (2, 725), (3, 432), (4, 737), (5, 481)}
    for result in (spend.spend_report(tx), spend.spend_by_floored_hour(tx)):
        rows = result.collect()
        assert {(r.account_id, r.amount) for r in rows} == want
        assert {r.log_ts for r in rows} == {dt.datetime(2020, 1, 1)}


@pytest.mark.parametrize("start,end,kept", [
    (STATION, STATION, True), (STATION, POLE, False), (POLE, STATION, False), (POLE, POLE, False)])
def test_ride_cleansing(spark, start, end, kept):
    df = ride(spark, [(1, True, t(2020, 1, 1, 12), EPOCH, start, end)])
    assert rides.cleanse_rides(df).count() == (1 if kept else 0)


def test_box_edges_and_bad_values(spark):
    # Positions made up for the test, including NaN and null coordinates.
    # Float -73.7 and -74.05 widen to values just outside; 40.5 and 41.0 stay inside.
    cases = [((-73.7, 40.7), False), ((-74.05, 40.7), False), ((-73.9, 40.5), True),
             ((-73.9, 41.0), True), ((float("nan"), 40.7), False), ((None, 40.7), False)]
    df = ride(spark, [(i, True, t(2020, 1, 1), EPOCH, p, STATION) for i, (p, _) in enumerate(cases)])
    kept = {r.ride_id for r in rides.cleanse_rides(df).collect()}
    assert kept == {i for i, (_, k) in enumerate(cases) if k}


def test_station_cell(spark):
    df = ride(spark, [(1, True, t(2020, 1, 1), EPOCH, STATION, STATION)])
    row = rides.enrich_with_cells(df).first()
    assert row.start_cell == 49789 and row.end_cell == 49789


def test_south_edge_is_one_row_past_the_grid(spark):
    df = ride(spark, [(1, True, t(2020, 1, 1), EPOCH, (-73.9, 40.5), STATION)])
    assert rides.enrich_with_cells(df).first().start_cell // 250 == 400


def _fares_for(spark, ids, arrivals):
    return fare(spark, [(i, 0, i, t(2020, 1, 1), "", 0.0, 0.0, 0.0, a) for i, a in zip(ids, arrivals)])


@pytest.mark.parametrize("fare_order", [[1, 2], [2, 1]])
def test_rides_and_fares(spark, fare_order):
    r = ride(spark, [(i, True, t(2020, 1, 1), EPOCH, STATION, STATION, i, t(2020, 1, 1, 0, i))
                     for i in (1, 2)])
    f = _fares_for(spark, fare_order, [t(2020, 1, 1, 0, 5 + k) for k in range(2)])
    for result in (fares.pair_once(r, f), fares.rides_with_fares(r, f)):
        assert sorted((x.ride_id, x.driver_id) for x in result.collect()) == [(1, 1), (2, 2)]


def test_pair_once_keeps_the_latest_waiting_row(spark):
    # Arrivals on one key: ride A, ride B, fare X, fare Y -> only (B, X).
    r = ride(spark, [(7, True, t(2020, 1, 1), EPOCH, STATION, STATION, 100, t(2020, 1, 1, 0, 1)),
                     (7, True, t(2020, 1, 1), EPOCH, STATION, STATION, 200, t(2020, 1, 1, 0, 2))])
    f = fare(spark, [(7, 0, 0, t(2020, 1, 1), "X", 1.0, 0.0, 0.0, t(2020, 1, 1, 0, 3)),
                     (7, 0, 0, t(2020, 1, 1), "Y", 2.0, 0.0, 0.0, t(2020, 1, 1, 0, 4))])
    got = [(x.driver_id, x.payment_type) for x in fares.pair_once(r, f).collect()]
    assert got == [(200, "X")]


def _tips(spark, rows):
    base = t(2020, 1, 1, 12)
    return fare(spark, [(k, 0, d, base + dt.timedelta(minutes=m), "CARD", tip, 0.0, 0.0,
                         base + dt.timedelta(minutes=m)) for k, (d, m, tip) in enumerate(rows)])


@pytest.mark.parametrize("rows,want", [
    ([(1, 0, 1.0)], [(60, 1, 1.0)]),
    ([(1, 0, 1.0), (1, 15, 5.0), (1, 90, 10.0)], [(60, 1, 6.0), (120, 1, 10.0)]),
    ([(1, 0, 1.0), (1, 15, 5.0), (1, 90, 10.0), (2, 90, 20.0)], [(60, 1, 6.0), (120, 2, 20.0)]),
])
def test_hourly_top_driver(spark, rows, want):
    base = dt.datetime(2020, 1, 1, 12)
    got = fares.top_driver_per_window(fares.hourly_tips(_tips(spark, rows))).collect()
    assert sorted((int((r.window_end - base).total_seconds() // 60), r.driver_id, r.tips)
                  for r in got) == want


def test_hourly_top_driver_tie_goes_to_lowest_id(spark):
    got = fares.top_driver_per_window(fares.hourly_tips(_tips(spark, [(5, 0, 3.0), (2, 1, 3.0)])))
    assert [r.driver_id for r in got.collect()] == [2]


@pytest.mark.parametrize("events,alerts", [
    ([("S", 0), ("E", 1)], False),
    ([("E", 1), ("S", 0)], False),
    ([("E", 1)], False),
    ([("S", 0)], True),
    ([("S", 0), ("E", 180)], True),
    ([("E", 60), ("S", 0)], False),
    ([("S", 0), ("E", 120)], False),
])
def test_unclosed_rides(spark, events, alerts):
    base = t(2020, 1, 1, 12)
    rows = []
    for k, (kind, minute) in enumerate(events):
        end = EPOCH if kind == "S" else base + dt.timedelta(minutes=minute)
        rows.append((1, kind == "S", base, end, STATION, STATION, 0, base + dt.timedelta(hours=k)))
    from eventide.plans.rides import unclosed
    assert unclosed(ride(spark, rows)).count() == (1 if alerts else 0)


def _cards(spark, rows):
    base = t(2020, 1, 1)
    return spark.createDataFrame(
        [(i, 1, base + dt.timedelta(seconds=s), a) for i, (s, a) in enumerate(rows)],
        "tx_id long, account_id long, ts timestamp, amount double")


@pytest.mark.parametrize("rows,n", [
    ([(0, 0.99), (30, 500.01)], 1),
    ([(0, 1.00), (30, 600.0)], 0),
    ([(0, 0.50), (30, 500.00)], 0),
    ([(0, 0.50), (10, 20.0), (30, 600.0)], 0),
    ([(0, 0.50), (61, 600.0)], 0),
    ([(0, 0.50), (50, 0.50), (100, 600.0), (101, 600.0)], 1),
    ([(0, 0.50), (10, None), (20, 600.0)], 0),
])
def test_fraud_rule(spark, rows, n):
    assert cards.fraud_alerts(_cards(spark, rows)).count() == n


def test_fraud_alert_across_hour_buckets(spark):
    # The small charge is the last of one hour, the large one the first of the next.
    base = t(2020, 1, 1, 0, 59, 50)
    tx = spark.createDataFrame([(1, 9, base, 0.5), (2, 9, base + dt.timedelta(seconds=20), 900.0),
                                (2, 9, base + dt.timedelta(seconds=20), 900.0)],
                               "tx_id long, account_id long, ts timestamp, amount double")
    got = cards.fraud_alerts(tx).collect()
    assert [(r.small_tx_id, r.large_tx_id) for r in got] == [(1, 2)]


def test_word_count_sample(spark):
    lines = spark.createDataFrame([("To be, or not to be, that is the question.",)], "value string")
    got = {r.word: r["count"] for r in text.word_counts(lines).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "that": 1, "is": 1, "the": 1, "question": 1}


def test_tokens_ascii_word_class(spark):
    lines = spark.createDataFrame([(1, "Café can't x_y 42 İstanbul"), (2, "   "), (3, "")],
                                  "line_id long, value string")
    got = [(r.line_id, r.position, r.word) for r in text.tokenize_lines(lines).orderBy("line_id", "position").collect()]
    assert [w for _, _, w in got] == ["caf", "can", "t", "x_y", "42", "i", "stanbul"]
    assert [p for _, p, _ in got] == [1, 2, 3, 4, 5, 6, 7]


def test_click_decode_twelve_hour_clock(spark):
    # Messages made up for the test; offsets 3-5 are deliberately malformed.
    feed = spark.createDataFrame([
        (0, 1, '{"timestamp":"01-01-1970 12:00:15:000","page":"/help"}', t(1970, 1, 1)),
        (0, 2, '{"page":" /Help ","timestamp":"02-03-2026 01:05:00:250"}', t(2026, 3, 2)),
        (0, 3, '{"timestamp":"02-03-2026 01:05:00:250","page":', t(2026, 3, 2)),
        (0, 4, '{"timestamp":null,"page":"/x"}', t(2026, 3, 2)),
        (0, 5, '{"timestamp":"02-03-2026 13:05:00:250","page":"/x"}', t(2026, 3, 2))],
        "topic_partition int, msg_offset long, msg_value string, msg_time timestamp")
    got = {r.msg_offset: r for r in feeds.decode_clicks(feed).collect()}
    assert got[1].click_time == dt.datetime(1970, 1, 1, 0, 0, 15) and got[1].page == "/help"
    assert got[2].click_time == dt.datetime(2026, 3, 2, 1, 5, 0, 250000) and got[2].page == " /Help "
    assert [got[i].ok for i in (3, 4, 5)] == [False, False, False]


def test_transaction_csv_decode(spark):
    # Messages made up for the test; most are deliberately malformed.
    feed = spark.createDataFrame([
        (0, 1, "1, 188, 2020-01-01 00:12:00"), (0, 2, "1,-5,2020-01-01 00:12:00"),
        (0, 3, "1, 32.5x, 2020-01-01 00:12:00"), (0, 4, "1, 3"), (0, 5, "1, 3, 2020-02-30 00:00:00"),
        (0, 6, ""), (0, 7, None), (0, 8, "99999999999999999999, 1, 2020-01-01 00:00:00"),
        (0, 9, " 7,\t42 ,2020-01-01 00:12:00\t"), (0, 10, "1, +3, 2020-01-01 00:12:00")],
        "topic_partition int, msg_offset long, msg_value string").withColumn("msg_time", F.current_timestamp())
    got = {r.msg_offset: r for r in feeds.decode_transactions(feed).collect()}
    assert (got[1].account_id, got[1].amount, got[1].ok) == (1, 188, True)
    assert (got[2].amount, got[2].ok) == (-5, True)
    assert [got[i].ok for i in (3, 4, 5, 6, 7, 8, 10)] == [False] * 7
    assert (got[9].account_id, got[9].amount, got[9].ok) == (7, 42, True)


def test_payment_province(spark):
    # Messages made up for the test; offsets 4 and 5 are deliberately not JSON objects.
    feed = spark.createDataFrame([
        (0, 1, '{"createTime": "2020-08-12 06:29:02", "orderId": 1597213797, "payAmount": 28306.44976403719, "payPlatform": 0, "provinceId": 4}'),
        (0, 2, '{"orderId": 2, "provinceId": 9}'), (0, 3, '{"orderId": 3, "provinceId": -1}'),
        (0, 4, '{"orderId": 4'), (0, 5, '[1, 2]')],
        "topic_partition int, msg_offset long, msg_value string").withColumn("msg_time", F.current_timestamp())
    decoded = {r.msg_offset: r for r in with_province(feeds.decode_payments(feed)).collect()}
    assert decoded[1].province == "Jiangxi" and decoded[1].ok
    assert decoded[2].province is None and decoded[3].province is None and decoded[2].ok
    assert not decoded[4].ok and not decoded[5].ok
