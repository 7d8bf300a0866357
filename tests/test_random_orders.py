"""Random event orders against plain Python simulations of the same rules."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import cards, fares
from eventide.operators.lateness import not_late, with_arrival_watermark
from eventide.plans.rides import long_ride_alerts_any_end_cancels, long_ride_alerts_job
from eventide.schemas import TAXI_FARES, TAXI_RIDES

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(1, 3), st.booleans()), min_size=1, max_size=12)


def simulate_pairs(seq):
    slots, out = {}, []
    for i, (key, is_ride) in enumerate(seq):
        ride, fare = slots.get(key, (None, None))
        if is_ride:
            if fare is not None:
                out.append((key, i, fare))
                fare = None
            else:
                ride = i
        else:
            if ride is not None:
                out.append((key, ride, i))
                ride = None
            else:
                fare = i
        slots[key] = (ride, fare)
    return sorted(out)


@SETTINGS
@given(events)
def test_pair_once_matches_slot_simulation(spark, seq):
    rides, fare_rows = [], []
    for i, (key, is_ride) in enumerate(seq):
        at = BASE + dt.timedelta(seconds=i)
        if is_ride:
            rides.append((key, True, BASE, EPOCH, 0.0, 0.0, 0.0, 0.0, 1, i, i, at))
        else:
            fare_rows.append((key, 0, 0, BASE, str(i), 0.0, 0.0, 0.0, at))
    r = spark.createDataFrame(rides, TAXI_RIDES)
    f = spark.createDataFrame(fare_rows, TAXI_FARES)
    got = sorted((p.ride_id, p.taxi_id, int(p.payment_type)) for p in fares.pair_once(r, f).collect())
    assert got == simulate_pairs(seq)


amounts = st.sampled_from([0.5, 0.99, 1.0, 20.0, 500.0, 500.01, 600.0, None])
txs = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 400), amounts), min_size=1, max_size=15)


@SETTINGS
@given(txs)
def test_fraud_rule_matches_simulation(spark, rows):
    data = [(i, acct, BASE + dt.timedelta(seconds=s), amt) for i, (acct, s, amt) in enumerate(rows)]
    df = spark.createDataFrame(data, "tx_id long, account_id long, ts timestamp, amount double")
    got = sorted((a.small_tx_id, a.large_tx_id) for a in cards.fraud_alerts(df).collect())
    want = []
    for acct in (1, 2):
        mine = sorted((r for r in data if r[1] == acct), key=lambda r: (r[2], r[0]))
        for s, l in zip(mine, mine[1:]):
            if (s[3] is not None and l[3] is not None and s[3] < 1.0 and l[3] > 500.0
                    and (l[2] - s[2]) < dt.timedelta(minutes=1)):
                want.append((s[0], l[0]))
    assert got == sorted(want)


late_rows = st.lists(st.tuples(st.integers(0, 30), st.integers(-20, 5)), min_size=1, max_size=15)


@SETTINGS
@given(late_rows)
def test_late_rule_matches_minute_simulation(spark, rows):
    # (arrival minute, event offset in minutes from the arrival minute)
    data = [(i, BASE + dt.timedelta(minutes=a + e, seconds=i % 7), BASE + dt.timedelta(minutes=a, seconds=3))
            for i, (a, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, t timestamp, arrival timestamp")
    got = sorted(r.id for r in with_arrival_watermark(df, "t", "arrival").where(not_late("t")).collect())
    want = []
    for i, t, arrival in data:
        earlier = [t2 for _, t2, a2 in data if a2.replace(second=0) < arrival.replace(second=0)]
        if not earlier or t > max(earlier):
            want.append(i)
    assert got == sorted(want)


ride_events = st.lists(
    st.tuples(st.integers(1, 3), st.booleans(), st.integers(0, 400), st.integers(0, 40)),
    min_size=1, max_size=14)


@SETTINGS
@given(ride_events)
def test_any_end_cancels_rule_matches_minute_simulation(spark, events):
    """Rows: (ride, is_start, event minute, arrival minute); timeout 120 minutes."""
    rows = []
    for k, (ride, is_start, ev, arr) in enumerate(events):
        t_ev = BASE + dt.timedelta(minutes=ev, seconds=k)
        arrival = BASE + dt.timedelta(minutes=arr * 10, seconds=k % 50)
        rows.append((ride, is_start, t_ev, EPOCH if is_start else t_ev, 0.0, 0.0, 0.0, 0.0, 1,
                     ride, ride, arrival))
    folder = tempfile.mkdtemp(prefix="anyend-")
    spark.createDataFrame(rows, TAXI_RIDES).write.parquet(os.path.join(folder, "taxi_rides.parquet"))
    got = sorted(r.ride_id for r in long_ride_alerts_any_end_cancels(spark, folder).collect())
    got_job = sorted(r.ride_id for r in long_ride_alerts_job(spark, folder).collect())

    def minute(ts):
        return ts.replace(second=0, microsecond=0)
    event_time = [r[2] if r[1] else r[3] for r in rows]
    minutes = sorted({minute(r[11]) for r in rows})
    mark = {}
    for m in minutes:
        earlier = [e for e, r in zip(event_time, rows) if minute(r[11]) < m]
        mark[m] = max(earlier) if earlier else None
    kept = [(r, e) for r, e in zip(rows, event_time)
            if mark[minute(r[11])] is None or e > mark[minute(r[11])]]
    want = []
    for ride in sorted({r[0] for r, _ in kept}):
        starts = sorted((r for r, _ in kept if r[0] == ride and r[1]), key=lambda r: (r[11], r[2]))
        if not starts:
            continue
        deadline = starts[0][2] + dt.timedelta(hours=2)
        fire = next((m for m in minutes if mark[m] is not None and mark[m] >= deadline), None)
        ends = [minute(r[11]) for r, _ in kept if r[0] == ride and not r[1]]
        if fire is None:
            alerted = not ends
        else:
            alerted = not any(e <= fire for e in ends)
        if alerted:
            want.append(ride)
    assert got == want
    # The default rule: only an END within the timeout closes the ride, whenever it arrives.
    want_job = []
    for ride in sorted({r[0] for r, _ in kept}):
        starts = sorted((r for r, _ in kept if r[0] == ride and r[1]), key=lambda r: (r[11], r[2]))
        if starts and not any(r[3] <= starts[0][2] + dt.timedelta(hours=2)
                              for r, _ in kept if r[0] == ride and not r[1]):
            want_job.append(ride)
    assert got_job == want_job
