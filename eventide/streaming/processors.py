"""Stateful processors for ``transformWithStateInPandas``.

Each keeps the least state the rule needs and clears it as soon as the key
cannot produce output any more, with timers as the backstop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, LongType, StringType,
                               StructField, StructType, TimestampType)

FRAUD_ALERT_SCHEMA = ("account_id long, small_tx_id long, large_tx_id long, small_ts timestamp, "
                      "large_ts timestamp, small_amount double, large_amount double")

_SMALL = StructType([StructField("tx_id", LongType()), StructField("ts", TimestampType()),
                     StructField("amount", DoubleType()), StructField("clock_ms", LongType())])


def _int(v):
    """A nullable integer from pandas (which widens integer columns with nulls to float)."""
    return None if v is None or pd.isna(v) else int(v)


def _ordered_chunks(processor, chunks: Iterator[pd.DataFrame],
                    order: list[str]) -> Iterator[pd.DataFrame]:
    """A key's rows in ``order``, chunk by chunk.

    When the input was sorted before grouping (``presorted``, set by
    ``keyed_process`` on tables) the chunks already come in order and stream
    through one at a time, so a key with very many rows is never held whole;
    a streaming micro-batch (bounded) is gathered and sorted.
    """
    if getattr(processor, "presorted", False):
        for chunk in chunks:
            if len(chunk):
                yield chunk
    else:
        batch = _rows(chunks, order)
        if len(batch):
            yield batch


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    if not parts:
        return pd.DataFrame()
    return pd.concat(parts, ignore_index=True).sort_values(order, kind="stable")


class FraudDetector(StatefulProcessor):
    """A charge below ``small`` directly followed by one above ``large`` within ``within_ms``.

    ``clock="event"`` measures the gap on transaction times; ``clock="processing"``
    on the processing clock, as when alerts must follow the moment rows are
    seen. A timer clears the remembered small charge once the gap has passed.
    """

    def __init__(self, small: float = 1.0, large: float = 500.0, within_ms: int = 60_000,
                 clock: str = "event"):
        self.small, self.large, self.within_ms, self.clock = small, large, within_ms, clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.flag = handle.getValueState("small_charge", _SMALL)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        order = ["ts", "tx_id"] if self.clock == "event" else ["tx_id"]
        now_ms = timerValues.getCurrentProcessingTimeInMs()
        prev = self.flag.get() if self.flag.exists() else None
        out = []
        for batch in _ordered_chunks(self, rows, order):
            for tx_id, ts, amount in zip(batch["tx_id"], batch["ts"], batch["amount"]):
                ts = pd.Timestamp(ts)
                has_amount = amount is not None and amount == amount
                if prev is not None and has_amount and amount > self.large:
                    if self.clock == "event":
                        gap_ms = (ts - pd.Timestamp(prev[1])) / pd.Timedelta(milliseconds=1)
                    else:
                        gap_ms = now_ms - prev[3]
                    if gap_ms < self.within_ms:
                        out.append((key[0], prev[0], tx_id, prev[1], ts, prev[2], amount))
                prev = (_int(tx_id), ts, float(amount), now_ms) if has_amount and amount < self.small else None
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["account_id", "small_tx_id", "large_tx_id",
                                                 "small_ts", "large_ts", "small_amount",
                                                 "large_amount"])
                out = []
        if prev is None:
            self.flag.clear()
        else:
            self.flag.update(prev)
            if self.clock == "processing":
                self.handle.registerTimer(now_ms + self.within_ms)
        if out:
            yield pd.DataFrame(out, columns=["account_id", "small_tx_id", "large_tx_id", "small_ts",
                                             "large_ts", "small_amount", "large_amount"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.flag.clear()
        return iter([])

    def close(self) -> None:
        pass


_HELD = StructType([StructField("ts_us", LongType()), StructField("tx_id", LongType()),
                    StructField("amount", DoubleType())])


class FraudInTimeOrder(StatefulProcessor):
    """``FraudDetector``'s rule on transaction times, whatever order the rows arrive in.

    Transactions wait in list state until the watermark has passed them, as only then can none
    come in between any more. They are judged in the order of their time. The last small charge is
    forgotten once no later transaction can follow it in time.
    """

    def __init__(self, small: float = 1.0, large: float = 500.0, within_ms: int = 60_000):
        self.small, self.large, self.within_us = small, large, within_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", _HELD)
        self.flag = handle.getValueState("small_charge", _HELD)

    def _wake(self, us: int) -> None:
        self.handle.registerTimer(-(-us // 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, ["ts", "tx_id"])
        if len(batch):
            times = batch["ts"].astype("datetime64[us]").astype("int64")
            new = [(int(us), int(tx), None if pd.isna(amount) else float(amount))
                   for us, tx, amount in zip(times, batch["tx_id"], batch["amount"])]
            self.held.appendList(new)
            self._wake(new[0][0])
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed_us = timerValues.getCurrentWatermarkInMs() * 1000
        # Redelivered transactions are equal and count once.
        held = sorted({tuple(row) for row in self.held.get()}, key=lambda row: row[:2]) if self.held.exists() else []
        due = [row for row in held if row[0] <= passed_us]
        left = held[len(due):]
        before = tuple(self.flag.get()) if self.flag.exists() else None
        out = []
        for us, tx, amount in due:
            if before and amount is not None and amount > self.large and us - before[0] < self.within_us:
                out.append((key[0], before[1], tx, pd.Timestamp(before[0], unit="us"), pd.Timestamp(us, unit="us"),
                            before[2], amount))
            before = (us, tx, amount) if amount is not None and amount < self.small else None
        if left:
            self.held.put(left)
            self._wake(left[0][0])
        elif held:
            self.held.clear()
        if before and before[0] + self.within_us > passed_us:
            self.flag.update(before)
            self._wake(before[0] + self.within_us)
        else:
            self.flag.clear()
        if out:
            yield pd.DataFrame(out, columns=["account_id", "small_tx_id", "large_tx_id", "small_ts", "large_ts",
                                             "small_amount", "large_amount"])

    def close(self) -> None:
        pass


LONG_RIDE_SCHEMA = ("ride_id long, start_time timestamp, taxi_id long, driver_id long, "
                    "start_lon float, start_lat float")

_OPEN_RIDE = StructType([StructField("start_time", TimestampType()), StructField("taxi_id", LongType()),
                         StructField("driver_id", LongType()), StructField("start_lon", FloatType()),
                         StructField("start_lat", FloatType())])
_CLOSED = StructType([StructField("end_time", TimestampType())])


class LongRideAlerts(StatefulProcessor):
    """Alert when a START sees no closing END by start + timeout (event-time timer).

    By default an END closes the ride only if it ends within the timeout, so
    the result does not depend on how rows are cut into micro-batches;
    ``cancel_on_any_end`` instead lets any END that arrives first cancel.
    Lone ENDs are kept until ``ttl_ms`` past their time, then dropped.
    """

    def __init__(self, timeout_ms: int = 7_200_000, cancel_on_any_end: bool = False,
                 ttl_ms: int = 7_200_000):
        self.timeout_ms, self.cancel_on_any_end, self.ttl_ms = timeout_ms, cancel_on_any_end, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.start = handle.getValueState("start", _OPEN_RIDE)
        self.end = handle.getValueState("end", _CLOSED)
        self.done = handle.getValueState("done", StructType([StructField("d", BooleanType())]))

    def _ms(self, ts) -> int:
        return int(pd.Timestamp(ts).value // 1_000_000)

    def _closes(self, start_time, end_time) -> bool:
        if self.cancel_on_any_end:
            return True
        return self._ms(end_time) <= self._ms(start_time) + self.timeout_ms

    def _finish(self, now_ms: int) -> None:
        """The ride closed or alerted: keep only a marker until ``ttl_ms`` has passed."""
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        self.start.clear()
        self.end.clear()
        self.done.update((True,))
        self.handle.registerTimer(max(now_ms, 0) + self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.done.exists():
            return iter([])
        now_ms = timerValues.getCurrentWatermarkInMs()
        batch = _rows(rows, ["arrival_time", "is_start"])
        for r in batch.itertuples(index=False):
            if r.is_start:
                if self.start.exists():
                    continue
                end = self.end.get()[0] if self.end.exists() else None
                if end is not None and self._closes(r.start_time, end):
                    self._finish(now_ms)
                    return iter([])
                self.start.update((r.start_time, _int(r.taxi_id), _int(r.driver_id),
                                   r.start_lon, r.start_lat))
                for t in self.handle.listTimers():
                    self.handle.deleteTimer(t)
                self.handle.registerTimer(self._ms(r.start_time) + self.timeout_ms)
            else:
                if self.start.exists():
                    if self._closes(self.start.get()[0], r.end_time):
                        self._finish(now_ms)
                        return iter([])
                elif not self.end.exists() or r.end_time < self.end.get()[0]:
                    # Keep the earliest END seen before the START: it closes the most.
                    if not self.end.exists():
                        self.handle.registerTimer(self._ms(r.end_time) + self.ttl_ms)
                    self.end.update((r.end_time,))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.start.exists():
            s = self.start.get()
            self._finish(expiredTimerInfo.getExpiryTimeInMs())
            yield pd.DataFrame([(key[0], s[0], s[1], s[2], s[3], s[4])],
                               columns=["ride_id", "start_time", "taxi_id", "driver_id",
                                        "start_lon", "start_lat"])
        else:
            # A lone END or a finished ride whose grace period is over: drop all state.
            self.end.clear()
            self.done.clear()

    def close(self) -> None:
        pass


PAIR_SCHEMA = ("ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, "
               "tip float, tolls float, total_fare float, ride_arrival timestamp, fare_arrival timestamp")

_RIDE_SLOT = StructType([StructField("taxi_id", LongType()), StructField("driver_id", LongType()),
                         StructField("start_time", TimestampType()),
                         StructField("arrival", TimestampType())])
_FARE_SLOT = StructType([StructField("payment_type", StringType()), StructField("tip", FloatType()),
                         StructField("tolls", FloatType()), StructField("total_fare", FloatType()),
                         StructField("arrival", TimestampType())])


class PairOnce(StatefulProcessor):
    """One waiting slot per side; an arrival pairs with the other side's slot or replaces its own.

    Input rows carry ``side`` (0 ride, 1 fare) and both sides' columns.
    An optional ``ttl_ms`` clears a slot that waits longer than that.
    """

    def __init__(self, ttl_ms: int | None = None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.ride = handle.getValueState("ride", _RIDE_SLOT)
        self.fare = handle.getValueState("fare", _FARE_SLOT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, ["arrival_time", "side"])
        ride = self.ride.get() if self.ride.exists() else None
        fare = self.fare.get() if self.fare.exists() else None
        out = []
        for r in batch.itertuples(index=False):
            if r.side == 0:
                if fare is not None:
                    out.append((key[0], _int(r.taxi_id), _int(r.driver_id), r.start_time, fare[0],
                                fare[1], fare[2], fare[3], r.arrival_time, fare[4]))
                    fare = None
                else:
                    ride = (_int(r.taxi_id), _int(r.driver_id), r.start_time, r.arrival_time)
            else:
                if ride is not None:
                    out.append((key[0], ride[0], ride[1], ride[2], r.payment_type, r.tip, r.tolls,
                                r.total_fare, ride[3], r.arrival_time))
                    ride = None
                else:
                    fare = (r.payment_type, r.tip, r.tolls, r.total_fare, r.arrival_time)
        for state, slot in ((self.ride, ride), (self.fare, fare)):
            if slot is None:
                state.clear()
            else:
                state.update(slot)
        if self.ttl_ms and (ride is not None or fare is not None):
            self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + self.ttl_ms)
        if out:
            frame = pd.DataFrame(out, columns=["ride_id", "taxi_id", "driver_id", "start_time",
                                               "payment_type", "tip", "tolls", "total_fare",
                                               "ride_arrival", "fare_arrival"])
            for c in ("taxi_id", "driver_id"):
                frame[c] = frame[c].astype("Int64")
            yield frame

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.ride.clear()
        self.fare.clear()
        return iter([])

    def close(self) -> None:
        pass


PAIR_OR_LEFT_SCHEMA = "ride_id long, ride_arrival timestamp, fare_arrival timestamp, outcome string"

_WAITING = StructType([StructField("side", LongType()), StructField("arrival_us", LongType())])


class PairOrExpire(StatefulProcessor):
    """Pair rides with fares as ``PairOnce`` does, and give up on a row after ``wait_ms``.

    Input rows carry ``side`` (0 ride, 1 fare), ``arrival_time`` and ``row_id``, equal for exact
    repeats. As an arrival either pairs or replaces what waits, one slot holds all state. Event time
    is the arrival time: a timer returns the waiting row unpaired once its wait is over.
    """

    def __init__(self, wait_ms: int = 7_200_000):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.slot = handle.getValueState("waiting", _WAITING)

    def _out(self, key, found: list[dict[int, int]]) -> Iterator[pd.DataFrame]:
        if found:
            yield pd.DataFrame({
                "ride_id": key[0],
                **{name: pd.Series([pd.Timestamp(f[side], unit="us") if side in f else pd.NaT for f in found],
                                   dtype="datetime64[us]")
                   for side, name in enumerate(("ride_arrival", "fare_arrival"))},
                "outcome": ["paired" if len(f) == 2 else "unpaired" for f in found]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, ["arrival_time", "side", "row_id"])
        if not len(batch):
            return
        batch = batch.drop_duplicates(["side", "arrival_time", "row_id"])
        slot = tuple(self.slot.get()) if self.slot.exists() else None
        found = []
        times = batch["arrival_time"].astype("datetime64[us]").astype("int64")
        for side, us in zip(batch["side"], times):
            side, us = int(side), int(us)
            if slot and slot[0] != side and us - slot[1] <= self.wait_ms * 1000:
                found.append({slot[0]: slot[1], side: us})
                slot = None
            else:
                if slot:
                    found.append({slot[0]: slot[1]})
                slot = (side, us)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if slot:
            self.slot.update(slot)
            self.handle.registerTimer(slot[1] // 1000 + self.wait_ms + 1)
        else:
            self.slot.clear()
        yield from self._out(key, found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.slot.exists():
            side, us = self.slot.get()
            self.slot.clear()
            yield from self._out(key, [{side: us}])

    def close(self) -> None:
        pass


HOURLY_TIPS_SCHEMA = "window_end timestamp, driver_id long, tips double"


class WindowSumTimers(StatefulProcessor):
    """Per-key sums per tumbling window kept in map state, emitted by event-time timers.

    Every window gets one timer at its end minus 1 ms; when the watermark
    passes it the window's sum is emitted (labelled by the window end) and
    removed from state. Rows at or behind the watermark never reach the
    processor, even when their window is still open.
    """

    def __init__(self, size_ms: int = 3_600_000, time_col: str = "start_time",
                 value_col: str = "tip"):
        self.size_ms, self.time_col, self.value_col = size_ms, time_col, value_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sums = handle.getMapState("sums", StructType([StructField("end_ms", LongType())]),
                                       StructType([StructField("total", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            pdf = pdf[pdf[self.value_col].notna()]
            if not len(pdf):
                continue
            ms = pdf[self.time_col].astype("datetime64[us]").astype("int64") // 1000
            ends = (ms - ms % self.size_ms + self.size_ms).to_numpy()
            values = pdf[self.value_col].astype(float).to_numpy()
            for end, total in pd.Series(values).groupby(ends).sum().items():
                end = int(end)
                if self.sums.containsKey((end,)):
                    self.sums.updateValue((end,), (self.sums.getValue((end,))[0] + float(total),))
                else:
                    self.sums.updateValue((end,), (float(total),))
                    self.handle.registerTimer(end - 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs() + 1
        if self.sums.containsKey((end,)):
            total = self.sums.getValue((end,))[0]
            self.sums.removeKey((end,))
            yield pd.DataFrame({"window_end": [pd.Timestamp(end, unit="ms")],
                                "driver_id": [key[0]], "tips": [total]})

    def close(self) -> None:
        pass


RUNNING_COUNT_SCHEMA = "line_id long, position int, word string, running_count long"


class RunningCount(StatefulProcessor):
    """Every intermediate count of a key, one output row per occurrence.

    The count lives in value state; each micro-batch's occurrences of the
    key are taken in (line_id, position) order.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, ["line_id", "position"])
        if not len(batch):
            return
        start = self.count.get()[0] if self.count.exists() else 0
        counts = start + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        self.count.update((int(counts[-1]),))
        yield pd.DataFrame({"line_id": batch["line_id"].to_numpy(),
                            "position": batch["position"].to_numpy(),
                            "word": key[0], "running_count": counts})

    def close(self) -> None:
        pass
