"""Holds on card accounts: set by fraud alerts or by staff, ended by a timer or by staff."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

HELD_SCHEMA = ("tx_id long, account_id long, ts timestamp, amount double, alert_tx_id long, "
               "held_until timestamp")

# Orders sort before transactions of the same moment: their rank is 0, that of transactions 1.
# Rows that arrived together are one element of the state, a list for each field.
_WAITING = StructType([StructField(name, ArrayType(kind)) for name, kind in (
    ("us", LongType()), ("rank", LongType()), ("tx_id", LongType()), ("amount", DoubleType()), ("until_us", LongType()))])
_HOLD = StructType([StructField("alert_tx_id", LongType()), StructField("until_us", LongType())])
_SMALL = StructType([StructField("us", LongType())])


class AccountHolds(StatefulProcessor):
    """Return the transactions of accounts that are on hold.

    A fraud alert (a charge below ``small`` directly followed by one above ``large`` within
    ``within_ms``) holds its account for ``hold_ms``, and never shortens a hold. Input rows are
    transactions (``until`` null, ``is_order`` false) and orders of staff (``is_order`` true), which hold
    the account until ``until`` or, without it, release it. Of two orders for one moment the last to
    arrive counts.

    Rows wait in list state until the watermark has passed them and are then taken in the order of
    their time, so arrival order changes nothing and a redelivery replaces itself. They are stored and
    fetched many at a time, as every call to the state store takes longer than the rule itself. The timer at the end of
    a hold clears it. Holds of an earlier run can be handed over as initial state
    (``account_id, alert_tx_id, held_until``).
    """

    def __init__(self, small: float = 1.0, large: float = 500.0, within_ms: int = 60_000,
                 hold_ms: int = 86_400_000):
        self.small, self.large = small, large
        self.within_us, self.hold_us = within_ms * 1000, hold_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", _WAITING)
        self.hold = handle.getValueState("hold", _HOLD)
        self.charge = handle.getValueState("small_charge", _SMALL)

    def _wake(self, us: int) -> None:
        self.handle.registerTimer(-(-us // 1000))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        for alert, until in zip(initialState["alert_tx_id"], _micros(initialState["held_until"])):
            if until is not None and (not self.hold.exists() or self.hold.get()[1] < until):
                self.hold.update((None if pd.isna(alert) else int(alert), until))
                self._wake(until)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:
            if part.empty:
                continue
            us, is_order = _micros(part["ts"]), part["is_order"].to_numpy(dtype=bool)
            txs = part["tx_id"].where(~is_order, 0).astype("int64").tolist()
            amounts = [None if pd.isna(amount) else float(amount) for amount in part["amount"]]
            self.waiting.appendValue((us, (~is_order).astype(int).tolist(), txs, amounts, _micros(part["until"])))
            first = min(us) if first is None else min(first, *us)
        if first is not None:
            self._wake(first)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed_us = timerValues.getCurrentWatermarkInMs() * 1000
        # Of rows for one moment the last to arrive counts.
        waiting = {(us, rank, tx): event for part in self.waiting.get() for us, rank, tx, *event in zip(*part)}
        hold = before = self.hold.get()
        charge_before = self.charge.get()
        charge = charge_before and charge_before[0]
        held, passed = [], sorted(moment for moment in waiting if moment[0] <= passed_us)
        for us, rank, tx in passed:
            amount, until = waiting.pop((us, rank, tx))
            if rank == 0:
                hold = None if until is None else (None, until)
                continue
            if hold and us < hold[1]:
                held.append((tx, us, amount, *hold))
            if charge is not None and amount is not None and amount > self.large and us - charge < self.within_us:
                hold = (tx, max(us + self.hold_us, hold[1] if hold else 0))
            charge = us if amount is not None and amount < self.small else None
        if waiting:
            self._wake(min(waiting)[0])
        if passed:
            self.waiting.clear()
            if waiting:
                rows = [(*moment, *event) for moment, event in waiting.items()]
                self.waiting.appendValue(tuple(list(field) for field in zip(*rows)))
        self._keep(self.hold, before, hold, hold and hold[1], passed_us)
        self._keep(self.charge, charge_before, None if charge is None else (charge,), charge and charge + self.within_us, passed_us)
        if held:
            tx, us, amount, alert, until = zip(*held)
            yield pd.DataFrame({
                "tx_id": tx, "account_id": key[0], "ts": pd.to_datetime(list(us), unit="us"),
                "amount": pd.Series(amount, dtype="float64"), "alert_tx_id": pd.Series(alert, dtype="Int64"),
                "held_until": pd.to_datetime(list(until), unit="us")})

    def _keep(self, state, before, value, ends_us: int | None, passed_us: int) -> None:
        """Store ``value`` in place of ``before`` until ``ends_us``, or clear it if that has passed."""
        if value is None or ends_us <= passed_us:
            if before is not None:
                state.clear()
        elif value != before:
            state.update(value)
            self._wake(ends_us)

    def close(self) -> None:
        pass


def _micros(times: pd.Series) -> list[int | None]:
    stamps = times.astype("datetime64[us]")
    return [None if missing else int(us) for us, missing in zip(stamps.astype("int64"), stamps.isna())]
