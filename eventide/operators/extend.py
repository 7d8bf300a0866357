"""User logic inside the jobs: scalar functions, window aggregates, flat maps, keyed state.

Each is a thin operator over a Spark extension point. Python runs on Arrow
batches (pandas), never row by row through the JVM boundary, and every
operator that needs a key's rows together first combines what it can per
partition so that a hot key does not move all its rows through one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn: Callable[..., pd.Series], return_type: T.DataType | str,
               name: str | None = None, spark: SparkSession | None = None):
    """Wrap a vectorized function (pandas Series in, Series out) as a Column function.

    With ``name`` it is also registered for SQL, e.g. ``SELECT name(col) ...``.
    """
    udf = F.pandas_udf(fn, return_type)
    if name:
        (spark or SparkSession.getActiveSession()).udf.register(name, udf)
    return udf


def apply_scalar_udf(df: DataFrame, udf, inputs: Sequence[str], output: str | None = None,
                     as_filter: bool = False) -> DataFrame:
    """Use a scalar function as a new column or, with ``as_filter``, as a predicate."""
    value: Column = udf(*[F.col(c) for c in inputs])
    if as_filter:
        return df.where(value)
    return df.withColumn(output or "value", value)


def _python_parallelism(df: DataFrame) -> int:
    """Partitions for a Python stage: an explicit count, which adaptive execution
    keeps (it would otherwise coalesce small shuffles into a single Python task)."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _window_start(time_col: str, size_us: int) -> Column:
    us = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def _size_us(size: str) -> int:
    amount, unit = size.split()
    scale = {"millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
             "hour": 3_600_000_000, "day": 86_400_000_000}
    return int(float(amount) * scale[unit.rstrip("s")])


#: Groups that a task folds before it sends their partial results on.
PARTIAL_GROUPS = 100_000


def window_aggregate(df: DataFrame, key: str, time_col: str, size: str,
                     create: Callable[[], Any], add: Callable[[Any, Any], Any],
                     merge: Callable[[Any, Any], Any], result: Callable[[Any], Any],
                     value_col: str, result_type: str) -> DataFrame:
    """A user's mergeable aggregate per key and tumbling window.

    Partials: every partition folds its own rows with ``create``/``add`` per
    (key, window) in ``mapInPandas``; only one pickled accumulator per key,
    window and partition crosses the shuffle. Final: ``merge`` per (key,
    window) in ``applyInPandas``, then ``result``. Returns key, window_start,
    window_end and ``value``.
    """
    size_us = _size_us(size)
    staged = df.select(F.col(key).alias("k"), _window_start(time_col, size_us).alias("w"),
                       F.col(value_col).alias("v"))
    key_type = df.schema[key].dataType.simpleString()
    partial_schema = f"k {key_type}, w timestamp, acc binary"

    def frame(accs: dict, name: str, turn: Callable[[Any], Any]) -> pd.DataFrame:
        return pd.DataFrame({"k": [s[0] for s in accs], "w": [s[1] for s in accs],
                             name: [turn(a) for a in accs.values()]})

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, w, v in zip(pdf["k"], pdf["w"], pdf["v"]):
                slot = (k, w)
                accs[slot] = add(accs[slot] if slot in accs else create(), v)
            # Any number of partial results per group will do: send them on before they fill the memory.
            if len(accs) >= PARTIAL_GROUPS:
                yield frame(accs, "acc", pickle.dumps)
                accs = {}
        if accs:
            yield frame(accs, "acc", pickle.dumps)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted by (key, window): all groups of a batch but the last are complete.
        accs: dict = {}
        for pdf in batches:
            for k, w, blob in zip(pdf["k"], pdf["w"], pdf["acc"]):
                part = pickle.loads(blob)
                slot = (k, w)
                accs[slot] = merge(accs[slot], part) if slot in accs else part
            if len(accs) > 1:
                last = next(reversed(accs))
                open_group = {last: accs.pop(last)}
                yield frame(accs, "value", result)
                accs = open_group
        if accs:
            yield frame(accs, "value", result)

    merged = (staged.mapInPandas(partials, partial_schema)
              .repartition(_python_parallelism(df), "k", "w").sortWithinPartitions("k", "w")
              .mapInPandas(final, f"k {key_type}, w timestamp, value {result_type}"))
    return merged.select(F.col("k").alias(key), F.col("w").alias("window_start"),
                         F.timestamp_micros(F.unix_micros("w") + F.lit(size_us)).alias("window_end"),
                         "value")


def window_reduce(df: DataFrame, key: str, time_col: str, size: str,
                  fn: Callable[[Any, Any], Any], value_col: str, result_type: str) -> DataFrame:
    """Pairwise reduce of ``value_col`` per key and window; returns key, window_end, value."""
    empty = object()

    def add(acc, v):
        return v if acc is empty else fn(acc, v)

    def merge(a, b):
        return b if a is empty else (a if b is empty else fn(a, b))

    out = window_aggregate(df, key, time_col, size, lambda: empty, add, merge,
                           lambda a: None if a is empty else a, value_col, result_type)
    return out.select(key, "window_end", "value")


def _starts_group(rows: pd.DataFrame, by: Sequence[str]) -> np.ndarray:
    """Whether each of the sorted rows differs from the one before; nulls are equal."""
    starts = np.zeros(len(rows), dtype=bool)
    starts[:1] = True
    for name in by:
        column, missing = rows[name], rows[name].isna().to_numpy()
        differs = column.ne(column.shift()).to_numpy(dtype=bool, na_value=True)
        starts[1:] |= differs[1:] & ~(missing[1:] & missing[:-1])
    return starts


def window_apply(df: DataFrame, key: str, time_col: str, size: str,
                 fn: Callable[[Any, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Pass all rows of one key and window to ``fn(key, start, end, rows)``.

    ``fn`` returns a DataFrame of output rows, or a dict for a single row
    (cheaper: single rows are gathered into one frame per batch).

    This is the buffering form: the whole (key, window) group meets in one
    call, so its size is bounded by one key's rows in one window. Groups are
    hash-partitioned and sorted, then streamed through ``mapInPandas``.
    """
    size_us = _size_us(size)
    step = pd.Timedelta(microseconds=size_us)
    staged = (df.withColumn("__w", _window_start(time_col, size_us))
              .repartition(_python_parallelism(df), key, "__w").sortWithinPartitions(key, "__w"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sorted by (key, window): a group is complete once the next one starts,
        # so at most one group is held while the batches stream through.
        pending: list[pd.DataFrame] = []
        done: list[pd.DataFrame] = []
        singles: list[dict] = []

        def call(k: Any, start: pd.Timestamp, end: pd.Timestamp, rows: pd.DataFrame) -> None:
            out = fn(k, start, end, rows)
            if isinstance(out, dict):
                singles.append(out)
            elif out is not None and len(out):
                done.append(out)

        def flush() -> None:
            rows = pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0]
            start = rows["__w"].iloc[0]
            call(rows[key].iloc[0], start, start + step, rows.drop(columns=["__w"]))
            pending.clear()

        for pdf in batches:
            if not len(pdf):
                continue
            if pending and not _starts_group(pd.concat([pending[-1].iloc[-1:], pdf.iloc[:1]]), [key, "__w"])[1]:
                # The open group goes on: take its rows off the batch.
                ends = np.flatnonzero(_starts_group(pdf, [key, "__w"])[1:])
                held = int(ends[0]) + 1 if len(ends) else len(pdf)
                pending.append(pdf.iloc[:held])
                pdf = pdf.iloc[held:]
                if not len(pdf):
                    continue
            if pending:
                flush()
            # What all groups need is worked out once per batch: most groups have a row or two.
            lows = np.flatnonzero(_starts_group(pdf, [key, "__w"]))
            windows, rows = pdf["__w"].iloc[lows], pdf.drop(columns=["__w"])
            for k, start, end, low, high in zip(pdf[key].iloc[lows].array, windows, windows + step,
                                                lows.tolist(), lows[1:].tolist()):
                call(k, start, end, rows.iloc[low:high].copy(deep=False))
            pending.append(pdf.iloc[lows[-1]:])
            if len(done) + len(singles) >= 4096:
                if singles:
                    done.append(pd.DataFrame(singles))
                    singles.clear()
                yield pd.concat(done, ignore_index=True)
                done.clear()
        if pending:
            flush()
        if singles:
            done.append(pd.DataFrame(singles))
        if done:
            yield pd.concat(done, ignore_index=True)

    return staged.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps a batch of rows to its outputs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)


def keyed_process(df: DataFrame, key: Sequence[str], processor, output_schema: str,
                  order: Sequence[str] = (), time_mode: str = "None",
                  output_mode: str = "Append", initial: DataFrame | None = None) -> DataFrame:
    """Run a ``StatefulProcessor`` per key (value/map state, timers) on a table or stream.

    Two inputs are given as their union, with a column that tells them apart. The rows of
    ``initial``, a table with the same key, reach ``handleInitialState`` before the first input.

    On a table the rows of a key reach the processor in ``order``; on a
    stream each micro-batch's rows of a key arrive together and the processor
    is expected to sort its chunk by the same columns.
    """
    spark = df.sparkSession
    from eventide.session import ROCKSDB_PROVIDER
    # Keyed state needs the RocksDB state store; keep a provider the session already names.
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not provider or provider.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.streams.active  # the state store coordinator lives in the stream manager
    if order and not df.isStreaming:
        df = df.repartition(_python_parallelism(df), *key).sortWithinPartitions(*key, *order)
        # Rows of a key now reach the processor in order: it may stream them.
        processor.presorted = True
    return df.groupBy(*key).transformWithStateInPandas(
        processor, output_schema, output_mode, time_mode,
        initialState=None if initial is None else initial.groupBy(*key))


def join_table_function(df: DataFrame, function: type, returns: str, inputs: Sequence[str | Column],
                        name: str | None = None) -> DataFrame:
    """Each row of ``df`` beside every row that a user's table function returns for it.

    ``function`` is a class whose ``eval`` takes the ``inputs`` and yields tuples of the columns that
    ``returns`` names. With ``name`` it is also registered for SQL: ``FROM t, LATERAL name(t.x)``.
    """
    udtf = F.udtf(function, returnType=returns)
    if name:
        df.sparkSession.udtf.register(name, udtf)
    return df.lateralJoin(udtf(*[(F.col(c) if isinstance(c, str) else c).outer() for c in inputs]))
