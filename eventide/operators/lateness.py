"""Batch form of a streaming watermark, so that late-data rules can be replayed.

A stream is taken in micro-batches of one arrival minute each. The watermark
in force for a minute is the largest event time seen in all earlier minutes,
minus the allowed delay; the first minute has none. A row is late when its
event time (or the end of its window) is at or behind the watermark in force
when it arrives.

The per-minute table has one row per distinct arrival minute, so its size is
bound by the time span of the feed, not by its volume (a year is 525,600
rows of 16 bytes). The running maximum over it is a single ordered pass, and it is
broadcast to the rows, which then stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_watermarks(df: DataFrame, event_time: Column | str, arrival_time: Column | str,
                      delay_ms: int = 0) -> DataFrame:
    """(arrival_minute, watermark) for every minute in which rows arrived."""
    per_minute = (df.groupBy(F.date_trunc("minute", _c(arrival_time)).alias("arrival_minute"))
                  .agg(F.max(_c(event_time)).alias("__max_event")))
    earlier = Window.orderBy("arrival_minute").rowsBetween(Window.unboundedPreceding, -1)
    wm = F.timestamp_micros(F.unix_micros(F.max("__max_event").over(earlier))
                            - F.lit(int(delay_ms) * 1000))
    return per_minute.select("arrival_minute", wm.alias("watermark"))


def minute_watermarks_with_previous(df: DataFrame, event_time: Column | str,
                                    arrival_time: Column | str, delay_ms: int = 0) -> DataFrame:
    """Like ``minute_watermarks`` plus ``previous_watermark``, the one of the minute before.

    A timer set for time d fires before minute m exactly when the watermark of
    the minute preceding m has reached d (watermarks never go back).
    """
    marks = minute_watermarks(df, event_time, arrival_time, delay_ms)
    return marks.withColumn("previous_watermark",
                            F.lag("watermark").over(Window.orderBy("arrival_minute")))


def with_arrival_watermark(df: DataFrame, event_time: Column | str,
                           arrival_time: Column | str, delay_ms: int = 0,
                           marks_from: DataFrame | None = None,
                           marks: DataFrame | None = None) -> DataFrame:
    """Add ``arrival_minute`` and the ``watermark`` in force when each row arrived.

    ``marks_from`` lets the watermark come from other rows than ``df`` (for
    example only the decodable messages of a feed); by default ``df`` itself.
    ``marks_from`` must carry the same ``event_time`` and ``arrival_time``. ``marks`` is a
    ready ``minute_watermarks`` table that covers every arrival minute of ``df``.
    """
    rows = df.withColumn("arrival_minute", F.date_trunc("minute", _c(arrival_time)))
    if marks is not None:
        pass
    elif marks_from is None:
        marks = minute_watermarks(df, event_time, arrival_time, delay_ms)
    else:
        # Minutes that only hold rows without a usable event time still see
        # the watermark of the minutes before them.
        minutes = (rows.select("arrival_minute", F.lit(None).cast("timestamp").alias("__e"))
                   .unionByName(marks_from.select(
                       F.date_trunc("minute", _c(arrival_time)).alias("arrival_minute"),
                       _c(event_time).alias("__e"))))
        marks = minute_watermarks(minutes, "__e", "arrival_minute", delay_ms)
    return rows.join(F.broadcast(marks), "arrival_minute", "left")


def not_late(threshold: Column | str) -> Column:
    """Row predicate: ``threshold`` is strictly after the watermark (or there is none)."""
    return F.col("watermark").isNull() | (_c(threshold) > F.col("watermark"))
