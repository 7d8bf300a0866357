"""Run a stream over a recorded feed, in the order in which its rows arrived.

The feed lands in a folder in slices of whole arrival minutes, each written by as many tasks as
Spark likes. After each slice the stream is started from its checkpoint, catches up and stops.
So every replay also shows that the stream can be stopped and resumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CAUGHT_UP = {"availableNow": True}


def replay(feed: DataFrame, clock: str, landing: str, start: Callable[[DataFrame], StreamingQuery],
           slices: int = 4, ends: Sequence[DataFrame] = ()) -> None:
    """Land ``feed`` in ``landing`` by its arrival column ``clock`` and run ``start`` on each slice.

    ``start`` gets the streaming DataFrame of the folder and must return a query that ends when it
    has caught up, always with the same checkpoint. ``ends`` are heartbeats that follow the feed one
    by one, for jobs that hold rows back: the watermark moves only after the run that reads one.
    """
    minute = F.date_trunc("minute", clock)
    shares = [i / slices for i in range(1, slices)]
    cuts = sorted(set(feed.agg(F.percentile_approx(minute, shares, 1000)).first()[0] or []))
    parts = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        rows = feed if low is None else feed.where(F.col(clock) >= F.lit(low))
        parts.append(rows if high is None else rows.where(F.col(clock) < F.lit(high)))
    for part in [*parts, *ends]:
        part.write.mode("append").parquet(landing)
        start(feed.sparkSession.readStream.schema(feed.schema).parquet(landing)).awaitTermination()
