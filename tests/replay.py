"""Replay a recorded feed as a stream: files in arrival order, one per micro-batch.

Used to run the streaming jobs on the small recorded tables of the tests: the
table is cut into ``slices`` consecutive ranges of its arrival column and
each range is written as its own file, in order, so that a file source with
``maxFilesPerTrigger=1`` processes the ranges one micro-batch at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_bounds(df: DataFrame, arrival_col: str, slices: int) -> list:
    """Arrival times cutting the table into ``slices`` ranges of similar size."""
    probs = [i / slices for i in range(1, slices)]
    row = df.agg(F.percentile_approx(F.col(arrival_col), probs, 10_000).alias("q")).first()
    return sorted(set(row.q or []))


def stage_in_arrival_order(df: DataFrame, arrival_col: str, folder: str,
                           bounds: list) -> int:
    """Write one file per arrival range into ``folder``, earliest range first.

    Returns the number of files. Empty ranges still get an (empty) file, so
    several feeds staged with the same bounds advance together.
    """
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(arrival_col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(arrival_col) < F.lit(hi))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return len(edges) - 1
