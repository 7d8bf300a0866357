"""Source-announced progress: heartbeat rows that move the watermark, then vanish.

A source that knows it has delivered everything up to time T can say so by
emitting a heartbeat row stamped T. Heartbeats travel with the data through
``withWatermark`` (so they advance event time even when no data arrives) and
are removed at the sink. Aggregations count only data rows, so a window that
saw nothing but heartbeats yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "is_heartbeat"


def heartbeat_rows(like: DataFrame, times: DataFrame, time_col: str) -> DataFrame:
    """Rows with ``like``'s columns, null except ``time_col`` (from ``times``) and the mark flag."""
    cols = []
    for field in like.schema.fields:
        if field.name == time_col:
            cols.append(F.col(time_col).cast(field.dataType).alias(time_col))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return times.select(*cols, F.lit(True).alias(MARK))


def with_heartbeats(data: DataFrame, marks: DataFrame, time_col: str) -> DataFrame:
    """Data rows (flag false) and heartbeat rows (flag true) as one stream or table."""
    return data.withColumn(MARK, F.lit(False)).unionByName(heartbeat_rows(data, marks, time_col))


def data_only() -> Column:
    return ~F.col(MARK)


def count_data(name: str = "count") -> Column:
    """Count of data rows in a group (heartbeats excluded)."""
    return F.count(F.when(data_only(), True)).alias(name)
