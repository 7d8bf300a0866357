"""Click operators: windowed counts, statistics messages, page peaks, top pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import CLICK_TIME_PATTERN
from eventide.operators.ordered import top_k_per_group


WINDOW = "15 seconds"


def click_counts(clicks: DataFrame, size: str = WINDOW, clock: str = "click_time") -> DataFrame:
    """Clicks per page per tumbling window of ``clock`` (click or arrival time)."""
    return (clicks.groupBy(F.window(clock, size).alias("w"), "page")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "page", "count"))


def statistics_message(time_pattern: str = CLICK_TIME_PATTERN) -> F.Column:
    """Compact JSON of a window's statistics, fields in wire order."""
    return F.to_json(F.struct(
        F.date_format("window_start", time_pattern).alias("windowStart"),
        F.date_format("window_end", time_pattern).alias("windowEnd"),
        F.col("page").alias("page"), F.col("count").alias("count")))


def click_message(time_pattern: str = CLICK_TIME_PATTERN) -> F.Column:
    """Compact JSON of one click in the feed's format."""
    return F.to_json(F.struct(F.date_format("click_time", time_pattern).alias("timestamp"),
                              F.col("page").alias("page")))


def encode_clicks(clicks: DataFrame, time_pattern: str = CLICK_TIME_PATTERN) -> DataFrame:
    return clicks.select("topic_partition", "msg_offset",
                         click_message(time_pattern).alias("msg_value"))


def page_peak_window(clicks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per page: busiest window (earliest on ties), total clicks, active windows."""
    per_window = click_counts(clicks, size)
    peak = F.max(F.struct(F.col("count").alias("count"),
                          (-F.unix_micros("window_start")).alias("neg_start"))).alias("p")
    return (per_window.groupBy("page")
            .agg(peak, F.sum("count").alias("total_clicks"), F.count(F.lit(1)).alias("windows"))
            .select("page", F.timestamp_micros(-F.col("p.neg_start")).alias("peak_window_start"),
                    F.col("p.count").alias("peak_count"), "total_clicks", "windows"))


def top_pages_per_day(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k most clicked pages per UTC day, ranked by clicks then page.

    Counts per (day, page) are exact and partially aggregated map-side; the
    ranking is two-level (see ``top_k_per_group``), so a day with a very long
    tail of pages is cut down in parallel.
    """
    counts = (clicks.groupBy(F.to_date("click_time").alias("day"), "page")
              .agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_k_per_group(counts, ["day"], [F.col("clicks").desc(), F.col("page")], k,
                             spread_by="page")
    return ranked.select("day", "rank", "page", F.col("clicks").cast("double").alias("clicks"))
