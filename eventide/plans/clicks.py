"""Click feed queries: decoding, windowed counts, statistics messages and page reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import clicks as C
from eventide.operators.lateness import minute_watermarks as minute_marks
from eventide.operators.lateness import not_late, with_arrival_watermark
from eventide.plans.sql_parts import DECODED_CLICKS, VALID_CLICKS, minute_watermarks
from eventide.sources import feeds
from eventide.sources.tables import read_table


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "click_feed")


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.valid_clicks(_feed(spark, tables))


def click_json_decode(spark: SparkSession, tables: str,
                      quarantine_out: str | None = None) -> DataFrame:
    """Every distinct message decoded into click time and page, with ``ok``."""
    feed = _feed(spark, tables)
    decoded = feeds.distinct_messages(feeds.decode_clicks(feed).drop("msg_time"))
    if quarantine_out:
        bad = feeds.decode_clicks(feed).where(~F.col("ok")).select(*feeds.POSITION)
        (feeds.distinct_messages(feed).join(bad.distinct(), feeds.POSITION)
         .write.parquet(quarantine_out))
    return decoded


CLICK_JSON_DECODE_SQL = f"""
SELECT topic_partition, msg_offset,
       CASE WHEN click_time IS NOT NULL AND page IS NOT NULL THEN click_time END AS click_time,
       CASE WHEN click_time IS NOT NULL AND page IS NOT NULL THEN page END AS page,
       click_time IS NOT NULL AND page IS NOT NULL AS ok
FROM ({DECODED_CLICKS})
"""


def click_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per page per 15-second window of click time."""
    return C.click_counts(_clicks(spark, tables))


_COUNTS = """
SELECT time_bucket(INTERVAL 15 SECONDS, {clock}) AS window_start,
       time_bucket(INTERVAL 15 SECONDS, {clock}) + INTERVAL 15 SECONDS AS window_end,
       page, count(*) AS count
FROM ({src}) GROUP BY 1, 2, 3
"""

CLICK_COUNTS_SQL = _COUNTS.format(clock="click_time", src=VALID_CLICKS)


def click_count_arrival_time_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per page per 15-second window of arrival (broker) time."""
    return C.click_counts(_clicks(spark, tables), clock="msg_time")


CLICK_COUNT_ARRIVAL_TIME_JOB_SQL = _COUNTS.format(
    clock="CAST(timezone('UTC', msg_time) AS TIMESTAMP)", src=VALID_CLICKS)


def click_count_job(spark: SparkSession, tables: str, delay_ms: int = 200) -> DataFrame:
    """Windowed click counts under a 200 ms watermark, each with its JSON message."""
    clicks = _clicks(spark, tables)
    # Redeliveries cannot raise a maximum, and bad messages have no time, so the watermarks need
    # neither de-duplication nor a filter.
    decoded = feeds.decode_clicks(read_table(spark, tables, "click_feed"))
    marks = minute_marks(decoded, "click_time", "msg_time", delay_ms)
    marked = with_arrival_watermark(clicks, "click_time", "msg_time", marks=marks)
    window_end = F.timestamp_micros(
        (F.floor(F.unix_micros("click_time") / F.lit(15_000_000)) + 1) * F.lit(15_000_000))
    on_time = marked.where(not_late(window_end))
    counts = C.click_counts(on_time)
    return counts.withColumn("msg_value", C.statistics_message())


def click_json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded clicks encoded back into keyless JSON messages."""
    return C.encode_clicks(_clicks(spark, tables))


def page_peak_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per page: busiest 15-second window, total clicks and active windows."""
    return C.page_peak_window(_clicks(spark, tables))


PAGE_PEAK_WINDOW_SQL = f"""
SELECT page, arg_max(window_start, [count, -epoch_us(window_start)]) AS peak_window_start,
       max(count) AS peak_count, sum(count) AS total_clicks, count(*) AS windows
FROM ({CLICK_COUNTS_SQL}) GROUP BY page
"""


def approx_top_pages_per_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten most clicked pages per day (counts are exact here)."""
    return C.top_pages_per_day(_clicks(spark, tables), k)


_STATS_JSON = """json_object('windowStart', strftime(window_start, '%d-%m-%Y %I:%M:%S:%g'),
  'windowEnd', strftime(window_end, '%d-%m-%Y %I:%M:%S:%g'), 'page', page, 'count', count)::VARCHAR"""

CLICK_COUNT_JOB_SQL = f"""
WITH v AS ({VALID_CLICKS}),
m AS ({minute_watermarks("SELECT * FROM v", "click_time", "CAST(timezone('UTC', msg_time) AS TIMESTAMP)", 200)}),
k AS (SELECT v.* FROM v JOIN m ON date_trunc('minute', CAST(timezone('UTC', v.msg_time) AS TIMESTAMP)) = m.arrival_minute
      WHERE m.watermark IS NULL
         OR time_bucket(INTERVAL 15 SECONDS, click_time) + INTERVAL 15 SECONDS > m.watermark)
SELECT *, {_STATS_JSON} AS msg_value FROM ({_COUNTS.format(clock="click_time", src="SELECT * FROM k")})
"""

CLICK_JSON_ENCODE_SQL = f"""
SELECT topic_partition, msg_offset,
       json_object('timestamp', strftime(click_time, '%d-%m-%Y %I:%M:%S:%g'), 'page', page)::VARCHAR
         AS msg_value
FROM ({VALID_CLICKS})
"""


# Exact top pages per day (ranked by clicks, then page); the estimate is checked against it.
EXACT_TOP_PAGES_PER_DAY_SQL = f"""
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, page) AS INTEGER) AS rank,
         page, CAST(clicks AS DOUBLE) AS clicks
  FROM (SELECT CAST(click_time AS DATE) AS day, page, count(*) AS clicks FROM ({VALID_CLICKS}) GROUP BY 1, 2))
WHERE rank <= 10
"""
