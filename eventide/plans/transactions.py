"""Transaction feed queries: CSV decoding, hourly spend and the keyed spend report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import spend as S
from eventide.operators.lateness import minute_watermarks as minute_marks
from eventide.operators.lateness import not_late, with_arrival_watermark
from eventide.plans.sql_parts import DECODED_TRANSACTIONS, VALID_TRANSACTIONS, minute_watermarks
from eventide.session import new_scratch_folder
from eventide.sources import feeds
from eventide.sources.tables import read_table
from eventide.streaming.jobs import current_spend, spend_report_by_minute_stream
from eventide.streaming.replay import CAUGHT_UP, replay


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "transaction_feed")


def transaction_csv_decode(spark: SparkSession, tables: str,
                           quarantine_out: str | None = None) -> DataFrame:
    """Every distinct message decoded, with ``ok`` false for undecodable ones.

    With ``quarantine_out`` the messages that are not ok are written there
    with their position and raw text.
    """
    feed = _feed(spark, tables)
    decoded = feeds.distinct_messages(feeds.decode_transactions(feed).drop("msg_time"))
    if quarantine_out:
        (feeds.distinct_messages(feed.where(~feeds.transaction_ok(F.col("msg_value"))))
         .write.parquet(quarantine_out))
    return decoded


TRANSACTION_CSV_DECODE_SQL = f"""
SELECT topic_partition, msg_offset,
       CASE WHEN ok THEN a END AS account_id, CASE WHEN ok THEN m END AS amount,
       CASE WHEN ok THEN CAST(t AS TIMESTAMP) END AS transaction_time, ok
FROM (SELECT *, matched AND a IS NOT NULL AND m IS NOT NULL AND t IS NOT NULL AS ok
      FROM ({DECODED_TRANSACTIONS}))
"""


def _transactions(spark: SparkSession, tables: str) -> DataFrame:
    return feeds.valid_transactions(_feed(spark, tables))


def spend_by_floored_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Spend per account and clock hour, grouping on the floored time."""
    return S.spend_by_floored_hour(_transactions(spark, tables))


SPEND_BY_FLOORED_HOUR_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM ({VALID_TRANSACTIONS}) GROUP BY 1, 2
"""


def _prior_report(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "spend_report")


def spend_report_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The spend report after merging hourly spend from the whole feed by key."""
    updates = S.spend_by_floored_hour(_transactions(spark, tables))
    return S.merge_by_key(_prior_report(spark, tables), updates, S.SPEND_KEY)


SPEND_REPORT_UPSERT_SQL = f"""
WITH n AS ({SPEND_BY_FLOORED_HOUR_SQL})
SELECT account_id, log_ts, amount FROM n
UNION ALL
SELECT account_id, CAST(timezone('UTC', log_ts) AS TIMESTAMP), amount FROM spend_report p
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.account_id = p.account_id
                  AND n.log_ts = CAST(timezone('UTC', p.log_ts) AS TIMESTAMP))
"""


def spend_report_job(spark: SparkSession, tables: str, delay_ms: int = 5_000) -> DataFrame:
    """Hourly event-time windows with a 5 s watermark, upserted into the spend report.

    Messages whose window has closed when they arrive are left out; the
    watermark follows the decodable messages only.
    """
    tx = _transactions(spark, tables)
    # Redeliveries cannot raise a maximum, so the watermarks need no de-duplication.
    decoded = feeds.decode_transactions(read_table(spark, tables, "transaction_feed"))
    marks = minute_marks(decoded, "transaction_time", "msg_time", delay_ms)
    marked = with_arrival_watermark(tx, "transaction_time", "msg_time", marks=marks)
    on_time = marked.where(not_late(F.date_trunc("hour", "transaction_time")
                                    + F.expr("INTERVAL 1 HOUR")))
    updates = S.spend_report(on_time)
    return S.merge_by_key(_prior_report(spark, tables), updates, S.SPEND_KEY)


SPEND_REPORT_JOB_SQL = f"""
WITH v AS ({VALID_TRANSACTIONS}),
m AS ({minute_watermarks("SELECT * FROM v", "transaction_time", "CAST(timezone('UTC', msg_time) AS TIMESTAMP)", 5000)}),
n AS (
  SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
  FROM v JOIN m ON date_trunc('minute', CAST(timezone('UTC', v.msg_time) AS TIMESTAMP)) = m.arrival_minute
  WHERE m.watermark IS NULL OR date_trunc('hour', transaction_time) + INTERVAL 1 HOUR > m.watermark
  GROUP BY 1, 2)
SELECT account_id, log_ts, amount FROM n
UNION ALL
SELECT account_id, CAST(timezone('UTC', log_ts) AS TIMESTAMP), amount FROM spend_report p
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.account_id = p.account_id
                  AND n.log_ts = CAST(timezone('UTC', p.log_ts) AS TIMESTAMP))
"""


def stream_replay_spend_report(spark: SparkSession, tables: str, slices: int = 4) -> DataFrame:
    """The spend report as a stream leaves it that got the whole feed in arrival order.

    The stream is stopped and resumed between slices, which changes nothing, so the result
    equals ``spend_report_job``.
    """
    base = new_scratch_folder(spark, "spend-replay")
    replay(read_table(spark, tables, "transaction_feed"), "msg_time", f"{base}/landing",
           lambda feed: spend_report_by_minute_stream(feed, base, f"{base}/checkpoint", trigger=CAUGHT_UP), slices)
    return S.merge_by_key(_prior_report(spark, tables), current_spend(spark, base), S.SPEND_KEY)


def spend_report_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the stored report that differ from the sums of the whole feed, and why."""
    actual = S.spend_by_floored_hour(_transactions(spark, tables)).withColumnRenamed("amount", "actual")
    return S.report_differences(_prior_report(spark, tables).withColumnRenamed("amount", "reported"), actual)


SPEND_REPORT_RECONCILIATION_SQL = f"""
WITH n AS ({SPEND_BY_FLOORED_HOUR_SQL}),
p AS (SELECT account_id, CAST(timezone('UTC', log_ts) AS TIMESTAMP) AS log_ts, amount FROM spend_report)
SELECT account_id, log_ts, p.amount AS reported, n.amount AS actual,
       CASE WHEN p.amount IS NULL THEN 'missing' WHEN n.amount IS NULL THEN 'no_messages' ELSE 'wrong' END AS status
FROM n FULL JOIN p USING (account_id, log_ts) WHERE n.amount IS DISTINCT FROM p.amount
"""


def account_spend_totals(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Dashboard totals per account from the spend report, optionally as of a time."""
    return S.account_spend_totals(_prior_report(spark, tables), as_of)


ACCOUNT_SPEND_TOTALS_SQL = """
SELECT CAST(account_id AS VARCHAR) AS metric, CAST(sum(amount) AS BIGINT) AS value
FROM spend_report GROUP BY account_id
"""
