"""Card transaction queries: fraud alerts, daily alert report, CSV encoding, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import approx as AX
from eventide.operators import cards as CD
from eventide.session import new_scratch_folder
from eventide.sources.tables import read_table
from eventide.streaming.holds import HELD_SCHEMA
from eventide.streaming.jobs import fraud_hold_stream
from eventide.streaming.replay import CAUGHT_UP, replay


def _tx(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "card_transactions")


def fraud_detection_job(spark: SparkSession, tables: str, small: float = 1.00,
                        large: float = 500.00, within_ms: int = 60_000,
                        out: str | None = None) -> DataFrame:
    """Tiny charge directly followed within a minute by a large one, per account.

    With ``out`` the alerts are appended to an alert table keyed by the large
    transaction, so alerts of earlier runs stay and a repeated run adds none.
    """
    alerts = CD.fraud_alerts(_tx(spark, tables), small, large, within_ms)
    if out:
        from eventide.sinks.upsert import upsert_table
        return upsert_table(alerts, out, ["large_tx_id"])
    return alerts


_ALERTS = """
  SELECT * FROM (
    SELECT account_id, lag(tx_id) OVER w AS small_tx_id, tx_id AS large_tx_id,
           lag(ts) OVER w AS small_ts, ts AS large_ts, lag(amount) OVER w AS small_amount,
           amount AS large_amount
    FROM (SELECT DISTINCT ON (tx_id) * FROM card_transactions)
    WINDOW w AS (PARTITION BY account_id ORDER BY ts, tx_id))
  WHERE small_amount < 1.0 AND large_amount > 500.0
    AND epoch_us(large_ts) - epoch_us(small_ts) < 60000000
"""

FRAUD_DETECTION_JOB_SQL = _ALERTS


def card_velocity_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each card transaction with its account's activity in the 24 hours before."""
    return CD.velocity_features(_tx(spark, tables))


CARD_VELOCITY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (tx_id) tx_id, account_id, CAST(timezone('UTC', ts) AS TIMESTAMP) AS ts, amount FROM card_transactions)
SELECT tx_id, account_id, ts, count(*) OVER w AS tx_24h, coalesce(sum(amount) OVER w, 0.0) AS spend_24h,
       max(amount) OVER w AS max_24h,
       (epoch_us(ts) - epoch_us(max(ts) OVER (PARTITION BY account_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING
          AND INTERVAL 1 MICROSECOND PRECEDING))) / 1e6 AS seconds_since_last
FROM t WINDOW w AS (PARTITION BY account_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def fraud_hold_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Transactions held because a fraud alert came less than 24 hours before.

    With ``out`` they are also appended to a table of held transactions, where a repeated run
    adds none.
    """
    held = CD.held_transactions(_tx(spark, tables))
    if out:
        from eventide.sinks.upsert import upsert_table
        return upsert_table(held, out, ["tx_id"])
    return held


FRAUD_HOLD_JOB_SQL = f"""
SELECT tx_id, account_id, CAST(timezone('UTC', ts) AS TIMESTAMP) AS ts, amount, l.id AS alert_tx_id,
       CAST(timezone('UTC', l.at) AS TIMESTAMP) + INTERVAL 24 HOURS AS held_until
FROM (SELECT t.*, (SELECT max({{'at': large_ts, 'id': large_tx_id}}) FROM ({_ALERTS}) a WHERE a.account_id = t.account_id
                   AND (large_ts < t.ts OR large_ts = t.ts AND large_tx_id < t.tx_id)) AS l
      FROM (SELECT DISTINCT ON (tx_id) * FROM card_transactions) t)
WHERE epoch_us(ts) < epoch_us(l.at) + 86400000000
"""


def stream_replay_fraud_holds(spark: SparkSession, tables: str, slices: int = 2) -> DataFrame:
    """The table of held transactions as a stream leaves it that got all transactions in time order.

    Between slices the stream is stopped and resumed, with its holds in force. The result equals
    ``fraud_hold_job``.
    """
    tx = _tx(spark, tables)
    base = new_scratch_folder(spark, "holds-replay")
    # Heartbeats: transactions without an amount, days after the last one, of an account of their own.
    ends = [tx.agg((F.max("ts") + F.expr(f"INTERVAL {days} DAYS")).alias("ts")).select(
                *[F.col(c) if c == "ts" else F.lit(None if c == "amount" else -days).cast(tx.schema[c].dataType).alias(c)
                  for c in tx.columns]) for days in (2, 4)]
    replay(tx, "ts", f"{base}/landing",
           lambda rows: fraud_hold_stream(rows, f"{base}/held", f"{base}/checkpoint", trigger=CAUGHT_UP), slices, ends)
    return spark.read.schema(HELD_SCHEMA).parquet(f"{base}/held")


def fraud_alert_daily_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: fraud alerts, alerted accounts and the large amounts at risk."""
    return CD.daily_alert_summary(CD.fraud_alerts(_tx(spark, tables)))


FRAUD_ALERT_DAILY_ACCOUNTS_SQL = f"""
SELECT CAST(large_ts AS DATE) AS day, count(*) AS alerts, count(DISTINCT account_id) AS accounts,
       sum(large_amount) AS at_risk
FROM ({_ALERTS}) GROUP BY 1
"""


def card_transaction_csv_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions as CSV messages keyed by account, stamped with their time."""
    return CD.encode_transactions_csv(_tx(spark, tables))


def approx_distinct_accounts_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct accounts transacting per hour (HLL sketches)."""
    return AX.grouped_distinct(_tx(spark, tables), [F.date_trunc("hour", "ts").alias("hour")],
                               "account_id", "accounts")


# Exact distinct accounts: the sketch estimate is checked against this within tolerance.
EXACT_DISTINCT_ACCOUNTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', ts) AS hour, CAST(count(DISTINCT account_id) AS DOUBLE) AS accounts
FROM card_transactions GROUP BY 1
"""
