"""Card transaction operators: fraud pattern alerts and CSV encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import PLAIN_TIME_PATTERN, shortest_decimal


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """Redeliveries share their tx_id and are exact copies: keep one."""
    return tx.dropDuplicates(["tx_id"])


def fraud_alerts(tx: DataFrame, small: float = 1.00, large: float = 500.00,
                 within_ms: int = 60_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """A transaction under ``small`` directly followed by one over ``large`` in time.

    Per account, transactions are ordered by ts, then tx_id; both comparisons
    and the gap are strict. Any transaction in between breaks the pair, and a
    null amount neither sets nor fires.

    Accounts are cut into time buckets (an hour by default), so a very busy
    account still spreads over many tasks. A pair only counts when its gap is
    under ``within_ms``, so each bucket only needs the rows of the last
    ``within_ms`` before it: those are copied into it, and one ordered pass
    per (account, bucket) finds every pair. Redeliveries of a tx_id share its
    account and time, so they meet in the same partition and are dropped
    there, without a shuffle of their own.
    """
    # Buckets must be longer than the gap; widen them for long gaps.
    bucket_ms = max(bucket_ms, 4 * int(within_ms))
    us = F.unix_micros("ts")
    bucket = F.floor(us / F.lit(bucket_ms * 1000))
    own = tx.select("account_id", "tx_id", "ts", "amount", bucket.alias("__b"),
                    F.lit(False).alias("__carry"))
    next_start = (bucket + 1) * F.lit(bucket_ms * 1000)
    carried = (tx.where(us >= next_start - F.lit(within_ms * 1000))
               .select("account_id", "tx_id", "ts", "amount", (bucket + 1).alias("__b"),
                       F.lit(True).alias("__carry")))
    w = Window.partitionBy("account_id", "__b").orderBy("ts", "tx_id")
    rows = own.unionByName(carried)
    rows = (rows.withColumn("__first", F.coalesce(F.lag("tx_id").over(w) != F.col("tx_id"), F.lit(True)))
            .where("__first").drop("__first"))
    paired = rows.select("*", *[F.lag(c).over(w).alias(f"small_{c}") for c in ("tx_id", "ts", "amount")])
    gap = F.unix_micros("ts") - F.unix_micros("small_ts")
    alert = (~F.col("__carry") & (F.col("small_amount") < F.lit(small))
             & (F.col("amount") > F.lit(large)) & (gap < F.lit(int(within_ms) * 1000)))
    return paired.where(alert).select(
        "account_id", "small_tx_id", F.col("tx_id").alias("large_tx_id"), "small_ts",
        F.col("ts").alias("large_ts"), "small_amount", F.col("amount").alias("large_amount"))


def _in_spans(tx: DataFrame, span_us: int) -> DataFrame:
    """Transactions cut into spans of time, ``span``; those of the span before come along, ``carried``.

    So a look back over at most ``span_us`` never leaves an account's span, and a busy account
    spreads over many tasks. Redeliveries are dropped where they meet, in the same shuffle.
    """
    span = F.floor(F.unix_micros("ts") / span_us)
    copies = F.array(F.struct(span.alias("span"), F.lit(False).alias("carried")),
                     F.struct((span + 1).alias("span"), F.lit(True).alias("carried")))
    return (tx.select("tx_id", "account_id", "ts", "amount", F.explode(copies).alias("s")).select("*", "s.*").drop("s")
            .repartition("account_id", "span").dropDuplicates(["account_id", "span", "tx_id"]))


def velocity_features(tx: DataFrame, hours: int = 24) -> DataFrame:
    """For each transaction, how often and how much its account spent in the ``hours`` before."""
    span_us = hours * 3_600_000_000
    rows = _in_spans(tx, span_us).withColumn("us", F.unix_micros("ts"))
    account = Window.partitionBy("account_id", "span").orderBy("us")
    past, earlier = account.rangeBetween(-span_us, -1), account.rangeBetween(Window.unboundedPreceding, -1)
    latest = (tx.groupBy("account_id", F.floor(F.unix_micros("ts") / span_us).alias("span"))
              .agg(F.max(F.unix_micros("ts")).alias("us")))
    before = Window.partitionBy("account_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    long_ago = latest.select("account_id", "span", F.max("us").over(before).alias("long_ago"))
    told = rows.select("*", F.count(F.lit(1)).over(past).alias("n"), F.sum("amount").over(past).alias("spend"),
                       F.max("amount").over(past).alias("most"), F.max("us").over(earlier).alias("last")).where("NOT carried")
    since = (F.col("us") - F.coalesce("last", "long_ago")) / 1_000_000
    return told.join(long_ago, ["account_id", "span"]).select(
        "tx_id", "account_id", "ts", F.col("n").alias(f"tx_{hours}h"), F.coalesce("spend", F.lit(0.0)).alias(f"spend_{hours}h"),
        F.col("most").alias(f"max_{hours}h"), since.alias("seconds_since_last"))


def held_transactions(tx: DataFrame, small: float = 1.00, large: float = 500.00, within_ms: int = 60_000,
                      hold_hours: int = 24) -> DataFrame:
    """Transactions of an account within ``hold_hours`` after a fraud alert, with the last such alert."""
    span_us = hold_hours * 3_600_000_000
    alerts = fraud_alerts(tx, small, large, within_ms).select(
        F.col("large_tx_id").alias("tx_id"), "account_id", F.col("large_ts").alias("ts"), F.lit(None).cast("double").alias("amount"))
    rows = (_in_spans(tx, span_us).where("NOT carried").withColumn("alert", F.lit(False))
            .unionByName(_in_spans(alerts, span_us).withColumn("alert", F.lit(True))))
    # An alert follows its own transaction, which it does not hold.
    before = Window.partitionBy("account_id", "span").orderBy("ts", "tx_id", "alert").rowsBetween(Window.unboundedPreceding, -1)
    alert = F.last(F.when(F.col("alert"), F.struct("tx_id", (F.col("ts") + F.expr(f"INTERVAL {hold_hours} HOURS")).alias("until"))), True)
    return (rows.withColumn("a", alert.over(before)).where("NOT alert AND ts < a.until")
            .select("tx_id", "account_id", "ts", "amount", F.col("a.tx_id").alias("alert_tx_id"), F.col("a.until").alias("held_until")))


def daily_alert_summary(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy(F.to_date("large_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.countDistinct("account_id").alias("accounts"),
                 F.sum("large_amount").alias("at_risk")))


def encode_transactions_csv(tx: DataFrame) -> DataFrame:
    """CSV messages keyed by account: 'account, amount, yyyy-MM-dd HH:mm:ss' in UTC."""
    one = distinct_transactions(tx).where(F.col("amount").isNotNull())
    value = F.concat_ws(", ", F.col("account_id").cast("string"),
                        shortest_decimal("amount", "double"),
                        F.date_format("ts", PLAIN_TIME_PATTERN))
    return one.select("tx_id", F.col("account_id").cast("string").alias("msg_key"),
                      value.alias("msg_value"), F.col("ts").alias("msg_time"))
