"""Spend report operators: hourly sums per account, keyed merge, dashboard totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPEND_KEY = ["account_id", "log_ts"]


def spend_by_floored_hour(transactions: DataFrame) -> DataFrame:
    """Sum per account and clock hour, grouping on the floored time."""
    return (transactions.groupBy("account_id",
                                 F.date_trunc("hour", "transaction_time").alias("log_ts"))
            .agg(F.sum("amount").alias("amount")))


def spend_report(transactions: DataFrame, size: str = "1 hour") -> DataFrame:
    """Sum per account per tumbling window of transaction time, labelled by its start."""
    return (transactions.groupBy("account_id", F.window("transaction_time", size).alias("w"))
            .agg(F.sum("amount").alias("amount"))
            .select("account_id", F.col("w.start").alias("log_ts"), "amount"))


def merge_by_key(prior: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Keyed upsert: rows of ``updates`` replace prior rows with the same key.

    Both sides are tagged and unioned, then one aggregation per key keeps the
    update when there is one (keys are unique on each side, so every value
    column takes the row with the larger tag). Each input is read once, the
    aggregation is hash-based with a partial step before the shuffle, and
    running the merge twice with the same updates gives the same table.
    """
    values = [c for c in prior.columns if c not in key]
    tagged = (prior.select(*key, F.lit(0).alias("__src"), *values)
              .unionByName(updates.select(*key, F.lit(1).alias("__src"), *values)))
    return tagged.groupBy(*key).agg(*[F.max_by(c, "__src").alias(c) for c in values])


def report_differences(reported: DataFrame, actual: DataFrame) -> DataFrame:
    """Keys whose ``reported`` and ``actual`` amounts differ, or that only one side has."""
    status = (F.when(F.col("reported").isNull(), "missing").when(F.col("actual").isNull(), "no_messages")
              .otherwise("wrong"))
    return (reported.join(actual, SPEND_KEY, "full").where(~F.col("reported").eqNullSafe(F.col("actual")))
            .select(*SPEND_KEY, "reported", "actual", status.alias("status")))


def account_spend_totals(spend: DataFrame, as_of=None) -> DataFrame:
    """Dashboard: total per account, optionally only rows at or before ``as_of``."""
    rows = spend if as_of is None else spend.where(F.col("log_ts") <= F.lit(as_of).cast("timestamp"))
    return (rows.groupBy("account_id").agg(F.sum("amount").alias("value"))
            .select(F.col("account_id").cast("string").alias("metric"), "value"))
