"""Payment operators: province names, running totals, dashboard top-k and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Province names by id 0..6.
PROVINCES = ["Beijing", "Shanghai", "Hangzhou", "Shenzhen", "Jiangxi", "Chongqing", "Xizang"]

PROVINCE_SCHEMA = T.StructType([T.StructField("province_id", T.IntegerType()),
                                T.StructField("province", T.StringType())])


def province_table(spark: SparkSession, names: list[str] = PROVINCES) -> DataFrame:
    """The province dimension as a table built from literal rows."""
    return spark.createDataFrame(list(enumerate(names)), PROVINCE_SCHEMA)


def province_name(province_id: F.Column, names: list[str] = PROVINCES) -> F.Column:
    """Name for an id; null for an unknown or missing id.

    The dimension is a fixed list of seven names, so it is inlined as a
    literal array instead of joined: no shuffle and no broadcast to size.
    """
    arr = F.array(*[F.lit(n) for n in names])
    return F.when(province_id.between(0, len(names) - 1), F.get(arr, province_id))


def with_province(payments: DataFrame, names: list[str] = PROVINCES) -> DataFrame:
    return payments.withColumn("province", province_name(F.col("province_id"), names))


def province_totals(payments: DataFrame, names: list[str] = PROVINCES) -> DataFrame:
    """Sum of payAmount per named province; null province or amount left out."""
    named = with_province(payments, names)
    return (named.where(F.col("province").isNotNull() & F.col("pay_amount").isNotNull())
            .groupBy("province").agg(F.sum("pay_amount").alias("pay_amount")))


def top_provinces(payments: DataFrame, k: int = 7, names: list[str] = PROVINCES) -> DataFrame:
    """The k provinces with the largest totals, ranked by total then name.

    The ranking sees one row per province (at most ``len(names)`` rows).
    """
    totals = province_totals(payments, names)
    w = Window.orderBy(F.col("pay_amount").desc(), F.col("province"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("rank", "province", "pay_amount"))


def province_share(payments: DataFrame, k: int = 7, names: list[str] = PROVINCES) -> DataFrame:
    """Each kept province's part of the total over the top k provinces."""
    top = top_provinces(payments, k, names)
    whole = Window.partitionBy(F.lit(1))
    return top.select("province", "pay_amount",
                      (F.col("pay_amount") / F.sum("pay_amount").over(whole)).alias("share"))


def province_documents(payments: DataFrame, names: list[str] = PROVINCES) -> DataFrame:
    """One document per province value, null included; its id is the name or n/a."""
    named = with_province(payments, names)
    return (named.groupBy("province").agg(F.sum("pay_amount").alias("pay_amount"))
            .select(F.coalesce("province", F.lit("n/a")).alias("doc_id"), "province",
                    "pay_amount"))


def order_documents(payments: DataFrame, names: list[str] = PROVINCES) -> DataFrame:
    """One document per order, null included, from its latest message; its id is the order's or n/a."""
    latest = F.max(F.struct("msg_time", "topic_partition", "msg_offset", "create_time", "pay_amount", "pay_platform", "province_id"))
    return (with_province(payments.groupBy("order_id").agg(latest.alias("m")).select("order_id", "m.*"), names)
            .select(F.coalesce(F.col("order_id").cast("string"), F.lit("n/a")).alias("doc_id"), "create_time",
                    "pay_amount", "pay_platform", "province"))


def payments_per_minute_by_platform(payments: DataFrame, size: str = "1 minute") -> DataFrame:
    """Count and sum of payments per platform per window of creation time."""
    created = F.try_to_timestamp(F.col("create_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    timed = payments.withColumn("__t", created).where(
        F.col("__t").isNotNull() & F.col("pay_platform").isNotNull())
    return (timed.groupBy(F.window("__t", size).alias("w"), "pay_platform")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("pay_amount").alias("pay_amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pay_platform", "payments", "pay_amount"))
