"""Messages that no job can read, set aside with their position for repair and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources import feeds
from eventide.sources.tables import read_table

#: Offsets checked together: a partition of any length spreads over many tasks.
OFFSETS_AT_ONCE = 1_000_000

DECODERS = {
    "transaction": feeds.decode_transactions,
    "click": feeds.decode_clicks,
    "payment": feeds.decode_payments,
}


def bad_messages(feed: DataFrame, name: str) -> DataFrame:
    """The messages of one feed that its decoder marks as not ok, unchanged, each position once."""
    value = feed.select(*feeds.POSITION, F.struct("msg_time", "msg_value").alias("_sent"), "msg_time", "msg_value")
    bad = DECODERS[name](value, keep=["_sent"]).where("not ok")
    return feeds.distinct_messages(bad).select(F.lit(name).alias("feed"), *feeds.POSITION, "_sent.*")


def bad_message_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The undecodable messages of all three feeds; with ``out`` they are also written there.

    Together with the messages that the jobs decode they make up all distinct messages.
    """
    found = None
    for name in DECODERS:
        bad = bad_messages(read_table(spark, tables, f"{name}_feed"), name)
        found = bad if found is None else found.union(bad)
    if out is None:
        return found
    found.write.parquet(out)
    return spark.read.parquet(out)


def delivery_audit(feed: DataFrame) -> DataFrame:
    """Per topic partition: the offsets seen, how many are missing, from where on, and repeats."""
    block = F.floor(F.col("msg_offset") / OFFSETS_AT_ONCE)
    offsets = feed.groupBy("topic_partition", block.alias("block"), "msg_offset").count()
    at = Window.partitionBy("topic_partition", "block").orderBy("msg_offset")
    # The first offset of a block that is not followed by the next one.
    follows = F.lead("msg_offset").over(at) == F.col("msg_offset") + 1
    blocks = (offsets.withColumn("gap", F.when(~follows, F.col("msg_offset") + 1)).groupBy("topic_partition", "block")
              .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"), F.count(F.lit(1)).alias("held"),
                   F.sum("count").alias("rows"), F.min("gap").alias("gap")))
    line = Window.partitionBy("topic_partition").orderBy("block")
    apart = F.when(F.lead("first").over(line) != F.col("last") + 1, F.col("last") + 1)
    span = F.max("last") - F.min("first") + 1
    return (blocks.withColumn("gap", F.least("gap", apart)).groupBy("topic_partition")
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("held").alias("messages"),
                 (F.sum("rows") - F.sum("held")).alias("redelivered"), (span - F.sum("held")).alias("missing"),
                 F.min("gap").alias("first_missing")))


def feed_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lost and repeated messages of the three feeds, decodable or not."""
    found = [delivery_audit(read_table(spark, tables, f"{name}_feed").select(*feeds.POSITION)).select(
        F.lit(name).alias("feed"), "*") for name in DECODERS]
    return found[0].union(found[1]).union(found[2])


_AUDIT = """
SELECT '{name}' AS feed, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS messages, count(*) - count(DISTINCT msg_offset) AS redelivered,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       min(CASE WHEN next > msg_offset + 1 THEN msg_offset + 1 END) AS first_missing
FROM (SELECT *, lead(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS next FROM {name}_feed)
GROUP BY topic_partition
"""

FEED_DELIVERY_AUDIT_SQL = " UNION ALL ".join(_AUDIT.format(name=name) for name in DECODERS)
