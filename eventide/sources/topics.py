"""Topic-shaped feeds: a message table (partition, offset, key, value, broker time).

``read_topic`` subscribes to a Kafka topic when the Kafka connector is on the
classpath; ``stream_feed_files`` reads the same message columns from files
landing in a folder (a recorded topic, or a mirror written by a connector).
Both yield the columns the decoders in ``sources.feeds`` expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TABLE_SCHEMAS


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Messages of a Kafka topic as (topic_partition, msg_offset, msg_key, msg_value, msg_time)."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("msg_time"))


def stream_feed_files(spark: SparkSession, location: str, feed: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A recorded topic as a stream: Parquet files of one feed landing in ``location``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)
