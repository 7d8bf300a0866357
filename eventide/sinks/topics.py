"""Publishing messages: to a Kafka topic when available, else to an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish(messages: DataFrame, checkpoint: str, servers: str | None = None,
            topic: str | None = None, path: str | None = None,
            trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of messages (``msg_value``, optional ``msg_key``) to a topic or table.

    With ``servers`` and ``topic`` the Kafka sink is used (at-least-once);
    otherwise the messages are appended to Parquet files at ``path``, whose
    sink log commits every micro-batch exactly once.
    """
    if servers and topic:
        cols = ["CAST(msg_value AS STRING) AS value"]
        if "msg_key" in messages.columns:
            cols.append("CAST(msg_key AS STRING) AS key")
        messages = messages.selectExpr(*cols)
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if servers and topic:
        return (writer.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).start())
    return writer.format("parquet").start(path)


def console(lines: DataFrame, checkpoint: str, mode: str = "append",
            trigger: dict | None = None) -> StreamingQuery:
    """Print every row of a stream (for example ride console lines) to standard output.

    Rows come to the driver one partition at a time.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        for row in batch.toLocalIterator():
            print(*row, sep=",")

    writer = lines.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).foreachBatch(show).start()
