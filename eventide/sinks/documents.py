"""An index of documents, written in bulk requests and upserted by document id.

A request is what a document store takes at once: one JSON document a line, at most so many of them
and so many bytes. Requests are put together inside the tasks that hold the documents. Here
they are appended to a table in shared storage, from which the index is read back; a job for a store
with a network interface sends the same requests from ``foreachPartition``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sinks.upsert import WRITTEN, newest_rows, write_batch

MOST_DOCUMENTS = 32
MOST_BYTES = 42_000_000


def bulk_requests(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``body, documents, bytes``: the rows of ``docs`` as requests within both limits.

    A document larger than ``most_bytes`` makes a request of its own.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines: list[str] = []
        size = 0

        def request() -> tuple[str, int, int]:
            return "\n".join(lines), len(lines), size + len(lines) - 1

        for batch in batches:
            done = []
            for line, length in zip(batch["line"], batch["length"]):
                if lines and (len(lines) == most_documents or size + len(lines) + length > most_bytes):
                    done.append(request())
                    lines, size = [], 0
                lines.append(line)
                size += length
            yield pd.DataFrame(done, columns=["body", "documents", "bytes"])
        if lines:
            yield pd.DataFrame([request()], columns=["body", "documents", "bytes"])

    line = F.to_json(F.struct("*"))
    return (docs.select(line.alias("line")).withColumn("length", F.octet_length("line"))
            .mapInPandas(gather, "body string, documents int, bytes long"))


def index_documents(docs: DataFrame, path: str) -> None:
    """Send all documents to the index at ``path``; a document replaces the one with its id."""
    write_batch(bulk_requests(docs), path)


def read_index(spark: SparkSession, path: str, schema: T.StructType, key: str = "doc_id") -> DataFrame:
    """The documents of the index, the one sent last for each id."""
    sent = spark.read.parquet(path).select(F.explode(F.split("body", "\n")).alias("line"), WRITTEN)
    return newest_rows(sent.select(F.from_json("line", schema).alias("doc"), WRITTEN).select("doc.*", WRITTEN), [key])
