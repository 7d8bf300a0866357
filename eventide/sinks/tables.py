"""Batch sinks over Parquet tables.

Outputs go to new locations: writers never replace what is already at a
path they are given (Spark's default error-if-exists mode).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sinks.upsert import WRITTEN, newest_rows


def split_write(df: DataFrame, passes: Column, clean_out: str | None,
                quarantine_out: str | None) -> DataFrame:
    """Write passing rows to ``clean_out`` and the others to ``quarantine_out``.

    The checked rows are written once to each side and read back, so the
    checks are not computed twice and the result is what the tables hold.
    """
    spark = df.sparkSession
    flagged = df.withColumn("__passes", passes)
    parts = []
    if clean_out:
        flagged.where("__passes").drop("__passes").write.parquet(clean_out)
        parts.append(spark.read.parquet(clean_out))
    if quarantine_out:
        flagged.where("NOT __passes").drop("__passes").write.parquet(quarantine_out)
        parts.append(spark.read.parquet(quarantine_out))
    if len(parts) == 2:
        return parts[0].unionByName(parts[1])
    return df


def write_text_lines(df: DataFrame, column: str, out: str) -> None:
    """One text line per row from a string column."""
    df.select(column).write.text(out)


def load_into_table(rows: DataFrame, table: str, keys: list[str], location: str | None = None) -> DataFrame:
    """Insert ``rows`` into a named catalog table, made if it is missing, and read it back.

    Only rows that the table does not hold yet are inserted, and of a key's rows the last
    inserted counts. So loading the same rows again changes nothing, and a corrected row takes the
    place of the old one. The table's schema is that of ``rows`` and the time of insertion; it lies
    in the warehouse, or at ``location``.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {table} ({columns}, {WRITTEN} bigint) USING parquet{place}")
    held = newest_rows(spark.table(table), keys)
    same = F.lit(True)
    for c in rows.columns:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}"))
    new = rows.alias("new").join(held.alias("held"), same, "left_anti")
    new.withColumn(WRITTEN, F.lit(time.time_ns())).write.insertInto(table)
    return newest_rows(spark.table(table), keys)


def stream_into_table(query: DataFrame, target: str, checkpoint: str, mode: str = "append"):
    """Continuously insert a streaming query's rows into a named catalog table."""
    return (query.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .toTable(target))
