"""Read the feed tables with their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one feed table stored as Parquet under ``base_dir``.

    All feed times are UTC instants and every hour, day and text rendering
    is meant in UTC, so the session time zone is set to UTC here as well.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files of one feed as they land in ``location``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)
