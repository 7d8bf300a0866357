"""Word counting over text lines: tokens, totals, running and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import tokens
from eventide.operators.ordered import sequence_number


def tokenize_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per token occurrence: line id, 1-based position and word."""
    return lines.select(id_col, F.posexplode(tokens("value")).alias("pos", "word")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per word, plus the text line written for it, e.g. (to,2)."""
    words = lines.select(F.explode(tokens("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("line", F.format_string("(%s,%d)", F.col("word"), F.col("count")))


def word_running_count(lines: DataFrame, lines_per_bucket: int = 100_000) -> DataFrame:
    """Running count per word, one row per occurrence ordered by line id and position.

    Hot words are split into ranges of ``lines_per_bucket`` line ids, so a
    frequent word never lands in a single task.
    """
    occ = tokenize_lines(lines)
    bucket = F.floor(F.col("line_id") / F.lit(lines_per_bucket))
    out = sequence_number(occ, ["word"], ["line_id", "position"], bucket, "running_count")
    return out.select("line_id", "position", "word", "running_count")


def windowed_word_counts(lines: DataFrame, size: str = "5 seconds",
                         clock: str = "arrival_time") -> DataFrame:
    """Word counts per tumbling window of the ``clock`` column."""
    words = lines.select(F.col(clock), F.explode(tokens("value")).alias("word"))
    return (words.groupBy(F.window(clock, size).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))
