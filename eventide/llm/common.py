"""What several text operations share: words, shared checkpoints, gapless numbering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

#: ASCII white space separates words; every other character belongs to one.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(text_or_empty(text), BLANKS), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def settle(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` to the shared checkpoint folder and read it back.

    The rows survive the loss of any executor, and work that several later steps
    need is done once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, rows: int,
                block_rows: int = 250_000) -> DataFrame:
    """Add ``name``: 0, 1, 2... without gaps within each group, the same on every run.

    A group may hold any share of the ``rows`` in ``df``. Hashed blocks of about
    ``block_rows`` rows are numbered apart and then shifted by the sizes of the blocks
    before them, so no task sees more than a block. ``order`` must tell rows apart;
    ``groups`` may not be null.
    """
    blocks = rows // block_rows + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*groups, "_block",
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*groups, "_block").orderBy(*order)
    return (dealt.withColumn("_nth", F.row_number().over(within) - 1)
            .join(shifts, [*groups, "_block"])
            .withColumn(name, (F.col("_nth") + F.col("_shift")).cast("long"))
            .drop("_block", "_nth", "_shift"))


def rank_rows(df: DataFrame, groups: list[str], order: list[str], name: str, held: str) -> DataFrame:
    """Add ``name``, each row's place within its group: 0, 1, 2... in the given order, null first,
    and ``held``, the number of rows in the group.

    Rows are sorted once across all tasks, so a group of any size spreads over many. What the
    tasks before a row hold of its group is then added up from one small row per task and group.
    """
    laid = settle(df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                  .withColumn("_at", F.monotonically_increasing_id()))
    # The upper bits of the id name the task.
    placed = laid.withColumn("_task", F.shiftright("_at", 33))
    parts = placed.groupBy(*groups, "_task").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_held"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_task").alias("_by"), (F.coalesce(F.sum("_held").over(before), F.lit(0)) - F.col("_from")).alias("_shift"),
                          F.sum("_held").over(group).alias(held))
    met = F.col("_task") == F.col("_by")
    for g in groups:
        met = met & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return placed.join(shifts, met).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name), held)


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: all ``columns`` equal, null matching null."""
    found = F.lit(True)
    for c in columns:
        found = found & left[c].eqNullSafe(right[c])
    return found


def portions(batches: Iterator[pa.RecordBatch], column: str, most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a text column holds about ``most`` bytes in each: at most that and one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // most)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def mixed_bits(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """One well spread 64-bit number for each pair of such numbers."""
    both = (one * np.uint64(0x9E3779B97F4A7C15)) ^ (other + np.uint64(0x632BE59BD9B4E019))
    both = (both ^ (both >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ (both >> np.uint64(29))


#: Frequent function words of the languages served, by language code.
COMMON_WORDS = {
    "en": "a an and are as at be by for from has he her his in is it not of on or she that the their "
          "they this to was were which with you",
    "de": "als am auch auf aus bei das dem den der des die ein eine einer er es für im in ist mit nach "
          "nicht sich sie sind und von war wie zu zum zur",
    "fr": "au aux avec ce ces dans de des du elle en est et il la le les leur mais ne ou par pas plus "
          "pour que qui sa se son sont sur un une",
    "es": "al con como de del el en es esta este la las lo los más no o para pero por que se su sus un "
          "una y",
}


def common_words() -> list[str]:
    return sorted({w for line in COMMON_WORDS.values() for w in line.split()})
