"""Order-sensitive operators per key that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; one driver, account or word can hold a large share of all rows.
These operators split each key into *buckets* that follow the order (an hour
of arrival, a range of line ids) and work per (key, bucket), so a hot key is
spread over as many tasks as it has buckets. A small per-(key, bucket) summary
then carries what earlier buckets contribute: a row count for positions, the
best row so far for running maxima, the last row for neighbour lookups.

``bucket`` must be a Column that never decreases along ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"
_POS = "__pos"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _join_summary(df: DataFrame, summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join rows with a per-(key, bucket) summary; keys and buckets are never null.

    The rows are partitioned by these columns already, so only the summary moves.
    """
    return df.join(summary, [*key, _B])


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                  bucket: Column) -> DataFrame:
    """Add the bucket and the 1-based position of each row inside its (key, bucket)."""
    w = Window.partitionBy(*key, _B).orderBy(*_cols(order))
    return df.withColumn(_B, bucket).withColumn(_POS, F.row_number().over(w))


def sequence_number(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, name: str = "seq") -> DataFrame:
    """1-based position of every row within its key, in ``order``.

    Equals ``row_number()`` over the whole key; rows tied on ``order`` get
    distinct positions in an unspecified order.
    """
    staged = with_position(df, key, order, bucket)
    counts = staged.groupBy(*key, _B).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = _join_summary(staged, offsets, key)
    return (out.withColumn(name, (F.col(_POS) + F.col("__off")).cast("long"))
            .drop(_B, _POS, "__off"))


def running_best(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                 bucket: Column, value: str, holder: str,
                 best_value: str, best_holder: str, seq: str | None = None) -> DataFrame:
    """Running maximum of ``value`` per key with the row that holds it.

    A tie keeps the earlier holder. Optionally adds the 1-based position ``seq``.
    """
    staged = with_position(df, key, order, bucket)
    # Larger value first, then the earlier row (smaller bucket, smaller position).
    rank = F.struct(F.col(value).alias("v"), (-F.col(_B).cast("long")).alias("b"),
                    (-F.col(_POS)).alias("p"), F.col(holder).alias("h"))
    upto = Window.partitionBy(*key, _B).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("__run", F.max(rank).over(upto))
    summary = staged.groupBy(*key, _B).agg(F.max(rank).alias("__best"),
                                            F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, _B, F.max("__best").over(before).alias("__prior"),
                             F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = _join_summary(staged, summary, key)
    best = F.greatest(F.col("__run"), F.col("__prior"))
    out = out.withColumn("__final", best)
    out = out.withColumn(best_value, F.col("__final.v")).withColumn(best_holder, F.col("__final.h"))
    if seq:
        out = out.withColumn(seq, (F.col(_POS) + F.col("__off")).cast("long"))
    return out.drop(_B, _POS, "__run", "__prior", "__off", "__final")


def previous_row(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                 bucket: Column, carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``carry`` columns within each key, in ``order``.

    The first row of a bucket takes the last row of the key's nearest earlier
    non-empty bucket; the first row of a key gets nulls.
    """
    staged = with_position(df, key, order, bucket)
    w = Window.partitionBy(*key, _B).orderBy(_POS)
    for c in carry:
        staged = staged.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    last = F.struct(F.col(_POS).alias("__p"), *[F.col(c).alias(c) for c in carry])
    tails = staged.groupBy(*key, _B).agg(F.max(last).alias("__last"))
    before = Window.partitionBy(*key).orderBy(_B)
    tails = tails.select(*key, _B, F.lag("__last").over(before).alias("__tail"))
    out = _join_summary(staged, tails, key)
    for c in carry:
        out = out.withColumn(f"{prefix}{c}",
                             F.when(F.col(_POS) == 1, F.col(f"__tail.{c}"))
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop(_B, _POS, "__tail")


def best_before(df: DataFrame, key: Sequence[str], order: str, bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``, the largest ``value`` of the key's earlier rows, null where there is none.

    A key must not hold the same ``order`` twice.
    """
    staged = df.withColumn(_B, bucket)
    earlier = Window.partitionBy(*key, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summary = staged.groupBy(*key, _B).agg(F.max(value).alias("__best"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*key, _B, F.max("__best").over(before).alias("__prior"))
    out = _join_summary(staged.withColumn("__run", F.max(value).over(earlier)), summary, key)
    return out.withColumn(name, F.greatest("__run", "__prior")).drop(_B, "__run", "__prior")


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                bucket: Column, value: str, name: str = "running_total") -> DataFrame:
    """Running total of ``value`` per key in ``order`` (nulls add nothing).

    Totals of earlier buckets come from a per-(key, bucket) summary, so a hot
    key is summed in parallel across its buckets.
    """
    staged = df.withColumn(_B, bucket)
    upto = Window.partitionBy(*key, _B).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, 0)
    staged = staged.withColumn("__run", F.coalesce(F.sum(value).over(upto), F.lit(0)))
    totals = staged.groupBy(*key, _B).agg(F.coalesce(F.sum(value), F.lit(0)).alias("__t"))
    before = Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, _B, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    out = _join_summary(staged, offsets, key)
    return out.withColumn(name, F.col("__run") + F.col("__off")).drop(_B, "__run", "__off")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    Exact and skew-safe: rows are first ranked within (group, hash bucket of
    ``spread_by``), keeping k per bucket, so a group with very many rows is
    cut down in parallel; the final ranking sees at most ``buckets * k`` rows
    per group.
    """
    sub = F.pmod(F.xxhash64(spread_by), F.lit(buckets))
    first = Window.partitionBy(*group, sub).orderBy(*order)
    candidates = df.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(final).cast("int"))
            .where(F.col(rank) <= k).drop("__r"))
