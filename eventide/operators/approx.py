"""Sketch-based estimates: distinct counts and quantiles per group.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark). A sketch holds its items exactly until it grows past a small list, so
small groups come out exact, and large ones carry a relative standard error
of about 1.04 / sqrt(2^lg_k): 0.8% at the default lg_k = 14, so 5% is six
standard errors. Sketches merge map-side, so only one sketch per group and
partition crosses the shuffle.

Quantiles use Greenwald-Khanna summaries (``percentile_approx``), whose rank
error is at most count / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values of ``col`` within each group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def grouped_distinct(df: DataFrame, keys: list[Column | str], col: str, name: str,
                     lg_k: int = 14) -> DataFrame:
    return df.groupBy(*keys).agg(distinct_estimate(col, lg_k).alias(name))


def grouped_quantiles(df: DataFrame, key: str, col: str, quantiles: dict[str, float],
                      accuracy: int = 1000, count_name: str = "rides") -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per ``key``."""
    probs = list(quantiles.values())
    q = F.percentile_approx(F.col(col), probs, accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("__q"))
    return out.select(key, count_name, *[F.col("__q")[i].cast("double").alias(n)
                                         for i, n in enumerate(quantiles)])
