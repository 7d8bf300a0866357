"""Damped random-walk scores (PageRank) on a weighted directed graph.

Edges are aggregated once and kept partitioned by source; each iteration
joins the current scores to the edges, spreads them along out-weights and
adds the teleport and dangling mass. Both sides are bounded by the graph
(nodes and distinct edges), not by the number of rows that built it. Every
step is written as a table under the shared checkpoint folder, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_scratch_folder


def weighted_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, w): the number of rows from src to dst, self-loops included."""
    return pairs.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def _compose(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two-step transitions: p(u, v) = sum over w of a(u, w) * b(w, v)."""
    return (a.select(F.col("src"), F.col("dst").alias("mid"), F.col("p").alias("pa"))
            .join(b.select(F.col("src").alias("mid"), "dst", F.col("p").alias("pb")), "mid")
            .groupBy("src", "dst").agg(F.sum(F.col("pa") * F.col("pb")).alias("p")))


def _fill_bound(a: DataFrame, b: DataFrame) -> int:
    """Rows a composition can produce at most: sum over w of in_a(w) * out_b(w)."""
    ins = a.groupBy(F.col("dst").alias("w")).agg(F.count(F.lit(1)).alias("i"))
    outs = b.groupBy(F.col("src").alias("w")).agg(F.count(F.lit(1)).alias("o"))
    return ins.join(outs, "w").agg(F.sum(F.col("i") * F.col("o"))).first()[0] or 0


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 400, steps_per_table: int = 5, max_power: int = 8,
             fill_factor: int = 20) -> DataFrame:
    """Scores r with r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/out(a) + dangling/N).

    Because dangling mass is spread like the teleport vector (uniformly), r
    is the normalised solution x / sum(x) of x = b + d * P'x with b = (1-d)/N
    and P' the transitions with empty dangling rows.

    Several iterations run per Spark step: with P^m (the transitions composed
    with themselves by joins, m a power of two up to ``max_power``) and b_m
    (m plain steps from zero), x_{k+m} = b_m + d^m * (P^m)'x_k. A composition
    is only built when its size bound, sum over nodes of in-degree times
    out-degree, stays within ``fill_factor`` times the edge count, so dense
    graphs fall back to smaller m. Every node also has a zero-weight edge to
    itself, so one join and one aggregation per step cover all nodes.

    Steps chain into one plan; every ``steps_per_table`` steps x is written
    as a table (cutting the lineage) together with the step before, and the
    L1 change decides convergence. Only counts, that change and the final sum
    reach the driver. Returns (node, score).
    """
    spark = edges.sparkSession
    folder = new_scratch_folder(spark, "pagerank")
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out"))
    (edges.join(out_w.withColumnRenamed("node", "src"), "src")
     .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
     .write.parquet(f"{folder}/p1"))
    moves = spark.read.parquet(f"{folder}/p1")
    (edges.select(F.col("src").alias("node"))
     .union(edges.select(F.col("dst").alias("node"))).distinct()
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node " + edges.schema["src"].dataType.simpleString()
                                     + ", score double")
    base = (1 - damping) / n
    stays = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))

    def advance(trans: DataFrame, x: DataFrame, offset: DataFrame | None, scale: float) -> DataFrame:
        xs = x.select(F.col("node").alias("src"), "x")
        spread = (trans.join(xs, "src")
                  .groupBy(F.col("dst").alias("node"))
                  .agg((F.lit(scale) * F.sum(F.col("p") * F.col("x"))).alias("inflow")))
        if offset is None:
            return spread.select("node", (F.lit(base) + F.col("inflow")).alias("x"))
        return spread.join(offset, "node").select("node", (F.col("b") + F.col("inflow")).alias("x"))

    one_step = moves.unionByName(stays)
    # Compose P with itself while the result stays sparse.
    power, trans = 1, moves
    edge_count = moves.count()
    while power * 2 <= max_power and _fill_bound(trans, trans) <= fill_factor * max(edge_count, 1):
        _compose(trans, trans).write.parquet(f"{folder}/p{power * 2}")
        trans = spark.read.parquet(f"{folder}/p{power * 2}")
        power *= 2
    # b_m: m plain steps from the zero vector.
    b = nodes.select("node", F.lit(0.0).alias("x"))
    for _ in range(power):
        b = advance(one_step, b, None, damping)
    b.select("node", F.col("x").alias("b")).write.parquet(f"{folder}/b{power}")
    offset = spark.read.parquet(f"{folder}/b{power}")
    multi = trans.unionByName(stays)
    scale = damping ** power

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done, table = 0, 0
    while done < max_iter:
        for _ in range(steps_per_table - 1):
            x = advance(multi, x, offset, scale)
        before = x
        x = advance(multi, before, offset, scale).join(
            before.select("node", F.col("x").alias("prev")), "node")
        done += steps_per_table * power
        table += 1
        x.write.parquet(f"{folder}/x{table}")
        x = spark.read.parquet(f"{folder}/x{table}")
        change = x.agg(F.sum(F.abs(F.col("x") - F.col("prev")))).first()[0]
        x = x.select("node", "x")
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {done} iterations; raise max_iter or tol")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("score"))
