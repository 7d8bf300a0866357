"""Mixing sources to target weights by balanced sampling (the cube method).

A source whose target is 1.3 times its size contributes every document once and three in ten
of them twice. Which three is drawn so that both their number and their total size come out
right, not only on average: the documents' inclusion probabilities are moved together, in
steps along which both totals stay the same, until each is 0 or 1. Only the last two of a
group cannot move any more. They are rounded, and a swap or two evens out the difference.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import same, settle

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: The mix holds this many times the total size of all sources.
SHARE = 1.5
#: No source counts for more than this many times its size.
MOST = 2.0
GROUP_ROWS = 5_000
#: Up to this many sources, about 60 bytes each, their plan is copied to every task.
FEW_SOURCES = 100_000
SEED = 17


def targets(sizes: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS,
            most: float = MOST) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources take weights in code point order, null last, and share ``share`` times the total
    by weight. A target stops at ``most`` times its source's size and the excess goes to the
    others by weight. The common level per unit of weight is the highest that any source
    would see if exactly those that fill up earlier were full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rated = (sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("_limit", most * F.col("source_size")))
    fills = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / others
    return (rated.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_limit", F.col("_weight") * F.col("_level")))
            .drop("_weight", "_limit", "_level"))


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and the sum of size times chance.

    Three open documents at a time move along the one direction that changes neither total;
    at least one of them arrives. At most two stay open.
    """
    chance = chance.copy()
    tiny = 1e-9
    open_: list[int] = []
    for i in range(len(size)):
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = size[open_]
        step = np.array([b - c, c - a, a - b], dtype=float)
        if not step.any():
            step = np.array([1.0, -1.0, 0.0])
        step /= np.abs(step).max()
        now = chance[open_]
        moves = step != 0
        room = np.where(step > 0, 1 - now, now)[moves] / np.abs(step[moves])
        back = np.where(step > 0, now, 1 - now)[moves] / np.abs(step[moves])
        ahead, behind = room.min(), back.min()
        # Going either way with these odds keeps every document's own chance.
        now = now + step * (ahead if rng.random() * (ahead + behind) < behind else -behind)
        now[now < tiny] = 0.0
        now[now > 1 - tiny] = 1.0
        chance[open_] = now
        open_ = [j for j in open_ if 0 < chance[j] < 1]
    return chance


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round the few chances still open, then even out the total size that this changes.

    While it helps, one document taken is swapped for one left out whose size differs by
    about the error, so the number of documents stays as it is.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    want = float(np.dot(size, chance))
    taken = chance > 0.5
    ways = [np.array(way, dtype=bool) for way in product((False, True), repeat=len(open_))]
    count = chance[open_].sum()
    taken[open_] = min(ways, key=lambda way: (abs(way.sum() - count) > 0.5 + 1e-9,
                                              abs(float(np.dot(size[open_], way - chance[open_])))))
    while True:
        error = float(size[taken].sum()) - want
        inside, outside = np.flatnonzero(taken), np.flatnonzero(~taken)
        if not len(inside) or not len(outside) or abs(error) < 1:
            return taken.astype(float)
        outside = outside[np.argsort(size[outside], kind="stable")]
        at = np.searchsorted(size[outside], size[inside] - error)
        after = np.full(len(inside), np.inf)
        partner = np.zeros(len(inside), dtype=int)
        for near in (np.clip(at - 1, 0, None), np.clip(at, None, len(outside) - 1)):
            left = np.abs(error - size[inside] + size[outside[near]])
            partner = np.where(left < after, outside[near], partner)
            after = np.minimum(left, after)
        best = int(np.argmin(after))
        if after[best] >= abs(error):
            return taken.astype(float)
        taken[inside[best]], taken[partner[best]] = False, True


def chosen(units: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``taken`` to ``units(unit, place, part, size, chance, ...)``: 1 for those drawn, else 0.

    ``unit`` is a number that sets the order of equal sizes, ``place`` numbers the source and ``part`` a
    group of its documents; each group is balanced on its own, in parallel.
    """
    def balance(docs: pa.Table) -> pa.Table:
        size = docs["size"].to_numpy().astype(float)
        order = np.lexsort((docs["unit"].to_numpy(), size))[::-1]
        rng = np.random.default_rng([seed, docs["place"][0].as_py(), docs["part"][0].as_py()])
        taken = np.empty(len(size), dtype="int64")
        taken[order] = land(size[order], flight(size[order], docs["chance"].to_numpy()[order], rng))
        return docs.append_column("taken", pa.array(taken))

    drawn = T.StructType([*units.schema.fields, T.StructField("taken", T.LongType())])
    return units.groupBy("place", "part").applyInArrow(balance, drawn)


def mixed(docs: DataFrame, size: str, key: str = "doc_id", source: str = "source", share: float = SHARE,
          weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    ``key`` names documents; rows that repeat a key and source count as one document. The
    result depends on the rows alone, so a rerun draws the same mix. Null sources are a source.
    Columns of ``docs`` that are named like the new ones are replaced.
    """
    units = settle(docs.groupBy(F.col(key).alias("_key"), F.col(source).alias("source"))
                   .agg(F.sum(size).alias("size")))
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("held"))
    plan = settle(targets(sizes, share, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    # A few sources go to every task; very many, such as web hosts, meet their documents in a shuffle.
    few = F.broadcast(plan) if plan.count() <= FEW_SOURCES else plan
    rated = units.join(few, same(units, plan, ["source"])).select(
        "_key", units["source"].alias("_source"), "size", "place", "source_size", "target",
        F.xxhash64("_key").alias("unit"), F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
        F.pmod(F.xxhash64("_key", F.lit(SEED)), F.floor(F.col("held") / GROUP_ROWS) + 1).alias("part"))
    counts = chosen(rated).select("_key", "_source", "source_size", "target", (F.col("whole") + F.col("taken")).alias("copies"))
    docs = docs.drop("source_size", "target", "copies")
    return docs.join(counts, docs[key].eqNullSafe(counts["_key"]) & docs[source].eqNullSafe(counts["_source"])
                     ).drop("_key", "_source")
