"""Sharding by histogram sort: shards of nearly equal bytes, cut along a sort key.

Documents are ordered by a key that keeps copies of a text together and is otherwise random.
The cuts between shards are found without sorting: bytes are counted exactly below evenly
spaced candidate keys, and each cut is refined between the two candidates around it until it
is close enough. Only then are rows exchanged, once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import number_rows, text_or_empty

KEY_BITS = 63
TEXT_BITS = 38
#: Each round splits the range around a cut into 2 ** PROBE_BITS parts.
PROBE_BITS = 7
#: How far a cut may lie from its exact place, as a share of a shard.
TOLERANCE = 0.001


def spread_key(text: Column, key: Column) -> Column:
    """A number of ``KEY_BITS`` bits: a hash of the text, then one of the key.

    Equal texts are neighbours, and a text that fills several shards can still be cut.
    """
    tail = KEY_BITS - TEXT_BITS
    high = F.shiftrightunsigned(F.xxhash64(text_or_empty(text)), 64 - TEXT_BITS)
    return F.shiftleft(high, tail).bitwiseOR(F.shiftrightunsigned(F.xxhash64(key), 64 - tail))


def cuts(rows: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``n_shards - 1`` ascending keys that split ``rows(_order_key, size)`` into equal sizes.

    Each round collects the bytes of the probed parts alone: at most ``2 ** PROBE_BITS`` rows
    for each cut still open. A cut that falls inside a single row goes to the nearer side, and so
    does one inside the copies of a text: only a text that would fill more than a shard is cut.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / n_shards for i in range(1, n_shards)]
    found: dict[int, int] = {}
    # For each open cut: the part of the key range that holds it, and the bytes below that part.
    parts = {i: (0, 0) for i in range(len(goals))} if total else {}
    found = {} if total else dict.fromkeys(range(len(goals)), 0)
    bits = 0
    while parts:
        # Stop where texts end and keys begin.
        step = min(PROBE_BITS, (TEXT_BITS if bits < TEXT_BITS else KEY_BITS) - bits)
        shift, bits = KEY_BITS - bits, bits + step
        inside = rows if shift == KEY_BITS else rows.where(
            F.shiftright("_order_key", shift).isin(sorted({p for p, _ in parts.values()})))
        counted = {r[0]: (r[1], r[2]) for r in inside.groupBy(F.shiftright("_order_key", KEY_BITS - bits))
                   .agg(F.sum("size"), F.count(F.lit(1))).collect()}
        still = {}
        for i, (part, below) in parts.items():
            for probe in range(part << step, (part + 1) << step):
                size, n = counted.get(probe, (0, 0))
                if below + size >= goals[i]:
                    break
                below += size
            before, after = goals[i] - below, below + size - goals[i]
            whole = bits == KEY_BITS or bits == TEXT_BITS and size <= total / n_shards
            if n > 1 and min(before, after) > tolerance * total / n_shards and not whole:
                still[i] = (probe, below)
            else:
                found[i] = (probe + (after < before)) << (KEY_BITS - bits)
        parts = still
    return [found[i] for i in range(len(goals))]


def sharded(docs: DataFrame, size: Column, n_shards: int, key: str = "doc_id", text: str = "text",
            tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1... within it).

    Shards hold nearly equal sums of ``size``. The other columns of ``docs`` cross the network
    once. Null and empty texts count as copies of each other.
    """
    keyed = docs.withColumn("_order_key", spread_key(F.col(text), F.col(key)))
    probes = keyed.select("_order_key", size.alias("size")).persist(StorageLevel.MEMORY_AND_DISK)
    at = cuts(probes, n_shards, tolerance)
    rows = probes.count()
    probes.unpersist()
    shard = sum((F.when(F.col("_order_key") >= cut, 1).otherwise(0) for cut in at), F.lit(0))
    return number_rows(keyed.withColumn("shard", shard.cast("int")), ["shard"], ["_order_key", key],
                       "slot", rows).drop("_order_key")
