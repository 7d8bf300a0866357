"""Near-duplicate texts by SimHash: fingerprints, linked when few bits differ.

A fingerprint bit is the majority vote of that bit over the 64-bit hashes of a text's word
shingles. Pairs are found with a pivot table: the Hamming distances of every fingerprint to
a fixed set of reference fingerprints. By the triangle inequality two fingerprints that
differ in few bits have nearly the same distance to every pivot, so a pair whose largest
difference over the pivots exceeds the limit is dropped before its bits are compared.

Which pairs meet at all follows from the pigeonhole principle: cut into ``max_bits + 2``
segments, two linked fingerprints agree in at least two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settle
from eventide.llm.components import components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes turned into bits at a time, which bounds memory for any length of text.
HASHES_AT_ONCE = 100_000
PIVOTS = [xxhash.xxh64_intdigest(b"pivot %d" % i, SEED) for i in range(12)]
#: Buckets beyond this are linked through shared neighbours instead of pair by pair.
CROWD = 200


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of one text, as a signed integer; 0 for a text without words.

    ASCII letters are lower-cased and ASCII white space separates words. A text of fewer
    words than a shingle is one shingle.
    """
    # Both bytes.lower and bytes.split look at ASCII only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[shingle - 1:])) or [(0, len(joined) + 1)]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e - 1], SEED)
                           for s, e in spans[at:at + HASHES_AT_ONCE]], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


def _signed(bits: int) -> int:
    """The same 64 bits as Spark's signed long."""
    return bits - (1 << 64) if bits >> 63 else bits


def _segments(bits: str, max_bits: int) -> Column:
    """One 64-bit bucket key for each pair of segments; pairs of a bucket may be linked."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.xxhash64(F.lit(i), F.col(bits).bitwiseAND(F.lit(_signed(m | n))))
                     for i, (m, n) in enumerate(combinations(masks, 2))])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: fingerprints of ``prints(bits)`` connected when at most ``max_bits`` differ.

    ``bits`` must be distinct. Within buckets of up to ``CROWD`` fingerprints every linked
    pair is returned. A larger bucket would hold too many pairs to list; there, each
    fingerprint names all values up to half the limit away, and those that name a common
    value are linked in a star. That reaches exactly the same components.
    """
    if max_bits % 2:
        raise ValueError("the limit must be even, so that two fingerprints can meet halfway")
    pivots = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(_signed(p)))).cast("byte")
              for p in PIVOTS]
    table = prints.select("bits", *[p.alias(f"to_{i}") for i, p in enumerate(pivots)])
    dealt = table.withColumn("bucket", F.explode(_segments("bits", max_bits)))
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = settle(dealt.join(sizes, "bucket"))

    few = shared.where(F.col("held") <= CROWD).drop("held")
    other = few.select("bucket", F.col("bits").alias("b"),
                       *[F.col(f"to_{i}").alias(f"b_{i}") for i in range(len(PIVOTS))])
    apart = F.greatest(*[F.abs(F.col(f"to_{i}") - F.col(f"b_{i}")) for i in range(len(PIVOTS))])
    near = (few.withColumnRenamed("bits", "a").join(
        other, (few.bucket == other.bucket) & (F.col("a") < F.col("b")) & (apart <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b"))

    crowd = shared.where(F.col("held") > CROWD).select("bits").distinct()
    flips = F.array(*[F.lit(_signed(sum(1 << i for i in flipped))).cast("long")
                      for n in range(max_bits // 2 + 1) for flipped in combinations(range(64), n)])
    named = crowd.select("bits", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"))
    star = named.groupBy("value").agg(F.collect_set("bits").alias("near")).where(F.size("near") > 1)
    return near.union(star.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
                      .where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``key, bits, component``: every document with the least key of its group.

    Fingerprints link at ``max_bits`` or fewer differing bits and groups are connected
    through any number of links. Texts without words share fingerprint 0, which links like
    any other. Copies meet once, as one fingerprint; their number costs nothing further on.
    """
    prints = settle(docs.select(F.col(key).alias("_key"), fingerprint(F.col(text), shingle).alias("bits")))
    first = settle(prints.groupBy("bits").agg(F.min("_key").alias("first")))
    pairs = links(first.select("bits"), max_bits)
    named = (pairs.join(first.toDF("a", "one"), "a").join(first.toDF("b", "two"), "b")
             .select(F.col("one").alias("a"), F.col("two").alias("b")))
    groups = components(named)
    classes = settle(first.join(groups, first["first"] == groups["node"], "left")
                     .select("bits", F.coalesce("component", "first").alias("component")))
    return prints.join(classes, "bits").select(F.col("_key").alias(key), "bits", "component")
