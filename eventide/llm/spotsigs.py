"""Document fingerprints made of spot signatures.

A signature is a common word, the anchor, with the next content words after it. Prose is full
of anchors while headings, menus and tables are not, so the set of a document's signatures
describes its running text and changes only where that text changes. So that texts without
running prose can be compared too, one word in ``EVERY`` is an anchor wherever it stands.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import common_words, text_or_empty

#: Content words in a signature, and how many words after the anchor they are sought in.
CHAIN = 2
REACH = 6
#: One word in so many, picked by its hash, is an anchor although it is not common.
EVERY = 8


def with_signatures(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one column of signatures, ascending 64-bit hashes, for each text column.

    ``columns`` maps new names to text columns. Case and punctuation don't matter. A text
    without a single signature (null, empty, very short, or without common words) gets the
    hash of the whole text instead, so that it resembles only its own copies.
    """
    out = docs
    for name, text in columns.items():
        whole = text_or_empty(F.col(text))
        # Common words become empty strings, which the chains then skip.
        out = out.withColumn("_words", F.array_remove(F.split(F.lower(whole), r"[^\p{L}\p{N}]+"), ""))
        out = out.withColumn("_content", F.concat(
            F.transform("_words", lambda w: F.when(w.isin(common_words()), "").otherwise(w)),
            F.array_repeat(F.lit(""), REACH)))
        n = F.size("_words")
        after = [F.slice("_content", F.lit(k), n).alias(f"w{k}") for k in range(2, REACH + 2)]
        spots = F.filter(F.arrays_zip(F.col("_words").alias("anchor"), F.slice("_content", F.lit(1), n).alias("w1"),
                                      *after), lambda s: (s["w1"] == "") | (F.pmod(F.xxhash64(s["anchor"]), F.lit(EVERY)) == 0))
        chains = F.transform(spots, lambda s: F.struct(s["anchor"].alias("anchor"), F.slice(F.array_remove(
            F.array(*[s[f"w{k}"] for k in range(2, REACH + 2)]), ""), 1, CHAIN).alias("chain")))
        full = F.filter(chains, lambda c: F.size(c["chain"]) == CHAIN)
        out = out.withColumn(name, F.sort_array(F.array_distinct(F.transform(full, lambda c: F.xxhash64(c)))))
        out = out.withColumn(name, F.when(F.size(name) == 0, F.array(F.xxhash64(whole))).otherwise(F.col(name)))
    return out.drop("_words", "_content")


def fingerprint(signatures: Column) -> Column:
    """The signatures as one string; equal for equal texts."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets of signatures, 0 to 1.

    A caller who has no use for likeness under ``least`` gets 0 there: the smaller set's share of
    the larger bounds it, so most such sets need not be compared.
    """
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    exact = shared / (a + b - shared)
    return F.when(F.least(a, b) < least * F.greatest(a, b), 0.0).otherwise(exact) if least else exact
