"""Fixed phrases: word sequences that occur together far more often than their parts suggest.

Counting every sequence of up to five words by itself would move the corpus several times over.
Instead the places where sequences start are treated as suffixes of the text, cut off after five
words, and divided by their first words into groups that fit into a task's memory. Each group
builds its part of the suffix tree on its own, and every count is a total over leaves. A first
word that is too frequent for one group is taken together with the words after it. Words
that are rarer than any phrase asked for end a suffix, as no frequent phrase can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import mixed_bits, portions, settle

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Suffixes that one group may hold, about 50 bytes each while it is worked on.
GROUP_ROWS = 1_000_000
#: Words that get a short number. They are sent to every task, 20 bytes each or so.
BOOK_WORDS = 500_000
#: Marks the end of a piece of text. As it separates words, no word can be equal to it.
BREAK = "."


def text_words(texts: pa.Array) -> pa.Array:
    """The words of all texts one after the other, with ``BREAK`` where a piece ends."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    apart = pc.replace_substring_regex(lowered, r"[.,;:!?\n\x0B\f\r]", f" {BREAK} ")
    ended = pc.binary_join_element_wise(apart, BREAK, " ")
    # Only spaces and tabs are left to split at.
    words = pc.list_flatten(pc.ascii_split_whitespace(ended))
    return words.filter(pc.not_equal(words, ""))


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    langs = batch["lang"]
    for lang in pc.unique(langs).to_pylist():
        yield lang, text_words(batch["text"].filter(pc.equal(langs, lang)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, id, n`` for the words of ``docs(lang, text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            for lang, words in by_language(batch):
                found = words.filter(pc.not_equal(words, BREAK)).value_counts()
                yield pa.record_batch({"lang": pa.repeat(lang, len(found)), "word": found.field("values"),
                                       "n": found.field("counts")})

    return (docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
            .select("lang", "word", F.xxhash64("lang", "word").alias("id"), "n"))


class Book(NamedTuple):
    """The most frequent words, numbered from 1 by falling frequency."""
    words: dict[str, pa.Array]
    numbers: dict[str, np.ndarray]
    ids: np.ndarray
    #: Words numbered up to this are too frequent for a group of their own.
    hot: int
    #: Whether a word that the book lacks is too rare for any phrase.
    complete: bool


def make_book(words: DataFrame, min_count: int, group_rows: int, book_words: int) -> Book:
    """Collect the words of ``words`` that fit into ``book_words``, most frequent first."""
    # How many words there are of 1, 2 to 3, 4 to 7... occurrences: at most 64 rows.
    sizes = dict(words.groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    level, held = 64, 0
    while level > 0 and held + sizes.get(level - 1, 0) <= book_words:
        level -= 1
        held += sizes.get(level, 0)
    rows = words.where(F.floor(F.log2("n")) >= level).toPandas()
    rows = rows.sort_values(["n", "lang", "word"], ascending=[False, True, True], ignore_index=True)
    numbers = rows.index.to_numpy() + 1
    langs = rows.groupby("lang").indices
    return Book({lang: pa.array(rows["word"].to_numpy()[at], pa.string()) for lang, at in langs.items()},
                {lang: numbers[at] for lang, at in langs.items()},
                np.concatenate([[0], rows["id"].to_numpy(dtype=np.int64)]),
                int((rows["n"] > group_rows).sum()), level == 0)


def coded(lang: str, words: pa.Array, book: Book) -> np.ndarray:
    """Words as numbers: from the book, else a hash, and 0 where no phrase can go on."""
    none = pa.array([], pa.string())
    at = pc.index_in(words, value_set=book.words.get(lang, none)).fill_null(-1).to_numpy(zero_copy_only=False)
    codes = np.append(book.numbers.get(lang, np.empty(0, dtype=np.int64)), 0)[at]
    if not book.complete:
        missing = np.flatnonzero((codes == 0) & pc.not_equal(words, BREAK).to_numpy(zero_copy_only=False))
        rest = words.take(pa.array(missing)).dictionary_encode()
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        ids = np.array([xxhash.xxh64_intdigest(w.encode(), seed) for w in rest.dictionary.to_pylist()], dtype=np.uint64)
        codes[missing] = ids.view(np.int64)[rest.indices.to_numpy()] if len(missing) else 0
    return codes


def suffixes(codes: np.ndarray, most_words: int, hot: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, columns, times)``: the distinct suffixes of two words and more, by group.

    ``columns`` holds one row per word of a suffix, 0 after its end. Its group follows from its
    first words up to the first that is not ``hot``. So a group never gets more suffixes by
    one such prefix than its rarest word has occurrences.
    """
    padded = np.concatenate([codes, np.zeros(most_words, dtype=np.int64)])
    starts = np.flatnonzero((codes != 0) & (padded[1:len(codes) + 1] != 0))
    columns = np.empty((most_words, len(starts)), dtype=np.int64)
    columns[0] = codes[starts]
    bits = columns.view(np.uint64)
    prefix, open_ = bits[0].copy(), np.ones(len(starts), dtype=bool)
    for k in range(1, most_words):
        columns[k] = np.where(columns[k - 1] != 0, padded[starts + k], 0)
        open_ &= (columns[k - 1] > 0) & (columns[k - 1] <= hot) & (columns[k] != 0)
        prefix = np.where(open_, mixed_bits(prefix, bits[k]), prefix)
    group = (mixed_bits(prefix, prefix) % np.uint64(groups)).astype(np.int64)
    whole = bits[0]
    for column in bits[1:]:
        whole = mixed_bits(whole, column)
    order = np.lexsort((whole, group))
    group, columns = group[order], columns[:, order]
    # Equal suffixes are neighbours now; two that only share the hash are told apart here.
    new = np.ones(len(group), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return group[first], columns[:, first], np.diff(np.append(first, len(group)))


def subtree(columns: np.ndarray, times: np.ndarray, hot: int, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of a group's suffix tree, level by level: their words and their leaf totals.

    Branches with fewer than ``min_count`` leaves are not followed. A node of hot words alone
    may have leaves in other groups too, so it is kept whatever its total.
    """
    node = pd.factorize(columns[0])[0]
    for depth in range(2, len(columns) + 1):
        longer = columns[depth - 1] != 0
        columns, times, node = columns[:, longer], times[longer], node[longer]
        word, seen = pd.factorize(columns[depth - 1])
        node = pd.factorize(node.astype(np.int64) * max(len(seen), 1) + word)[0]
        first = np.unique(node, return_index=True)[1]
        total = np.bincount(node, weights=times, minlength=len(first)).astype(np.int64)
        words = columns[:depth, first]
        keep = (total >= min_count) | ((words > 0) & (words <= hot)).all(axis=0)
        yield words[:, keep], total[keep]
        followed = keep[node]
        columns, times, node = columns[:, followed], times[followed], node[followed]


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS,
                  group_rows: int = GROUP_ROWS, book_words: int = BOOK_WORDS) -> DataFrame:
    """``ids, f``: how often each phrase of two words and more occurs, if ``min_count`` times or more.

    ``ids`` are those of ``words(lang, word, id, n)``, which holds the words of ``docs(lang, text)``
    with at least ``min_count`` occurrences.
    """
    book = make_book(words, min_count, group_rows, book_words)
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = total // group_rows + 1
    shared = docs.sparkSession.sparkContext.broadcast(book)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in portions(batches, "text"):
            codes = [coded(lang, found, known) for lang, found in by_language(batch)]
            group, columns, times = suffixes(np.concatenate([*codes, np.zeros(1, dtype=np.int64)]), most_words,
                                             known.hot, groups)
            at = np.flatnonzero(np.diff(group, prepend=-1))
            packs = [np.vstack([columns[:, a:b], times[None, a:b]]).tobytes()
                     for a, b in zip(at, np.append(at[1:], len(group)))]
            yield pa.record_batch({"group": group[at], "size": pa.array([len(p) for p in packs], pa.int64()),
                                   "pack": pa.array([pa.compress(p, "zstd", asbytes=True) for p in packs], pa.binary())})

    def grow(rows: pa.Table) -> pa.Table:
        known = shared.value
        packs = [np.frombuffer(pa.decompress(pack, size, "zstd"), dtype=np.int64).reshape(most_words + 1, -1)
                 for pack, size in zip(rows["pack"].to_pylist(), rows["size"].to_pylist())]
        table = np.concatenate(packs, axis=1)
        ids, found = [], []
        for nodes, count in subtree(table[:-1], table[-1], known.hot, min_count):
            numbered = (nodes > 0) & (nodes < len(known.ids))
            ids += np.where(numbered, known.ids[np.where(numbered, nodes, 0)], nodes).T.tolist()
            found += count.tolist()
        return pa.table({"ids": pa.array(ids, pa.list_(pa.int64())), "f": pa.array(found, pa.int64())})

    packed = docs.mapInArrow(cut, "group long, size long, pack binary")
    return (packed.groupBy("group").applyInArrow(grow, "ids array<long>, f long")
            .groupBy("ids").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count))


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l, r, n, score``: how much more often a phrase occurs than its parts would by chance.

    A phrase is cut in two where that makes it look least remarkable; of equal cuts the first
    counts. ``score`` is 1000 times the ratio, rounded down; products are exact.
    """
    known = phrases.union(words.select(F.array("id"), "n"))
    size = F.size("ids")
    cuts = phrases.select("ids", "f", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "ids", "f", "k", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, size).alias("tail"))
    rated = (cuts.join(known.toDF("head", "l"), "head").join(known.toDF("tail", "r"), "tail")
             .join(words.select(F.col("id").alias("_first"), "lang"), F.col("ids")[0] == F.col("_first")).join(totals, "lang"))

    # These products pass 64 bits.
    ratio = F.expr("1000 * CAST(f AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))"
                   " DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    best = F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("cut")
    return rated.groupBy("lang", "ids", "f", "n").agg(best).select("lang", "ids", "f", "n", "cut.score", "cut.l", "cut.r")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 most_words: int = MOST_WORDS, top: int = TOP, group_rows: int = GROUP_ROWS,
                 book_words: int = BOOK_WORDS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    ``a`` is the phrase's number of occurrences, ``l`` and ``r`` those of its two parts and ``n``
    the language's number of words. ASCII letters are lower-cased; ``.,;:!?`` and line ends
    separate pieces and phrases stay within one. A phrase that occurs only inside a longer
    one is left out. Ties go to the more frequent phrase, then to the first in byte order.

    Null texts are empty and a null language is ``und``. Every row counts, copies and repeated
    rows too. Only the two named columns are read, so other columns cannot clash. Without a
    frequent phrase the result is empty.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counted = settle(word_counts(docs))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = settle(counted.where(F.col("n") >= min_count))
    phrases = settle(phrase_counts(docs, words, min_count, most_words, group_rows, book_words))

    size = F.size("ids")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda at: F.slice("ids", at, m))))
    inside = (phrases.where(size > 2).select(F.explode(parts).alias("ids"), F.col("f").alias("longer"))
              .groupBy("ids").agg(F.max("longer").alias("longer")))
    whole = phrases.join(inside, "ids", "left").where("longer IS NULL OR longer < f").drop("longer")

    rated = scored(phrases, words, totals).join(whole.select("ids"), "ids", "left_semi")
    spelled = (rated.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("lang", "ids", "f", "n", "score", "l", "r")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"))
