"""Passages that the corpus holds more than once, removed from all places but the first.

Whether a run of words occurs elsewhere is asked level by level. Runs of half the length come
first, one of them standing for every window that holds it; those that the corpus holds
only once end the search for their windows. What is left is extended to twice the length, until the
full window is reached or no candidate survives. So the places of unique text, nearly all of a
corpus, are never compared at full length. Copies of a whole document are set aside first.

Within a task equal runs find each other before anything moves: of those each task sends one on,
so a passage that a third of all documents share still makes few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import mixed_bits, portions, settle

WINDOW = 20
#: ``at`` of a spot that stands for the whole document.
WHOLE = -1
#: Places in documents. ``again`` is how many places in a row are known to be held elsewhere; where it
#: is 0 that is still to be seen, and ``runs`` holds the hashes of the longer runs that start at
#: ``at``, ``at + 1``..., 0 for none.
SPOTS = "key long, doc long, version int, at int, again int, runs array<long>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the text it stands in."""
    # Both functions look at ASCII white space only.
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    ids = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], dtype=np.uint64)
    return ids[coded.indices.to_numpy()], owner.filter(real).to_numpy().astype(np.int64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, put together from runs of 1, 2, 4... words."""
    found, size, power, step = None, 0, words, 1
    while True:
        if length & step:
            n = len(power) - size
            found = power if found is None else mixed_bits(found[:max(n, 0)], power[size:])
            size += step
        if size == length:
            return found
        power = mixed_bits(power[:-step], power[step:])
        step *= 2


def representatives(words: np.ndarray, window: int, length: int, first: int) -> np.ndarray:
    """For every window, the start of the run of ``length`` words that stands for it.

    At the ``first`` length that is the run with the least hash, so neighbouring windows mostly
    share theirs, and equal windows have it in the same place. Longer runs start there too, or
    as near as the window lets them.
    """
    starts = np.arange(len(words) - window + 1)
    if length == window:
        return starts
    runs = np.lib.stride_tricks.sliding_window_view(run_hashes(words, first), window - first + 1)
    return np.minimum(starts + runs.argmin(axis=1), starts + window - length)


def dealt(key: np.ndarray, runs: np.ndarray | None, row: np.ndarray, doc: np.ndarray, version: np.ndarray,
          at: np.ndarray, last: bool) -> pa.RecordBatch:
    """Rows of ``SPOTS`` for places in the order of the corpus.

    Places are equal if their ``key`` and their ``runs`` are. Of equal places the first stays to be
    compared with other tasks, and the answer for the rest is known: on the ``last`` level those
    after the first are repeats, before it all of them are. Places of one ``row``, which have the same
    key, are sent as one.
    """
    by = (key,) if runs is None else (runs, key)
    order = np.lexsort(by)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([column[order[1:]] != column[order[:-1]] for column in by], axis=0)
    again = ~new
    if not last:
        again[:-1] |= again[1:]
    opened, sure = np.sort(order[new]), np.sort(order[again])

    heads = np.flatnonzero(np.diff(row[opened], prepend=-1))
    first, ends = opened[heads], np.append(heads[1:], len(opened)) - 1
    held = at[opened[ends]] - at[first] + 1
    offsets = np.append(0, np.cumsum(held))
    lists = np.zeros(offsets[-1], dtype=np.uint64)
    if runs is not None:
        within = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(opened))))
        lists[offsets[within] + at[opened] - at[first][within]] = runs[opened]

    joins = np.zeros(len(sure), dtype=bool)
    joins[1:] = last & (doc[sure[1:]] == doc[sure[:-1]]) & (version[sure[1:]] == version[sure[:-1]]) & (
        at[sure[1:]] == at[sure[:-1]] + 1)
    starts = np.flatnonzero(~joins)
    rows = np.concatenate([first, sure[starts]])
    known = np.concatenate([np.zeros(len(first), dtype=np.int32), np.diff(np.append(starts, len(sure))).astype(np.int32)])
    # Rows whose answer is known are spread anywhere.
    keys = np.where(known == 0, key[rows], mixed_bits(doc[rows].view(np.uint64), at[rows].astype(np.uint64)))
    empty = runs is None
    ends = np.zeros(len(rows) + 1, dtype=np.int32) if empty else np.append(offsets, np.full(len(starts), offsets[-1])).astype(np.int32)
    return pa.record_batch({
        "key": keys.view(np.int64), "doc": doc[rows], "version": version[rows].astype(np.int32),
        "at": at[rows].astype(np.int32), "again": known,
        "runs": pa.ListArray.from_arrays(ends, lists[:0 if empty else None].view(np.int64))})


def in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch by document, without repeated rows."""
    batch = batch.sort_by([("doc", "ascending"), ("version", "ascending")])
    doc, version = batch["doc"].to_numpy(), batch["version"].to_numpy()
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
    return batch.filter(pa.array(new))


def repeated(spots: DataFrame, last: bool) -> DataFrame:
    """``doc, version, at, again``: arrays of the places that the corpus holds elsewhere too,
    on the ``last`` level only those that it also holds earlier."""
    # Longer runs meet where their keys do and need not move again.
    single = (spots.repartition("key").select("key", "doc", "version", "at", "again", F.posexplode_outer("runs").alias("nth", "run"))
              .where("run IS NULL OR run <> 0").withColumn("at", F.col("at") + F.coalesce("nth", F.lit(0))))
    equal = Window.partitionBy("key", "run")
    place, undecided = F.struct("doc", "version", "at"), F.col("again") == 0
    if last:
        found = place > F.min(F.when(undecided, place)).over(equal)
    else:
        found = F.count(F.when(undecided, 1)).over(equal) > 1
    return (single.withColumn("found", found).where("found OR again > 0").groupBy("doc", "version")
            .agg(F.collect_list(F.struct("at", F.greatest("again", F.lit(1)).alias("again"))).alias("spots"))
            .select("doc", "version", F.col("spots.at").alias("at"), F.col("spots.again").alias("again")))


def later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text stands in an earlier document."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(in_order, batches):
            key, text, doc, version = (batch[c].to_numpy() for c in ("key", "text", "doc", "version"))
            yield dealt(key.view(np.uint64), text.view(np.uint64), np.arange(len(doc)), doc, version,
                        np.full(len(doc), WHOLE), last=True)

    hashed = texts.select("doc", "version", F.xxhash64("text").alias("key"), F.xxhash64("text", F.lit(1)).alias("text"))
    return repeated(hashed.mapInArrow(deal, SPOTS), last=True)


def spots_of(texts: DataFrame, window: int, length: int, first: int) -> DataFrame:
    """The runs of ``length`` words that stand for windows of ``texts(doc, version, text)``.

    A column ``at`` names the runs of half the length that have survived; others are left out.
    """
    narrowed = "at" in texts.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            batch = in_order(batch)
            words, owner = word_hashes(batch["text"])
            if len(words) < window:
                continue
            begins = np.searchsorted(owner, np.arange(len(batch)))
            places = representatives(words, window, length, first)
            kept = owner[window - 1:] == owner[:len(places)]
            stands = representatives(words, window, length // 2, first) if length > first else places
            if narrowed:
                alive = np.zeros(len(words), dtype=bool)
                alive[pc.list_flatten(batch["at"]).to_numpy() + begins[pc.list_parent_indices(batch["at"]).to_numpy()]] = True
                kept &= alive[stands]
            places, stands = places[kept], stands[kept]
            new = np.diff(places, prepend=-1) != 0
            places, stands = places[new], stands[new]
            text = owner[places]
            runs = run_hashes(words, length)[places]
            # The half that led here is the key, so that neighbouring windows share it.
            key, runs = (run_hashes(words, length // 2)[stands], runs) if length == window else (runs, None)
            row = stands if length == window else places
            yield dealt(key, runs, row, batch["doc"].to_numpy()[text], batch["version"].to_numpy()[text],
                        places - begins[text], last=length == window)

    return texts.mapInArrow(deal, SPOTS)


def kept_words(text: Column, at: Column, again: Column, window: int) -> Column:
    """``kept, n_words, n_removed``: the words outside the windows that start at these places."""
    @F.pandas_udf("kept string, n_words long, n_removed long")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, runs in batches:
            rows = []
            for one, at, again in zip(texts, starts, runs):
                words = (one or "").encode().split()
                n = len(words)
                if at is not None and n >= window:
                    # Where windows begin and end; a place inside more than none is removed.
                    edges = np.zeros(n + 1, dtype=np.int64)
                    whole = at[0] == WHOLE
                    np.add.at(edges, 0 if whole else at, 1)
                    np.add.at(edges, n if whole else at + again + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((b" ".join(words).decode(), n, n - len(words)))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    return keep(text, at, again)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                    first: int | None = None) -> DataFrame:
    """Add ``kept``, ``n_words`` and ``n_removed``: each text without what stands earlier.

    A word goes if it lies in ``window`` words in a row that also start earlier in the corpus: in a
    document with a smaller ``key``, a whole number, or further up in the same one. Words are
    compared as they are, ASCII white space separates them, and ``kept`` joins those left by single
    spaces. The search starts with runs of ``first`` words, by default half a window; doubling
    it again and again must give ``window``.

    A null text has no words. Null keys come before all others. Texts that share a key stand
    in a fixed order; repeated rows are one document and get the same result. Columns of ``docs``
    named like the new ones are replaced, and others are untouched.
    """
    first = first or window // 2
    lengths = [first]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if first < 2 or lengths[-1] != window:
        raise ValueError("doubling the first length must lead to the window")
    # Texts need telling apart only where a key is repeated.
    unique = docs.groupBy(key).count().where("count > 1").isEmpty()
    version = F.lit(0) if unique else F.hash(text)
    own = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.select(*[F.col(c).alias(name) for c, name in zip(docs.columns, own)],
                       F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63)).alias("doc"), version.alias("version"))
    text_column = own[docs.columns.index(text)]
    texts = rows.select("doc", "version", F.col(text_column).alias("text"))
    copies = settle(later_copies(texts))
    found = None
    for length in lengths:
        if found is None:
            left = texts
        else:
            # All columns, as in the join at the end: so the texts are shuffled once for both.
            left = rows.join(found.select("doc", "version", "at"), ["doc", "version"]).withColumnRenamed(text_column, "text")
        found = repeated(spots_of(left, window, length, first), last=length == window).join(copies, ["doc", "version"], "left_anti")
        if length < window:
            found = settle(found)
            if found.isEmpty():
                break
    later = found.union(copies)
    new = ["kept", "n_words", "n_removed"]
    return (rows.join(later, ["doc", "version"], "left")
            .select(*own, kept_words(F.col(text_column), F.col("at"), F.col("again"), window).alias("result"))
            .select(*[F.col(name).alias(c) for c, name in zip(docs.columns, own) if c not in new], "result.*"))
