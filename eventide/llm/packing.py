"""Packing documents into training sequences of a fixed number of tokens.

Token counts are small integers, so millions of pieces have at most ``capacity`` different
lengths. The packer therefore plans on the histogram of lengths: bin completion, a branch and
bound over the ways to fill the room beside the longest piece left, each used for many
sequences at once. Spark counts the lengths, numbers the pieces of each length, and looks up
each piece's place in the plan.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.common import number_rows, settle

CAPACITY = 2048
END_OF_DOCUMENT = 0
DOCUMENTS_AT_ONCE = 1_000
#: Pieces numbered in one task: with their ids, a full one takes 8 KB.
PIECES_AT_ONCE = 20_000

PIECES = "{key} {kind}, piece int, start long, length long, ids binary"

#: Plain text: ASCII, the letters of western Europe, and common dashes and quotation marks.
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_OTHER = re.compile(f"[^ -~\\n\\t\\r\xa1\xab\xb0\xb7\xbb\xbf\u2010-\u2027{_LETTERS}]")
#: What stands between runs of letters: contractions, single digits and runs of symbols. It
#: begins with one class of characters, which lets the search skip letters quickly.
_BETWEEN = re.compile(rf"[^ \n\t\r{_LETTERS}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[0-9])|[^\s0-9{_LETTERS}]*)")
_END = "</w>"


class Coder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Encodes plain text with the tokenizer's vocabulary as ranks of byte strings, which is
    several times faster; a space stands for the mark that ends a run of letters or symbols.
    Other text, and any text if the ranks don't give the tokenizer's own ids, goes to the
    tokenizer.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        # One task has one core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.runs = ranks and tiktoken.Encoding("runs", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        low = text.lower()
        if not self.runs or _OTHER.search(low) or any(t in low for t in self.special):
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        runs = _BETWEEN.sub(r" \g<0> ", low)
        for blank in "\n\t\r":
            runs = runs.replace(blank, " ")
        return self.runs.encode_to_numpy(runs + " ").astype("<u4", copy=False)


def vocabulary_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """The vocabulary as ranks of byte strings; None if they encode its own words differently.

    The words are tried as they are, and in capitals with symbols and digits around them.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    # Byte-level vocabularies write bytes that don't print as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printed}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}
    words = sorted(t.removesuffix(_END) for t in vocabulary if t.endswith(_END) and t[0].isalpha() and t.isascii())
    if not words or not set().union(*vocabulary) <= byte.keys():
        return None
    ranks = {bytes(byte[c] for c in t.removesuffix(_END)) + b" " * t.endswith(_END): i for t, i in vocabulary.items()}
    quick, whole = Coder(tokenizer_json, ranks), Coder(tokenizer_json, None)
    tried = [" ".join(words), " ".join(f"({w.title()}'s24),\xe9{w[::-1]}" for w in words)]
    return ranks if all(np.array_equal(quick.ids(t), whole.ids(t)) for t in tried) else None


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """``key, piece, start, length, ids``: each document as token ids, cut only if too long.

    Token id 0 ends every document; a null or empty text is that token alone. ``ids`` holds
    little-endian unsigned 32-bit numbers, as training loaders map them. ``start`` counts the
    document's ids before the piece.
    """
    kind = dict(docs.dtypes)[key]
    # Read here and sent along: executors need no copy of the file.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ranks = vocabulary_ranks(tokenizer_json)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(tokenizer_json, ranks)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.iloc[at:at + DOCUMENTS_AT_ONCE]
                rows = []
                for one, words in zip(some[key], some[text]):
                    ids = (coder.ids(words).tobytes() if isinstance(words, str) else b"") + end
                    for i, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        rows.append((one, i, start // 4, len(part) // 4, part))
                yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInPandas(pieces, PIECES.format(key=key, kind=kind))


def _reachable(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """Bit ``s`` of entry ``k`` is set if pieces of the first ``k`` lengths can fill exactly ``s``."""
    full = (2 << room) - 1
    found = [1]
    for length in lengths:
        sums, n, step = found[-1], min(left[length], room // length), 1
        if sums == full:
            return found + [full] * (len(lengths) + 1 - len(found))
        while n > 0:
            sums |= sums << length * min(step, n) & full
            n -= step
            step *= 2
        found.append(sums)
    return found


def _dominated(filling: dict[int, int], free: int, lengths: list[int], left: dict[int, int]) -> bool:
    """Whether a piece left over could take the place of smaller ones, or of none, in ``filling``.

    The smaller ones then go wherever that piece would have gone, so nothing is lost by it.
    """
    sums = 1
    for length in lengths:
        if left[length] > filling.get(length, 0) and sums >> max(length - free, 0) & (2 << min(free, length)) - 1:
            return True
        for _ in range(filling.get(length, 0)):
            sums |= sums << length
    return False


def _fillings(room: int, lengths: list[int], left: dict[int, int], spare: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Every set of pieces for ``room`` that leaves at most ``spare`` free.

    Gives what stays free and how many pieces of each length; the fullest come first, and of
    equally full ones those with larger pieces, so nothing dominates the first. ``lengths`` ascend.
    """
    lengths = lengths[:bisect_right(lengths, room)]
    reachable = _reachable(room, lengths, left)
    for free in range(min(spare, room) + 1):
        if not reachable[-1] >> (room - free) & 1:
            continue
        stack: list[tuple[int, int, dict[int, int]]] = [(room - free, len(lengths), {})]
        while stack:
            rest, upto, chosen = stack.pop()
            if not rest:
                yield free, chosen
                continue
            upto = min(upto, bisect_right(lengths, rest))
            length = lengths[upto - 1]
            for n in range(min(rest // length, left[length]) + 1):
                if reachable[upto - 1] >> (rest - n * length) & 1:
                    stack.append((rest - n * length, upto - 1, {**chosen, length: n} if n else chosen))


def fewest_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    Pieces over half the capacity never share a sequence. For any ``least`` length, the pieces
    from there to half the capacity only fit beside those that leave as much room.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    count[list(histogram)] = list(histogram.values())
    # Pieces, and their tokens, of less than each length.
    pieces = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    half = capacity // 2 + 1
    least = np.arange(half)
    beside = pieces[capacity - least + 1] - pieces[half]
    room = capacity * beside - (tokens[capacity - least + 1] - tokens[half])
    over = tokens[half] - tokens[least] - room
    return int(np.max(pieces[-1] - pieces[half] + np.maximum(0, -(-over // capacity))))


class _Step(NamedTuple):
    """``times`` sequences filled alike, after those of the steps ``before``."""

    before: _Step | None
    filling: dict[int, int]
    times: int
    waste: int


def _steps(last: _Step | None) -> list[_Step]:
    found = []
    while last:
        found.append(last)
        last = last.before
    return found[::-1]


def bin_completion(histogram: dict[int, int], capacity: int, effort: int) -> list[tuple[dict[int, int], int]]:
    """Fillings, each with the number of sequences that take it: the fewest sequences found.

    Branch and bound. A branch gives the longest piece left an undominated filling and repeats
    it as often as the histogram allows, or half as often, a quarter and so on. Branches that
    depart least from the first choices are followed first. One is left when its waste rules
    out a plan better than the best so far. The search ends when it has met the lower bound or
    tried everything, or after opening branches and looking at fillings ``effort`` times; the
    first plan is always completed.
    """
    total = sum(length * n for length, n in histogram.items())
    bound = fewest_sequences(histogram, capacity)
    best: _Step | None = None
    fewest = sum(histogram.values()) + 1
    seen: set[int] = set()
    # Departures from the first choices, the latest branch first, steps so far, filling, halvings.
    waiting: list[tuple[int, int, _Step | None, int, int]] = [(0, 0, None, 0, 0)]
    opened = 0
    while waiting and fewest > bound and (best is None or effort > 0):
        departures, _, last, nth, halved = heappop(waiting)
        left = {length: n for length, n in sorted(histogram.items()) if n}
        for step in _steps(last):
            for length, each in step.filling.items():
                left[length] -= each * step.times
        while True:
            lengths = [n for n, count in left.items() if count]
            waste = last.waste if last else 0
            if not lengths:
                if (total + waste) // capacity < fewest:
                    best, fewest = last, (total + waste) // capacity
                break
            if best is not None and effort <= 0:
                break
            spare = (fewest - 1) * capacity - total - waste
            longest = lengths[-1]
            left[longest] -= 1
            free, filling, skip = 0, None, nth
            for i, (free, found) in enumerate(_fillings(capacity - longest, lengths, left, spare)):
                effort -= 1
                if not i or not _dominated(found, free, lengths, left):
                    if not skip:
                        filling = found
                        break
                    skip -= 1
                if best is not None and effort <= 0:
                    break
            left[longest] += 1
            if filling is None:
                break
            filling = {**filling, longest: filling.get(longest, 0) + 1}
            most = min(left[n] // each for n, each in filling.items())
            times = min(most, spare // free if free else most) >> halved
            opened += 2
            if not halved:
                heappush(waiting, (departures + 1, -opened, last, nth + 1, 0))
            if times > 1:
                heappush(waiting, (departures + 1, -opened - 1, last, nth, halved + 1))
            if not times:
                break
            for length, each in filling.items():
                left[length] -= each * times
            last = _Step(last, filling, times, waste + free * times)
            nth = halved = 0
            # The same pieces left after the same waste lead to the same plans.
            if best is not None:
                state = hash((last.waste, *left.values()))
                if state in seen:
                    break
                seen.add(state)
    return [(step.filling, step.times) for step in _steps(best)]


def plan(histogram: dict[int, int], capacity: int = CAPACITY, effort: int = 20_000) -> np.ndarray:
    """Rows ``length, first, sequence, each, offset``, sorted.

    Pieces of ``length`` numbered from ``first`` on go to the sequences from ``sequence`` on,
    ``each`` of them side by side from ``offset``. The rows cover the histogram exactly. Their
    number depends on how many lengths there are, not on how many pieces.
    """
    used = dict.fromkeys(histogram, 0)
    rows, sequence = [], 0
    for filling, times in bin_completion(histogram, capacity, effort):
        offset = 0
        for length, each in filling.items():
            rows.append((length, used[length], sequence, each, offset))
            offset += length * each
            used[length] += times * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: pieces of one sequence lie side by side from offset 0.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and is told apart by ``order``; equal rows
    are packed one by one. Only the counts per length reach the driver. Columns named like
    the new ones are replaced.
    """
    pieces = settle(pieces.drop("sequence_id", "offset"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = plan(histogram, capacity)
    # One sorted number per row: a length, then the first piece it holds for.
    starts = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(starts, (length.to_numpy() << 48) + nth.to_numpy(), side="right") - 1]
        after = nth.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + after // row[:, 3],
                             "offset": row[:, 4] + after % row[:, 3] * length.to_numpy()})

    numbered = number_rows(pieces, ["length"], order, "_nth_of_length", sum(histogram.values()),
                           PIECES_AT_ONCE)
    return (numbered.withColumn("_at", place("length", "_nth_of_length"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))
