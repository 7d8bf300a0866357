"""Secrets in text, found by one deterministic automaton that holds every rule.

Each rule is a pattern that ends in a run of one character class, such as ``AKIA[A-Z0-9]+``.
Subset construction turns it into an automaton that searches for the pattern's start
everywhere and, once inside the final run, stays there until the run ends. The rules'
automata are joined state by state, minimised, and laid out as one transition array, so one
pass over a text's UTF-8 bytes follows all rules at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` must end in a repeated class; ``least`` characters are needed in the whole
    match, or in that final run alone if ``in_run``."""

    kind: str
    pattern: str
    least: int
    in_run: bool = False


ASSIGNMENT = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
                  8, in_run=True)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 16)
#: Eight digits start a run, so ordinary words never do; shorter runs would fail anyway.
HEX_KEY = Rule("hex", r"[0-9a-f]{8,}", 32)
RULES = (
    ASSIGNMENT, ACCESS_KEY, HEX_KEY,
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("maps_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 64),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"

# ---- patterns: a tree of ("set", bytes), ("all", parts), ("any", parts), ("times", part, low, high)

_SPACE = frozenset(b" \t\n\r\v\f")
_PIECE = re.compile(r"(?P<open>\((?:\?i:|\?:)?)|(?P<close>\))|(?P<either>\|)|\[(?P<set>(?:\\.|[^\]\\])+)\]"
                    r"|(?P<times>[?*+]|\{\d+(?:,\d*)?\})|(?P<one>\\x[0-9a-fA-F]{2}|\\.|.)", re.S)


def _byte(text: str) -> frozenset[int]:
    if text == r"\s":
        return _SPACE
    return frozenset([int(text[2:], 16) if text[:2] == r"\x" else ord(text[-1])])


def _members(inside: str) -> frozenset[int]:
    """The bytes of a class such as ``A-Za-z0-9_.=-``."""
    parts = re.findall(r"\\x[0-9a-fA-F]{2}|\\.|.", inside, re.S)
    found: set[int] = set()
    at = 0
    while at < len(parts):
        if at + 2 < len(parts) and parts[at + 1] == "-":
            found.update(range(min(_byte(parts[at])), min(_byte(parts[at + 2])) + 1))
            at += 3
        else:
            found |= _byte(parts[at])
            at += 1
    return frozenset(found)


def parse(pattern: str) -> tuple:
    """The tree of a pattern; literals, classes, groups, ``(?i:``, ``|`` and repeats are known."""
    stack: list[tuple[list, bool]] = [([[]], False)]
    for m in _PIECE.finditer(pattern):
        branches, any_case = stack[-1]
        if m["open"]:
            stack.append(([[]], any_case or "i" in m["open"]))
        elif m["close"]:
            stack.pop()
            stack[-1][0][-1].append(("any", [("all", b) for b in branches]))
        elif m["either"]:
            branches.append([])
        elif m["times"]:
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(m["times"]) or (
                (lambda a, comma, b: (int(a), int(b) if b else None if comma else int(a)))(*m["times"][1:-1].partition(",")))
            branches[-1].append(("times", branches[-1].pop(), low, high))
        else:
            chars = _members(m["set"]) if m["set"] else _byte(m["one"])
            if any_case:
                chars |= frozenset(bytes(chars).lower() + bytes(chars).upper())
            branches[-1].append(("set", chars))
    if len(stack) != 1:
        raise ValueError(f"unbalanced groups: {pattern}")
    return "any", [("all", b) for b in stack[0][0]]


def _mirrored(node: tuple) -> tuple:
    """The tree that matches the same strings read backwards."""
    if node[0] == "set":
        return node
    if node[0] == "times":
        return "times", _mirrored(node[1]), *node[2:]
    parts = [_mirrored(n) for n in node[1]]
    return node[0], parts[::-1] if node[0] == "all" else parts


class _Threads:
    """Positions in a pattern that can be reached by reading bytes, without backtracking."""

    def __init__(self, tree: tuple) -> None:
        self.moves: list[tuple[frozenset[int], int]] = []
        self.free: dict[int, list[int]] = {}
        self.size = 1
        self.end = self._add(tree, 0)
        self.start = self._reach([0])

    def _new(self) -> int:
        self.size += 1
        return self.size - 1

    def _add(self, node: tuple, at: int) -> int:
        if node[0] == "set":
            to = self._new()
            self.moves.append((at, node[1], to))
            return to
        if node[0] == "all":
            for part in node[1]:
                at = self._add(part, at)
            return at
        if node[0] == "any":
            to = self._new()
            for part in node[1]:
                self.free.setdefault(self._add(part, at), []).append(to)
            return to
        _, part, low, high = node
        for _ in range(low):
            at = self._add(part, at)
        if high is None:
            loop = self._new()
            self.free.setdefault(at, []).append(loop)
            self.free.setdefault(self._add(part, loop), []).append(loop)
            return loop
        ends = [at]
        for _ in range(high - low):
            ends.append(at := self._add(part, at))
        to = self._new()
        for e in ends:
            self.free.setdefault(e, []).append(to)
        return to

    def _reach(self, found: list[int]) -> frozenset[int]:
        seen = set(found)
        todo = list(found)
        while todo:
            new = [n for n in self.free.get(todo.pop(), ()) if n not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)

    def step(self, state: frozenset[int], byte: int) -> frozenset[int]:
        return self._reach([to for at, chars, to in self.moves if at in state and byte in chars])


def _subsets(start: Hashable, step: Callable, letters: list[int]) -> tuple[list, list[list[int]]]:
    """All states reached from ``start``, and for each the next state by letter."""
    states, number, table = [start], {start: 0}, []
    for state in states:
        row = []
        for letter in letters:
            to = step(state, letter)
            if to not in number:
                number[to] = len(states)
                states.append(to)
            row.append(number[to])
        table.append(row)
    return states, table


def _merged(table: list[list[int]], marks: list) -> list[int]:
    """The class of each state after minimisation; states of a class behave alike."""
    classes = [sorted(set(marks)).index(m) for m in marks]
    while True:
        seen: dict[tuple, int] = {}
        finer = [seen.setdefault((classes[i], *[classes[to] for to in row]), len(seen))
                 for i, row in enumerate(table)]
        if len(seen) == len(set(classes)):
            return finer
        classes = finer


class Scanner:
    """All rules as one transition array; ``spans`` reads a text once."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        heads, runs, self.first = [], [], []
        for rule in rules:
            tree = parse(rule.pattern)
            parts = tree[1][0][1]
            if len(tree[1]) != 1 or parts[-1][0] != "times" or parts[-1][1][0] != "set" or parts[-1][3] is not None:
                raise ValueError(f"the pattern must end in a repeated class: {rule.pattern}")
            _, run, low, _ = parts[-1]
            heads.append(("all", [*parts[:-1], ("times", run, max(low, 1), max(low, 1))]))
            runs.append(run[1])
            self.first.append(max(low, 1))
        threads = [_Threads(h) for h in heads]
        sets = {chars for t in threads for _, chars, _ in t.moves}
        groups: dict[tuple, list[int]] = {}
        for byte in range(256):
            groups.setdefault(tuple(byte in s for s in sets), []).append(byte)
        letters = [g[0] for g in groups.values()]
        letter_of = {b: i for i, g in enumerate(groups.values()) for b in g}

        def step(state: tuple, byte: int) -> tuple:
            out = []
            for t, run, s in zip(threads, runs, state):
                if s is None and byte in run:
                    out.append(None)
                    continue
                to = t.step(t.start if s is None else s, byte) | t.start
                out.append(None if t.end in to else to)
            return tuple(out)

        # None stands for: inside the final run of this rule.
        states, table = _subsets(tuple(t.start for t in threads), step, letters)
        inside = [sum(1 << i for i, s in enumerate(state) if s is None) for state in states]
        classes = _merged(table, inside)
        kept = {c: i for i, c in reversed(list(enumerate(classes)))}
        # States outside all runs come first, so that one comparison tells them apart.
        order = sorted(kept, key=lambda c: (inside[kept[c]] > 0, c != classes[0], c))
        place = {c: i for i, c in enumerate(order)}
        self.table = [256 * place[classes[table[kept[c]][letter_of[b]]]] for c in order for b in range(256)]
        self.inside = [inside[kept[c]] for c in order]
        self.loud = 256 * sum(m == 0 for m in self.inside)

        self.back = []
        for head in heads:
            t = _Threads(_mirrored(head))
            found, back = _subsets(t.start, t.step, letters)
            self.back.append(([[row[letter_of[b]] for b in range(256)] for row in back],
                              [t.end in s for s in found], found.index(frozenset()) if frozenset() in found else -1))

    def runs(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``rule, entered, end``: a match of the rule that was first complete after the byte
        before ``entered`` and whose final run stops before ``end``."""
        table, loud, inside = self.table, self.loud, self.inside
        state = running = 0
        entered = [0] * len(self.rules)
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= loud or running:
                now = inside[state >> 8]
                if now != running:
                    for i in range(len(entered)):
                        if (now ^ running) >> i & 1:
                            if now >> i & 1:
                                entered[i] = at + 1
                            else:
                                yield i, entered[i], at
                    running = now
        for i in range(len(entered)):
            if running >> i & 1:
                yield i, entered[i], len(data)

    def _start(self, data: bytes, rule: int, entered: int) -> int:
        """Read backwards from where the match was complete to its first byte."""
        table, ends, dead = self.back[rule]
        state, found, at = 0, entered, entered
        while at and state != dead:
            at -= 1
            state = table[state][data[at]]
            if ends[state]:
                found = at
        return found

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """``kind, start, end`` in code points, by start and then by the order of the rules."""
        data = (text or "").encode("utf-8", "replace")
        found = []
        for i, entered, end in self.runs(data):
            rule, start = self.rules[i], self._start(data, i, entered)
            if (end - entered + self.first[i] if rule.in_run else end - start) >= rule.least:
                found.append((start, i, end))
        found.sort()
        if not data.isascii():
            points, seen, at = {}, 0, 0
            for byte in sorted({b for s, _, e in found for b in (s, e)}):
                seen += len(data[at:byte].decode("utf-8", "replace"))
                points[byte], at = seen, byte
            found = [(points[s], i, points[e]) for s, i, e in found]
        return [(self.rules[i].kind, s, e) for s, i, e in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Every secret in a text: kind, start and end in code points. Null and empty texts hold none."""
    scanner = Scanner(rules)

    @F.pandas_udf(SPANS)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.spans(t)]
                             for t in batch], dtype=object)

    return found(text)


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret, or group of overlapping ones, replaced by ``<secret>``."""
    scanner = Scanner(rules)

    @F.pandas_udf("string")
    def cleaned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_without(t, scanner.spans(t)) for t in batch], dtype=object)

    return cleaned(text)


def _without(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
