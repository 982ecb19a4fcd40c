"""Secret scans: all rules compiled into one minimal automaton that reads each text once.

Rule regexes become one nondeterministic automaton; subset construction and partition
refinement turn it into a transition table. The table reads a text one byte per character and
reports the kinds whose match may end at a position. Only there, a reversed automaton of that
rule finds the leftmost start and a forward one the longest end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """`pattern` finds a secret of `kind`; a match counts if `group` has `min_length` characters.

    Patterns use literals, classes, groups, alternatives and greedy repeats. No match may hold
    another match of the same rule that completes earlier."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


class _Nfa:
    """Numbered states with empty moves and moves on sets of byte values."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, items: Sequence, start: int, fold: bool, reverse: bool) -> int:
        """Append a parsed pattern after `start` and return its last state."""
        for kind, value in reversed(items) if reverse else items:
            if kind is op.SUBPATTERN:
                _, on, off, body = value
                inner = (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE
                start = self.add(body, start, inner, reverse)
            elif kind is op.BRANCH:
                end = self.state()
                for body in value[1]:
                    self.empty[self.add(body, start, fold, reverse)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                low, high, body = value
                for _ in range(low):
                    start = self.add(body, start, fold, reverse)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start].append(loop)
                    self.empty[self.add(body, loop, fold, reverse)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.empty[start].append(end)
                        start = self.add(body, start, fold, reverse)
                    self.empty[start].append(end)
                    start = end
            else:
                end = self.state()
                self.moves[start].append((_bytes_of(kind, value, fold), end))
                start = end
        return start


def _bytes_of(kind: object, value: object, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.RANGE:
        found = set(range(value[0], value[1] + 1))
    elif kind is op.IN:
        negated = value[0][0] is op.NEGATE
        found = set().union(*(_bytes_of(k, v, False) for k, v in value[negated:]))
        found = set(range(256)) - found if negated else found
    else:
        raise ValueError(f"a rule can't use {kind}")
    if fold:
        found |= {ord(f(chr(c))) for c in found if c < 128 for f in (str.lower, str.upper)}
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """Row s of `table` has the next state of s for each byte value; states from `accepting` on
    complete a match of the rules in `ends`; `dead` is the state no match leaves, if any."""

    table: list[list[int]]
    start: int
    accepting: int
    dead: int | None
    ends: dict[int, tuple[int, ...]]


def compile_rules(patterns: Sequence[str], anywhere: bool, reverse: bool = False) -> Automaton:
    """One minimal deterministic automaton for all patterns; `anywhere`: matches may start at
    each position, not only at the first."""
    nfa = _Nfa()
    first = nfa.state()
    final = {nfa.add(list(parser.parse(p)), first_of(nfa, first), False, reverse): k
             for k, p in enumerate(patterns)}

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in nfa.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    begin = closed({first})
    number, order, rows = {begin: 0}, [begin], []
    for subset in order:  # grows while new subsets turn up
        row_sets: list[set[int]] = [set() for _ in range(256)]
        for s in subset:
            for symbols, to in nfa.moves[s]:
                for b in symbols:
                    row_sets[b].add(to)
        row, known = [], {}
        for targets in map(frozenset, row_sets):
            if targets not in known:
                known[targets] = closed(set(targets) | ({first} if anywhere else set()))
                if known[targets] not in number:
                    number[known[targets]] = len(order)
                    order.append(known[targets])
            row.append(number[known[targets]])
        rows.append(row)
    ends = [tuple(sorted(final[s] for s in subset if s in final)) for subset in order]

    # merge states that no text can tell apart
    moves = np.array(rows)
    kinds = {e: i for i, e in enumerate(sorted(set(ends)))}
    label, count = np.array([kinds[e] for e in ends]), len(kinds)
    while True:
        _, new = np.unique(np.column_stack([label, label[moves]]), axis=0, return_inverse=True)
        label, before, count = new.ravel(), count, int(new.max()) + 1
        if count == before:
            break
    one = {int(group): s for s, group in enumerate(label)}
    ranked = sorted(one, key=lambda g: bool(ends[one[g]]))  # accepting states last
    place = np.empty(count, int)
    place[ranked] = np.arange(count)
    table = [place[label[moves[one[g]]]].tolist() for g in ranked]
    accepts = {i: ends[one[g]] for i, g in enumerate(ranked) if ends[one[g]]}
    dead = next((s for s, row in enumerate(table) if s not in accepts and set(row) == {s}), None)
    return Automaton(table, int(place[label[0]]), min(accepts, default=count), dead, accepts)


def first_of(nfa: _Nfa, first: int) -> int:
    """A fresh state behind the common first one, so loops of one rule stay apart from others."""
    own = nfa.state()
    nfa.empty[first].append(own)
    return own


class Scanner:
    """Finds, for each rule, the leftmost longest matches that don't overlap."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = list(rules)
        patterns = [r.pattern for r in rules]
        self.all = compile_rules(patterns, anywhere=True)
        self.back = [compile_rules([p], anywhere=False, reverse=True) for p in patterns]
        self.ahead = [compile_rules([p], anywhere=False) for p in patterns]
        self.exact = [re.compile(p.encode("latin-1")) for p in patterns]
        self._link()

    def _link(self) -> None:
        """The combined table with rows that hold the next rows themselves, and their kinds."""
        self.rows = [[] for _ in self.all.table]
        for s, row in enumerate(self.rows):
            row += [self.rows[to] for to in self.all.table[s]] + [self.all.ends.get(s)]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "rows"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._link()

    @staticmethod
    def _longest(auto: Automaton, data: bytes, positions: range) -> int | None:
        """How many of `positions` the longest match takes that begins at the first of them."""
        state, found = auto.start, None
        for n, i in enumerate(positions, 1):
            state = auto.table[state][data[i]]
            if state >= auto.accepting:
                found = n
            elif state == auto.dead:
                break
        return found

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) by start, then by order of the rules; offsets in code points."""
        if not text:
            return []
        # one byte per code point: no rule holds a character above 255, nor does "?" matter
        data = text.encode("latin-1", "replace")
        row, done, found = self.rows[self.all.start], [0] * len(self.rules), []
        for i, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                for k in row[256]:
                    if i < done[k]:
                        continue
                    back = self._longest(self.back[k], data, range(i, done[k] - 1, -1))
                    if back is None:
                        continue
                    start = i + 1 - back
                    done[k] = start + self._longest(self.ahead[k], data, range(start, len(data)))
                    rule, match = self.rules[k], self.exact[k].fullmatch(data, start, done[k])
                    if match and len(match[rule.group]) >= rule.min_length:
                        found.append((start, k, done[k]))
        return [(self.rules[k].kind, start, end) for start, k, end in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `spans`: the secrets of each whole text by start, as (kind, start, end) in code points.

    A null or empty text has none. All columns and rows stay; a column named `spans` is replaced.
    """
    scanner = Scanner(rules)

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.scan(t)]
                             for t in batch], dtype=object)

    return docs.withColumn(spans, scan(F.col(text)))
