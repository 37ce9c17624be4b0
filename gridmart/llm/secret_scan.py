"""Secret scan: one automaton for all rules, one pass over the bytes.

Rules are regular expressions over ASCII. They are combined into one
nondeterministic automaton that may start a match at any byte, made
deterministic by subset construction, minimised, and laid out as one transition
array. Bytes that no rule holds, line breaks among them, lead back to the first
state: the texts of a batch are dealt into lanes that begin after such bytes, and
numpy steps all lanes forward together, one byte a step.

The pass gives the end of every match. The start follows from a scan backwards
from there with the automaton of the reversed rule, and each rule then keeps its
leftmost matches that do not overlap.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""


class Rule(NamedTuple):
    """A kind of secret.

    ``pattern`` ends in a greedy run of one class or has a fixed end, and matches no line break.
    A match that ``only`` does not match as a whole is dropped, but still hides what it overlaps.
    """

    kind: str
    pattern: str
    ignore_case: bool = False
    only: str = ""


RULES = (
    Rule("assign", _ASSIGN + "+", True, only=_ASSIGN + "{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", only=r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)


class Nfa:
    """Nondeterministic automaton of one or more patterns.

    Knows literals, classes, groups, alternatives and the repeats ``? * + {m} {m,} {m,n}``.
    """

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, backwards: bool) -> int:
        """Append ``tree`` behind ``start``; the state in which it has been read."""
        kind, value = tree
        if kind == "class":
            end = self.state()
            self.edges[start].append((value, end))
            return end
        if kind == "all":
            for part in reversed(value) if backwards else value:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for part in value:
                self.free[self.add(part, start, backwards)].append(end)
            return end
        part, least, most = value
        for _ in range(least):
            start = self.add(part, start, backwards)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop, backwards)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.free[start].append(end)
            start = self.add(part, start, backwards)
        self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def parse(pattern: str, ignore_case: bool):
    """Syntax tree of a pattern: ("class", bytes), ("all", parts), ("any", parts) or ("repeat", ...)."""
    at = 0

    def one_of(chars: set[int]):
        if ignore_case:
            chars = {ord(c) for x in chars for c in (chr(x).lower(), chr(x).upper())}
        return "class", frozenset(chars)

    def char() -> int:
        nonlocal at
        if pattern[at] == "\\":
            if pattern[at + 1] == "x":
                at += 4
                return int(pattern[at - 2:at], 16)
            at += 1
        at += 1
        return ord(pattern[at - 1])

    def atom():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = either()
            at += 1
            return inner
        if pattern[at] != "[":
            return one_of({char()})
        at += 1
        chars: set[int] = set()
        while pattern[at] != "]":
            low = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                chars |= set(range(low, char() + 1))
            else:
                chars.add(low)
        at += 1
        return one_of(chars)

    def sequence():
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = atom()
            if at < len(pattern) and pattern[at] in "?*+{":
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[pattern[at]]
                if pattern[at] == "{":
                    end = pattern.index("}", at)
                    low, comma, high = pattern[at + 1:end].partition(",")
                    least, most = int(low), int(high) if high else None if comma else int(low)
                    at = end
                at += 1
                part = "repeat", (part, least, most)
            parts.append(part)
        return "all", parts

    def either():
        nonlocal at
        parts = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(sequence())
        return parts[0] if len(parts) == 1 else ("any", parts)

    return either()


class Dfa(NamedTuple):
    """``step[state * 256 + byte]`` is the next state; ``accepts[state]`` has a bit for each rule; 0 starts.

    No match can follow in the state ``dead``, if there is one.
    """

    step: np.ndarray
    accepts: np.ndarray
    dead: int | None = None


def compile_rules(rules: tuple[Rule, ...], anywhere: bool, backwards: bool = False) -> Dfa:
    """Subset construction over all rules, then minimisation by refining classes of states."""
    nfa = Nfa()
    first = nfa.state()
    final = {nfa.add(parse(r.pattern, r.ignore_case), first, backwards): 1 << i for i, r in enumerate(rules)}
    # Bytes that every class holds or lacks together need one column.
    alphabet = sorted({chars for edges in nfa.edges for chars, _ in edges}, key=sorted)
    column_of: dict[tuple[bool, ...], int] = {}
    columns = [column_of.setdefault(tuple(b in chars for chars in alphabet), len(column_of)) for b in range(256)]
    samples = [columns.index(c) for c in range(len(column_of))]

    start = nfa.closure([first])
    number, todo, rows, accepts = {start: 0}, deque([start]), [], []
    closures: dict[frozenset[int], frozenset[int]] = {}
    while todo:
        subset = todo.popleft()
        accepts.append(sum(bit for s, bit in final.items() if s in subset))
        edges = [edge for s in subset for edge in nfa.edges[s]]
        row = []
        for byte in samples:
            reached = frozenset(target for chars, target in edges if byte in chars)
            if reached not in closures:
                closures[reached] = nfa.closure(reached | {first} if anywhere else reached)
            after = closures[reached]
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        rows.append(row)
    step = np.array(rows)
    classes, count = np.unique(accepts, return_inverse=True)[1], 0
    while classes.max() + 1 > count:
        count = classes.max() + 1
        classes = np.unique(np.c_[classes, classes[step]], axis=0, return_inverse=True)[1].ravel()
    # One state stands for each class; classes are numbered by their first state, so 0 still starts.
    states = np.sort(np.unique(classes, return_index=True)[1])
    renumbered = np.empty(count, np.int32)
    renumbered[classes[states]] = np.arange(count)
    empty = number.get(frozenset())
    return Dfa(renumbered[classes[step[states]]][:, columns].ravel(), np.array(accepts, np.int32)[states],
               None if empty is None else int(renumbered[classes[empty]]))


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.forward = compile_rules(rules, anywhere=True)
        #: Bytes after which the pass is back in its first state, whatever came before.
        self._restarts = (self.forward.step.reshape(-1, 256) == 0).all(axis=0)
        self.backward = [as_lists(compile_rules((r,), anywhere=False, backwards=True)) for r in rules]
        self.whole = [as_lists(compile_rules((r._replace(pattern=r.only),), anywhere=False)) if r.only else None
                      for r in rules]

    def scan(self, texts: list[str], lane_bytes: int = 4096) -> list[list[tuple[str, int, int]]]:
        """Spans of each text: (kind, start, end) in code points, ends exclusive, in order."""
        raws = [t.encode() for t in texts]
        data = np.frombuffer(b"\n".join([*raws, b""]), np.uint8)
        bounds = np.cumsum([0, *(len(r) + 1 for r in raws)])
        ends = self._ends(data, lane_bytes)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for rule, places in enumerate(ends):
            owners = np.searchsorted(bounds, places, "left") - 1
            for owner in np.unique(owners).tolist():
                own = (places[owners == owner] - bounds[owner]).tolist()
                found[owner] += [(s, rule, e) for s, e in self._matches(rule, raws[owner], own)]
        return [self._spans(raw, spans) for raw, spans in zip(raws, found)]

    def _ends(self, data: np.ndarray, lane_bytes: int) -> list[np.ndarray]:
        """For each rule the offsets just after its matches: where a match cannot go on."""
        breaks = np.flatnonzero(self._restarts[data]) + 1
        wanted = np.arange(0, len(data), lane_bytes)
        starts = np.unique(np.r_[0, breaks[np.minimum(np.searchsorted(breaks, wanted), len(breaks) - 1)]])
        lengths = np.diff(np.r_[starts[starts < len(data)], len(data)])
        by_length = np.argsort(-lengths, kind="stable")
        at, left = starts[by_length], lengths[by_length]
        live = np.searchsorted(-left, -np.arange(1, int(left[0]) + 1), "right") if len(left) else []
        state = np.zeros(len(at), np.int32)
        ends: list[list[np.ndarray]] = [[] for _ in self.rules]
        step, accepts, _ = self.forward
        before = np.zeros(len(at), np.int32)
        for i, n in enumerate(live):
            state = step[(state[:n] << 8) + data[at[:n] + i]]
            now = accepts[state]
            over = before[:n] & ~now
            if over.any():
                for rule in range(len(self.rules)):
                    hit = np.flatnonzero(over >> rule & 1)
                    if len(hit):
                        ends[rule].append(at[hit] + i)
            before = now
        return [np.sort(np.concatenate([np.empty(0, np.int64), *e])) for e in ends]

    def _matches(self, rule: int, raw: bytes, ends: list[int]) -> list[tuple[int, int]]:
        """The rule's leftmost matches that do not overlap, less those that ``only`` drops."""
        kept, after = [], 0
        for end in ends:
            starts = accepted(self.backward[rule], raw[after:end][::-1])
            if not starts:
                continue
            start, after = end - starts[-1], end
            whole = self.whole[rule]
            if whole is None or accepted(whole, raw[start:end])[-1:] == [end - start]:
                kept.append((start, end))
        return kept

    def _spans(self, raw: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
        """Byte spans as code points, by start and then by the order of the rules."""
        out, at, chars = [], 0, 0
        for start, rule, end in sorted(spans):
            chars += len(raw[at:start].decode())
            at = start
            out.append((self.rules[rule].kind, chars, chars + len(raw[start:end].decode())))
        return out


def as_lists(dfa: Dfa) -> Dfa:
    """The same automaton for stepping byte by byte, which is faster on lists."""
    return dfa._replace(step=dfa.step.tolist(), accepts=dfa.accepts.tolist())


def accepted(dfa: Dfa, raw: bytes) -> list[int]:
    """Lengths of the beginnings of ``raw`` that the automaton matches."""
    state, lengths = 0, []
    for i, byte in enumerate(raw, 1):
        state = dfa.step[state << 8 | byte]
        if dfa.accepts[state]:
            lengths.append(i)
        elif state == dfa.dead:
            break
    return lengths


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array column of (kind, start, end): the secrets of each text, none in null or empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(scanner(rules).scan([t or "" for t in texts]), dtype=object)

    return spans(text)
