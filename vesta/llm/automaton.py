"""Several regular expressions as one minimal automaton over bytes.

Patterns may hold literals, classes, escapes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+``
and ``{m,n}``. Subset construction makes them deterministic, merging equivalent states makes
them minimal, and the result is one array of transitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ONE_BYTE = re.compile(r"\[\^?(?:\\.|[^\\\]])+\]|\\x[0-9A-Fa-f]{2}|\\.|[^()|]", re.S)
COUNT = re.compile(r"([?*+])|\{(\d+)(,?)(\d*)\}")


def parse(pattern: str) -> tuple:
    """Tree of ``("byte", set)``, ``("all", parts)``, ``("any", parts)`` and
    ``("times", part, least, most)``."""
    at = 0

    def options(flags: int) -> tuple:
        nonlocal at
        found: list[list[tuple]] = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found.append([])
                at += 1
            else:
                found[-1].append(counted(flags))
        return "any", [("all", parts) for parts in found]

    def counted(flags: int) -> tuple:
        nonlocal at
        if pattern[at] == "(":
            fold = pattern.startswith("(?i:", at)
            at += 4 if fold else 1
            part = options(flags | re.I if fold else flags)
            if at == len(pattern):
                raise ValueError(f"group without end in {pattern!r}")
            at += 1
        else:
            one = ONE_BYTE.match(pattern, at)
            byte = re.compile(one[0].encode("ascii"), flags)
            part, at = ("byte", frozenset(b for b in range(256) if byte.fullmatch(bytes([b])))), one.end()
        times = COUNT.match(pattern, at)
        if not times:
            return part
        at = times.end()
        if times[1]:
            return "times", part, int(times[1] == "+"), 1 if times[1] == "?" else None
        least = int(times[2])
        return "times", part, least, int(times[4]) if times[4] else None if times[3] else least

    tree = options(re.S)
    if at < len(pattern):
        raise ValueError(f"')' without a group in {pattern!r}")
    return tree


class _Graph:
    """Nondeterministic automaton: each state reads a byte of a set, or moves on freely."""

    def __init__(self) -> None:
        self.reads: list[tuple[frozenset, int] | None] = []
        self.free: list[list[int]] = []

    def state(self, reads: tuple[frozenset, int] | None = None, free: Sequence[int] = ()) -> int:
        self.reads.append(reads)
        self.free.append(list(free))
        return len(self.free) - 1

    def add(self, tree: tuple, end: int, backwards: bool) -> int:
        """First state of a path that matches ``tree`` and leads to ``end``."""
        kind, part, *bounds = tree
        if kind == "byte":
            return self.state((part, end))
        if kind == "any":
            return self.state(free=[self.add(p, end, backwards) for p in part])
        if kind == "all":
            for p in part if backwards else reversed(part):
                end = self.add(p, end, backwards)
            return end
        least, most = bounds
        if most is None:
            again = self.state(free=[end])
            self.free[again].append(self.add(part, again, backwards))
            end = again
        else:
            after = end
            for _ in range(most - least):
                end = self.state(free=[after, self.add(part, end, backwards)])
        for _ in range(least):
            end = self.add(part, end, backwards)
        return end

    def reach(self, states: Sequence[int]) -> frozenset[int]:
        """``states`` and all that free moves lead to."""
        seen, left = set(states), list(states)
        while left:
            new = set(self.free[left.pop()]) - seen
            seen |= new
            left += new
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``moves[state, classes[byte]]`` is the next state; state 0 is the first.

    A text read up to a state of which ``ends`` is not empty matches those patterns.
    """

    classes: bytes
    moves: np.ndarray
    ends: list[frozenset[int]]

    def linked(self) -> list:
        """The first state as a list of the states that follow it, and so on from each.

        The last item of a state is what it ends, False for nothing, and None if no match can
        follow. Python follows such lists several times faster than it computes places in an array.
        """
        rows: list[list] = [[] for _ in self.ends]
        for own, (row, to, ends) in enumerate(zip(rows, self.moves.tolist(), self.ends)):
            row.extend(rows[state] for state in to)
            row.append(ends or (None if set(to) == {own} else False))
        return rows[0]


def compile_patterns(patterns: Sequence[str], anywhere: bool = False,
                     backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``patterns``.

    ``anywhere`` lets a match begin at every byte, not only at the first. ``backwards``
    reads texts from their end, so a state marks the patterns that begin at the last byte read.
    """
    graph = _Graph()
    last = [graph.state() for _ in patterns]
    start = graph.reach([graph.add(parse(p), end, backwards) for p, end in zip(patterns, last)])
    if start & set(last):
        raise ValueError("a pattern matches the empty text")
    sets = sorted({r[0] for r in graph.reads if r}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    example = [classes.index(k) for k in range(len(kinds))]

    number, rows, queue = {start: 0}, [], [start]
    for states in queue:
        reads = [graph.reads[s] for s in states if graph.reads[s]]
        row = []
        for byte in example:
            to = graph.reach([end for own, end in reads if byte in own])
            to = to | start if anywhere else to
            if to not in number:
                number[to] = len(number)
                queue.append(to)
            row.append(number[to])
        rows.append(row)

    moves = np.array(rows)
    ends = [frozenset(i for i, end in enumerate(last) if end in states) for states in queue]
    order = sorted(set(ends), key=sorted)
    group, count = np.array([order.index(e) for e in ends]), 0
    while group.max() >= count:
        count = group.max() + 1
        told_apart = np.column_stack([group, group[moves]])
        first, group = np.unique(told_apart, axis=0, return_index=True, return_inverse=True)[1:]
        group = group.ravel()

    place = np.argsort(np.argsort(first))
    kept = np.sort(first)
    return Automaton(classes, place[group[moves[kept]]], [ends[i] for i in kept])
