"""Regular expressions compiled into one minimal deterministic automaton over bytes.

The patterns may use literals, ``.``, classes, ``\\xHH``, ``\\d``, groups,
alternation and the quantifiers ``? * + {m} {m,} {m,n}``.  They are read into a
nondeterministic automaton, made deterministic by subset construction and
minimised by partition refinement.  The result is a flat transition array:
``step[state + byte]`` is the next state, states being multiples of 256.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

ALL = frozenset(range(256))


class _Reader:
    """Reads one pattern into a tree of ("set" | "cat" | "or" | "rep", ...) nodes."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def more(self, stop: str = "") -> bool:
        return self.at < len(self.text) and self.text[self.at] not in stop

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self):
        branches = [self.sequence()]
        while self.more() and self.text[self.at] == "|":
            self.take()
            branches.append(self.sequence())
        return branches[0] if len(branches) == 1 else ("or", branches)

    def sequence(self):
        parts = []
        while self.more("|)"):
            parts.append(self.repeated(self.single()))
        return ("cat", parts)

    def repeated(self, node):
        while self.more() and self.text[self.at] in "?*+{":
            sign = self.take()
            if sign == "{":
                end = self.text.index("}", self.at)
                low, comma, high = self.text[self.at : end].partition(",")
                self.at = end + 1
                node = ("rep", node, int(low), int(high) if high else None if comma else int(low))
            else:
                node = ("rep", node, int(sign == "+"), 1 if sign == "?" else None)
        return node

    def single(self):
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            node = self.choice()
            if not self.more() or self.take() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            return node
        if c == "[":
            return ("set", self.members())
        if c == ".":
            return ("set", ALL - {10})
        if c == "\\":
            return ("set", self.escaped())
        return ("cat", [("set", frozenset([b])) for b in c.encode()])

    def escaped(self) -> frozenset[int]:
        c = self.take()
        if c == "x":
            self.at += 2
            return frozenset([int(self.text[self.at - 2 : self.at], 16)])
        if c == "d":
            return frozenset(range(48, 58))
        if c.isalnum():
            raise ValueError(f"unknown escape \\{c}")
        return frozenset([ord(c)])

    def members(self) -> frozenset[int]:
        negated = self.text[self.at] == "^"
        self.at += negated
        found: set[int] = set()
        while self.text[self.at] != "]":
            c = self.take()
            low = self.escaped() if c == "\\" else frozenset([ord(c)])
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.take()
                c = self.take()
                high = self.escaped() if c == "\\" else frozenset([ord(c)])
                low = frozenset(range(min(low), max(high) + 1))
            found |= low
        self.take()
        return ALL - found if negated else frozenset(found)


class _Graph:
    """A nondeterministic automaton: edges on byte sets, and free edges."""

    def __init__(self):
        self.on: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.on.append([])
        self.free.append([])
        return len(self.on) - 1

    def add(self, node, start: int, backwards: bool) -> int:
        """Append ``node`` after ``start``; returns its last state."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.on[start].append((node[1], end))
            return end
        if kind == "cat":
            for part in reversed(node[1]) if backwards else node[1]:
                start = self.add(part, start, backwards)
            return start
        if kind == "or":
            end = self.state()
            for branch in node[1]:
                self.free[self.add(branch, start, backwards)].append(end)
            return end
        _, inner, low, high = node
        for _ in range(low):
            start = self.add(inner, start, backwards)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop, backwards)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(inner, start, backwards)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``step`` is the flat transition array; states from ``accepting`` on accept.

    ``accepts[state // 256]`` lists the patterns (by position) that end in a
    state; ``dead`` is the state without a way to accept, or -1.
    """

    step: list[int]
    start: int
    accepting: int
    accepts: list[tuple[int, ...]]
    dead: int


def compile_patterns(patterns: list[str], anywhere: bool, backwards: bool = False) -> Automaton:
    """One automaton for all patterns.

    With ``anywhere`` a match may begin at any byte, so the automaton accepts
    wherever a match ends; else it begins at the first byte.  With ``backwards``
    it reads matches from their last byte to their first.
    """
    graph = _Graph()
    root, final = graph.state(), {}
    for k, pattern in enumerate(patterns):
        reader = _Reader(pattern)
        tree = reader.choice()
        if reader.more():
            raise ValueError(f"unbalanced {pattern!r}")
        begin = graph.state()
        graph.free[root].append(begin)
        final[graph.add(tree, begin, backwards)] = k

    # Bytes that every class of the patterns treats alike share a column.
    sets = list({members for edges in graph.on for members, _ in edges})
    column = {}
    for b in range(256):
        column.setdefault(tuple(b in members for members in sets), []).append(b)
    alike = list(column.values())

    first = graph.closure([root])
    number, rows, ends = {first: 0}, [], []
    todo = deque([first])
    while todo:  # subset construction
        here, row = todo.popleft(), []
        for group in alike:
            target = {nxt for state in here for members, nxt in graph.on[state] if group[0] in members}
            full = graph.closure(target | {root} if anywhere else target)
            if full not in number:
                number[full] = len(number)
                todo.append(full)
            row.append(number[full])
        rows.append(row)
        ends.append(tuple(sorted(final[s] for s in here if s in final)))
    return _minimal(rows, ends, alike)


def _minimal(rows: list[list[int]], ends: list[tuple[int, ...]], alike: list[list[int]]) -> Automaton:
    """Merge states that no input tells apart; number accepting states last."""
    labels = {e: i for i, e in enumerate(dict.fromkeys(ends))}
    part, count = [labels[e] for e in ends], len(labels)
    while True:
        seen: dict[tuple, int] = {}
        part = [
            seen.setdefault((part[s], *(part[t] for t in row)), len(seen)) for s, row in enumerate(rows)
        ]
        if len(seen) == count:
            break
        count = len(seen)
    member = {p: s for s, p in reversed(list(enumerate(part)))}
    order = sorted(member, key=lambda p: (bool(ends[member[p]]), p))
    place = {p: i * 256 for i, p in enumerate(order)}
    accepts = [ends[member[p]] for p in order]
    step = [0] * (256 * len(order))
    for p in order:
        for group, target in zip(alike, rows[member[p]], strict=True):
            for b in group:
                step[place[p] + b] = place[part[target]]
    quiet = [i for i, e in enumerate(accepts) if not e and set(step[i * 256 : i * 256 + 256]) == {i * 256}]
    return Automaton(
        step,
        place[part[0]],
        256 * sum(not e for e in accepts),
        accepts,
        quiet[0] * 256 if quiet else -1,
    )
