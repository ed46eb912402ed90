"""A lexicon that also finds misspelled terms: Levenshtein automata run along the trie of all terms.

A state is the set of trie nodes that a beginning may stand for, each with the
edits spent so far.  Only states that some word can reach are built; they become
a table of transitions, through which all words of a batch run at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CHARS = [chr(i) for i in range(1 << 16)]
LOWER_CASE = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _CHARS], np.uint32)
IN_WORD = np.array([c.isalnum() for c in _CHARS])
DEAD = 0


@dataclass(frozen=True)
class Term:
    text: str
    kind: str
    weight: float = 1.0
    stem: bool = False  # any word that begins so matches
    edits: int = 0


@dataclass
class Words:
    """Words of a run of texts: code points, where each begins and ends, its text, and where the texts stop."""

    points: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    stop: np.ndarray


def read_words(data: np.ndarray, starts: np.ndarray) -> Words:
    """Split UTF-8 texts at everything that is no letter or digit; letters become lower case."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    low = np.minimum(points, len(IN_WORD) - 1)
    inside = np.where(points < len(IN_WORD), IN_WORD[low], True)
    points = np.where(points < len(IN_WORD), LOWER_CASE[low], points)
    edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
    first = np.zeros(len(points) + 1, bool)
    first[edges] = True
    before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~first[1:]
    begin, end = np.flatnonzero(inside & ~before[: len(inside)]), np.flatnonzero(inside & ~after) + 1
    return Words(points, begin, end, np.searchsorted(edges[1:], begin, "right"), edges[1:])


class Lexicon:
    """Finds each word's term: ``match`` gives its place in ``terms`` (-1: none) and whether it is misspelled."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.letters = np.array(sorted({ord(c) for t in terms for c in t.text}), np.uint32)
        children, ends = [{}], [[]]
        for place, term in enumerate(terms):
            node = 0
            for c in term.text:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append([])
                node = children[node][c]
            ends[node].append(place)
        # Edits are worth following only where a term below allows as many.
        allowed = [max((terms[p].edits for p in e), default=-1) for e in ends]
        for node in reversed(range(len(children))):
            allowed[node] = max([allowed[node], *(allowed[c] for c in children[node].values())])

        def spread(found: dict[int, int]) -> frozenset:
            """Add the nodes reached by leaving out letters; keep the fewest edits of each."""
            todo = list(found)
            while todo:
                node = todo.pop()
                for child in children[node].values():
                    if found[node] < allowed[child] and found[node] + 1 < found.get(child, 99):
                        found[child] = found[node] + 1
                        todo.append(child)
            return frozenset(found.items())

        def step(state: frozenset, letter: str) -> frozenset:
            found: dict[int, int] = {}

            def reach(node: int, edits: int) -> None:
                if edits <= max(allowed[node], 0) and edits < found.get(node, 99):
                    found[node] = edits

            for node, edits in state:
                reach(node, edits + 1)  # one letter too many
                for c, child in children[node].items():
                    reach(child, edits + (c != letter))
            return spread(found)

        alphabet = [chr(c) for c in self.letters] + [""]  # the last stands for all other letters
        states = {frozenset(): DEAD, spread({0: 0}): 1}
        todo, moves = [spread({0: 0})], {DEAD: [DEAD] * len(alphabet)}
        while todo:
            state = todo.pop()
            row = []
            for letter in alphabet:
                after = step(state, letter)
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            moves[states[state]] = row
        self.moves = np.array([moves[i] for i in range(len(states))], np.int32)

        # What a word that ends in a state, or goes through it, stands for.
        self.ends = np.full(len(states), -1)
        self.near = np.zeros(len(states), bool)
        self.stems = np.full(len(states), -1)
        for state, number in states.items():
            hits = [(edits, -len(terms[p].text), p) for node, edits in state for p in ends[node] if edits <= terms[p].edits]
            if hits:
                self.ends[number], self.near[number] = min(hits)[2], min(hits)[0] > 0
            begun = [(-len(terms[p].text), p) for _, _, p in hits if terms[p].stem]
            if begun:
                self.stems[number] = min(begun)[1]

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.letters, words.points)
        known = self.letters[np.minimum(place, len(self.letters) - 1)] == words.points
        letter = np.where(known, place, len(self.letters))
        found, near = np.full(len(words.begin), -1), np.zeros(len(words.begin), bool)
        live, state, at = np.arange(len(words.begin)), np.ones(len(words.begin), np.int32), words.begin
        while len(live):
            state, at = self.moves[state, letter[at]], at + 1
            begun = self.stems[state]
            found[live[begun >= 0]] = begun[begun >= 0]
            over = at == words.end[live]
            ended = over & (self.ends[state] >= 0)
            # A whole word that is spelled right or is no longer stem's word decides.
            better = ended & (~self.near[state] | (found[live] < 0))
            found[live[better]], near[live[better]] = self.ends[state[better]], self.near[state[better]]
            go = ~over & (state != DEAD)
            live, state, at = live[go], state[go], at[go]
        return found, near
