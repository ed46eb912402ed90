"""Find and mask credentials in whole texts with one automaton for all rules.

All rules are compiled into a single minimal automaton (:mod:`.automaton`) that
reads every byte of a text once and stops only where some rule completes a
match.  There a backwards automaton of that rule finds where the match begins
and a forwards one how far it reaches.  The work is a map over documents: no
shuffle, and memory for one batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head``, then one or more characters of the class ``value``.

    Matches with fewer than ``least`` characters after the head are dropped
    after matching, so they still use up their text.  What matches ``rest``
    right after the value belongs to the secret.
    """

    kind: str
    head: str
    value: str
    least: int
    rest: str = ""

    @property
    def pattern(self) -> str:
        # Without a head a short match hides no other, so the automaton can count itself.
        return f"{self.head}[{self.value}]+" if self.head else f"[{self.value}]{{{self.least},}}"


def any_case(word: str) -> str:
    """The pattern of a word with ASCII letters in either case."""
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


VALUE = "A-Za-z0-9+/_.=-"
NAMES = "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_?key")))

WEB = "A-Za-z0-9_-"

# The body of a private key up to its END line.  A key without that line goes on
# as far as its header lines and runs of base64 do.
KEY_END = r"(?:[^-]|-{1,4}[^-])*-----END [A-Z ]*PRIVATE KEY-----"
KEY_GAP = r"(?:[\x09-\x0D\x20]|\\[rn])+"
KEY_CUT = (
    r"(?:\x0D?\x0A[A-Za-z-]+:\x20[^\x0A]*)*"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/=]{{16,}})+(?:{KEY_GAP}[A-Za-z0-9+/=]+)?"
)

RULES = (
    Rule("assign", rf"""(?:{NAMES})["']?\x20*[:=]\x20*["']?""", VALUE, 12),
    Rule("access", "AKIA", "A-Z0-9", 14),
    Rule("hex", "", "0-9a-f", 16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY----", "-", 1, f"{KEY_END}|{KEY_CUT}"),
    Rule("repository_token", "gh[oprsu]_", "A-Za-z0-9", 30),
    Rule("chat_token", "xox[abeoprs]-", "A-Za-z0-9-", 10),
    Rule("signed_token", rf"eyJ[{WEB}]+\.eyJ[{WEB}]+\.", WEB, 10),
)


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: tuple[Rule, ...]):
        patterns = [r.pattern for r in rules]
        self.rules = rules
        self.all = compile_patterns(patterns, anywhere=True)
        self.back = [compile_patterns([p], anywhere=False, backwards=True) for p in patterns]
        whole = [f"{p}(?:{r.rest})?" if r.rest else p for p, r in zip(patterns, rules)]
        self.ahead = [compile_patterns([p], anywhere=False) for p in whole]
        self.heads = [compile_patterns([r.head], anywhere=False) for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` in code points, sorted."""
        data = text.encode("utf-8", "surrogatepass")
        step, accepting, accepts = self.all.step, self.all.accepting, self.all.accepts
        done = [0] * len(self.rules)
        found = []
        state = self.all.start
        for i, b in enumerate(data):
            state = step[state + b]
            if state >= accepting:
                for k in accepts[state >> 8]:
                    if i >= done[k] and (start := self._start(k, data, i, done[k])) is not None:
                        done[k] = end = _longest(self.ahead[k], data, start)
                        if end - _longest(self.heads[k], data, start) >= self.rules[k].least:
                            found.append((start, end, k))
        found.sort(key=lambda s: (s[0], s[2]))
        return found if len(data) == len(text) else _code_points(data, found)

    def _start(self, k: int, data: bytes, last: int, least: int) -> int | None:
        auto, start = self.back[k], None
        state = auto.start
        for i in range(last, least - 1, -1):
            state = auto.step[state + data[i]]
            if state >= auto.accepting:
                start = i
            elif state == auto.dead:
                break
        return start


def _longest(auto: Automaton, data: bytes, start: int) -> int:
    """Where the longest match that begins at ``start`` ends."""
    end, state = start, auto.start
    for i in range(start, len(data)):
        state = auto.step[state + data[i]]
        if state >= auto.accepting:
            end = i + 1
        elif state == auto.dead:
            break
    return end


def _code_points(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte offsets turned into code-point offsets, reading the text once."""
    place, at, points = {}, 0, 0
    for offset in sorted({x for s in spans for x in s[:2]}):
        points += len(data[at:offset].decode("utf-8", "surrogatepass"))
        place[offset], at = points, offset
    return [(place[a], place[b], k) for a, b, k in spans]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column: an array of kind, start and end (exclusive, code points).

    Sorted by start, then by the order of the rules.  Null and empty texts have
    an empty array.  A rule's own matches never overlap; those of different
    rules may.
    """
    kinds = [r.kind for r in rules]

    @F.arrow_udf(SPANS)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = scanner(rules).spans
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in texts:
            rows = (
                [{"kind": kinds[k], "start": a, "end": b} for a, b, k in find(t.as_py() or "")]
                for t in batch
            )
            yield pa.array(rows, pa.list_(kind))

    return scan(text)


def mask_secrets(
    docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Replace every secret in ``text_col`` by its kind in angle brackets; all else stays.

    Overlapping secrets are masked together under the kind that starts first.
    Null texts stay null.
    """
    kinds = [r.kind for r in rules]

    @F.arrow_udf("string")
    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = scanner(rules).spans
        for batch in texts:
            yield pa.array((masked(t.as_py(), find, kinds) for t in batch), pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))


def masked(text: str | None, find, kinds: list[str]) -> str | None:
    if not text or not (spans := find(text)):
        return text
    parts, at = [], 0
    for start, end, k in spans:
        if start >= at:
            parts += [text[at:start], f"<{kinds[k]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
