"""Hashes of all words of a batch of texts at once, computed on the Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
U = np.uint64

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


class Powers:
    """Powers of :data:`BASE` and of its inverse, extended as longer texts come."""

    def __init__(self):
        self.up, self.down = np.ones(1, U), np.ones(1, U)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 1 << 20)
            up, down = np.full(size, BASE, U), np.full(size, pow(BASE, -1, 1 << 64), U)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


_POWERS = Powers()


def slices(texts: pa.Array, most_bytes: int = 2_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, data, starts`` for runs of texts of about ``most_bytes``; null counts as empty.

    A text is never cut: one that is longer makes a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + most_bytes, "right")) - 1)
        yield first, last, data[edges[first] : edges[last]], edges[first : last + 1] - edges[first]
        first = last


def word_spans(data: np.ndarray, starts: np.ndarray, space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end; ``space`` marks the bytes that separate them."""
    gap = space[data]
    before = np.ones(len(data), bool)
    before[1:] = gap[:-1]
    before[starts[:-1][starts[:-1] < len(data)]] = True
    after = np.ones(len(data), bool)
    after[:-1] = gap[1:]
    after[starts[1:][starts[1:] > 0] - 1] = True
    return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The 64-bit hash of the lower-cased bytes of every span."""
    _POWERS.reach(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(LOWER[data].astype(U) * _POWERS.up[: len(data)], out=total[1:])
    return mixed((total[end] - total[begin]) * _POWERS.down[begin])


def hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every lower-cased word, and where each text's words start (one more at the end)."""
    begin, end = word_spans(data, starts)
    return span_hashes(data, begin, end), np.searchsorted(begin, starts)
