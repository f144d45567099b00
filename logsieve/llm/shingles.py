"""Sets of hashed word sequences of texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK_BYTES = 1 << 20

_draw = np.random.default_rng(5)
_LETTER = _draw.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _draw.integers(2**62, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where the words of each text begin and end.

    A word's hash is a polynomial in its bytes; running sums give all of them
    without a loop.
    """
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    up, down = _power_tables(len(data) + 1)
    space = _SPACE[data]
    edge = np.diff(space, prepend=True, append=True)
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[::2], bounds[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * down[: len(data)], dtype=np.uint64)])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, int)
    at = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return mix((sums[ends] - sums[starts]) * up[starts]), at


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct five-word sequences of each text as sorted hashes. A text of
    one to four words is one sequence; a text without words has none."""
    group: list[bytes] = []
    size = 0
    for k, text in enumerate(texts):
        group.append((text or "").encode())
        size += len(group[-1])
        if size < BLOCK_BYTES and k + 1 < len(texts):
            continue
        words, at = word_hashes(group)
        n = max(0, len(words) - WORDS + 1)
        windows = mix(sum(words[i : i + n] * _PLACE[i] for i in range(WORDS))) if n else words[:0]
        for a, b in zip(at, at[1:]):
            if b - a >= WORDS:
                yield np.unique(windows[a : b - WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
        group, size = [], 0
