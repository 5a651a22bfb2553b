"""Hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import re

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
# Texts are hashed in pieces of about this many bytes, so memory doesn't grow
# with the longest one.
_PIECE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _piece_hashes(raw: np.ndarray) -> np.ndarray:
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    up, down = (_UP, _DOWN) if len(raw) <= _PIECE else (_powers(_BASE, len(raw)), _powers(_INVERSE, len(raw)))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * up[:len(raw)], out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word; words are cut at ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out, start = [], 0
    while start < len(data):
        end = start + _PIECE
        if end < len(data):
            space = _SPACE.search(data, end)
            end = space.start() if space else len(data)
        out.append(_piece_hashes(np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)))
        start = end
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; a shorter text that has
    words is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count, total = len(words) - size + 1, np.zeros(len(words) - size + 1, dtype=np.uint64)
    for place in range(size):
        total = total * np.uint64(_BASE) + words[place:place + count]
    return mix(total)


def run_hashes(words: np.ndarray, starts: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each of ``sizes``, a hash of the run of so many words from each of
    ``starts``, or up to the end of the text if that comes first."""
    up, down = (_UP, _DOWN) if len(words) <= _PIECE else (_powers(_BASE, len(words)), _powers(_INVERSE, len(words)))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return [mix((sums[np.minimum(starts + size, len(words))] - sums[starts]) * down[starts]) for size in sizes]
