"""Words of many texts at once, as numpy arrays.

Words are runs between ASCII white space.  Each is named by a 64-bit hash, so
that comparing words, or runs of words, is arithmetic on arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 1 << 22  # bytes hashed at a time, up to the next white space

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SAME = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _SAME[np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """The words of texts in order: hashes, first and last byte in ``joined``, and where each text's words begin."""

    joined: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray  # text i has the words from edges[i] to before edges[i + 1]


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _FACTOR)]))


def read(texts: list[bytes], lower: bool = False) -> Words:
    """All words of ``texts``; with ``lower``, ASCII letters are hashed in lower case."""
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    space = _SPACE[data]
    change = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = change[::2], change[1::2]
    table = _LOWER if lower else _SAME
    hashes = np.empty(len(starts), np.uint64)
    powers = _powers(int((ends - starts).max(initial=0)))
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE)))
        a, b = starts[at], ends[stop - 1]
        lengths = np.diff(np.append(starts[at:stop], b))  # white space after a word counts to it, with no weight
        inside = np.arange(b - a) - np.repeat(starts[at:stop] - a, lengths)
        weight = powers[np.minimum(inside, len(powers) - 1)]
        values = np.where(space[a:b], np.uint64(0), table[data[a:b]] * weight)
        hashes[at:stop] = np.add.reduceat(values, starts[at:stop] - a)
        at = stop
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(joined, mixed(hashes), starts, ends, np.searchsorted(starts, begins))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of ``size`` words, ASCII letters in lower case.

    A text of fewer words has one, the whole sequence; a text without words has none.
    """
    words = read(texts, lower=True)
    h = words.hashes
    runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * _FACTOR + h[i: i + len(runs)]
    runs = mixed(runs)
    out = []
    for a, b in zip(words.edges[:-1].tolist(), words.edges[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a: b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            short = np.zeros(1, np.uint64)
            for x in h[a:b]:
                short = short * _FACTOR + x
            out.append(mixed(short + np.uint64(b - a)) if b > a else h[:0])
    return out
