"""Stretches of text that repeat themselves with a fixed period, such as looping boilerplate or stuck output.

A run with period ``q`` holds points of the grid ``0, q, 2q, ...`` whose words
agree with those ``q`` places on, so looking at every ``q``-th word is enough
to meet it; over all periods this makes a harmonic number of looks per word.
How far a run reaches from there is a longest-common-extension question in
both directions.  The structure that answers it sorts only the suffixes at
places of a difference cover: from any two places, a few words on, both stand
at such a place, and the least common prefix between their ranks, read from a
sparse table, gives the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from praia.llm import words
from praia.llm.common import arrow_map, utf8

MIN_WORDS = 24
MIN_PERIODS = 3
GRID_POINTS = 1_000_000  # extended at a time

# A difference cover: for any two numbers there is a shift that brings both, modulo PERIOD, into COVER.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])

_SHIFT = np.zeros((PERIOD, PERIOD), np.int64)
for _a in range(PERIOD):
    for _b in range(PERIOD):
        _SHIFT[_a, _b] = min(s for s in range(PERIOD) if (_a + s) % PERIOD in COVER and (_b + s) % PERIOD in COVER)


class Extensions:
    """Answers how many words agree from two places of a sequence on.

    The sequence ends in ``2 * PERIOD`` values that stand nowhere else.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        blocks = (len(values) - PERIOD) // PERIOD
        places = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        name = np.zeros(len(places), np.uint64)
        for i in range(PERIOD):
            name = words.mixed(name + values[places + i])
        # Ranks of the blocks from each sampled place on, doubling their number; equal places of blocks lie len(COVER) apart.
        ranks, reach = [np.unique(name, return_inverse=True)[1]], len(COVER)
        while reach < len(places) and ranks[-1].max(initial=0) + 1 < len(places):
            after = np.zeros(len(places), np.int64)
            after[:-reach] = ranks[-1][reach:] + 1
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + after, return_inverse=True)[1])
            reach *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank, kind="stable")
        a, b, same = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, len(order) - 1), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            step = len(COVER) << level
            inside = np.maximum(a, b) < len(places)
            equal = inside.copy()
            equal[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
            same[equal] += 1 << level
            a[equal] += step
            b[equal] += step
        self.least = [same]
        while 2 << (len(self.least) - 1) <= len(same):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Words compared one by one, up to ``most``."""
        count, going = np.zeros(len(a), np.int64), np.arange(len(a))
        most = np.broadcast_to(most, len(a))
        while len(going := going[(count[going] < most[going])]):
            going = going[self.values[a[going] + count[going]] == self.values[b[going] + count[going]]]
            count[going] += 1
        return count

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from places ``a`` on agree with those from the other places ``b`` on."""
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        count = self._agree(a, b, shift)
        on = np.flatnonzero(count == shift)
        x, y = a[on] + shift[on], b[on] + shift[on]
        sample = lambda p: p // PERIOD * len(COVER) + np.searchsorted(COVER, p % PERIOD)
        low, high = np.sort(self.rank[np.stack([sample(x), sample(y)])], axis=0)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            own = level == k
            blocks[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        count[on] += blocks * PERIOD
        count[on] += self._agree(a[on] + count[on], b[on] + count[on], PERIOD)
        return count


def _extended(texts: list[np.ndarray], owner: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches around places ``at`` of texts ``owner`` that agree with themselves ``period`` on."""
    used, own = np.unique(owner, return_inverse=True)
    # A value of its own ends every text, so that no stretch goes over it.
    ends = words.mixed(np.arange(len(used) + 4 * PERIOD, dtype=np.uint64) + np.uint64(0xE57D5A3B91C46F20))
    line = np.concatenate([x for i, end in zip(used, ends) for x in (texts[i], end[None])])
    offsets = np.cumsum([0] + [len(texts[i]) + 1 for i in used])[own]
    extensions = Extensions(np.concatenate([line, ends[-4 * PERIOD: -2 * PERIOD], line[::-1], ends[-2 * PERIOD:]]))
    mirror = 2 * len(line) + 2 * PERIOD - 1  # the place of word i, read backwards, is mirror - i
    place = at + offsets
    after = extensions.common(place, place + period)
    before = extensions.common(mirror - (place - 1), mirror - (place + period - 1))
    return at - before, before + after + period


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """``text, start, length, period`` of every run in sequences of 64-bit values, in that order."""
    by_length = np.array(sorted(range(len(texts)), key=lambda i: -len(texts[i])), np.int64)
    lengths = [len(texts[i]) for i in by_length]
    offsets = np.cumsum([0] + lengths)
    line = np.concatenate([texts[i] for i in by_length]) if len(texts) else np.zeros(0, np.uint64)
    short = line.astype(np.uint8)  # a first look at single bytes stays in the processor's cache

    found = [np.zeros((4, 0), np.int64)]
    points: list[np.ndarray] = []
    left, held, q = len(texts), 0, 1
    while left or points:
        while left and lengths[left - 1] < max(min_periods * q, min_words):
            left -= 1
        # A run holds several equal pairs of grid points in a row, and all between them is equal too.
        part = short[: offsets[left]: q]
        equal = part[:-1] == part[1:]
        for _ in range(min_periods - 2):
            equal = equal[:-1] & equal[1:]
        at = equal.nonzero()[0] * q
        for inside in (0, q // 3, q // 2, q - 1):
            if len(at):
                at = at[line[at + inside] == line[at + inside + q]]
        if len(at):
            points.append(np.stack([at, np.full(len(at), q)]))
            held += len(at)
        if points and (held >= GRID_POINTS or not left):
            at, period = np.concatenate(points, axis=1)
            owner = np.searchsorted(offsets, at, "right") - 1
            one = at + period < offsets[owner + 1]
            at, period, owner = at[one], period[one], owner[one]
            at, owner = at - offsets[owner], by_length[owner]
            if len(at):
                start, length = _extended(texts, owner, at, period)
                long = length >= np.maximum(min_words, min_periods * period)
                found.append(np.unique(np.stack([owner, start, length, period])[:, long], axis=1))
            points, held = [], 0
        q += 1
    runs = np.unique(np.concatenate(found, axis=1), axis=1).T
    first = np.ones(len(runs), bool)  # multiples of a run's period span the same words
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``documents`` (``doc_id, text``).

    Words are runs between ASCII white space, compared as they are written and
    numbered from 0.  A run is a stretch of at least ``min_words`` words and
    ``min_periods`` (3 or more) periods whose words repeat with a smallest period,
    and that no neighbouring word continues; ``runs`` lists all by ``start``, then
    ``period``.  ``collapsed`` joins by one space the words that no run holds
    beyond its first period.  Missing, empty and blank texts have no words and an
    empty ``collapsed``.  A text's runs are found in one piece, whatever its
    length; repeated rows and missing ids come back as they are, and an empty
    table gives an empty result.
    """
    if min_periods < 3:
        raise ValueError("grid points tell runs of three periods and more")

    def rows(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        read = words.read(texts)
        edges = read.edges
        found = find_runs([read.hashes[a:b] for a, b in zip(edges[:-1], edges[1:])], min_words, min_periods)
        cut = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
        runs, collapsed = [], []
        for text, a, b in zip(texts, cut[:-1], cut[1:]):
            own, parts = found[a:b], text.split()
            keep = np.ones(len(parts), bool)
            for _, start, length, period in own:
                keep[start + period: start + length] = False
            runs.append([{"start": s, "length": n, "period": q} for _, s, n, q in own.tolist()])
            collapsed.append(b" ".join(parts if keep.all() else [parts[i] for i in np.flatnonzero(keep)]).decode())
        return {"doc_id": batch.column("doc_id"), "n_words": np.diff(edges), "runs": runs, "collapsed": collapsed}

    return arrow_map(documents.select(documents["doc_id"].cast("long").alias("doc_id"), utf8()), rows,
                     "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     slice_rows=256)
