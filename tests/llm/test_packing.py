"""Bucket borders against all choices; batches keep every sequence and their budget."""

import itertools
import random
from collections import defaultdict

import numpy as np

from praia.llm import packing as pk


def padding(borders, rows):
    return sum(n * (min(b for b in borders if b >= length) - length) for length, n in rows.items())


def test_borders_are_optimal():
    rng = random.Random(1)
    for _ in range(40):
        rows = {length: rng.randrange(1, 50) for length in rng.sample(range(100), rng.randrange(1, 9))}
        k = rng.randrange(1, 5)
        got = pk.best_borders(np.array(list(rows)), np.array(list(rows.values())), k)
        every = [c for n in range(1, k + 1) for c in itertools.combinations(sorted(rows), n) if max(rows) in c]
        assert len(got) <= k and padding(got, rows) == min(padding(c, rows) for c in every)


def test_batches_hold_every_token_within_budget(spark, monkeypatch):
    monkeypatch.setattr(pk, "GROUP_ROWS", 50)
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([1, 2, 3, 40, 41, 230])) for i in range(400)] + [(None, None), (500, " \n"), (7, "a"), (7, "a")]
    got = pk.pack(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int"), 4, 100, 300).collect()
    tokens, batches = defaultdict(int), defaultdict(list)
    for r in got:
        tokens[r.doc_id] += r.length
        batches[r.batch].append(r)
        assert 0 <= r.length <= r.bucket <= 100 and r.padding == r.bucket - r.length
    want = defaultdict(int)
    for i, t in rows:
        want[i] += len((t or "").split())
    assert tokens == want and len(got) == sum(max(1, -(-len((t or "").split()) // 100)) for _, t in rows)
    assert all(sum(r.bucket for r in b) <= 300 and len({r.bucket for r in b}) == 1 for b in batches.values())
    assert pk.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
