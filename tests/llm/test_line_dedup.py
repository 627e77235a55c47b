"""Repeated-line removal against plain Python, and the perfect hash's promises."""

import random

import numpy as np

from praia.llm import line_dedup as ld

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows):
    def key(line):
        k = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
        return k if len(k) >= 20 else None

    holders = {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            holders.setdefault(k, []).append(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders.get(key(x), [])) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64))
    levels = ld.build_hash(keys)
    assert sorted(ld.places(levels, keys)) == list(range(len(keys)))
    assert ld.build_hash(keys[:0]) == []


def test_matches_plain_python(spark, monkeypatch):
    monkeypatch.setattr(ld, "SHARD_KEYS", 16)
    monkeypatch.setattr(ld, "BLOCK_BYTES", 4000)
    rng = random.Random(2)
    pool = ["shared line number %d with words" % i for i in range(30)] + ["é" * 19, "é" * 20, "short", "", " \t", "x" * 20]
    rows = []
    for i in rng.sample(range(1000), 80):
        lines = [rng.choice(pool) if rng.random() < 0.6 else "own %d %d is a longer line" % (i, j) for j in range(rng.randrange(8))]
        rows.append((i, "\n".join(rng.choice([x, x.upper() if x.isascii() else x, "  " + x + "\r"]) for x in lines)))
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (-5, "shared line number 1 with words\n" * 3)]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, block int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in ld.drop_repeated_lines(docs).collect()}
    assert got == plain(rows)
    assert any(n for _, n, _ in got.values())


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert ld.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    line = "a line that is long enough to count"
    rows = [(None, line), (3, line), (3, line), (1, line)]
    got = ld.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_dropped) for r in got), key=str) == [(1, 1), (3, 0), (3, 0), (None, 1)]
