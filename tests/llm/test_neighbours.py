"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from praia.llm import neighbours as nb

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute(vectors, k):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for row, i in enumerate(ids):
        if i % 20 == 0:
            scores = x @ x[row]
            out[i] = [ids[j] for j in sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j])) if j != row][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_pigeonhole_finds_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (800, 8)).astype(np.uint8)
    index = nb.BlockIndex(codes)
    for radius in (0, 5, 20, 26, 64):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[3]).sum(1) <= radius)
        assert index.within(codes[3], radius).tolist() == want.tolist()


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nb, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    vectors = {i: (centres[i % 12] + rng.normal(size=32)).tolist() for i in range(2500)}
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], SCHEMA)
    got, want = found(nb.nearest(df, F.col("vec_id") % 20 == 0)), brute(vectors, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 20 for i in want]) >= 0.9


def test_odd_vectors_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [float("inf"), 1.0]), (40, [0.5, 0.5])]
    got = nb.nearest(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert found(got) == {0: [1, 2, 40], 40: [1, 0, 2]}
    assert nb.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_queries_get_all_their_neighbours(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(1, 20)] + [(20, [1.0] * 8, 0)] * 2
    assert found(nb.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 20, k=6))[20] == \
        found(nb.nearest(spark.createDataFrame(rows[:-1], SCHEMA), F.col("vec_id") == 20, k=6))[20]
    other = nb.nearest(spark.createDataFrame([*rows, (20, [-1.0] * 8, 0)], SCHEMA), F.col("vec_id") == 20, k=6)
    assert sorted(r["rank"] for r in other.collect()) == sorted([*range(1, 7)] * 2)


def test_small_tight_clusters_widen_the_search(spark, monkeypatch):
    monkeypatch.setattr(nb, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(9)
    centres, sizes = rng.normal(size=(60, 32)), [3, 12, 80]
    members = [c for c in range(60) for _ in range(sizes[c % 3])]
    vectors = {i: (centres[c] + 0.05 * rng.normal(size=32)).tolist() for i, c in enumerate(rng.permutation(members).tolist())}
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], SCHEMA)
    got, want = found(nb.nearest(df, F.col("vec_id") % 20 == 0)), brute(vectors, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[i]) & set(want[i])) / 20 for i in want]) >= 0.9
