"""Hard negatives against a brute-force ranking of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from praia.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, every):
    good = {}
    for vec_id, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            good[vec_id] = min(good.get(vec_id, (label, whole)), (label, whole))
    out = []
    for anchor in [i for i in good if i % every == 0]:
        label, vector = good[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, (lab, v) in good.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up_rows(rng, count, size=8):
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in rng.sample(range(10 * count), count):
        vector = [round(c + rng.gauss(0, 0.4), 1) for c in rng.choice(centres)]
        rows.append((i, vector, rng.randrange(3), "x"))
    return rows


@pytest.mark.parametrize("small_lists", [False, True])
def test_negatives_match_brute_force(spark, monkeypatch, small_lists):
    if small_lists:  # several clusters, parts and blocks, and a short head
        for name, value in dict(SAMPLE_ROWS=64, CLUSTER_ANCHORS=8, PART_ANCHORS=8, BLOCK_ROWS=200, STRIDE=16).items():
            monkeypatch.setattr(hn, name, value)
    rows = made_up_rows(random.Random(3), 500)
    rows += [(20, None, 1, "x"), (40, [1.0, None], 1, "x"), (60, [float("nan")] * 8, 1, "x"), (80, [1.0] * 8, None, "x"),
             (100_000, [0.0] * 8, 1, "x"), (100_001, [1.0, 2.0], 1, "x"), (100_020, [], 2, "x"), rows[0], (rows[1][0], [0.5] * 8, 0, "x")]
    got = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 20)


def test_empty_table_and_no_anchor(spark):
    assert hn.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hn.mine(spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA), F.col("vec_id") == 2).count() == 0
    assert hn.mine(spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA), F.lit(True)).count() == 0
