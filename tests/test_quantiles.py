"""Exact quantiles with bounded memory agree with Spark's exact percentile."""

import random

import pytest
from pyspark.sql import functions as F

from praia.operators.quantiles import exact_quantiles, group_medians


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(60000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])  # one group holds two thirds of the rows
        v = float(rnd.randint(0, 50)) if i % 5 == 0 else rnd.gauss(100, 30)  # heavy ties plus spread
        rows.append((g, v if i % 97 else None))
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0)]
    return spark.createDataFrame(rows, "g string, v double")


def test_matches_exact_percentile(spark, skewed):
    probs = [0.25, 0.5, 0.75]
    got = {r.g: r.q for r in exact_quantiles(skewed, ["g"], "v", probs, accuracy=200).collect()}
    exp = {r.g: r.q for r in skewed.groupBy("g").agg(F.percentile("v", probs).alias("q")).collect()}
    assert set(got) == set(exp)
    for g in exp:
        assert got[g] == pytest.approx(exp[g], rel=1e-12, abs=1e-12)


def test_group_medians_conditional(spark, skewed):
    got = {r.g: (r.low, r.high) for r in group_medians(
        skewed, ["g"], {"low": F.when(F.col("v") < 100, F.col("v")), "high": F.when(F.col("v") >= 100, F.col("v"))}
    ).collect()}
    exp = {r.g: (r.low, r.high) for r in skewed.groupBy("g").agg(
        F.median(F.when(F.col("v") < 100, F.col("v"))).alias("low"),
        F.median(F.when(F.col("v") >= 100, F.col("v"))).alias("high")).collect()}
    assert got.keys() == exp.keys()
    for g in exp:
        for a, b in zip(got[g], exp[g]):
            assert (a is None and b is None) or a == pytest.approx(b)
