"""Exact group quantiles with bounded memory per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which fails when one group holds a large share of the data.  This
operator finds exact quantiles (linear interpolation at position
``p * (n - 1)`` of the ascending values; ``p = 0.5`` is the median: the
middle value or the mean of the two middle values) in three steps:

1. a mergeable approximate sketch (``percentile_approx``) per group
   brackets each target rank between two values ``[lo, hi]``;
2. every row is tagged as below the bracket, inside it or above it; the
   rows below are only counted and the rows inside are counted per distinct
   value (both with map-side partial aggregation);
3. a running sum over the few distinct values inside the bracket gives each
   value's exact rank range, from which the target ranks are read.

Only the values inside the bracket (a small fraction, ``~6/accuracy`` of a
group's rows) are ever ordered.  A group whose bracket misses its target
(not expected from the sketch's error bound) falls back to the exact
aggregate, so results are always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from praia.operators.joins import null_safe_join


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = 1000) -> DataFrame:
    """``keys`` plus ``q`` (array of quantiles in ``probs`` order) and ``n`` per group.

    Null values are ignored; groups with no values are absent.
    """
    keys = list(keys)
    probs = list(probs)
    margin = 4.0 / accuracy
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    brackets = sorted({min(max(p + s * margin, 0.0), 1.0) for p in probs for s in (-1, 1)})
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", brackets, accuracy).alias("_a")
    )
    at = {b: i for i, b in enumerate(brackets)}
    targets = F.array(*[
        F.struct(
            F.lit(i).alias("pi"), F.lit(p).alias("p"),
            F.col("_a")[at[min(max(p - margin, 0.0), 1.0)]].alias("lo"),
            F.col("_a")[at[min(max(p + margin, 0.0), 1.0)]].alias("hi"),
        )
        for i, p in enumerate(probs)
    ])
    bounds = sketch.select(*keys, "_n", F.explode(targets).alias("t")).select(*keys, "_n", "t.*")
    tagged = null_safe_join(rows, bounds, keys).where(F.col("_v") <= F.col("hi"))
    inside = F.when(F.col("_v") >= F.col("lo"), F.col("_v"))
    counted = tagged.groupBy(*keys, "pi", "p", "_n", inside.alias("bv")).agg(F.count(F.lit(1)).alias("c"))
    # Distinct values inside the bracket only (plus one "below" row per group and target).
    w = Window.partitionBy(*keys, "pi").orderBy(F.col("bv").asc_nulls_first())
    ranked = counted.withColumn("end", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = ranked.withColumn("start", F.col("end") - F.col("c"))
    pos = F.col("p") * (F.col("_n") - 1)
    t_lo, t_hi = F.floor(pos), F.ceil(pos)
    picked = ranked.where(F.col("bv").isNotNull()).groupBy(*keys, "pi", "p", "_n").agg(
        F.max(F.when((F.col("start") <= t_lo) & (t_lo < F.col("end")), F.col("bv"))).alias("v_lo"),
        F.max(F.when((F.col("start") <= t_hi) & (t_hi < F.col("end")), F.col("bv"))).alias("v_hi"),
    )
    frac = pos - F.floor(pos)
    per_target = picked.select(
        *keys, "pi", "_n",
        (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("qv"),
    )
    per_group = per_target.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.array_sort(F.collect_list(F.struct("pi", "qv"))).alias("_qs"),
        F.count_if(F.col("qv").isNull()).alias("_missing"),
    ).cache()
    got = per_group.where(F.col("_missing") == 0).select(*keys, "n", F.transform("_qs", lambda s: s["qv"]).alias("q"))
    # Groups whose bracket missed a target: exact aggregate for those only.  When
    # none missed, adaptive execution sees an empty side and skips the re-scan.
    missed = per_group.where(F.col("_missing") > 0).select(*keys)
    fallback = null_safe_join(rows, missed, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("_v", probs).alias("q")
    )
    return got.unionByName(fallback)


def group_medians(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column], accuracy: int = 1000) -> DataFrame:
    """Exact medians of several value expressions per group, in one pass.

    ``metrics`` maps output names to value expressions (null values are
    left out, so ``when(cond, x)`` gives a conditional median).  Returns
    ``keys`` plus one column per metric; groups lacking values for a metric
    get null there.
    """
    keys = list(keys)
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), e.cast("double").alias("v")) for name, e in metrics.items()
    ])).alias("m")).select(*keys, "m.metric", "m.v")
    med = exact_quantiles(stacked, [*keys, "metric"], "v", [0.5], accuracy)
    return med.groupBy(*keys).agg(*[
        F.max(F.when(F.col("metric") == name, F.col("q")[0])).alias(name) for name in metrics
    ])
