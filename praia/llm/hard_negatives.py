"""Hard negatives for contrastive training: near rows of other labels, by shared candidate lists.

Anchors are put into clusters by direction.  A candidate's inner product with
any member of a cluster is bounded by the candidate's length and its angle to
the cluster's centre, less the widest angle of a member.  Each cluster sorts
its candidates by that bound once, and every member walks the list until the
bound falls below what it has found already: from there on nothing can count,
so results are exact.

A sample of rows serves as the head of all lists.  What members find there
keeps candidates that no member of a cluster can need from being sent to it.
Lists are cut into blocks of candidates, and large clusters into parts, so a
task holds a bounded number of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from praia.llm.common import stored

SAMPLE_ROWS = 8192  # rows at the head of all lists; the centres are learned from as many anchors at most
CLUSTER_ANCHORS = 256  # anchors of a cluster, about
PART_ANCHORS = 2048  # anchors that ask in one task
BLOCK_ROWS = 32768  # candidates of one task
STRIDE = 1024  # list entries between two looks at the bound

_NONE = -(2**63)
_ASKING = "anchor_id long, positive_id long, label long, vector array<long>, low long, high long"
_FOUND = "anchor_id long, positive_id long, found_id long, score long"


@dataclass(frozen=True)
class Lists:
    """Centres of the anchor clusters, with the widest angle of a member and the lowest score per length that still counts."""

    centres: np.ndarray
    widths: np.ndarray
    floors: np.ndarray

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Largest inner product of each vector with any direction inside each cluster."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return lengths * np.cos(np.clip(angles(vectors, self.centres) - self.widths, 0, np.pi))


def angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle of each vector to each centre; that of a zero vector is 0."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = np.divide(vectors @ centres.T, lengths, out=np.ones((len(vectors), len(centres))), where=lengths > 0)
    return np.arccos(np.clip(cosine, -1, 1))


def learn_centres(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` gather around."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(unit) - 1, min(count, len(unit))).astype(int)]
    for _ in range(rounds):
        own = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def walk(asking: pd.DataFrame, rows: pd.DataFrame, bounds: np.ndarray, same: bool, k: int) -> pd.DataFrame:
    """The ``k`` best rows for everyone in ``asking``: of its label (or of another), scored from ``low`` to ``high``.

    Best is the greatest integer inner product, then the smallest id; a row
    never answers for the anchor of its own id.  Returns the place in
    ``asking`` with ``found_id`` and ``score``.
    """
    found = np.zeros((3, 0), np.int64)  # asker, id, score
    if len(asking) and len(rows):
        order = np.argsort(-bounds, kind="stable")
        bounds, ids, labels = bounds[order], rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        vectors, asked = np.stack(rows["vector"].to_numpy())[order], np.stack(asking["vector"].to_numpy())
        lengths = np.linalg.norm(asked.astype(np.float64), axis=1)
        if lengths.max() * np.linalg.norm(vectors.astype(np.float64), axis=1).max() < 2**52:
            vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)  # whole numbers, still exact
        own, label = asking["anchor_id"].to_numpy(), asking["label"].to_numpy()
        low, high = asking["low"].to_numpy().copy(), asking["high"].to_numpy()
        for at in range(0, len(ids), STRIDE):
            active = np.flatnonzero(lengths * bounds[at] + 1e-6 * np.abs(lengths * bounds[at]) + 1 >= low)
            if not len(active):
                break
            part = slice(at, at + STRIDE)
            scores = (asked[active] @ vectors[part].T).astype(np.int64)
            fits = (scores >= low[active, None]) & (scores <= high[active, None])
            fits &= ((labels[part] == label[active, None]) == same) & (ids[part] != own[active, None])
            i, j = np.nonzero(fits)
            found = np.concatenate([found, np.stack([active[i], ids[part][j], scores[i, j]])], axis=1)
            found = found[:, np.lexsort((found[1], -found[2], found[0]))]
            rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
            last = found[:, rank == k - 1]
            low[last[0]] = last[2]
            found = found[:, rank < k]
    return pd.DataFrame({"asker": found[0], "found_id": found[1], "score": found[2]})


def _place(batches: Iterator[pd.DataFrame], centres: np.ndarray, head: pd.DataFrame, same: bool, k: int) -> Iterator[pd.DataFrame]:
    """Cluster and angle of everyone asking, with ``low`` raised to the last of ``k`` rows found in the head."""
    for asking in batches:
        if len(asking):
            vectors = np.stack(asking["vector"].to_numpy()).astype(np.float64)
            apart = angles(vectors, centres)
            asking["cluster"] = apart.argmin(axis=1)
            asking["angle"] = apart.min(axis=1)
            asking["length"] = np.linalg.norm(vectors, axis=1)
            found = walk(asking, head, np.full(len(head), np.inf), same, k).groupby("asker")["score"].agg(["size", "min"])
            full = found[found["size"] == k]
            low = asking["low"].to_numpy().copy()
            low[full.index] = np.maximum(low[full.index], full["min"])
            asking["low"] = low
            yield asking


def _deal(batches: Iterator[pd.DataFrame], lists: Lists, parts: np.ndarray, blocks: int) -> Iterator[pd.DataFrame]:
    """Candidates for each part of each cluster that they may matter to, with their bound."""
    for rows in batches:
        for at in range(0, len(rows), 1024):
            some = rows.iloc[at: at + 1024]
            if not len(some):
                continue
            bounds = lists.bounds(np.stack(some["vector"].to_numpy()).astype(np.float64))
            i, cluster = np.nonzero(bounds + 1e-6 * np.abs(bounds) + 1e-6 >= lists.floors)
            again = np.repeat(np.arange(len(i)), parts[cluster])
            part = np.arange(len(again)) - np.repeat(np.cumsum(parts[cluster]) - parts[cluster], parts[cluster])
            i, cluster = i[again], cluster[again]
            yield some.iloc[i].assign(cluster=cluster, part=part, bound=bounds[i, cluster],
                                      block=(some["spread"].to_numpy() % blocks)[i]).drop(columns="spread")


def _search(asking: DataFrame, rows: DataFrame, head: pd.DataFrame, centres: np.ndarray, blocks: int, same: bool, k: int) -> DataFrame:
    """``anchor_id, positive_id, found_id, score, rank``: the ``k`` best rows for everyone asking."""
    placed = stored(asking.mapInPandas(
        partial(_place, centres=centres, head=head, same=same, k=k), f"{_ASKING}, cluster int, angle double, length double"), "asking")
    least = F.when((F.col("low") > _NONE) & (F.col("length") > 0), F.col("low") / F.col("length")).otherwise(float("-inf"))
    known = placed.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("width"), F.min(least).alias("least")).collect()
    widths, floors, parts = np.zeros(len(centres)), np.full(len(centres), np.inf), np.ones(len(centres), np.int64)
    for r in known:  # one row per cluster
        widths[r.cluster], floors[r.cluster], parts[r.cluster] = r.width + 1e-6, r.least, -(-r.n // PART_ANCHORS)
    dealt = rows.withColumn("spread", F.pmod(F.xxhash64("vec_id"), F.lit(2**31))).mapInPandas(
        partial(_deal, lists=Lists(centres, widths, floors), parts=parts, blocks=blocks),
        "vec_id long, label long, vector array<long>, cluster int, part int, bound double, block int")
    part = F.pmod(F.xxhash64("anchor_id"), F.element_at(F.lit(parts.tolist()), F.col("cluster") + 1)).cast("int")
    everywhere = placed.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = walk(asked, own, own["bound"].to_numpy(), same, k)
        who = asked.iloc[found["asker"]]
        return pd.DataFrame({"anchor_id": who["anchor_id"].to_numpy(), "positive_id": who["positive_id"].to_numpy(),
                             "found_id": found["found_id"], "score": found["score"]})

    key = ("cluster", "part", "block")
    found = everywhere.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInPandas(answer, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, scale: float = 256.0, positives: int = 5, negatives: int = 10,
         low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    Components are scaled and rounded down; a score is the integer inner
    product with the anchor, higher first, ties by smaller id.  Each row that
    ``anchors`` marks has as positives its best other rows of the same label.
    For each of them come the best rows of other labels whose score lies
    between ``low_percent`` and ``high_percent`` % of the positive's; a
    negative positive score has none.  Rows without id or label, and vectors
    that are missing or have missing or non-finite components, take no part.
    Of rows that share an id the one with the smallest label, then vector,
    counts.  Shorter vectors go on with zeros.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"),
                                                               F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
    rows = stored(good.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    seen = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("vector")).alias("size")).first()
    if not seen.asking:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    size = max(seen.size, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size - F.size("vector"))))
    candidates, spread = rows.select("vec_id", "label", "vector"), (F.xxhash64("vec_id"), F.col("vec_id"))
    head = candidates.orderBy(*spread).limit(SAMPLE_ROWS).toPandas()
    sample = np.stack(rows.where("asks").orderBy(*spread).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"].to_numpy())
    centres = learn_centres(sample.astype(np.float64), min(-(-seen.asking // CLUSTER_ANCHORS), len(sample) // 8 + 1))
    search = partial(_search, rows=candidates, head=head, centres=centres, blocks=-(-seen.n // BLOCK_ROWS))

    asking = rows.where("asks").select(
        F.col("vec_id").alias("anchor_id"), F.lit(_NONE).alias("positive_id"), "label", "vector",
        F.lit(_NONE).alias("low"), F.lit(2**63 - 1).alias("high"))
    near = stored(search(asking, same=True, k=positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.where("positive_score >= 0").join(asking.select("anchor_id", "label", "vector"), "anchor_id").select(
        "anchor_id", "positive_id", "label", "vector",
        F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"), F.expr(f"{high_percent} * positive_score div 100").alias("high"))
    return search(limits, same=False, k=negatives).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
