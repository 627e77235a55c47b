"""Nearest neighbours by multi-index hashing over learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose
Hamming distance follows their angle.  Codes are cut into substrings, and in
every block of vectors each substring has its own index.  Two codes within a
radius agree in at least one substring up to the radius divided by the number
of substrings (pigeonhole), so probing the indexes that far finds every code
within the radius.  Their original vectors are then ranked in double precision.
Queries that find too few codes so near are asked again with a larger radius.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia.llm.common import stored, table

SAMPLE_ROWS = 10_000  # vectors that the rotation and the radius are learned from, at most
TARGET_RECALL = 0.98  # share of the sample's true neighbours that lie within the radius
BLOCK_ROWS = 4096
QUERY_ROWS = 4096
SUBSTRING_BITS = 8

_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Codes:
    """A learned rotation of centred vectors, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes; each byte is one indexed substring."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.centre) @ self.rotation >= 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, recall: float = TARGET_RECALL, rounds: int = 30) -> Codes:
    """Fit the rotation that brings the sample closest to corners of a cube, and a radius for ``k`` neighbours."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre, size = unit.mean(0), unit.shape[1]
    bits = -(-size // SUBSTRING_BITS) * SUBSTRING_BITS
    spread = np.random.default_rng(0).normal(size=(bits, bits))
    rotation = np.linalg.qr(spread)[0][:size]
    centred = unit - centre
    for _ in range(rounds):
        corners = np.where(centred @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(centred.T @ corners, full_matrices=False)
        rotation = u @ v
    codes = Codes(centre, rotation, bits)
    packed, asked = codes.encode(sample), np.arange(0, len(sample), max(1, len(sample) // 500))
    inner = sample[asked] @ sample.T
    inner[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-inner, axis=1)[:, : min(k, len(sample) - 1)]
    apart = np.bitwise_count(packed[asked][:, None] ^ packed[near]).sum(-1)
    radius = int(np.quantile(apart, recall, method="higher")) if apart.size else bits
    return Codes(centre, rotation, radius)


class BlockIndex:
    """One inverted list per substring value over the codes of a block."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T.astype(np.int64)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of every code at most ``radius`` bits away."""
        found = np.zeros(len(self.codes), bool)
        for at, value in enumerate(code):
            for near in np.flatnonzero(_BITS[value] <= radius // len(code)):
                found[self.order[self.starts[at, near]: self.starts[at, near + 1], at]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code).sum(1) <= radius]


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def _rank_block(queries: pd.DataFrame, rows: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` best rows within the radius in a block, for each distinct query, by inner product and then id."""
    empty = {"query_id": [], "query_row": [], "ids": [], "scores": []}
    queries = queries.drop_duplicates("row")
    if not len(queries) or not len(rows):
        return pd.DataFrame(empty)
    rows = rows.sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
    index = BlockIndex(codes.encode(vectors))
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    for query_id, row, vector, code in zip(queries["vec_id"], queries["row"], asked, codes.encode(asked)):
        places = index.within(code, codes.radius)
        places = places[ids[places] != query_id]
        if not len(places):
            continue
        scores = np.einsum("ij,j->i", vectors[places], vector)
        best = np.argsort(-scores, kind="stable")[:k]
        empty["query_id"].append(query_id)
        empty["query_row"].append(row)
        empty["ids"].append(ids[places[best]])
        empty["scores"].append(scores[best])
    return pd.DataFrame(empty)


def _search(asking: DataFrame, rows: DataFrame, codes: Codes, k: int, blocks: int, chunks: int) -> DataFrame:
    """``query_id, query_row, rank, vec_id, score``: up to ``k`` rows within the radius of each query.

    Every chunk of queries meets every block of vectors; a pair of them is one task's work.
    """
    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "vector", "row", F.pmod("row", F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    chunk = dealt(asking, "chunk", chunks, "block", blocks)
    block = dealt(rows, "block", blocks, "chunk", chunks).drop("row")
    best = chunk.groupBy("block", "chunk").cogroup(block.groupBy("block", "chunk")).applyInPandas(
        lambda q, r: _rank_block(q, r, codes, k), "query_id long, query_row long, ids array<long>, scores array<double>")
    pairs = best.select("query_id", "query_row", F.explode(F.arrays_zip("ids", "scores")).alias("x"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_row").orderBy(F.desc("x.scores"), "x.ids"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "query_row", "rank", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: near rows of ``vectors`` (``vec_id, embedding``) for those that ``queries`` marks.

    Nearness is the inner product in double precision; ties go to the smaller
    id.  Each query ranks every other row whose code lies within the learned
    radius, and gets ``k`` of them.  Where there are fewer, the radius grows by a
    quarter of the code's length at a time, in the end to all rows.  Rows
    without id, and vectors that are missing, zero, of another length than most
    or with missing or non-finite parts, take no part.  Rows that repeat an id
    are candidates each, and ask once each, with ranks of their own; rows that
    repeat the vector too ask once together.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    size = lengths.n if lengths else 0
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"), size)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"),
        F.xxhash64(F.col("vec_id").cast("long"), "embedding").alias("row"))
    rows = stored(rows, "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], result)
    codes = learn_codes(np.stack(sample.to_numpy()).astype(np.float64), k)

    blocks, bits = -(-rows.count() // BLOCK_ROWS), codes.rotation.shape[1]
    asking, found = rows.where("asks"), []
    while (left := asking.count()) or not found:
        best = stored(_search(asking, rows, codes, k, blocks, max(1, -(-left // QUERY_ROWS))), "neighbours")
        full = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("query_row").alias("row")).distinct()
        if codes.radius >= bits:
            found.append(best)
            break
        found.append(best.join(full.toDF("query_id", "query_row"), ["query_id", "query_row"], "left_semi"))
        asking = stored(asking.join(full, ["vec_id", "row"], "left_anti"), "queries")
        codes = replace(codes, radius=min(bits, codes.radius + bits // 4))
    return reduce(DataFrame.unionByName, found).drop("query_row")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
