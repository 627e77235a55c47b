"""Training batches from length buckets whose borders waste the least padding.

A histogram of all lengths is counted first.  Dynamic programming over it
chooses the bucket borders with the least total padding when every sequence
is filled up to its bucket's border.  Inside a bucket, batches take as many
sequences as fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia.llm.common import table

BUCKETS = 12
MAX_TOKENS = 4096  # longer documents continue in further sequences
BATCH_TOKENS = 65_536
GROUP_ROWS = 20_000  # sequences that are numbered together


def best_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ascending borders, at most ``buckets``, that minimise padding over a histogram.

    Every length lies in the bucket of the first border that is not below it;
    the last border is the largest length.
    """
    order = np.argsort(lengths)
    lengths, counts = np.asarray(lengths, np.int64)[order], np.asarray(counts, np.int64)[order]
    n = len(lengths)
    if n <= buckets:
        return lengths.tolist()
    rows = np.concatenate([[0], np.cumsum(counts)])
    # cost[j]: least padded tokens of the first j lengths; a bucket from i to j pads all its rows to lengths[j - 1].
    cost, choices = np.where(np.arange(n + 1) == 0, 0.0, np.inf), []
    for _ in range(buckets):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        for j in range(1, n + 1):
            padded = cost[:j] + (rows[j] - rows[:j]) * float(lengths[j - 1])
            choice[j] = int(np.argmin(padded))
            new[j] = padded[choice[j]]
        cost = new
        choices.append(choice)
    borders, j = [], n
    for choice in reversed(choices):
        if j:
            borders.append(int(lengths[j - 1]))
            j = int(choice[j])
    return sorted(set(borders))


def sequences(documents: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, part, first_token, length``: whole documents, cut only where ``max_tokens`` is exceeded."""
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
    long = documents.select("doc_id", words.alias("tokens"))
    parts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("tokens") / max_tokens) - 1).cast("int"))
    return long.select("doc_id", "tokens", F.explode(parts).alias("part")).select(
        "doc_id", "part", (F.col("part") * max_tokens).alias("first_token"),
        F.least(F.lit(max_tokens), F.col("tokens") - F.col("part") * max_tokens).alias("length"))


def pack(documents: DataFrame, buckets: int = BUCKETS, max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id, part, first_token, length, bucket, batch, padding`` for every sequence of ``documents``.

    ``bucket`` is the length that its sequences are filled up to, ``batch``
    names one batch of at most ``batch_tokens`` filled-up tokens inside it.
    Tokens are words between white space.  Every row gives at least one
    sequence: a missing or empty text gives one of length 0.  Repeated rows
    and rows without id are packed like others; an empty table gives none.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold at least one sequence of max_tokens")
    parts = sequences(documents, max_tokens)
    # At most max_tokens + 1 lengths, whatever the number of documents.
    histogram = parts.groupBy("length").agg(F.count("*").alias("rows")).toPandas()
    borders = best_borders(histogram["length"].to_numpy(), histogram["rows"].to_numpy(), buckets) or [0]
    bucket = F.array_min(F.filter(F.lit(borders), lambda b: b >= F.col("length")))
    counts = {b: 0 for b in borders}
    for length, rows in histogram.itertuples(index=False):
        counts[min(b for b in borders if b >= length)] += int(rows)
    # A bucket with many rows is dealt to groups, so that numbering them is never one task's work.
    groups = F.create_map(*[F.lit(x) for b in borders for x in (b, max(1, round(counts[b] / GROUP_ROWS)))])
    placed = parts.withColumn("bucket", bucket).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "part"), groups[F.col("bucket")]).cast("int"))
    place = F.row_number().over(Window.partitionBy("bucket", "group").orderBy("length", "doc_id", "part")) - 1
    fits = F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket"), F.lit(1))).cast("int")
    return placed.withColumn("batch", F.concat_ws("-", "bucket", "group", F.floor(place / fits).cast("long"))).select(
        "doc_id", "part", "first_token", "length", "bucket", "batch", (F.col("bucket") - F.col("length")).alias("padding"))


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and batch of every sequence of the whole documents table."""
    return pack(table(spark, tables_dir, "documents"))
