"""Shards of near-equal bytes by histogram sort.

Documents are ordered by (hash of the text, ``doc_id``), so equal texts are
neighbours.  The borders between shards are searched in that order: every
round counts, in all partitions at once, the exact bytes below a set of
candidate keys and narrows each border's interval, until each border meets
its tolerance.  Only then are the documents exchanged, once, in parts of
bounded size that number their own rows; the counts of earlier parts, known
from the keys alone, make the numbers of a shard gapless.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, stored, table

SHARDS = 16
TOLERANCE = 0.01  # of a shard's bytes, either way
GROUP_SHARE = 0.05  # equal texts up to this share of a shard stay together
PROBES = 15  # candidate keys a border and round
PART_BYTES = 64 << 20  # documents that one task numbers, about

_SMALLEST = -(2**63)
_PART, _BEFORE = "__shard_part", "__rows_before"  # names no table has


def _row_size() -> Column:
    """UTF-8 bytes of the text, and one for the record's end."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _order() -> tuple[Column, Column]:
    return (F.coalesce(F.xxhash64("text"), F.lit(0)).cast("long"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_SMALLEST)))


def _split(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of one number as (hash, id), both signed."""
    return (np.array([(k >> 64) + _SMALLEST for k in keys], np.int64),
            np.array([(k & (2**64 - 1)) + _SMALLEST for k in keys], np.int64))


def bytes_below(rows: DataFrame, keys: list[int]) -> list[int]:
    """Exact bytes of ``rows`` (``hash, id, size``) that sort before each of the ascending ``keys``."""
    hashes, ids = _split(keys)

    def count(batch: pa.RecordBatch) -> dict:
        h, i = batch.column("hash").to_numpy(), batch.column("id").to_numpy()
        at = np.searchsorted(hashes, h, "left")  # keys at or before each row
        same = np.flatnonzero(np.searchsorted(hashes, h, "right") > at)
        for value in np.unique(h[same]):
            tied = same[h[same] == value]
            at[tied] += np.searchsorted(ids[hashes == value], i[tied], "right")
        sums = np.bincount(at, batch.column("size").to_numpy(), len(keys) + 1).astype(np.int64)
        used = np.flatnonzero(sums)
        return {"place": used, "bytes": sums[used]}

    sums = arrow_map(rows.select("hash", "id", "size"), count, "place int, bytes long", slice_rows=1 << 20)
    found = dict(sums.groupBy("place").agg(F.sum("bytes")).collect())
    return np.cumsum([found.get(k, 0) for k in range(len(keys))]).tolist()


def find_borders(rows: DataFrame, shards: int, tolerance: float = TOLERANCE, group_share: float = GROUP_SHARE) -> list[int]:
    """The ``shards - 1`` keys at which shards of near-equal bytes begin."""
    total, low, high = rows.agg(F.sum("size"), F.min("id"), F.max("id")).first()
    if not total:
        return [0] * (shards - 1)
    share, group = total / shards, 1 << 64
    # Per border: the interval of keys, with the bytes below either end.
    open_ = {k: (0, 0, 1 << 128, total) for k in range(1, shards)}
    borders: dict[int, int] = {}
    while open_:
        probes = set()
        for a, _, b, _ in open_.values():
            # Between texts while the interval spans several, then between the ids of one text.
            if b - a > group:
                unit, first, last = group, a // group, b // group
            else:
                unit, first, last = 1, max(a, a // group * group + low - _SMALLEST), min(b, a // group * group + high - _SMALLEST + 1)
            steps = last - first
            probes |= {(first + steps * i // (PROBES + 1)) * unit for i in range(PROBES + 2)}
        keys = sorted(p for p in probes if p < 1 << 128)
        known = dict(zip(keys, bytes_below(rows, keys))) | {1 << 128: total}
        ends = sorted(known)
        for k, (a, below_a, b, below_b) in list(open_.items()):
            goal = k * share
            inside = [p for p in ends if a <= p <= b]
            a = max((p for p in inside if known[p] <= goal), default=a)
            b = min((p for p in inside if known[p] > goal), default=b)
            below_a, below_b = known.get(a, below_a), known.get(b, below_b)
            near, off = min((a, goal - below_a), (b, below_b - goal), key=lambda x: x[1])
            one_text = b - a <= group and a % group == 0
            if off <= tolerance * share or b - a <= 1 or (one_text and below_b - below_a <= group_share * share):
                borders[k] = near
                del open_[k]
            else:
                open_[k] = (a, below_a, b, below_b)
    return [borders[k] for k in range(1, shards)]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards hold near-equal bytes.  Equal texts share a shard unless their group
    alone is a notable part of one; such a group is split between ids.  A
    missing text has no bytes, a missing id sorts first, and repeated rows take
    a slot each; slots follow no order of their own.  An empty table gives an empty result; columns named like the
    results are replaced.
    """
    text_hash, doc_id = _order()
    docs = documents.drop("shard", "slot")
    sizes = stored(docs.select(text_hash.alias("hash"), doc_id.alias("id"), _row_size().alias("size")), "shard-keys")
    hashes, ids = _split([min(b, (1 << 128) - 1) for b in find_borders(sizes, shards)])
    parts = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // (shards * PART_BYTES)

    def placed(rows: DataFrame, row_hash: Column, row_id: Column) -> DataFrame:
        shard = F.lit(0)
        for h, i in zip(hashes.tolist(), ids.tolist()):
            shard = shard + ((row_hash > h) | ((row_hash == h) & (row_id >= i))).cast("int")
        return rows.withColumns({"shard": shard, _PART: F.pmod(F.xxhash64(row_hash, row_id), F.lit(parts)).cast("int")})

    counts = placed(sizes, F.col("hash"), F.col("id")).groupBy("shard", _PART).agg(F.count("*").alias(_BEFORE))
    earlier = Window.partitionBy("shard").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    before = counts.withColumn(_BEFORE, F.coalesce(F.sum(_BEFORE).over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("shard", _PART).orderBy(text_hash, doc_id)) - 1
    numbered = placed(docs, text_hash, doc_id).withColumn("slot", inside)
    return numbered.join(before, ["shard", _PART]).select(
        *docs.columns, "shard", (F.col("slot") + F.col(_BEFORE)).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of the text that was exchanged."""
    placed = shard_documents(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", _row_size().alias("size"),
                         F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
