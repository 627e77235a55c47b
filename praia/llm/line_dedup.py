"""Removal of lines that many documents share, looked up in sharded minimal perfect hashes.

Distinct line keys are cut into shards by hash.  Each shard is one row: a
minimal perfect hash over its keys and, in the order that hash gives, compact
arrays with a second hash (the fingerprint that tells strangers apart), the
number of documents holding the line and the last of them.  Documents never
join lines: a block of documents sends each shard one packed array of the
keys it holds, gets the entries of repeated lines back in one packed array,
and rewrites its texts with them.  A line that a third of all documents hold
costs one entry a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, sized_partitions, stored, table, utf8

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_KEYS = 1 << 16  # keys that documents ask one shard for
BLOCK_BYTES = 4 << 20  # text of the documents that are rewritten together
BITS_A_KEY = 2

_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """What lines are compared by: ends stripped of ASCII white space, ASCII letters in lower case."""
    return line.strip(_SPACE).lower()


def _hashes(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Two independent hashes of an eligible line's key."""
    key = line_key(line)
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    both = xxhash.xxh3_128_intdigest(key)
    return both >> 64, both & (2**64 - 1)


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level's bit table puts each key: a 64-bit mix seeded by the level."""
    x = keys ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return ((x ^ (x >> np.uint64(33))) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct ``uint64`` keys, as one bit table a level.

    A level keeps the keys that no other key meets in its table; the rest go
    to the next.  A key's place is the number of set bits before its own.
    """
    levels = []
    while len(keys):
        size = max(8, BITS_A_KEY * len(keys))
        at = _slot(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def places(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key; -1, or a place of another key, for keys that were not built in."""
    found, open_, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _slot(keys[open_], level, len(bits))
        hit = bits[at]
        found[open_[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        before += int(bits.sum())
        open_ = open_[~hit]
    return found


def _shard_row(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    levels = build_hash(keys)
    order = np.argsort(places(levels, keys))
    packed = {c: rows[c].to_numpy(np.int64)[order].tobytes() for c in ("mark", "docs", "last")}
    return pd.DataFrame([{"shard": shard, "sizes": [len(b) for b in levels],
                          "bits": b"".join(np.packbits(b).tobytes() for b in levels), **packed}])


def line_index(keys: DataFrame, shards: int) -> DataFrame:
    """One row a shard from rows ``key, mark, doc_id`` (one for each document and distinct line)."""
    lines = keys.groupBy("key", "mark").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
    # Two lines with one 64-bit key are practically impossible; the larger count would be kept.
    lines = lines.groupBy("key").agg(F.max(F.struct("docs", "mark", "last")).alias("x")).select(
        "key", "x.*", F.pmod("key", F.lit(shards)).cast("int").alias("shard"))
    return lines.groupBy("shard").applyInPandas(
        lambda k, rows: _shard_row(int(k[0]), rows),
        "shard int, sizes array<int>, bits binary, mark binary, docs binary, last binary")


def _answer(asked: pd.DataFrame, index: pd.DataFrame, min_docs: int) -> pd.DataFrame:
    """Look each block's packed keys up in the shard's arrays; give back the entries of repeated lines."""
    row, levels, at = index.iloc[0], [], 0
    for n in row["sizes"]:
        size = -(-int(n) // 8)
        levels.append(np.unpackbits(np.frombuffer(row["bits"], np.uint8, size, at), count=int(n)).astype(bool))
        at += size
    mark, docs, last = (np.frombuffer(row[c], np.int64) for c in ("mark", "docs", "last"))
    found = []
    for keys in asked["asked"]:
        at = places(levels, np.asarray(keys, np.int64).view(np.uint64))
        at = at[docs[at] >= min_docs]
        found.append(np.stack([mark[at], last[at]]).tobytes())
    return pd.DataFrame({"block": asked["block"], "found": found})


def _kept(text: bytes, doc_id: int, last: dict[int, int], min_chars: int) -> tuple[int, int, bytes]:
    lines = text.split(b"\n")
    stay = []
    for line in lines:
        both = _hashes(line, min_chars)
        if both is None or last.get(both[1], doc_id) == doc_id:
            stay.append(line)
    return len(lines), len(lines) - len(stay), b"\n".join(stay)


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and ``kept``, the text of the lines that stay.

    A line of at least ``min_chars`` code points (ends stripped, ASCII letters
    in lower case) that ``min_docs`` or more documents hold is dropped from all
    but the one with the largest ``doc_id``.  A missing or empty text is one
    empty line and stays empty.  Every row counts as a document, repeated rows
    too; rows that share the largest id all keep the line, and a missing id
    counts as smaller than any other.  Other columns pass through, except that
    the results replace columns of their names.  An empty table gives an empty result.
    """
    lowest = -(2**63)
    docs = documents.drop("n_lines", "n_dropped", "kept")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest))
    blocks = sized_partitions(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 64, BLOCK_BYTES)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")

    def keys_of(batch: pa.RecordBatch) -> dict:
        first, second, rows = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            both = {h for h in (_hashes(line, min_chars) for line in text.split(b"\n")) if h}
            first.extend(h[0] for h in both)
            second.extend(h[1] for h in both)
            rows.extend([row] * len(both))
        return {"key": np.array(first, np.uint64).view(np.int64), "mark": np.array(second, np.uint64).view(np.int64),
                "doc_id": batch.column("doc_id").to_numpy()[rows], "block": batch.column("block").to_numpy()[rows]}

    keys = stored(arrow_map(docs.select(order.alias("doc_id"), block.alias("block"), utf8()), keys_of,
                            "key long, mark long, doc_id long, block int"), "line-keys")
    shards = max(1, -(-keys.count() // SHARD_KEYS))
    asked = keys.groupBy("block", F.pmod("key", F.lit(shards)).cast("int").alias("shard")).agg(
        F.collect_set("key").alias("asked"))
    answers = asked.groupBy("shard").cogroup(line_index(keys, shards).groupBy("shard")).applyInPandas(
        lambda packed, index: _answer(packed, index, min_docs), "block int, found binary")

    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long"),
                               "kept": F.lit("")}).schema

    def rewrite(texts: pa.Table, found: pa.Table) -> pa.Table:
        last: dict[int, int] = {}
        for packed in found.column("found").to_pylist():
            marks, ids = np.frombuffer(packed, np.int64).reshape(2, -1)
            last.update(zip(marks.view(np.uint64).tolist(), ids.tolist()))
        rows = [_kept(t or b"", d, last, min_chars)
                for t, d in zip(texts.column("text").cast(pa.binary()).to_pylist(), texts.column("_order").to_pylist())]
        out = texts.drop_columns(["_order", "_block"])
        for at, name in enumerate(("n_lines", "n_dropped")):
            out = out.append_column(name, pa.array([r[at] for r in rows], pa.int64()))
        return out.append_column("kept", pa.array([r[2].decode("utf-8", "replace") for r in rows], pa.string()))

    return docs.withColumns({"_order": order, "_block": block}).groupBy("_block").cogroup(
        answers.groupBy("block")).applyInArrow(rewrite, schema)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with the SHA-256 of what stays."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
