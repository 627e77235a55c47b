"""SimHash near-duplicate groups found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit in one of their two 32-bit halves.  Each distinct fingerprint is
therefore indexed under every half with one bit blanked out (64 variants);
fingerprints that are near share a variant, so an equality shuffle brings
them together, and their full distance is verified there.  A variant shared
by very many fingerprints is split the same way over its other half, which
bounds what one task compares without leaving out a pair.  Links leave a task
as stars, not as pairs, and connected components give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, star_edges, stored, table, utf8
from praia.operators.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET = 4096  # fingerprints compared directly under one variant; larger buckets are split further


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: a bit is set if over half of its shingles' hashes set it.

    Words are runs between ASCII white space, ASCII letters in lower case; a
    text of fewer words is one shingle, and a text without words gives zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - words + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends[words - 1:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        ones += np.unpackbits(hashes[at: at + (1 << 15)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprint(documents: DataFrame, words: int = SHINGLE_WORDS, also: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row, and the long columns named in ``also``."""
    def rows(batch: pa.RecordBatch) -> dict:
        prints = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": prints.view(np.int64)} | {c: batch.column(c) for c in also}

    return arrow_map(documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(), *also), rows,
                     ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *also)))


def _near(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Star edges between fingerprints under equal keys (sorted) at most ``max_bits`` apart."""
    found_a, found_b = [prints[:0]], [prints[:0]]
    at, step = np.arange(len(keys)), 0
    while True:
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return star_edges(np.concatenate(found_a), np.concatenate(found_b))
        a, b = prints[at], prints[at + step]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        found_a.append(a[near])
        found_b.append(b[near])


def _links(variants: DataFrame, max_bits: int, bucket: int | None) -> DataFrame:
    """``src, dst, crowded`` from rows ``key, fingerprint`` brought together by key.

    A key with more than ``bucket`` fingerprints is not compared here: its rows
    come back as ``src`` with the key in ``crowded``.
    """
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("crowded", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, full = np.empty(0, np.int64), np.empty(0, np.int64), None

        def flush(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
            _, first, many = np.unique(k, return_index=True, return_counts=True)
            large = np.repeat((many > bucket) if bucket else np.zeros(len(many), bool), many)
            if full is not None:
                large |= k == full
            shared = np.repeat(many > 1, many) & ~large
            src, dst = _near(k[shared], p[shared], max_bits)
            n = int(large.sum())
            return pa.record_batch([
                pa.array(np.concatenate([src, p[large]])),
                pa.array(np.concatenate([dst, p[large]])),
                pa.array(np.concatenate([np.zeros(len(src), np.int64), k[large]]),
                         mask=np.arange(len(src) + n) < len(src))], schema=schema)

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(keys) < 1 << 17:
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut == 0 and bucket and len(keys) > bucket:
                cut, after = len(keys), keys[-1]  # a crowded key passes through in pieces
                full = after
            if cut:
                yield flush(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield flush(keys, prints)

    together = variants.repartition("key").sortWithinPartitions("key")
    return together.select("key", "fingerprint").mapInArrow(run, "src long, dst long, crowded long")


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """``src, dst``: links that connect exactly the fingerprints joined by steps of ``max_bits`` or fewer.

    ``prints`` holds distinct values in ``fingerprint``.  At most three bits are
    supported, as two halves then leave at most one differing bit in one half.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one blanked bit cover distances up to 3")
    half = F.when(F.col("bit") < 32, F.shiftrightunsigned("fingerprint", 32)).otherwise(
        F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))
    blank = F.expr("~shiftleft(1L, bit % 32)")
    first = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        F.shiftleft(F.col("bit").cast("long"), 32).bitwiseOR(half.bitwiseAND(blank)).alias("key"), "fingerprint")
    links = stored(_links(first, max_bits, bucket), "near-fingerprints")
    # Under a crowded key the other half differs by at most three bits: cut that half in two again.
    crowded = links.where("crowded is not null").select(
        F.col("src").alias("fingerprint"), "crowded", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit"))
    other = F.when(F.shiftright("crowded", 32) < 32, F.col("fingerprint")).otherwise(
        F.shiftrightunsigned("fingerprint", 32))
    quarter = F.when(F.col("bit") < 16, F.expr("other & 65535L")).otherwise(F.expr("shiftrightunsigned(other, 16) & 65535L"))
    second = crowded.withColumn("other", other).select(
        F.xxhash64("crowded", "bit", quarter.bitwiseAND(F.expr("~shiftleft(1L, bit % 16)"))).alias("key"), "fingerprint")
    return links.where("crowded is null").select("src", "dst").unionByName(
        _links(second, max_bits, None).select("src", "dst"))


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own included.  Missing and empty texts have fingerprint zero
    and are linked like others; a row without id takes part and gets the
    smallest id of its group (null if there is none).  Repeated rows come back
    repeated; an empty table gives an empty result.
    """
    marked = stored(with_fingerprint(documents, words), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(firsts.select("fingerprint"), max_bits))
    named = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, key: str) -> DataFrame:
    """``key`` of one row for every near-duplicate group: the smallest id, then the smallest key; missing ids come last.

    ``documents`` holds ``doc_id, text`` and a long column named by ``key``.
    """
    marked = stored(with_fingerprint(documents, also=(key,)), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key)).alias("first"))
    groups = connected_components(near_fingerprints(firsts.select("fingerprint")))
    named = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return named.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select(f"first.{key}")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
