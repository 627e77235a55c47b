"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Every register draws one
exponential variable per shingle, keeps the smallest and stores it as a step
on an exponentially spaced scale, cut off at both ends.  Registers of a union
are the larger ones of both sets, so sketches merge; and the more two sets
share, the more of their registers agree.

1. Register values are cut into bands.  Sets that agree in a band meet, and a
   likelihood over equal, larger and smaller registers tells whether they may
   be as similar as asked.  Such pairs form groups of likely copies.
2. Inside a group the full sets are compared, skipping pairs already joined.
   A large group is cut into blocks that share some members; sets that are not
   yet part of the group's largest cluster then visit every block.

No group is ever gathered in one task.  Links are confirmed exactly; a pair at
the very limit of similarity is overlooked about once in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, star_edges, stored, table, utf8
from praia.llm.words import shingle_sets
from praia.operators.components import connected_components

SHINGLE_WORDS = 3
PERCENT = 85  # share of a union's shingles that linked sets have in common
BAND, BANDS = 6, 32  # two sets 85 % alike agree in no band once in four million times
BASE, RATE, TOP = 1.1, 20.0, 255  # registers hold 1 - log(variable) in steps of BASE, from 0 to TOP
SLACK = 0.11  # pairs whose likeliest similarity falls short by more are not compared in full (four deviations)
BUCKET = 1024  # sets of a band compared by their registers; larger bands join one group as a whole
BLOCK, BLOCK_SHINGLES = 2048, 4_000_000  # sets, and their shingles, compared in one task
SHARED = 64  # members that all blocks of a large group have in common, about

_FACTORS = np.random.default_rng(3).integers(0, 2**63, BAND * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for every set of hashes; an empty set has zeros."""
    out = np.zeros((len(sets), len(_FACTORS)), np.uint8)
    full = np.flatnonzero([len(s) > 0 for s in sets])
    if not len(full):
        return out
    flat = np.concatenate([sets[i] for i in full])
    starts = np.cumsum([0] + [len(sets[i]) for i in full])[:-1]
    least = np.stack([np.minimum.reduceat(flat * f, starts) for f in _FACTORS], axis=1)
    variable = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    out[full] = np.clip(np.floor(1 - np.log(np.maximum(variable, 1e-300)) / np.log(BASE)), 0, TOP)
    return out


def may_reach(similarity: float, larger: np.ndarray, smaller: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of pairs of sets is at least ``similarity``.

    ``larger`` and ``smaller`` count the first set's registers above and below
    the second's; ``size`` and ``other`` are the sets' known sizes.  The joint
    likelihood has one peak, so it is enough to see whether it still rises.
    """
    u = size / (size + other)
    v = 1 - u
    step, log = (BASE - 1) / BASE, np.log(BASE)
    above, below = np.maximum(u - v * similarity, 1e-12), np.maximum(v - u * similarity, 1e-12)
    p, q = -np.log1p(-step * above) / log, -np.log1p(-step * below) / log
    dp, dq = step / (1 - step * above) / log, step / (1 - step * below) / log
    equal = len(_FACTORS) - larger - smaller
    return equal * (v * dp + u * dq) / (1 - p - q) >= larger * v * dp / p + smaller * u * dq / q


def _alike(marks: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` can share ``percent`` of their union, by size and registers."""
    small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    ok = 100 * small >= percent * large
    a, b = np.broadcast_to(a, ok.shape)[ok], np.broadcast_to(b, ok.shape)[ok]
    x, y = marks[a], marks[b]
    ok[ok] = may_reach(percent / 100 - SLACK, (x > y).sum(1), (x < y).sum(1), sizes[a].astype(float), sizes[b].astype(float))
    return ok


def _likely_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Star edges between likely copies, from rows ``key, node, n, marks`` sorted by key."""
    held = None

    def edges(rows: pa.Table) -> pa.RecordBatch:
        key, node, sizes = (rows.column(c).to_numpy() for c in ("key", "node", "n"))
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), np.uint8).reshape(len(key), -1)
        at, step, found = np.arange(len(key)), 0, [(node[:0], node[:0])]
        while len(at):
            step += 1
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            near = at[_alike(marks, sizes, at, at + step, percent)]
            found.append((node[near], node[near + step]))
        src, dst = star_edges(*(np.concatenate(side) for side in zip(*found)))
        return pa.record_batch({"src": src, "dst": dst})

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held) >= 8 * BUCKET:
            key = held.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on
            if cut:
                yield edges(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and len(held):
        yield edges(held)


def verified_links(sets: list[np.ndarray], marks: np.ndarray, label: np.ndarray, asks: np.ndarray,
                   percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of sets that share ``percent`` of their union and join different labels.

    Every set that ``asks`` is compared with all others it is not yet joined
    with; the likeliest partner of each label comes first.
    """
    sizes, label, found = np.array([len(s) for s in sets]), label.copy(), []
    for i in np.flatnonzero(asks):
        left = np.flatnonzero((label != label[i]) & (~asks | (np.arange(len(sets)) > i)))
        if len(left):
            left = left[_alike(marks, sizes, left, i, percent)]
        if len(left):
            left = left[np.argsort(-(marks[left] == marks[i]).sum(1), kind="stable")]
        while len(left):
            first = np.unique(label[left], return_index=True)[1]
            tried = left[first]
            at = np.searchsorted(sets[i], flat := np.concatenate([sets[j] for j in tried]))
            hit = sets[i][np.minimum(at, sizes[i] - 1)] == flat
            common = np.add.reduceat(hit, np.cumsum([0, *sizes[tried][:-1]]), dtype=np.int64)
            for j in tried[100 * common >= percent * (sizes[i] + sizes[tried] - common)]:
                found.append((int(i), int(j)))
                label[label == label[j]] = label[i]
            left = np.delete(left, first)
            left = left[label[left] != label[i]]
    return found


def _compare_blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside every block, from rows ``part, node, marks, label, asks, text`` sorted by part."""
    def links(rows: list[dict]) -> list[tuple[int, int]]:
        rows = list({r["node"]: r for r in sorted(rows, key=lambda r: r["asks"])}.values())
        marks = np.frombuffer(b"".join(r["marks"] for r in rows), np.uint8).reshape(len(rows), -1)
        label = np.unique([r["label"] for r in rows], return_inverse=True)[1]
        pairs = verified_links(shingle_sets([r["text"] for r in rows], words), marks, label,
                               np.array([r["asks"] for r in rows]), percent)
        return [(rows[i]["node"], rows[j]["node"]) for i, j in pairs]

    def result(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    held: list[dict] = []
    for batch in batches:
        found = []
        for at in range(0, batch.num_rows, 256):
            for row in batch.slice(at, 256).to_pylist():
                if held and row["part"] != held[0]["part"]:
                    found += links(held)
                    held = []
                held.append(row)
        yield result(found)
    if held:
        yield result(links(held))


def _links_in_blocks(rows: DataFrame, words: int, percent: int) -> DataFrame:
    together = rows.repartition("part").sortWithinPartitions("part").select("part", "node", "marks", "label", "asks", "text")
    return together.mapInArrow(partial(_compare_blocks, words=words, percent=percent), "src long, dst long")


def _likely_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component``: groups that hold every pair of sets which agree in a band and may be alike."""
    bands = sets.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.substring(
        F.col("marks"), b * BAND + 1, F.lit(BAND)))).alias("band", "part")).select("node", F.xxhash64("band", "part").alias("key"))
    met = bands.groupBy("key").agg(F.count("*").alias("many"), F.min("node").alias("hub")).where("many > 1")
    shared = stored(bands.join(met, "key"), "bands")
    small = shared.where(F.col("many") <= BUCKET).join(sets.select("node", "n", "marks"), "node")
    likely = small.repartition("key").sortWithinPartitions("key").select("key", "node", "n", "marks").mapInArrow(
        partial(_likely_pairs, percent=percent), "src long, dst long")
    crowded = shared.where((F.col("many") > BUCKET) & (F.col("node") != F.col("hub")))
    return connected_components(likely.unionByName(crowded.select(F.col("node").alias("src"), F.col("hub").alias("dst"))))


def _clusters(sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` of all sets that are linked with another."""
    groups = _likely_groups(sets, percent).withColumnRenamed("component", "group")
    members = groups.join(sets, "node")
    parts = members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    picked = members.join(parts, "group").select("node", "group", "blocks", "marks", "doc_id", "tag")
    texts = stored(docs.join(picked, ["doc_id", "tag"]).drop("doc_id", "tag"), "likely-copies")

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    common = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * (BLOCK // SHARED)) == 0
    part = F.xxhash64("group", "block").alias("part")
    in_blocks = texts.withColumn("block", F.explode(F.when((F.col("blocks") > 1) & common, everywhere).otherwise(F.array(own))))
    links = stored(_links_in_blocks(in_blocks.select(
        part, "node", "marks", F.col("node").alias("label"), F.lit(True).alias("asks"), "text"), words, percent), "links")

    # Large groups: whoever is outside the largest cluster meets the members of every block.
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return connected_components(links)
    label = F.coalesce("component", "node").alias("label")
    large = large.join(connected_components(links), "node", "left").select(*large.columns, label)
    main = large.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    large = large.join(main, "group").withColumn("asks", F.col("label") != F.col("main"))
    home = large.withColumn("block", own).withColumn("asks", F.lit(False))
    visits = large.where("asks").withColumn("block", F.explode(everywhere))
    late = _links_in_blocks(home.unionByName(visits).select(part, "node", "marks", "label", "asks", "text"), words, percent)
    return connected_components(links.unionByName(late))


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    Documents are linked if their sets of distinct ``words``-word shingles (ASCII
    letters in lower case) have at least ``percent`` % of their union in common;
    a text of fewer words is one shingle.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document's own included.  Missing,
    empty and blank texts have no shingles and are linked with nothing.  A row
    without id takes part and gets the smallest id of its group (null if there
    is none); repeated rows come back repeated; very long texts count whole;
    an empty table gives an empty result.  Equal sets are told by a 64-bit digest.
    ``percent`` can be lowered to about 80 before bands begin to miss pairs.
    """
    tag = F.xxhash64("text")
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), tag.alias("tag"), utf8())

    def sketch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text").to_pylist(), words)
        digests = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
        return {"doc_id": batch.column("doc_id"), "tag": batch.column("tag"), "n": [len(s) for s in sets],
                "node": np.array(digests, np.uint64).view(np.int64), "marks": [m.tobytes() for m in registers(sets)]}

    marked = stored(arrow_map(docs, sketch, "doc_id long, tag long, n long, node long, marks binary", slice_rows=256), "sketches")
    sets = marked.where("n > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "tag", "n", "marks")).alias("s"),
        F.min(F.when(F.col("doc_id") > -(2**63), F.col("doc_id"))).alias("first_id")).select("node", "s.*", "first_id")
    sets = stored(sets, "distinct-sets")
    clusters = stored(sets.select("node", "first_id").join(_clusters(sets, docs, words, percent), "node"), "clusters")
    named = clusters.join(clusters.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    firsts = sets.select("node", "first_id").join(named.select("node", "component_id"), "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id"))
    own = F.when(F.col("doc_id") > -(2**63), F.col("doc_id"))
    linked = marked.where("n > 0").join(firsts, "node").select(own.alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(marked.where("n = 0").select(
        own.alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document; the one with the group's smallest id is kept."""
    groups = near_copies(table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
