"""Histogram-sort borders and shards against sorting in plain Python."""

import random
import zlib

import pytest

from praia.llm import sharding as sd


def check(rows, got, shards, tolerance):
    assert len(got) == len(rows)
    sizes = [0] * shards
    for r in got:
        sizes[r.shard] += len((r.text or "").encode()) + 1
    largest = max(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes) - min(sizes) <= 2 * tolerance * sum(sizes) / shards + 2 * largest
    for k in range(shards):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))


@pytest.mark.parametrize("part_bytes", [500, sd.PART_BYTES])
def test_near_equal_bytes_with_a_hot_text(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(sd, "PART_BYTES", part_bytes)
    rng = random.Random(1)
    rows = [(i, "é" * rng.randrange(1, 60) + str(i)) for i in range(1500)] + [(5000 + i, "one hot text " * 3) for i in range(900)]
    rows += [(None, None), (None, ""), (7, "twice"), (7, "twice")]
    got = sd.shard_documents(spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, slot int"), 8).collect()
    check(rows, got, 8, 0.05)


def test_small_groups_of_equal_texts_stay_together(spark):
    rng = random.Random(2)
    rows = [(i, "text %d " % rng.randrange(700)) for i in range(3000)]
    got = sd.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    check(rows, got, 6, 0.06)
    places = {}
    for r in got:
        places.setdefault(r.text, set()).add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_few_rows_and_an_empty_table(spark):
    assert sd.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = sd.shard_documents(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), 16).collect()
    assert len(got) == 2 and all(0 <= r.shard < 16 for r in got)


def test_registered_query_returns_every_document(spark, tmp_path):
    rows = [(i, "é" * (i % 7) or None) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in sd.document_shards(spark, str(tmp_path)).collect()}
    for i, text in rows:
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
