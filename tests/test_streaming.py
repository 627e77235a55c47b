"""Streaming jobs: restarts neither lose nor repeat rows; late replies displace earlier ones."""

import collections
import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from praia import tables
from praia.operators.flatten import flatten_records
from praia.plans import history
from praia.sources import raw_lines
from praia.streaming import jobs as sj


def test_flatten_stream_restart(spark, tables_dir, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    t = pq.read_table(f"{tables_dir}/landed_lines.parquet")
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), src / "part-0.parquet")
    schema = spark.read.parquet(str(src)).schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        lines = spark.readStream.schema(schema).parquet(str(src))
        for q in sj.run_flatten(lines, f"{out}/p", f"{out}/r", ck):
            sj.drain(q)

    run()
    first = spark.read.parquet(f"{out}/p").count()
    pq.write_table(t.slice(half), src / "part-1.parquet")
    run()
    run()  # nothing new: a restart repeats nothing
    got = collections.Counter(map(repr, sj.read_processed(spark, f"{out}/p").collect()))
    exp = collections.Counter(map(repr, flatten_records(raw_lines.records(tables.read(spark, tables_dir, "landed_lines"))).collect()))
    assert first < sum(exp.values())
    assert got == exp


def page(page_id, fetched, offset, ids):
    # Made-up API reply rows for the test.
    body = json.dumps({"search": {"result": {"listings": [{"listing": {"id": i}} for i in ids]}, "totalCount": 9}})
    return {"page_id": page_id, "search_id": "s", "run_date": dt.date(2026, 7, 1), "fetched_at": fetched,
            "request_offset": offset, "page_size": 20, "attempt": 1, "status_code": 200, "body": body}


PAGE_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("search_id", pa.string()), ("run_date", pa.date32()), ("fetched_at", pa.timestamp("us")),
    ("request_offset", pa.int64()), ("page_size", pa.int32()), ("attempt", pa.int32()), ("status_code", pa.int32()),
    ("body", pa.string()),
])


def test_page_ingest_late_earlier_reply_displaces(spark, tmp_path):
    src = tmp_path / "pages"
    src.mkdir()
    t0 = dt.datetime(2026, 7, 1, 0, 0, 0)
    late_copy = page(2, t0 + dt.timedelta(days=2), 0, ["b", "c"])
    others = [page(3, t0, 20, ["d"]), page(4, t0, 40, ["e"])]
    pq.write_table(pa.Table.from_pylist([late_copy, *others], schema=PAGE_SCHEMA), src / "a.parquet")
    schema = "page_id bigint, search_id string, run_date date, fetched_at timestamp_ntz, request_offset bigint, page_size int, attempt int, status_code int, body string"
    raw, ck = str(tmp_path / "raw"), str(tmp_path / "ck")

    def run():
        sj.drain(sj.run_page_ingest(spark.readStream.schema(schema).parquet(str(src)), raw, ck))

    run()
    assert sorted(r.listing_id for r in sj.read_ingested(spark, raw).collect()) == ["b", "c", "d", "e"]
    objects = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "raw").rglob("part-*")}
    before = objects()
    earlier, later, emptied = page(1, t0, 0, ["a"]), page(5, t0 + dt.timedelta(days=3), 20, ["x"]), page(0, t0, 40, [])
    pq.write_table(pa.Table.from_pylist([earlier, later, emptied], schema=PAGE_SCHEMA), src / "b.parquet")
    run()
    assert sorted(r.listing_id for r in sj.read_ingested(spark, raw).collect()) == ["a", "d"]
    assert ["request_offset=20" in str(p) for p, _ in before.items() & objects().items()] == [True]  # only this one is untouched
    landed = spark.read.text(raw).select(F.get_json_object("value", "$.listing.id").alias("i")).collect()
    assert sorted(r.i for r in landed if r.i) == ["a", "d"]


def test_listing_changes_count_dates_without_listing_ids(spark, tmp_path):
    # Made-up raw lines for the test.
    def line(month, listing, price=5):
        record = {"listing": {"id": listing, "pricingInfos": [{"price": price}]}}
        return {"object_key": "feed_s_0.json", "extracted_date": dt.date(2026, month, 1), "line": json.dumps(record)}

    src, root = tmp_path / "lines", tmp_path / "tables"
    src.mkdir(), root.mkdir()
    batches = [[line(1, "a"), line(3, "a"), line(4, "a", 6)], [line(2, None)], [line(1, "b"), line(4, "b")]]
    schema = pa.schema([("object_key", pa.string()), ("extracted_date", pa.date32()), ("line", pa.string())])
    out, ck, seen = str(tmp_path / "out"), str(tmp_path / "ck"), []
    for n, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), src / f"{n}.parquet")
        lines = spark.readStream.schema("object_key string, extracted_date date, line string").parquet(str(src))
        sj.drain(sj.run_listing_changes(lines, f"{out}/states", f"{out}/changes", ck))
        seen += rows
        pq.write_table(pa.Table.from_pylist(seen, schema=schema), root / "landed_lines.parquet")
        got = collections.Counter(map(repr, sj.read_changes(spark, f"{out}/changes").collect()))
        assert got and got == collections.Counter(map(repr, history.snapshot_diff(spark, str(root)).collect()))
