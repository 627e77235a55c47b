"""Extraction of a run date: resuming, landing, HTTP requests and the command line."""

import datetime as dt
import io
import json
import os
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from praia.jobs import main
from praia.jobs.extract import extract_run, run_date_extract
from praia.jobs.raw import read_landed
from praia.sources import paged

DATE = dt.date(2026, 7, 1)


def api(broken_from=None):
    """A made-up listings API: search ``a`` has 50 records in short pages, ``b`` has 30; ``a`` may fail from an offset on."""

    def fetch(search_id, run_date, offset, size):
        if search_id == "a" and broken_from is not None and offset >= broken_from:
            return 503, None
        total, size = (50, min(size, 15)) if search_id == "a" else (30, size)
        ids = [{"listing": {"id": f"{search_id}{i}"}} for i in range(offset, min(offset + size, total))]
        return 200, json.dumps({"search": {"result": {"listings": ids}, "totalCount": total}})

    return fetch


def rows(standing):
    return sorted(tuple(r) for r in standing.collect())


def landed(spark, lake):
    return sorted(json.loads(r.record)["listing"]["id"] for r in read_landed(spark, f"{lake}/raw").collect())


def extract(spark, fetch, searches, lake, **options):
    return rows(extract_run(spark, fetch, searches, DATE, str(lake), pause_seconds=0, backoff_seconds=0, **options))


@pytest.mark.parametrize("stop", [0, 30])
def test_a_stopped_run_lands_what_it_has_and_resumes(spark, tmp_path, stop):
    assert extract(spark, api(broken_from=stop), ["a", "b"], tmp_path) == [("a", DATE, stop, stop, False), ("b", DATE, 30, None, True)]
    assert landed(spark, tmp_path) == sorted([f"a{i}" for i in range(stop)] + [f"b{i}" for i in range(30)])
    assert extract(spark, api(), ["a", "b"], tmp_path) == [("a", DATE, 50, None, True), ("b", DATE, 30, None, True)]
    assert landed(spark, tmp_path) == sorted([f"a{i}" for i in range(50)] + [f"b{i}" for i in range(30)])
    accepted = spark.read.parquet(str(tmp_path / "page_log")).where("status_code = 200")
    assert accepted.groupBy("search_id", "request_offset").count().where("count > 1").isEmpty()  # nothing fetched twice


def test_a_gap_is_filled_without_fetching_later_pages_again(spark, tmp_path):
    # A made-up log that lacks the page at offset 15.
    whole = [(n, "a", DATE, dt.datetime(2026, 7, 1), offset, 20, 1, *api()("a", DATE, offset, 20))
             for n, offset in enumerate((0, 30, 45, 50))]
    spark.createDataFrame(whole, paged.PAGE_LOG_SCHEMA).write.parquet(str(tmp_path / "page_log"))
    assert extract(spark, api(broken_from=0), ["a"], tmp_path) == [("a", DATE, 35, 15, False)]
    assert extract(spark, api(), ["a"], tmp_path) == [("a", DATE, 50, None, True)]
    assert spark.read.parquet(str(tmp_path / "page_log")).where("status_code = 200").count() == 5


def test_offset_cap_completes_a_run(spark, tmp_path):
    assert extract(spark, api(), ["b"], tmp_path, offset_cap=10) == [("b", DATE, 20, None, True)]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_recorded_runs_report_their_standing(spark, size):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    best, runs = {}, set()
    for r in pq.read_table(os.path.join(tables_dir, "feed_pages.parquet")).to_pylist():
        key = (r["search_id"], r["run_date"])
        runs.add(key)
        n = paged.listings_in(r["body"]) if r["status_code"] == 200 else None
        if n is not None:
            mine = (r["fetched_at"], r["page_id"], n)
            best[*key, r["request_offset"]] = min(best.get((*key, r["request_offset"]), mine), mine)
    want = []
    for key in runs:
        pages = {k[2]: v[2] for k, v in best.items() if k[:2] == key}
        at = 0
        while pages.get(at):
            at += pages[at]
        want.append((*key, sum(pages.values()), None if at in pages else at, at in pages))
    assert rows(run_date_extract(spark, tables_dir)) == sorted(want)


def test_http_fetch_passes_search_parameters(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append(request.full_url)
        if "from=20" in request.full_url:
            raise HTTPError(request.full_url, 429, "slow down", {}, None)
        reply = io.BytesIO(b"{}")
        reply.status = 200
        return reply

    monkeypatch.setattr(paged, "urlopen", answer)
    fetch = paged.HttpFetch("https://api.example.org/listings", {"a": {"city": "X Y"}}, "id")
    assert fetch("a", DATE, 0, 20) == (200, "{}")
    assert fetch("a", DATE, 20, 20) == (429, None)
    assert asked[0] == "https://api.example.org/listings?city=X+Y&includeFields=id&from=0&size=20"


def test_command_line_flattens_and_curates(spark, tmp_path):
    raw, flat, curated, shore = (str(tmp_path / n) for n in ("raw", "flat", "curated", "shore"))
    # A made-up record for the test.
    record = {"listing": {"id": "1", "usableAreas": ["50"], "amenities": ["ELEVATOR"]}}
    spark.createDataFrame([(json.dumps(record),)], "value string").write.text(raw)
    spark.createDataFrame([(1, -27.6, -48.4)], "landmark_id bigint, lat double, lon double").write.parquet(shore)
    main.main(["flatten", raw, flat, "--date", "2026-07-01"])
    main.main(["curate", flat, curated, shore, "--date", "2026-07-01"])
    assert [r.elevator for r in spark.read.parquet(curated).select(F.col("elevator")).collect()] == [1]
