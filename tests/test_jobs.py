"""Write jobs: layer folders, reruns, refresh, landing, rewrite and stored tables."""

import collections
import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landed import lines_df
from praia import tables
from praia.functions.geo import Shoreline
from praia.jobs import layers as lj
from praia.jobs import raw as rj
from praia.jobs import stores
from praia.jobs.refresh import pending_dates, refresh
from praia.plans import history, raw_audit
from praia.operators.states import listing_states as history_states
from praia.sources import raw_lines


def record(i, neighborhood, area="70"):
    # Made-up listing record for the tests.
    nb = json.dumps(neighborhood)
    return (f'{{"link":{{"href":"/imovel/{i}"}},"listing":{{"id":"{i}","description":"vista pro mar",'
            f'"address":{{"neighborhood":{nb},"city":"Vila do Mar","point":{{"lat":-27.6,"lon":-48.4}}}},'
            f'"pricingInfos":[{{"businessType":"SALE","price":"{100000 + i}"}}],"usableAreas":["{area}"],'
            f'"amenities":["ELEVATOR"]}}}}')


def write_raw(root, date, name, lines, comma=True):
    folder = os.path.join(root, "raw", f"extracted_date={date}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + (",\n" if comma else "\n"))


@pytest.fixture
def shore(spark):
    return Shoreline(spark.createDataFrame([(1, -27.6, -48.4), (2, -27.7, -48.5)], "landmark_id bigint, lat double, lon double"))


NEIGHBORHOODS = ["São João", "a/b", "007", "", None]


def test_month_chain_and_neighborhood_folders(spark, tmp_path, shore):
    root = str(tmp_path / "lake")
    lines = [record(i, nb) for i, nb in enumerate(NEIGHBORHOODS)] + ['{"listing":{"id":"cut']
    write_raw(root, "2024-01-01", "feed_a_1.json", lines)
    lj.run_month(spark, root, "2024-01-01", shore)
    processed = spark.read.parquet(lj.stage_path(root, "processed", "2024-01-01"))
    assert processed.count() == 5
    rejects = spark.read.parquet(lj.stage_path(root, "rejects", "2024-01-01")).collect()
    assert [r.line for r in rejects] == ['{"listing":{"id":"cut,']  # kept as landed
    cur = lj.read_curated(spark, lj.stage_path(root, "curated", "2024-01-01"))
    assert sorted(map(str, (r.neighborhood for r in cur.collect()))) == sorted(map(str, NEIGHBORHOODS))
    folders = sorted(os.listdir(lj.stage_path(root, "curated", "2024-01-01")))
    assert "neighborhood=__HIVE_DEFAULT_PARTITION__" in folders and "_SUCCESS" in folders
    assert len([f for f in folders if f.startswith("neighborhood=")]) == 4  # '' and null share one folder
    assert {r.elevator for r in cur.collect()} == {1} and {r.oceanView for r in cur.collect()} == {1}


def test_rerun_replaces_only_its_date(spark, tmp_path, shore):
    root = str(tmp_path / "lake")
    write_raw(root, "2024-01-01", "feed_a_1.json", [record(1, "A"), record(2, "B")])
    write_raw(root, "2024-02-01", "feed_a_1.json", [record(3, "C")], comma=False)
    for d in ("2024-01-01", "2024-02-01"):
        lj.run_month(spark, root, d, shore)
    write_raw(root, "2024-01-01", "feed_a_1.json", [record(1, "A")])
    lj.run_month(spark, root, "2024-01-01", shore)
    jan = lj.read_curated(spark, lj.stage_path(root, "curated", "2024-01-01")).collect()
    feb = lj.read_curated(spark, lj.stage_path(root, "curated", "2024-02-01")).collect()
    assert [r.neighborhood for r in jan] == ["A"] and [r.neighborhood for r in feb] == ["C"]
    again = spark.read.parquet(lj.stage_path(root, "processed", "2024-01-01")).collect()
    lj.run_month(spark, root, "2024-01-01", shore)
    rerun = spark.read.parquet(lj.stage_path(root, "processed", "2024-01-01")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rerun))


def test_refresh_processes_only_pending_dates(spark, tmp_path, shore):
    root = str(tmp_path / "lake")
    write_raw(root, "2024-01-01", "feed_a_1.json", [record(1, "A")])
    write_raw(root, "2024-02-01", "feed_a_1.json", [record(2, "B")])
    lj.run_month(spark, root, "2024-01-01", shore)
    before = os.path.getmtime(os.path.join(lj.stage_path(root, "curated", "2024-01-01"), "_SUCCESS"))
    assert pending_dates(spark, root) == [dt.date(2024, 2, 1)]
    assert refresh(spark, root, shore) == [dt.date(2024, 2, 1)]
    assert pending_dates(spark, root) == []
    assert os.path.getmtime(os.path.join(lj.stage_path(root, "curated", "2024-01-01"), "_SUCCESS")) == before


def test_refresh_runs_the_other_dates_when_one_fails(spark, tmp_path, shore, monkeypatch):
    root, run = str(tmp_path / "lake"), lj.run_month
    for month in range(1, 7):
        write_raw(root, f"2024-0{month}-01", "feed_a_1.json", [record(month, "A")])
    write_raw(root, "2024-07-01", "notes.txt", ["no object of a search"])
    write_raw(root, "2024-99-01", "feed_a_1.json", [record(9, "A")])

    def failing(spark, root, date, shore):
        if date.month == 2:
            raise RuntimeError("made up for the test")
        run(spark, root, date, shore)

    monkeypatch.setattr("praia.jobs.refresh.run_month", failing)
    with pytest.raises(RuntimeError, match="made up"):
        refresh(spark, root, shore)
    assert pending_dates(spark, root) == [dt.date(2024, 2, 1)]


def test_rewrite_jsonl_keeps_records_per_object(spark, tables_dir, tmp_path):
    dest = str(tmp_path / "jsonl")
    lines = tables.read(spark, tables_dir, "landed_lines")
    rj.rewrite_jsonl(lines, dest)
    rj.rewrite_jsonl(lines, dest)
    back = rj.read_rewritten(spark, dest).groupBy("object_key").count().collect()
    exp = {r.object_key: r["count"] for r in raw_lines.records(lines).groupBy("object_key").count().collect()}
    assert {r.object_key: r["count"] for r in back} == exp


def test_rewrite_replaces_whole_dates_and_tells_equal_file_names_apart(spark, tmp_path):
    # Made-up raw lines for the test.
    first, second, other = ("s3a://lake/a/feed_1.json", "2026-01-01", '{"id": 1},'), ("s3a://lake/b/feed_1.json", "2026-01-01", '{"id": 2}'), \
        ("s3a://lake/a/feed_1.json", "2026-02-01", '{"id": 3}')
    found = lambda: sorted((r.object_key, str(r.extracted_date), r.record) for r in rj.read_rewritten(spark, str(tmp_path)).collect())
    rj.rewrite_jsonl(lines_df(spark, [first, second, other]), str(tmp_path))
    assert found() == [(first[0], first[1], '{"id": 1}'), other, second]
    rj.rewrite_jsonl(lines_df(spark, [second]), str(tmp_path))
    assert found() == [other, second]


def test_current_state_store_is_idempotent_and_order_free(spark, tables_dir, tmp_path):
    recs = raw_lines.records(tables.read(spark, tables_dir, "landed_lines"))
    st = history.upsert_states(recs).cache()
    dates = sorted(r.extracted_date for r in st.select("extracted_date").distinct().collect())[:6]
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for d in dates + [dates[2]]:
        stores.merge_current(spark, a, st.where(F.col("extracted_date") == d))
    for d in reversed(dates):
        stores.merge_current(spark, b, st.where(F.col("extracted_date") == d))
    ra = collections.Counter(map(repr, stores.read_current(spark, a).collect()))
    rb = collections.Counter(map(repr, stores.read_current(spark, b).collect()))
    exp = collections.Counter(map(repr, history.current_state(st.where(F.col("extracted_date").isin(dates))).collect()))
    assert ra == rb == exp


def test_history_store_matches_query(spark, tables_dir, tmp_path):
    recs = raw_lines.records(tables.read(spark, tables_dir, "landed_lines"))
    st = history_states(recs, price=raw_lines.first_offer_price(F.col("doc"))).cache()
    dates = sorted(r.extracted_date for r in st.select("extracted_date").distinct().collect())
    store = str(tmp_path / "h")
    for d in dates + [dates[0]]:
        stores.merge_history_date(store, st.where(F.col("extracted_date") == d), d)
    got = collections.Counter(map(tuple, stores.read_history(spark, store).collect()))
    exp = collections.Counter(map(tuple, history.listing_history_scd2(spark, tables_dir).collect()))
    assert got == exp


def test_history_counts_dates_without_listing_ids(spark, tmp_path):
    store, days = str(tmp_path / "h"), [dt.date(2026, m, 1) for m in (1, 2, 3)]
    states = spark.createDataFrame([("a", days[0], Decimal(5)), ("a", days[2], Decimal(5))], "listing_id string, extracted_date date, price decimal(14,2)")
    for d in days:
        stores.merge_history_date(store, states.where(F.col("extracted_date") == d), d)
    assert stores.read_history(spark, store).count() == 2  # gone in February, back in March


def test_rerun_leaves_no_folder_of_a_search_without_records(spark, tmp_path):
    # Made-up API replies for the test.
    def replies(*found):
        rows = [(n, search, dt.date(2026, 7, day), dt.datetime(2026, 7, day), 0, 20, 1, status, json.dumps(
            {"search": {"result": {"listings": [{"listing": {"id": i}} for i in ids]}, "totalCount": 9}}))
            for n, (search, day, status, ids) in enumerate(found)]
        return spark.createDataFrame(rows, "page_id bigint, search_id string, run_date date, fetched_at timestamp_ntz, "
                                           "request_offset bigint, page_size int, attempt int, status_code int, body string")

    dest = str(tmp_path / "raw")
    landed = lambda: sorted((r.extracted_date.day, r.search, json.loads(r.record)["listing"]["id"])
                            for r in rj.read_landed(spark, dest).collect())
    rj.land_replies(replies(("s", 1, 200, ["a", "b"]), ("t", 1, 200, ["c"]), ("t", 2, 200, ["d"])), dest)
    assert landed() == [(1, "s", "a"), (1, "s", "b"), (1, "t", "c"), (2, "t", "d")]
    rj.land_replies(replies(("s", 1, 200, ["a"]), ("t", 1, 200, []), ("t", 2, 503, ["x"])), dest)
    assert landed() == [(1, "s", "a"), (2, "t", "d")]


def test_scope_filter_defaults(spark, odd_dir):
    rows = raw_audit.scope_filter(spark, odd_dir).collect()
    assert all(r.object_key for r in rows)
