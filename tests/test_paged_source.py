"""The executor-side paged source: paging, caps, retries and parallel ranges."""

import json

import pytest
from praia.sources.paged import paged_source_with


def make_fetch(total, fail_first=None, failures=0):
    """A made-up listings API serving ``total`` records; ``fail_first`` fails ``failures`` times with 503."""
    calls = {}

    def fetch(search_id, run_date, offset, size):
        if offset == fail_first:
            calls[offset] = calls.get(offset, 0) + 1
            if calls[offset] <= failures:
                return 503, None
        ids = list(range(offset, min(offset + size, total)))
        body = {"search": {"result": {"listings": [{"listing": {"id": str(i)}} for i in ids]}, "totalCount": total}}
        return 200, json.dumps(body)

    return fetch


def read(spark, fetch, **options):
    spark.dataSource.register(paged_source_with(fetch))
    r = spark.read.format("paged_listings").option("runs", json.dumps([["s", "2026-07-01"]])).option("backoff_seconds", "0")
    for k, v in options.items():
        r = r.option(k, str(v))
    return r.load()


def test_a_fourth_failure_fails_the_read(spark):
    with pytest.raises(Exception):
        read(spark, make_fetch(50, fail_first=20, failures=4)).collect()
