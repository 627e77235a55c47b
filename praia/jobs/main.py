"""Command line of the lake's jobs, for ``spark-submit --py-files praia.zip praia/jobs/main.py JOB ...``."""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from praia.functions.geo import Shoreline
from praia.jobs import layers
from praia.jobs.extract import extract_run
from praia.jobs.refresh import refresh
from praia.plans.raw_audit import include_fields
from praia.sources.paged import HttpFetch


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="praia", description="Jobs of the listings lake")
    jobs = top.add_subparsers(dest="job", required=True)

    def job(name: str, text: str, *paths: str, dated: bool = True) -> argparse.ArgumentParser:
        p = jobs.add_parser(name, help=text, description=text)
        for path in paths:
            p.add_argument(path)
        if dated:
            p.add_argument("--date", type=dt.date.fromisoformat, required=True, help="run date, YYYY-MM-DD")
        return p

    extract = job("extract", "fetch one run date from the listings API and land it", "url", "lake")
    extract.add_argument("--searches", type=json.loads, required=True, help='JSON: {"search id": {"parameter": "value"}}')
    extract.add_argument("--pause-seconds", type=float, default=4.0, help="wait between two pages of a search")
    extract.add_argument("--offset-cap", type=int, help="last offset to ask for")
    flatten = job("flatten", "flatten one date's raw objects into Parquet", "source", "dest")
    flatten.add_argument("--rejects", help="folder for lines that are not records")
    job("curate", "enrich one date's flattened rows", "source", "dest", "shoreline")
    job("refresh", "bring every pending date of a lake from raw to curated", "lake", "shoreline", dated=False)
    return top


def main(argv: list[str] | None = None) -> None:
    a = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"praia-{a.job}").getOrCreate()
    if a.job == "extract":
        fetch = HttpFetch(a.url, a.searches, include_fields())
        standing = extract_run(spark, fetch, list(a.searches), a.date, a.lake, a.offset_cap, a.pause_seconds)
        left = {r.search_id: r.resume_offset for r in standing.where("not complete").collect()}  # a row per search
        if left:
            raise SystemExit(f"run {a.date} is incomplete; run it again to resume at {left}")
    elif a.job == "flatten":
        layers.flatten_date(spark, a.source, a.dest, a.date, a.rejects)
    elif a.job == "curate":
        layers.curate_date(spark, a.source, a.dest, Shoreline(spark.read.parquet(a.shoreline)), a.date)
    else:
        refresh(spark, a.lake, Shoreline(spark.read.parquet(a.shoreline)))


if __name__ == "__main__":
    main()
