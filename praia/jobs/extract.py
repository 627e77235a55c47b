"""Extraction of one run date: fetch every search, keep the page log, land the records, report the standing.

Searches are fetched in parallel, each from its first offset to the empty
page that ends it; the offset of a page is given by the length of those
before it.  Every request goes to the page log, failed ones too.  A search
that fails all tries of an offset stops there while the others go on.  What
has been accepted so far is landed in any case, and running the job again
fetches only the pages that the log still lacks.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.jobs.raw import land_replies, read_landed
from praia.session import scratch_path
from praia.sources.feed import RUN_KEY, accepted_replies
from praia.sources.paged import PAGE_LOG_SCHEMA, Fetch, paged_source_with


def run_standings(log: DataFrame, offset_cap: int | None = None) -> DataFrame:
    """``search_id, run_date, resume_offset, gap_end, complete`` of every run in a page log.

    From offset 0 each accepted page leads to the next.  A run is complete if
    that ends at an accepted empty page, or beyond ``offset_cap``; otherwise it
    goes on at ``resume_offset``, up to the next accepted page at ``gap_end`` if
    there is one.  A run's pages are walked as one array of offsets and lengths.
    """
    pages = accepted_replies(log, offset_cap).groupBy(*RUN_KEY).agg(F.array_sort(F.collect_list(
        F.struct(F.col("request_offset").alias("offset"), F.size("listings").cast("bigint").alias("n")))).alias("pages"))
    walked = log.select(*RUN_KEY).distinct().join(pages, list(RUN_KEY), "left").withColumn("at", F.coalesce(F.aggregate(
        "pages", F.lit(0).cast("bigint"), lambda at, p: F.when(p["offset"] == at, at + p["n"]).otherwise(at)), F.lit(0)))
    at = F.col("at")
    ended = F.exists("pages", lambda p: (p["offset"] == at) & (p["n"] == 0))
    if offset_cap is not None:
        ended = ended | (at > offset_cap)
    complete = F.coalesce(ended, F.lit(False))
    later = F.array_min(F.transform(F.filter("pages", lambda p: p["offset"] > at), lambda p: p["offset"]))
    return walked.select(*RUN_KEY, F.when(~complete, at).alias("resume_offset"), F.when(~complete, later).alias("gap_end"),
                         complete.alias("complete"))


def standings_with_records(log: DataFrame, raw_root: str, offset_cap: int | None = None) -> DataFrame:
    """``search_id, run_date, records, resume_offset, complete``: each run's standing, and its records read back from the raw layer."""
    standing = run_standings(log, offset_cap).drop("gap_end")
    landed = read_landed(log.sparkSession, raw_root).groupBy(
        F.col("search").alias("search_id"), F.col("extracted_date").alias("run_date")).agg(F.count("*").alias("records"))
    return standing.join(landed, list(RUN_KEY), "left").select(
        *RUN_KEY, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "resume_offset", "complete")


def open_runs(log: DataFrame, searches: list[str], date: dt.date, offset_cap: int | None = None) -> list[list]:
    """What a run date still lacks: ``[search, date, first offset]``, and the offset to stop before if later pages are known."""
    found = {r.search_id: r for r in run_standings(log.where(F.col("run_date") == F.lit(date)), offset_cap).collect()}  # a row per search
    return [[s, str(date), found[s].resume_offset if s in found else 0,
             *([found[s].gap_end] if s in found and found[s].gap_end is not None else [])]
            for s in searches if s not in found or not found[s].complete]


def extract_run(spark: SparkSession, fetch: Fetch, searches: list[str], date: dt.date, lake_root: str,
                offset_cap: int | None = None, pause_seconds: float = 4.0, **options: object) -> DataFrame:
    """Fetch what a run date still lacks and land it; returns the standing of every search.

    The page log is kept at ``<lake_root>/page_log`` and the records go to
    ``<lake_root>/raw``.  ``pause_seconds`` lie between two pages of a search;
    further ``options`` are those of the paged source, such as ``max_tries`` (4)
    and ``backoff_seconds``, which doubles from try to try.  A search that
    stopped is not an error: its row tells where the next call resumes.
    """
    log_dest, raw = f"{lake_root.rstrip('/')}/page_log", f"{lake_root.rstrip('/')}/raw"
    spark.createDataFrame([], PAGE_LOG_SCHEMA).write.mode("append").parquet(log_dest)  # a first run has no log yet
    read_log = lambda: spark.read.schema(PAGE_LOG_SCHEMA).parquet(log_dest)
    spark.dataSource.register(paged_source_with(fetch))
    cap = {} if offset_cap is None else {"offset_cap": offset_cap}
    tried: set[tuple] = set()
    # A search with a gap goes on behind the pages that are known, unless its next page failed in this call.
    while left := [r for r in open_runs(read_log(), searches, date, offset_cap) if (r[0], r[2]) not in tried]:
        spark.read.format("paged_listings").options(
            **options, **cap, pause_seconds=pause_seconds, runs=json.dumps(left), ranges=1, on_failure="record",
        ).load().write.mode("append").parquet(log_dest)
        tried |= {(r[0], r[2]) for r in left}
    log = read_log().where(F.col("run_date") == F.lit(date))
    land_replies(log, raw, offset_cap)
    return standings_with_records(log, raw, offset_cap)


def run_date_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land every recorded run date from its page log, and report how far each search came."""
    log, raw = tables.read(spark, root, "feed_pages"), f"{scratch_path(spark, 'extract')}/raw"
    land_replies(log, raw)
    return standings_with_records(log, raw)
