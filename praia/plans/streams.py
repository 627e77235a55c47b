"""The streaming jobs run over the stored tables, returning what their sinks hold.

Each query streams one table from the start into fresh folders below the
session's work folder, processes everything available, stops, and reads
the sink back, so the result is what a continuously running job would have
written once it caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from praia import tables
from praia.functions.geo import Shoreline
from praia.session import scratch_path
from praia.streaming import jobs as sj


def stream_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines flattened continuously into processed rows."""
    out = scratch_path(spark, "stream-flatten")
    lines = sj.stream_table(spark, root, "landed_lines")
    for q in sj.run_flatten(lines, f"{out}/processed", f"{out}/rejects", f"{out}/checkpoint"):
        sj.drain(q)
    return sj.read_processed(spark, f"{out}/processed")


def stream_curate(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows enriched continuously into curated rows."""
    out = scratch_path(spark, "stream-curate")
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    rows = sj.stream_table(spark, root, "flat_listing_rows")
    sj.drain(sj.run_curate(rows, shore, f"{out}/curated", f"{out}/checkpoint"))
    return sj.read_stream_curated(spark, f"{out}/curated")


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request health per search, kept current from the page stream."""
    out = scratch_path(spark, "stream-health")
    pages = sj.stream_table(spark, root, "feed_pages")
    sj.drain(sj.run_fetch_health(pages, f"{out}/health", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/health")


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw records landed continuously from the page stream, one accepted reply per offset."""
    out = scratch_path(spark, "stream-ingest")
    pages = sj.stream_table(spark, root, "feed_pages")
    sj.drain(sj.run_page_ingest(pages, f"{out}/raw", f"{out}/checkpoint"))
    return sj.read_ingested(spark, f"{out}/raw")


def stream_listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, removed and repriced listings, revised as raw lines stream in."""
    out = scratch_path(spark, "stream-changes")
    lines = sj.stream_table(spark, root, "landed_lines")
    sj.drain(sj.run_listing_changes(lines, f"{out}/states", f"{out}/changes", f"{out}/checkpoint"))
    return sj.read_changes(spark, f"{out}/changes")
