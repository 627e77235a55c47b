"""The whole monthly chain on storage: land replies, refresh the lake, read curated rows.

This is the scheduled pipeline end to end, run over every recorded run:
the accepted replies of the page log are landed as the raw layer of a fresh
lake below the work folder, every pending date is flattened, checked and
curated by :func:`praia.jobs.refresh.refresh`, and the curated layer is read
back with its exact neighborhood text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from praia import tables
from praia.functions.geo import Shoreline
from praia.jobs.layers import read_curated
from praia.jobs.raw import land_replies
from praia.jobs.refresh import refresh
from praia.session import scratch_path


def feed_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of a lake built from the page log by the landing, flatten and curate jobs."""
    lake = scratch_path(spark, "lake")
    land_replies(tables.read(spark, root, "feed_pages"), f"{lake}/raw")
    refresh(spark, lake, Shoreline(tables.read(spark, root, "shoreline_points")))
    return read_curated(spark, f"{lake}/curated")
