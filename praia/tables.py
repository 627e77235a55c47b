"""Reading the lake's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_pages", "landed_lines", "flat_listing_rows", "shoreline_points", "lake_objects")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (a file or a folder of parts)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
