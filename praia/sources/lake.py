"""The lake's object listing: parsing object URIs into lake, stage and date.

A lake is a bucket (or a root folder) holding three stages, each with one
``extracted_date=<YYYY-MM-DD>`` folder per snapshot::

    <lake>/raw/extracted_date=2024-01-01/feed_<search>_<timestamp>.json
    <lake>/processed/extracted_date=2024-01-01/part-....parquet
    <lake>/curated/extracted_date=2024-01-01/neighborhood=<value>/part-....parquet

Audits read listings from a stored table (``object_uri, size_bytes,
last_modified``).  Jobs ask the file system itself, folder by folder, and keep
one entry a date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STAGES = ("raw", "processed", "curated")

_LAKE = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)"
_URI = _LAKE + r"/(raw|processed|curated)/extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)$"


def lake_of(uri: Column) -> Column:
    """The object's lake: scheme and bucket, such as ``s3a://name``."""
    return F.regexp_extract(uri, _LAKE, 1)


def staged_objects(objects: DataFrame) -> DataFrame:
    """Objects under ``<lake>/<stage>/extracted_date=<date>/``, with the parts split out.

    Adds ``lake, stage, extracted_date, rest`` and keeps the listing columns;
    objects elsewhere (keys missing the stage prefix, undated folders) are
    dropped.
    """
    part = lambda i: F.regexp_extract("object_uri", _URI, i)
    parsed = objects.select("*", part(1).alias("lake"), part(2).alias("stage"),
                            F.try_to_date(part(3), "yyyy-MM-dd").alias("extracted_date"), part(4).alias("rest"))
    return parsed.where((F.col("lake") != "") & F.col("extracted_date").isNotNull())


def has_segment(path: Column, name: str) -> Column:
    """True when ``name`` is one of the ``/``-separated segments of ``path``."""
    return F.array_contains(F.split(path, "/"), name)


def _file_system(spark: SparkSession, folder: str):
    """The Hadoop file system that holds ``folder`` (``file:``, ``hdfs:``, ``s3a:`` ...), and the folder's path on it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def file_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Names of all files below ``folder``, relative to it, one at a time; none if it does not exist.

    Unlike Spark's file sources this keeps markers and leftovers of failed writes.
    """
    fs, path = _file_system(spark, folder)
    if fs.exists(path):
        start = len(fs.makeQualified(path).toString().rstrip("/")) + 1
        files = fs.listFiles(path, True)
        while files.hasNext():
            yield files.next().getPath().toString()[start:]


def folder_values(spark: SparkSession, root: str, key: str) -> list[str]:
    """The values of all ``<key>=<value>`` folders directly in ``root``; none if it does not exist."""
    fs, path = _file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()] if fs.exists(path) else []
    return [n[len(key) + 1:] for n in names if n.startswith(f"{key}=")]


def stage_dates(spark: SparkSession, root: str, stage: str) -> list[dt.date]:
    """Dates that have a folder in a stage of the lake at ``root``, oldest first."""
    found = []
    for value in folder_values(spark, f"{root.rstrip('/')}/{stage}", "extracted_date"):
        try:
            found.append(dt.datetime.strptime(value, "%Y-%m-%d").date())
        except ValueError:
            continue  # not a date: no job writes there
    return sorted(found)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` has completed."""
    fs, path = _file_system(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return fs.exists(path)
