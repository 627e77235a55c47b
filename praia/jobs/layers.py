"""Jobs that move one snapshot date through the lake's layers.

Paths derive from a lake root, a stage and a date::

    <root>/raw/extracted_date=<d>/          JSON Lines (legacy files end lines with commas)
    <root>/processed/extracted_date=<d>/    Parquet, one row per listing record per area
    <root>/rejects/extracted_date=<d>/      raw lines that are not records, with their object
    <root>/curated/extracted_date=<d>/      Parquet, one folder per neighborhood

Every write replaces exactly one date folder (static overwrite of that
folder), so reruns are idempotent and other dates are untouched.  Spark's
output committer writes ``_SUCCESS`` only after a write completes, which is
what readiness and refresh checks look for.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.functions.geo import Shoreline
from praia.operators.curate import curate
from praia.operators.flatten import PROCESSED_COLUMNS, flatten_records
from praia.sources import raw_lines
from praia.sources.lake import file_names

log = logging.getLogger(__name__)

# Curated files keep the exact neighborhood text in this column: the folder
# name cannot tell an empty neighborhood from a missing one.
NEIGHBORHOOD_TEXT = "neighborhood_text"


def stage_path(root: str, stage: str, date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{stage}/extracted_date={date}"


def read_raw_lines(spark: SparkSession, src: str, date: dt.date | str) -> DataFrame:
    """Raw text lines of one date folder as ``object_key, extracted_date, line``.

    Read as plain text with no schema inference, every file below the folder
    (``feed_*.json`` objects and landed JSON Lines part files alike); the
    object key is the file's URI.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(src.rstrip("/"))
    return lines.select(
        F.input_file_name().alias("object_key"),
        F.lit(str(date)).cast("date").alias("extracted_date"),
        F.col("value").alias("line"),
    )


def flatten_date(spark: SparkSession, raw_src: str, processed_dest: str, date: dt.date | str,
                 rejects_dest: str | None = None) -> None:
    """Flatten one date's raw objects into the processed layer.

    Rejected lines (neither blank nor one JSON object) are written with their
    object key to ``rejects_dest`` when given.
    """
    lines = read_raw_lines(spark, raw_src, date)
    rows = flatten_records(raw_lines.records(lines)).drop("extracted_date")
    rows.write.mode("overwrite").parquet(processed_dest)
    if rejects_dest:
        raw_lines.rejects(lines).drop("extracted_date").write.mode("overwrite").parquet(rejects_dest)


def write_curated(rows: DataFrame, dest: str) -> None:
    """Curated rows of one date, one folder per neighborhood.

    ``rebalance`` lets adaptive execution split a dominant neighborhood over
    several tasks instead of one.
    """
    out = rows.withColumn(NEIGHBORHOOD_TEXT, F.col("neighborhood")).hint("rebalance", "neighborhood")
    out.write.mode("overwrite").partitionBy("neighborhood").parquet(dest)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Curated rows back with their exact neighborhood text and column order."""
    df = spark.read.option("basePath", path).parquet(path)
    cols = [c for c in PROCESSED_COLUMNS if c in df.columns or c == "neighborhood"]
    return df.withColumn("neighborhood", F.col(NEIGHBORHOOD_TEXT).cast("string")).select(
        *cols, "elevator", "oceanView", "dist_from_beach"
    )


def curate_date(spark: SparkSession, processed_src: str, curated_dest: str, shoreline: Shoreline,
                date: dt.date | str) -> None:
    """Enrich one date's processed rows into the curated layer."""
    processed = spark.read.parquet(processed_src).withColumn("extracted_date", F.lit(str(date)).cast("date"))
    write_curated(curate(processed.select(*PROCESSED_COLUMNS), shoreline), curated_dest)


def has_parquet(spark: SparkSession, folder: str) -> bool:
    """True when the folder holds at least one Parquet file (a zero-row file counts)."""
    return any(n.endswith(".parquet") and "_temporary" not in n.split("/") for n in file_names(spark, folder))


def _retry(step, what: str, retries: int):
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("%s failed, retrying (%d of %d)", what, attempt + 1, retries)


def run_month(spark: SparkSession, root: str, date: dt.date | str, shoreline: Shoreline, retries: int = 1) -> None:
    """The monthly chain for one run date: flatten, check readiness, curate.

    Each stage is retried ``retries`` times; curation runs only when the
    processed folder holds Parquet files.
    """
    raw = stage_path(root, "raw", date)
    processed = stage_path(root, "processed", date)
    _retry(lambda: flatten_date(spark, raw, processed, date, stage_path(root, "rejects", date)), f"flatten {date}", retries)
    if not has_parquet(spark, processed):
        raise RuntimeError(f"processed snapshot {date} has no Parquet files")
    _retry(lambda: curate_date(spark, processed, stage_path(root, "curated", date), shoreline, date),
           f"curate {date}", retries)
