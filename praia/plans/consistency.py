"""Whether the curated layer holds what the processed layer says it should."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.operators.flatten import PROCESSED_COLUMNS


def layer_differences(processed: DataFrame, curated: DataFrame) -> DataFrame:
    """Per ``extracted_date``: rows of both layers, rows that pair off with none, and folders that are missing.

    Rows pair off one to one if all processed columns are equal: null equals
    null, NaN equals NaN, arrays agree in order and text byte for byte; only in
    ``neighborhood`` null and the empty text are one, as they share a folder.
    Counting equal rows on both sides replaces any join of rows, and repeats
    collapse before they are shuffled.
    """
    def side(rows: DataFrame, processed_copy: int) -> DataFrame:
        # Descriptions can be long: their digest tells them apart as well.
        own = {"description": F.sha2(F.col("description").cast("binary"), 256), "neighborhood": F.coalesce("neighborhood", F.lit(""))}
        return rows.select(*[own.get(c, F.col(c)).alias(c) for c in PROCESSED_COLUMNS],
                           F.lit(processed_copy).alias("p"), F.lit(1 - processed_copy).alias("c"))

    def total(*names: str) -> list:
        return [F.sum(n).alias(n) for n in names]

    equal = side(processed, 1).unionByName(side(curated, 0)).groupBy(*PROCESSED_COLUMNS).agg(*total("p", "c"))
    unpaired = equal.withColumns({"missing": F.greatest(F.col("p") - F.col("c"), F.lit(0)), "extra": F.greatest(F.col("c") - F.col("p"), F.lit(0))})
    folders = unpaired.groupBy("extracted_date", "neighborhood").agg(*total("p", "c", "missing", "extra"))
    per_date = folders.groupBy("extracted_date").agg(
        *total("p", "c", "missing", "extra"), F.count_if((F.col("p") > 0) & (F.col("c") == 0)).alias("missing_folders"))
    return per_date.select(
        "extracted_date", F.col("p").alias("processed_rows"), F.col("c").alias("curated_rows"), F.col("missing").alias("missing_rows"),
        F.col("extra").alias("extra_rows"), "missing_folders", ((F.col("missing") == 0) & (F.col("extra") == 0)).alias("consistent"))


def curated_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Each date's processed rows against its curated rows, to catch partial, repeated and outdated writes."""
    return layer_differences(tables.read(spark, root, "flat_listing_rows"), tables.read(spark, root, "curated_rows"))
