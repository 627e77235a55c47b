"""Queries over the lake's object listing: inventory, readiness and pending refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.sources.lake import has_segment, lake_of, staged_objects

FIRST_RUN = dt.date(2024, 1, 1)
LAST_RUN = dt.date(2026, 12, 1)


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "lake_objects")


def inventory(objects: DataFrame) -> DataFrame:
    """Per lake, stage and date: objects, bytes, data files, leftovers, commit and partitions."""
    s = staged_objects(objects)
    rest, stage = F.col("rest"), F.col("stage")
    temp = has_segment(rest, "_temporary")
    data = F.when(stage == "raw", rest.endswith(".json")).otherwise(rest.endswith(".parquet")) & ~temp
    part_dir = F.when(
        rest.contains("/") & F.split(rest, "/")[0].startswith("neighborhood="), F.split(rest, "/")[0]
    )
    return s.groupBy("lake", "stage", "extracted_date").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(data).alias("data_files"),
        F.count_if(temp).alias("leftovers"),
        F.max(rest == "_SUCCESS").alias("committed"),
        F.countDistinct(part_dir).alias("partitions"),
        F.max("last_modified").alias("last_modified"),
    )


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the dated, layered lake."""
    return inventory(_objects(spark, root))


def expected_dates(objects: DataFrame, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Every lake with any object, paired with each monthly run date (no join needed)."""
    lakes = objects.select(lake_of(F.col("object_uri")).alias("lake")).where(F.col("lake") != "").distinct()
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    return lakes.select("lake", F.explode(months).alias("extracted_date"))


def readiness(objects: DataFrame, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Per lake and expected date: processed Parquet files, bytes, commit marker, ready."""
    s = staged_objects(objects).where(F.col("stage") == "processed")
    rest = F.col("rest")
    per_date = s.groupBy("lake", "extracted_date").agg(
        F.count_if(rest.endswith(".parquet") & ~has_segment(rest, "_temporary")).alias("parquet_files"),
        F.sum(F.when(rest.endswith(".parquet") & ~has_segment(rest, "_temporary"), F.col("size_bytes"))).alias("parquet_bytes"),
        F.max(rest == "_SUCCESS").alias("committed"),
    )
    out = expected_dates(objects, first, last).join(per_date, ["lake", "extracted_date"], "left")
    files = F.coalesce(F.col("parquet_files"), F.lit(0)).cast("bigint")
    return out.select(
        "lake", "extracted_date", files.alias("parquet_files"),
        F.coalesce(F.col("parquet_bytes"), F.lit(0)).cast("bigint").alias("parquet_bytes"),
        F.coalesce(F.col("committed"), F.lit(False)).alias("committed"),
        (files >= 1).alias("ready"),
    )


def snapshot_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each expected date's processed snapshot has landed and may be enriched."""
    return readiness(_objects(spark, root))


def pending_refresh(objects: DataFrame) -> DataFrame:
    """Per lake: dates with raw JSON objects whose curated snapshot is not committed.

    Raw objects are ``.json`` files directly in the date folder.
    """
    rest, stage = F.col("rest"), F.col("stage")
    per = staged_objects(objects).groupBy("lake", "extracted_date").agg(
        F.count_if((stage == "raw") & ~rest.contains("/") & rest.endswith(".json")).alias("raw_files"),
        F.max((stage == "curated") & (rest == "_SUCCESS")).alias("curated"),
        F.max((stage == "processed") & (rest == "_SUCCESS")).alias("processed_committed"),
    )
    return per.where((F.col("raw_files") > 0) & ~F.col("curated")).select(
        "lake", "extracted_date", "raw_files", "processed_committed"
    )


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Dates each lake still has to bring from raw to curated."""
    return pending_refresh(_objects(spark, root))


def cleanup_plan(objects: DataFrame) -> DataFrame:
    """``object_uri, action, target_uri, size_bytes`` of objects that stand in the wrong place or are left over.

    Raw objects uploaded without their stage folder are to ``move`` where the
    jobs read them; if an object stands there already, they are copies to
    ``delete`` or, where sizes differ, cases for ``review``.  Objects below a
    ``_temporary`` folder of a stage are leftovers of failed writes to ``delete``.
    The plan changes nothing in the lake.
    """
    u = F.col("object_uri")
    dated = "extracted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+[.]json$"
    is_date = F.try_to_date(F.regexp_extract(u, "^[^:/]+://[^/]*/" + dated, 1), "yyyy-MM-dd").isNotNull()
    stray = objects.where(is_date).select("object_uri", "size_bytes", F.regexp_replace(u, "^([^:/]+://[^/]*/)", "$1raw/").alias("target_uri"))
    there = objects.groupBy(u.alias("target_uri")).agg(F.max("size_bytes").alias("there"))
    action = F.when(F.col("there").isNull(), "move").when(F.col("there") == F.col("size_bytes"), "delete").otherwise("review")
    misplaced = stray.join(there, "target_uri", "left").select("object_uri", action.alias("action"), "target_uri", "size_bytes")
    leftovers = staged_objects(objects).where(F.concat(F.lit("/"), "rest").contains("/_temporary/"))
    return misplaced.unionByName(leftovers.select(
        "object_uri", F.lit("delete").alias("action"), F.lit(None).cast("string").alias("target_uri"), "size_bytes"))


def lake_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """What to move, delete or look at in the lake."""
    return cleanup_plan(_objects(spark, root))
