"""Queries about distances to the beach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.functions.geo import Shoreline, is_finite, legacy_first_point_distance, round_half_up
from praia.operators.joins import null_safe_join
from praia.operators.quantiles import group_medians
from praia.operators.units import priced_units


def distinct_positions(flat: DataFrame) -> DataFrame:
    """Distinct ``(lat, lon)`` pairs with both values finite."""
    return flat.select("lat", "lon").where(is_finite(F.col("lat")) & is_finite(F.col("lon"))).distinct()


def nearest_landmark(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct listing position: nearest shoreline point and distance.

    Positions are deduplicated first (one shuffle of two doubles).
    """
    flat = tables.read(spark, root, "flat_listing_rows")
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    pts = flat.select("lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    ).distinct()
    return shore.with_nearest(pts, "n").select(
        "lat", "lon",
        F.col("n.landmark_id").alias("landmark_id"),
        round_half_up(F.col("n.distance_m")).alias("distance_m"),
    )


def landmark_catchment(spark: SparkSession, root: str) -> DataFrame:
    """Per shoreline point: positions it is nearest to, and the farthest of them."""
    flat = tables.read(spark, root, "flat_listing_rows")
    marks = tables.read(spark, root, "shoreline_points")
    shore = Shoreline(marks)
    pts = distinct_positions(flat)
    near = shore.with_nearest(pts, "n").select("n.*")
    per_mark = near.groupBy("landmark_id").agg(
        F.count(F.lit(1)).alias("points"), F.max("distance_m").alias("max_distance_m")
    )
    return marks.select("landmark_id").join(per_mark, "landmark_id", "left").select(
        "landmark_id",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        "max_distance_m",
    )


def legacy_beach_distance(spark: SparkSession, root: str) -> DataFrame:
    """The old enrichment's distance: to the lowest-id shoreline point only."""
    flat = tables.read(spark, root, "flat_listing_rows")
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    return flat.select(
        "href", "extracted_date", "lat", "lon",
        legacy_first_point_distance(F.col("lat"), F.col("lon"), shore.first()).alias("legacy_dist"),
    )


DISTANCE_BANDS = ((0.0, 500.0, "0-500"), (500.0, 1000.0, "500-1000"), (1000.0, 2000.0, "1000-2000"),
                  (2000.0, 5000.0, "2000-5000"), (5000.0, None, "5000+"))


def distance_band(d: F.Column) -> F.Column:
    expr = None
    for lo, hi, name in DISTANCE_BANDS:
        cond = d >= lo if hi is None else (d >= lo) & (d < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def distance_band_prices(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² by distance band to the beach, per city and date."""
    flat = tables.read(spark, root, "flat_listing_rows")
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    units = priced_units(flat).where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    banded = shore.with_nearest(units, "near").withColumn("band", distance_band(F.col("near.distance_m"))).drop("near")
    keys = ("extracted_date", "city_key", "band")
    stats = banded.groupBy(*keys).agg(F.count(F.lit(1)).alias("units"))
    meds = group_medians(banded, keys, {"median_ppsqm": F.col("ppsqm")})
    return null_safe_join(stats, meds, keys, "left").select(*keys, "units", "median_ppsqm")


def listing_density_grid(spark: SparkSession, root: str, cell_deg: float = 0.005) -> DataFrame:
    """Listings and rows per grid cell of ``cell_deg`` degrees, per date."""
    flat = tables.read(spark, root, "flat_listing_rows")
    rows = flat.where(F.col("href").isNotNull() & is_finite(F.col("lat")) & is_finite(F.col("lon")))
    cells = rows.select(
        "extracted_date", "href",
        F.floor(F.col("lat") / F.lit(cell_deg)).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(cell_deg)).cast("int").alias("cell_lon"),
    )
    return cells.groupBy("extracted_date", "cell_lat", "cell_lon").agg(
        F.countDistinct("href").alias("listings"), F.count(F.lit(1)).alias("row_count")
    )

