"""Comparable apartments and valuations on the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.functions.geo import is_finite
from praia.operators.knn import k_nearest
from praia.operators.units import on_latest_date, priced_units


def comparable_candidates(flat: DataFrame) -> DataFrame:
    """Latest-date priced units with a city key, a bedroom count and finite coordinates."""
    latest = priced_units(on_latest_date(flat, flat))
    return latest.where(
        F.col("city_key").isNotNull() & F.col("bedrooms").isNotNull() & is_finite(F.col("lat")) & is_finite(F.col("lon"))
    )


def comparables(cands: DataFrame, k: int = 5) -> DataFrame:
    """Each candidate's ``k`` nearest other candidates of the same city key and bedrooms."""
    return k_nearest(cands, ["city_key", "bedrooms"], "href", ["area"], k=k)


def comparable_listings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each latest-date apartment, its nearest comparable apartments."""
    flat = tables.read(spark, root, "flat_listing_rows")
    return comparables(comparable_candidates(flat), k).select(
        "href", "area", "rank", "comp_href", "comp_area", "distance_m"
    )


def comparable_valuation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Value each apartment from its comparables' median price per m² and flag the gap."""
    flat = tables.read(spark, root, "flat_listing_rows")
    cands = comparable_candidates(flat).select("href", "area", "price", "ppsqm")
    comps = comparables(comparable_candidates(flat), k)
    comp_ppsqm = cands.select(
        F.col("href").alias("comp_href"), F.col("area").alias("comp_area"), F.col("ppsqm").alias("comp_ppsqm")
    )
    per = comps.join(comp_ppsqm, ["comp_href", "comp_area"]).groupBy("href", "area").agg(
        F.count(F.lit(1)).cast("int").alias("comps"), F.median("comp_ppsqm").alias("m")
    )
    out = per.join(cands, ["href", "area"])
    estimate = F.col("m") * F.col("area")
    return out.select(
        "href", "area", "comps", estimate.alias("estimate"),
        (F.col("price").cast("double") / estimate).alias("ratio"),
    )
