"""Positions for listings that lack coordinates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.functions.geo import Shoreline
from praia.functions.text import text_key
from praia.operators.quantiles import group_medians
from praia.session import cut_lineage

NO_NUMBER = "s/n"  # written where a street has no house numbers

# Where a position is looked for, best first; each names the column that must agree.
SOURCES = ("listing", "address", "zipcode")


def has_position(lat: Column, lon: Column) -> Column:
    """Coordinates on the globe, other than (0, 0)."""
    on_globe = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return F.coalesce(on_globe, F.lit(False))


def _places(flat: DataFrame) -> DataFrame:
    """Distinct ``extracted_date, listing, lat, lon, address, zipcode``: what may tell where a listing is, with null coordinates if unusable."""
    ok = has_position(F.col("lat"), F.col("lon"))
    rows = flat.select("extracted_date", F.col("href").alias("listing"), "city", "street", "streetNumber", "zipcode",
                       *[F.when(ok, F.col(c)).alias(c) for c in ("lat", "lon")]).distinct()
    keyed = rows.withColumns({c: text_key(F.col(c)) for c in ("city", "street", "streetNumber")})
    whole = F.col("city").isNotNull() & F.col("street").isNotNull() & (F.col("streetNumber") != NO_NUMBER)
    digits = F.regexp_replace("zipcode", "[^0-9]", "")
    return keyed.select("extracted_date", "listing", "lat", "lon",
                        F.when(whole, F.concat_ws("\n", "city", "street", "streetNumber")).alias("address"),
                        F.when(digits != "", digits).alias("zipcode"))


def _found_by(lacking: DataFrame, places: DataFrame, source: str) -> DataFrame:
    """``extracted_date, listing, lat, lon`` from all places that share a value of ``source`` with the listing that date.

    Listings with equal values share one median, so its work does not grow with them.
    """
    asked = lacking.groupBy("extracted_date", "listing").agg(F.array_sort(F.collect_set(source)).alias("values")).where("size(values) > 0")
    groups = asked.select("values").distinct().select("values", F.explode("values").alias(source))
    known = places.where(F.col("lat").isNotNull()).select(source, "lat", "lon").distinct()
    pairs = groups.join(known, source).select("values", "lat", "lon").distinct()
    return asked.join(group_medians(pairs, ["values"], {"lat": F.col("lat"), "lon": F.col("lon")}), "values").drop("values")


def backfilled(flat: DataFrame) -> DataFrame:
    """``extracted_date, href, source, lat, lon`` of listings without any position on a date.

    The position is the median of the distinct ones known for the listing on
    other dates, else for its address, else for its zip code; without any, the
    last three are null.
    """
    places = cut_lineage(_places(flat))
    lacking = places.where(F.col("listing").isNotNull()).join(
        places.where(F.col("lat").isNotNull()).select("extracted_date", "listing").distinct(), ["extracted_date", "listing"], "left_anti")
    left, found = cut_lineage(lacking), []
    for source in SOURCES:
        found.append(cut_lineage(_found_by(left, places, source).withColumn("source", F.lit(source))))
        left = left.join(found[-1], ["extracted_date", "listing"], "left_anti")
    nothing = left.select("extracted_date", "listing").distinct().withColumns(
        {"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double"), "source": F.lit(None).cast("string")})
    every = reduce(DataFrame.unionByName, [*found, nothing])
    return every.select("extracted_date", F.col("listing").alias("href"), "source", "lat", "lon")


def position_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Positions for listings without coordinates, with the real distance to the beach from there."""
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    rows = backfilled(tables.read(spark, root, "flat_listing_rows"))
    return shore.with_nearest(rows, "near").select(*rows.columns, F.col("near.distance_m").alias("beach_distance_m"))
