"""What each feature of an apartment adds to its asking price, all others equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.functions.geo import Shoreline
from praia.functions.text import text_key
from praia.operators.curate import amenity_flag, phrase_flag
from praia.operators.joins import null_safe_join
from praia.operators.units import UNIT_KEY
from praia.plans.positions import has_position
from praia.session import cut_lineage

FEATURES = ("ln_area", "bedrooms", "elevator", "ocean_view", "beach_km")

# Features are told apart if no mix of them, each scaled to length 1, is shorter than this (squared).
INDEPENDENT = 1e-10


def least_squares(rows: DataFrame, target: str, features: tuple[str, ...], groups: tuple[str, ...]) -> tuple[list[float] | None, int]:
    """Coefficients of ``features`` in a least-squares fit with a constant per group, and the number of rows.

    Subtracting group means takes the constants out, whatever their number.
    What remains are the sums of products of a few columns, which Spark adds up
    in parallel.  Without a unique solution there are no coefficients.
    """
    columns = (*features, target)
    means = rows.groupBy(*groups).agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    centred = null_safe_join(rows, means, groups).select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = centred.agg(F.count("*"), *[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).first()
    count, products = sums[0], np.zeros((len(columns),) * 2)
    for (a, b), value in zip(pairs, sums[1:]):
        i, j = columns.index(a), columns.index(b)
        products[i, j] = products[j, i] = value or 0.0
    size = np.sqrt(np.diag(products)[:-1])
    # A feature that is constant in every group keeps only rounding errors of its values.
    scale = np.sqrt([r or 0.0 for r in rows.agg(*[F.sum(F.col(c) * F.col(c)) for c in features]).first()])
    if not count or (size <= 1e-10 * scale).any() or (size == 0).any():
        return None, count
    scaled = products[:-1, :-1] / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < INDEPENDENT:
        return None, count
    return (np.linalg.solve(scaled, products[:-1, -1] / size) / size).tolist(), count


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    """``feature, coefficient, effect, units``: each feature's part in the logarithm of the asking price.

    One fit over all priced units with area, bedrooms and position; dates and
    cities have constants of their own.  ``effect`` is the relative change in
    price for one more of the feature.
    """
    flat = tables.read(spark, root, "flat_listing_rows").where(F.col("href").isNotNull())
    units = flat.groupBy(*UNIT_KEY).agg(
        *[F.min(c).alias(c) for c in ("price", "bedrooms", "lat", "lon", "city")],
        F.max(amenity_flag(F.col("amenities"))).alias("elevator"), F.max(phrase_flag(F.col("description"))).alias("ocean_view"))
    used = units.where((F.col("price") > 0) & (F.col("area") > 0) & (F.col("area") < float("inf")) & F.col("bedrooms").isNotNull()
                       & has_position(F.col("lat"), F.col("lon")))
    near = Shoreline(tables.read(spark, root, "shoreline_points")).with_nearest(used, "near")
    rows = cut_lineage(near.select(
        "extracted_date", text_key(F.col("city")).alias("city_key"), F.log(F.col("price").cast("double")).alias("ln_price"),
        F.log("area").alias("ln_area"), *[F.col(c).cast("double").alias(c) for c in ("bedrooms", "elevator", "ocean_view")],
        (F.col("near.distance_m") / 1000).alias("beach_km")))
    found, count = least_squares(rows, "ln_price", FEATURES, ("extracted_date", "city_key"))
    return spark.createDataFrame(
        [(f, c, None if c is None else float(np.expm1(c)), count) for f, c in zip(FEATURES, found or [None] * len(FEATURES))],
        "feature string, coefficient double, effect double, units bigint")
