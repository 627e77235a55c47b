"""Market analytics over apartment units of the processed layer.

All queries start from :func:`praia.operators.units.priced_units`: one row
per ``(extracted_date, href, area)`` with price and area above zero and
``ppsqm`` (price per m²).  Medians and quartiles are exact (middle value, or the mean of the two
middle values) and come from :mod:`praia.operators.quantiles`, which keeps
memory per group bounded even when one neighborhood holds most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia import tables
from praia.operators.curate import SEA_VIEW_PHRASES
from praia.functions.text import contains_any
from praia.operators.joins import null_safe_join
from praia.operators.quantiles import exact_quantiles, group_medians
from praia.operators.ranks import numbered
from praia.operators.units import on_latest_date, priced_units, units
from praia.session import cut_lineage

GROUP = ("extracted_date", "city_key", "neighborhood_key")


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "flat_listing_rows")


# Columns that no median step reads; long texts would fill the checkpoint.
_UNREAD = ("title", "description", "street", "streetNumber", "city", "neighborhood", "state", "zipcode", "lat", "lon", "amenities")


def _priced(spark: SparkSession, root: str) -> DataFrame:
    """Priced units with the sea-view flag ``view``, checkpointed: the median steps read them several times."""
    pu = priced_units(_flat(spark, root)).withColumn("view", contains_any(F.col("description"), SEA_VIEW_PHRASES))
    return cut_lineage(pu.drop(*_UNREAD))


def _with_medians(stats: DataFrame, rows: DataFrame, keys, metrics: dict) -> DataFrame:
    """``stats`` with exact per-group medians of ``metrics`` over ``rows`` attached."""
    return null_safe_join(stats, group_medians(rows, keys, metrics), tuple(keys), "left")


def neighborhood_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Units, listings, median and mean price per m² and mean price per neighborhood and date."""
    pu = _priced(spark, root)
    stats = pu.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("href").alias("listings"),
        F.avg("ppsqm").alias("mean_ppsqm"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
    )
    return _with_medians(stats, pu, GROUP, {"median_ppsqm": F.col("ppsqm")}).select(
        *GROUP, "units", "listings", "median_ppsqm", "mean_ppsqm", "mean_price"
    )


def price_per_sqm_index(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² per city and date, relative to the city's first date."""
    pu = _priced(spark, root)
    keys = ("extracted_date", "city_key")
    per_date = _with_medians(
        pu.groupBy(*keys).agg(F.count(F.lit(1)).alias("units")), pu, keys, {"median_ppsqm": F.col("ppsqm")}
    )
    # One row per city and date: the window's partitions are small.
    first = Window.partitionBy("city_key").orderBy("extracted_date")
    base = F.first("median_ppsqm").over(first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_date.select(
        "extracted_date", "city_key", "units", "median_ppsqm",
        (F.col("median_ppsqm") / base).alias("index"),
    )


def price_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price-per-m² percentiles per city and date (bounded-memory sketch)."""
    pu = priced_units(_flat(spark, root))
    qs = F.percentile_approx("ppsqm", [0.10, 0.25, 0.50, 0.75, 0.90], accuracy)
    agg = pu.groupBy("extracted_date", "city_key").agg(F.count(F.lit(1)).alias("units"), qs.alias("q"))
    return agg.select(
        "extracted_date", "city_key", "units",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p25", "p50", "p75", "p90"))],
    )


def holding_cost_stats(spark: SparkSession, root: str) -> DataFrame:
    """Condo fee per m² and yearly tax as a share of price, per neighborhood and date."""
    pu = _priced(spark, root)
    fee, tax = F.col("monthlyCondoFee"), F.col("yearlyIptu")
    stats = pu.groupBy(*GROUP).agg(F.count_if(fee > 0).alias("fee_units"), F.count_if(tax > 0).alias("tax_units"))
    return _with_medians(stats, pu, GROUP, {
        "median_fee_sqm": F.when(fee > 0, fee.cast("double") / F.col("area")),
        "median_tax_rate": F.when(tax > 0, tax.cast("double") / F.col("price").cast("double")),
    }).select(*GROUP, "fee_units", "median_fee_sqm", "tax_units", "median_tax_rate")


def similar_unit_stats(spark: SparkSession, root: str, band_m2: int = 25) -> DataFrame:
    """Price spread per neighborhood, bedroom count and size band on each date."""
    pu = _priced(spark, root)
    banded = pu.withColumn("area_band", (F.floor(F.col("area") / band_m2) * band_m2).cast("int"))
    keys = (*GROUP, "bedrooms", "area_band")
    stats = banded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    return _with_medians(stats, banded, keys, {
        "median_price": F.col("price").cast("double"), "median_ppsqm": F.col("ppsqm"),
    }).select(*keys, "units", "min_price", "median_price", "max_price", "median_ppsqm")


def price_outliers(spark: SparkSession, root: str, min_units: int = 8, fence: float = 3.0) -> DataFrame:
    """Units whose price per m² lies beyond ``fence`` IQRs of their neighborhood's quartiles."""
    pu = _priced(spark, root)
    quart = exact_quantiles(pu, GROUP, "ppsqm", [0.25, 0.75]).where(F.col("n") >= min_units).select(
        *GROUP, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    )
    j = null_safe_join(pu, quart, GROUP)
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(F.col("ppsqm") > F.col("q3") + fence * iqr, "high").when(
        F.col("ppsqm") < F.col("q1") - fence * iqr, "low"
    )
    return j.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "extracted_date", "href", "area", "city_key", "neighborhood_key", "ppsqm", "q1", "q3", "direction"
    )


def bargain_listings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest units per m² in each neighborhood on the latest date."""
    flat = _flat(spark, root)
    latest = priced_units(on_latest_date(flat, flat))
    w = Window.partitionBy("city_key", "neighborhood_key").orderBy("ppsqm", "href", "area")
    # rank-filter pattern: Spark applies the limit per group before the shuffle.
    ranked = latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city_key", "neighborhood_key", F.col("rank").cast("int"), "href", "area", "price", "ppsqm")


def ocean_view_premium(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² of sea-view units against the rest, per neighborhood and date."""
    pu = _priced(spark, root)
    view, ppsqm = F.col("view"), F.col("ppsqm")
    stats = pu.groupBy(*GROUP).agg(F.count_if(view).alias("view_units"), F.count_if(~view).alias("plain_units"))
    agg = _with_medians(stats, pu, GROUP, {"view_median": F.when(view, ppsqm), "plain_median": F.when(~view, ppsqm)})
    return agg.select(
        *GROUP, "view_units", "plain_units", "view_median", "plain_median",
        (F.col("view_median") / F.col("plain_median") - 1).alias("premium"),
    )


def amenity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings holding each amenity code per date, and their share of the date's listings."""
    flat = _flat(spark, root).where(F.col("href").isNotNull())
    listings = flat.groupBy("extracted_date").agg(F.countDistinct("href").alias("total"))
    held = flat.select("extracted_date", "href", F.explode("amenities").alias("amenity")).where(
        F.col("amenity").isNotNull()
    )
    per_code = held.groupBy("extracted_date", "amenity").agg(F.countDistinct("href").alias("listings"))
    return per_code.join(listings, "extracted_date").select(
        "extracted_date", "amenity", "listings", (F.col("listings") / F.col("total")).alias("share")
    )


def amenity_price_effect(spark: SparkSession, root: str) -> DataFrame:
    """Median price per m² of units with and without each amenity, per city and date.

    Codes are those any unit holds on the date.  Only the codes that a unit
    holds make rows.  The units without a code are not listed: with a city's
    units in order of price, the ``t``-th unit without it stands ``t`` places
    on, plus one place for every holder before it.
    """
    city = ["extracted_date", "city_key"]
    u = cut_lineage(units(_flat(spark, root)).select(
        *city, "href", "area", "amenities", F.when((F.col("price") > 0) & (F.col("area") > 0),
                                                   F.col("price").cast("double") / F.col("area")).alias("ppsqm")))
    codes = u.select("extracted_date", F.explode("amenities").alias("amenity")).where("amenity is not null").distinct()
    unit = [F.asc("ppsqm"), F.asc("href"), F.asc("area")]
    priced = cut_lineage(numbered(u.where("ppsqm is not null"), city, unit, "place"))
    prices = priced.select(*city, "place", "ppsqm")
    totals = priced.groupBy(*city).agg(F.count(F.lit(1)).alias("units"))

    held = priced.select(*city, "place", F.explode(F.array_distinct("amenities")).alias("amenity")).where("amenity is not null")
    held = cut_lineage(numbered(held, [*city, "amenity"], [F.asc("place")], "nth"))
    keys = [*city, "amenity"]
    counts = totals.join(codes, "extracted_date")  # one row per row of the result
    counts = null_safe_join(counts, held.groupBy(*keys).agg(F.count(F.lit(1)).alias("with_units")), keys, "left").withColumn(
        "with_units", F.coalesce("with_units", F.lit(0)))
    counts = cut_lineage(counts.withColumn("without_units", F.col("units") - F.col("with_units")))

    # The one or two middle places among the holders and among the others.
    middle = lambda n: F.array_distinct(F.array(F.floor((F.col(n) + 1) / 2), F.floor((F.col(n) + 2) / 2)))
    wanted = lambda n: counts.where(F.col(n) > 0).select(*keys, F.explode(middle(n)).alias("nth"))
    holders = null_safe_join(wanted("with_units"), held, [*keys, "nth"]).select(*keys, "place", F.lit(True).alias("has"))
    skipped = held.select(*keys, (F.col("place") - F.col("nth")).alias("others_before"))
    others = null_safe_join(wanted("without_units"), skipped, keys, "left").groupBy(*keys, "nth").agg(
        F.count_if(F.col("others_before") < F.col("nth")).alias("holders_before"))
    others = others.select(*keys, (F.col("nth") + F.col("holders_before")).alias("place"), F.lit(False).alias("has"))
    medians = null_safe_join(holders.unionByName(others), prices, [*city, "place"]).groupBy(*keys).agg(
        F.avg(F.when(F.col("has"), F.col("ppsqm"))).alias("with_median"),
        F.avg(F.when(~F.col("has"), F.col("ppsqm"))).alias("without_median"))
    return null_safe_join(counts, medians, keys, "left").select(
        *keys, "with_units", "without_units", "with_median", "without_median",
        (F.col("with_median") / F.col("without_median")).alias("ratio"),
    )


def curated_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per curated neighborhood folder per date, as the partition value reads back."""
    flat = _flat(spark, root)
    part: Column = F.when(F.col("neighborhood") != "", F.col("neighborhood"))
    per = flat.groupBy("extracted_date", part.alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("extracted_date"))
    return per.select("extracted_date", "partition", "rows", (F.col("rows") / total).alias("share"))
