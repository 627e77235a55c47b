"""Flatten raw listing records into processed rows.

One row per listing record per usable area.  Money comes from the first
offer only, room counts from each array's first element, and numbers are
accepted only as JSON numbers or plain decimal numerals, so one batch's
dirt never changes another batch's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from praia.functions import jsonvalue as jv

PROCESSED_COLUMNS = (
    "href", "title", "description", "street", "streetNumber", "neighborhood", "city", "state",
    "zipcode", "lat", "lon", "price", "monthlyCondoFee", "yearlyIptu", "area", "bedrooms",
    "bathrooms", "suites", "parkingSpace", "amenities", "extracted_date",
)

PROCESSED_SCHEMA = (
    "href string, title string, description string, street string, streetNumber string, "
    "neighborhood string, city string, state string, zipcode string, lat double, lon double, "
    "price decimal(14,2), monthlyCondoFee decimal(14,2), yearlyIptu decimal(14,2), area double, "
    "bedrooms int, bathrooms int, suites int, parkingSpace int, amenities array<string>, "
    "extracted_date date"
)


def flatten_records(recs: DataFrame, keep_empty_areas: bool = False) -> DataFrame:
    """Processed rows from parsed records (``doc`` VARIANT + ``extracted_date``).

    A record with a missing, null or empty ``usableAreas`` array gives no
    row unless ``keep_empty_areas`` is set, in which case it gives one row
    with a null area.
    """
    d = F.col("doc")
    addr = "$.listing.address"
    areas = F.try_variant_get(d, "$.listing.usableAreas", "array<variant>")
    base = recs.select(
        jv.text(d, "$.link.href").alias("href"),
        jv.text(d, "$.listing.title").alias("title"),
        jv.text(d, "$.listing.description").alias("description"),
        jv.text(d, f"{addr}.street").alias("street"),
        jv.text(d, f"{addr}.streetNumber").alias("streetNumber"),
        jv.text(d, f"{addr}.neighborhood").alias("neighborhood"),
        jv.text(d, f"{addr}.city").alias("city"),
        jv.text(d, f"{addr}.state").alias("state"),
        F.coalesce(jv.text(d, f"{addr}.zipCode"), jv.text(d, f"{addr}.zipcode")).alias("zipcode"),
        jv.json_number(jv.at(d, f"{addr}.point.lat")).alias("lat"),
        jv.json_number(jv.at(d, f"{addr}.point.lon")).alias("lon"),
        jv.number(jv.at(d, "$.listing.pricingInfos[0].price"), jv.MONEY).alias("price"),
        jv.number(jv.at(d, "$.listing.pricingInfos[0].monthlyCondoFee"), jv.MONEY).alias("monthlyCondoFee"),
        jv.number(jv.at(d, "$.listing.pricingInfos[0].yearlyIptu"), jv.MONEY).alias("yearlyIptu"),
        (F.explode_outer(areas) if keep_empty_areas else F.explode(areas)).alias("area_v"),
        jv.whole_number(jv.at(d, "$.listing.bedrooms[0]")).alias("bedrooms"),
        jv.whole_number(jv.at(d, "$.listing.bathrooms[0]")).alias("bathrooms"),
        jv.whole_number(jv.at(d, "$.listing.suites[0]")).alias("suites"),
        jv.whole_number(jv.at(d, "$.listing.parkingSpaces[0]")).alias("parkingSpace"),
        F.try_variant_get(d, "$.listing.amenities", "array<string>").alias("amenities"),
        F.col("extracted_date"),
    )
    return base.withColumn("area", jv.number(F.col("area_v"), "double")).select(*PROCESSED_COLUMNS)
