"""Listing histories across monthly snapshots of the raw layer.

All queries build on listing states (one record per listing and date) and
the ordered sequence of snapshot dates.  Comparisons with "the previous
date" are equi-joins on the date index, so no listing's history is ever
gathered into one task; per-listing windows only run where a listing's
rows are bounded by the number of snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia import tables
from praia.functions import jsonvalue as jv
from praia.functions.geo import haversine_m, is_finite
from praia.functions.text import text_key
from praia.operators.joins import null_safe_join
from praia.operators.quantiles import group_medians
from praia.operators.states import listing_states, same_value, states_and_dates
from praia.sources import raw_lines
from praia.sources.raw_lines import first_offer_price



def _records(spark: SparkSession, root: str) -> DataFrame:
    return raw_lines.records(tables.read(spark, root, "landed_lines"))


def _priced(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return states_and_dates(recs, price=first_offer_price(F.col("doc")))


def snapshot_changes(states: DataFrame, dates: DataFrame) -> DataFrame:
    """New, removed and repriced listings between consecutive dates.

    ``states`` has ``listing_id, extracted_date, price``.  Each state is
    matched with the same listing's state on the previous date index by a
    full outer join on ``(listing_id, idx)``.
    """
    cur = states.join(dates, "extracted_date").select("listing_id", "idx", F.col("price").alias("new_price"))
    prev = states.join(dates, "extracted_date").select(
        "listing_id", (F.col("idx") + 1).alias("idx"), F.col("price").alias("old_price"), F.lit(True).alias("was")
    )
    last_idx = dates.agg(F.max("idx").alias("last_idx"))
    both = cur.withColumn("is", F.lit(True)).join(prev, ["listing_id", "idx"], "full_outer")
    both = both.join(F.broadcast(last_idx), F.col("idx") <= F.col("last_idx")).where(F.col("idx") >= 1)
    change = (
        F.when(F.col("was").isNull(), "new")
        .when(F.col("is").isNull(), "removed")
        .when(~same_value(F.col("old_price"), F.col("new_price")), "repriced")
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull()).join(dates, "idx")
    return out.select(
        "extracted_date", "listing_id", "change",
        F.col("old_price").cast(jv.MONEY).alias("old_price"), F.col("new_price").cast(jv.MONEY).alias("new_price"),
    )


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed between consecutive snapshots: new, removed, repriced listings."""
    return snapshot_changes(*_priced(_records(spark, root)))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: first and last appearance, dates seen, gaps, first and last price."""
    states, dates = _priced(_records(spark, root))
    st = states.join(dates, "extracted_date")
    # Rows per listing are bounded by the number of snapshot dates.
    w = Window.partitionBy("listing_id").orderBy("idx")
    gapped = st.withColumn("gap", F.coalesce((F.col("idx") - F.lag("idx").over(w)) > 1, F.lit(False)))
    last_date = dates.agg(F.max("extracted_date").alias("last_date"))
    per = gapped.groupBy("listing_id").agg(
        F.min("extracted_date").alias("first_seen"),
        F.max("extracted_date").alias("last_seen"),
        F.count(F.lit(1)).alias("dates_seen"),
        F.count_if("gap").alias("gaps"),
        F.min_by("price", "idx").alias("first_price"),
        F.max_by("price", "idx").alias("last_price"),
    )
    # last_date is a one-row aggregate; broadcasting it avoids any shuffle of per.
    return per.join(F.broadcast(last_date), F.lit(True)).select(
        "listing_id", "first_seen", "last_seen", "dates_seen", "gaps", "first_price", "last_price",
        (F.col("last_seen") == F.col("last_date")).alias("still_listed"),
    )


def scd2_versions(states: DataFrame, dates: DataFrame) -> DataFrame:
    """Price versions: one row per unbroken run of dates at one price."""
    st = states.join(dates, "extracted_date")
    w = Window.partitionBy("listing_id").orderBy("idx")
    starts = st.withColumn(
        "start",
        F.coalesce(
            (F.lag("idx").over(w) != F.col("idx") - 1) | ~same_value(F.lag("price").over(w), F.col("price")),
            F.lit(True),
        ),
    ).withColumn("version", F.sum(F.col("start").cast("int")).over(w))
    runs = starts.groupBy("listing_id", "version").agg(
        F.min("extracted_date").alias("valid_from"), F.max("idx").alias("last_idx"), F.first("price").alias("price")
    )
    nxt = dates.select((F.col("idx") - 1).alias("last_idx"), F.col("extracted_date").alias("valid_to"))
    out = runs.join(F.broadcast(nxt), "last_idx", "left")
    return out.select(
        "listing_id", "valid_from", "valid_to", F.col("price").cast(jv.MONEY).alias("price"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def listing_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned price history per listing across snapshots."""
    return scd2_versions(*_priced(_records(spark, root)))


def current_state(states: DataFrame) -> DataFrame:
    """Latest known state per listing with first/last seen and dates seen."""
    return states.groupBy("listing_id").agg(
        F.min("extracted_date").alias("first_seen"),
        F.max("extracted_date").alias("last_seen"),
        F.count(F.lit(1)).alias("dates_seen"),
        F.max_by(F.struct("price", "city", "neighborhood", "href"), "extracted_date").alias("s"),
    ).select("listing_id", "first_seen", "last_seen", "dates_seen", "s.price", "s.city", "s.neighborhood", "s.href")


def upsert_states(recs: DataFrame) -> DataFrame:
    return listing_states(
        recs,
        price=first_offer_price(F.col("doc")),
        city=jv.text(F.col("doc"), "$.listing.address.city"),
        neighborhood=jv.text(F.col("doc"), "$.listing.address.neighborhood"),
        href=jv.text(F.col("doc"), "$.link.href"),
    )


def listing_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing ever seen, with its latest known state."""
    return current_state(upsert_states(_records(spark, root)))


def market_supply_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per date and city key: active, newly listed and delisted listings."""
    states, dates = states_and_dates(_records(spark, root), city=jv.text(F.col("doc"), "$.listing.address.city"))
    st = states.join(dates, "extracted_date")
    cur = st.select("listing_id", "idx", text_key(F.col("city")).alias("city_key"))
    prev = cur.select("listing_id", (F.col("idx") + 1).alias("idx"), F.col("city_key").alias("prev_key"),
                      F.lit(True).alias("was"))
    active = cur.join(prev, ["listing_id", "idx"], "left").groupBy("idx", "city_key").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("was").isNull()).alias("new")
    )
    # Present on the previous date, absent now; counted under the previous key.
    gone = prev.join(cur.select("listing_id", "idx"), ["listing_id", "idx"], "left_anti")
    delisted = gone.groupBy("idx", F.col("prev_key").alias("city_key")).agg(F.count(F.lit(1)).alias("delisted"))
    out = null_safe_join(active, delisted, ("idx", "city_key"), "left")
    return out.join(dates, "idx").select(
        "extracted_date", "city_key", "active", "new",
        F.coalesce("delisted", F.lit(0)).cast("bigint").alias("delisted"),
    )


def listing_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of listings still on the market after each number of months, per city (Kaplan-Meier estimate).

    Listings of the first snapshot are left out, as nobody knows when they
    started; those still listed on the last one count as at risk up to their
    present age, but not as gone.
    """
    states, dates = states_and_dates(_records(spark, root), city=jv.text(F.col("doc"), "$.listing.address.city"))
    last = dates.agg(F.max("idx").alias("last_idx"))
    lives = states.join(dates, "extracted_date").groupBy("listing_id").agg(
        F.min("idx").alias("first"), F.max("idx").alias("last"), F.min_by("city", "idx").alias("city")).where("first > 0")
    ages = lives.join(F.broadcast(last), F.lit(True)).groupBy(  # one row
        text_key(F.col("city")).alias("city_key"), (F.col("last") - F.col("first") + 1).alias("month")).agg(
        F.count("*").alias("n"), F.count_if(F.col("last") < F.col("last_idx")).alias("gone"))
    every_month = ages.groupBy("city_key").agg(F.max("month").alias("top")).select(
        "city_key", F.explode(F.sequence(F.lit(1), F.col("top").cast("int"))).alias("month"))
    counts = null_safe_join(every_month, ages, ("city_key", "month"), "left").fillna(0, ["n", "gone"])
    # Rows per city are bounded by the number of snapshot dates.
    by_month = Window.partitionBy("city_key").orderBy("month")
    at_risk = F.sum("n").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return counts.withColumn("at_risk", at_risk).select(
        "city_key", "month", "at_risk", "gone",
        F.product(1 - F.col("gone") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"))


def rental_yield(spark: SparkSession, root: str) -> DataFrame:
    """Median gross rental yield per city key and date, from listings offered both ways."""
    recs = _records(spark, root)
    offers = F.try_variant_get(F.col("doc"), "$.listing.pricingInfos", "array<variant>")

    def first_price(kind: str):
        hit = F.filter(offers, lambda o: F.try_variant_get(o, "$.businessType", "string") == kind)
        return jv.number(F.try_variant_get(F.try_element_at(hit, F.lit(1)), "$.price", "variant"), "double")

    st = listing_states(
        recs, sale=first_price("SALE"), rent=first_price("RENTAL"), city=jv.text(F.col("doc"), "$.listing.address.city")
    )
    y = st.where((F.col("sale") > 0) & (F.col("rent") > 0)).select(
        "extracted_date", text_key(F.col("city")).alias("city_key"),
        (F.lit(12.0) * F.col("rent") / F.col("sale")).alias("yield"),
    )
    keys = ("extracted_date", "city_key")
    stats = y.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    meds = group_medians(y, keys, {"median_yield": F.col("yield")})
    return null_safe_join(stats, meds, keys, "left").select(*keys, "listings", "median_yield")


def listing_geocode_drift(spark: SparkSession, root: str, min_jump_m: float = 100.0) -> DataFrame:
    """Jumps above ``min_jump_m`` between a listing's consecutive positioned dates."""
    recs = _records(spark, root)
    st = listing_states(
        recs,
        lat=jv.json_number(jv.at(F.col("doc"), "$.listing.address.point.lat")),
        lon=jv.json_number(jv.at(F.col("doc"), "$.listing.address.point.lon")),
    ).where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    # Rows per listing are bounded by the number of snapshot dates.
    w = Window.partitionBy("listing_id").orderBy("extracted_date")
    paired = st.select(
        "listing_id", "extracted_date", "lat", "lon",
        F.lag("extracted_date").over(w).alias("prev_date"),
        F.lag("lat").over(w).alias("prev_lat"),
        F.lag("lon").over(w).alias("prev_lon"),
    ).where(F.col("prev_date").isNotNull())
    dist = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return paired.withColumn("distance_m", dist).where(F.col("distance_m") > min_jump_m).select(
        "listing_id", "extracted_date", "prev_date", "distance_m", "lat", "lon", "prev_lat", "prev_lon"
    )


def listing_price_cuts(spark: SparkSession, root: str, min_cut: float = 0.0) -> DataFrame:
    """Asking-price cuts between a listing's consecutive appearances.

    One row per listing and date whose numeric price is below the price at
    the listing's previous appearance (gaps allowed), with the cut as a share
    of the old price; ``min_cut`` keeps only larger cuts.
    """
    states, dates = _priced(_records(spark, root))
    # Rows per listing are bounded by the number of snapshot dates.
    w = Window.partitionBy("listing_id").orderBy("extracted_date")
    paired = states.select(
        "listing_id", "extracted_date", F.col("price").alias("new_price"),
        F.lag("extracted_date").over(w).alias("prev_date"), F.lag("price").over(w).alias("old_price"),
    )
    cut = (F.col("old_price") - F.col("new_price")).cast("double") / F.col("old_price").cast("double")
    return paired.where(
        (F.col("old_price") > 0) & (F.col("new_price") < F.col("old_price")) & (cut > min_cut)
    ).select("listing_id", "extracted_date", "prev_date", "old_price", "new_price", cut.alias("cut_share"))
