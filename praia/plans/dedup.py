"""Finding the same apartment posted more than once.

* ``cross_posted_groups``: listings linked by a shared address or exact
  position (and equal area), grouped into connected components.
* ``duplicate_descriptions``: pairs of listings whose descriptions are near
  copies, found with MinHash locality-sensitive hashing and verified with
  the exact Jaccard similarity of their word 3-shingles.

* ``apartment_offers``: the market of the latest date with such groups merged.

All use each listing's state on its latest date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from praia import tables
from praia.functions import jsonvalue as jv
from praia.functions.geo import is_finite
from praia.functions.text import nfc, text_key, trim_ws
from praia.operators.components import connected_components
from praia.operators.minhash import near_duplicate_pairs, shingle_hashes
from praia.operators.states import listing_states, states_and_dates
from praia.sources import raw_lines


def _at_last_sight(states: DataFrame) -> DataFrame:
    """Each listing's state on the latest date it appears, from states per date."""
    rest = [c for c in states.columns if c != "listing_id"]
    return states.groupBy("listing_id").agg(F.max_by(F.struct(*rest), "extracted_date").alias("s")).select("listing_id", "s.*")


def _latest_states(spark: SparkSession, root: str, **payload: Column) -> DataFrame:
    return _at_last_sight(listing_states(raw_lines.records(tables.read(spark, root, "landed_lines")), **payload))


def numeric_order(listing_id: Column) -> Column:
    """Sort key putting decimal-digit ids in numeric order."""
    dec = listing_id.try_cast("decimal(38,0)")
    return F.struct(dec.isNull().alias("not_numeric"), dec.alias("n"), listing_id.alias("id"))


def _place_fields() -> dict[str, Column]:
    """What tells one apartment from another."""
    d = F.col("doc")
    return dict(
        area=jv.number(jv.at(d, "$.listing.usableAreas[0]"), "double"),
        city=jv.text(d, "$.listing.address.city"),
        street=jv.text(d, "$.listing.address.street"),
        number=jv.text(d, "$.listing.address.streetNumber"),
        lat=jv.json_number(jv.at(d, "$.listing.address.point.lat")),
        lon=jv.json_number(jv.at(d, "$.listing.address.point.lon")),
    )


def cross_posted_groups(spark: SparkSession, root: str) -> DataFrame:
    """Listings describing one apartment, as components of shared address or position."""
    return posted_groups(_latest_states(spark, root, **_place_fields()))


def posted_groups(states: DataFrame) -> DataFrame:
    """``listing_id, group_id, size`` of listings with equal area that share an address or an exact position."""
    st = states.where(F.col("area").isNotNull())
    st = st.select(
        numeric_order(F.col("listing_id")).alias("node"), "area",
        text_key(F.col("city")).alias("city_key"), text_key(F.col("street")).alias("street_key"),
        trim_ws(F.col("number")).alias("number"), "lat", "lon",
    )
    by_address = st.where(
        F.col("city_key").isNotNull() & F.col("street_key").isNotNull() & F.col("number").isNotNull()
        & (F.col("number") != "S/N")
    ).select("node", F.struct("area", "city_key", "street_key", "number").alias("k"))
    by_point = st.where(
        is_finite(F.col("lat")) & is_finite(F.col("lon")) & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    ).select("node", F.struct("area", "lat", "lon").alias("k"))

    def star_edges(keyed: DataFrame) -> DataFrame:
        # Link every member of a key group to the group's smallest member:
        # the same components as all pairs, with one edge per member.
        hub = keyed.groupBy("k").agg(F.min("node").alias("hub"))
        return keyed.join(hub, "k").where(F.col("node") != F.col("hub")).select(
            F.col("node").alias("src"), F.col("hub").alias("dst")
        )

    edges = star_edges(by_address).unionByName(star_edges(by_point))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node.id").alias("listing_id"), F.col("component.id").alias("group_id"), "size"
    )


def apartment_offers(spark: SparkSession, root: str) -> DataFrame:
    """Every apartment on the latest date once, with its adverts, advertisers, price range and cheapest advert.

    Adverts of one apartment are those that :func:`posted_groups` joins over all
    dates.  Prices of zero or less and prices that are not numbers count as missing.
    """
    d = F.col("doc")
    price = raw_lines.first_offer_price(d)
    by_date, dates = states_and_dates(
        raw_lines.records(tables.read(spark, root, "landed_lines")),
        **_place_fields(), account=raw_lines.account_id(d), price=F.when(price > 0, price))
    latest = dates.agg(F.max("extracted_date").alias("extracted_date"))
    adverts = by_date.join(F.broadcast(latest), "extracted_date").select("listing_id", "account", "price")  # one date
    known = adverts.join(posted_groups(_at_last_sight(by_date)), "listing_id", "left")
    cheapest = F.min(F.when(F.col("price").isNotNull(), F.struct("price", "listing_id")))
    return known.groupBy(F.coalesce("group_id", "listing_id").alias("apartment_id")).agg(
        F.count("*").alias("adverts"), F.countDistinct("account").alias("advertisers"),
        cheapest.alias("low"), F.max("price").alias("max_price"),
    ).select("apartment_id", "adverts", "advertisers", F.col("low.price").alias("min_price"), "max_price",
             F.col("low.listing_id").alias("cheapest_id"))


def duplicate_descriptions(spark: SparkSession, root: str, min_jaccard: float = 0.8,
                           bands: int = 16, rows_per_band: int = 8) -> DataFrame:
    """Pairs of listings whose descriptions are near copies (exact Jaccard ≥ ``min_jaccard``)."""
    d = F.col("doc")
    st = _latest_states(spark, root, description=jv.text(d, "$.listing.description"))
    # NFC runs in Python, so it is projected before the shingling lambdas.
    normalized = st.select(numeric_order(F.col("listing_id")).alias("node"), nfc(F.col("description")).alias("t"))
    docs = normalized.select("node", shingle_hashes(F.col("t")).alias("shingles")).where(F.size("shingles") > 0)
    pairs = near_duplicate_pairs(docs, "node", "shingles", min_jaccard, bands, rows_per_band)
    return pairs.select(
        F.col("a.id").alias("listing_a"), F.col("b.id").alias("listing_b"), "jaccard"
    )
