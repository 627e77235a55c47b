"""Audits of the raw layer: what the landed records hold and how dirty they are.

Every query reads ``landed_lines`` and applies the shared record rules of
:mod:`praia.sources.raw_lines`.  Counting is per record, repeats included,
unless a query says otherwise.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia import tables
from praia.functions import jsonvalue as jv
from praia.functions.text import NUMBER, mark_number_tokens, restore_number_tokens, text_key
from praia.jobs.raw import read_rewritten, rewrite_jsonl
from praia.operators.ranks import numbered
from praia.session import cut_lineage, scratch_path
from praia.sources import raw_lines
from praia.sources.raw_lines import account_id, listing_id, search_of_object


def _records(spark: SparkSession, root: str) -> DataFrame:
    return raw_lines.records(tables.read(spark, root, "landed_lines"))


def _position_fault(d: Column) -> Column:
    """No usable position: lat/lon not finite numbers (numeric strings allowed), or both 0."""
    lat = jv.number(jv.at(d, "$.listing.address.point.lat"))
    lon = jv.number(jv.at(d, "$.listing.address.point.lon"))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    usable = finite(lat) & finite(lon) & ~((lat == 0) & (lon == 0))
    return ~F.coalesce(usable, F.lit(False))


def account_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser account: records lacking a usable price, area or position."""
    d = F.col("doc")
    flags = _records(spark, root).select(
        account_id(d).alias("account_id"),
        (~jv.is_numeric(jv.at(d, "$.listing.pricingInfos[0].price"))).alias("no_price"),
        (~jv.is_numeric(jv.at(d, "$.listing.usableAreas[0]"))).alias("no_area"),
        _position_fault(d).alias("no_position"),
    )
    agg = flags.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("no_price").alias("no_price"),
        F.count_if("no_area").alias("no_area"),
        F.count_if("no_position").alias("no_position"),
        F.count_if(F.col("no_price") | F.col("no_area") | F.col("no_position")).alias("bad"),
    )
    return agg.select(
        "account_id", "records", "no_price", "no_area", "no_position",
        (F.col("bad") / F.col("records")).alias("bad_share"),
    )


def advertiser_share(spark: SparkSession, root: str) -> DataFrame:
    """Per date and account: distinct listings, share of the date's listings, rank."""
    d = F.col("doc")
    pairs = cut_lineage(_records(spark, root).select(
        "extracted_date", listing_id(d).alias("listing_id"), account_id(d).alias("account_id")
    ).where(F.col("listing_id").isNotNull() & F.col("account_id").isNotNull()).distinct())
    per_acc = pairs.groupBy("extracted_date", "account_id").agg(F.countDistinct("listing_id").alias("listings"))
    per_date = pairs.groupBy("extracted_date").agg(F.countDistinct("listing_id").alias("total"))
    ranked = numbered(per_acc, ["extracted_date"], [F.desc("listings"), F.asc("account_id")])
    return ranked.join(per_date, "extracted_date").select(
        "extracted_date", "account_id", "listings",
        (F.col("listings") / F.col("total")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


# Raw numeric fields audited for cast failures: (field name, JSON path).
CAST_FIELDS = (
    ("price", "$.listing.pricingInfos[0].price"),
    ("monthlyCondoFee", "$.listing.pricingInfos[0].monthlyCondoFee"),
    ("yearlyIptu", "$.listing.pricingInfos[0].yearlyIptu"),
    ("bedrooms", "$.listing.bedrooms[0]"),
    ("bathrooms", "$.listing.bathrooms[0]"),
    ("suites", "$.listing.suites[0]"),
    ("parkingSpaces", "$.listing.parkingSpaces[0]"),
)


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per date and field: present values, and those that are not numeric."""
    d = F.col("doc")
    scalars = F.array(*[F.struct(F.lit(n).alias("field"), jv.at(d, p).alias("v")) for n, p in CAST_FIELDS])
    areas = F.transform(
        F.coalesce(F.try_variant_get(d, "$.listing.usableAreas", "array<variant>"), F.array().cast("array<variant>")),
        lambda v: F.struct(F.lit("area").alias("field"), v.alias("v")),
    )
    vals = _records(spark, root).select("extracted_date", F.explode(F.concat(scalars, areas)).alias("x"))
    v = F.col("x.v")
    present = vals.where(v.isNotNull() & ~jv.is_json_null(v))
    agg = present.groupBy("extracted_date", F.col("x.field").alias("field")).agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(~jv.is_numeric(v)).alias("failures")
    )
    return agg.where(F.col("failures") > 0)


def coordinate_state(d: Column) -> Column:
    """missing / text / nan / zero / ok for ``listing.address.point``."""
    point = jv.at(d, "$.listing.address.point")
    lat, lon = jv.at(d, "$.listing.address.point.lat"), jv.at(d, "$.listing.address.point.lon")
    absent = lambda v: v.isNull() | jv.is_json_null(v)
    lat_n, lon_n = jv.json_number(lat), jv.json_number(lon)
    return (
        F.when(absent(point) | absent(lat) | absent(lon), "missing")
        .when(jv.is_json_string(lat) | jv.is_json_string(lon), "text")
        .when(F.coalesce(F.isnan(lat_n), F.lit(False)) | F.coalesce(F.isnan(lon_n), F.lit(False)), "nan")
        .when((lat_n == 0) & (lon_n == 0), "zero")
        .otherwise("ok")
    )


def coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records per date by the state of their coordinates."""
    st = _records(spark, root).select("extracted_date", coordinate_state(F.col("doc")).alias("state"))
    return st.groupBy("extracted_date", "state").agg(F.count(F.lit(1)).alias("records"))


def distinct_listings_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct listings per city key and date, from HLL sketches.

    Sketches are built per raw city spelling (cheap, mergeable), the few
    spellings are keyed, and sketches of one key are unioned; no exact
    distinct set is ever held.
    """
    d = F.col("doc")
    ids = _records(spark, root).select(
        "extracted_date", jv.text(d, "$.listing.address.city").alias("city"), listing_id(d).alias("listing_id")
    ).where(F.col("listing_id").isNotNull())
    per_spelling = ids.groupBy("extracted_date", "city").agg(F.hll_sketch_agg("listing_id", lg_k).alias("s"))
    keyed = per_spelling.withColumn("city_key", text_key(F.col("city")))
    merged = keyed.groupBy("extracted_date", "city_key").agg(F.hll_union_agg("s").alias("s"))
    return merged.select("extracted_date", "city_key", F.hll_sketch_estimate("s").alias("approx_listings"))


def neighborhood_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each exact neighborhood spelling with its normalised key, records and dates."""
    d = F.col("doc")
    v = jv.at(d, "$.listing.address.neighborhood")
    spell = _records(spark, root).where(jv.is_json_string(v)).select(
        "extracted_date", jv.text(d, "$.listing.address.neighborhood").alias("variant")
    )
    agg = spell.groupBy("variant").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("extracted_date").alias("dates")
    )
    return agg.select("variant", text_key(F.col("variant")).alias("neighborhood_key"), "records", "dates")


def offer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per date: how often the first-offer rule would pick the wrong money."""
    d = F.col("doc")
    offers = F.try_variant_get(d, "$.listing.pricingInfos", "array<variant>")
    btype = lambda o: F.try_variant_get(o, "$.businessType", "string")
    fee = lambda o: F.try_variant_get(o, "$.monthlyCondoFee", "variant")
    has_fee = lambda o: fee(o).isNotNull() & ~jv.is_json_null(fee(o))
    later = F.slice(offers, 2, F.greatest(F.size(offers), F.lit(1)))
    rec = _records(spark, root).select(
        "extracted_date",
        (offers.isNull() | (F.size(offers) == 0)).alias("no_offers"),
        (F.size(offers) > 0).alias("has_offers"),
        F.coalesce(btype(F.get(offers, 0)) == "SALE", F.lit(False)).alias("first_sale"),
        F.coalesce(F.exists(later, lambda o: btype(o) == "SALE"), F.lit(False)).alias("sale_later"),
        F.coalesce(has_fee(F.get(offers, 0)), F.lit(False)).alias("first_fee"),
        F.coalesce(F.exists(later, has_fee), F.lit(False)).alias("fee_later"),
    )
    first_not_sale = F.col("has_offers") & ~F.col("first_sale")
    return rec.groupBy("extracted_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("no_offers").alias("no_offers"),
        F.count_if(first_not_sale).alias("first_not_sale"),
        F.count_if(first_not_sale & F.col("sale_later")).alias("sale_later"),
        F.count_if(F.col("has_offers") & ~F.col("first_fee") & F.col("fee_later")).alias("fee_later"),
    )


def raw_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per date: objects, lines, distinct lines, records, listings and double landings.

    Distinct lines are counted on a SHA-256 digest of the line, so the
    shuffle carries 64 characters per line instead of the whole text.
    """
    lines = tables.read(spark, root, "landed_lines")
    objects = lines.groupBy("extracted_date").agg(F.countDistinct("object_key").alias("objects"))
    classified = raw_lines.classify_lines(lines)
    line_stats = classified.groupBy("extracted_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("object_key", F.sha2("line", 256)).alias("distinct_lines"),
    )
    recs = classified.where("is_record").select(
        "extracted_date", listing_id(jv.parse_json(F.col("text"))).alias("listing_id")
    )
    rec_stats = recs.groupBy("extracted_date").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("listing_id").alias("listings")
    )
    per_search = lines.select("extracted_date", search_of_object(F.col("object_key")).alias("search"), "object_key")
    doubled = per_search.groupBy("extracted_date", "search").agg(F.countDistinct("object_key").alias("n")).groupBy(
        "extracted_date"
    ).agg(F.count_if(F.col("n") > 1).alias("double_landed"))
    out = objects.join(line_stats, "extracted_date", "left").join(rec_stats, "extracted_date", "left").join(
        doubled, "extracted_date", "left"
    )
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select(
        "extracted_date", "objects", z("lines").alias("lines"), z("distinct_lines").alias("distinct_lines"),
        z("records").alias("records"), z("listings").alias("listings"),
        (z("records") - z("listings")).alias("repeated_records"), z("double_landed").alias("double_landed"),
    )


# Allowed values of the feed's search scope.
SCOPE_CITY = "Vila do Mar"
SCOPE_STATE = "Costa Sul"
SCOPE_SUBTYPES = ("DUPLEX", "LOFT", "STUDIO", "TRIPLEX")


def in_scope(d: Column, city: str = SCOPE_CITY, state: str = SCOPE_STATE,
             subtypes: tuple[str, ...] = SCOPE_SUBTYPES) -> Column:
    """The feed request's scope as a predicate over a record."""
    arr = lambda p: F.try_variant_get(d, p, "array<string>")
    offers = F.try_variant_get(d, "$.listing.pricingInfos", "array<variant>")
    subs = jv.at(d, "$.listing.unitSubTypes")
    subs_arr = arr("$.listing.unitSubTypes")
    subs_ok = subs.isNull() | jv.is_json_null(subs) | (F.size(subs_arr) == 0) | F.arrays_overlap(
        subs_arr, F.array(*[F.lit(s) for s in subtypes])
    )
    cond = (
        (jv.text(d, "$.listing.address.city") == city)
        & (jv.text(d, "$.listing.address.state") == state)
        & F.exists(offers, lambda o: F.try_variant_get(o, "$.businessType", "string") == "SALE")
        & F.array_contains(arr("$.listing.unitTypes"), "APARTMENT")
        & F.array_contains(arr("$.listing.usageTypes"), "RESIDENTIAL")
        & (jv.text(d, "$.listing.listingType") == "USED")
        & subs_ok
    )
    return F.coalesce(cond, F.lit(False))


def scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records inside the feed's search scope."""
    d = F.col("doc")
    return _records(spark, root).where(in_scope(d)).select(
        "extracted_date", "object_key", jv.text(d, "$.listing.id").alias("listing_id")
    )


def raw_jsonl_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer rewritten as standard JSON Lines and read back, with each record's source object and date."""
    dest = scratch_path(spark, "jsonl")
    rewrite_jsonl(tables.read(spark, root, "landed_lines"), dest)
    return read_rewritten(spark, dest)


def _count_paths(obj: dict, date, prefix: str, present: Counter, non_null: Counter) -> None:
    for name, value in obj.items():
        path = f"{prefix}{name}"
        present[date, path] += 1
        non_null[date, path] += value is not None
        if isinstance(value, dict):
            _count_paths(value, date, f"{path}.", present, non_null)


def _path_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch of records, how many hold each path: a few hundred rows leave the task, not one per record and path."""
    for batch in batches:
        present, non_null = Counter(), Counter()
        for date, text in zip(batch["extracted_date"], batch["text"]):
            _count_paths(json.loads(text), date, "", present, non_null)
        yield pd.DataFrame([(*key, n, non_null[key]) for key, n in present.items()],
                           columns=["extracted_date", "path", "present", "non_null"])


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date and field path: records holding it, with a non-null value, and share."""
    recs = _records(spark, root).select("extracted_date", "text")
    per_date = recs.groupBy("extracted_date").agg(F.count(F.lit(1)).alias("n"))
    counts = recs.mapInPandas(_path_counts, "extracted_date date, path string, present bigint, non_null bigint")
    agg = counts.groupBy("extracted_date", "path").agg(F.sum("present").alias("present"), F.sum("non_null").alias("non_null"))
    return agg.join(per_date, "extracted_date").select(
        "extracted_date", "path", "present", "non_null", (F.col("present") / F.col("n")).alias("share")
    )


# Fields a feed request keeps (the request's includeFields): top level, then
# those under listing and under account.
MASK_TOP = ("listing", "account", "medias", "accountLink", "link")
MASK_LISTING = (
    "displayAddressType", "amenities", "usableAreas", "constructionStatus", "listingType", "description",
    "title", "unitTypes", "nonActivationReason", "propertyType", "unitSubTypes", "id", "portal",
    "parkingSpaces", "address", "suites", "publicationType", "externalId", "bathrooms", "usageTypes",
    "totalAreas", "advertiserId", "bedrooms", "pricingInfos", "showPrice", "status", "advertiserContact",
    "videoTourLink", "whatsappNumber", "stamps",
)
MASK_ACCOUNT = ("id", "name", "logoUrl", "licenseNumber", "showAddress", "phones")


def include_fields(top=MASK_TOP, listing=MASK_LISTING, account=MASK_ACCOUNT) -> str:
    """The field mask as a request parameter of the listings API."""
    nested = {"listing": listing, "account": account}
    fields = [f"{name}({','.join(nested[name])})" if name in nested else name for name in top]
    return f"search(result(listings({','.join(fields)})),totalCount)"


def field_mask_column(text: Column, top=MASK_TOP, listing=MASK_LISTING, account=MASK_ACCOUNT) -> Column:
    """Each record pruned to the requested nested fields, as JSON text.

    Absent fields stay absent and nulls stay null; a ``listing`` or
    ``account`` that is not an object is kept whole.
    """
    fields = lambda v: F.try_variant_get(v, "$", "map<string,variant>")
    keep = lambda m, names: F.map_filter(m, lambda name, _: name.isin(*names))

    def nested(name: Column, value: Column) -> Column:
        pruned = lambda names: F.coalesce(jv.parse_json(F.to_json(keep(fields(value), names))), value)
        return F.when(name == "listing", pruned(listing)).when(name == "account", pruned(account)).otherwise(value)

    record = fields(jv.parse_json(mark_number_tokens(text, NUMBER)))
    return restore_number_tokens(F.to_json(F.transform_values(keep(record, top), nested)), NUMBER)


def field_mask(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record pruned to the fields the feed request names."""
    return _records(spark, root).select("extracted_date", "object_key", field_mask_column(F.col("text")).alias("masked"))
