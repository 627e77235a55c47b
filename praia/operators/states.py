"""Listing states: one record per listing and snapshot date.

A listing (non-empty ``listing.id`` text) can appear several times on one
date: the feed repeats it, a rerun lands a second object.  Its *state* on a
date is the record with the greatest ``listing.updatedAt`` text (missing
lowest), then the greatest record text.  ``max_by`` keeps only the winner
per key inside each task before the shuffle, so repeats never travel.

Dates form an ordered sequence (the distinct dates holding any record);
history queries compare each date with the one before it by index, which
turns "previous date" into an equi-join instead of a per-listing scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from praia.functions import jsonvalue as jv
from praia.session import cut_lineage
from praia.sources.raw_lines import listing_id


def listing_states(recs: DataFrame, **payload: Column) -> DataFrame:
    """``listing_id, extracted_date`` plus ``payload`` columns from each state.

    ``payload`` maps output names to expressions over the record columns
    (``doc``, ``text``, ``object_key``); they are evaluated per record and
    only the winning record's values are kept.
    """
    d = F.col("doc")
    keyed = recs.select(
        listing_id(d).alias("listing_id"),
        "extracted_date",
        F.struct(jv.text(d, "$.listing.updatedAt").alias("u"), F.col("text").alias("t")).alias("order"),
        F.struct(*[e.alias(n) for n, e in payload.items()]).alias("p") if payload else F.lit(None).alias("p"),
    ).where(F.col("listing_id").isNotNull())
    best = keyed.groupBy("listing_id", "extracted_date").agg(F.max_by("p", "order").alias("p"))
    return best.select("listing_id", "extracted_date", *[F.col(f"p.{n}").alias(n) for n in payload])


def states_and_dates(recs: DataFrame, **payload: Column) -> tuple[DataFrame, DataFrame]:
    """Listing states and the ordered snapshot dates from a single pass over the records.

    The per-key aggregate also keeps one row per date for records without a
    listing id, so dates holding only such records still count.  It is
    checkpointed, so the raw JSON is parsed once however many times the
    history queries reuse the states.
    """
    d = F.col("doc")
    keyed = recs.select(
        listing_id(d).alias("listing_id"),
        "extracted_date",
        F.struct(jv.text(d, "$.listing.updatedAt").alias("u"), F.col("text").alias("t")).alias("order"),
        F.struct(*[e.alias(n) for n, e in payload.items()]).alias("p") if payload else F.lit(None).alias("p"),
    )
    best = keyed.groupBy("listing_id", "extracted_date").agg(F.max_by("p", "order").alias("p"))
    best = cut_lineage(best.select("listing_id", "extracted_date", *[F.col(f"p.{n}").alias(n) for n in payload]))
    states = best.where(F.col("listing_id").isNotNull())
    return states, snapshot_dates(best)


def snapshot_dates(recs: DataFrame) -> DataFrame:
    """Ordered dates holding any record: ``extracted_date, idx`` (0-based).

    One row per snapshot date (monthly), so the single-partition window
    runs over a calendar-sized table.
    """
    dates = recs.select("extracted_date").distinct()
    return dates.select("extracted_date", (F.row_number().over(Window.orderBy("extracted_date")) - 1).alias("idx"))


def indexed(states: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach each state's date index."""
    return states.join(dates, "extracted_date")


def same_value(a: Column, b: Column) -> Column:
    """Equality where null equals only null."""
    return a.eqNullSafe(b)
