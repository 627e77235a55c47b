"""Stored tables maintained by merging one snapshot date at a time.

* Current state: one row per listing with its latest known state.  Each
  stored row keeps the set of dates the listing was seen, so merging a date
  twice, or dates out of order, gives the same table.
* Price history: the per-date listing states are stored (one folder per
  date, replaced on a rerun) and the versions are derived from them, so a
  merged date closes and opens versions and a rerun changes nothing.

Tables are versioned folders ``<store>/v=<n>``; a merge writes version
``n + 1`` from version ``n``, so a failed merge never damages the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.operators.states import snapshot_dates
from praia.plans.history import scd2_versions
from praia.sources.lake import folder_values, is_committed

CURRENT_SCHEMA = (
    "listing_id string, dates array<date>, last_seen date, price decimal(14,2), "
    "city string, neighborhood string, href string"
)


def _latest_version(spark: SparkSession, store: str) -> int | None:
    versions = sorted((int(v) for v in folder_values(spark, store, "v") if v.isdigit()), reverse=True)
    return next((v for v in versions if is_committed(spark, f"{store.rstrip('/')}/v={v}")), None)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current-state table as one row per listing."""
    n = _latest_version(spark, store)
    if n is None:
        t = spark.createDataFrame([], CURRENT_SCHEMA)
    else:
        t = spark.read.parquet(f"{store.rstrip('/')}/v={n}")
    return t.select(
        "listing_id", F.array_min("dates").alias("first_seen"), "last_seen",
        F.size("dates").cast("bigint").alias("dates_seen"), "price", "city", "neighborhood", "href",
    )


def merge_current(spark: SparkSession, store: str, date_states: DataFrame) -> int:
    """Merge one date's listing states into the current-state table; returns the new version.

    ``date_states`` holds ``listing_id, extracted_date, price, city,
    neighborhood, href`` for a single date.
    """
    n = _latest_version(spark, store)
    old = spark.createDataFrame([], CURRENT_SCHEMA) if n is None else spark.read.parquet(f"{store.rstrip('/')}/v={n}")
    new = date_states.select(
        "listing_id", F.col("extracted_date").alias("d"), F.col("price").alias("n_price"),
        F.col("city").alias("n_city"), F.col("neighborhood").alias("n_neighborhood"), F.col("href").alias("n_href"),
    )
    j = old.join(new, "listing_id", "full_outer")
    take_new = F.col("d").isNotNull() & (F.col("last_seen").isNull() | (F.col("d") >= F.col("last_seen")))
    pick = lambda n_col, o_col: F.when(take_new, F.col(n_col)).otherwise(F.col(o_col))
    merged = j.select(
        "listing_id",
        F.array_sort(F.array_distinct(F.concat(
            F.coalesce("dates", F.array().cast("array<date>")),
            F.when(F.col("d").isNotNull(), F.array("d")).otherwise(F.array().cast("array<date>")),
        ))).alias("dates"),
        F.when(take_new, F.col("d")).otherwise(F.col("last_seen")).alias("last_seen"),
        pick("n_price", "price").alias("price"), pick("n_city", "city").alias("city"),
        pick("n_neighborhood", "neighborhood").alias("neighborhood"), pick("n_href", "href").alias("href"),
    )
    version = 0 if n is None else n + 1
    merged.write.mode("overwrite").parquet(f"{store.rstrip('/')}/v={version}")
    return version


def merge_history_date(states_store: str, date_states: DataFrame, date: dt.date) -> None:
    """Store one date's ``listing_id, extracted_date, price`` states, replacing a rerun's.

    A row without listing id marks the date, so a snapshot whose records all
    lack an id still counts as one in which no listing was seen.
    """
    mark = date_states.sparkSession.createDataFrame([(date,)], "extracted_date date")
    rows = date_states.select("listing_id", "price", "extracted_date").unionByName(mark, allowMissingColumns=True)
    (rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("extracted_date").parquet(states_store))


def read_history(spark: SparkSession, states_store: str) -> DataFrame:
    """Price versions derived from every stored date."""
    st = spark.read.parquet(states_store)
    return scd2_versions(st.where("listing_id is not null"), snapshot_dates(st))
