"""Jobs that write the raw layer.

* :func:`land_replies` lands the accepted API replies of each run date as
  standard JSON Lines, one folder per search.
* :func:`rewrite_jsonl` rewrites legacy raw objects (lines ending in commas)
  as JSON Lines, one output folder per source object.

Both replace only the dates they write, so reruns replace instead of appending.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.plans.feed_audit import landed_records
from praia.session import scratch_path
from praia.sources import raw_lines
from praia.sources.feed import accepted_replies

DATES_AT_ONCE = 4


def land_replies(pages: DataFrame, dest_root: str, offset_cap: int | None = None) -> None:
    """Write every accepted reply's listings under ``<dest>/extracted_date=<run>/search=<id>/``.

    Each run date with an accepted reply is replaced whole: a search that no
    longer has records leaves no folder behind.  Dates whose requests all
    failed keep what was landed before.
    """
    spark = pages.sparkSession
    # The layer can be read even if nothing was ever accepted.
    spark.createDataFrame([], "value string").write.mode("append").text(dest_root)
    runs = accepted_replies(pages, offset_cap).where("run_date is not null").select("run_date").distinct()
    replace_dates(landed_records(pages, offset_cap), sorted(r.run_date for r in runs.collect()), dest_root)


def replace_dates(records: DataFrame, dates: list[dt.date], dest_root: str) -> None:
    """Replace the raw folders of ``dates`` with their landed ``records``, in page order.

    The records are computed once and staged by date.  Ranges of search and
    offset are dealt to tasks, so one large search is written by several.
    """
    spark, stage = records.sparkSession, scratch_path(records.sparkSession, "landing")
    order = ("search", "request_offset", "position")
    rows = records.select("run_date", F.col("search_id").alias("search"), "request_offset", "position",
                          F.col("record").alias("value"))
    rows.write.partitionBy("run_date").parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)

    def write(date: dt.date) -> None:
        day = staged.where(F.col("run_date") == F.lit(date)).repartitionByRange(*order).sortWithinPartitions(*order)
        _replace_date(day.select("search", "value"), date, dest_root)

    _side_by_side(write, dates)


def _replace_date(rows: DataFrame, date: dt.date, dest_root: str) -> None:
    """Replace one date's folder by text files, with one folder per value of the first column."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(rows.columns[0]).text(f"{dest_root.rstrip('/')}/extracted_date={date}"))


def _side_by_side(write: Callable[[dt.date], None], dates: list[dt.date]) -> None:
    """Dates are small next to a cluster: write several at a time."""
    with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
        list(pool.map(write, dates))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw records back as ``extracted_date, search, record``."""
    kinds = "value string, extracted_date date, search string"  # search ids keep their spelling
    return spark.read.schema(kinds).text(root).select("extracted_date", "search", F.col("value").alias("record"))


def rewrite_jsonl(lines: DataFrame, dest_root: str) -> None:
    """Rewrite raw lines as JSON Lines: one folder per source object below its date.

    Only records are written (cleaned of byte-order mark, padding and the
    trailing comma); other lines are left out.  Objects are told apart by their
    whole key.  Dates present in ``lines`` are replaced whole, so an object that
    is gone from a rerun leaves nothing behind; other dates are kept.  A large
    object is written by several tasks.
    """
    spark, stage = lines.sparkSession, scratch_path(lines.sparkSession, "rewrite")
    spark.createDataFrame([], "value string").write.mode("append").text(dest_root)  # readable even without records
    recs = raw_lines.records(lines).select("extracted_date", "object_key", F.col("text").alias("value"))
    recs.write.partitionBy("extracted_date").parquet(stage)
    staged = spark.read.schema(recs.schema).parquet(stage)
    dates = sorted(r.extracted_date for r in lines.select("extracted_date").distinct().collect())
    _side_by_side(lambda date: _replace_date(
        staged.where(F.col("extracted_date") == F.lit(date)).select("object_key", "value").hint("rebalance", "object_key"),
        date, dest_root), dates)


def read_rewritten(spark: SparkSession, root: str) -> DataFrame:
    """Rewritten records as ``object_key, extracted_date, record``."""
    kinds = "value string, extracted_date date, object_key string"
    return spark.read.schema(kinds).text(root).select("object_key", "extracted_date", F.col("value").alias("record"))
