"""The raw layer: landed text lines and the JSON records they hold.

A landed object is a text file with one record per line.  Older objects end
every line with a comma; newer ones are plain JSON Lines.  Files may start
with a byte-order mark, hold blank lines, a cut last line or stray
fragments.  This module turns lines into records (and rejects) under one
set of rules so every job agrees on what a record is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from praia.functions import jsonvalue as jv
from praia.functions.text import clean_line, is_json_object

LINE_COLUMNS = ("object_key", "extracted_date", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (the cleaned line) and ``is_record`` to raw lines.

    Blank lines (empty after cleaning) are dropped here.
    """
    cleaned = lines.select(*LINE_COLUMNS, clean_line(F.col("line")).alias("text"))
    return cleaned.where(F.col("text") != "").withColumn("is_record", is_json_object(F.col("text")))


def records(lines: DataFrame) -> DataFrame:
    """One row per raw record: ``object_key, extracted_date, text, doc``.

    ``text`` is the record's JSON text and ``doc`` its parsed VARIANT.
    Repeated lines stay repeated.  Validation and parsing run once per line
    inside a generator (zero or one row out), so the optimizer cannot copy
    the text work into a pushed-down filter.  If an object repeats a key, its
    last value counts.
    """
    jv.accept_repeated_keys(lines.sparkSession)
    cleaned = lines.select("object_key", "extracted_date", clean_line(F.col("line")).alias("text"))
    t = F.col("text")
    one = F.array(F.struct(t.alias("text"), jv.parse_json(t).alias("doc")))
    none = F.array().cast("array<struct<text:string,doc:variant>>")
    return cleaned.select("object_key", "extracted_date", F.inline(F.when(is_json_object(t), one).otherwise(none)))


def rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, unchanged."""
    cleaned = lines.select(*LINE_COLUMNS, clean_line(F.col("line")).alias("text"))
    t = F.col("text")
    bad = (t != "") & ~is_json_object(t)
    kept = F.when(bad, F.array(F.col("line"))).otherwise(F.array().cast("array<string>"))
    return cleaned.select("object_key", "extracted_date", F.explode(kept).alias("line"))


def listing_id(doc: Column) -> Column:
    """``listing.id`` as text when non-empty, else null."""
    t = jv.text(doc, "$.listing.id")
    return F.when(t != "", t)


def account_id(doc: Column) -> Column:
    return jv.text(doc, "$.account.id")


def search_of_object(object_key: Column) -> Column:
    """The search a landed object belongs to: its file name between ``feed_`` and the last ``_``."""
    name = F.regexp_extract(object_key, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"^.*?feed_(.*)_[^_]*$", 1)


def first_offer_price(doc: Column, to: str = jv.MONEY) -> Column:
    """Price of the first ``listing.pricingInfos`` element when numeric."""
    return jv.number(jv.at(doc, "$.listing.pricingInfos[0].price"), to)
