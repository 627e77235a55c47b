"""The lake's layer transformations as queries over the stored tables.

* ``flatten_snapshot``: raw lines to processed rows.
* ``curate_snapshot``: processed rows to curated rows.
* ``raw_to_curated``: both, as the monthly chain runs them.
* ``raw_rejects``: raw lines that are not records, for quarantine.

The write jobs in :mod:`praia.jobs` run the same transformations per date
and land them in the lake; these functions return the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from praia import tables
from praia.functions.geo import Shoreline
from praia.operators.curate import curate
from praia.operators.flatten import flatten_records
from praia.sources import raw_lines


def flatten_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record of ``landed_lines`` flattened to processed rows."""
    lines = tables.read(spark, root, "landed_lines")
    return flatten_records(raw_lines.records(lines))


def curate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every ``flat_listing_rows`` row enriched with the curated features."""
    flat = tables.read(spark, root, "flat_listing_rows")
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    return curate(flat, shore)


def raw_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines flattened then enriched, for every date at once."""
    shore = Shoreline(tables.read(spark, root, "shoreline_points"))
    return curate(flatten_snapshot(spark, root), shore)


def raw_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that are neither blank nor one JSON object."""
    return raw_lines.rejects(tables.read(spark, root, "landed_lines"))
