"""Bring every pending snapshot date of a lake from raw to curated.

A date is pending when it has raw JSON objects but no committed curated
snapshot (``_SUCCESS``).  Several pending dates run side by side, so that a
small date does not leave the cluster idle; each commits on its own.  A stopped
refresh resumes with the dates still pending, and a refresh right after a
complete one finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from praia.functions.geo import Shoreline
from praia.jobs.layers import run_month, stage_path
from praia.sources.lake import file_names, is_committed, stage_dates

DATES_AT_ONCE = 4


def _is_raw_object(name: str) -> bool:
    """A ``.json`` object in the date folder itself, or a committed part file of the landing job at any depth."""
    *folders, file = name.split("/")
    return (not folders and file.endswith(".json")) or (file.startswith("part-") and "_temporary" not in folders)


def pending_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates of the lake at ``root`` that still need flattening and curation, oldest first."""
    return [d for d in stage_dates(spark, root, "raw") if not is_committed(spark, stage_path(root, "curated", d))
            and any(map(_is_raw_object, file_names(spark, stage_path(root, "raw", d))))]


def refresh(spark: SparkSession, root: str, shoreline: Shoreline, at_once: int = DATES_AT_ONCE) -> list[dt.date]:
    """Process every pending date, ``at_once`` side by side; returns the dates processed.

    If a date fails, the others still complete before its error is raised.
    """
    dates = pending_dates(spark, root)
    month = inheritable_thread_target(spark)(lambda date: run_month(spark, root, date, shoreline))
    with ThreadPool(at_once) as pool:
        pool.map(month, dates, chunksize=1)
    return dates
