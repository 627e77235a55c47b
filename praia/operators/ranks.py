"""Row numbers within groups of any size.

A window function puts a whole group into one task.  Here the rows of all
groups are sorted across tasks, numbered inside each task's range, and moved up
by the rows that earlier ranges hold of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from praia.operators.joins import null_safe_join
from praia.session import cut_lineage


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name``: each row's place, from 1, among the rows with the same ``keys`` (null is a key too).

    Rows that tie in ``order`` follow each other in no set order; an ``order``
    that tells most rows apart keeps the tasks even.
    """
    keys, first = list(keys), [F.col(k).asc() for k in keys]
    # Stored, as another run of the sort may cut its ranges elsewhere.
    ranges = cut_lineage(df.repartitionByRange(*first, *order).withColumn("_range", F.spark_partition_id()))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = ranges.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = null_safe_join(ranges.withColumn(name, inside), before, [*keys, "_range"])
    return placed.select(*df.columns, (F.col(name) + F.col("_before")).alias(name))
