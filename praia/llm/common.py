"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from praia.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Cuts lineage like a checkpoint, survives lost executors, and is smaller on disk.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(name: str = "text") -> Column:
    """The column's UTF-8 bytes; a missing text has none."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"").cast("binary")).alias(name)


def sized_partitions(df: DataFrame, size: Column, bytes_each: int) -> int:
    """How many partitions of about ``bytes_each`` the summed ``size`` of all rows needs."""
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return int(max(1, -(-total // bytes_each)))


def arrow_map(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str, slice_rows: int = 2048) -> DataFrame:
    """Apply ``rows`` to slices of Arrow batches; it returns a dict of equally long columns."""
    kinds = df.sparkSession.createDataFrame([], schema).schema
    names = kinds.fieldNames()
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                made = rows(batch.slice(at, slice_rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[n], type=arrow.field(n).type) for n in names], schema=arrow)

    return df.mapInArrow(run, kinds)


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links ``a[i] - b[i]`` by one link from every node to the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for side in (i, j, label[i], label[j]):  # nodes and their present roots
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
