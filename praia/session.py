"""Session-level helpers: where jobs may keep intermediate state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that cut lineage, keep streaming progress or stage tables write
    under this folder.  It comes from ``spark.checkpoint.dir`` (or a
    checkpoint folder set on the SparkContext); callers own it, so on a
    cluster it must be storage every executor can reach.  Only a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an s3a:// or hdfs:// prefix) before running this job"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="praia-work-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work folder for one run's state."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so iterative plans stay short.

    Uses ``checkpoint()`` (written to the shared checkpoint folder), which
    survives executor loss, unlike local checkpoints.
    """
    spark = df.sparkSession
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
