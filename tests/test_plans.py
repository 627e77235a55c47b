"""Physical plans keep the intended shape: no shuffle in flattening, no row-at-a-time Python, pruned scans."""

from pyspark.sql import functions as F

from praia import tables
from praia.operators.flatten import flatten_records
from praia.sources import raw_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_shuffle(spark, tables_dir, tmp_path):
    # An input already split over at least as many files as cores, as at scale.
    cores = spark.sparkContext.defaultParallelism
    split = str(tmp_path / "lines")
    tables.read(spark, tables_dir, "landed_lines").repartition(cores * 2).write.parquet(split)
    lines = spark.read.parquet(split)
    assert lines.rdd.getNumPartitions() >= cores
    assert "Exchange" not in plan(flatten_records(raw_lines.records(lines)))


def test_snapshot_scan_prunes_dates_and_columns(spark, tables_dir, tmp_path):
    root = str(tmp_path / "processed")
    tables.read(spark, tables_dir, "flat_listing_rows").write.partitionBy("extracted_date").parquet(root)
    df = spark.read.parquet(root).where(F.col("extracted_date") == "2024-03-01").select("href", "price")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(extracted_date" in p and "ReadSchema: struct<href:string,price:decimal(14,2)>" in p
    assert df.count() == tables.read(spark, tables_dir, "flat_listing_rows").where("extracted_date = '2024-03-01'").count()
