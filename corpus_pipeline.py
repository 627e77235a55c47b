"""From raw documents to training batches, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on; its result is written as Parquet and read again before the next one.

1. toxicity: documents scored as toxic go.
2. line_dedup: lines that three or more documents share stay only in the one with the largest id.
3. near_duplicates: of each group of near copies, the document with the smallest id stays.
4. mixing: documents of the domain that falls short are repeated until domain weights meet their targets.
5. packing: sequences are put into length buckets and batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm import common, line_dedup, mixing, packing, simhash, toxicity

_KEY, _COPIES = "__row_key", "__row_copies"  # names no table has


def _with_own_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *made: str) -> DataFrame:
    """The documents that ``stage`` keeps, with their own columns even where it makes others of the names ``made``."""
    aside = {n: f"__own_{n}" for n in made if n in docs.columns}
    kept = stage(docs.withColumnsRenamed(aside)).drop(*made)
    return kept.withColumnsRenamed({v: k for k, v in aside.items()}).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose whole text scores below 0.5 for toxicity; missing and empty texts do, and an empty table stays empty."""
    lexicon = toxicity.learn(docs, common.table(spark, tables_dir, "labels"))
    return _with_own_columns(docs, lambda d: toxicity.score_toxicity(d, lexicon).where("toxicity < 0.5"), "toxicity")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without repeated lines; ``n_chars`` follows the text, and a missing text stays missing."""
    def shortened(d: DataFrame) -> DataFrame:
        return line_dedup.drop_repeated_lines(d).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept")))

    kept = _with_own_columns(docs, shortened, "n_lines", "n_dropped", "kept")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group, also where rows repeat an id or have none; of rows with equal id and text one stays."""
    keyed = docs.withColumn(_KEY, mixing.row_key())
    kept = keyed.join(simhash.first_of_each_group(keyed, _KEY), _KEY, "left_semi")
    return kept.dropDuplicates([_KEY]).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document stays at least once; rates above one repeat it.  An empty table stays empty."""
    labels = mixing.quality_domains(common.table(spark, tables_dir, "labels"))
    copies = mixing.mix(docs, labels, mixing.QUALITY_TARGETS, low=1.0).groupBy(F.col("key").alias(_KEY)).agg(F.max("copies").alias(_COPIES))
    mixed = docs.withColumn(_KEY, mixing.row_key()).join(copies, _KEY)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(_COPIES))).alias(_KEY)).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Length bucket and batch of every sequence; very long texts give several, missing and empty ones one of length 0."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = common.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, tables_dir), name)
    return docs
