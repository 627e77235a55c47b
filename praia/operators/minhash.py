"""Near-duplicate detection with MinHash locality-sensitive hashing.

Documents are sets of hashed word 3-shingles.  Identical sets are collapsed
to one representative first; MinHash signatures (one seeded 64-bit hash
per row, minimum over the set) are cut into bands, and sets sharing a band
bucket become candidates.  Every candidate is verified with the exact
Jaccard similarity of the two sets, so no reported pair is below the
threshold; with ``b`` bands of ``r`` rows a pair of similarity ``s`` is
found with probability ``1 - (1 - s**r)**b``.

Sets and buckets are joined by sorted merges.  Spark guesses one element for
an array of any length and one row for an exploded one, so it would take large
tables for small ones and send them whole to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

WORD = r"[\p{L}\p{N}]+"


def shingle_hashes(normalized: Column, n: int = 3) -> Column:
    """Distinct 64-bit hashes of the text's word ``n``-shingles.

    ``normalized`` is the text already NFC-normalised (see
    :func:`praia.functions.text.nfc`); words are its maximal runs of letters
    or digits, lower-cased.  Shingles come from ``n`` shifted copies of the
    word array zipped together, so the words are extracted once per text.
    Texts with fewer than ``n`` words give an empty array.
    """
    words = F.regexp_extract_all(F.lower(normalized), F.lit(WORD), 0)
    k = F.size(words)
    shifted = [words] + [F.slice(words, j + 1, F.greatest(k, F.lit(1))) for j in range(1, n)]
    zipped = F.arrays_zip(*shifted)
    full = F.filter(zipped, lambda x: x[str(n - 1)].isNotNull())
    hashed = F.array_distinct(F.transform(full, lambda x: F.xxhash64(*[x[str(j)] for j in range(n)])))
    return F.when(k >= n, hashed).otherwise(F.array().cast("array<bigint>"))


def _signature_udf(rows: int, seed: int = 20240101):
    """MinHash signature of an array of 64-bit hashes, ``rows`` values long.

    Each row applies a multiply-shift hash ``(a * x + b) mod 2**64`` with
    odd ``a``; numpy evaluates all rows over the whole set at once.
    """
    rng = np.random.default_rng(seed)
    a = (rng.integers(0, 2**63, size=rows, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63, size=rows, dtype=np.uint64)

    @F.pandas_udf(ArrayType(LongType()))
    def signature(sets: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for s in sets:
                x = np.asarray(s, dtype=np.int64).view(np.uint64)
                h = a[:, None] * x[None, :] + b[:, None]
                out.append(h.min(axis=1).view(np.int64))
        return pd.Series(out)

    return signature


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _merged(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join in which both sides stay spread over the tasks, whatever size Spark guesses."""
    return left.join(right.hint("merge"), on)


def near_duplicate_pairs(docs: DataFrame, id_col: str, set_col: str, min_jaccard: float,
                         bands: int, rows_per_band: int) -> DataFrame:
    """Pairs ``a < b`` of ids whose sets have Jaccard similarity ≥ ``min_jaccard``.

    Returns ``a, b, jaccard``.  ``docs`` holds one row per id with a
    non-empty array of distinct hashes.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"), F.col(set_col).alias("s"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col(set_col)).cast("array<string>")), 256).alias("set_id"),
    )
    reps = keyed.groupBy("set_id").agg(F.first("s").alias("s"))
    sig = reps.select("set_id", "s", _signature_udf(bands * rows_per_band)(F.col("s")).alias("sig"))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(F.slice(F.col("sig"), j * rows_per_band + 1, rows_per_band)),
    )
    buckets = sig.select("set_id", F.posexplode(band_keys).alias("band", "bucket"))
    left = buckets.select("band", "bucket", F.col("set_id").alias("sa"))
    right = buckets.select("band", "bucket", F.col("set_id").alias("sb"))
    cand = _merged(left, right, ["band", "bucket"]).where(F.col("sa") < F.col("sb")).select("sa", "sb").distinct()
    sets_a = reps.select(F.col("set_id").alias("sa"), F.col("s").alias("s_a"))
    sets_b = reps.select(F.col("set_id").alias("sb"), F.col("s").alias("s_b"))
    verified = _merged(_merged(cand, sets_a, "sa"), sets_b, "sb").select(
        "sa", "sb", jaccard(F.col("s_a"), F.col("s_b")).alias("jaccard")
    ).where(F.col("jaccard") >= min_jaccard)
    members = keyed.select("set_id", "id")
    members_a = members.select(F.col("set_id").alias("sa"), F.col("id").alias("ia"))
    members_b = members.select(F.col("set_id").alias("sb"), F.col("id").alias("ib"))
    across = _merged(_merged(verified, members_a, "sa"), members_b, "sb").select(
        F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"), "jaccard"
    )
    # Ids sharing one identical set are exact copies of each other.
    same = _merged(members.withColumnRenamed("id", "a"), members.withColumnRenamed("id", "b"), "set_id").where(
        F.col("a") < F.col("b")
    ).select("a", "b", F.lit(1.0).alias("jaccard"))
    return across.unionByName(same)
