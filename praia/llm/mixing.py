"""Mixing documents to target weights by soft membership.

A classifier trained on a labelled table gives every document a probability
for each domain, so documents without a label count too.  Each document then
gets a rate (how often it is expected in the mix), and projected gradient
steps fit the rates so that the expected tokens of every domain meet their
targets.  A step needs one number per domain from all documents; rates follow
from these numbers alone and are recomputed in the tasks, never gathered.
"""

from __future__ import annotations

import logging
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, stored, table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5_000  # labelled documents that the classifier is trained on, at most
FEATURES = 1 << 10
STEPS = 30
TOLERANCE = 1e-4  # of the total, for every domain
REPORTED = 1e-2  # a larger miss is reported
QUALITY_TARGETS = {"high": 0.9, "low": 0.1}


def _features(text: str | None) -> np.ndarray:
    """Hashed shares of words, and measures of the whole text's form."""
    out = np.zeros(FEATURES)
    raw = (text or "").lower().encode("utf-8", "replace")
    words = raw.split()
    if words:
        out += np.bincount([zlib.crc32(w) % (FEATURES - 8) for w in words], minlength=FEATURES)
        out /= np.linalg.norm(out)
        marks = len(raw) - len(raw.translate(None, string.punctuation.encode()))
        out[-8:] = (marks / len(words), len(set(words)) / len(words), np.log1p(len(words)) / 10, len(raw) / len(words) / 20,
                    raw.count(b"\n") / len(words), 0, 0, 1)
    return out


@dataclass(frozen=True)
class DomainModel:
    """Linear scores per domain; their softmax is the membership."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def memberships(self, texts: list[str | None]) -> np.ndarray:
        z = np.array([self.weights.T @ _features(t) for t in texts]).reshape(len(texts), len(self.domains))
        z = np.exp(z - z.max(1, keepdims=True, initial=-np.inf))
        return z / z.sum(1, keepdims=True)


def train_domains(documents: DataFrame, labels: DataFrame, domains: tuple[str, ...], rows: int = SAMPLE_ROWS) -> DomainModel:
    """Softmax regression on at most ``rows`` of the documents that ``labels`` (``doc_id, domain``) name.

    They are picked by a hash of the id.  Without labels every domain is equally likely.
    """
    picked = labels.where(F.col("domain").isin(*domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(rows)
    kept = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def sparse(batch: pa.RecordBatch) -> dict:
        found = [_features(t) for t in batch.column("text").to_pylist()]
        return {"at": [np.flatnonzero(f) for f in found], "x": [f[np.flatnonzero(f)] for f in found],
                "domain": batch.column("domain")}

    got = arrow_map(kept, sparse, "at array<int>, x array<float>, domain string").toPandas()
    weights = np.zeros((FEATURES, len(domains)))
    if len(got):
        x = np.zeros((len(got), FEATURES), np.float32)
        for row, (at, values) in enumerate(zip(got["at"], got["x"])):
            x[row, at] = values
        y = np.eye(len(domains), dtype=np.float32)[[domains.index(d) for d in got["domain"]]]
        weights, speed = np.zeros(weights.shape, np.float32), np.zeros(weights.shape, np.float32)
        for _ in range(300):
            z = x @ weights
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            speed = 0.9 * speed + (x.T @ (y - p)) / np.float32(len(x)) - np.float32(1e-5) * weights
            weights = weights + speed
    return DomainModel(domains, weights)


def _rates(tokens: np.ndarray, member: np.ndarray, pulls: np.ndarray, low: float, high: float) -> np.ndarray:
    """Rates after the given gradient steps, each projected to ``low`` .. ``high``; they start at 1."""
    rate = np.ones(len(tokens))
    for pull in pulls:
        rate = np.clip(rate - member @ pull, low, high)
    return rate


def fit_rates(rows: DataFrame, targets: np.ndarray, low: float, high: float, steps: int = STEPS) -> np.ndarray:
    """Gradient steps whose projected sum gives ``rows`` (``tokens, member``) rates that meet ``targets``.

    The misfit is the squared distance between the domains' expected tokens and
    their targets.  These start as shares of all tokens and grow as far as the
    lower bound asks for: a domain that cannot shrink makes the others grow.
    The gradient is scaled by the curvature over the rates that are free to
    move, so a few steps are enough.  If the shares still miss their targets,
    which only bounds or domains without documents can cause, a warning says so.
    """
    n, pulls, best, least, size = len(targets), np.empty((0, len(targets))), None, np.inf, 0.0
    wanted = targets > 0
    while len(pulls) <= steps:
        def totals(batch: pa.RecordBatch, pulls: np.ndarray = pulls) -> dict:
            tokens = batch.column("tokens").to_numpy().astype(float)
            member = np.stack(batch.column("member").to_numpy(zero_copy_only=False))
            rates = _rates(tokens, member, pulls, low, high)
            free = tokens * ((rates > low) & (rates < high) | (len(pulls) == 0))
            sums = np.concatenate([(rates * tokens) @ member, (member.T @ (member * free[:, None])).ravel()])
            return {"place": np.arange(len(sums)), "sum": sums}

        sums = dict(arrow_map(rows, totals, "place int, sum double", slice_rows=1 << 16).groupBy("place").agg(
            F.sum("sum")).collect())
        held = np.array([sums.get(i, 0.0) for i in range(n)])
        if not held.sum():
            return pulls
        miss = float(np.abs(held / held.sum() - targets).max())
        if miss < least:
            best, least = pulls, miss
        if miss <= TOLERANCE:
            break
        if not len(pulls):
            size = max(held.sum(), float((low * held[wanted] / targets[wanted]).max()))
        elif low > 0:
            size = max(size, float((held[wanted] / targets[wanted]).max()))
        curve = np.array([sums.get(n + i, 0.0) for i in range(n * n)]).reshape(n, n)
        pulls = np.vstack([pulls, np.linalg.solve(curve + 1e-6 * held.sum() * np.eye(n), held - targets * size)])
    if least > REPORTED:
        log.warning("mixing misses its target shares by up to %.3f", least)
    return best


def row_key() -> Column:
    """Names a row by its id and text; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float], low: float = 0.0, high: float = np.inf) -> DataFrame:
    """``doc_id, key, tokens, member, rate, copies`` for every row of ``documents`` (``doc_id, text``).

    ``labels`` (``doc_id, domain``) teach the domains named in ``targets``,
    whose weights are scaled to sum to one; ``member`` holds each domain's
    probability, in alphabetical order.  ``rate`` lies between ``low`` and
    ``high``, which is open unless given; ``copies`` is its whole part, plus one with the chance of its
    fraction, drawn by a hash of the row.  Tokens are words between white
    space; a missing or empty text has none.  Targets out of reach within the
    bounds are met as nearly as the steps allow, and reported.  An empty table
    gives an empty result.  ``key`` is ``row_key()``.
    """
    names = tuple(sorted(targets))
    goal = np.array([targets[n] for n in names], float)
    goal /= goal.sum()
    model = train_domains(documents, labels, names)

    @F.pandas_udf("struct<tokens:long,member:array<double>>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [len((t or "").split()) for t in texts],
                             "member": list(model.memberships(texts.tolist()))})

    known = stored(documents.select("doc_id", row_key().alias("key"), measured("text").alias("m")).select(
        "doc_id", "key", "m.*"), "mixing")
    pulls = fit_rates(known.select("tokens", "member"), goal, low, high)

    @F.pandas_udf("double")
    def rate(tokens: pd.Series, member: pd.Series) -> pd.Series:
        return pd.Series(_rates(tokens.to_numpy(), np.stack(member.to_numpy()), pulls, low, high)
                         if len(tokens) else np.empty(0))

    chance = F.pmod("key", F.lit(1 << 30)) / float(1 << 30)
    return known.withColumn("rate", rate("tokens", "member")).withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain``: ``high`` or ``low`` quality."""
    return labels.where("quality in (0, 1)").select(
        "doc_id", F.when(F.col("quality") == 1, "high").otherwise("low").alias("domain"))


def quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rate in a mix whose tokens are nine tenths high and one tenth low quality."""
    mixed = mix(table(spark, tables_dir, "documents"), quality_domains(table(spark, tables_dir, "labels")), QUALITY_TARGETS)
    return mixed.select("doc_id", "tokens", "rate", "copies", F.col("member")[0].alias("high_quality"))
