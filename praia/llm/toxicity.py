"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause is read as a string of symbols: insults, threats, targets (who is
addressed), negations and reporting verbs.  Small transducers over these
symbols are composed into one: insult and threat arcs carry evidence, and the
target, negation and reported-speech transducers scale it by what they have
read so far.  Lone words are therefore not enough; "nobody is a ..." and
"they said that ..." weigh less than "you are a ...".

Insult stems and their weights are learned from labelled documents: word
beginnings that stand in toxic texts far more often than in others.  A
logistic curve over a document's clause scores, fitted on the same bounded
sample, gives a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, table

SAMPLE_ROWS = 20_000  # labelled documents that stems and weights are learned from, at most
MAX_STEMS = 2_000  # learned insult stems, unless asked for more
STEM_CHARS = range(4, 11)

INSULTS = "idiot moron imbecile scum worthless pathetic disgusting idiota imbécil imbécile crétin dummkopf abschaum".split()
THREATS = "kill hurt destroy beat strangle matar golpear tuer frapper töten schlagen".split()
TARGETS = "you your yours they them he she tú usted ustedes vous toi tu sie du ihr euch dich".split()
NEGATIONS = "not never no nobody neither without nunca nadie jamais personne nicht niemand kein keine".split()
REPORTS = "said says wrote quoted claimed called allegedly dijo dicen sagte schrieb disait écrit".split()

_WORD = re.compile(r"\w+")
_CLAUSE_MARKS = ".!?;:\n"
_CLAUSE_END = re.compile(f"[{_CLAUSE_MARKS}]")


@dataclass(frozen=True)
class Transducer:
    """States with arcs ``(state, symbol) -> (next state, factor)``; other symbols keep the state at factor 1."""

    arcs: dict[tuple[int, str], tuple[int, float]]

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.arcs.get((state, symbol), (state, 1.0))


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The product of transducers: states are tuples, factors multiply; only reachable states are kept."""
    symbols = {s for part in parts for _, s in part.arcs}
    start = (0,) * len(parts)
    arcs, open_ = {}, [start]
    seen = {start}
    while open_:
        state = open_.pop()
        for symbol in symbols:
            steps = [part.step(s, symbol) for part, s in zip(parts, state)]
            after = tuple(s for s, _ in steps)
            arcs[state, symbol] = after, math.prod(f for _, f in steps)
            if after not in seen:
                seen.add(after)
                open_.append(after)
    return arcs


# I: insult, H: harm, T: target, N: negation, R: reporting verb.  A harm counts once somebody is its target,
# whether named before ("you ... hurt") or after ("hurt ... you"); a target alone counts nothing.
THREAT = Transducer({(0, "H"): (2, 0.0), (2, "H"): (2, 0.0), (1, "H"): (1, 1.0),
                     (0, "T"): (1, 0.0), (1, "T"): (1, 0.0), (2, "T"): (1, 2.0)})
INSULT = Transducer({(0, "I"): (1, 1.0), (1, "I"): (1, 1.2)})  # piled up insults weigh more
TARGET = Transducer({(0, "T"): (1, 1.0), (1, "I"): (1, 1.5), (1, "H"): (1, 2.0)})
# A negation weakens the next insult and every harm; a report weakens the rest of the clause.
NEGATION = Transducer({(0, "N"): (1, 1.0), (1, "N"): (0, 1.0), (1, "I"): (0, 0.4), (1, "H"): (1, 0.2), (1, "T"): (1, 0.3)})
REPORTED = Transducer({(0, "R"): (1, 1.0), (1, "I"): (1, 0.5), (1, "H"): (1, 0.5), (1, "T"): (1, 0.5)})
GRAMMAR = compose(INSULT, THREAT, TARGET, NEGATION, REPORTED)


@dataclass
class Lexicon:
    """Insult stems with weights, and the logistic curve over clause scores."""

    stems: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 2.0, 1.0)
    finder: re.Pattern = field(init=False)

    def __post_init__(self) -> None:
        words = sorted({*self.stems, *THREATS}, key=lambda w: (-len(w), w))
        self.finder = re.compile(r"\b(?:" + "|".join(map(re.escape, words)) + ")")

    def symbol(self, word: str) -> tuple[str, float]:
        for n in range(len(word), 2, -1):
            if word[:n] in self.stems:
                return "I", self.stems[word[:n]]
        return _SYMBOLS.get(word, ("", 0.0))

    def clauses(self, text: str) -> list[float]:
        """Scores of the clauses that hold an insult or threat."""
        text, scores, done = text.lower(), [], 0
        for hit in self.finder.finditer(text):
            if hit.start() < done:
                continue
            start = max(done, *(text.rfind(mark, done, hit.start()) + 1 for mark in _CLAUSE_MARKS))
            end = _CLAUSE_END.search(text, hit.end())
            done = end.end() if end else len(text)
            state, total = (0,) * 5, 0.0
            for word in _WORD.findall(text, start, done):
                symbol, weight = self.symbol(word)
                if symbol:
                    state, factor = GRAMMAR[state, symbol]
                    total += weight * factor
            scores.append(total)
        return scores

    def features(self, text: str | None) -> tuple[float, float]:
        """The strongest clause, and the logarithm of the sum of all."""
        scores = self.clauses(text or "")
        return (max(scores), math.log1p(sum(scores))) if scores else (0.0, 0.0)

    def score(self, text: str | None) -> float:
        strongest, total = self.features(text)
        z = self.curve[0] + self.curve[1] * strongest + self.curve[2] * total
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


_SYMBOLS = ({w: ("H", 2.0) for w in THREATS} | {w: ("T", 1.0) for w in TARGETS} | {w: ("N", 0.0) for w in NEGATIONS}
            | {w: ("R", 0.0) for w in REPORTS})


def _learning_rows(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, toxic`` of at most ``rows`` labelled documents, near copies counted once.

    Documents are picked by a hash of their id.  Texts whose long words have
    one smallest hash are taken for copies of each other, so a passage that was
    copied a thousand times does not teach its own words as insults.
    """
    picked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= 8)
    sketch = F.coalesce(F.array_min(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    return texts.groupBy(sketch, "toxic").agg(F.min_by("text", "doc_id").alias("text")).select("text", "toxic")


def _stem_counts(batch: pa.RecordBatch) -> dict:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
        words = set(_WORD.findall(text.lower()))
        counts[toxic].update({w[:n] for w in words for n in STEM_CHARS if len(w) >= n})
    both = list(counts[0].keys() | counts[1].keys())
    return {"stem": both, "clean": [counts[0][s] for s in both], "toxic": [counts[1][s] for s in both]}


def _pick_stems(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """Weights of telling stems: of stems that begin alike, the one with most toxic texts stands for all."""
    kept: dict[str, float] = {}
    for r in sorted(rows, key=lambda r: (-r.toxic, -len(r.stem), r.stem)):
        if any(r.stem[:n] in kept for n in range(1, len(r.stem))) or any(k.startswith(r.stem) for k in kept):
            continue
        kept[r.stem] = min(3.0, 0.5 * math.log((r.toxic + 0.5) / (toxic + 1) * (clean + 1) / (r.clean + 0.5)))
    return kept


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Ridge-penalised logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, stems: int = MAX_STEMS) -> Lexicon:
    """A lexicon from ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    Only rows of ``labels`` are learned from, ``rows`` of them at most.  The
    lexicon takes up to ``stems`` insult stems, those of most toxic texts first.  Without
    labels of both kinds the built-in insults and curve are used.
    """
    sample = _learning_rows(documents, labels, rows).persist()
    known = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    plain = dict.fromkeys(INSULTS, 2.0)
    if len(known) < 2:
        sample.unpersist()
        return Lexicon(plain)
    counts = arrow_map(sample, _stem_counts, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = (F.col("toxic") + 0.5) / (known[1] + 1) / ((F.col("clean") + 0.5) / (known[0] + 1))
    telling = counts.where((F.col("toxic") >= max(3, known[1] // 100)) & (rate > 20)).orderBy(
        F.desc("toxic"), F.desc(F.length("stem")), "stem").limit(stems).collect()
    lexicon = Lexicon(plain | _pick_stems(telling, known[1], known[0]))

    def features(batch: pa.RecordBatch) -> dict:
        both = [lexicon.features(t) for t in batch.column("text").to_pylist()]
        return {"strongest": [b[0] for b in both], "total": [b[1] for b in both], "toxic": batch.column("toxic")}

    seen = np.array(arrow_map(sample, features, "strongest double, total double, toxic int").collect(), float)
    sample.unpersist()
    return Lexicon(lexicon.stems, _fit_curve(seen[:, :2], seen[:, 2]))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``documents`` with ``toxicity``, a score from 0 to 1 for every row's whole text.

    A missing or empty text is scored like a text without insults.  Every row
    is kept, repeated rows too, and other columns pass through; a column named
    ``toxicity`` is replaced.  An empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return documents.drop("toxicity").withColumn("toxicity", score("text"))


def held_out_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the ids, by checksum, is never learned from."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(documents.select("doc_id", "text"), learn(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
