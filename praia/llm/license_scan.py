"""License phrases and notices found by diagonal voting.

Every pair of neighbouring words of every document is hashed, and Spark joins
these hashes to the positions at which license templates hold them.  A hit
votes for the diagonal (place in the document minus place in the template),
so a whole phrase piles its votes on one diagonal; inserted or missing words
spread a notice over neighbouring diagonals, which are merged.  Spans with
enough votes are verified word by word against the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, table, utf8


@dataclass(frozen=True)
class Template:
    """Words to look for; ``exact`` ones must stand as they are, others may differ in ``slack`` words."""

    label: str
    words: str
    exact: bool = False
    slack: int = 3
    share: float = 0.8  # of the template's word pairs that a verified span holds at least


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
NOTICES = (
    Template("apache-notice", "licensed under the apache license version 2 0"),
    Template("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    Template("cc-by-sa-notice", "licensed under cc by sa 4 0"),
    Template("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    Template("mit-notice", "released under the mit license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                         "and associated documentation files the software to deal in the software without restriction"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted "
                         "provided that the following conditions are met"),
)

# Bytes of words: digits, letters (capitals become small ones) and all of UTF-8 beyond ASCII; the rest separates.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def pair_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all pairs of neighbouring words: index of the text, place of the first word, hash."""
    buffer = np.frombuffer(b" ".join(texts).translate(_WORD_BYTES) + b" ", np.uint8)
    word = buffer != 32
    edge = np.diff(word.astype(np.int8), prepend=0)
    starts = np.flatnonzero(edge == 1)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    lengths = np.flatnonzero(edge == -1) - starts
    letters = buffer[word].astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.add.reduceat(letters * powers[place], begins)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, starts, "right")
    first = np.searchsorted(owner, np.arange(len(texts)), "left")
    pair = owner[:-1] == owner[1:]
    both = (hashes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[1:])[pair]
    return owner[:-1][pair], (np.arange(len(starts) - 1) - first[owner[:-1]])[pair], both.view(np.int64)


def _verified(words: list[bytes], start: int, end: int, template: Template) -> tuple[int, int, float] | None:
    """First and last word and share of the template's pairs that stand between two places, if enough do."""
    wanted = template.words.encode().split()
    if template.exact:
        found = words[start: start + len(wanted)] == wanted
        return (start, start + len(wanted) - 1, 1.0) if found else None
    pairs = list(zip(wanted, wanted[1:]))
    start = max(0, start)
    places: dict[tuple[bytes, bytes], list[int]] = {}
    for at in range(start, min(end, len(words) - 1)):
        places.setdefault((words[at], words[at + 1]), []).append(at)
    at, held, first = start - 1, 0, None
    for pair in pairs:  # in the template's order
        after = next((p for p in places.get(pair, ()) if p > at), None)
        if after is not None:
            at, held, first = after, held + 1, after if first is None else first
    share = held / len(pairs)
    return (first, at + 1, share) if first is not None and share >= template.share else None


def scan_licenses(documents: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, spans`` of every row of ``documents`` (``doc_id, text``).

    ``spans`` holds ``label, first, last, share, phrase`` for every verified
    place, words counted from 0.  A missing or empty text has no words and no
    spans; repeated rows come back repeated, each with the same spans.
    """
    templates = [*phrases, *notices]
    key = F.xxhash64("doc_id", "text")
    docs = documents.select("doc_id", key.alias("key"), utf8())
    owner, place, hashes = pair_hashes([t.words.encode() for t in templates])
    # The joined side is the templates' word pairs: as many as the caller's templates have.
    wanted = documents.sparkSession.createDataFrame(
        [(h, t, p, len(templates[t].words.split()), 0 if templates[t].exact else templates[t].slack,
          1.0 if templates[t].exact else templates[t].share / 2)
         for t, p, h in zip(owner.tolist(), place.tolist(), hashes.tolist())],
        "hash long, template int, at int, words int, slack int, least double")

    def pairs(batch: pa.RecordBatch) -> dict:
        owner, place, hashes = pair_hashes(batch.column("text").to_pylist())
        return {"key": batch.column("key").to_numpy()[owner], "place": place, "hash": hashes}

    hits = arrow_map(docs.select("key", "text"), pairs, "key long, place int, hash long", slice_rows=512).join(
        F.broadcast(wanted), "hash")
    votes = hits.groupBy("key", "template", "words", "slack", "least", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("held"))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    merged = votes.withColumn("fresh", F.when(gap <= F.col("slack"), 0).otherwise(1)).withColumn(
        "span", F.sum("fresh").over(along)).groupBy("key", "template", "words", "least", "span").agg(
        F.min("diagonal").alias("start"), F.max("diagonal").alias("stop"),
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("votes"))
    spans = merged.where("votes >= least * (words - 1)").groupBy("key").agg(
        F.collect_list(F.struct("template", "start", (F.col("stop") + F.col("words")).alias("end"))).alias("found"))

    def verify(batch: pa.RecordBatch) -> dict:
        n_words, spans = [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            words = split_words(text)
            n_words.append(len(words))
            seen = {}
            for f in found or ():
                template = templates[f["template"]]
                if hit := _verified(words, f["start"], f["end"], template):
                    seen[f["template"], hit[0]] = {"label": template.label, "first": hit[0], "last": hit[1],
                                                   "share": hit[2], "phrase": f["template"] < len(phrases)}
            spans.append([seen[k] for k in sorted(seen)])
        return {"doc_id": batch.column("doc_id"), "n_words": n_words, "spans": spans}

    return arrow_map(docs.join(spans, "key", "left").select("doc_id", "text", "found"), verify,
                     f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, "
                     "spans array<struct<label:string,first:long,last:long,share:double,phrase:boolean>>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document; the score is the best share of a template that was found."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["phrase"])

    def joined(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
