"""License places against a plain search; the notices below are made up from public license lines."""

import random
import re

from praia.llm import license_scan as ls

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [(t.label, i) for t in ls.PHRASES for i in range(len(words))
             if words[i: i + len(t.words.split())] == t.words.split()]
    return len(words), sorted(found)


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    pool = "cc by general public license all rights reserved General PUBLIC the of é日本 x9 by, _".split(" ")
    rows = [(i, rng.choice([" ", "-", "\n", " . "]).join(rng.choices(pool, k=rng.randrange(60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "cc by"), (903, "cc by " * 400), (902, "cc by"), (None, "all rights reserved")]
    got = ls.scan_licenses(spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, key string")).collect()
    have = sorted((str(r.doc_id), r.n_words, sorted((s.label, s.first) for s in r.spans if s.phrase)) for r in got)
    assert have == sorted((str(i), *plain(t)) for i, t in rows)


def test_notices_bear_a_few_changed_words(spark):
    mit = next(t for t in ls.NOTICES if t.label == "mit-text").words.split()
    edited = mit[:6] + ["really"] + mit[6:15] + mit[16:]
    rows = [(1, "intro " * 50 + " ".join(edited) + " outro" * 9), (2, " ".join(reversed(mit))), (3, " ".join(mit[:8])),
            (4, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: [(s.label, s.first) for s in r.spans] for r in
           ls.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("mit-text", 50)], 2: [], 3: [], 4: [("apache-notice", 0)]}
    assert ls.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
