"""Suffix arrays against plain sorting; repeated strings against a brute-force search."""

import random

import numpy as np
import pytest

from praia.llm import suffix_dedup as sd


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefé"])
def test_suffix_array_sorts_suffixes(letters):
    rng = random.Random(len(letters))
    for n in (1, 2, 50, 900):
        text = "".join(rng.choices(letters, k=n)).encode()
        order = sd.suffix_array(np.frombuffer(text, np.uint8), depth=len(text) + 8).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def plain(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    seen, out = set(), {}
    for i in sorted(texts):
        t, gone = texts[i], bytearray(len(texts[i]))
        for s in range(len(t) - sd.LENGTH + 1):
            if t[s: s + sd.LENGTH] in seen:
                gone[s: s + sd.LENGTH] = b"\x01" * sd.LENGTH
            seen.add(t[s: s + sd.LENGTH])
        spans = sum(1 for s in range(len(t)) if gone[s] and (s == 0 or not gone[s - 1]))
        out[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("text_bytes", [1 << 20, 3000])
def test_matches_brute_force(spark, monkeypatch, text_bytes):
    monkeypatch.setattr(sd, "TEXT_BYTES", text_bytes)
    monkeypatch.setattr(sd, "ROWS_EACH", 200)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if text_bytes > 3000 else 15)
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choices("abcdefgh é日", k=n))

    passages = [prose(k) for k in (99, 100, 101, 130, 400, 900)]
    texts = [prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(300)) for _ in range(70)]
    texts += [texts[0], texts[1], texts[1][5:], "x" * 350, "x" * 120 + "y", "ab" * 300, None, "", passages[4] * 3]
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    got = sd.drop_repeated_strings(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tag int"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == plain(rows)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_tables(spark):
    assert sd.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "".join(random.Random(1).choices("abcdef", k=150))
    rows = [(None, text), (2, text), (2, text), (2, "short"), (3, "z" + text)]
    got = sd.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("2", 0), ("2", 150), ("2", 150), ("3", 150), ("None", 0)]


def test_lines_repeated_in_a_row(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices("abcdefgh ", k=n)) + "\n" for n in (67, 68, 69) for _ in range(3)]
    rows = list(enumerate(line * times for line, times in zip(lines, (3, 5, 8) * 3)))
    got = sd.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == plain(rows)
