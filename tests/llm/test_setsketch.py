"""Near copies by sketch against a brute-force comparison of all shingle sets."""

import random

import numpy as np
import pytest

from praia.llm import setsketch
from praia.llm.words import shingle_sets


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows, percent=85):
    sets = [plain_set(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return {doc_id: (len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows)}


def made_up_rows(rng, families=25, copies=12):
    vocabulary = ["".join(rng.choices("abcdefgÄß", k=4)) for _ in range(400)]
    texts = [None, "", " \t\n", "x y", "X  Y", "y x", "x y z"]
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([2, 3, 30, 200, 800]))
        for _ in range(rng.randrange(copies)):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(words).upper())
    return list(zip(rng.sample(range(100_000), len(texts)), texts))


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in setsketch.near_copies(docs).collect()}


def test_groups_match_brute_force(spark):
    rows = made_up_rows(random.Random(2))
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "doc_id long, text string, n int, node string")
    assert found(docs) == plain_groups(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(setsketch, "BLOCK", 16)
    monkeypatch.setattr(setsketch, "SHARED", 2)
    monkeypatch.setattr(setsketch, "BUCKET", 8)
    rows = made_up_rows(random.Random(7), families=4, copies=120)
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)


def test_registers_merge_and_estimate():
    a, b = np.arange(1, 4001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), None
    a, b = a[:3000], a[200:3200]  # 2,800 of 3,200 in common: 87.5 %
    x, y, both = setsketch.registers([a, b, np.union1d(a, b)])
    assert (np.maximum(x, y) == both).all()
    sizes = [np.array([3000.0])] * 2
    larger, smaller = np.array([(x > y).sum()]), np.array([(x < y).sum()])
    assert setsketch.may_reach(0.75, larger, smaller, *sizes) and not setsketch.may_reach(0.97, larger, smaller, *sizes)


def test_shingles_of_short_and_long_texts(monkeypatch):
    monkeypatch.setattr("praia.llm.words.PIECE", 64)
    texts = ["", "a", "b a", "a b", "a b c", "a b c A B C", "wörd " * 50 + "end", "x" * 500 + " y z", "  q"]
    sets = shingle_sets([t.encode() for t in texts], 3)
    assert [len(s) for s in sets] == [len(plain_set(t)) for t in texts]
    assert len({s[0] for s in sets[1:5]}) == 4


@pytest.mark.parametrize("rows, want", [
    ([], {}),
    ([(None, "a b c d"), (4, "a b c d"), (None, "q")], [(4, 2, 4), (None, 1, None), (None, 2, 4)]),
])
def test_empty_table_and_missing_ids(spark, rows, want):
    got = setsketch.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_registered_query_keeps_the_first_of_each_group(spark, tmp_path):
    rows = [(5, "one two three four"), (3, "ONE two  three four"), (9, "else"), (1, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = setsketch.near_copy_groups(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, True), (3, 2, 3, True), (5, 2, 3, False), (9, 1, 9, True)]
