"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from praia.llm import simhash as sh


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    label = list(range(len(values)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(values))]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgÄß", k=4)) for _ in range(300)]
    rows = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 400]))
        rows.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 4])):
            edited = list(words)
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append("\n".join(edited).upper() if rng.random() < 0.3 else "  ".join(edited))
    rows += [None, "", " \t\n", "x y z", rows[0], rows[0]]
    ids = rng.sample(range(10_000), len(rows))
    docs = spark.createDataFrame([(i, t, 7) for i, t in zip(ids, rows)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint & (2**64 - 1), r.component_id) for r in sh.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in rows]
    roots = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = {}
    for i, r in zip(ids, roots):
        smallest[r] = min(i, smallest.get(r, i))
    assert got == {i: (p, smallest[r]) for i, p, r in zip(ids, prints, roots)}


@pytest.mark.parametrize("bucket", [2, 8, 4096])
def test_crowded_variants_lose_no_link(spark, bucket):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(150)}
    prints |= {base ^ rng.getrandbits(8) for _ in range(100)} | {rng.getrandbits(64) for _ in range(50)}
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = sh.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bucket=bucket).collect()
    assert all(r.src in signed and r.dst in signed for r in links)
    pairs = {frozenset((signed.index(r.src), signed.index(r.dst))) for r in links}
    want = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    place = {p: i for i, p in enumerate(range(len(prints)))}
    assert plain_components([place[i] for i in range(len(prints))], lambda i, j: frozenset((i, j)) in pairs) == want


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "q")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in sh.near_duplicate_groups(docs).collect()), key=str)
    assert got == [(4, 4), (None, 4), (None, None)]
