"""Sketch subtraction recovers exactly the pieces that differ; neighbours match plain Python."""

import random

import numpy as np

from praia.llm import fingerprints as fp


def test_differences_are_exact_and_retry_with_more_cells():
    rng = np.random.default_rng(1)
    before, after, want = [], [], []
    for shared, a, b in [(0, 0, 0), (50, 0, 1), (400, 3, 7), (10, 300, 5), (0, 500, 500)]:
        keys = rng.integers(0, 2**63, shared + a + b).astype(np.uint64)
        before.append(keys[: shared + a])
        after.append(np.concatenate([keys[:shared], keys[shared + a:]]))
        want.append((set(keys[shared: shared + a].tolist()), set(keys[shared + a:].tolist())))
    assert fp.differences(fp.packed(before), fp.packed(after)) == want
    small = np.full(5, 4)  # far too small tables at first
    assert fp.differences(fp.packed(before, small), fp.packed(after, small)) == want


def pieces(text, other):
    """What the fingerprints of two texts are compared by."""
    short = max(len(t.encode()) for t in (text, other)) <= fp.SHORT_BYTES
    return [set(fp.digests(t.encode(), fp._PIECE if short else fp._PARAGRAPH).tolist()) for t in (text, other)]


def test_repeated_pieces_count_each():
    assert len(np.unique(fp.digests(b"one line here.\n" * 5))) == 5
    assert fp.likeness(fp.fingerprints([""]), fp.fingerprints([""])) == [1.0]
    one, two, other = fp.fingerprints(["a b. c d.", "a b. c d.", "a b. c e."])
    assert one == two != other


def test_long_texts_have_short_fingerprints_that_show_an_edit():
    rng = random.Random(4)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(30, 70))) for _ in range(200)]
    text, changed = "\n".join(lines), "\n".join([*lines[:150], *(x[::-1] for x in lines[150:])])
    one, two = fp.fingerprints([text, changed])
    assert len(one) < len(text) / 10
    assert fp.likeness([one], [two]) == [150 / 250]
    (gone, new), = fp.differences([one], [two])
    assert gone == set(fp.digests("\n".join(lines[150:]).encode()).tolist()) and len(new) == 50
    unbroken = text.replace("\n", " ")  # no line ends at all: still cut into pieces
    assert 0.45 < fp.likeness(*([f] for f in fp.fingerprints([unbroken, unbroken[: len(text) * 3 // 4] + unbroken[: len(text) // 4][::-1]])))[0] < 0.65


def test_neighbours_match_plain_python(spark):
    rng = random.Random(6)
    ids = sorted(rng.sample(range(-500, 5000), 150))
    rows = [(i, rng.choice([None, ""]) if rng.random() < 0.1 else
             " ".join("".join(rng.choices("abé日", k=3)) + rng.choice(["", ".", "\n"]) for _ in range(rng.randrange(1, 90)))) for i in ids]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string")
    assert fp.with_next(docs, 2000).where("guest = 1").count() >= 3
    for block_bytes in (fp.BLOCK_BYTES, 2000):
        got = {r.doc_id: r for r in fp.compare_neighbours(docs, block_bytes).collect()}
        assert len(got) == len(rows)
        for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
            text, after = text or "", after or ""
            half = len(text) // 2
            want = text[: len(text) - half] + after[:half]
            assert (got[i].n_chars, got[i].edited) == (len(text), want)
            a, b = pieces(text, want)
            assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-12


def test_returned_fingerprints_give_the_likeness_beside_them(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["sun", "sea", "sand", "wind.", "bay\n"], k=n))) for i, n in enumerate((9, 4000, 60, 900, 901))]
    rows.append((5, rows[4][1] + " and one more piece"))
    got = fp.compare_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    for row, following in zip(got, got[1:] + got[:1]):
        text, after = (rows[r.doc_id][1] for r in (row, following))
        for other, version, near in ((row.edited_fingerprint, row.edited, row.near_edited), (following.fingerprint, after, row.near_next)):
            own, keys = pieces(text, version)
            assert fp.differences([row.fingerprint], [other]) == [(own - keys, keys - own)]
            assert fp.likeness([row.fingerprint], [other]) == [near]
            assert abs(near - len(own & keys) / len(own | keys)) < 1e-12


def test_odd_tables(spark):
    assert fp.compare_neighbours(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = fp.compare_neighbours(spark.createDataFrame([(None, "a b c d"), (3, "x"), (3, "x")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.edited) for r in got) == [("3", "x"), ("3", "x"), ("None", "a b x")]
