"""Each stage's decisions take effect on documents made up for the test."""

import random

import corpus_pipeline as cp


def test_stages(spark, tmp_path):
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choices("abdeioklmnrst", k=rng.randrange(2, 9))) for _ in range(n))

    shared = "this very line stands in many documents"
    texts = {i: prose(60) + "\n" + prose(60) for i in range(80)}
    for i in range(0, 80, 4):
        texts[i] += " idiot moron, you worthless idiot. such an idiot, you moron."
    texts |= {i: texts[i] + "\n" + shared for i in (1, 2, 3, 5)}
    texts |= {100: texts[6], 101: None, 102: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in cp.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        out = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = out.collect()
        if name != "packing":
            assert out.columns == docs.columns
            docs = out
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert ids["toxicity"] == {i for i in texts if i >= 80 or i % 4}
    assert {r.doc_id for r in kept["line_dedup"] if shared in (r.text or "")} == {5}
    assert all(r.n_chars is None or r.n_chars == len(r.text) for r in kept["line_dedup"])
    assert ids["near_duplicates"] == ids["toxicity"] - {100, 102}
    assert ids["mixing"] == ids["packing"] == ids["near_duplicates"]
    assert len(kept["mixing"]) >= len(kept["near_duplicates"])
    assert cp.run(spark, str(tmp_path)).count() == len(kept["packing"])


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(5)
    one, two, three, four = (" ".join("".join(rng.choices("abdeiokl", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(1, one), (1, one), (2, one), (None, one), (2, two), (None, three), (None, three), (1, four)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    got = cp.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text) for r in got.collect()} == {(1, one), (2, two), (None, three), (1, four)}
    assert got.count() == 4


def test_documents_keep_columns_named_like_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    own = {"toxicity": "a", "kept": "b", "n_lines": "c", "key": "d", "rate": "e", "fingerprint": "f", "component": "g"}
    docs = spark.createDataFrame([(1, "some words", 10, {"m": 1}, *own.values())],
                                 "doc_id long, text string, n_chars long, tags map<string,int>, " + ", ".join(f"{n} string" for n in own))
    for name, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.collect() == docs.collect(), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
