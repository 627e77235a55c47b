"""The clause grammar, and held-out accuracy on texts made up for the test."""

import random

from praia.llm import toxicity as tx


def test_clauses_weigh_targets_negation_and_reports():
    words = tx.Lexicon({"idiot": 2.0})

    def one(text):
        return max(words.clauses(text), default=0.0)

    assert one("you are an idiot.") > one("what an idiot.") > one("that is not an idiot.") > 0
    assert one("she said what an idiot.") < one("what an idiot.")
    assert one("i will hurt you") > 0 and one("it can hurt") == 0 and one("do not hurt you") < one("hurt you")
    assert one("you there. hurt") == 0  # the target stands in another clause
    assert one("nothing of the kind, you") == 0
    assert words.score(None) == words.score("") < 0.5
    calm = "calm " * 200  # a clause is read from its beginning, however long
    assert words.clauses(f"so. you {calm}idiot") == words.clauses("you idiot") != words.clauses("idiot")


def made_up(rng, toxic):
    words = ["".join(rng.choices("abcdeiou", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 80))]
    for _ in range(4 * toxic):
        words.insert(rng.randrange(len(words)), "zorg" + rng.choice(["", "a", "ling", "ste"]))
    return " ".join(words) + "."


def test_learned_stems_hold_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.1), (900, "", 0.1)],
                                 "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = tx.score_toxicity(docs, tx.learn(docs, labels)).collect()
    assert len(got) == len(rows) + 2
    scores = {r.doc_id: r.toxicity for r in got}
    right = sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[400:])
    assert right >= 0.98 * 200
    assert scores[None] < 0.5 and scores[900] < 0.5


def test_without_labels_the_built_in_insults_are_used(spark):
    docs = spark.createDataFrame([(1, "you are an idiot, a worthless moron"), (2, "a calm day")], "doc_id long, text string")
    lexicon = tx.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r.doc_id: r.toxicity for r in tx.score_toxicity(docs, lexicon).collect()}
    assert scores[1] >= 0.5 > scores[2]
    assert tx.score_toxicity(docs.limit(0), lexicon).count() == 0
