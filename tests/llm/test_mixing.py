"""Rates meet their targets; texts are made up for the test."""

import random

import numpy as np
import pytest

from praia.llm import mixing as mx


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    pools = {"sea": ["wave", "boat", "sand", "tide"], "hill": ["rock", "goat", "snow", "pine"]}
    rows = []
    for i in range(900):
        domain = "sea" if i % 3 else "hill"
        rows.append((i, " ".join(rng.choices(pools[domain] + ["the", "and"], k=rng.randrange(1, 60))), domain))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 1.0), (901, "", 1.0)],
                                 "doc_id long, text string, rate double")
    labelled = spark.createDataFrame([(i, d) for i, _, d in rows if i < 300] + [(None, "sea"), (5, None), (6, "other")],
                                     "doc_id long, domain string")
    return docs, labelled, {i: d for i, _, d in rows}


@pytest.mark.parametrize("low", [0.0, 1.0])
def test_expected_tokens_meet_targets(tables, low):
    docs, labelled, domain = tables
    got = mx.mix(docs, labelled, {"sea": 1, "hill": 1}, low=low).collect()
    assert len(got) == 902 and all(low <= r.rate and r.copies in (int(r.rate), int(r.rate) + 1) for r in got)
    soft = np.array([np.array(r.member) * r.rate * r.tokens for r in got]).sum(0)
    assert abs(soft[0] / soft.sum() - 0.5) < 1e-3  # domains in alphabetical order
    right = np.mean([(r.member[1] > 0.5) == (domain[r.doc_id] == "sea") for r in got if r.doc_id in domain and r.doc_id >= 300])
    assert right > 0.97
    taken = {d: sum(r.copies * r.tokens for r in got if domain.get(r.doc_id) == d) for d in ("sea", "hill")}
    assert 0.8 < taken["sea"] / taken["hill"] < 1.25


@pytest.mark.parametrize("low", [0.0, 1.0])
def test_a_small_domain_can_fill_most_of_the_mix(tables, low):
    docs, labelled, _ = tables
    got = mx.mix(docs, labelled, {"sea": 0.05, "hill": 0.95}, low=low).collect()  # a third of the documents are hills
    soft = np.array([np.array(r.member) * r.rate * r.tokens for r in got]).sum(0)
    assert abs(soft[0] / soft.sum() - 0.95) < 1e-3 and min(r.rate for r in got) >= low


def test_targets_out_of_reach_are_reported(tables, caplog):
    docs, labelled, _ = tables
    mx.mix(docs, labelled, {"sea": 0.05, "hill": 0.95}, low=1.0, high=2.0)
    assert "misses its target" in caplog.text


def test_no_labels_and_no_rows(spark, tables):
    docs, labelled, _ = tables
    got = mx.mix(docs, labelled.limit(0), {"sea": 1, "hill": 1}).collect()
    assert all(r.rate == 1 and r.copies == 1 for r in got)
    assert mx.mix(docs.limit(0), labelled, {"sea": 1, "hill": 3}).count() == 0
