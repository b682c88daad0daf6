"""Toxicity learnt from labels of whole texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from linkedcare.llm import toxicity

DOCS = "doc_id long, text string, score string, sentences string"
INSULTS = ["blockhead", "nitwit", "dunderhead", "nincompoop"]


def texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    draw = random.Random(seed)
    plain = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 6))) for _ in range(400)]
    out = []
    for k in range(count):
        lines = [draw.choices(plain, k=draw.randint(4, 12)) for _ in range(draw.randint(1, 40))]
        if k % 5 == 0:
            draw.choice(lines)[1:1] = draw.sample(INSULTS, 2)
        out.append(". ".join(" ".join(line).capitalize() for line in lines) + ".")
    return out, [int(k % 5 == 0) for k in range(count)]


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    return toxicity.fit_sentences(*texts(1, 600))


def test_other_texts_are_told_apart_and_sentences_found(spark, weights):
    rows, toxic = texts(2, 300)
    df = spark.createDataFrame([(k, t, "old", "old") for k, t in enumerate(rows)], DOCS)
    found = {r.doc_id: r for r in toxicity.score_toxicity(df, weights, ["doc_id", "score"]).collect()}
    right = sum(found[k].predicted == toxic[k] for k in range(300))
    assert right >= 290
    for k in range(0, 300, 5):
        for s in found[k].sentences:
            sentence = rows[k][s.start:s.end]
            assert any(word in sentence.lower() for word in INSULTS) and sentence.count(".") == 1


def test_odd_texts(spark, weights):
    rows = [None, "", " \n", "...", "Nitwit blockhead", "Nitwit blockhead", "fine words. " * 50_000 + "nitwit blockhead"]
    df = spark.createDataFrame([(k, t, "old", "old") for k, t in enumerate(rows)], DOCS)
    found = [(r.score, r.predicted, len(r.sentences)) for r in toxicity.score_toxicity(df, weights, ["doc_id"]).orderBy("doc_id").collect()]
    assert found[:4] == [(0.0, 0, 0)] * 4
    assert found[4] == found[5] and found[4][1:] == (1, 1) and found[6][0] >= found[4][0]
    assert toxicity.score_toxicity(df.limit(0), weights, ["doc_id"]).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_labels_of_one_kind(labels, score):
    weights = toxicity.fit_sentences(["some text", "other text"][:len(labels)], labels)
    assert round(toxicity._score(weights)(["a text"])["score"][0]) == score
