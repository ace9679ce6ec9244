"""Toxicity scores on held-out texts. The abusive words are mild and made up into texts for the test."""

import random

import pytest
from pyspark.sql import functions as F

from cartcycle.llm import toxicity

PLAIN = "the river house under light could stone which there would from this garden window".split()
ABUSE = ["idiot", "moron", "Trottel", "stupide"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    found = []
    for k in range(400):
        words = rng.choices(PLAIN, k=rng.choice([8, 40, 400]))
        for _ in range(k % 4 == 0 and 1 + len(words) // 40):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
        found.append((k, " ".join(words), int(k % 4 == 0)))
    return found


def test_held_out_texts_are_told_apart(spark, texts):
    odd = [(1000, None), (1001, ""), (1002, "\n 漢字 \U0001f600"), (None, "river"), (1003, "the stone " * 30_000 + "idiot moron")]
    docs = spark.createDataFrame([(k, t, 9.0) for k, t in [*((k, t) for k, t, _ in texts), *odd]], "doc_id long, text string, toxicity double").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in texts] + [(5, None), (None, 1), (4, 1), (4, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels, usable=F.col("doc_id") % 5 != 0)
    assert found.columns == ["doc_id", "text", "toxicity"]
    scores = {r.doc_id: r.toxicity for r in found.collect()}
    assert len(scores) == len(texts) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[k] >= 0.5) == bool(y) for k, _, y in texts if k % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert scores[1000] == scores[1001] < 0.5 and scores[None] < 0.5 < scores[1003]


@pytest.mark.parametrize("known,expected", [([], 0.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_without_both_kinds_there_is_nothing_to_learn(spark, known, expected):
    docs = spark.createDataFrame([(1, "a river"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame(known, "doc_id long, toxic int")
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()} == {expected}


def test_ngrams_ignore_case_and_signs_between_words():
    def distinct(text):
        return {int(b) for found in toxicity.ngrams(text) for b in found}

    assert distinct("You -- IDIOT!") == distinct("you idiot") and distinct("idiot") < distinct("an idiot!") and not distinct("?!")
