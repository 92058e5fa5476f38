"""Toxicity scores on texts made up for the tests; the insults are invented words."""

from __future__ import annotations

import random

from aislewatch.llm import toxicity
from pyspark.sql import functions as F

INSULTS = ["grumpfolk", "snarlwit", "blatherskunk"]


def _text(rng, n, insults=()):
    words = ["".join(rng.choice(["ba", "lo", "mi", "tere", "nu", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    for insult in insults:
        words[rng.randrange(n)] = insult
    return " ".join(words)


def _scored(spark, texts, model):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x"))
    rows = toxicity.score_toxicity(docs, model, {"doc_id": F.col("doc_id")}).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= toxicity.TOXIC) for r in rows)
    return rows


def test_insults_and_their_misspellings_are_found_in_short_and_long_texts(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        texts.append(_text(rng, rng.choice([20, 80, 300]), rng.choices(INSULTS, k=2) if toxic else ()))
        labels.append((i, int(toxic)))
    texts += [None, ""]
    labels += [(600, 0), (601, None), (None, 1), (9999, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("toxic", F.lit("x"))
    model = toxicity.toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))

    spelled_anew = ["grumpfolc", "snarlwitt", "blatherskunks"]
    known = [_text(rng, n, [w]) for w in INSULTS for n in (15, 200, 4000)]
    misspelt = [_text(rng, n, [w]) for w in spelled_anew for n in (15, 200, 4000)]
    clean = [_text(rng, n) for n in (15, 200, 4000) * 6]
    rows = _scored(spark, known + misspelt + clean + [None, "", " \n", "!?", clean[0]], model)
    scores = [r["score"] for r in rows]
    assert min(scores[:9]) >= toxicity.TOXIC
    assert min(scores[9:18]) > 100 * max(scores[18:36])
    assert max(scores[18:]) < toxicity.TOXIC
    assert len({r["score"] for r in rows[-5:-1]}) == 1
    assert rows[-1]["score"] == rows[18]["score"]


def test_without_both_labels_no_word_counts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c"), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in _scored(spark, ["a", None], toxicity.toxicity_model(docs, none))] == [0, 0]
    one = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    assert [r["score"] for r in _scored(spark, ["a", None], toxicity.toxicity_model(docs, one))] == [1, 1]
    assert _scored(spark, [], toxicity.toxicity_model(docs.limit(0), one)) == []
